"""DuckDB reference SQL for the deterministic parts of the pipeline run results."""

from tickframe.plans.ingestion_sql import SOURCE_CTES
from tickframe.plans.inputs_sql import (
    BAR_CTES,
    PERIODS,
    normalize_symbol_sql,
    build_trend_ctes,
)
from tickframe.plans.trends_sql import PERIOD_TRENDS


def build_trends_with_origin_query(bars_table: str) -> str:
    """Build a query for each ticker's trend, coverage and origin from a ``SOURCE_CTES`` table."""
    return f"""{SOURCE_CTES}, {build_trend_ctes(bars_table)}
    SELECT * FROM (SELECT DISTINCT ticker, origin FROM {bars_table}) JOIN trends USING (ticker)"""


LIVE_FIRST_TRENDS = build_trends_with_origin_query("live_first")

REQUEST_CTES = f"""
    WITH chosen AS (
        SELECT request_id, requested_at, destination,
            coalesce(nullif(event_period, ''), env_period, '1y') AS period,
            CASE WHEN len(event_tickers) > 0 THEN 'event'
                 WHEN env_tickers <> '' THEN 'env' ELSE 'default' END AS ticker_source,
            CASE ticker_source WHEN 'event' THEN event_tickers
                 WHEN 'env' THEN string_split(env_tickers, ',')
                 ELSE (SELECT coalesce(list(ticker), []) FROM default_tickers) END AS typed
        FROM (SELECT DISTINCT * FROM run_requests)),
    requests AS (
        SELECT *,
            list_sort(list_distinct([{normalize_symbol_sql("symbol")} FOR symbol IN typed])) AS symbols,
            CASE WHEN coalesce(destination, '') = '' THEN 'no_destination'
                 WHEN period NOT IN (SELECT period FROM {PERIODS}) THEN 'bad_period'
                 WHEN len(symbols) = 0 THEN 'no_tickers' ELSE 'ok' END AS status
        FROM chosen)"""

RESOLVED_REQUESTS = f"""{REQUEST_CTES}
    SELECT request_id, status, ticker_source,
        coalesce(array_to_string(symbols, ','), '') AS tickers, len(symbols) AS ticker_count, period
    FROM requests"""

REQUEST_SIGNALS = f"""{REQUEST_CTES},
    served AS (
        SELECT * EXCLUDE (period)
        FROM (SELECT request_id, period, unnest(symbols) AS ticker
              FROM requests WHERE status = 'ok')
        JOIN ({PERIOD_TRENDS}) USING (ticker, period))
    SELECT request_id, ticker, if(ticker IS NULL, 500, 200) AS status_code, period,
        signal, regime, annual_slope_pct,
        count(ticker) OVER (PARTITION BY request_id) AS tickers_processed
    FROM requests LEFT JOIN served USING (request_id)"""

PERIOD_COVERAGE = f"""{BAR_CTES}
    SELECT ticker, period, count(*) AS raw_rows, min(date) AS start_date, max(date) AS end_date
    FROM bars, {PERIODS}
    WHERE date > (SELECT max(date) FROM bars) - to_months(length) GROUP BY ALL"""

DESTINATION_CONTENTS = f"""{REQUEST_CTES},
    offered AS MATERIALIZED (
        SELECT *
        FROM (SELECT request_id, requested_at, destination, period, unnest(symbols) AS ticker
              FROM requests WHERE status = 'ok')
        JOIN ({PERIOD_COVERAGE}) USING (ticker, period)
        LEFT JOIN ({PERIOD_TRENDS}) USING (ticker, period)
        QUALIFY count(row_count) OVER (PARTITION BY request_id) > 0),
    aged AS (
        SELECT *, dense_rank() OVER (
            PARTITION BY destination ORDER BY requested_at DESC, request_id DESC) AS age
        FROM offered)
    SELECT destination, ticker, arg_min(request_id, age) AS request_id,
        arg_min(raw_rows, age) AS raw_rows,
        arg_min(start_date, age) AS start_date, arg_min(end_date, age) AS end_date,
        coalesce(arg_min(row_count, age), 0) AS processed_rows,
        least(coalesce(max(row_count) FILTER (age = 1), 0), 60) AS chart_points,
        max(signal) FILTER (age = 1) AS signal,
        max(annual_slope_pct) FILTER (age = 1) AS annual_slope_pct
    FROM aged GROUP BY ALL"""
