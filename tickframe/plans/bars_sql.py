"""DuckDB reference SQL for the bar queries."""

from tickframe.plans.ingestion_sql import FILE_CTES
from tickframe.plans.inputs_sql import (
    BAR_CTES,
    BAR_VALUES,
    OHLCV,
    TRADE_CTES,
    normalize_symbol_sql,
)

CLEAN_BARS = f"{BAR_CTES} SELECT * FROM bars"

WATCHLIST_BARS = f"""{BAR_CTES}
    SELECT ticker, date, {OHLCV} FROM bars
    WHERE ticker IN (SELECT {normalize_symbol_sql("symbol")} FROM watchlist)"""

LAST_YEAR_BARS = f"""{BAR_CTES}
    SELECT ticker, date, {OHLCV} FROM bars
    WHERE date > (SELECT max(date) - INTERVAL 12 MONTH FROM bars)"""

SERIES_COVERAGE = f"""{BAR_CTES}
    SELECT ticker, count(DISTINCT date) AS row_count,
        min(date) AS start_date, max(date) AS end_date,
        count(*) AS delivered_rows,
        count(*) - count(date) AS undated_rows,
        count(date) - count(DISTINCT date) AS superseded_rows,
        (SELECT count(*) FROM bars b WHERE b.ticker = d.ticker AND b.close IS NULL) AS null_closes
    FROM deliveries d GROUP BY ticker"""

SOURCE_FALLBACK_BARS = f"""{BAR_CTES}, {FILE_CTES}
    SELECT *, 'file' AS origin FROM file_bars
    UNION ALL
    SELECT *, 'delivered' FROM bars ANTI JOIN file_bars USING (ticker)"""

UPSERTED_BARS = f"""{BAR_CTES},
    history AS (
        SELECT ticker, date, max(bar_id) AS stored_id FROM deliveries
        WHERE loaded_at < TIMESTAMP '2025-10-01' GROUP BY ALL)
    SELECT ticker, date, {BAR_VALUES}, bar_id,
        CASE WHEN stored_id IS NULL THEN 'inserted'
             WHEN bar_id > stored_id THEN 'updated' ELSE 'kept' END AS action
    FROM latest LEFT JOIN history USING (ticker, date)"""

TRADE_BARS = f"{TRADE_CTES} SELECT * FROM trade_bars"

DELIVERED_AND_TRADED_BARS = f"""
    SELECT *, 'delivered' AS origin, NULL AS trade_count FROM ({CLEAN_BARS})
    UNION ALL
    SELECT ticker, bar_start::DATE, {OHLCV}, NULL, NULL, NULL, 'trades', trade_count
    FROM ({TRADE_BARS}) WHERE bar_interval = '1d'"""

CALENDAR_INTERVALS = (
    "(VALUES ('1wk', 'week'), ('1mo', 'month')) AS intervals(bar_interval, unit)"
)

BAR_ROLLUP_AGGS = """
    first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
    max(high) AS high,
    min(low) AS low,
    last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
    try_cast(sum(volume) AS BIGINT) AS volume"""

CALENDAR_BARS = f"""{BAR_CTES}
    SELECT ticker, bar_interval, date_trunc(unit, date)::DATE AS bar_start, {BAR_ROLLUP_AGGS},
        count(*) AS day_count
    FROM bars, {CALENDAR_INTERVALS}
    GROUP BY ALL"""
