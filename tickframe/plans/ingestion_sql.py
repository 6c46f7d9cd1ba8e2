"""DuckDB reference SQL for the ingestion queries."""

from tickframe.plans.inputs_sql import (
    BAR_VALUES,
    FINITE_VALUES,
    TREND_CTES,
    parse_date_sql,
    normalize_symbol_sql,
    build_trend_ctes,
)


def _field_expr(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


def _numeric_field_expr(column: str, sql_type: str = "DOUBLE") -> str:
    numeric_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""
        CASE WHEN regexp_full_match({_field_expr(column)}, '{numeric_pattern}')
             THEN try_cast({_field_expr(column)} AS {sql_type}) END"""


FILE_CTES = rf"""
    split_files AS (
        SELECT file_name, content,
            if(ends_with(file_name, '_raw.csv'), nullif(file_name[:-9], ''), NULL) AS ticker,
            string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines,
            string_split(lines[1], ',') AS header,
            list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) AS readable
        FROM raw_files),
    split_lines AS (
        SELECT *, string_split(line, ',') AS fields
        FROM (SELECT file_name, ticker, header, unnest(lines) AS line,
                  generate_subscripts(lines, 1) AS line_number
              FROM split_files WHERE readable AND ticker IS NOT NULL)
        WHERE line_number > 1 AND line <> ''),
    data_lines AS (
        SELECT file_name, ticker, line_number,
            CASE WHEN len(fields) = len(header) THEN {parse_date_sql(_field_expr("Date"))} END AS date,
            {_numeric_field_expr("Open")} AS open, {_numeric_field_expr("High")} AS high,
            {_numeric_field_expr("Low")} AS low, {_numeric_field_expr("Close")} AS close,
            {_numeric_field_expr("Volume", "DECIMAL(38, 18)")} AS exact_volume,
            if(exact_volume % 1 = 0, try_cast(exact_volume AS BIGINT), NULL) AS volume,
            {_numeric_field_expr("Dividends")} AS dividends, {_numeric_field_expr("Stock Splits")} AS stock_splits,
            {_numeric_field_expr("Capital Gains")} AS capital_gains
        FROM split_lines),
    file_bars AS (
        SELECT ticker, date, {FINITE_VALUES} FROM data_lines WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_number DESC) = 1)"""

SOURCE_CTES = f"""
    WITH RECURSIVE {FILE_CTES},
    watched AS (
        SELECT DISTINCT {normalize_symbol_sql("symbol")} AS ticker FROM watchlist WHERE ticker IS NOT NULL),
    attempts AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY reply_id) AS attempt
        FROM provider_replies SEMI JOIN watched USING (ticker)),
    entries AS (
        SELECT *, {parse_date_sql("bar_time")} AS date
        FROM (SELECT ticker, reply_id, attempt, generate_subscripts(bars, 1) AS entry,
                  unnest(bars, recursive := true)
              FROM attempts WHERE attempt <= 3 AND error IS NULL)),
    fetched AS (
        SELECT ticker, reply_id, attempt, date, {FINITE_VALUES} FROM entries WHERE date IS NOT NULL
        QUALIFY attempt = min(attempt) OVER (PARTITION BY ticker)
            AND entry = max(entry) OVER (PARTITION BY reply_id, date)),
    live_first AS (
        SELECT ticker, date, {BAR_VALUES}, 'live' AS origin FROM fetched
        UNION ALL
        SELECT *, 'cached' FROM file_bars
        SEMI JOIN watched USING (ticker) ANTI JOIN fetched USING (ticker)),
    files_first AS (
        SELECT *, 'file' AS origin FROM file_bars SEMI JOIN watched USING (ticker)
        UNION ALL
        SELECT ticker, date, {BAR_VALUES}, 'live' FROM fetched
        ANTI JOIN file_bars USING (ticker) WHERE attempt = 1)"""

RAW_FILE_AUDIT = f"""{SOURCE_CTES}
    SELECT file_name, f.ticker,
        CASE WHEN f.ticker IS NULL THEN 'ignored'
             WHEN coalesce(content, '') = '' THEN 'empty'
             WHEN NOT readable THEN 'bad_header'
             WHEN count(date) = 0 THEN 'no_rows' ELSE 'ok' END AS status,
        count(line_number) AS data_lines,
        count(line_number) - count(date) AS rejected_lines,
        count(date) - count(DISTINCT date) AS superseded_lines,
        count(DISTINCT date) AS row_count, min(date) AS start_date, max(date) AS end_date
    FROM split_files f LEFT JOIN data_lines USING (file_name)
    GROUP BY file_name, f.ticker, content, readable"""

FETCH_OUTCOMES = f"""{SOURCE_CTES}
    SELECT ticker, if(count(date) > 0, 'ok', 'failed') AS status,
        coalesce(min(attempt), 3)::INT AS attempts,
        [0, 1, 3][coalesce(min(attempt), 3)] AS wait_seconds,
        min(reply_id) AS reply_id,
        count(date) AS row_count, min(date) AS start_date, max(date) AS end_date
    FROM watched LEFT JOIN fetched USING (ticker) GROUP BY ticker"""

LIVE_FIRST_BARS = f"{SOURCE_CTES} SELECT * FROM live_first"

FILES_FIRST_BARS = f"{SOURCE_CTES} SELECT * FROM files_first"

REFRESHED_CACHE = f"""{SOURCE_CTES}
    SELECT ticker, date, {BAR_VALUES}, true AS refreshed FROM fetched
    UNION ALL
    SELECT *, false FROM file_bars ANTI JOIN fetched USING (ticker)"""

SOURCE_AGREEMENT = f"""{TREND_CTES}, {FILE_CTES},
    file_signals AS (
        WITH RECURSIVE {build_trend_ctes("file_bars")} SELECT ticker, signal AS file_signal FROM trends),
    compared AS (
        SELECT ticker, f.date AS file_date, b.date AS delivered_date,
            max(f.date) OVER (PARTITION BY ticker) AS file_end,
            (f.close IS NULL) <> (b.close IS NULL) OR abs(f.close - b.close) > 0.01 AS differ
        FROM file_bars f FULL JOIN bars b USING (ticker, date)),
    counted AS (
        SELECT ticker,
            count(*) FILTER (file_date = delivered_date) AS shared_dates,
            count(*) FILTER (delivered_date IS NULL) AS file_only_dates,
            count(*) FILTER (file_date IS NULL) AS delivered_only_dates,
            if(count(file_date) > 0, count(*) FILTER (delivered_date > file_end), NULL)
                AS bars_behind,
            count(*) FILTER (file_date = delivered_date AND differ) AS differing_closes
        FROM compared GROUP BY ticker)
    SELECT counted.*, file_signal, signal AS delivered_signal
    FROM counted LEFT JOIN file_signals USING (ticker) LEFT JOIN trends USING (ticker)"""
