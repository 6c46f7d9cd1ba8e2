"""DuckDB reference SQL for the shared inputs, written for readability over performance.

Each ``*_CTES`` constant holds common table expressions to prepend to a query.
"""

PRICES = "open, high, low, close"
OHLCV = f"{PRICES}, volume"
BAR_VALUES = f"{OHLCV}, dividends, stock_splits, capital_gains"
FEATURES = (
    "ret_1d, ret_5d, ret_20d, vol_10d, vol_30d, vol_zscore, rsi, bb_width, macd_diff, "
    "price_vs_sma50, momentum"
)
TREND_COLUMNS = (
    "annual_slope_pct, r2, regime, support, resistance, current_price, rsi, macd_diff, "
    "momentum_score, signal, bullish_factors"
)
FINITE_VALUES = ", ".join(
    (
        name
        if name == "volume"
        else f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    )
    for name in BAR_VALUES.split(", ")
)
PERIODS = (
    "(VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24), ('5y', 60)) "
    "AS periods(period, length)"
)
REGIME = "CASE WHEN ret_20d > 0.05 THEN 'BULL' WHEN ret_20d < -0.05 THEN 'BEAR' ELSE 'SIDEWAYS' END"
BULLISH_FACTORS = """(
    (rsi < 70)::INT + (macd_diff > 0)::INT + (momentum > 0.55)::INT + (ret_20d > 0.05)::INT
    + coalesce(annual_slope_pct > 0, false)::INT
    + coalesce(close - sma50 > 1e-13 * abs(close), false)::INT)::BIGINT"""
SIGNAL = "CASE WHEN bullish_factors >= 4 THEN 'BUY' WHEN bullish_factors = 3 THEN 'HOLD' ELSE 'SELL' END"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, yielding null if it is invalid."""
    return f"""
        CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND {expr} NOT LIKE '0000%'
             THEN try_cast(left({expr}, 10) AS DATE) END"""


def normalize_symbol_sql(expr: str) -> str:
    """Return SQL that trims and uppercases a symbol, yielding null if it is blank."""
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return f"nullif(upper(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')), '')"


def rolling_agg_sql(agg_func: str, expr: str, window_size: int) -> str:
    """Return SQL for a per-ticker rolling aggregate, null if the window is short or has nulls."""
    over_clause = (
        f"OVER (PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"
    )
    result_if_constant = f"{expr}" if agg_func == "avg" else "0"
    return f"""
        CASE WHEN count({expr}) {over_clause} < {window_size} THEN NULL
             WHEN min({expr}) {over_clause} = max({expr}) {over_clause} THEN {result_if_constant}
             ELSE {agg_func}({expr}) {over_clause} END"""


def percentile_rank_sql(expr: str) -> str:
    """Return SQL for a per-ticker percentile rank: average rank divided by non-null count."""
    return f"""
        CASE WHEN {expr} IS NOT NULL THEN
            (rank() OVER (PARTITION BY ticker ORDER BY {expr} NULLS LAST)
             + (count(*) OVER (PARTITION BY ticker, {expr}) - 1) / 2)
            / count({expr}) OVER (PARTITION BY ticker) END"""


def _ema_update_sql(prev_ema: str, value: str, span: int, gap: str) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - {alpha}, {gap} + 1)"
    return f"""
        CASE WHEN {value} <> {prev_ema}
             THEN ({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha})
             ELSE coalesce({prev_ema}, {value}) END"""


def build_feature_ctes(bars_table: str) -> str:
    """Build the CTEs for ``indicators`` (all rows) and ``features`` (complete rows only)."""
    macd_line = "(ema_12 - ema_26)"
    return f"""
    moves AS MATERIALIZED (
        SELECT *,
            row_number() OVER by_date AS place,
            close / nullif(lag(close, 1) OVER by_date, 0) - 1 AS ret_1d,
            close / nullif(lag(close, 5) OVER by_date, 0) - 1 AS ret_5d,
            close / nullif(lag(close, 20) OVER by_date, 0) - 1 AS ret_20d,
            close - lag(close) OVER by_date AS change
        FROM {bars_table} WINDOW by_date AS (PARTITION BY ticker ORDER BY date)),
    averages AS (
        SELECT DISTINCT ticker, 0::BIGINT AS place, 0 AS gap,
            NULL::DOUBLE AS ema_12, NULL::DOUBLE AS ema_26, NULL::DOUBLE AS macd_signal
        FROM moves
        UNION ALL
        SELECT ticker, place, gap, ema_12, ema_26, {_ema_update_sql("earlier", macd_line, 9, "0")}
        FROM (
            SELECT m.ticker, m.place, if(m.close IS NULL, a.gap + 1, 0) AS gap,
                {_ema_update_sql("a.ema_12", "m.close", 12, "a.gap")} AS ema_12,
                {_ema_update_sql("a.ema_26", "m.close", 26, "a.gap")} AS ema_26,
                a.macd_signal AS earlier
            FROM averages a JOIN moves m ON m.ticker = a.ticker AND m.place = a.place + 1)),
    windowed AS (
        SELECT *,
            {macd_line} AS macd_line,
            {macd_line} - macd_signal AS macd_diff,
            {rolling_agg_sql("stddev_samp", "ret_1d", 10)} AS vol_10d,
            {rolling_agg_sql("stddev_samp", "ret_1d", 30)} AS vol_30d,
            (volume - {rolling_agg_sql("avg", "volume", 20)})
                / ({rolling_agg_sql("stddev_samp", "volume", 20)} + 1e-9) AS vol_zscore,
            100 - 100 / (1 + {rolling_agg_sql("avg", "if(change < 0, 0, change)", 14)}
                / ({rolling_agg_sql("avg", "if(change > 0, 0, -change)", 14)} + 1e-9)) AS rsi,
            2 * {rolling_agg_sql("stddev_samp", "close", 20)}
                / nullif({rolling_agg_sql("avg", "close", 20)} + 1e-9, 0) AS bb_width,
            {rolling_agg_sql("avg", "close", 50)} AS mean_50
        FROM moves JOIN averages USING (ticker, place)),
    indicators AS MATERIALIZED (
        SELECT *,
            (close - mean_50) / nullif(mean_50 + 1e-9, 0) AS price_vs_sma50,
            0.4 * {percentile_rank_sql("ret_5d")} + 0.4 * {percentile_rank_sql("ret_20d")}
                + 0.2 * (1 - {percentile_rank_sql("round(vol_10d, 12)")}) AS momentum
        FROM windowed),
    features AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS row_index,
            row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age,
            lag(macd_diff) OVER (PARTITION BY ticker ORDER BY date) AS prev_macd_diff
        FROM indicators
        WHERE {f"{OHLCV}, {FEATURES}".replace(",", " +")} IS NOT NULL)"""


def build_trend_ctes(bars_table: str, rows_per_year: int = 252) -> str:
    """Extend ``build_feature_ctes`` with unrounded ``snapshots`` and rounded ``trends`` CTEs."""
    return f"""{build_feature_ctes(bars_table)},
    fits AS (
        SELECT ticker, count(*) AS row_count, min(date) AS start_date, max(date) AS end_date,
            if(count(*) = 1, 0, regr_slope(close, row_index)) AS raw_slope,
            if(count(*) = 1, NULL, regr_r2(close, row_index)) AS raw_r2,
            CASE WHEN count(*) < 50 THEN NULL
                 WHEN count(DISTINCT close) FILTER (age <= 50) = 1 THEN arg_max(close, date)
                 ELSE avg(close) FILTER (age <= 50) END AS sma50,
            if(count(*) >= 20, min(close) FILTER (age <= 252), NULL) AS support,
            if(count(*) >= 20, max(close) FILTER (age <= 252), NULL) AS resistance
        FROM features GROUP BY ticker),
    snapshots AS (
        SELECT *,
            if(abs(raw_slope) < 1e-12, 0, raw_slope) AS slope,
            if(abs(raw_r2) < 1e-12, 0, raw_r2) AS r2,
            slope * {rows_per_year} / nullif(close, 0) * 100 AS annual_slope_pct,
            {REGIME} AS regime,
            {BULLISH_FACTORS} AS bullish_factors,
            {SIGNAL} AS signal
        FROM fits JOIN features USING (ticker) WHERE age = 1),
    trends AS (
        SELECT ticker, round(annual_slope_pct, 2) AS annual_slope_pct, round(r2, 4) AS r2, regime,
            round(support, 2) AS support, round(resistance, 2) AS resistance,
            round(close, 2) AS current_price, round(rsi, 1) AS rsi,
            round(macd_diff, 4) AS macd_diff, round(momentum, 3) AS momentum_score,
            signal, bullish_factors, row_count, start_date, end_date
        FROM snapshots)"""


BAR_CTES = f"""
    WITH RECURSIVE deliveries AS (
        SELECT ticker, {parse_date_sql("bar_time")} AS date, {FINITE_VALUES}, bar_id, loaded_at
        FROM daily_bars),
    latest AS (
        SELECT * FROM deliveries WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1),
    bars AS (SELECT ticker, date, {BAR_VALUES} FROM latest)"""

FEATURE_CTES = f"{BAR_CTES}, {build_feature_ctes('bars')}"

TREND_CTES = f"{BAR_CTES}, {build_trend_ctes('bars')}"

TRADE_CTES = """
    WITH RECURSIVE clean_trades AS (
        SELECT DISTINCT * FROM trades WHERE traded_at IS NOT NULL AND isfinite(price)),
    trade_bars AS (
        SELECT ticker, bar_interval, time_bucket(to_minutes(length), traded_at) AS bar_start,
            first(price ORDER BY traded_at, trade_id) AS open,
            max(price) AS high,
            min(price) AS low,
            last(price ORDER BY traded_at, trade_id) AS close,
            try_cast(coalesce(sum(shares), 0) AS BIGINT) AS volume,
            count(*) AS trade_count
        FROM clean_trades,
            (VALUES ('5m', 5), ('1h', 60), ('1d', 1440)) AS intervals(bar_interval, length)
        GROUP BY ALL)"""
