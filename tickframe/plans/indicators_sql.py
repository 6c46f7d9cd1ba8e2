"""DuckDB reference SQL for the indicator queries."""

from tickframe.plans.inputs_sql import (
    BAR_CTES,
    BAR_VALUES,
    FEATURE_CTES,
    FEATURES,
    OHLCV,
    TRADE_CTES,
    build_feature_ctes,
    percentile_rank_sql,
)


def _build_indicator_query(columns: str) -> str:
    return f"{FEATURE_CTES} SELECT ticker, date, {columns} FROM indicators"


PRICE_RETURNS = _build_indicator_query("close, ret_1d, ret_5d, ret_20d")
ROLLING_VOLATILITY = _build_indicator_query("vol_10d, vol_30d")
VOLUME_ZSCORE = _build_indicator_query("volume, vol_zscore")
RSI = _build_indicator_query("rsi")
BOLLINGER_WIDTH = _build_indicator_query("bb_width")
PRICE_VS_SMA = _build_indicator_query("mean_50 AS sma50, price_vs_sma50")
EMA = _build_indicator_query("ema_12, ema_26")
MACD = _build_indicator_query("macd_line, macd_signal, macd_diff")
MOMENTUM = _build_indicator_query("momentum")

PERCENTILE_RANKS = f"""{BAR_CTES}
    SELECT ticker, date, {percentile_rank_sql("close")} AS close_rank, {percentile_rank_sql("volume")} AS volume_rank
    FROM bars"""

FEATURE_TABLE = (
    f"{FEATURE_CTES} SELECT ticker, date, {BAR_VALUES}, {FEATURES} FROM features"
)

WARMUP_AUDIT = f"""{FEATURE_CTES}
    SELECT i.ticker, count(*) AS bar_count,
        count(*) FILTER (i.place <= 49) AS warmup_rows,
        count(*) FILTER (i.place > 49 AND f.date IS NULL) AS incomplete_rows,
        count(f.date) AS row_count, min(f.date) AS start_date, max(f.date) AS end_date
    FROM indicators i LEFT JOIN features f ON f.ticker = i.ticker AND f.date = i.date
    GROUP BY i.ticker"""

HOURLY_FEATURES = f"""{TRADE_CTES},
    hours AS (SELECT ticker, bar_start AS date, {OHLCV} FROM trade_bars WHERE bar_interval = '1h'),
    {build_feature_ctes("hours")}
    SELECT ticker, date AS bar_start, {OHLCV}, {FEATURES} FROM features"""

TRADE_EMA = f"""{TRADE_CTES},
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY traded_at, trade_id) AS place
        FROM clean_trades),
    averages AS (
        SELECT *, price AS ema_12, price AS ema_26 FROM numbered WHERE place = 1
        UNION ALL
        SELECT n.*,
            (1 - 2 / 13) * a.ema_12 + 2 / 13 * n.price,
            (1 - 2 / 27) * a.ema_26 + 2 / 27 * n.price
        FROM averages a JOIN numbered n ON n.ticker = a.ticker AND n.place = a.place + 1)
    SELECT trade_id, ticker, traded_at, price, ema_12, ema_26 FROM averages"""
