"""DuckDB reference SQL for the trend and signal queries."""

from tickframe.plans.bars_sql import CALENDAR_BARS
from tickframe.plans.inputs_sql import (
    BAR_CTES,
    BULLISH_FACTORS,
    FEATURE_CTES,
    OHLCV,
    PERIODS,
    REGIME,
    SIGNAL,
    TREND_COLUMNS,
    TREND_CTES,
    rolling_agg_sql,
    build_trend_ctes,
)

LINEAR_TRENDS = f"""{TREND_CTES}
    SELECT ticker, row_count, slope, r2, annual_slope_pct FROM snapshots"""

LATEST_SNAPSHOTS = f"""{TREND_CTES}
    SELECT ticker, date, close, ret_20d, rsi, macd_diff, momentum, sma50 FROM snapshots"""

LATEST_SIGNALS = (
    f"{TREND_CTES} SELECT ticker, date, bullish_factors, signal FROM snapshots"
)

TRENDS = f"{TREND_CTES} SELECT ticker, {TREND_COLUMNS} FROM trends"

TRENDS_WITH_COVERAGE = f"{TREND_CTES} SELECT * FROM trends"

SIGNAL_FACTORS = f"""{TREND_CTES}
    SELECT ticker, factor, coalesce(outcome, false) AS passed
    FROM snapshots, LATERAL (VALUES
        ('rsi_below_70', rsi < 70), ('macd_positive', macd_diff > 0),
        ('momentum_high', momentum > 0.55), ('trend_positive', annual_slope_pct > 0),
        ('bull_regime', ret_20d > 0.05), ('above_sma50', close > sma50)
    ) AS tests(factor, outcome)"""

ROLLING_RANGE = f"""{FEATURE_CTES}
    SELECT ticker, date, close,
        if(row_index >= 19, min(close) OVER past_year, NULL) AS support,
        if(row_index >= 19, max(close) OVER past_year, NULL) AS resistance
    FROM features WINDOW past_year AS (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING)"""

REGIME_STREAKS = f"""{FEATURE_CTES},
    labelled AS (SELECT *, {REGIME} AS regime FROM features),
    spells AS (
        SELECT *, row_index - row_number() OVER (PARTITION BY ticker, regime ORDER BY date) AS spell
        FROM labelled)
    SELECT ticker, date, ret_20d, regime,
        min(date) OVER same_spell AS regime_since, row_number() OVER same_spell AS days_in_regime
    FROM spells WINDOW same_spell AS (PARTITION BY ticker, regime, spell ORDER BY date)"""

PERIOD_TRENDS = f"""{BAR_CTES},
    period_bars AS (
        SELECT struct_pack(symbol := ticker, period) AS ticker, date, {OHLCV} FROM bars, {PERIODS}
        WHERE date > (SELECT max(date) FROM bars) - to_months(length)),
    {build_trend_ctes("period_bars")}
    SELECT t.ticker.symbol AS ticker, t.ticker.period AS period, row_count, {TREND_COLUMNS} FROM trends t"""

WEEKLY_TRENDS = f"""
    WITH RECURSIVE weekly_bars AS (
        SELECT ticker, bar_start AS date, {OHLCV}
        FROM ({CALENDAR_BARS}) WHERE bar_interval = '1wk'),
    {build_trend_ctes("weekly_bars", rows_per_year=52)}
    SELECT ticker, row_count, end_date AS last_week, {TREND_COLUMNS} FROM trends"""


def _expanding_rank_sql(expr_template: str) -> str:
    past = expr_template.format(row="past")
    current = expr_template.format(row="f")
    lower_count = f"count_if({past} < {current})"
    tie_count = f"count_if({past} = {current})"
    return f"(({lower_count} + ({tie_count} + 1) / 2) / count({past}))"


HISTORY_CTES = f"""{FEATURE_CTES},
    ranked AS (
        SELECT f.ticker, f.date,
            0.4 * {_expanding_rank_sql("{row}.ret_5d")} + 0.4 * {_expanding_rank_sql("{row}.ret_20d")}
                + 0.2 * (1 - {_expanding_rank_sql("round({row}.vol_10d, 12)")}) AS momentum
        FROM features f JOIN indicators past ON past.ticker = f.ticker AND past.date <= f.date
        GROUP BY f.ticker, f.date),
    fitted AS (
        SELECT * EXCLUDE (momentum), {rolling_agg_sql("avg", "close", 50)} AS sma50,
            if(row_index = 0, 0,
               regr_slope(close, row_index) OVER (PARTITION BY ticker ORDER BY date)) AS slope
        FROM features),
    history AS (
        SELECT *,
            if(abs(slope) < 1e-12, 0, slope) * 252 / nullif(close, 0) * 100 AS annual_slope_pct,
            {REGIME} AS regime, {BULLISH_FACTORS} AS bullish_factors, {SIGNAL} AS signal
        FROM fitted JOIN ranked USING (ticker, date))"""

SIGNAL_HISTORY = f"""{HISTORY_CTES}
    SELECT ticker, date, annual_slope_pct, momentum, regime, bullish_factors, signal FROM history"""

SIGNAL_CHANGES = f"""{HISTORY_CTES}
    SELECT ticker, date, lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS previous_signal,
        signal, bullish_factors, regime, close
    FROM history QUALIFY signal <> previous_signal"""

SIGNALS_BY_REGIME = f"""{HISTORY_CTES}
    SELECT ticker, regime, count(*) FILTER (signal = 'BUY') AS buy_days,
        count(*) FILTER (signal = 'HOLD') AS hold_days,
        count(*) FILTER (signal = 'SELL') AS sell_days, count(*) AS total_days
    FROM history GROUP BY ALL"""

SIGNAL_BACKTEST = f"""{HISTORY_CTES},
    outcomes AS (
        SELECT ticker, date, horizon,
            lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date)
                / nullif(close, 0) - 1 AS outcome
        FROM bars, (VALUES (1), (5), (20)) AS horizons(horizon))
    SELECT signal, horizon, count(*) AS observations, avg(outcome) AS mean_return,
        count(*) FILTER (outcome > 0) / count(*) AS positive_share
    FROM history JOIN outcomes USING (ticker, date) WHERE outcome IS NOT NULL GROUP BY ALL"""

SIGNAL_POSITIONS = f"""{HISTORY_CTES},
    spells AS (
        SELECT ticker, date, close, signal,
            count(*) FILTER (signal = 'SELL') OVER (PARTITION BY ticker ORDER BY date DESC) AS spell
        FROM history),
    held AS (
        SELECT * FROM spells
        QUALIFY date >= min(date) FILTER (signal = 'BUY') OVER (PARTITION BY ticker, spell)),
    peaks AS (
        SELECT *, max(close) OVER (PARTITION BY ticker, spell ORDER BY date) AS peak FROM held)
    SELECT ticker, min(date) AS entry_date, arg_min(close, date) AS entry_close,
        max(date) AS end_date, arg_max(close, date) AS end_close,
        spell = 0 AS still_open, count(*) - 1 AS days_held,
        if(entry_close > 0, end_close / entry_close - 1, NULL) AS position_return,
        if(entry_close > 0, max(1 - close / peak), NULL) AS max_drawdown
    FROM peaks GROUP BY ticker, spell"""
