"""DuckDB reference SQL for the report queries that involve no randomness."""

from tickframe.plans.inputs_sql import FEATURE_CTES, TREND_CTES

_RSI_ZONE = """
    CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold' ELSE 'Neutral zone' END"""

_MOMENTUM_COLUMNS = """
    round(momentum, 3) AS momentum_score, round(100 * ret_5d, 2) AS ret_5d_pct,
    round(100 * ret_20d, 2) AS ret_20d_pct, round(rsi, 1) AS rsi"""

CURRENT_SIGNALS = f"""{TREND_CTES}
    SELECT ticker, regime, signal, bullish_factors, annual_slope_pct, rsi, current_price
    FROM trends ORDER BY annual_slope_pct DESC NULLS LAST, ticker"""

POSITIONS_IN_RANGE = f"""{TREND_CTES}
    SELECT ticker, current_price, support, resistance,
        round((current_price - support) * 100 / nullif(resistance - support, 0), 1)
            AS position_in_range_pct,
        signal, regime
    FROM trends ORDER BY position_in_range_pct DESC NULLS LAST, ticker"""

PORTFOLIO_OVERVIEW = f"""{TREND_CTES}
    SELECT ticker, current_price, annual_slope_pct,
        if(annual_slope_pct >= 0, 'up', 'down') AS direction, rsi, {_RSI_ZONE} AS rsi_zone, signal
    FROM trends"""

RSI_ZONES = f"{TREND_CTES} SELECT ticker, rsi, {_RSI_ZONE} AS rsi_zone FROM trends"

MOMENTUM_LEADERS = f"""{FEATURE_CTES}
    SELECT ticker, date, {_MOMENTUM_COLUMNS} FROM features WHERE momentum > 0.70
    ORDER BY date DESC, momentum_score DESC, ticker LIMIT 100"""

RECENT_MOMENTUM_DAYS = f"""{FEATURE_CTES}
    SELECT ticker, date,
        row_number() OVER (PARTITION BY ticker ORDER BY round(momentum, 3) DESC, date DESC)::INT
            AS position,
        {_MOMENTUM_COLUMNS}
    FROM features WHERE age <= 60 AND momentum > 0.70"""

CROSSOVER_ALERTS = f"""{FEATURE_CTES}
    SELECT ticker, date, macd_diff, prev_macd_diff, rsi, ret_1d FROM features
    WHERE prev_macd_diff < 0 AND macd_diff >= 0"""

LATEST_CROSSOVERS = f"""
    SELECT ticker, date, round(macd_diff, 4) AS macd_diff, round(rsi, 1) AS rsi,
        round(100 * ret_1d, 2) AS daily_return_pct
    FROM ({CROSSOVER_ALERTS}) ORDER BY date DESC, ticker LIMIT 200"""

MARKET_BREADTH = f"""{FEATURE_CTES}
    SELECT date, count(*) AS ticker_count,
        count(*) FILTER (ret_20d > 0.05) AS bull_count,
        count(*) FILTER (ret_20d < -0.05) AS bear_count,
        count(*) FILTER (rsi > 70) AS overbought_count,
        count(*) FILTER (rsi < 30) AS oversold_count,
        count(*) FILTER (price_vs_sma50 > 0) AS above_sma50_count,
        count(*) FILTER (prev_macd_diff < 0 AND macd_diff >= 0) AS crossover_count,
        median(ret_1d) AS median_ret_1d
    FROM features GROUP BY date"""
