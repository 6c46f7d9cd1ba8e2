"""Queries for trends, regimes and signals."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import signals, trends
from tickframe.operators.bars import split_by_period
from tickframe.operators.features import compact_bars, build_trend_features
from tickframe.operators.resample import resample_daily_bars
from tickframe.plans import inputs
from tickframe.schema import OHLCV, TREND_SCHEMA
from tickframe.series import PER_PERIOD


def _load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.build_latest_snapshot(
        build_trend_features(inputs.bars(spark, data_dir))
    )


def _load_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.build_signal_history(inputs.bars(spark, data_dir, *OHLCV))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each ticker's closing prices and annualize its slope."""
    trend_df = trends.fit_linear_trend(inputs.load_window_features(spark, data_dir))
    return trend_df.select("ticker", "row_count", "slope", "r2", "annual_slope_pct")


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively fit a trend per ticker that is robust to outliers (bad prints and spikes)."""
    return trends.fit_robust_trend(inputs.load_window_features(spark, data_dir))


def rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 52-week support and resistance for each day."""
    closes_df = inputs.load_window_features(spark, data_dir).select(
        "ticker", "date", "close"
    )
    return trends.add_rolling_range(closes_df)


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's market regime and the start date of its current streak."""
    returns_df = inputs.load_window_features(spark, data_dir).select(
        "ticker", "date", "ret_20d"
    )
    return trends.add_regime_streaks(returns_df)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and indicators used to compute each ticker's signal."""
    snapshot_df = _load_snapshot(spark, data_dir).withColumnRenamed("end_date", "date")
    return snapshot_df.select(
        "ticker", "date", "close", *trends.LATEST_FEATURES, "sma50"
    )


def signal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six bullish factors for each ticker."""
    return trends.evaluate_signal_factors(_load_snapshot(spark, data_dir))


def composite_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's buy, hold or sell signal and its as-of date."""
    signals_df = trends.add_composite_signal(_load_snapshot(spark, data_dir))
    return signals_df.selectExpr(
        "ticker", "end_date AS date", "bullish_factors", "signal"
    )


def analyze_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's trend, regime, support, resistance and signal."""
    return inputs.load_trends(spark, data_dir).select("ticker", *TREND_SCHEMA.names)


def period_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trend and signal independently for every lookback period."""
    bars_df = compact_bars(inputs.bars(spark, data_dir, *OHLCV))
    features_df = build_trend_features(
        split_by_period(bars_df), PER_PERIOD, spread=True
    )
    trend_df = trends.analyze_trends(features_df, PER_PERIOD)
    return trend_df.select("ticker", "period", "row_count", *TREND_SCHEMA.names)


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trend and signal on weekly bars for a longer-term view."""
    weekly_df = resample_daily_bars(
        inputs.bars(spark, data_dir).repartition("ticker"), ["1wk"]
    )
    features_df = build_trend_features(
        weekly_df.selectExpr("ticker", "bar_start AS date", *OHLCV)
    )
    trend_df = trends.analyze_trends(features_df, rows_per_year=trends.WEEKS_PER_YEAR)
    return trend_df.selectExpr(
        "ticker", "row_count", "end_date AS last_week", *TREND_SCHEMA.names
    )


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time signal for each ticker and date."""
    return _load_signal_history(spark, data_dir).select(
        "ticker",
        "date",
        "annual_slope_pct",
        "momentum",
        "regime",
        "bullish_factors",
        "signal",
    )


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates when a ticker's signal changed, which is when orders would be placed."""
    return signals.detect_signal_changes(_load_signal_history(spark, data_dir))


def signal_regime_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with each signal by ticker and regime."""
    return signals.count_signals_by_regime(_load_signal_history(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signal's forward returns over 1, 5 and 20 trading days."""
    return signals.backtest_signals(inputs.bars(spark, data_dir, *OHLCV))


def signal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position implied by the signals, with its return and maximum drawdown."""
    return signals.build_signal_positions(_load_signal_history(spark, data_dir))
