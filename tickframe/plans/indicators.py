"""Queries for individual indicators and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import features, trades
from tickframe.operators.indicators import (
    add_indicators,
    moving_average,
    price_vs_average,
)
from tickframe.operators.ranks import add_percentile_ranks
from tickframe.operators.smoothing import add_ema, add_macd
from tickframe.plans import inputs


def _compute_close_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> DataFrame:
    return features.add_window_features(
        inputs.bars(spark, data_dir, "close"), *feature_names
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with its 1-, 5- and 20-bar returns."""
    return _compute_close_features(spark, data_dir, "ret_1d", "ret_5d", "ret_20d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of daily returns over 10 and 30 bars."""
    return _compute_close_features(spark, data_dir, "vol_10d", "vol_30d").drop("close")


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of daily volume over a 20-day rolling window."""
    return features.add_window_features(
        inputs.bars(spark, data_dir), "vol_zscore"
    ).select("ticker", "date", "volume", "vol_zscore")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index."""
    return _compute_close_features(spark, data_dir, "rsi").drop("close")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day Bollinger band width relative to the mean close."""
    return _compute_close_features(spark, data_dir, "bb_width").drop("close")


def price_vs_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-day simple moving average and each close's relative distance from it."""
    indicators = {"sma50": moving_average(50), "price_vs_sma50": price_vs_average(50)}
    return add_indicators(inputs.bars(spark, data_dir, "close"), indicators).drop(
        "close"
    )


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26."""
    return add_ema(inputs.bars(spark, data_dir, "close")).drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, its signal line and their difference."""
    return add_macd(inputs.bars(spark, data_dir, "close")).drop("close")


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile ranks of daily close and volume over each ticker's full history."""
    rank_columns = {"close_rank": "close", "volume_rank": "volume"}
    ranked_df = add_percentile_ranks(inputs.bars(spark, data_dir), rank_columns)
    return ranked_df.select("ticker", "date", *rank_columns)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily momentum score from percentile ranks of returns and volatility."""
    features_df = _compute_close_features(
        spark, data_dir, "ret_5d", "ret_20d", "vol_10d"
    )
    return features.add_momentum(features_df).select("ticker", "date", "momentum")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven features, keeping only complete rows."""
    return features.engineer_features(inputs.load_series_bars(spark, data_dir))


def drop_warmup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped per ticker for warm-up and for missing values."""
    return features.audit_warmup(inputs.bars(spark, data_dir))


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven features on hourly bars; windows count only hours with trades."""
    return inputs.load_hourly_features(spark, data_dir)


def trade_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the price at each trade."""
    return trades.add_trade_ema(inputs.load_trades(spark, data_dir, "shares"))


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each trade's price within its ticker."""
    return trades.add_approx_price_rank(
        inputs.load_trades(spark, data_dir, "shares").drop("traded_at")
    )
