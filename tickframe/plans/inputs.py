"""Input loaders shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.anomalies import process_bars
from tickframe.operators.bars import normalize_bars, get_distinct_tickers
from tickframe.operators.features import (
    drop_warmup,
    engineer_features,
    mark_complete,
    build_series_features,
    build_trend_features,
)
from tickframe.operators.resample import aggregate_trades_to_bars
from tickframe.operators.trades import clean_trades
from tickframe.operators.trends import analyze_trends
from tickframe.schema import DETECTOR_FEATURES, OHLCV
from tickframe.series import INTRADAY
from tickframe.sources.provider import RecordedProvider
from tickframe.sources.tables import read_table


def bars(spark: SparkSession, data_dir: str, *value_columns: str) -> DataFrame:
    """Load normalized daily bars, optionally selecting only the keys and ``value_columns``."""
    bars_df = normalize_bars(read_table(spark, data_dir, "daily_bars"))
    return (
        bars_df.select("ticker", "date", *value_columns) if value_columns else bars_df
    )


def load_series_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalized daily bars, partitioned by ticker for per-series analysis."""
    return normalize_bars(read_table(spark, data_dir, "daily_bars"), by_ticker=True)


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table without the corporate action columns, which no analysis uses."""
    return build_series_features(bars(spark, data_dir, *OHLCV))


def load_momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table, ranked per series, for queries that need momentum on every row."""
    return engineer_features(
        load_series_bars(spark, data_dir).select("ticker", "date", *OHLCV)
    )


def load_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table without MACD and momentum, avoiding a shuffle and all Python UDFs."""
    return drop_warmup(mark_complete(bars(spark, data_dir)))


def load_detector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature columns required by the anomaly detector."""
    return load_features(spark, data_dir).select("ticker", "date", *DETECTOR_FEATURES)


def load_anomaly_flags(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the anomaly columns with the detector features and any ``extra_columns``."""
    return process_bars(load_series_bars(spark, data_dir), only=extra_columns)


def load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed table with all columns."""
    return process_bars(load_series_bars(spark, data_dir))


def load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rounded trend metrics and data coverage for each ticker."""
    return analyze_trends(build_trend_features(bars(spark, data_dir)))


def load_trades(spark: SparkSession, data_dir: str, *exclude_columns: str) -> DataFrame:
    """Load cleaned trades without ``exclude_columns``."""
    return clean_trades(read_table(spark, data_dir, "trades").drop(*exclude_columns))


def load_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trades and aggregate them into hourly bars."""
    return aggregate_trades_to_bars(load_trades(spark, data_dir), "1h").drop(
        "trade_count"
    )


def load_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table for hourly bars."""
    return engineer_features(load_hourly_bars(spark, data_dir), INTRADAY)


def load_watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct tickers on the watchlist."""
    return get_distinct_tickers(spark, read_table(spark, data_dir, "watchlist"))


def provider(spark: SparkSession, data_dir: str) -> RecordedProvider:
    """Create a provider that replays recorded responses."""
    return RecordedProvider(read_table(spark, data_dir, "provider_replies"))
