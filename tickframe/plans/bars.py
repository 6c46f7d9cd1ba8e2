"""Queries that clean, select, merge and resample bars."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickframe.functions.dates import DEFAULT_PERIOD
from tickframe.operators import bars, resample
from tickframe.plans import inputs
from tickframe.schema import OHLCV
from tickframe.sources import history
from tickframe.sources.raw_csv import parse_raw_files
from tickframe.sources.tables import read_table
from tickframe.workspace import create_scratch_dir


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the delivered bars to one per ticker and trading date."""
    return inputs.bars(spark, data_dir)


def select_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bars to the symbols on the manually entered watchlist."""
    watchlist_df = read_table(spark, data_dir, "watchlist")
    return bars.select_tickers(inputs.bars(spark, data_dir, *OHLCV), watchlist_df)


def lookback_period(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the bars in the lookback period ending on the table's latest date."""
    recent_df = bars.filter_recent_deliveries(
        read_table(spark, data_dir, "daily_bars"), period
    )
    return bars.normalize_bars(recent_df).select("ticker", "date", *OHLCV)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's bar count, date range, and undated and superseded row counts."""
    return bars.compute_series_coverage(read_table(spark, data_dir, "daily_bars"))


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ticker from its raw file, falling back to delivered bars, and tag the origin."""
    file_bars_df = parse_raw_files(read_table(spark, data_dir, "raw_files"))
    return bars.apply_source_fallback(
        file_bars_df, inputs.bars(spark, data_dir), ("file", "delivered")
    )


def union_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union delivered daily bars with bars aggregated from trades, allowing different schemas."""
    delivered_df = inputs.bars(spark, data_dir).withColumn("origin", lit("delivered"))
    trade_bars_df = resample.aggregate_trades_to_bars(
        inputs.load_trades(spark, data_dir), "1d"
    ).selectExpr(
        "ticker", "date(bar_start) AS date", *OHLCV, "'trades' AS origin", "trade_count"
    )
    return bars.union_tickers(delivered_df, trade_bars_df)


def upsert_bars(
    spark: SparkSession,
    data_dir: str,
    batch_start: datetime.date = datetime.date(2025, 10, 1),
) -> DataFrame:
    """Store bars loaded before ``batch_start``, upsert the rest, and report the action per row."""
    raw_bars_df = read_table(spark, data_dir, "daily_bars")
    is_initial_load = col("loaded_at") < lit(batch_start).cast("timestamp_ntz")
    table = history.get_bar_history_table(
        spark, create_scratch_dir(spark, "bar-history")
    )
    history.upsert_bars(table, raw_bars_df.filter(is_initial_load))
    base_version = table.version
    history.upsert_bars(table, raw_bars_df.filter(~is_initial_load))
    return history.get_changes_since(table, base_version)


def resample_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades to five-minute, hourly and daily bars."""
    return resample.resample_trades(inputs.load_trades(spark, data_dir))


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resample.resample_daily_bars(inputs.bars(spark, data_dir))
