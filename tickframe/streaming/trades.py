"""Streaming job that aggregates individual trades into bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickframe.functions.dates import bucket_start, interval_minutes
from tickframe.operators.resample import aggregate_trades_to_bars
from tickframe.operators.trades import clean_trades, filter_valid_trades
from tickframe.schema import (
    BAR_VALUES_SCHEMA,
    LONG,
    OHLCV,
    TICKER_SCHEMA,
    TRADE_SCHEMA,
    TIMESTAMP_NTZ,
    build_struct,
)
from tickframe.sources.store import StoredTable
from tickframe.streaming.job import StreamJob

TRADE_BAR_SCHEMA = build_struct(
    build_struct(TICKER_SCHEMA, bar_start=TIMESTAMP_NTZ),
    BAR_VALUES_SCHEMA[: len(OHLCV)],
    trade_count=LONG,
)

HOUR_PARTITION_EXPR = "unix_date(cast(bar_start AS date)) * 24 + hour(bar_start)"


class TradeBars(StreamJob):
    """Maintains bars at a fixed interval. Late trades update their bar; duplicates are ignored.

    Trades are appended to a log, from which the bars affected by a batch are rebuilt. Rebuilding
    deduplicates trades, so appending a batch twice is safe. The log and bars are partitioned by
    bar start hour, so a batch reads and writes only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str = "5m"):
        super().__init__(folder)
        self.spark, self.interval = spark, interval
        self.log = f"{folder}/trades"
        self.bars = StoredTable(
            spark, f"{folder}/bars", TRADE_BAR_SCHEMA, HOUR_PARTITION_EXPR
        )

    def apply(self, batch_df: DataFrame) -> None:
        incoming_df = self._with_bar_start(filter_valid_trades(batch_df))
        hours = self.bars.partitions_of(incoming_df)
        if not hours:
            return
        new_trades_df = incoming_df.select(
            *TRADE_SCHEMA.names, expr(HOUR_PARTITION_EXPR).alias("hour")
        )
        new_trades_df.hint("rebalance", "hour").write.partitionBy("hour").parquet(
            self.log, mode="append"
        )

        bar_keys_df = incoming_df.select("ticker", "bar_start").distinct()
        trade_log_df = self.spark.read.schema(TRADE_SCHEMA).parquet(
            *(f"{self.log}/hour={hour}" for hour in hours)
        )
        # Spark splits a skewed join only if both sides come straight from a shuffle.
        rebalanced_keys_df = bar_keys_df.hint("rebalance")
        affected_df = self._with_bar_start(trade_log_df).join(
            rebalanced_keys_df, bar_keys_df.columns, "left_semi"
        )
        rebuilt_bars_df = aggregate_trades_to_bars(
            clean_trades(affected_df.select(*TRADE_SCHEMA.names)), self.interval
        )
        self.bars.replace(bar_keys_df, rebuilt_bars_df, hours)

    def result(self) -> DataFrame:
        return self.bars.read()

    def _with_bar_start(self, trades_df: DataFrame) -> DataFrame:
        bar_start = bucket_start("traded_at", interval_minutes(self.interval))
        return trades_df.withColumn("bar_start", bar_start)
