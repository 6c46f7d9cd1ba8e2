"""Streaming jobs that process incoming daily bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickframe.operators.anomalies import process_bars
from tickframe.operators.features import (
    compact_bars,
    build_series_features,
    build_trend_features,
)
from tickframe.operators.reports import crossover_alerts
from tickframe.operators.trends import analyze_trends
from tickframe.schema import (
    BAR_SCHEMA,
    DATE,
    DOUBLE,
    PROCESSED_SCHEMA,
    TICKER_SCHEMA,
    TREND_SCHEMA,
    build_struct,
)
from tickframe.sources.history import (
    get_bar_history_table,
    select_history_columns,
    merge_bars,
    read_other_months,
    upsert_bars,
)
from tickframe.sources.store import DEFAULT_BUCKETS, StoredTable, hash_buckets
from tickframe.streaming.job import StreamJob
from tickframe.workspace import cached, materialize, drop_scratch_tables

ALERT_SCHEMA = build_struct(
    TICKER_SCHEMA,
    date=DATE,
    macd_diff=DOUBLE,
    prev_macd_diff=DOUBLE,
    rsi=DOUBLE,
    ret_1d=DOUBLE,
)


class BarUpsert(StreamJob):
    """Upserts bars by ticker and date into a time-partitioned history table."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(folder)
        self.history = get_bar_history_table(spark, f"{folder}/bars", buckets)

    def apply(self, batch_df: DataFrame) -> None:
        upsert_bars(self.history, batch_df)

    def result(self) -> DataFrame:
        return self.history.read().select(*BAR_SCHEMA.names, "bar_id")


class TickerRefreshJob(StreamJob):
    """Incrementally maintains the per-ticker output of ``derive``, matching a full batch run.

    Ranks, scaling and forest models depend on a ticker's full history, so one bar can change any of
    its rows. Each batch therefore fully recomputes the affected tickers, and only those. It reads
    their history buckets, but rewrites only the months present in the batch. ``buckets`` and
    ``history_buckets`` are fixed when the tables are first written.

    Both tables are written from one cached merge of the batch and the existing history. The
    history is written last, since that write invalidates the cache. If only one write commits,
    retrying the batch makes the tables consistent again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        derive: Callable[[DataFrame], DataFrame],
        schema: StructType,
        buckets: int = DEFAULT_BUCKETS,
        history_buckets: int = 1,
    ):
        super().__init__(folder)
        partition_expr = hash_buckets("ticker", buckets)
        self.derive = derive
        self.history = get_bar_history_table(spark, f"{folder}/bars", history_buckets)
        self.results = StoredTable(spark, f"{folder}/results", schema, partition_expr)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Parse labels before caching, since each cached batch is read several times.
        return super().start(select_history_columns(stream_df), trigger_interval)

    def apply(self, batch_df: DataFrame) -> None:
        incoming_df = select_history_columns(batch_df)
        partitions, buckets = self.history.partitions_of(incoming_df, self.results)
        _, merged_df = merge_bars(self.history, incoming_df, partitions)
        affected_tickers_df = materialize(
            incoming_df.select("ticker").distinct(), "touched"
        )
        with cached(merged_df):
            try:
                history_df = read_other_months(self.history, partitions).unionByName(
                    merged_df
                )
                # A semi-join would be pushed below the union, where its shuffle cannot be reused.
                bars_df = history_df.join(affected_tickers_df, "ticker").select(
                    *BAR_SCHEMA.names
                )
                self.results.replace(
                    affected_tickers_df, self.derive(bars_df), buckets, shuffle=False
                )
            finally:
                drop_scratch_tables(affected_tickers_df)
                self.history.overwrite(partitions, merged_df)

    def result(self) -> DataFrame:
        return self.results.read()


def trend_refresh(
    spark: SparkSession, folder: str, **bucket_options: int
) -> TickerRefreshJob:
    """Create a job that keeps each ticker's trend and signal up to date."""

    def compute_trends(bars_df: DataFrame) -> DataFrame:
        return analyze_trends(build_trend_features(compact_bars(bars_df)))

    return TickerRefreshJob(
        spark,
        folder,
        compute_trends,
        build_struct(TICKER_SCHEMA, TREND_SCHEMA),
        **bucket_options,
    )


def anomaly_refresh(
    spark: SparkSession, folder: str, **bucket_options: int
) -> TickerRefreshJob:
    """Create a job that updates the processed table, refitting affected tickers' forest models."""
    return TickerRefreshJob(
        spark, folder, process_bars, PROCESSED_SCHEMA, **bucket_options
    )


def crossover_refresh(
    spark: SparkSession, folder: str, **bucket_options: int
) -> TickerRefreshJob:
    """Create a job that emits MACD buy alerts and retracts those invalidated by a correction."""

    def compute_alerts(bars_df: DataFrame) -> DataFrame:
        return crossover_alerts(build_series_features(compact_bars(bars_df)))

    return TickerRefreshJob(
        spark, folder, compute_alerts, ALERT_SCHEMA, **bucket_options
    )
