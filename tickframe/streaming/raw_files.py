"""Streaming jobs that analyse raw CSV files as they arrive."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.operators.features import build_trend_features
from tickframe.operators.trends import analyze_trends
from tickframe.schema import (
    COVERAGE_SCHEMA,
    STRING,
    TICKER_SCHEMA,
    TREND_SCHEMA,
    build_struct,
)
from tickframe.sources.files import file_names, read_files
from tickframe.sources.listing import ENTRY
from tickframe.sources.raw_csv import RAW_SUFFIX, extract_file_tickers, parse_raw_files
from tickframe.sources.store import DEFAULT_BUCKETS, StoredTable, hash_buckets
from tickframe.streaming.job import StreamJob
from tickframe.workspace import materialize

logger = logging.getLogger(__name__)

PROCESSED_FILE_SCHEMA = build_struct(build_struct(file_name=STRING), ENTRY[1:3])


class RawFileSignals(StreamJob):
    """Maintains a trend and signal per raw file. Each file is a full history, so no bars are stored."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(folder)
        schema = build_struct(TICKER_SCHEMA, TREND_SCHEMA, COVERAGE_SCHEMA)
        partition_expr = hash_buckets("ticker", buckets)
        self.signals = StoredTable(spark, f"{folder}/signals", schema, partition_expr)

    def apply(self, batch_df: DataFrame) -> None:
        trends_df = analyze_trends(build_trend_features(parse_raw_files(batch_df)))
        self.signals.replace(extract_file_tickers(batch_df), trends_df)

    def result(self) -> DataFrame:
        return self.signals.read()


class LandingFileSignalJob(RawFileSignals):
    """Maintains a trend and signal per CSV file by polling ``landing`` on every trigger.

    Spark's file source ignores hidden files such as ``.DJI_raw.csv`` and overwritten files, so this
    job tracks processed files in its own table by name, size and modification time. A file is
    recorded after its signal is stored, and unreadable files are retried on the next trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing: str,
        files_per_batch: int | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self.spark = spark
        self.landing = landing
        self.files_per_batch = files_per_batch
        partition_expr = hash_buckets("file_name", buckets)
        self.handled = StoredTable(
            spark, f"{folder}/handled", PROCESSED_FILE_SCHEMA, partition_expr
        )

    def apply(self, batch_df: DataFrame) -> None:
        listing_df = file_names(self.spark, self.landing).filter(
            col("file_name").endswith(RAW_SUFFIX)
        )
        pending_df = materialize(
            listing_df.join(self.handled.read(), listing_df.columns, "anti"), "waiting"
        )
        pending_count = pending_df.count()
        num_batches = math.ceil(
            pending_count / (self.files_per_batch or max(pending_count, 1))
        )
        for batch_index in range(num_batches):
            self._handle(
                pending_df.filter(
                    f"pmod(hash(file_name), {num_batches}) = {batch_index}"
                )
            )

    def _handle(self, entries_df: DataFrame) -> None:
        files_df = materialize(
            read_files(self.spark, self.landing, entries_df), "landed-files"
        )
        if unreadable_count := files_df.filter("error IS NOT NULL").count():
            logger.warning(
                "%d files in %s could not be read", unreadable_count, self.landing
            )
        readable_df = files_df.filter("error IS NULL")
        super().apply(readable_df)
        file_names_df = readable_df.select("file_name")
        self.handled.replace(
            file_names_df, entries_df.join(file_names_df, "file_name", "semi")
        )
