"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickframe.workspace import cached, scratch_scope


class StreamJob(ABC):
    """Merges micro-batches into tables stored under one directory, alongside the checkpoint.

    State lives in those tables rather than Spark's state store: arbitrarily late data is accepted,
    so a watermark could never evict state. Spark retries interrupted batches, so ``apply`` must be
    idempotent.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the stored tables with one batch. Also used for backfills."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""

        def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(), cached(batch_df):
                self.apply(batch_df)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(apply_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
