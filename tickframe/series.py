"""Partition keys, ordering and window specs for time series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc, row_number

from tickframe.session import estimate_num_partitions

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns and ordering column of a time series.

    Operators that take a ``SeriesSpec`` expect one row per key and time step. Series length is
    then bounded by the date range regardless of redeliveries or trade count, so it is safe to
    process a whole series in one task. Trades have no such bound and are handled by separate
    operators.
    """

    keys: tuple[str, ...] = ("ticker",)
    time: str = "date"

    @property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(desc(self.time))

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window, ordered by time so floating-point sums are exactly reproducible."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def over(self, window_frame: str = "") -> str:
        """Return the ``ordered`` window as a SQL ``OVER`` clause with an optional frame."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.time} {window_frame})"

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by series key, scaling the partition count to keep partition size stable."""
        return df.repartition(estimate_num_partitions(df), *self.keys)

    def last_rows(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Return the latest ``num_rows`` rows of each series."""
        ranked_df = df.withColumn("_age", row_number().over(self.newest_first))
        return ranked_df.filter(f"_age <= {num_rows}").drop("_age")


DAILY = SeriesSpec()
INTRADAY = SeriesSpec(time="bar_start")
PER_PERIOD = SeriesSpec(keys=("ticker", "period"))
