"""Bar history table with upserts for new, late-arriving and corrected bars."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickframe.operators.bars import add_trading_date, latest_value_aggs
from tickframe.schema import BAR_SCHEMA, LONG, build_struct
from tickframe.sources.store import StoredTable, hash_buckets

# created_in and updated_in are the table versions that inserted and last updated the bar.
STORED_BAR_SCHEMA = build_struct(
    BAR_SCHEMA, bar_id=LONG, created_in=LONG, updated_in=LONG
)

# Most incoming bars are recent, so a daily merge rewrites only the latest month's partitions. A
# partition ID is the ticker bucket followed by the year and month (yyyyMM).
MONTH_PARTITION_EXPR = "year(date) * 100 + month(date)"
_BUCKET_MULTIPLIER = 1_000_000


def get_bar_history_table(
    spark: SparkSession, path: str, num_buckets: int = 1
) -> StoredTable:
    """Return the bar history table at ``path``, partitioned by month and ticker bucket.

    It holds the current bar per ticker and date. Multiple buckets help when batches contain few
    tickers.
    """
    partition_by = f"{hash_buckets('ticker', num_buckets)} * {_BUCKET_MULTIPLIER} + {MONTH_PARTITION_EXPR}"
    return StoredTable(spark, path, STORED_BAR_SCHEMA, partition_by)


def read_other_months(history: StoredTable, partitions: Collection[int]) -> DataFrame:
    """Read all other partitions in the same ticker buckets as ``partitions``."""
    buckets = {partition // _BUCKET_MULTIPLIER for partition in partitions}
    other_partitions = set(history.partitions) - set(partitions)
    return history.read(
        [part for part in other_partitions if part // _BUCKET_MULTIPLIER in buckets]
    )


def select_history_columns(deliveries_df: DataFrame) -> DataFrame:
    """Add the trading date if needed and select the history columns. Idempotent."""
    dated_df = (
        add_trading_date(deliveries_df)
        if "bar_time" in deliveries_df.columns
        else deliveries_df
    )
    return dated_df.select(*BAR_SCHEMA.names, "bar_id")


def merge_bars(
    history: StoredTable, deliveries_df: DataFrame, partitions: list[int] | None = None
) -> tuple[list[int], DataFrame]:
    """Return the affected partitions and their full contents after merging the incoming bars.

    The entire row with the highest ``bar_id`` is kept, whether stored or incoming, so merges are
    idempotent and order-independent. Pass ``partitions`` if already known to avoid an extra scan.
    """
    incoming_df = select_history_columns(deliveries_df)
    if partitions is None:
        partitions = history.partitions_of(incoming_df)
    next_version = history.version + 1
    combined_df = history.read(partitions).unionByName(
        incoming_df, allowMissingColumns=True
    )
    stored_is_latest = "max(bar_id) = max(bar_id) FILTER (WHERE updated_in IS NOT NULL)"
    return partitions, combined_df.groupBy("ticker", "date").agg(
        *latest_value_aggs("bar_id"),
        F.max("bar_id").alias("bar_id"),
        expr(f"coalesce(max(created_in), {next_version}) AS created_in"),
        expr(f"if({stored_is_latest}, max(updated_in), {next_version}) AS updated_in"),
    )


def upsert_bars(history: StoredTable, deliveries_df: DataFrame) -> None:
    """Upsert incoming bars into the history table, rewriting only the affected partitions."""
    history.overwrite(*merge_bars(history, deliveries_df))


def get_changes_since(history: StoredTable, version: int) -> DataFrame:
    """Return every stored bar with its ``action`` since ``version``: inserted, updated or kept."""
    action_sql = f"""
        CASE WHEN created_in > {version} THEN 'inserted'
             WHEN updated_in > {version} THEN 'updated'
             ELSE 'kept'
        END"""
    return history.read().selectExpr(
        *BAR_SCHEMA.names, "bar_id", f"{action_sql} AS action"
    )
