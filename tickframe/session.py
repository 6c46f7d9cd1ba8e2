"""Spark session setup and configuration helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# About 200,000 bars in Parquet. They take ten times as much space in a hash table or sort.
SOURCE_BYTES_PER_TASK = 4 << 20

# The size that Spark reports for a source with no size statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Indicators and forests cost far more per byte than a scan, so keep small inputs parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The feature plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tickframe").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the source sizes of ``df`` to keep partition size stable.

    Uses existing plan statistics, so no job is triggered. Small tables are still distributed
    across the cores. If any size is unknown, the result is at least ``get_shuffle_partitions``.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    known_sizes = [size for size in sizes if size < UNKNOWN_SIZE_BYTES]
    min_partitions = get_shuffle_partitions(spark)
    if known_sizes == sizes:
        min_partitions = min(min_partitions, spark.sparkContext.defaultParallelism)
    return max(min_partitions, -(-sum(known_sizes) // SOURCE_BYTES_PER_TASK))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Each inherits the caller's job group and scratch scope. All finish before any error is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
