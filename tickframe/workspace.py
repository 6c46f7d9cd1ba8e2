"""Helpers for Hadoop file system paths and scratch storage in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.session import is_local, get_shuffle_partitions

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dirs: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, or raise ``FileNotFoundError`` describing the missing data."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append((spark, hadoop_path.toString()))
    return hadoop_path.toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Streams need this for every batch."""
    created_dirs = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for spark, scratch_dir in created_dirs:
            _remove_scratch_dir(spark, scratch_dir)


def _remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives the optimizer its actual size before
    a join strategy is chosen. It persists until it is dropped or the application exits.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    df.write.parquet(f"{scratch_dir}/rows", compression="zstd")
    table_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _scratch_tables[table_df] = scratch_dir
    return table_df


def materialize_bucketed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so joins and aggregations on ``key`` do not shuffle it.

    Each task writes one sorted file per bucket it has rows for, so ``df`` should either be
    partitioned by ``key`` or contain few keys per partition.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    table_df = write_bucketed(
        df, f"{scratch_dir}/rows", key, get_num_buckets(spark), compression="zstd"
    )
    _scratch_tables[table_df] = scratch_dir
    return table_df


def get_num_buckets(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's maximum bucket count."""
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, **options: str
) -> DataFrame:
    """Write Parquet files bucketed and sorted by ``key``, and return a DataFrame that reads them."""
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(
        table_name, format="parquet", path=_get_table_location(spark, path), **options
    )
    return _create_detached_scan(spark, table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` in any session, restoring its bucketing metadata."""
    table_name = f"scratch_{uuid.uuid4().hex}"
    location = (
        _get_table_location(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    return _create_detached_scan(spark, table_name)


def _get_table_location(spark: SparkSession, path: str) -> str:
    # Qualify the path, since Spark resolves relative table locations against the warehouse.
    return resolve_hadoop_path(spark, path)[1].toString()


def _create_detached_scan(spark: SparkSession, table_name: str) -> DataFrame:
    table_df = spark.table(table_name)
    # The resolved plan retains the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return table_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_tables.pop(df, None):
            _remove_scratch_dir(df.sparkSession, scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
