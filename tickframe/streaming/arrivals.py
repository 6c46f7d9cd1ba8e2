"""Streaming sources for files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickframe.schema import DELIVERY_SCHEMA, RAW_FILE_SCHEMA, TRADE_SCHEMA


def _build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def arriving_bars(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming bars from Parquet files."""
    return _build_stream_reader(spark, DELIVERY_SCHEMA, files_per_batch).parquet(folder)


def arriving_trades(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream individual trades from Parquet files."""
    return _build_stream_reader(spark, TRADE_SCHEMA, files_per_batch).parquet(folder)


def arriving_raw_bundles(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw CSV files stored as Parquet rows, a layout that scales to large file counts."""
    return _build_stream_reader(spark, RAW_FILE_SCHEMA, files_per_batch).parquet(folder)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
