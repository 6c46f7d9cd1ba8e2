"""Input tables, each stored as a Parquet dataset in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickframe import schema

TABLE_SCHEMAS = {
    "daily_bars": schema.DELIVERY_SCHEMA,
    "trades": schema.TRADE_SCHEMA,
    "raw_files": schema.RAW_FILE_SCHEMA,
    "provider_replies": schema.PROVIDER_RESPONSE_SCHEMA,
    "watchlist": schema.WATCHLIST_ENTRY_SCHEMA,
    "run_requests": schema.RUN_REQUEST_SCHEMA,
    "default_tickers": schema.TICKER_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
