"""Queries that fetch, cache and audit price history for watchlist tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickframe.jobs import ingest
from tickframe.plans import inputs
from tickframe.sources.cache import TableCache
from tickframe.sources.provider import fetch_histories, build_fetch_report
from tickframe.sources.raw_csv import parse_raw_files
from tickframe.sources.tables import read_table
from tickframe.workspace import cached, create_scratch_dir


def build_raw_file_cache(spark: SparkSession, data_dir: str) -> TableCache:
    """Create a writable cache populated with the bars from all raw files."""
    cache = TableCache(spark, create_scratch_dir(spark, "cache"))
    with cached(parse_raw_files(read_table(spark, data_dir, "raw_files"))) as bars_df:
        cache.refresh(bars_df)
    return cache


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and the loaded and rejected row counts for each cached raw file."""
    files_df = read_table(spark, data_dir, "raw_files")
    return ingest.audit_cache(files_df, create_scratch_dir(spark, "audit"))


def fetch_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each watchlist ticker with up to three attempts and report the outcome."""
    tickers_df = inputs.load_watchlist_tickers(spark, data_dir)
    provider = inputs.provider(spark, data_dir)
    return build_fetch_report(fetch_histories(tickers_df, provider))


def ingest_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each watchlist ticker's history from the provider, falling back to the cache."""
    tickers_df = inputs.load_watchlist_tickers(spark, data_dir)
    provider = inputs.provider(spark, data_dir)
    return ingest.load_live_first(
        tickers_df, provider, build_raw_file_cache(spark, data_dir)
    ).bars


def load_files_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each watchlist ticker's history from its raw file, falling back to one provider call."""
    tickers_df = inputs.load_watchlist_tickers(spark, data_dir)
    provider = inputs.provider(spark, data_dir)
    file_bars_df = parse_raw_files(read_table(spark, data_dir, "raw_files"), tickers_df)
    return ingest.load_files_first(tickers_df, file_bars_df, provider).bars


def refresh_raw_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cache and return its contents, with ``refreshed`` true for replaced tickers."""
    tickers_df = inputs.load_watchlist_tickers(spark, data_dir)
    provider = inputs.provider(spark, data_dir)
    cache = build_raw_file_cache(spark, data_dir)
    fetched_df = ingest.refresh_cache(tickers_df, provider, cache).bars
    refreshed_tickers_df = fetched_df.select(
        "ticker", lit(True).alias("refreshed")
    ).distinct()
    return (
        cache.read()
        .join(refreshed_tickers_df, "ticker", "left")
        .fillna(False, ["refreshed"])
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cached files with delivered bars for staleness and mismatched closes or signals."""
    file_bars_df = parse_raw_files(read_table(spark, data_dir, "raw_files"))
    output_dir = create_scratch_dir(spark, "reconciliation")
    return ingest.reconcile_sources(
        file_bars_df, inputs.bars(spark, data_dir), output_dir
    )
