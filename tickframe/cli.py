"""The command line: ``python -m tickframe <job> ...``."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.dates import DEFAULT_PERIOD, PERIOD_MONTHS
from tickframe.jobs import reporting, runs, scheduled
from tickframe.jobs.ingest import NoMarketDataError, ingest_bars, reconcile_sources
from tickframe.jobs.scheduled_publish import publish_requests
from tickframe.operators.bars import normalize_bars
from tickframe.schema import DELIVERY_SCHEMA
from tickframe.session import build_session
from tickframe.sources.cache import FolderCache, TableCache
from tickframe.sources.provider import DEFAULT_INTERVAL, INTERVALS, LiveProvider
from tickframe.sources.raw_csv import scan_raw_csv
from tickframe.streaming import arrivals, bars
from tickframe.streaming.raw_files import LandingFileSignalJob, RawFileSignals
from tickframe.streaming.trades import TradeBars

type Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

DEFAULT_PROVIDER = "tickframe.sources.yahoo:download"

STREAMS = {
    "bars": (arrivals.arriving_bars, bars.BarUpsert),
    "trends": (arrivals.arriving_bars, bars.trend_refresh),
    "anomalies": (arrivals.arriving_bars, bars.anomaly_refresh),
    "crossovers": (arrivals.arriving_bars, bars.crossover_refresh),
    "trade-bars": (arrivals.arriving_trades, TradeBars),
    "raw-bundles": (arrivals.arriving_raw_bundles, RawFileSignals),
}


def _read_deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(options.bars)


def _resolve_tickers(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | Sequence[str] | None:
    return (
        spark.read.parquet(options.watchlist) if options.watchlist else options.tickers
    )


def _provider(name: str) -> LiveProvider:
    return LiveProvider(pkgutil.resolve_name(name))


def _get_bucket_options(options: argparse.Namespace) -> dict[str, int]:
    return {"buckets": options.buckets} if options.buckets else {}


def _get_cache_factory(options: argparse.Namespace) -> Callable:
    return (
        FolderCache
        if options.cache_format == "csv"
        else partial(TableCache, **_get_bucket_options(options))
    )


def history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Analyse a table of delivered bars."""
    deliveries = _read_deliveries(spark, options)
    tickers = _resolve_tickers(spark, options)
    return runs.run_history(
        deliveries, tickers, options.period, options.output, options.publish
    )


def live(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch histories, fall back to the cache, and analyse them."""
    tickers = _resolve_tickers(spark, options)
    cache = _get_cache_factory(options)(spark, options.cache)
    return runs.run_live(
        spark,
        tickers,
        options.provider,
        cache,
        options.period,
        options.output,
        options.publish,
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch bars of any interval into the cache, or fall back to it."""
    request = (
        options.cache,
        options.period,
        options.interval,
        _get_cache_factory(options),
    )
    return ingest_bars(
        spark, _resolve_tickers(spark, options), options.provider, *request
    ).outcomes


def reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare a folder of raw CSV files with the delivered bars."""
    delivered = normalize_bars(_read_deliveries(spark, options))
    return reconcile_sources(
        scan_raw_csv(spark, options.folder), delivered, options.output
    )


def files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Analyse a folder of raw CSV files."""
    tickers = _resolve_tickers(spark, options)
    return runs.run_files(
        spark, tickers, options.folder, options.provider, options.output
    )


def call(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer one scheduled call, with settings from its event and the environment."""
    clean = normalize_bars(_read_deliveries(spark, options))
    publish = partial(publish_requests, root=options.publish)
    serve = partial(
        publish if options.publish else scheduled.serve_requests,
        **_get_bucket_options(options),
    )
    return scheduled.handle_event(
        options.request_id, options.event, clean, options.output, serve=serve
    )


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named report over an export."""
    return reporting.run_report(spark, options.name, options.export, options.results)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard's data from an export."""
    return reporting.dashboard_pages(spark, options.export, options.output)


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a stored table current from the files that land in a folder."""
    landing = (options.landing, options.files_per_batch)
    layout = {} if options.table == "trade-bars" else _get_bucket_options(options)
    if options.table == "raw-files":
        job = LandingFileSignalJob(spark, options.store, *landing, **layout)
        arriving = arrivals.create_trigger_stream(spark)
    else:
        source, make_job = STREAMS[options.table]
        job = make_job(spark, options.store, **layout)
        arriving = source(spark, *landing)
    job.start(arriving, options.every).awaitTermination()
    return job.result()


def _add_ticker_arguments(
    parser: argparse.ArgumentParser, tickers: Sequence[str] | None
) -> None:
    chosen = parser.add_mutually_exclusive_group()
    chosen.add_argument("--tickers", nargs="+", default=tickers, metavar="SYMBOL")
    chosen.add_argument(
        "--watchlist", help="Parquet table with a symbol or ticker column"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickframe")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(required=True)

    def command(job: Job) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        return added

    for_history = command(history)
    for_history.add_argument("bars", help="Parquet table of delivered bars")
    for_history.add_argument("--period", choices=PERIOD_MONTHS)
    _add_ticker_arguments(for_history, None)

    for_live = command(live)
    for_ingest = command(ingest)
    for_files = command(files)
    for run in (for_live, for_ingest):
        run.add_argument("cache", help="folder of the cached histories")
        run.add_argument("--cache-format", choices=("csv", "table"), default="csv")
        run.add_argument("--period", choices=PERIOD_MONTHS, default=DEFAULT_PERIOD)
    for_ingest.add_argument("--interval", choices=INTERVALS, default=DEFAULT_INTERVAL)
    for_files.add_argument("folder", help="folder of <TICKER>_raw.csv files")

    for run in (for_live, for_ingest, for_files):
        provider = None if run is for_files else DEFAULT_PROVIDER
        run.add_argument(
            "--provider", type=_provider, default=provider, metavar="MODULE:FUNCTION"
        )
        _add_ticker_arguments(run, scheduled.DEFAULT_TICKERS)
    for run in (for_history, for_live, for_files):
        run.add_argument("--output", help="folder for the CSV and JSON exports")
    for run in (for_history, for_live):
        run.add_argument(
            "--publish", metavar="DESTINATION", help="folder or URI to publish to"
        )

    for_reconcile = command(reconcile)
    for_reconcile.add_argument("folder", help="folder of <TICKER>_raw.csv files")
    for_reconcile.add_argument("bars", help="Parquet table of delivered bars")
    for_reconcile.add_argument("output", help="folder for the closes that differ")

    for_call = command(call)
    for_call.add_argument("bars", help="Parquet table of delivered bars")
    for_call.add_argument("output", help="folder of the stored answers")
    for_call.add_argument("request_id", type=int)
    for_call.add_argument("--event", type=json.loads, default={}, metavar="JSON")
    for_call.add_argument(
        "--publish", metavar="ROOT", help="folder that holds the destinations"
    )

    for_report = command(report)
    for_report.add_argument("name", choices=reporting.REPORTS)
    for_report.add_argument("export", help="output folder of a run, or an older export")
    for_report.add_argument("results", help="folder for the saved results")

    for_dashboard = command(dashboard)
    for_dashboard.add_argument(
        "export", help="output folder of a run, or an older export"
    )
    for_dashboard.add_argument("--output", help="folder for the combined records")

    for_stream = command(stream)
    for run in (for_live, for_ingest, for_call, for_stream):
        run.add_argument(
            "--buckets", type=int, help="key buckets of a new stored table"
        )
    for_stream.add_argument("table", choices=[*STREAMS, "raw-files"])
    for_stream.add_argument("landing", help="folder in which files arrive")
    for_stream.add_argument(
        "store", help="folder of the stored tables and the checkpoint"
    )
    for_stream.add_argument("--files-per-batch", type=int)
    for_stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name and print the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (FileNotFoundError, NoMarketDataError) as error:
        raise SystemExit(f"tickframe: {error}") from error
    result.show(options.show, truncate=False)
