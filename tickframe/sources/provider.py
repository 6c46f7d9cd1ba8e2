"""Fetch price histories from a market data provider, with retries."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickframe.functions.dates import (
    CALENDAR_INTERVALS,
    DEFAULT_PERIOD,
    period_months,
    trading_date_sql,
)
from tickframe.operators.bars import (
    add_trading_date,
    deduplicate_daily_bars,
    union_tickers,
)
from tickframe.schema import (
    BAR_VALUES_SCHEMA,
    LONG,
    RESPONSE_BAR_SCHEMA,
    STRING,
    build_struct,
)
from tickframe.workspace import materialize

MAX_ATTEMPTS = 3

# Fetched bars are keyed by date, so intraday intervals are not supported.
DEFAULT_INTERVAL = "1d"
INTERVALS = (DEFAULT_INTERVAL, *CALENDAR_INTERVALS)

RESPONSE_SCHEMA = build_struct(
    ticker=STRING, reply_id=LONG, error=STRING, bars=ArrayType(RESPONSE_BAR_SCHEMA)
)


class Provider(Protocol):
    """A source of ticker price histories."""

    def ask(
        self, tickers: DataFrame, max_attempts: int, period: str, interval: str
    ) -> DataFrame:
        """Return a ``RESPONSE_SCHEMA`` row per ticker and ``attempt``, from 1 to ``max_attempts``.

        A missing row counts as a failed attempt. Rows after a ticker's first success are ignored.
        """


def validate_interval(interval: str) -> str:
    """Return ``interval`` if it is supported, otherwise raise ``ValueError``."""
    if interval not in INTERVALS:
        raise ValueError(
            f"Unknown interval {interval!r}; choose from {', '.join(INTERVALS)}"
        )
    return interval


def is_valid_response() -> Column:
    """Return a predicate for responses with no error and at least one bar with a valid date."""
    has_valid_date = f"{trading_date_sql('entry.bar_time')} IS NOT NULL"
    return expr(f"(error IS NULL AND exists(bars, entry -> {has_valid_date})) IS TRUE")


@dataclass(frozen=True)
class RecordedProvider:
    """Replays each ticker's recorded responses in ``reply_id`` order, one per attempt.

    The period and interval are fixed by the recording, and there is no backoff between attempts.
    """

    replies: DataFrame

    def ask(
        self, tickers: DataFrame, max_attempts: int, period: str, interval: str
    ) -> DataFrame:
        attempt = row_number().over(Window.partitionBy("ticker").orderBy("reply_id"))
        attempts_df = self.replies.select(
            *RESPONSE_SCHEMA.names, attempt.alias("attempt")
        )
        # The limit applies before the shuffle, so tickers with many responses do not cause skew.
        return attempts_df.where(f"attempt <= {max_attempts}").join(tickers, "ticker")


@dataclass(frozen=True)
class LiveProvider:
    """Calls ``download(ticker, period, interval)`` on the executors.

    ``download`` returns a pandas DataFrame with a ``Date`` column or index and the other raw CSV
    columns, or raises. ``connections`` limits the number of concurrent calls. Failed tickers are
    retried together after a backoff on the driver, so no task sleeps. Responses are materialized
    after each attempt, so losing an executor does not repeat completed attempts.
    """

    download: Callable[[str, str, str], pd.DataFrame]
    connections: int | None = None
    pause: Callable[[float], None] = time.sleep

    def ask(
        self, tickers: DataFrame, max_attempts: int, period: str, interval: str
    ) -> DataFrame:
        response_dfs, pending_df = [], tickers
        for attempt in range(1, max_attempts + 1):
            response_df = materialize(
                self._call(pending_df, period, interval), "provider-answers"
            )
            response_dfs.append(response_df.withColumn("attempt", lit(attempt)))
            pending_df = response_df.where(~is_valid_response())
            if attempt == max_attempts or pending_df.isEmpty():
                break
            self.pause(2 ** (attempt - 1))
        return union_tickers(*response_dfs)

    def _call(self, tickers: DataFrame, period: str, interval: str) -> DataFrame:
        download = self.download

        def fetch_ticker(ticker: str) -> pa.RecordBatch:
            try:
                return _build_response_batch(
                    ticker, bars=_to_bar_records(download(ticker, period, interval))
                )
            except Exception as error:
                return _build_response_batch(
                    ticker, error=f"{type(error).__name__}: {error}"
                )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(fetch_ticker, batch["ticker"].to_pylist())

        num_partitions = (
            self.connections or tickers.sparkSession.sparkContext.defaultParallelism
        )
        return (
            tickers.select("ticker")
            .repartition(num_partitions, "ticker")
            .mapInArrow(fetch_partition, RESPONSE_SCHEMA)
        )


def _build_response_batch(ticker: str, **fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"ticker": ticker, **fields}], to_arrow_schema(RESPONSE_SCHEMA)
    )


def _to_bar_records(history_pdf: pd.DataFrame) -> list[dict]:
    """Convert a downloaded history to bar records, using the first level of MultiIndex columns."""
    columns = [
        str(name).lower().replace(" ", "_")
        for name in history_pdf.columns.get_level_values(0)
    ]
    flat_pdf = history_pdf.set_axis(columns, axis="columns")
    bar_times = flat_pdf["date"] if "date" in flat_pdf else flat_pdf.index
    values_pdf = flat_pdf.reindex(columns=BAR_VALUES_SCHEMA.names).apply(
        pd.to_numeric, errors="coerce"
    )
    volume = values_pdf["volume"].where(values_pdf["volume"] % 1 == 0).astype("Int64")
    return values_pdf.assign(bar_time=list(map(str, bar_times)), volume=volume).to_dict(
        "records"
    )


def fetch_histories(
    tickers: DataFrame,
    provider: Provider,
    period: str = DEFAULT_PERIOD,
    interval: str = DEFAULT_INTERVAL,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch each ticker's history, trying up to ``max_attempts`` times for a valid response.

    Returns one row per ticker with ``status``, ``attempts`` and either the valid response's
    ``reply_id`` and ``bars`` or the last ``error``. A failed ticker does not affect the others.
    """
    period_months(period)
    validate_interval(interval)
    responses_df = provider.ask(tickers, max_attempts, period, interval).withColumn(
        "usable", is_valid_response()
    )
    priority_window = Window.partitionBy("ticker").orderBy(
        desc("usable"), expr("if(usable, attempt, -attempt)")
    )
    outcomes_df = responses_df.withColumn(
        "place", row_number().over(priority_window)
    ).where("place = 1")
    return tickers.join(outcomes_df, "ticker", "left").selectExpr(
        "ticker",
        "if(usable, 'ok', 'failed') AS status",
        f"if(usable, attempt, {max_attempts}) AS attempts",
        "if(usable, reply_id, NULL) AS reply_id",
        "if(usable, NULL, coalesce(error, 'no dated bars')) AS error",
        "if(usable, bars, NULL) AS bars",
    )


def extract_fetched_bars(histories_df: DataFrame) -> DataFrame:
    """Explode the fetched bars and deduplicate by ticker and date, keeping the last entry."""
    exploded_df = histories_df.selectExpr(
        "ticker", "posexplode(bars) AS (index, entry)"
    )
    return deduplicate_daily_bars(
        add_trading_date(exploded_df.select("ticker", "index", "entry.*")), "index"
    )


def build_fetch_report(histories_df: DataFrame) -> DataFrame:
    """Report each ticker's fetch status, total backoff in seconds and date coverage."""
    dates_sql = f"transform(coalesce(bars, array()), entry -> {trading_date_sql('entry.bar_time')})"
    return histories_df.selectExpr(
        "*", f"array_distinct(array_compact({dates_sql})) AS days"
    ).selectExpr(
        "ticker",
        "status",
        "attempts",
        "shiftleft(1, attempts - 1) - 1 AS wait_seconds",
        "reply_id",
        "bigint(size(days)) AS row_count",
        "array_min(days) AS start_date",
        "array_max(days) AS end_date",
    )
