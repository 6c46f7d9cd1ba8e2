"""Resample trades or daily bars into OHLCV bars at other intervals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from tickframe.functions.dates import CALENDAR_INTERVALS, bucket_start, interval_minutes


def aggregate_trades_to_bars(trades: DataFrame, interval: str) -> DataFrame:
    """Aggregate cleaned trades into OHLCV bars at the given interval."""
    return _cast_volume_to_long(_aggregate_trades_exact(trades, interval))


def _exact_sum(column: str) -> Column:
    return F.sum(col(column).cast("decimal(38, 0)"))


def _cast_volume_to_long(bars: DataFrame) -> DataFrame:
    """Cast the exact decimal volume totals to bigint, returning null on overflow."""
    return bars.withColumn("volume", col("volume").try_cast("bigint"))


def _aggregate_trades_exact(trades: DataFrame, interval: str) -> DataFrame:
    bar_start = bucket_start("traded_at", interval_minutes(interval))
    sort_key = struct("traded_at", "trade_id")
    return trades.groupBy("ticker", bar_start.alias("bar_start")).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        coalesce(_exact_sum("shares"), lit(0)).alias("volume"),
        count("*").alias("trade_count"),
    )


def _bar_rollup_aggs(time_col: str) -> list[Column]:
    """Return aggregate expressions that roll consecutive bars up into one, ignoring nulls."""
    return [
        expr(f"min_by(open, {time_col}) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr(f"max_by(close, {time_col}) FILTER (WHERE close IS NOT NULL) AS close"),
        _exact_sum("volume").alias("volume"),
    ]


def _explode_intervals(bars: DataFrame, sizes: dict[str, int | str]) -> DataFrame:
    """Explode each bar into one row per ``bar_interval``, with that interval's ``_size``."""
    interval_map = create_map(*(lit(item) for pair in sizes.items() for item in pair))
    return bars.select("*", explode(interval_map).alias("bar_interval", "_size"))


def resample_trades(
    trades: DataFrame, intervals: Sequence[str] = ("5m", "1h", "1d")
) -> DataFrame:
    """Resample cleaned trades into bars at multiple intervals.

    Trades are pre-aggregated once at the greatest common divisor of the intervals, so only
    those base bars are replicated per interval.
    """
    minutes = {interval: interval_minutes(interval) for interval in intervals}
    base_bars = _aggregate_trades_exact(trades, f"{math.gcd(*minutes.values())}m")
    exploded = _explode_intervals(
        base_bars.withColumnRenamed("bar_start", "_start"), minutes
    )
    bar_start = bucket_start("_start", "_size").alias("bar_start")
    resampled = exploded.groupBy("ticker", "bar_interval", bar_start).agg(
        *_bar_rollup_aggs("_start"), F.sum("trade_count").alias("trade_count")
    )
    return _cast_volume_to_long(resampled)


def resample_daily_bars(
    bars: DataFrame, intervals: Sequence[str] = ("1wk", "1mo")
) -> DataFrame:
    """Roll daily bars up into calendar weeks (starting Monday), months or quarters."""
    if unknown := sorted(set(intervals) - set(CALENDAR_INTERVALS)):
        raise ValueError(
            f"Unknown intervals {unknown}; choose from {list(CALENDAR_INTERVALS)}"
        )
    exploded = _explode_intervals(
        bars, {name: CALENDAR_INTERVALS[name] for name in intervals}
    )
    resampled = exploded.groupBy(
        "ticker", "bar_interval", expr("trunc(date, _size) AS bar_start")
    ).agg(*_bar_rollup_aggs("date"), count("*").alias("day_count"))
    return _cast_volume_to_long(resampled)
