"""Reconcile bars from two sources: cached files and deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull

from tickframe.operators.features import build_trend_features
from tickframe.operators.trends import analyze_trends
from tickframe.schema import OHLCV
from tickframe.series import SeriesSpec

# Maximum absolute difference for two close prices to count as a match.
CLOSE_TOLERANCE = 0.01

PER_SOURCE = SeriesSpec(keys=("ticker", "from_file"))


def union_sources(file_bars: DataFrame, delivered_bars: DataFrame) -> DataFrame:
    """Union the cleaned bars from both sources, adding a ``from_file`` flag."""
    columns = ("ticker", "date", *OHLCV)
    tagged_file_bars = file_bars.selectExpr(*columns, "true AS from_file")
    return tagged_file_bars.union(delivered_bars.selectExpr(*columns, "false"))


def compare_daily_closes(
    combined_bars: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Return each source's presence and close per ticker and date, flagging mismatches in ``differ``."""
    daily = combined_bars.groupBy("ticker", "date").agg(
        expr("bool_or(from_file) AS in_file"),
        expr("bool_or(NOT from_file) AS delivered"),
        expr("max(close) FILTER (WHERE from_file) AS file_close"),
        expr("max(close) FILTER (WHERE NOT from_file) AS delivered_close"),
    )
    exceeds_tolerance = F.abs(col("file_close") - col("delivered_close")) > tolerance
    null_mismatch = isnull("file_close") != isnull("delivered_close")
    in_both = col("in_file") & col("delivered")
    return daily.withColumn(
        "differ", in_both & coalesce(exceeds_tolerance, null_mismatch)
    )


def reconcile_sources(
    combined_bars: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Compare date coverage, closes and signals between the two sources for each ticker."""
    file_end = expr("max(if(in_file, date, NULL))").over(Window.partitionBy("ticker"))
    daily = compare_daily_closes(
        combined_bars.repartition("ticker"), tolerance
    ).withColumn("file_end", file_end)
    counts = daily.groupBy("ticker").agg(
        expr("count_if(in_file AND delivered) AS shared_dates"),
        expr("count_if(NOT delivered) AS file_only_dates"),
        expr("count_if(NOT in_file) AS delivered_only_dates"),
        expr("sum(bigint(date > file_end)) AS bars_behind"),
        expr("count_if(differ) AS differing_closes"),
    )
    trends = analyze_trends(build_trend_features(combined_bars, PER_SOURCE), PER_SOURCE)
    signals = trends.groupBy("ticker").agg(
        expr("max(signal) FILTER (WHERE from_file) AS file_signal"),
        expr("max(signal) FILTER (WHERE NOT from_file) AS delivered_signal"),
    )
    return counts.join(signals, "ticker", "left")
