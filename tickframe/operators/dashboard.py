"""Datasets for the dashboard's charts, lists and cards. Rendering is left to the client."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tickframe.functions import labels
from tickframe.functions.numbers import round_half_up
from tickframe.operators.summary import (
    SUMMARY_COVERAGE_EXPRS,
    flatten_summary,
    get_recent_anomalies,
)
from tickframe.schema import CHART_POINT_SCHEMA, COVERAGE_SCHEMA
from tickframe.series import DAILY, SeriesSpec
from tickframe.session import estimate_num_partitions

CHART_ROWS = 60


def build_chart_points(
    processed_df: DataFrame, num_rows: int = CHART_ROWS, series: SeriesSpec = DAILY
) -> DataFrame:
    """Return each ticker's latest ``num_rows`` rows as chart points, rounded for display."""
    return series.last_rows(processed_df, num_rows).selectExpr(
        *series.keys,
        "date",
        "round(close, 2) AS close",
        "round(ret_1d, 4) AS ret1d",
        "round(rsi, 1) AS rsi",
        "round(vol_10d, 4) AS vol10d",
        "is_anomaly AS anomaly",
        "anomaly_type AS type",
    )


def nest_chart(points_df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Collect each ticker's chart points into a ``points`` array, oldest first."""
    sorted_points = sort_array(collect_list(struct(*CHART_POINT_SCHEMA.names)))
    return points_df.groupBy(*series.keys).agg(sorted_points.alias("points"))


def unnest_chart(charts_df: DataFrame) -> DataFrame:
    """Explode ``points`` into one row per chart point, with its 1-based array ``position``."""
    exploded_df = charts_df.selectExpr("ticker", "posexplode(points) AS (index, point)")
    return exploded_df.selectExpr("ticker", "point.*", "index + 1 AS position")


def build_chart_overlays(points_df: DataFrame) -> DataFrame:
    """Return the series to plot: price with anomaly markers, RSI with bands, and volatility in percent."""
    return points_df.select(
        "ticker",
        "date",
        "close",
        expr("if(anomaly, close, NULL) AS anomaly_marker"),
        "rsi",
        lit(labels.RSI_OVERBOUGHT).alias("rsi_upper"),
        lit(labels.RSI_OVERSOLD).alias("rsi_lower"),
        round_half_up("100 * vol10d", 3).alias("volatility_pct"),
    )


def build_portfolio_overview(trends_df: DataFrame) -> DataFrame:
    """Return each ticker's price, trend direction, RSI zone and signal."""
    return trends_df.select(
        "ticker",
        "current_price",
        "annual_slope_pct",
        expr("if(annual_slope_pct >= 0, 'up', 'down') AS direction"),
        "rsi",
        labels.rsi_zone().alias("rsi_zone"),
        "signal",
    )


def get_recent_anomaly_events(
    processed_df: DataFrame, chart_rows: int = CHART_ROWS
) -> DataFrame:
    """Return each ticker's latest anomalies, newest first, with their actual and displayed types.

    A client that has only the chart data cannot look up the type of an anomaly older than the
    chart window, so it displays that anomaly as unexplained.
    """
    in_chart = row_number().over(DAILY.newest_first) <= chart_rows
    return get_recent_anomalies(
        processed_df.withColumn("in_chart", in_chart)
    ).selectExpr(
        "ticker",
        "position",
        "date",
        "anomaly_type",
        "in_chart",
        f"if(in_chart, anomaly_type, '{labels.FALLBACK_ANOMALY_TYPE}') AS shown_type",
    )


def build_dashboard_records(summary_df: DataFrame, charts_df: DataFrame) -> DataFrame:
    """Add chart ``points`` and ``recent_events`` (newest first) to each ticker's nested summary.

    An event takes its type from the matching flagged chart point and defaults to unexplained.
    The join's partition count scales with the input size to keep each task's sort bounded.
    """
    num_partitions = estimate_num_partitions(summary_df.join(charts_df, "ticker"))
    summary_df, charts_df = (
        df.repartition(num_partitions, "ticker") for df in (summary_df, charts_df)
    )
    flagged_point_sql = (
        "get(filter(points, point -> point.anomaly AND point.date = day), 0)"
    )
    event_sql = f"struct(day AS date, coalesce({flagged_point_sql}.type, '{labels.FALLBACK_ANOMALY_TYPE}') AS type)"
    sorted_dates_sql = (
        "sort_array(coalesce(anomalies.recent_anomaly_dates, array()), false)"
    )
    return summary_df.join(charts_df, "ticker", "left").withColumns(
        {
            "points": coalesce("points", array()),
            "recent_events": expr(f"transform({sorted_dates_sql}, day -> {event_sql})"),
        }
    )


def build_dashboard_cards(records_df: DataFrame) -> DataFrame:
    """Return the key metrics displayed at the top of each ticker's page."""
    return records_df.select(
        "ticker",
        "trend.signal",
        "trend.bullish_factors",
        "trend.regime",
        "trend.current_price",
        "trend.annual_slope_pct",
        "trend.r2",
        "trend.rsi",
        labels.rsi_zone("trend.rsi").alias("rsi_zone"),
        "trend.support",
        "trend.resistance",
        *map(expr, SUMMARY_COVERAGE_EXPRS),
        col("anomalies.total").alias("anomaly_total"),
        "anomalies.pct_of_days",
        expr("bigint(size(points)) AS chart_points"),
        expr("bigint(size(filter(points, point -> point.anomaly))) AS chart_anomalies"),
    )


def build_dashboard_details(records_df: DataFrame) -> DataFrame:
    """Return each ticker's key metrics, anomaly days by type, recent events and count of displayed factors met."""
    factor_count_sql = " + ".join(
        f"bigint(({condition}) IS TRUE)" for condition in labels.DISPLAYED_CONDITIONS
    )
    events_sql = (
        "transform(recent_events, event -> concat(event.date, ':', event.type))"
    )
    return flatten_summary(records_df, "points", "recent_events").selectExpr(
        "ticker",
        "signal",
        "bullish_factors",
        "regime",
        "current_price",
        "annual_slope_pct",
        "r2",
        "rsi",
        "support",
        "resistance",
        *COVERAGE_SCHEMA.names,
        "anomaly_total",
        "pct_of_days",
        *(f"{name}_days" for name in labels.ANOMALY_TYPES),
        "bigint(size(points)) AS chart_points",
        f"array_join({events_sql}, ',') AS recent_events",
        f"{factor_count_sql} AS shown_factors",
    )
