"""Per-ticker summaries of the processed table: trend, anomaly statistics and coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, row_number

from tickframe.functions.columns import alias_expressions
from tickframe.functions.labels import ANOMALY_TYPES
from tickframe.operators.trends import analyze_trends
from tickframe.schema import TREND_SCHEMA
from tickframe.series import DAILY, SeriesSpec

RECENT_ANOMALIES = 5

# Columns a summary requires in addition to the anomaly detector's features and output.
SUMMARY_INPUTS = ("close", "ret_20d", "momentum")

SUMMARY_COVERAGE_EXPRS = (
    "rows AS row_count",
    "date_range.start AS start_date",
    "date_range.end AS end_date",
)
SUMMARY_DIGEST_EXPRS = (
    "trend.signal AS signal",
    "trend.regime AS regime",
    "trend.annual_slope_pct AS annual_slope_pct",
    "anomalies.total AS anomaly_count",
)

ANOMALY_TOTAL_AGGS = {
    "anomaly_total": "count_if(is_anomaly)",
    "pct_of_days": "round(100 * count_if(is_anomaly) / count(*), 1)",
}


def _type_counts_expr() -> str:
    """Build a SQL aggregate mapping each observed anomaly type to its count, most frequent first."""
    counts = ", ".join(
        f"struct(-count_if(anomaly_type = '{name}') AS negated, '{name}' AS name)"
        for name in ANOMALY_TYPES
    )
    nonzero_counts = f"filter(sort_array(array({counts})), kind -> kind.negated < 0)"
    return f"map_from_entries(transform({nonzero_counts}, kind -> (kind.name, -kind.negated)))"


def compute_anomaly_stats(processed: DataFrame) -> DataFrame:
    """Compute the row count, anomaly count and anomaly percentage per ticker."""
    return processed.groupBy("ticker").agg(
        count("*").alias("row_count"), *alias_expressions(ANOMALY_TOTAL_AGGS)
    )


def count_anomalies_by_type(processed: DataFrame) -> DataFrame:
    """Return the count, display label and frequency rank per ticker and observed anomaly type."""
    counts = processed.groupBy("ticker").agg(
        *alias_expressions({"by_type": _type_counts_expr(), **ANOMALY_TOTAL_AGGS})
    )
    exploded = counts.selectExpr(
        "*", "posexplode(by_type) AS (index, anomaly_type, occurrences)"
    )
    return exploded.selectExpr(
        "ticker",
        "anomaly_type",
        "upper(replace(anomaly_type, '_', ' ')) AS label",
        "occurrences",
        "index + 1 AS position",
        *ANOMALY_TOTAL_AGGS,
    )


def get_recent_anomalies(
    processed: DataFrame, limit: int = RECENT_ANOMALIES
) -> DataFrame:
    """Return each ticker's latest anomalies, with ``position`` 1 for the most recent."""
    position = row_number().over(DAILY.newest_first)
    anomalies = processed.filter("is_anomaly").withColumn("position", position)
    return anomalies.filter(f"position <= {limit}")


def build_ticker_summary(processed: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Build one nested record per series: ``trend``, ``anomalies``, ``rows`` and ``date_range``.

    All fields come from a single aggregation, so the input is scanned once and needs no join.
    """
    anomaly_dates_desc = (
        f"sort_array(collect_list({series.time}) FILTER (WHERE is_anomaly), false)"
    )
    anomaly_aggs = {
        **ANOMALY_TOTAL_AGGS,
        "by_type": _type_counts_expr(),
        "recent_anomaly_dates": f"reverse(slice({anomaly_dates_desc}, 1, {RECENT_ANOMALIES}))",
    }
    return analyze_trends(
        series.spread(processed), series, extra=anomaly_aggs
    ).selectExpr(
        *series.keys,
        f"struct({', '.join(TREND_SCHEMA.names)}) AS trend",
        "struct(anomaly_total AS total, pct_of_days, by_type, recent_anomaly_dates) AS anomalies",
        "row_count AS rows",
        "struct(start_date AS start, end_date AS end) AS date_range",
    )


def extract_summary_trends(summary: DataFrame) -> DataFrame:
    """Extract the trend and coverage fields from nested summaries into a flat table."""
    return summary.selectExpr("ticker", "trend.*", *SUMMARY_COVERAGE_EXPRS)


def flatten_summary(summary: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten nested summaries to one row per ticker, with a column for each anomaly type."""
    return summary.selectExpr(
        "ticker",
        "trend.*",
        *SUMMARY_COVERAGE_EXPRS,
        "anomalies.total AS anomaly_total",
        "anomalies.pct_of_days",
        *(
            f"coalesce(anomalies.by_type['{name}'], 0) AS {name}_days"
            for name in ANOMALY_TYPES
        ),
        "array_join(cast(anomalies.recent_anomaly_dates AS array<string>), ',') "
        "AS recent_anomaly_dates",
        *passthrough_cols,
    )


def build_run_digest(summary: DataFrame) -> DataFrame:
    """Return each summary's key metrics, along with the number of tickers in the run.

    ``summary`` should be materialized, as it is read twice.
    """
    ticker_count = summary.select(count("*")).scalar().alias("tickers_processed")
    return summary.select("ticker", *map(expr, SUMMARY_DIGEST_EXPRS), ticker_count)
