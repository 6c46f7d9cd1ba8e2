"""Daily and monthly market-wide aggregations across all tickers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tickframe.functions import labels
from tickframe.functions.dates import month_label
from tickframe.operators.quantiles import exact_quantile
from tickframe.operators.reports import IS_CROSSOVER, add_previous_macd
from tickframe.operators.trades import SKETCH_ACCURACY
from tickframe.schema import DETECTOR_FEATURES
from tickframe.workspace import materialize

BREADTH_CONDITIONS = {
    "bull_count": f"ret_20d > {labels.REGIME_THRESHOLD}",
    "bear_count": f"ret_20d < -{labels.REGIME_THRESHOLD}",
    "overbought_count": f"rsi > {labels.RSI_OVERBOUGHT}",
    "oversold_count": f"rsi < {labels.RSI_OVERSOLD}",
    "above_sma50_count": "price_vs_sma50 > 0",
    "crossover_count": IS_CROSSOVER,
}

DRIFT_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_market_breadth(features_df: DataFrame) -> DataFrame:
    """Return the ticker count for each breadth condition and the exact median return, per date."""
    flags_df = add_previous_macd(features_df).selectExpr(
        "date",
        "ret_1d",
        *(f"{condition} AS {name}" for name, condition in BREADTH_CONDITIONS.items()),
    )
    flags_df = materialize(flags_df, "breadth")
    counts_df = flags_df.groupBy("date").agg(
        count("*").alias("ticker_count"),
        *(count_if(name).alias(name) for name in BREADTH_CONDITIONS),
    )
    medians_df = exact_quantile(flags_df, "ret_1d", 0.5, ["date"])
    return counts_df.join(
        medians_df.withColumnRenamed("quantile", "median_ret_1d"), "date"
    )


def summarize_anomalies_by_date(processed_df: DataFrame) -> DataFrame:
    """Count flagged tickers per date, overall and by price direction, and find the highest-scoring one."""
    top_anomaly_sql = "min(struct(-anomaly_score, ticker)) FILTER (WHERE is_anomaly)"
    return processed_df.groupBy("date").agg(
        count("*").alias("ticker_count"),
        count_if("is_anomaly").alias("flagged_tickers"),
        expr("count_if(is_anomaly) / count(*) AS flagged_share"),
        expr("count_if(is_anomaly AND ret_1d > 0) AS flagged_up"),
        expr("count_if(is_anomaly AND ret_1d < 0) AS flagged_down"),
        expr(f"({top_anomaly_sql}).ticker AS top_ticker"),
    )


def estimate_feature_quantiles(features_df: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of each detector feature using mergeable sketches."""
    probabilities_sql = ", ".join(map(str, DRIFT_QUANTILES.values()))
    quantile_exprs = [
        expr(
            f"percentile_approx({name}, array({probabilities_sql}), {SKETCH_ACCURACY}) AS {name}"
        )
        for name in DETECTOR_FEATURES
    ]
    monthly_df = features_df.groupBy(month_label("date").alias("month")).agg(
        count("*").alias("row_count"), *quantile_exprs
    )
    return monthly_df.unpivot(
        ["month", "row_count"], None, "feature", "estimates"
    ).selectExpr(
        "month",
        "feature",
        "row_count",
        *(
            f"estimates[{index}] AS {name}"
            for index, name in enumerate(DRIFT_QUANTILES)
        ),
    )
