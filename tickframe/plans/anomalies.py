"""Queries that score, flag and classify anomalies in daily bars, hourly bars and trades."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.functions.labels import type_if_flagged
from tickframe.jobs import models
from tickframe.operators import anomalies, detectors, market, trades
from tickframe.operators.features import add_window_features
from tickframe.plans import inputs
from tickframe.schema import DETECTOR_FEATURES
from tickframe.series import INTRADAY
from tickframe.workspace import materialize_bucketed, create_scratch_dir

EXPLANATORY_FEATURES = ("ret_1d", "vol_zscore", "rsi")
ANOMALY_RESULT_COLUMNS = ("score", "cutoff", "is_anomaly", "anomaly_type")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the seven detector features per ticker."""
    scaled_df = anomalies.standardize(inputs.load_detector_features(spark, data_dir))
    return scaled_df.drop(*DETECTOR_FEATURES)


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores with one isolation forest per ticker."""
    scored_df = anomalies.add_isolation_score(
        inputs.load_detector_features(spark, data_dir)
    )
    return scored_df.select("ticker", "date", "score")


def contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of each ticker's days by absolute return."""
    returns_df = add_window_features(inputs.bars(spark, data_dir, "close"), "ret_1d")
    scored_df = returns_df.selectExpr("ticker", "date", "abs(ret_1d) AS score")
    return anomalies.flag_top_fraction(scored_df.filter("score IS NOT NULL"))


def classify_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly type each day would be assigned if a detector flagged it."""
    type_col = type_if_flagged().alias("type_if_flagged")
    return inputs.load_window_features(spark, data_dir).select(
        "ticker", "date", *EXPLANATORY_FEATURES, type_col
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table: every feature row with its anomaly score, flag and type."""
    return inputs.load_processed(spark, data_dir)


def score_new_days(
    spark: SparkSession,
    data_dir: str,
    split_date: datetime.date = datetime.date(2025, 10, 1),
) -> DataFrame:
    """Train and save detectors on the days before ``split_date``, then score the remaining days."""
    features_df = materialize_bucketed(
        inputs.load_detector_features(spark, data_dir), "features", "ticker"
    )
    is_new = col("date") >= split_date
    model_dir = create_scratch_dir(spark, "models")
    models.train_detectors(features_df.filter(~is_new), model_dir)
    scored_df = models.score_days(features_df.filter(is_new), model_dir)
    return scored_df.select(
        "ticker", "date", *EXPLANATORY_FEATURES, *ANOMALY_RESULT_COLUMNS
    )


def walk_forward_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies without look-ahead bias by refitting each year on prior years."""
    scored_df = detectors.detect_walk_forward_anomalies(
        inputs.load_detector_features(spark, data_dir)
    )
    return scored_df.select("ticker", "date", "training_rows", *ANOMALY_RESULT_COLUMNS)


def pooled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies with a single detector fitted across all tickers."""
    scored_df = detectors.detect_pooled_anomalies(
        inputs.load_detector_features(spark, data_dir)
    )
    return scored_df.select("ticker", "date", *ANOMALY_RESULT_COLUMNS)


def intraday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in hourly bars aggregated from trades."""
    hourly_bars_df = inputs.load_hourly_bars(spark, data_dir)
    return anomalies.process_bars(hourly_bars_df, series=INTRADAY, only=()).select(
        "ticker",
        "bar_start",
        *EXPLANATORY_FEATURES,
        "anomaly_score",
        "is_anomaly",
        "anomaly_type"
    )


def shared_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged tickers per date to distinguish market-wide from ticker-specific events."""
    return market.summarize_anomalies_by_date(
        inputs.load_anomaly_flags(spark, data_dir)
    )


def approx_contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's cutoff for the top 5% of trades by value."""
    return trades.estimate_large_trade_cutoffs(inputs.load_trades(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly market-wide quantiles of the detector features for drift monitoring."""
    return market.estimate_feature_quantiles(
        inputs.load_detector_features(spark, data_dir)
    )
