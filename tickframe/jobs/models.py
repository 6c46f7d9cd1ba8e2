"""Train and save anomaly detectors, then reuse them to score new trading days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickframe.operators.anomalies import CONTAMINATION, DEFAULT_FOREST_SETTINGS
from tickframe.operators.detectors import (
    MODEL_SCHEMA,
    fit_detectors,
    score_with_detectors,
)
from tickframe.operators.forest import ForestSettings
from tickframe.schema import TICKER_SCHEMA, build_struct
from tickframe.workspace import (
    get_num_buckets,
    read_bucketed,
    require_path,
    write_bucketed,
)


def train_detectors(
    features: DataFrame,
    model_dir: str,
    contamination: float = CONTAMINATION,
    forest_settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> None:
    """Fit one detector per ticker and write the models to ``<model_dir>/detectors``.

    A forest is far larger than the feature rows it scores, so the models are bucketed by ticker.
    Scoring then shuffles only the feature rows.
    """
    path = f"{model_dir}/detectors"
    num_buckets = get_num_buckets(features.sparkSession)
    models = fit_detectors(features, contamination, forest_settings).withColumn(
        "buckets", lit(num_buckets)
    )
    # The forests are already compressed.
    write_bucketed(
        models, path, "ticker", num_buckets, mode="overwrite", compression="none"
    )


def score_days(features: DataFrame, model_dir: str) -> DataFrame:
    """Score, flag and classify feature rows using the detectors saved under ``model_dir``."""
    spark = features.sparkSession
    path = require_path(spark, f"{model_dir}/detectors", "trained detectors")
    schema = build_struct(TICKER_SCHEMA, MODEL_SCHEMA)
    metadata = spark.read.schema("buckets int").parquet(path).first()
    if metadata and metadata.buckets:
        models = read_bucketed(spark, path, schema, "ticker", metadata.buckets)
    else:
        models = spark.read.schema(schema).parquet(path)
    return score_with_detectors(features, models)
