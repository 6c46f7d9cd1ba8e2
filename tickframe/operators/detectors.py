"""Anomaly detectors that score rows outside their training set: persisted, walk-forward and pooled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, year
from pyspark.sql.types import ArrayType, BinaryType

from tickframe.operators.anomalies import (
    CONTAMINATION,
    DEFAULT_FOREST_SETTINGS,
    Detector,
    classify,
    get_cutoff_quantile,
    flag_above_cutoff,
    get_scaled_column_names,
    standardize,
    train_detector,
)
from tickframe.operators.forest import Forest, ForestSettings, fit_forest
from tickframe.operators.per_series import as_matrix, map_series, reduce_series
from tickframe.operators.quantiles import exact_quantile
from tickframe.schema import DETECTOR_FEATURES, DOUBLE, LONG, build_struct
from tickframe.series import DAILY
from tickframe.workspace import materialize, drop_scratch_tables

MODEL_SCHEMA = build_struct(
    training_rows=LONG,
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
    cutoff=DOUBLE,
    forest=BinaryType(),
)


def fit_detectors(
    features_df: DataFrame,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit one model per ticker and return its scaling parameters, serialized forest and cutoff."""
    quantile = get_cutoff_quantile(contamination)

    def fit_model(points: np.ndarray) -> dict[str, object]:
        detector, _ = train_detector(points, quantile, forest)
        model_fields = detector._asdict() | {"forest": detector.forest.to_bytes()}
        return {"training_rows": len(points), **model_fields}

    return reduce_series(features_df, DAILY, DETECTOR_FEATURES, fit_model, MODEL_SCHEMA)


def score_with_detectors(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``score``, ``cutoff``, ``is_anomaly`` and ``anomaly_type`` using fitted models.

    Models are not refitted, so any fraction of the rows may be flagged. Tickers without a model
    are dropped.
    """

    def score_group(feature_table: pa.Table, model_table: pa.Table) -> pa.Table:
        scores = cutoffs = np.empty(0)
        if feature_table.num_rows and model_table.num_rows:
            (model_fields,) = model_table.to_pylist()
            detector = Detector(
                np.array(model_fields["means"]),
                np.array(model_fields["deviations"]),
                model_fields["cutoff"],
                Forest.from_bytes(model_fields["forest"]),
            )
            scores = detector.score(
                as_matrix(feature_table.select(DETECTOR_FEATURES).columns)
            )
            cutoffs = np.full(len(scores), detector.cutoff)
        scored_table = feature_table.slice(0, len(scores)).append_column(
            "score", pa.array(scores)
        )
        return scored_table.append_column("cutoff", pa.array(cutoffs))

    cogrouped = features_df.groupBy("ticker").cogroup(models_df.groupBy("ticker"))
    scored_df = cogrouped.applyInArrow(
        score_group, build_struct(features_df.schema, score=DOUBLE, cutoff=DOUBLE)
    )
    return classify(flag_above_cutoff(scored_df, col("cutoff")))


def detect_walk_forward_anomalies(
    features_df: DataFrame,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score each calendar year with a detector trained only on the ticker's earlier years.

    Adds ``training_rows``, ``score``, ``cutoff``, ``is_anomaly`` and ``anomaly_type``. A ticker's
    first year has no training data and is dropped.
    """
    quantile = get_cutoff_quantile(contamination)

    def score_years(values: np.ndarray) -> np.ndarray:
        years, points = values[:, 0], values[:, 1:]
        year_starts = np.flatnonzero(np.diff(years)) + 1
        result = np.full((len(values), 3), np.nan)
        for start, end in zip(year_starts, [*year_starts[1:], len(values)]):
            detector, _ = train_detector(points[:start], quantile, forest)
            result[start:end, :2] = start, detector.cutoff
            result[start:end, 2] = detector.score(points[start:end])
        return result

    scored_df = map_series(
        features_df.withColumn("_year", year("date")),
        DAILY,
        ["_year", *DETECTOR_FEATURES],
        score_years,
        ["training_rows", "cutoff", "score"],
    )
    out_of_sample_df = scored_df.filter("training_rows IS NOT NULL").drop("_year")
    typed_df = out_of_sample_df.withColumn(
        "training_rows", col("training_rows").cast(LONG)
    )
    return classify(flag_above_cutoff(typed_df, col("cutoff")))


def detect_pooled_anomalies(
    features_df: DataFrame,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score all tickers with one forest and flag the top ``contamination`` fraction market-wide.

    Features are standardized per ticker first, so low- and high-volatility instruments are
    comparable. Adds ``score``, ``cutoff``, ``is_anomaly`` and ``anomaly_type``.
    """
    scaled_cols = get_scaled_column_names(DETECTOR_FEATURES)
    pooled_df = materialize(standardize(features_df), "pool")
    sample = _sample_training_rows(pooled_df, scaled_cols, forest)
    fitted_forest = fit_forest(sample, forest)[0] if len(sample) else ()
    # Safe to broadcast: the forest's size is bounded by its settings (about 1 MB by default).
    broadcast_model = features_df.sparkSession.sparkContext.broadcast(
        tuple(fitted_forest)
    )

    @arrow_udf(DOUBLE)
    def pooled_score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array(Forest(*broadcast_model.value).score(as_matrix(columns)))

    scored_df = materialize(
        pooled_df.withColumn("score", pooled_score(*scaled_cols)).drop(*scaled_cols),
        "scores",
    )
    drop_scratch_tables(pooled_df)
    cutoff_df = exact_quantile(scored_df, "score", get_cutoff_quantile(contamination))
    return classify(flag_above_cutoff(scored_df, cutoff_df.scalar()))


def _sample_training_rows(
    pooled_df: DataFrame, columns: Sequence[str], forest: ForestSettings
) -> np.ndarray:
    """Sample up to ``trees * max_samples`` rows by hash, so the result is independent of partitioning."""
    sample_size = forest.trees * forest.max_samples
    sample_key = expr(
        f"shiftrightunsigned(xxhash64(ticker, date, {forest.seed}), 11) / pow(2, 53)"
    )
    # Pre-filter with a wide margin to keep each task's input to the top-k small.
    candidates_df = pooled_df.withColumn("_lot", sample_key).filter(
        col("_lot") * pooled_df.count() < 1.2 * sample_size + 100
    )
    sample_df = (
        candidates_df.orderBy("_lot", "ticker", "date")
        .limit(sample_size)
        .select(*columns)
    )
    return as_matrix(sample_df.toArrow().columns)
