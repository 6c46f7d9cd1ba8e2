"""Anomaly detection for bars: scale, score, flag and classify."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, percentile

from tickframe.functions import labels
from tickframe.functions.columns import quote_column_names, alias_expressions, quoted
from tickframe.functions.numbers import SCALE_UP_FACTOR, SCALE_DOWN_FACTOR
from tickframe.operators.features import add_momentum, mark_complete
from tickframe.operators.forest import Forest, ForestSettings, fit_forest
from tickframe.operators.per_series import map_series
from tickframe.operators.ranks import make_fused_ranking
from tickframe.operators.smoothing import compute_macd_lines
from tickframe.schema import DETECTOR_FEATURES, FEATURES
from tickframe.series import DAILY, UNBOUNDED_FRAME, SeriesSpec

# The fraction of rows that a detector flags.
CONTAMINATION = 0.05

# Features with a standard deviation below this are treated as constant.
MIN_STDDEV = 1e-12

DEFAULT_FOREST_SETTINGS = ForestSettings()

_ANOMALY_EXPRS = {"anomaly_score": "score - cutoff", "is_anomaly": "score > cutoff"}


def get_detector_columns(features: DataFrame) -> list[str]:
    """Return the subset of the seven detector features present in the DataFrame."""
    available_columns = [name for name in DETECTOR_FEATURES if name in features.columns]
    if not available_columns:
        raise ValueError(
            f"The detector needs at least one of {', '.join(DETECTOR_FEATURES)}"
        )
    return available_columns


def get_scaled_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the scaled columns added by ``standardize``."""
    return [f"z_{name}" for name in columns]


def get_cutoff_quantile(contamination: float) -> float:
    """Return the score quantile above which rows are flagged."""
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )
    return 1 - contamination


def standardize(
    features: DataFrame,
    columns: Sequence[str] = DETECTOR_FEATURES,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add ``z_<column>``, the per-series z-score using population stddev, or 0 if constant."""
    series_window = series.over(UNBOUNDED_FRAME)
    with_stats = features.selectExpr(
        "*",
        *(f"avg({name}) {series_window} AS _mean_{name}" for name in columns),
        *(
            f"stddev_pop({name} * {SCALE_DOWN_FACTOR}) {series_window} * {SCALE_UP_FACTOR} AS _std_{name}"
            for name in columns
        ),
    )
    zscore_exprs = {
        scaled_name: f"""
            CASE WHEN _std_{name} >= {MIN_STDDEV} AND _std_{name} < double('inf')
                 THEN coalesce({name} - _mean_{name}, 0) / _std_{name}
                 ELSE 0
            END"""
        for name, scaled_name in zip(columns, get_scaled_column_names(columns))
    }
    return with_stats.select(
        *quote_column_names(features), *alias_expressions(zscore_exprs)
    )


class Detector(NamedTuple):
    """A model fitted to one series: scaling as in ``standardize``, a forest and a score cutoff."""

    means: np.ndarray
    deviations: np.ndarray
    cutoff: float
    forest: Forest

    def score(self, points: np.ndarray) -> np.ndarray:
        return self.forest.score(_scale(points, self.means, self.deviations))


def _scale(points: np.ndarray, means: np.ndarray, stddevs: np.ndarray) -> np.ndarray:
    has_variance = np.isfinite(stddevs) & (stddevs >= MIN_STDDEV)
    return np.divide(
        points - means, stddevs, out=np.zeros(points.shape), where=has_variance
    )


def train_detector(
    points: np.ndarray, quantile: float, settings: ForestSettings
) -> tuple[Detector, np.ndarray]:
    """Fit a detector to one series' feature matrix and return it with the training scores."""
    # Subtract the first row so that a constant feature has a standard deviation of exactly 0.
    deltas = points - points[0]
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    _, exponents = np.frexp(np.abs(deltas).max(axis=0))
    means = points.mean(axis=0)
    stddevs = np.ldexp(np.ldexp(deltas, -exponents).std(axis=0), exponents)
    forest, scores = fit_forest(_scale(points, means, stddevs), settings)
    return (
        Detector(means, stddevs, float(np.quantile(scores, quantile)), forest),
        scores,
    )


def add_isolation_score(
    features: DataFrame,
    contamination: float = CONTAMINATION,
    series: SeriesSpec = DAILY,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a detector on each series and add its ``score`` and ``cutoff`` columns.

    Every forest uses the same seed and reads its rows in time order, so scores are independent of
    partitioning and of other series, and are deterministic when a task is recomputed.
    """
    quantile = get_cutoff_quantile(contamination)

    def fit_and_score(points: np.ndarray) -> np.ndarray:
        detector, scores = train_detector(points, quantile, forest)
        return np.column_stack([scores, np.full(len(scores), detector.cutoff)])

    input_cols = get_detector_columns(features)
    return map_series(features, series, input_cols, fit_and_score, ["score", "cutoff"])


def flag_above_cutoff(
    scored: DataFrame, cutoff: Column, score: str = "score"
) -> DataFrame:
    """Add ``cutoff`` and ``is_anomaly``. The comparison is strict; tied scores share a flag."""
    return scored.withColumn("cutoff", cutoff).withColumn(
        "is_anomaly", expr(f"{score} > cutoff")
    )


def flag_top_fraction(
    scored: DataFrame,
    score: str = "score",
    contamination: float = CONTAMINATION,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Flag the top fraction of each series by ``score``, using an interpolated percentile."""
    quantile = percentile(score, get_cutoff_quantile(contamination))
    return flag_above_cutoff(
        scored, quantile.over(Window.partitionBy(*series.keys)), score
    )


def classify(flagged: DataFrame) -> DataFrame:
    """Add ``anomaly_type`` to feature rows that have an ``is_anomaly`` flag."""
    return flagged.withColumn("anomaly_type", labels.anomaly_type())


def detect_anomalies(
    features: DataFrame,
    contamination: float = CONTAMINATION,
    series: SeriesSpec = DAILY,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``anomaly_type`` to a feature table.

    ``anomaly_score`` is the isolation score minus the series' cutoff, so it is positive if and only
    if the row is flagged. When starting from bars, ``process_bars`` is cheaper.
    """
    scored = add_isolation_score(features, contamination, series, forest)
    return _add_anomaly_columns(
        scored, quote_column_names(features, without=[*_ANOMALY_EXPRS, "anomaly_type"])
    )


def process_bars(
    bars: DataFrame,
    contamination: float = CONTAMINATION,
    series: SeriesSpec = DAILY,
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``detect_anomalies(engineer_features(bars))`` with a single shuffle.

    The window functions share one sort; ranking, MACD and the forest share one final Python pass.
    Spark cannot prune columns through that pass, so use ``only`` to list the columns needed in
    addition to the keys, the time column and the detector features.
    """
    quantile = get_cutoff_quantile(contamination)
    macd_index = DETECTOR_FEATURES.index("macd_diff")

    def score_complete_rows(values: np.ndarray) -> np.ndarray:
        is_complete = values[:, 0] == 1
        points = values[:, 1:].copy()
        results = np.full((len(values), 3), np.nan)
        results[:, 0] = points[:, macd_index] = compute_macd_lines(
            points[:, macd_index]
        )[:, -1]
        if is_complete.any():
            detector, results[is_complete, 1] = train_detector(
                points[is_complete], quantile, forest
            )
            results[:, 2] = detector.cutoff
        return results

    if only is None:
        selected_cols = [
            *bars.drop(*FEATURES, *_ANOMALY_EXPRS, "anomaly_type").columns,
            *FEATURES,
        ]
    else:
        selected_cols = [*series.keys, series.time, *DETECTOR_FEATURES, *only]
    input_cols = [
        "complete",
        *("close" if name == "macd_diff" else name for name in DETECTOR_FEATURES),
    ]
    # The 20-bar return is the only momentum input that is not also a detector feature.
    required_cols = dict.fromkeys(
        "ret_20d" if name == "momentum" else name
        for name in [*selected_cols, *input_cols]
    )
    projection = [quoted(name) for name in required_cols if name != "macd_diff"]
    features = mark_complete(bars, series).select(projection)
    output_cols = ["macd_diff", "score", "cutoff"]
    if "momentum" in selected_cols:
        ranking = make_fused_ranking(input_cols, score_complete_rows, output_cols)
        scored = add_momentum(features, series, ranking=ranking)
    else:
        scored = map_series(
            features, series, input_cols, score_complete_rows, output_cols
        )
    return _add_anomaly_columns(scored.filter("complete"), map(quoted, selected_cols))


def _add_anomaly_columns(scored: DataFrame, selected_cols: Iterable[str]) -> DataFrame:
    return classify(scored.select(*selected_cols, *alias_expressions(_ANOMALY_EXPRS)))
