"""Test that stored detectors are compact, lossless and not shuffled during scoring."""

import io

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    make_bar_rows,
    create_df,
    get_physical_plan,
    random_walk,
)
from tickframe.jobs.models import score_days, train_detectors
from tickframe.operators.detectors import fit_detectors, score_with_detectors
from tickframe.operators.features import engineer_features
from tickframe.operators.forest import Forest, ForestSettings, fit_forest
from tickframe.workspace import materialize

POINTS = np.random.default_rng(5).standard_t(3, (1500, 7))


@pytest.fixture(scope="module")
def features(spark):
    bars = [
        bar
        for seed in range(6)
        for bar in make_bar_rows(f"T{seed}", random_walk(70, seed))
    ]
    return materialize(engineer_features(create_df(spark, bars)), "features")


def test_scoring_shuffles_only_features_for_any_partition_count(
    features, tmp_path, setting
):
    model_dir = f"{tmp_path}/it's 100% mine"
    train_detectors(features, model_dir)
    setting("spark.sql.shuffle.partitions", "3")
    train_detectors(features, model_dir)
    setting("spark.sql.shuffle.partitions", "5")
    scored = score_days(features, model_dir)
    assert get_physical_plan(scored).count("Exchange ") == 1
    assert_same_rows(
        scored, score_with_detectors(features, fit_detectors(features)), tolerance=0
    )


def test_reads_empty_and_unbucketed_stores(features, tmp_path):
    train_detectors(features.limit(0), str(tmp_path))
    assert score_days(features, str(tmp_path)).isEmpty()
    fit_detectors(features).write.parquet(f"{tmp_path}/detectors", mode="overwrite")
    assert score_days(features, str(tmp_path)).count() == features.count()


def test_serialized_forest_has_low_overhead_per_threshold():
    forest, _ = fit_forest(POINTS[:200], ForestSettings())
    assert len(forest.to_bytes()) < 10 * np.isfinite(forest.threshold).sum()


@pytest.mark.parametrize("rows", [1, 2, 3, 37, 700])
def test_forest_serialization_round_trip_preserves_scores(rows):
    forest, _ = fit_forest(POINTS[:rows].round(), ForestSettings())
    assert (
        Forest.from_bytes(forest.to_bytes()).score(POINTS) == forest.score(POINTS)
    ).all()


def test_loads_forest_in_legacy_full_node_format():
    forest, _ = fit_forest(POINTS[:50], ForestSettings())
    archive = io.BytesIO()
    np.savez(archive, **forest._asdict())
    loaded = Forest.from_bytes(pa.compress(archive.getvalue(), "zstd", asbytes=True))
    assert (loaded.score(POINTS) == forest.score(POINTS)).all()
