import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.llm import plain
from tests.llm.corpus import to_multiset, documents
from tests.support import create_df
from tickframe.llm import mixing
from tickframe.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

WEIGHT_CYCLE = (5, 2, 1)


def make_skewed_rows() -> list[dict]:
    """Build 40 small sources and one hot source with half of the rows, many of equal length."""
    rng = random.Random(0)
    return [
        {
            "doc_id": i,
            "text": "w " * (7 if i % 4 == 0 else int(rng.paretovariate(1.5) * 5)),
            "source": "hot" if i % 2 == 0 else f"small {i % 80}",
        }
        for i in range(3_000)
    ]


def assert_valid_mix_plan(plan, rows):
    doc_sizes = [
        (row["doc_id"], row["source"], len(plain.as_bytes(row["text"]).split()))
        for row in rows
    ]
    assert to_multiset(row[:3] for row in plan) == to_multiset(doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in plain.compute_source_targets(
        source_sizes, WEIGHT_CYCLE, 1.5, 2
    ).items():
        source_rows = [row for row in plan if row.source == source]
        epochs = target / source_sizes[source] if source_sizes[source] else 0
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert math.floor(epochs) <= row.copies <= math.ceil(epochs)
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows)) < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_each_source_is_within_tolerance_of_its_target(docs, rows):
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    plan = plan_mix(docs, weights, 1.5, 2).collect()
    assert_valid_mix_plan(plan, rows)
    mixed_df = mix_sources(docs, weights, 1.5, 2)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df).keys() <= to_multiset(docs).keys()
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        row[:1] for row in plan for _ in range(row.copies)
    )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_skewed_rows()
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    plan = plan_mix(docs, weights, 1.5, 2).collect()
    assert_valid_mix_plan(plan, rows)
    setting("spark.sql.shuffle.partitions", "3")
    assert to_multiset(
        plan_mix(docs.orderBy(desc("doc_id")), weights, 1.5, 2)
    ) == to_multiset(plan)
    assert to_multiset(plan_mix(docs, weights, 1.5, 2, seed=1)) != to_multiset(plan)


def test_heavily_duplicated_row_is_split_across_partitions_without_changing_mix(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        make_skewed_rows()[:600]
        + [{"doc_id": None, "text": "w " * 7, "source": "hot"}] * 3_000
    )
    docs = documents(spark, rows).repartition(12)
    weights = assign_cyclic_weights(docs, WEIGHT_CYCLE)
    baseline_plan = plan_mix(docs, weights, 1.5, 2).collect()
    assert_valid_mix_plan(baseline_plan, rows)
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 1)
    mixed_rows = (
        mix_sources(docs, weights, 1.5, 2)
        .select("doc_id", spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:1] for row in mixed_rows) == to_multiset(
        r[:1] for r in baseline_plan for _ in range(r.copies)
    )
    assert (
        max(to_multiset(row[1:] for row in mixed_rows).values()) < len(mixed_rows) / 2
    )


def test_unweighted_source_is_excluded_even_when_others_reach_max_epochs(spark):
    docs = documents(
        spark, [{"doc_id": i, "text": "a b", "source": "xy"[i % 2]} for i in range(6)]
    )
    weights = create_df(
        spark, [{"source": "x", "weight": 1.0}], "source string, weight double"
    )
    plan = plan_mix(docs, weights, budget=5, max_epochs=3)
    assert to_multiset(plan.select("source", "target", "copies")) == {
        ("x", 18, 3): 3,
        ("y", 0, 0): 3,
    }
