import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import as_bytes
from tests.support import get_physical_plan
from tickframe.llm import exact_dedup
from tickframe.llm.exact_dedup import drop_exact_duplicates, find_copies


def expected_duplicates(rows, select_id):
    groups = defaultdict(list)
    for row in rows:
        groups[as_bytes(row["text"]).lower()].append(row["doc_id"])
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(content).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_groups_duplicates_by_text(docs, rows, keep, best):
    assert to_multiset(find_copies(docs, keep)) == to_multiset(
        expected_duplicates(rows, best)
    )


def test_keeps_one_row_per_group_and_preserves_columns(docs, rows):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) <= to_multiset(docs)
    expected_ids = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in expected_duplicates(rows, min)
        if is_kept
    ]
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(expected_ids)


def test_large_group_and_shared_prefixes_do_not_skew_partitions(spark):
    prefix = generate_text(30, 0)
    rows = make_document_rows(
        [prefix.upper() if i % 2 else f"{prefix} {i % 700}" for i in range(4_000)]
    )
    actual_df = find_copies(documents(spark, rows), "largest")
    assert to_multiset(actual_df) == to_multiset(expected_duplicates(rows, max))
    assert (
        max(
            to_multiset(
                actual_df.select(spark_partition_id(), col("kept").isNull())
            ).values()
        )
        < 1_300
    )


@pytest.mark.parametrize("doc_id, text", [(None, None), (9_999, "TEXT 7")])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, doc_id, text):
    rows = make_document_rows([f"text {i}" for i in range(1_000)])
    rows += [{"doc_id": doc_id, "text": text}] * 3_000
    docs = documents(spark, rows)
    actual = (
        find_copies(docs, "largest").withColumn("task", spark_partition_id()).collect()
    )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        expected_duplicates(rows, max)
    )
    assert max(to_multiset(row[-1:] for row in actual).values()) < 1_100
    deduped_ids_df = drop_exact_duplicates(docs, "largest").select("doc_id")
    assert to_multiset(deduped_ids_df) == to_multiset(
        row[:1] for row in actual if row.kept
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_hash_digits", lambda column: lit("0" * 16))
    rows = make_document_rows([f"{generate_text(30, 0)} {i % 5}" for i in range(12)])
    assert to_multiset(find_copies(documents(spark, rows))) == to_multiset(
        expected_duplicates(rows, min)
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        find_copies(spark.createDataFrame(make_edge_case_rows()[6:]))
    )
    assert plan.count("Exchange ") - plan.count("BroadcastExchange ") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep must be"):
        find_copies(documents(spark, []), "newest")
