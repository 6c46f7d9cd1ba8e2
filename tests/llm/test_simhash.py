import random
from collections import defaultdict

import pytest

from tests.llm import plain
from tests.llm.corpus import to_multiset
from tests.support import create_df, get_physical_plan
from tickframe.llm.components import connected_components
from tickframe.llm.hamming_trie import link_fingerprints
from tickframe.llm.numbered import materialize_with_row_ids, exclude_rows
from tickframe.llm.simhash import drop_near_duplicates, find_near_duplicates


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def expected_components(rows) -> list[tuple]:
    """Return each connected component's smallest id and its ``(doc_id, fingerprint)`` members."""
    fingerprints = [to_signed_int64(plain.simhash(row["text"])) for row in rows]
    component_ids = plain.components(
        fingerprints, plain.find_hamming_pairs(fingerprints, 2)
    )
    groups = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints):
        groups[component_ids[fingerprint]].append((row["doc_id"], fingerprint))
    return [
        (
            min((doc_id for doc_id, _ in members if doc_id is not None), default=None),
            members,
        )
        for members in groups.values()
    ]


def test_fingerprints_and_components_match_brute_force_on_edge_cases(docs, rows):
    assert to_multiset(find_near_duplicates(docs)) == to_multiset(
        (*member, min_id, len(members))
        for min_id, members in expected_components(rows)
        for member in members
    )


def test_keeps_one_row_per_component_and_preserves_columns(docs, rows):
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) <= to_multiset(docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        group[:1] for group in expected_components(rows)
    )


def test_excludes_rows_across_blocks_without_shuffling_the_table(spark):
    materialized_df = materialize_with_row_ids(
        spark.range(80_000, numPartitions=2), "numbers"
    )
    remaining_df = exclude_rows(
        materialized_df, materialized_df.filter("id % 7 != 0 AND id < 75000")
    )
    assert get_physical_plan(remaining_df).count("Exchange") == 1
    assert to_multiset(remaining_df.select("id")) == to_multiset(
        (i,) for i in range(80_000) if i % 7 == 0 or i >= 75_000
    )


@pytest.mark.parametrize(
    "distance, per_task", [(0, 10_000), (2, 10_000), (3, 10_000), (2, 60)]
)
def test_trie_components_match_all_pairs_comparison(spark, distance, per_task):
    rng = random.Random(distance)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for cluster in range(60):
        # Skew the trie by starting half of the clusters under the same 8-bit prefix.
        value = rng.getrandbits(56 if cluster % 2 else 64)
        for _ in range(10):
            for bit in rng.sample([*range(52, 64), 0, 1, 31], rng.randint(1, 4)):
                value ^= 1 << bit
            fingerprints.add(to_signed_int64(value))
    fingerprints_df = create_df(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, per_task).collect()
    assert all(low < high for low, high in edges)
    expected = plain.components(
        fingerprints, plain.find_hamming_pairs(fingerprints, distance)
    )
    assert plain.components(fingerprints, edges) == expected


def test_connected_components_with_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, i) for i in range(100, 140)),
        (700, 701),
        (700, 701),
    ]
    edge_rows = [{"low": min(edge), "high": max(edge)} for edge in edges]
    edges_df = create_df(spark, edge_rows, "low long, high long")
    nodes = {node for edge in edges for node in edge}
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        plain.components(nodes, edges).items()
    )
