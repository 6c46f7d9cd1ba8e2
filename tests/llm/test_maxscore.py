import math
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm import plain
from tests.llm.corpus import to_multiset
from tests.support import create_df
from tickframe.llm.maxscore import InvertedIndex, Postings, quantize, top_k_search

EMBEDDING_SCHEMA = (
    "vec_id long, embedding array<float>, id string, weights int, shard int"
)

SPARSE_VECTORS = st.dictionaries(st.integers(0, 8), st.integers(-4, 6), max_size=6)


def build_index(vectors: dict[int, dict]) -> InvertedIndex:
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(vector) for vector in vectors.values()], list_type)
    weights = pa.array(
        [list(vector.values()) for vector in vectors.values()], list_type
    )
    return InvertedIndex(
        pa.table({"id": list(vectors), "terms": terms, "weights": weights})
    )


def search(index: InvertedIndex, query: dict, k: int) -> list[tuple[int, int]]:
    terms = np.array(list(query), int)
    weights = np.array(list(query.values()), int)
    return list(zip(*index.search(terms, weights, k)))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(-50, 50), SPARSE_VECTORS, min_size=1),
    SPARSE_VECTORS,
    st.integers(1, 4),
)
def test_pruning_never_changes_the_result(vectors, query, k):
    assert search(build_index(vectors), query, k) == plain.top_k(vectors, query, k)


def test_long_posting_list_of_low_scoring_term_is_not_traversed(monkeypatch):
    vectors = {
        i: {0: 1 + i % 3} | ({1: 50 + i} if i < 20 else {}) for i in range(5_000)
    }
    original_traverse = Postings.traverse
    traversed_lengths = []

    def recording_traverse(postings, *args):
        traversed_lengths.append(len(postings.documents))
        original_traverse(postings, *args)

    monkeypatch.setattr(Postings, "traverse", recording_traverse)
    assert search(build_index(vectors), {0: 1, 1: 1}, 3) == plain.top_k(
        vectors, {0: 1, 1: 1}, 3
    )
    assert traversed_lengths == [20]


def test_index_class_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tickframe'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(InvertedIndex),
        check=True,
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"postings_per_shard": 40, "queries_per_block": 4}]
)
def test_top_k_is_exact_across_shards_and_query_blocks(spark, sizes):
    rng = random.Random(0)
    valid = {i: [rng.randint(-3, 3) / 8 for _ in range(4)] for i in range(-10, 60)}
    valid |= {60: [], 65: [0.0] * 4, 70: [-0.001] * 5_000}
    invalid = [
        (75, None),
        (80, [None, 1.0]),
        (85, [math.nan]),
        (90, [math.inf]),
        (95, [1e30]),
    ]
    rows = [*valid.items(), *invalid, (None, [1.0]), (5, valid[5]), (10, [-9.0])]
    embeddings_df = create_df(
        spark,
        [{"vec_id": i, "embedding": vector} for i, vector in rows],
        EMBEDDING_SCHEMA,
    )
    corpus = quantize(embeddings_df, "vec_id", "embedding", 4)
    vectors = {
        i: dict(enumerate(math.floor(4 * x) for x in dense))
        for i, dense in valid.items()
    }
    expected = [
        (query_id, rank, *hit)
        for query_id in vectors
        if query_id % 5 == 0
        for rank, hit in enumerate(
            plain.top_k(
                {i: vectors[i] for i in vectors if i != query_id}, vectors[query_id], 5
            ),
            1,
        )
    ]
    assert to_multiset(
        top_k_search(corpus, corpus.filter("id % 5 = 0"), 5, **sizes)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "count, expected", [(0, []), (1, []), (2, [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_handles_fewer_than_k_candidates(spark, count, expected):
    embeddings_df = create_df(
        spark,
        [{"vec_id": i, "embedding": [1.0]} for i in range(count)],
        EMBEDDING_SCHEMA,
    )
    corpus = quantize(embeddings_df, "vec_id", "embedding", 1)
    assert to_multiset(top_k_search(corpus, corpus, 5)) == to_multiset(expected)
