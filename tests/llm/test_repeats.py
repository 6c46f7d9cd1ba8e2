"""Tests for word-level (automata) and byte-level (suffix array) substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, documents, make_document_rows, generate_text
from tests.llm.plain import as_bytes, remove_repeated_windows
from tests.support import get_physical_plan
from tickframe.llm import suffix_index
from tickframe.llm.arrays import lengths_to_offsets
from tickframe.llm.minimizers import find_segments
from tickframe.llm.shards import cogroup_shards, split_shards, store_shards
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.suffix_dedup import remove_repeated_bytes


def assert_matches_reference(actual_df, rows, sequences, window, join_items):
    expected = [
        (
            row["doc_id"],
            len(seq),
            len(seq) - len(remaining),
            tuple(spans),
            join_items(remaining),
        )
        for row, seq, (remaining, spans) in zip(
            rows, sequences, remove_repeated_windows(sequences, window)
        )
    ]
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), row[4]) for row in actual_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def assert_word_dedup_matches(docs, rows, window, **options):
    words = [tuple(as_bytes(row["text"]).split()) for row in rows]
    actual_df = remove_repeated_passages(docs, window, **options)
    assert_matches_reference(
        actual_df, rows, words, window, lambda remaining: b" ".join(remaining).decode()
    )


def assert_byte_dedup_matches(docs, rows, min_length, **options):
    actual_df = remove_repeated_bytes(docs, min_length, **options)
    assert_matches_reference(
        actual_df, rows, [as_bytes(row["text"]) for row in rows], min_length, bytes
    )


def make_overlapping_documents(alphabet: list[str], window: int) -> list[dict]:
    """Generate texts from a small alphabet that share substrings of lengths around ``window``."""
    rng = random.Random(window)
    common = rng.choices(alphabet, k=3 * window)

    def make_fragment() -> list[str]:
        start = rng.randrange(2 * window)
        shared = common[start : start + rng.randint(window // 2, window + 3)]
        return shared + rng.choices(alphabet, k=rng.randrange(window))

    return make_document_rows(
        [
            "".join(make_fragment() + make_fragment() + make_fragment())
            for _ in range(120)
        ]
    )


def test_word_dedup_handles_edge_cases(docs, rows):
    assert_word_dedup_matches(docs, rows, 35)


def test_byte_dedup_handles_edge_cases(docs, rows):
    assert_byte_dedup_matches(docs, rows, 400)


@pytest.mark.parametrize("window, crowd", [(1, 1_000), (12, 1_000), (12, 6)])
def test_word_dedup_with_many_shards_and_skewed_anchors(spark, window, crowd):
    rows = make_overlapping_documents(
        ["a ", "ab\n", "é  ", "same-top-1-same-end ", "same-top-2-same-end "], window
    )
    assert_word_dedup_matches(
        documents(spark, rows),
        rows,
        window,
        shard_bytes=2_000,
        stretches_per_anchor=crowd,
    )


@pytest.mark.parametrize("length, crowd", [(9, 1_000), (90, 1_000), (90, 3)])
def test_byte_dedup_with_many_batches_and_skewed_suffixes(spark, length, crowd):
    rows = make_overlapping_documents(["a", "b", "\x00", "é"], length)
    options = {"batches": 4, "shard_bytes": 1_500, "kinds_per_core": crowd}
    assert_byte_dedup_matches(documents(spark, rows), rows, length, **options)


def test_matches_do_not_cross_document_boundaries(spark):
    rows = make_document_rows(["k l ", "m n ", "k l m n ", "k l ", "m n "])
    docs = documents(spark, rows).orderBy("doc_id").coalesce(1)
    assert_word_dedup_matches(docs, rows, 3)
    assert_byte_dedup_matches(docs, rows, 6, batches=1)


def test_equal_sized_index_levels_merge_without_shuffle(spark):
    shards = store_shards(
        documents(spark, make_document_rows([generate_text(60, i) for i in range(40)])),
        500,
    )
    index = suffix_index.SuffixIndex(50)
    level_sizes = []
    for batch in split_shards(shards, 5):
        index.add(batch)
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    levels = [level.suffixes for level in index.levels]
    assert "Exchange" not in get_physical_plan(suffix_index._merge_levels(levels))
    join_plan = get_physical_plan(suffix_index._semi_join_on_prefix(*levels))
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan


def test_cogroup_does_not_shuffle_stored_shards(spark):
    shards = store_shards(documents(spark, make_document_rows(["a"])))
    cogrouped_df = cogroup_shards(
        shards, spark.range(9).toDF("shard"), lambda *_: [[1]], "one long"
    )
    assert get_physical_plan(cogrouped_df).count("Exchange") == 1


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40)),
    st.integers(1, 6),
    st.integers(0, 6),
)
def test_each_window_has_one_content_defined_anchor(texts, ngram_size, max_offset):
    window = ngram_size + max_offset
    offsets = lengths_to_offsets(list(map(len, texts)))
    symbols = np.array(sum(texts, []), np.uint8)
    starts, anchor_offsets = [], {}
    for anchor, first, last in zip(
        *find_segments(symbols, offsets, window, ngram_size)
    ):
        for start in range(first, last + 1):
            starts.append(start)
            content = symbols[start : start + window].tobytes()
            assert (
                0
                <= anchor_offsets.setdefault(content, anchor - start)
                == anchor - start
                <= max_offset
            )
    assert starts == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - window + 1)
    ]
