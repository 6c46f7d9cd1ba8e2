"""Exact substring deduplication with sharded Aho-Corasick automata.

1. Count anchors, short word n-grams shared by every occurrence of a window, across the corpus.
   Text around a unique anchor cannot be a duplicate and is never shuffled.
2. Compare the segments around the remaining anchors word by word to confirm the repeated
   phrases. Each phrase is routed to the shards in which it can occur.
3. In each shard, compile the phrases into automata and scan all documents to locate every
   occurrence. The size of an automaton is independent of the size of the corpus.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    split_ranges_by_size,
    hash_ngrams,
    lengths_to_offsets,
    iter_rows,
    iter_text_slices,
)
from tickframe.llm.columns import get_id_field_ddl
from tickframe.llm.minimizers import Segments, find_segments
from tickframe.llm.shards import SHARD_BYTES, map_shards, cogroup_shards, store_shards
from tickframe.llm.spans import SPANS_TYPE, remove_spans
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

SEGMENTS_PER_ANCHOR = 1_000
WORDS_PER_AUTOMATON = 64_000

_PHRASE_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    stretches_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``kept_text`` per input row.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window``
    consecutive words that also occur elsewhere in the input, including in the same document.
    ``spans`` lists the maximal removed runs as half-open word ranges, and ``kept_text`` joins the
    remaining words with single spaces. The last two parameters only affect performance.

    Null text has no words, and long texts are never truncated. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = store_shards(docs, shard_bytes)
    phrases = _confirm_phrases(
        _find_candidate_segments(shards, window, stretches_per_anchor), window
    )
    schema = f"{get_id_field_ddl(docs)}, n_words long, n_removed long, spans {SPANS_TYPE}, kept binary"
    cleaned = cogroup_shards(shards, phrases, _remove_phrases, schema)
    return cleaned.withColumn("kept_text", col("kept").cast("string")).drop(
        "shard", "kept"
    )


class _WordBuffer:
    """A contiguous buffer of the words in a batch of texts, each followed by one space."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, offsets = get_bytes_and_offsets(padded)
        is_space = (data == 32) | (data - np.uint8(9) < 5)
        is_word_end = is_space & ~np.roll(is_space, 1)
        self.data = np.where(is_space, np.uint8(32), data)[~is_space | is_word_end]
        self.bounds = np.concatenate(([0], np.flatnonzero(self.data == 32) + 1))
        self.text_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        self.array = to_binary_array(self.data, self.bounds)

    def anchors(self, window: int) -> tuple[np.ndarray, Segments]:
        """Return the anchor hash of each segment of windows, along with the segments."""
        ngram_size = math.ceil(window / 3)
        signatures = self._signatures()
        segments = find_segments(signatures, self.text_offsets, window, ngram_size)
        return (
            hash_ngrams(signatures, ngram_size)[segments.anchor].view(np.int64),
            segments,
        )

    def _signatures(self) -> np.ndarray:
        """Hash the first and last eight bytes of each word. Collisions only add candidates."""
        padded = np.pad(self.data, 8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        excess_bits = (8 * (8 - np.diff(self.bounds)).clip(0)).astype(np.uint64)
        prefixes = uint64_view[self.bounds[:-1] + 8] << excess_bits
        return prefixes + np.uint64(31) * (uint64_view[self.bounds[1:]] >> excess_bits)


def _find_candidate_segments(
    shards: DataFrame, window: int, stretches_per_anchor: int
) -> DataFrame:
    """Return each shard's distinct segments around anchors that are repeated in the corpus.

    The segments of a hot anchor would overload one task. They are split into single windows,
    which can be grouped by their text instead, and ``anchor`` is set to null.
    """

    def count_anchors(documents: pa.RecordBatch) -> list:
        return list(
            np.unique(
                _WordBuffer(documents["text"]).anchors(window)[0], return_counts=True
            )
        )

    anchors = materialize(
        map_shards(shards, count_anchors, "anchor long, uses long"), "anchors"
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("total"), count("*").alias("shards"))
        .filter("total > 1"),
        "repeated-anchors",
    )
    candidates = join_spreading_hot_keys(
        anchors, repeated_anchors, ["anchor"], "shards", "shard"
    ).select("shard", "anchor", (col("total") > stretches_per_anchor).alias("crowded"))
    schema = "anchor long, phrase binary, uses long"
    segments = materialize(
        cogroup_shards(shards, candidates, partial(_extract_segments, window), schema),
        "stretches",
    )
    drop_scratch_tables(anchors, repeated_anchors)
    return segments


def _extract_segments(
    window: int, documents: pa.RecordBatch, candidates: pa.Table
) -> list:
    words = _WordBuffer(documents["text"])
    hashes, segments = words.anchors(window)
    is_candidate = np.isin(hashes, candidates["anchor"].to_numpy())
    hot_anchors = set(candidates["anchor"].filter(candidates["crowded"]).to_pylist())
    text = words.data.tobytes()
    bounds = words.bounds
    counts = Counter()
    rows = np.column_stack((hashes, segments.first, segments.last))[is_candidate]
    for anchor, first, last in map(np.ndarray.tolist, rows):
        if anchor in hot_anchors:
            for start in range(first, last + 1):
                counts[None, text[bounds[start] : bounds[start + window]]] += 1
        else:
            counts[anchor, text[bounds[first] : bounds[last + window]]] += 1
    return [
        [anchor for anchor, _ in counts],
        [phrase for _, phrase in counts],
        list(counts.values()),
    ]


def _confirm_phrases(segments: DataFrame, window: int) -> DataFrame:
    """Return ``shard`` and ``phrase`` for the passages in which every window is repeated."""

    def compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), itemgetter(1))
        phrases = (
            run for _, rows in groups for run in _find_repeated_runs(list(rows), window)
        )
        for rows in batched(phrases, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(pa.array, zip(*rows))), ["shard", "phrase"])

    by_anchor = segments.filter("anchor IS NOT NULL").repartition("anchor")
    confirmed_phrases = by_anchor.sortWithinPartitions("anchor").mapInArrow(
        compare_segments, "shard long, phrase binary"
    )
    windows = segments.filter("anchor IS NULL")
    repeated_windows = materialize(
        windows.groupBy("phrase")
        .agg(F.sum("uses").alias("total"), count("*").alias("shards"))
        .filter("total > 1"),
        "recurring-windows",
    )
    confirmed_windows = join_spreading_hot_keys(
        windows, repeated_windows, ["phrase"], "shards", "shard"
    )
    return confirmed_phrases.union(confirmed_windows.select("shard", "phrase"))


def _find_repeated_runs(rows: list[tuple], window: int) -> Iterator[tuple[int, bytes]]:
    """Yield the maximal runs of repeated windows in the segments of one anchor."""
    phrase_counts = Counter()
    for _, _, phrase, occurrences in rows:
        phrase_counts[phrase] += occurrences
    windows, window_counts = {}, Counter()
    if 1 in phrase_counts.values():
        for phrase in phrase_counts:
            words = tuple(phrase.split())
            windows[phrase] = [
                words[i : i + window] for i in range(len(words) - window + 1)
            ]
            window_counts.update(windows[phrase])
    for shard, _, phrase, _ in rows:
        if phrase_counts[phrase] > 1:
            yield shard, phrase
            continue
        for is_repeated, (first, *rest) in groupby(
            windows[phrase], lambda words: window_counts[words] > 1
        ):
            if is_repeated:
                yield shard, b" ".join([*first, *(words[-1] for words in rest)])


def _remove_phrases(documents: pa.RecordBatch, phrases: pa.Table) -> list:
    words = _WordBuffer(documents["text"])
    longest_match = np.zeros(len(words.array), np.int32)
    for phrase_batch in iter_text_slices(
        [phrases["phrase"].combine_chunks()], _PHRASE_BYTES_PER_BATCH
    ):
        for last_word, length in _find_occurrences(words, _WordBuffer(phrase_batch)):
            longest_match[last_word] = max(longest_match[last_word], length)
    ends = np.flatnonzero(longest_match) + 1
    removal = remove_spans(ends - longest_match[ends - 1], ends, words.text_offsets)
    n_words = np.diff(words.text_offsets)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(n_words - removal.counts).astype(np.int32),
        words.array.filter(removal.kept),
    )
    kept_text = pc.binary_slice(pc.binary_join(kept_words, b""), 0, -1)
    return [documents["doc_id"], n_words, removal.counts, removal.spans, kept_text]


def _find_occurrences(
    words: _WordBuffer, phrases: _WordBuffer
) -> Iterator[tuple[int, int]]:
    """Yield the last word index and the length of every phrase match within a single text.

    Each word is encoded as two characters from disjoint alphabets. This shrinks automata to a third
    of their size on raw text, keeps node fan-out low, and ensures that only whole words match.
    """
    vocabulary = phrases.array.dictionary_encode()
    unknown_id = len(vocabulary.dictionary)
    phrase_word_ids = vocabulary.indices.to_numpy()
    text_word_ids = (
        pc.index_in(words.array, vocabulary.dictionary).fill_null(unknown_id).to_numpy()
    )
    base = math.isqrt(unknown_id) + 1
    patterns = _encode_word_ids(phrase_word_ids, base)
    encoded_text = _encode_word_ids(text_word_ids, base)
    for first, stop in split_ranges_by_size(phrases.text_offsets, WORDS_PER_AUTOMATON):
        offsets = phrases.text_offsets[first : stop + 1]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in pairwise(offsets.tolist()):
            automaton.add_word(patterns[2 * start : 2 * end])
        automaton.make_automaton()
        in_alphabet = np.zeros(unknown_id + 1, bool)
        in_alphabet[phrase_word_ids[offsets[0] : offsets[-1]]] = True
        is_matchable = in_alphabet.take(text_word_ids)
        for start, end in _find_matchable_runs(
            is_matchable, words.text_offsets, np.diff(offsets).min()
        ):
            for last_char, n_chars in automaton.iter(encoded_text[2 * start : 2 * end]):
                yield start + last_char // 2, n_chars // 2


def _encode_word_ids(word_ids: np.ndarray, base: int) -> str:
    high, low = np.divmod(word_ids, base)
    return (
        np.column_stack((1 + high, 1 + base + low))
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _find_matchable_runs(
    is_matchable: np.ndarray, text_offsets: np.ndarray, min_length: int
) -> list[list[int]]:
    """Return the word ranges that could contain a complete phrase match.

    A text boundary or an out-of-alphabet word resets the automaton, so the rest can be skipped.
    """
    continues_run = np.zeros(len(is_matchable) + 1, bool)
    continues_run[1:-1] = is_matchable[:-1] & is_matchable[1:]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(is_matchable & ~continues_run[:-1])
    ends = np.flatnonzero(is_matchable & ~continues_run[1:]) + 1
    return np.column_stack((starts, ends))[ends - starts >= min_length].tolist()
