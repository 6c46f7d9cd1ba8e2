"""Extend tied suffixes from a suffix index to the exact spans of repeated bytes around them.

Each suffix represents a segment: a run of windows that all contain the suffix's prefix, called the
segment's core. Identical segments match in full and are detected by a 128-bit digest. When
segments with the same core differ, such as at either end of a match, one representative of each
variant is fetched and their bytes are compared window by window.

If a core has too many variants for one task, comparison is deferred. Its segments are split into
shorter ones whose windows share a longer core, down to single windows if necessary.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
    iter_rows,
)
from tickframe.llm.shards import cogroup_shards
from tickframe.llm.suffix_index import LOCATION_COLUMNS
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

VARIANTS_PER_CORE = 1_000

_SEGMENT_SCHEMA = (
    "position int, first int, last int, core long, digest binary, seen boolean"
)
_SEGMENTS_PER_BATCH = 2_048


def find_repeated_spans(
    shards: DataFrame,
    ties: DataFrame,
    window_size: int,
    core_bytes: int,
    variants_per_core: int,
) -> DataFrame:
    """Return spans (``shard``, ``start``, ``end``) that together cover all repeated windows."""
    spans = []
    to_compare = []
    width = window_size - core_bytes + 1
    while True:
        segments = cogroup_shards(
            shards,
            ties.select(LOCATION_COLUMNS),
            partial(_split_segments, window_size, width),
            _SEGMENT_SCHEMA,
        )
        full_matches, unresolved = _classify_segments(
            materialize(segments, "stretches")
        )
        spans.append(
            full_matches.selectExpr(
                "shard", "first AS start", f"last + {window_size} AS end"
            )
        )
        is_hot_core = (col("kinds") > variants_per_core) & lit(width > 1)
        to_compare.append(
            unresolved.filter(~is_hot_core).select("core", *LOCATION_COLUMNS)
        )
        ties = unresolved.filter(is_hot_core)
        width = _reduce_width(width)
        if ties.isEmpty():
            break
    segment_contents = cogroup_shards(
        shards,
        reduce(DataFrame.union, to_compare),
        partial(_fetch_segment_contents, window_size),
        "core long, position int, first int, content binary",
    )
    by_core = segment_contents.repartition("core").sortWithinPartitions("core")
    partial_matches = by_core.mapInArrow(
        partial(_compare_segments, window_size), "shard long, start long, end long"
    )
    return reduce(DataFrame.union, spans, partial_matches)


def _reduce_width(width: int) -> int:
    return math.isqrt(width) if width > 32 else 1


def _classify_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fully repeated segments, and one segment per variant of each unresolved core."""
    variants = materialize(
        segments.groupBy("core", "digest").agg(
            count("*").alias("uses"),
            count_if(~col("seen")).alias("shards"),
            F.min(struct(*LOCATION_COLUMNS)).alias("example"),
        ),
        "stretch-kinds",
    )
    unresolved_cores = materialize(
        variants.groupBy("core")
        .agg(count("*").alias("kinds"), F.min("uses").alias("fewest"))
        .filter("kinds > 1 AND fewest = 1"),
        "undecided-cores",
    )
    unresolved = join_spreading_hot_keys(
        variants, unresolved_cores, ["core"], "kinds", "digest"
    )
    unresolved = materialize(
        unresolved.select("core", "kinds", "example.*"), "differing-stretches"
    )
    drop_scratch_tables(unresolved_cores)
    # Segments already seen in their own shard skip the join, so periodic text creates no hot key.
    repeated_variants = variants.filter("uses > 1").select("digest", "shards")
    first_occurrences = segments.filter("NOT seen")
    matched = join_spreading_hot_keys(
        first_occurrences, repeated_variants, ["digest"], "shards", "shard"
    )
    return (
        matched.select(LOCATION_COLUMNS).union(
            segments.filter("seen").select(LOCATION_COLUMNS)
        ),
        unresolved,
    )


def _split_segments(
    window_size: int, width: int, documents: pa.RecordBatch, ties: pa.Table
) -> list:
    """Split segments into runs of up to ``width`` windows, counting backwards from the suffix.

    Identical windows start at the same offset before their suffixes, so they get identical cores.
    """
    data = memoryview(get_bytes_and_offsets(documents["text"])[0])
    first, unique_indices = np.unique(ties["first"].to_numpy(), return_index=True)
    position = ties["position"].to_numpy()[unique_indices]
    last = ties["last"].to_numpy()[unique_indices]
    nearest_run = (position - last) // width
    run_counts = (position - first) // width - nearest_run + 1
    parent = np.repeat(np.arange(len(run_counts)), run_counts)
    run_indices = (
        nearest_run[parent]
        + np.arange(len(parent))
        - lengths_to_offsets(run_counts)[parent]
    )
    position = position[parent] - run_indices * width
    first = np.maximum(first[parent], position - width + 1)
    last = np.minimum(last[parent], position)

    core_hashes, digests = bytearray(), bytearray()
    for core_start, start, end in zip(
        map(int, position), map(int, first), map(int, last + window_size)
    ):
        core_hashes += xxhash.xxh3_64_digest(
            data[core_start : core_start + window_size - width + 1]
        )
        digests += xxhash.xxh3_128_digest(data[start:end], core_start - start)
    digest_column = to_binary_array(
        np.frombuffer(digests, np.uint8), 16 * np.arange(len(parent) + 1)
    )
    seen = np.ones(len(parent), bool)
    seen[np.unique(np.frombuffer(digests, "S16"), return_index=True)[1]] = False
    return [
        position,
        first,
        last,
        np.frombuffer(core_hashes, np.int64),
        digest_column,
        seen,
    ]


def _fetch_segment_contents(
    window_size: int, documents: pa.RecordBatch, segments: pa.Table
) -> list:
    data = get_bytes_and_offsets(documents["text"])[0].tobytes()
    bounds = zip(segments["first"].to_pylist(), segments["last"].to_pylist())
    contents = [data[first : last + window_size] for first, last in bounds]
    return [segments["core"], segments["position"], segments["first"], contents]


def _compare_segments(
    window_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for _, rows in groupby(iter_rows(batches), itemgetter(1)):
        pending += rows
        if len(pending) >= _SEGMENTS_PER_BATCH:
            yield _find_shared_windows(pending, window_size)
            pending = []
    if pending:
        yield _find_shared_windows(pending, window_size)


def _find_shared_windows(rows: list[tuple], window_size: int) -> pa.RecordBatch:
    """Return each segment's span from the first to the last window shared with another segment.

    Two windows starting ``offset`` bytes before their suffixes are equal if the suffixes match on
    ``window_size - offset`` bytes and the reversed texts preceding them match on ``offset`` bytes.
    """
    shard, _, position, first, contents = zip(*rows)
    shard = np.array(shard)
    position = np.array(position)
    max_offset = position - first
    min_offset = max_offset - (np.fromiter(map(len, contents), int) - window_size)
    splits = max_offset.tolist()
    forward_rank, forward_lcp = _compute_ranks_and_lcp(
        [text[split:] for text, split in zip(contents, splits)], window_size
    )
    backward_rank, backward_lcp = _compute_ranks_and_lcp(
        [text[:split][::-1] for text, split in zip(contents, splits)], window_size
    )

    start = position.copy()
    end = np.zeros_like(position)
    for offset in range(max_offset.max() + 1):
        candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        forward_group = np.cumsum(forward_lcp < window_size - offset)[
            forward_rank[candidates]
        ]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        window_keys = forward_group * (len(rows) + 1) + backward_group
        _, key_indices, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matched = candidates[counts[key_indices] > 1]
        start[matched] = position[matched] - offset
        end[matched] = np.maximum(end[matched], start[matched] + window_size)
    return pa.record_batch({"shard": shard, "start": start, "end": end}).filter(end > 0)


def _compute_ranks_and_lcp(
    strings: list[bytes], max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and the longest common prefix (LCP) array, indexed by rank."""
    padded = np.array(strings, f"S{max_length}")
    order = np.argsort(padded)
    sorted_bytes = padded[order].view(np.uint8).reshape(-1, max_length)
    mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)
    return np.argsort(order), np.concatenate(([0], lcp))
