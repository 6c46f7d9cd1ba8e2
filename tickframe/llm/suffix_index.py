"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Each new batch of shards gets a suffix array, which is merge-joined with every existing level.
Levels of equal size are then merged, like carries in a binary counter. After n batches there are at
most log2(n) + 1 levels, and each suffix has been rewritten at most that many times.

The arrays are sparse: they only hold suffixes that start at a window's anchor, which still samples
the same relative position on both sides of every long match. Suffixes are sorted by their prefix,
the ``head`` column. Each level is a table bucketed and sorted by that prefix, so a suffix is
shuffled only once, on insert; joins and merges run bucket by bucket.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, row_number

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from tickframe.llm.minimizers import find_segments
from tickframe.llm.shards import map_shards
from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize, materialize_bucketed, drop_scratch_tables

MAX_PREFIX_BYTES = 64
LOCATION_COLUMNS = ["shard", "position", "first", "last"]

_SUFFIXES_PER_BATCH = 1 << 17


class SuffixLevel(NamedTuple):
    """A suffix array covering one or more batches."""

    batches: int
    suffixes: DataFrame


class SuffixIndex:
    """An index for finding candidate locations of repeats at least ``min_length`` bytes long."""

    def __init__(self, min_length: int):
        self.min_length = min_length
        self.head_bytes = min(MAX_PREFIX_BYTES, (min_length + 1) // 2)
        self.levels: list[SuffixLevel] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index stored shards and return new and old suffixes that share a prefix with a new one.

        Each row holds the suffix's ``shard`` and ``position``, and the ``first`` and ``last`` start
        offsets of the windows it represents. A suffix may be returned more than once.
        """
        sort_shard = partial(_sort_suffixes, self.min_length, self.head_bytes)
        schema = "head binary, position int, first int, last int, tied boolean"
        shard_suffixes = materialize(
            map_shards(batch, sort_shard, schema), "shard-suffixes"
        )
        distinct = shard_suffixes.filter("length(head) > 0").drop("tied")
        new_level = _materialize_level(
            distinct.repartition(get_shuffle_partitions(batch.sparkSession), "head")
        )

        prefix_count = count("*").over(Window.partitionBy("head"))
        match_dfs = [
            shard_suffixes.filter("tied"),
            new_level.withColumn("equals", prefix_count).filter("equals > 1"),
        ]
        for _, old_level in self.levels:
            match_dfs += [
                _semi_join_on_prefix(new_level, old_level),
                _semi_join_on_prefix(old_level, new_level),
            ]
        matches = materialize(
            reduce(DataFrame.union, (df.select(LOCATION_COLUMNS) for df in match_dfs)),
            "ties",
        )
        drop_scratch_tables(shard_suffixes)
        self._carry(SuffixLevel(1, new_level))
        return matches

    def close(self) -> None:
        """Delete the files of all levels."""
        drop_scratch_tables(*(level.suffixes for level in self.levels))
        self.levels = []

    def _carry(self, level: SuffixLevel) -> None:
        """Add a level, performing any cascading merges in a single pass."""
        n_batches = level.batches
        to_merge = [level.suffixes]
        while self.levels and self.levels[-1].batches == n_batches:
            to_merge.append(self.levels.pop().suffixes)
            n_batches *= 2
        if len(to_merge) > 1:
            level = SuffixLevel(n_batches, _materialize_level(_merge_levels(to_merge)))
            drop_scratch_tables(*to_merge)
        self.levels.append(level)


def _materialize_level(suffixes: DataFrame) -> DataFrame:
    return materialize_bucketed(suffixes, "suffix-level", "head")


def _semi_join_on_prefix(suffixes: DataFrame, other_suffixes: DataFrame) -> DataFrame:
    return suffixes.join(other_suffixes.select("head").hint("merge"), "head", "semi")


def _merge_levels(levels: list[DataFrame]) -> DataFrame:
    """Merge levels and deduplicate by prefix. Dropped suffixes were already reported as matches."""
    rank = row_number().over(Window.partitionBy("head").orderBy("shard", "position"))
    return (
        reduce(DataFrame.union, levels)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def _sort_suffixes(window: int, prefix_bytes: int, documents: pa.RecordBatch) -> list:
    """Sort a shard's sampled suffixes in blocks. Only the first of equal prefixes is stored."""
    data, offsets = get_bytes_and_offsets(documents["text"])
    locations = np.array(find_segments(data, offsets, window, prefix_bytes), np.int32)
    prefixes = [np.empty(0, np.uint8)]
    is_first = np.ones(locations.shape[1], bool)
    for start in range(0, len(is_first), _SUFFIXES_PER_BATCH):
        block = locations[:, start : start + _SUFFIXES_PER_BATCH]
        keys = (
            sliding_window_view(data, prefix_bytes)[block[0]]
            .view(f"S{prefix_bytes}")
            .ravel()
        )
        order = np.argsort(keys, kind="stable")
        block[:], keys = block[:, order], keys[order]
        is_first[start + 1 : start + len(keys)] = keys[1:] != keys[:-1]
        prefixes.append(keys[is_first[start : start + len(keys)]].view(np.uint8))
    has_match = ~(is_first & np.roll(is_first, -1))
    return [
        to_binary_array(
            np.concatenate(prefixes), lengths_to_offsets(is_first * prefix_bytes)
        ),
        *locations,
        has_match,
    ]
