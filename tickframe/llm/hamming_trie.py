"""Link 64-bit fingerprints within a Hamming distance by self-joining their binary trie.

The trie is traversed in node pairs. Each pair tracks the Hamming distance between its two paths
and is pruned as soon as that exceeds the maximum. Spark traverses the top levels and descends
further into dense subtrees until each node pair is small enough for a single task.
"""

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
)

from tickframe.llm.arrays import lengths_to_offsets
from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize

BITS = 64
FINGERPRINTS_PER_TASK = 200_000

_LEVELS_PER_JOB = 4
_PAIRS_PER_BATCH = 1 << 15


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (``low``, ``high``) among distinct values of the stored ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each
    task reduces its pairs to a spanning forest, so a dense cluster produces few edges.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, distance, left, right in zip(*batch.columns):
                sides = (
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                )
                yield _link_nodes(
                    *sides, depth.as_py(), max_distance - distance.as_py()
                )

    spark = fingerprints.sparkSession
    root = spark.range(1, numPartitions=1).selectExpr(
        "0L AS left", "0L AS right", "0 AS errors"
    )
    # Materialize the root, or constant folding of its literal keys would remove the join conditions.
    pending_pairs = materialize(root, "node-pairs")
    ready_pairs = []
    for depth in range(_LEVELS_PER_JOB, BITS + 1, _LEVELS_PER_JOB):
        members = fingerprints.select(
            "fingerprint", _node_at_depth(depth).alias("node")
        )
        pairs = materialize(
            _expand_node_pairs(pending_pairs, members, max_distance), "node-pairs"
        )
        fits_in_task = col("fingerprints") <= max(fingerprints_per_task, 2)
        ready_pairs.append(_with_members(pairs.filter(fits_in_task), members, depth))
        pending_pairs = pairs.filter(~fits_in_task)
        if pending_pairs.isEmpty():
            break
    task_inputs = reduce(DataFrame.union, ready_pairs).repartition(
        get_shuffle_partitions(spark)
    )
    return task_inputs.mapInArrow(link_partition, "low long, high long")


def _node_at_depth(depth: int) -> Column:
    return shiftrightunsigned("fingerprint", BITS - depth)


def _expand_node_pairs(
    pairs: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into the pairs of non-empty descendants still within ``max_distance``."""
    node_counts = members.groupBy("node").count()
    for side in ("left", "right"):
        descendants = node_counts.select(
            shiftrightunsigned("node", _LEVELS_PER_JOB).alias(side),
            pmod("node", lit(1 << _LEVELS_PER_JOB)).alias(f"{side}_path"),
            col("node").alias(f"{side}_node"),
            col("count").alias(f"{side}_count"),
        )
        pairs = pairs.join(descendants, side)
    return (
        pairs.filter("left != right OR left_path <= right_path")
        .selectExpr(
            "left_node AS left",
            "right_node AS right",
            "errors + bit_count(left_path ^ right_path) AS errors",
            "left_count + right_count AS fingerprints",
        )
        .filter(col("errors") <= max_distance)
    )


def _with_members(pairs: DataFrame, members: DataFrame, depth: int) -> DataFrame:
    """Join each pair to both nodes' fingerprints, collecting lists only for these small pairs."""
    required_nodes = pairs.select(
        explode(array("left", "right")).alias("node")
    ).distinct()
    member_lists = (
        members.join(materialize(required_nodes, "small-nodes"), "node", "semi")
        .groupBy("node")
        .agg(collect_list("fingerprint").alias("members"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(member_lists.toDF(side, f"{side}_members"), side)
    return pairs.select(
        lit(depth).alias("depth"), "errors", "left_members", "right_members"
    )


def _link_nodes(
    left: np.ndarray, right: np.ndarray, depth: int, distance_budget: int
) -> pa.RecordBatch:
    """Build a spanning forest of the close pairs between two nodes, which may be the same node."""
    fingerprints = np.union1d(left, right)
    parent = np.arange(len(fingerprints))
    initial_pair = np.array(
        [
            [0],
            [len(left)],
            [len(fingerprints) - len(right)],
            [len(fingerprints)],
            [distance_budget],
        ]
    )
    for src, dst in _iter_close_pairs(fingerprints, initial_pair, depth):
        while (is_disjoint := parent[src] != parent[dst]).any():
            src = parent[src[is_disjoint]]
            dst = parent[dst[is_disjoint]]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
    edges = np.sort(
        np.stack((fingerprints, fingerprints[parent])).view(np.int64), axis=0
    )
    low, high = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"low": low, "high": high})


def _iter_close_pairs(
    fingerprints: np.ndarray, initial_pair: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs in bounded batches and yield the leaf pairs within the distance budget.

    A node is an index range into the sorted ``fingerprints``. A pair is an array column holding the
    bounds of both ranges and the number of bits in which its paths may still differ.
    """

    @cache
    def get_bit_prefix_sums(depth: int) -> np.ndarray:
        return lengths_to_offsets(
            fingerprints >> np.uint64(BITS - 1 - depth) & np.uint64(1)
        ).astype(np.int32)

    stack = [(initial_pair.astype(np.int32), depth)]
    while stack:
        pairs, depth = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a_index, _, b_index, _, distance_budget = pairs.compress(is_leaf_pair, axis=1)
        suffix_diff = (fingerprints[a_index] ^ fingerprints[b_index]) & np.uint64(
            (1 << BITS - depth) - 1
        )
        is_close = np.bitwise_count(suffix_diff) <= distance_budget
        yield a_index[is_close], b_index[is_close]
        if is_leaf_pair.all():
            continue

        a_start, a_end, b_start, b_end, distance_budget = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        prefix_sums = get_bit_prefix_sums(depth)
        a_split = a_end - (prefix_sums[a_end] - prefix_sums[a_start])
        b_split = b_end - (prefix_sums[b_end] - prefix_sums[b_start])
        children = np.hstack(
            [
                (a_start, a_split, b_start, b_split, distance_budget),
                (a_split, a_end, b_split, b_end, distance_budget),
                (a_start, a_split, b_split, b_end, distance_budget - 1),
                (a_split, a_end, b_start, b_split, distance_budget - 1),
            ]
        )
        a_start, a_end, b_start, b_end, distance_budget = children
        is_valid = (
            (distance_budget >= 0)
            & (a_start < a_end)
            & (b_start < b_end)
            & (a_start <= b_start)
        )
        children = children.compress(is_valid, axis=1)
        for offset in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append((children[:, offset : offset + _PAIRS_PER_BATCH], depth + 1))
