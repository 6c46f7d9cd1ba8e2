"""Isolation forest (Liu, Ting and Zhou, 2008), fitted locally to a single series or sample.

Anomalous rows are isolated by fewer random splits, so their paths through the trees are shorter.
All trees are built together, level by level, in flat arrays: the roots are nodes ``trees`` to
``2 * trees - 1`` and the children of node ``i`` are ``2 * i`` and ``2 * i + 1``.
A node that does not split has an infinite threshold and routes all rows to its left child.
"""

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649

# Rows per scoring batch, sized so their node indices across all trees fit in the CPU cache.
SCORING_BATCH_SIZE = 128

# Magic bytes that identify the legacy serialization format, which stored every node.
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


class ForestSettings(NamedTuple):
    """Hyperparameters: number of trees, maximum samples per tree and random seed."""

    trees: int = 200
    max_samples: int = 256
    seed: int = 42


class Forest(NamedTuple):
    """A fitted forest, holding each internal node's split and each last-level node's path length."""

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    sample_size: int

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]. Rows above 0.5 are easier to isolate than a typical row."""
        scores = np.empty(len(points))
        for start in range(0, len(points), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            scores[batch] = self.score_leaves(self._leaves(points[batch]))
        return scores

    def score_leaves(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Compute anomaly scores from a matrix of leaf indices with one column per tree."""
        if self.sample_size == 1:
            return np.full(len(leaf_indices), 0.5)
        mean_path_length = _gather(self.path_length, leaf_indices).mean(axis=1)
        return np.exp2(-mean_path_length / average_path_length(self.sample_size))

    def _leaves(self, points: np.ndarray) -> np.ndarray:
        max_depth = _depth_limit(self.sample_size)
        num_trees = len(self.path_length) >> max_depth
        row_offsets = np.arange(0, points.size, points.shape[1]).repeat(num_trees)
        node_ids = np.tile(np.arange(num_trees, 2 * num_trees), len(points))
        for _ in range(max_depth):
            values = _get_split_feature_values(
                points, row_offsets, self.feature, node_ids
            )
            _descend(node_ids, values > _gather(self.threshold, node_ids))
        return node_ids.reshape(-1, num_trees) - len(self.path_length)

    def to_bytes(self) -> bytes:
        """Serialize the split nodes and reachable leaves to a compressed NumPy archive."""
        split_mask = self.threshold != np.inf
        buffer = io.BytesIO()
        reachable_lengths = self.path_length[
            _reachable_leaves(split_mask, self.sample_size)
        ]
        lengths, codes = np.unique(reachable_lengths, return_inverse=True)
        # A threshold's low six bytes are random, so the high bytes compress better stored separately.
        threshold_bytes = (
            self.threshold[split_mask].astype("<f8").view(np.uint8).reshape(-1, 8)
        )
        np.savez_compressed(
            buffer,
            splits=np.packbits(split_mask),
            feature=_downcast_counts(self.feature[split_mask]),
            low_bytes=threshold_bytes[:, :6],
            high_bytes=np.asfortranarray(threshold_bytes[:, 6:]),
            lengths=lengths,
            codes=np.asfortranarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4)),
            sizes=[len(split_mask), self.sample_size],
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Forest":
        """Deserialize a forest. The result produces exactly the same scores as the original."""
        if payload.startswith(ZSTD_MAGIC):
            return cls._from_whole_arrays(payload)
        with np.load(io.BytesIO(payload)) as archive:
            arrays = dict(archive)
        num_nodes, sample_size = arrays["sizes"].tolist()
        split_mask = np.unpackbits(arrays["splits"], count=num_nodes).view(bool)
        forest = cls(
            np.zeros(num_nodes, np.intp),
            np.full(num_nodes, np.inf),
            np.zeros(num_nodes),
            sample_size,
        )
        threshold_bytes = np.hstack([arrays["low_bytes"], arrays["high_bytes"]])
        codes = arrays["codes"].ravel().view("<u4")
        forest.feature[split_mask] = arrays["feature"]
        forest.threshold[split_mask] = threshold_bytes.ravel().view("<f8")
        forest.path_length[_reachable_leaves(split_mask, sample_size)] = arrays[
            "lengths"
        ][codes]
        return forest

    @classmethod
    def _from_whole_arrays(cls, payload: bytes) -> "Forest":
        decompressed = pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
        with np.load(io.BytesIO(decompressed)) as archive:
            feature, threshold, path_length, sample_size = (
                archive[name] for name in cls._fields
            )
        return cls(feature.astype(np.intp), threshold, path_length, int(sample_size))


def average_path_length(num_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of further splits needed to isolate one of ``num_rows`` rows."""
    n = np.maximum(num_rows, 2)
    estimate = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(n > 2, estimate, np.equal(num_rows, 2))


def fit_forest(
    points: np.ndarray, settings: ForestSettings
) -> tuple[Forest, np.ndarray]:
    """Fit a forest to a matrix of finite values and score its rows. Deterministic for a given seed."""
    # An unpickled array has a private copy of its dtype, which makes ufunc.at ten times slower.
    points = np.ascontiguousarray(points, dtype=np.float64).view(np.float64)
    rng = np.random.default_rng(settings.seed)
    num_trees = settings.trees
    sample_size = min(settings.max_samples, len(points))
    max_depth = _depth_limit(sample_size)
    row_offsets = (
        _draw_samples(rng, len(points), sample_size, num_trees).T.ravel()
        * points.shape[1]
    )
    node_ids = np.tile(np.arange(num_trees), sample_size)
    feature = np.zeros(num_trees << max_depth, dtype=np.intp)
    threshold = np.full(num_trees << max_depth, np.inf)
    ancestor_splits = np.zeros(num_trees, dtype=np.int8)
    feature_ranges = np.ptp(points, axis=0)
    candidate_features = (
        np.flatnonzero(feature_ranges) if feature_ranges.any() else np.array([0])
    )

    for level in range(max_depth):
        width = num_trees << level
        level_features = feature[width : 2 * width]
        level_thresholds = threshold[width : 2 * width]
        level_features[:] = _gather(
            candidate_features, rng.integers(len(candidate_features), size=width)
        )
        values, low, high = _compute_node_ranges(
            points, row_offsets, node_ids, level_features
        )
        is_constant = (low == high) & (np.bincount(node_ids, minlength=width) > 1)
        if is_constant.any():
            retry_idx = np.flatnonzero(_gather(is_constant, node_ids))
            level_features[is_constant] = _choose_nonconstant_feature(
                rng, points, row_offsets[retry_idx], node_ids[retry_idx]
            )
            values[retry_idx], new_low, new_high = _compute_node_ranges(
                points, row_offsets[retry_idx], node_ids[retry_idx], level_features
            )
            low[is_constant], high[is_constant] = (
                new_low[is_constant],
                new_high[is_constant],
            )
        split_nodes = np.flatnonzero(low < high)
        low, high = low[split_nodes], high[split_nodes]
        sampled_thresholds = low + rng.random(len(split_nodes)) * (high - low)
        level_thresholds[split_nodes] = np.where(
            sampled_thresholds < high, sampled_thresholds, low
        )
        _descend(node_ids, values > _gather(level_thresholds, node_ids))
        ancestor_splits[split_nodes] += 1
        ancestor_splits = np.repeat(ancestor_splits, 2)

    leaf_sizes = np.bincount(node_ids, minlength=num_trees << max_depth)
    path_length = ancestor_splits + _gather(
        average_path_length(np.arange(sample_size + 1)), leaf_sizes
    )
    forest = Forest(feature, threshold, path_length, sample_size)
    if sample_size < len(points):
        return forest, forest.score(points)
    return forest, forest.score_leaves(node_ids.reshape(sample_size, num_trees))


def _depth_limit(sample_size: int) -> int:
    return (sample_size - 1).bit_length()


def _reachable_leaves(split_mask: np.ndarray, sample_size: int) -> np.ndarray:
    """Return a boolean mask of the last-level nodes that a row can reach."""
    reachable = np.ones(len(split_mask) >> _depth_limit(sample_size), bool)
    while (width := len(reachable)) < len(split_mask):
        reachable = np.column_stack(
            [reachable, reachable & split_mask[width : 2 * width]]
        ).ravel()
    return reachable


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and wrap mode is twice as fast as bounds-checked indexing.
    return values.take(indices, mode="wrap")


def _get_split_feature_values(
    points: np.ndarray,
    row_offsets: np.ndarray,
    split_features: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    """Return each row's value for the split feature of its current node."""
    flat_indices = _gather(split_features, node_ids)
    flat_indices += row_offsets
    return _gather(points, flat_indices)


def _descend(node_ids: np.ndarray, goes_right: np.ndarray) -> None:
    node_ids += node_ids
    node_ids += goes_right


def _draw_samples(
    rng: np.random.Generator, num_rows: int, sample_size: int, num_trees: int
) -> np.ndarray:
    """Sample row indices per tree without replacement, taking as many samples as fit in each permutation."""
    trees_per_permutation = num_rows // sample_size
    permutations = np.tile(
        np.arange(num_rows), (-(-num_trees // trees_per_permutation), 1)
    )
    if num_rows > sample_size:
        rng.permuted(permutations, axis=1, out=permutations)
    return permutations[:, : trees_per_permutation * sample_size].reshape(
        -1, sample_size
    )[:num_trees]


def _compute_node_ranges(
    points: np.ndarray,
    row_offsets: np.ndarray,
    node_ids: np.ndarray,
    split_features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's split feature value, and the minimum and maximum of those values per node."""
    values = _get_split_feature_values(points, row_offsets, split_features, node_ids)
    low = np.full(len(split_features), np.inf)
    high = np.full(len(split_features), -np.inf)
    np.minimum.at(low, node_ids, values)
    np.maximum.at(high, node_ids, values)
    return values, low, high


def _choose_nonconstant_feature(
    rng: np.random.Generator,
    points: np.ndarray,
    row_offsets: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    """Choose a random feature per node, non-constant within it if possible, in ascending node order."""
    sort_order = np.argsort(node_ids)
    values = points[row_offsets[sort_order] // points.shape[1]]
    node_starts = np.flatnonzero(np.diff(node_ids[sort_order], prepend=-1))
    is_nonconstant = np.minimum.reduceat(values, node_starts) < np.maximum.reduceat(
        values, node_starts
    )
    return (rng.random(is_nonconstant.shape) + is_nonconstant).argmax(axis=1)
