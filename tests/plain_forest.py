"""Reference isolation forest used to validate the optimized implementation."""

import math

import numpy as np


def average_path_length(num_rows: int) -> float:
    if num_rows <= 2:
        return num_rows - 1
    return 2 * (math.log(num_rows - 1) + 0.5772156649) - 2 * (num_rows - 1) / num_rows


def _compute_path_lengths(
    rng, train_points: np.ndarray, test_points: np.ndarray, remaining_depth: int
) -> np.ndarray:
    low = train_points.min(axis=0)
    high = train_points.max(axis=0)
    splittable_features = np.flatnonzero(low < high)
    if remaining_depth == 0 or len(splittable_features) == 0 or len(test_points) == 0:
        return np.full(
            len(test_points), average_path_length(len(train_points)), dtype=float
        )
    feature = splittable_features[rng.integers(len(splittable_features))]
    threshold = min(
        rng.uniform(low[feature], high[feature]), np.nextafter(high[feature], -np.inf)
    )
    path_lengths = np.empty(len(test_points))
    for compare in (np.less_equal, np.greater):
        mask = compare(test_points[:, feature], threshold)
        train_subset = train_points[compare(train_points[:, feature], threshold)]
        path_lengths[mask] = 1 + _compute_path_lengths(
            rng, train_subset, test_points[mask], remaining_depth - 1
        )
    return path_lengths


def compute_reference_scores(
    train_points: np.ndarray, test_points: np.ndarray, num_trees: int = 500
) -> np.ndarray:
    rng = np.random.default_rng(7)
    sample_size = min(256, len(train_points))
    total_path_lengths = sum(
        _compute_path_lengths(
            rng,
            rng.choice(train_points, sample_size, False),
            test_points,
            math.ceil(math.log2(sample_size)),
        )
        for _ in range(num_trees)
    )
    return 2 ** (-total_path_lengths / num_trees / average_path_length(sample_size))


def assert_close_scores(actual, expected) -> None:
    """Assert that 99% of scores match within 0.04 and all within 0.1, allowing for random sampling."""
    errors = np.abs(np.asarray(actual) - expected)
    assert errors.max() <= 0.1
    assert (errors <= 0.04).mean() >= 0.99
