"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

import xxhash


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_windows(
    sequences: list[Sequence], window: int
) -> list[tuple[list, list]]:
    """Remove repeated windows and return each sequence's remaining items and removed spans."""
    start_ranges = [range(len(seq) - window + 1) for seq in sequences]
    counts = Counter(
        seq[i : i + window]
        for seq, starts in zip(sequences, start_ranges)
        for i in starts
    )
    results = []
    for seq, starts in zip(sequences, start_ranges):
        covered = [False] * len(seq)
        for i in starts:
            if counts[seq[i : i + window]] > 1:
                covered[i : i + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(seq)), covered.__getitem__)
            if removed
        ]
        remaining = [item for item, removed in zip(seq, covered) if not removed]
        results.append((remaining, [(run[0], run[-1] + 1) for run in runs]))
    return results


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = as_bytes(text).lower().split()
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def find_hamming_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if left < right and ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def compute_source_targets(
    sizes: dict, weight_cycle: Sequence[int], budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_limit = [
            name for name in uncapped if shares[name] > max_epochs * sizes[name]
        ]
        if not over_limit:
            return {name: float(target) for name, target in (capped | shares).items()}
        capped |= {name: max_epochs * sizes[name] for name in over_limit}


def top_k(vectors: dict[int, dict], query: dict, k: int) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vec_id, vector in vectors.items()
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
