"""Sample text positions so that identical windows are always sampled at the same offset.

A window's anchor (minimizer) is its n-gram with the smallest hash, leftmost on ties (winnowing:
Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so a window can
repeat only if its anchor does. Adjacent windows usually share an anchor, so anchors are sparse.
"""

from typing import NamedTuple

import numpy as np

from tickframe.llm.arrays import hash_ngrams, reduce_sliding_windows

# Windows per block, small enough for repeated passes to stay in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Runs of windows sharing an anchor: start offsets of the anchor, first and last window."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_segments(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Assign every window of the documents delimited by ``offsets`` to exactly one segment."""
    num_windows = len(symbols) - window_size + 1
    if num_windows <= 0:
        return Segments(*np.empty((3, 0), np.int64))
    anchors = []
    segment_starts = []
    previous_anchor = -1
    for start in range(0, num_windows, _BLOCK_SIZE):
        keys = (
            hash_ngrams(
                symbols[start : start + _BLOCK_SIZE + window_size - 1], ngram_size
            )
            & ~_POSITION_MASK
        )
        keys |= np.arange(len(keys), dtype=np.uint64)
        window_anchors = (
            reduce_sliding_windows(keys, window_size - ngram_size + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        boundaries = np.flatnonzero(
            np.diff(window_anchors, prepend=previous_anchor - start) != 0
        )
        anchors.append(window_anchors[boundaries] + start)
        segment_starts.append(boundaries + start)
        previous_anchor = window_anchors[-1] + start
    anchor = np.concatenate(anchors)
    first = np.concatenate(segment_starts)
    doc_indices = np.searchsorted(offsets, anchor, "right") - 1
    last = np.minimum(
        np.append(first[1:], num_windows) - 1, offsets[doc_indices + 1] - window_size
    )
    first = np.maximum(first, offsets[doc_indices])
    is_nonempty = first <= last
    return Segments(anchor[is_nonempty], first[is_nonempty], last[is_nonempty])
