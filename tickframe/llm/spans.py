"""Remove overlapping spans from concatenated documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickframe.llm.arrays import sum_segments

SPANS_TYPE = "array<struct<start: long, end: long>>"


class RemovalResult(NamedTuple):
    """A per-symbol keep mask, plus each document's removed symbol count and merged spans."""

    kept: np.ndarray
    counts: np.ndarray
    spans: pa.Array


def remove_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> RemovalResult:
    """Merge half-open spans for removal, each within one document delimited by ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    doc_index = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_index[1:] != doc_index[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc_index = doc_index[is_new_span]

    lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=offsets[-1]
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    span_offsets = np.searchsorted(doc_index, np.arange(len(offsets)))
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_index], ends - offsets[doc_index]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans)
    return RemovalResult(keep_mask, sum_segments(ends - starts, span_offsets), spans)
