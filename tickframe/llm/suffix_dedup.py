"""Deduplication of long byte sequences with a logarithmic family of suffix arrays."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from tickframe.llm.columns import get_id_field_ddl
from tickframe.llm.long_matches import VARIANTS_PER_CORE, find_repeated_spans
from tickframe.llm.shards import SHARD_BYTES, cogroup_shards, split_shards, store_shards
from tickframe.llm.spans import SPANS_TYPE, remove_spans
from tickframe.llm.suffix_index import SuffixIndex
from tickframe.workspace import drop_scratch_tables


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 3,
    shard_bytes: int = SHARD_BYTES,
    kinds_per_core: int = VARIANTS_PER_CORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept_bytes`` per input row.

    A UTF-8 byte is removed if it is part of ``min_length`` consecutive bytes of one document that
    also occur elsewhere in the input, including overlapping occurrences in the same document.
    ``spans`` lists the maximal removed runs as half-open byte ranges. A span may split a multi-byte
    character, so the output is binary. The corpus is indexed in ``batches``; this parameter and
    those after it only affect performance.

    Null text is treated as empty, and long texts are never truncated. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Other columns
    are ignored, and empty input returns no rows.
    """
    if min_length < 1 or batches < 1:
        raise ValueError("min_length and batches must be at least 1")
    shards = store_shards(docs, shard_bytes)
    index = SuffixIndex(min_length)
    prefix_matches = [index.add(batch) for batch in split_shards(shards, batches)]
    index.close()
    spans = find_repeated_spans(
        shards,
        reduce(DataFrame.union, prefix_matches),
        min_length,
        index.head_bytes,
        kinds_per_core,
    )
    drop_scratch_tables(*prefix_matches)
    result_ddl = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary"
    return cogroup_shards(
        shards, spans, _remove_byte_spans, f"{get_id_field_ddl(docs)}, {result_ddl}"
    ).drop("shard")


def _remove_byte_spans(documents: pa.RecordBatch, spans: pa.Table) -> list:
    data, offsets = get_bytes_and_offsets(documents["text"])
    removal = remove_spans(spans["start"].to_numpy(), spans["end"].to_numpy(), offsets)
    n_bytes = np.diff(offsets)
    kept_bytes = to_binary_array(
        data[removal.kept], lengths_to_offsets(n_bytes - removal.counts)
    )
    return [documents["doc_id"], n_bytes, removal.counts, removal.spans, kept_bytes]
