"""Store a corpus as small shards that jobs can process repeatedly without shuffling text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.llm.arrays import get_bytes_and_offsets, split_ranges_by_size
from tickframe.llm.columns import get_id_field_ddl, text_or_empty
from tickframe.workspace import materialize_bucketed

SHARD_BYTES = 4 << 20

# Per-row overhead added to the text size, so that shards of empty texts are bounded too.
_ROW_BYTES = 32
# An odd multiplier permutes the 64-bit integers, so shard ids are unique and well distributed.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def store_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Store ``doc_id`` and the bytes of ``text`` in shards of about ``shard_bytes``.

    The input is sharded as it is read, and documents are never split. The table is bucketed by
    ``shard``. The key (``shard``, ``row``) is unique even if document ids are null or duplicated.
    """

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_index = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = get_bytes_and_offsets(batch["text"])
            offsets += _ROW_BYTES * np.arange(len(offsets))
            for start, stop in split_ranges_by_size(offsets, shard_bytes):
                shard_index += 1
                shard_ids = np.full(
                    stop - start, shard_index * _HASH_MULTIPLIER % 2**64 - 2**63
                )
                shard_batch = batch[start:stop].append_column(
                    "shard", pa.array(shard_ids)
                )
                yield shard_batch.append_column(
                    "row", pa.array(np.arange(stop - start))
                )

    binary_docs = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    schema = f"{get_id_field_ddl(docs)}, text binary, shard long, row long"
    return materialize_bucketed(
        binary_docs.mapInArrow(assign_shards, schema), "shards", "shard"
    )


def split_shards(shards: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split shards by id range. Scanning one split skips the files of the others."""
    bounds = [2**64 * i // num_splits - 2**63 for i in range(num_splits + 1)]
    return [
        shards.where(col("shard").between(lo, hi - 1))
        for lo, hi in zip(bounds, bounds[1:])
    ]


def map_shards(shards: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Call ``func(documents)`` once per shard. It must return one array per ``schema`` column."""
    output_schema, to_table = _build_output_converter(schema)

    def process_shard(key: tuple, documents: pa.Table) -> pa.Table:
        return to_table(key, func(_to_sorted_batch(documents)))

    return shards.groupBy("shard").applyInArrow(process_shard, output_schema)


def cogroup_shards(
    shards: DataFrame, other: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup with ``other`` on ``shard`` and call ``func(documents, rows)`` once per shard."""
    output_schema, to_table = _build_output_converter(schema)

    def process_shard(key: tuple, documents: pa.Table, rows: pa.Table) -> pa.Table:
        return to_table(key, func(_to_sorted_batch(documents), rows))

    return (
        shards.groupBy("shard")
        .cogroup(other.groupBy("shard"))
        .applyInArrow(process_shard, output_schema)
    )


def _to_sorted_batch(documents: pa.Table) -> pa.RecordBatch:
    return documents.sort_by("row").combine_chunks().to_batches()[0]


def _build_output_converter(schema: str) -> tuple[StructType, Callable]:
    output_schema = StructType.fromDDL(f"shard long, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def to_table(key: tuple, columns: list) -> pa.Table:
        return pa.table(
            [pa.repeat(key[0], len(columns[0])), *columns], schema=arrow_schema
        )

    return output_schema, to_table
