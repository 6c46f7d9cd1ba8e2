"""Token ids stored as Parquet list columns, laid out for selective reads.

Files hold ascending ranges of ``doc_id``. Row groups and pages are small, and Parquet's page index
records each page's id range, so a filter on ``doc_id`` reads only the token pages that it needs.
Lengths and offsets are separate columns and can be read without scanning the tokens.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from tickframe.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    split_ranges_by_size,
    get_list_offsets,
)
from tickframe.llm.columns import get_id_field_ddl, get_partition_offset, sanitize_text
from tickframe.llm.piece_encoder import PieceEncoder

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
ROWS_PER_PAGE = 128

# With dictionary encoding disabled, Parquet v2 uses delta binary packing for integers.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    encoding: Literal["dictionary", "delta"] = "dictionary",
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``path``.

    ``tokenizer_file`` uses the JSON format of the tokenizers library. No other special tokens are
    added, and long texts are never truncated. Null text is treated as empty and yields only
    ``end_id``. Null document ids sort first, and rows with duplicate ids are all written, ordered
    by a hash of their text. Other columns are ignored, and empty input produces a readable dataset
    with no rows.
    """
    if encoding not in _ENCODINGS:
        raise ValueError(
            f"encoding must be one of {sorted(_ENCODINGS)}, not {encoding!r}"
        )
    # Each worker loads a broadcast once, so the encoder stored in it and its word cache are reused
    # across that worker's tasks in this job. The broadcast size is bounded by the tokenizer file.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"], end_id)
        encoder, tokens_written = state["encoder"], 0
        for batch in batches:
            for start, stop in split_ranges_by_size(
                get_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
            ):
                token_ids = encoder.encode(batch["text"][start:stop])
                offsets = tokens_written + get_list_offsets(token_ids)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:stop],
                        "part": np.full(
                            stop - start, TaskContext.get().partitionId(), np.int32
                        ),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )

    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        # Rows are large, so check the page size more often than every 100 rows.
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
        "parquet.size.statistics.enabled": False,
    }
    # Sort before tokenizing, because text is cheaper to shuffle than token ids.
    # The source partition id splits up identical rows so that they cannot produce a huge file.
    sort_keys = [col("doc_id"), xxhash64("text"), col("origin")]
    schema = f"{get_id_field_ddl(docs)}, part int, offset long, n_tokens long, token_ids array<int>"
    (
        docs.select("doc_id", "text", spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(encode_batches, schema)
        .write.options(**parquet_options, **_ENCODINGS[encoding])
        .parquet(path, compression="zstd")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    The result is a plain scan, so predicate pushdown and column pruning apply. Computing ``start``
    takes one sum per file, using only the token counts.
    """
    df = spark.read.parquet(path)
    tokens_per_partition = dict(df.groupBy("part").sum("n_tokens").collect())
    start = get_partition_offset(tokens_per_partition, "part") + col("offset")
    return df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def ids_crc32(token_ids: str) -> Column:
    """Compute the CRC-32 of a list column's ids as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        ranges = pairwise(get_list_offsets(id_lists).tolist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in ranges], pa.int64()
        )

    return checksum(token_ids)
