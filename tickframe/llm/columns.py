"""Column expressions and aliasing helpers shared by the corpus operators."""

import string
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    split,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def sanitize_text() -> Column:
    """Return ``text_or_empty()`` with malformed UTF-8 replaced, for character-level operations."""
    return make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using ``lower`` as a fast path for pure ASCII strings."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def get_partition_offset(totals: Mapping[int, int], partition_col: str) -> Column:
    """Return the sum of ``totals`` over all partitions before the one in ``partition_col``."""
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<long>"), partition_col
    )


def get_id_field_ddl(docs: DataFrame) -> str:
    """Return the DDL field definition for ``doc_id``, using its data type in ``docs``."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def alias_passthrough_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Alias all columns except ``used_cols`` to avoid name collisions with operator columns."""
    return docs.toDF(*_get_temporary_names(docs, used_cols))


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, *used_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs, *used_cols)`` on ``df`` and drop any added columns."""
    return df.select(*_get_temporary_names(docs, used_cols)).toDF(*docs.columns)


def _get_temporary_names(docs: DataFrame, used_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name in used_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
