"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before searching, so a large group of duplicates
costs one trie leaf, and later stages process eight bytes per distinct fingerprint.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, isnull, struct

from tickframe.llm.arrays import iter_text_slices
from tickframe.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from tickframe.llm.components import connected_components
from tickframe.llm.hamming_trie import BITS, link_fingerprints
from tickframe.llm.numbered import materialize_with_row_ids, exclude_rows
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

HASH_SEED = 42

# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, a 64-bit ``fingerprint``, ``component_id`` and ``component_size`` for each
    input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 of more than half of the text's shingles, including duplicates. A text shorter
    than ``shingle_words`` forms one shingle. Null and blank texts have fingerprint 0 and are
    matched like any other. Texts are never truncated.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the component, and is null only if all its ids are null. Duplicate rows each get
    a result, other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return _with_components(
        materialize_with_row_ids(fingerprinted, "fingerprints"), max_distance
    ).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per component: the smallest id, even if that id is duplicated."""
    fingerprinted = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "fingerprint", fingerprint(shingle_words)
    )
    materialized = materialize_with_row_ids(fingerprinted, "fingerprinted")
    clustered = _with_components(
        materialized.select("doc_id", "fingerprint", "row"), max_distance
    )
    deduplicated = exclude_rows(materialized, clustered.filter("row != leader.row"))
    return restore_passthrough_columns(deduplicated, docs, "doc_id", "text")


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            fingerprints = b"".join(
                _simhash(text, shingle_words) for text in texts.to_pylist()
            )
            yield pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash(text_or_empty().cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add the component's ``leader`` and ``component_size`` to materialized rows with row ids."""
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row")
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("documents")
        ),
        "distinct-fingerprints",
    )
    membership = connected_components(link_fingerprints(fingerprints, max_distance))
    clustered = materialize(
        fingerprints.join(
            membership.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint")),
        "placed-fingerprints",
    )
    components = materialize(
        clustered.groupBy("component").agg(
            F.min("first").alias("leader"),
            F.sum("documents").alias("component_size"),
            count("*").alias("prints"),
        ),
        "components",
    )
    labels = join_spreading_hot_keys(
        clustered, components, ["component"], "prints", "fingerprint"
    )
    labels = materialize(
        labels.select("fingerprint", "documents", "leader", "component_size"), "labels"
    )
    drop_scratch_tables(fingerprints, clustered, components)
    return join_spreading_hot_keys(df, labels, ["fingerprint"], "documents", "row")
