"""Sort-based exact deduplication using only DataFrame functions.

Range bounds are computed from a sample of the normalised texts and used to range-partition all
rows. Spark's external sort makes equal texts adjacent, and a full comparison with the previous row
detects the start of each duplicate group. The corpus is shuffled once.

A range bound consists of a text prefix, a checksum that distinguishes texts with the same prefix,
and a hash of the id. This keeps bounds small and lets them split a duplicate group that is too
large for one partition. Totals for such groups are aggregated before any shuffle. No bound can
separate rows that also share an id, so only one copy of a heavily duplicated row is sorted.
"""

from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sha2,
    split,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from tickframe.llm.columns import (
    ascii_lower,
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize

SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 500_000

_PREFIX_BYTES = 24
_CONTENT_KEY_LENGTH = 2 * _PREFIX_BYTES + 16
_KEEP_STRATEGIES = {
    "smallest": (F.min, asc_nulls_last),
    "largest": (F.max, desc_nulls_last),
}

type Keep = Literal["smallest", "largest"]


def find_copies(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts of any length are duplicates if they are identical after ASCII lower-casing; null is
    treated as the empty string. Exactly one row per group is flagged ``kept``: the one with the
    smallest or largest id, or a single copy of it if that row is duplicated. A null id is kept only
    if all ids in the group are null. Other columns are ignored, and empty input returns no rows.
    """
    flagged = _flag_kept_rows(docs.select("doc_id", "text"), keep, passes_text=False)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the rows that ``find_copies`` flags as kept, with all columns unchanged."""
    flagged = _flag_kept_rows(
        alias_passthrough_columns(docs, "doc_id", "text"), keep, passes_text=True
    )
    return restore_passthrough_columns(flagged.filter("kept"), docs, "doc_id", "text")


def _flag_kept_rows(rows: DataFrame, keep: Keep, passes_text: bool) -> DataFrame:
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_STRATEGIES)}, not {keep!r}"
        )
    keep_agg, keep_order = _KEEP_STRATEGIES[keep]
    rows = rows.withColumn("content", _normalise_text(text_or_empty()))
    num_ranges = get_shuffle_partitions(rows.sparkSession)
    sample_size = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    sample = _sample_keys(rows, sample_size)
    bounds = _compute_range_bounds(sample, num_ranges)
    key_counts = Counter(key for key, _ in sample)
    hot_keys = {
        key for key in key_counts if key_counts[key] > max(sample_size // num_ranges, 1)
    }
    to_sort, extra_copies = (
        _split_off_duplicates(rows, hot_keys) if hot_keys else (rows, None)
    )

    partitioned = to_sort.withColumn("range", _find_range_index(_sort_key(), bounds))
    partitioned = partitioned.repartitionById(len(bounds) + 1, "range")
    if passes_text:
        # Normalising again costs CPU time but avoids shuffling a second copy of the text.
        partitioned = partitioned.withColumn(
            "content", _normalise_text(text_or_empty())
        )

    sorted_window = Window.partitionBy("range").orderBy("content", keep_order("doc_id"))
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    digest = sha2("content", 256)
    runs = (
        partitioned.withColumn(
            "leads", ~lag("content").over(sorted_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("leads").over(cumulative_window))
        .withColumn("text_sha256", digest)
        .withColumns(
            {
                "keep_id": keep_agg("doc_id").over(run_window),
                "group_size": count("*").over(run_window),
            }
        )
    )
    if hot_keys:
        duplicates = extra_copies.withColumns(
            {"leads": lit(False), "text_sha256": digest}
        )
        runs = runs.unionByName(duplicates, allowMissingColumns=True)
    intra_group_keys = hot_keys | {
        key for key in bounds if len(key) > _CONTENT_KEY_LENGTH
    }
    if split_group_keys := {key[:_CONTENT_KEY_LENGTH] for key in intra_group_keys}:
        # A group is split only if it fills a range, so the range count bounds the broadcast size.
        totals = broadcast(
            _aggregate_groups(rows, split_group_keys, keep_agg("doc_id"))
        )
        runs = runs.join(totals, "text_sha256", "left").withColumns(
            {
                "keep_id": coalesce("overall_id", "keep_id"),
                "group_size": coalesce("overall_size", "group_size"),
            }
        )
    return runs.withColumn("kept", expr("leads AND doc_id <=> keep_id"))


def _sample_keys(rows: DataFrame, sample_size: int) -> list[tuple[str, int]]:
    """Sample about ``sample_size`` rows and return sorted (sort key, text size in bytes) pairs."""
    sampled = rows.sample(sample_size / max(rows.count(), sample_size), seed=0)
    return sorted(sampled.select(_sort_key(), octet_length("content")).collect())


def _compute_range_bounds(sample: list[tuple[str, int]], num_ranges: int) -> list[str]:
    """Return ascending sort keys that split the rows into ranges of roughly equal byte size."""
    if not sample:
        return []
    cumulative_bytes = list(accumulate(size + len(key) for key, size in sample))
    keys = [
        sample[bisect_left(cumulative_bytes, cumulative_bytes[-1] * i / num_ranges)][0]
        for i in range(1, num_ranges)
    ]
    # Only split a group that fills a whole range; otherwise move the bound to the group's start.
    bound_counts = Counter(key[:_CONTENT_KEY_LENGTH] for key in set(keys))
    return sorted(
        {
            (
                key
                if bound_counts[key[:_CONTENT_KEY_LENGTH]] > 1
                else key[:_CONTENT_KEY_LENGTH]
            )
            for key in keys
        }
    )


def _split_off_duplicates(
    rows: DataFrame, keys: set[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows with the given sort keys and return (remaining rows, removed copies)."""
    is_hot_key = _sort_key().isin(keys)
    numbered = rows.filter(is_hot_key).withColumn("copy", monotonically_increasing_id())
    copies = materialize(numbered, "repeated-rows")
    # Safe to broadcast: one id per key, and each key accounts for a range's share of the sample.
    first_ids = (
        copies.groupBy("doc_id", "content")
        .agg(F.min("copy").alias("copy"))
        .select("copy")
    )
    first_copies, extra_copies = (
        copies.join(broadcast(first_ids), "copy", how) for how in ("semi", "anti")
    )
    return rows.filter(~is_hot_key).unionByName(
        first_copies.drop("copy")
    ), extra_copies.drop("copy")


def _find_range_index(key: Column, bounds: list[str]) -> Column:
    """Count the bounds less than or equal to ``key`` using binary search."""
    bounds_array = split(lit(",".join(bounds)), ",")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(state: Column, step: Column) -> Column:
        probe_index = state["passed"] + step
        next_index = when(
            try_element_at(bounds_array, probe_index) <= state["key"], probe_index
        )
        return state.withField("passed", next_index.otherwise(state["passed"]))

    initial_state = struct(key.alias("key"), lit(0).alias("passed"))
    return aggregate(lit(steps).cast("array<int>"), initial_state, advance)["passed"]


def _aggregate_groups(
    rows: DataFrame, content_keys: set[str], keep_id_agg: Column
) -> DataFrame:
    """Compute the size and kept id of the groups with the given content keys.

    Rows are prefiltered by prefix to avoid normalising other texts in full.
    """
    prefixes = {key[: 2 * _PREFIX_BYTES] for key in content_keys}
    matches_prefix = _hex_prefix(
        _normalise_text(left(text_or_empty(), lit(_PREFIX_BYTES)))
    ).isin(prefixes)
    return (
        rows.filter(when(matches_prefix, _content_key().isin(content_keys)))
        .groupBy("content")
        .agg(keep_id_agg.alias("overall_id"), count("*").alias("overall_size"))
        .select(sha2("content", 256).alias("text_sha256"), "overall_id", "overall_size")
    )


def _normalise_text(text: Column) -> Column:
    return ascii_lower(text).cast("binary")


def _hex_prefix(content: Column) -> Column:
    return rpad(F.hex(substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")


def _content_key() -> Column:
    return concat(_hex_prefix(col("content")), _hash_digits("content"))


def _sort_key() -> Column:
    return concat(_content_key(), _hash_digits("doc_id"))


def _hash_digits(column: str) -> Column:
    return lpad(F.hex(xxhash64(column)), 16, "0")
