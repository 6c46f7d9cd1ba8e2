"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. Within a source, these counts form
a cumulative sum shifted by one random offset, and a document is emitted once for each integer
boundary its interval crosses. Documents are ordered by size, so the sampled word count differs from
the target by less than the source's longest document.

The prefix sum has three levels (documents per slice, slices per size, sizes per source), so neither
a large source nor a large group of equal-length documents ends up in one task. Rows with the same
id and text hash to the same slice; if they skew it, they are counted per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    when,
    xxhash64,
)

from tickframe.llm.columns import (
    WORD_PATTERN,
    get_partition_offset,
    alias_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from tickframe.operators.skew import MAX_HOT_KEYS
from tickframe.workspace import materialize

SLICES_PER_SIZE = 512
ROWS_PER_SLICE = 100_000

_BLOCK_KEYS = ["source_key", "size", "slice"]
# Decimal sums are exact, so no integer is counted twice or skipped at a block boundary.
_DECIMAL_TYPE = "decimal(18, 12)"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(_source_key())
    indexed_sources = materialize(
        sources.select(
            "source",
            spark_partition_id().alias("part"),
            (monotonically_increasing_id() % 2**33).alias("place"),
        ),
        "sources",
    )
    partition_counts = dict(indexed_sources.groupBy("part").count().collect())
    cycle_index = (get_partition_offset(partition_counts, "part") + col("place")) % len(
        weight_cycle
    )
    weight = get(
        lit([float(weight) for weight in weight_cycle]), cycle_index.cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    input row. Sizes are word counts. A total of ``budget`` times the corpus size is allocated to
    sources in proportion to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed. The plan is
    deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a separate source. A source with no positive weight or no words gets target
    0. Null and blank texts have size 0, texts are never truncated, and duplicate rows or ids count
    as separate documents. Other columns are ignored; empty input returns no rows.
    """
    rows = _sample(
        docs.select("doc_id", "text", "source"), weights, budget, max_epochs, seed
    )
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns."""
    required_cols = ("doc_id", "text", "source")
    rows = _sample(
        alias_passthrough_columns(docs, *required_cols),
        weights,
        budget,
        max_epochs,
        seed,
    )
    replicated = rows.withColumn("copy", explode(array_repeat(lit(True), "copies")))
    return restore_passthrough_columns(replicated, docs, *required_cols)


def _sample(
    rows: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative and max_epochs must be at least 1"
        )
    rows = rows.withColumns(
        {
            "source_key": _source_key(),
            "size": regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
            "draw": xxhash64(lit(seed), "doc_id", "text"),
        }
    ).withColumn("slice", pmod("draw", lit(SLICES_PER_SIZE)))
    blocks = materialize(
        rows.groupBy(_BLOCK_KEYS).agg(count("*").alias("documents")), "blocks"
    )
    sources = _compute_source_targets(blocks, weights, budget, max_epochs).withColumns(
        {
            "expected": expr("coalesce(try_divide(target, source_size), 0)").cast(
                _DECIMAL_TYPE
            ),
            "offset": _hash_to_uniform(seed, "source_key").cast(_DECIMAL_TYPE),
        }
    )
    block_offsets = materialize(
        _compute_block_offsets(blocks, materialize(sources, "targets")), "block-starts"
    )
    total_docs, max_block_docs = block_offsets.agg(
        F.sum("documents"), F.max("documents")
    ).first()
    # At most MAX_HOT_KEYS blocks can exceed this threshold, which bounds the broadcast size.
    skew_threshold = max(ROWS_PER_SLICE, (total_docs or 0) // MAX_HOT_KEYS)
    if (max_block_docs or 0) <= skew_threshold:
        return _with_copy_counts(rows, block_offsets, _BLOCK_KEYS)
    skewed_blocks = block_offsets.filter(col("documents") > skew_threshold)
    skewed_rows, other_rows = (
        rows.join(broadcast(skewed_blocks), _BLOCK_KEYS, how)
        for how in ("semi", "anti")
    )
    return _with_copy_counts(other_rows, block_offsets, _BLOCK_KEYS).unionByName(
        _sample_skewed_blocks(skewed_rows, skewed_blocks)
    )


def _with_copy_counts(
    rows: DataFrame, block_offsets: DataFrame, block: list[str]
) -> DataFrame:
    """Add ``copies``, the number of integer boundaries the cumulative sum crosses at each row."""
    prefix_sum = col("block_start") + _sum_preceding("expected", block, "draw")
    copies = floor(prefix_sum + col("expected")) - floor(prefix_sum)
    return rows.join(block_offsets, block).withColumn("copies", copies.cast("int"))


def _sample_skewed_blocks(rows: DataFrame, block_offsets: DataFrame) -> DataFrame:
    """Add copy counts to skewed blocks, split by ``draw`` and partition in sampling order."""
    subblock_keys = [*_BLOCK_KEYS, "draw", "part"]
    rows = materialize(rows.withColumn("part", spark_partition_id()), "crowded-rows")
    subblocks = rows.groupBy(subblock_keys).agg(count("*").alias("documents"))
    start = _advance_offset(
        "block_start", _sum_preceding("documents", _BLOCK_KEYS, "draw", "part")
    )
    subblock_offsets = subblocks.join(
        block_offsets.drop("documents"), _BLOCK_KEYS
    ).withColumn("block_start", start)
    # Force a sort-merge join: duplicate rows compress so well that Spark would broadcast them.
    return _with_copy_counts(rows, subblock_offsets.hint("merge"), subblock_keys).drop(
        "part"
    )


def _compute_source_targets(
    blocks: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute word targets by water-filling, redistributing excess budget to uncapped sources."""
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("given")
    )
    sources = materialize(
        blocks.groupBy("source_key")
        .agg(F.sum(col("size") * col("documents")).alias("source_size"))
        .join(weights, "source_key", "left"),
        "source-sizes",
    )
    weight = greatest(col("given").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = least(cap.cast("double"), weight * words_per_weight)
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_block_offsets(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each block's start: its source offset plus the expected copies in earlier blocks."""
    size_groups = (
        blocks.groupBy("source_key", "size")
        .agg(F.sum("documents").alias("of_size"))
        .withColumn("shorter", _sum_preceding("of_size", ["source_key"], "size"))
        .join(sources, "source_key")
    )
    preceding_docs = col("shorter") + _sum_preceding(
        "documents", ["source_key", "size"], "slice"
    )
    start = _advance_offset("offset", preceding_docs).alias("block_start")
    return blocks.join(size_groups, ["source_key", "size"]).select(
        *_BLOCK_KEYS, "documents", "source_size", "target", "expected", start
    )


def _advance_offset(start: str, doc_count: Column) -> Column:
    return col(start) + doc_count.cast("decimal(15, 0)") * col("expected")


def _sum_preceding(
    value: str, partition_cols: Sequence[str], *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _hash_to_uniform(seed: int, column: str) -> Column:
    return pmod(xxhash64(lit(seed), column), lit(10**12)) / 10**12
