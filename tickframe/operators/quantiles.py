"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.workspace import materialize, drop_scratch_tables

HISTOGRAM_BINS = 16_384


def exact_quantile(
    df: DataFrame, column: str, probability: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of a column of finite values, per group.

    Iterative histogram refinement finds the two values that bracket the quantile. Groups of all
    sizes use the same code path, and no task holds more of a group than one histogram.
    """
    values_df = df.select(*keys, col(column).alias("value")).filter("value IS NOT NULL")
    group_key = struct(lit(0).alias("_all"), *keys).alias("group")
    value_counts_df = materialize(
        values_df.groupBy(group_key, "value").count(), "quantile-values"
    )
    searches_df = materialize(
        _init_rank_searches(value_counts_df, probability), "quantile-targets"
    )
    while not searches_df.filter("low < high").isEmpty():
        previous_df = searches_df
        searches_df = materialize(
            _narrow_search_ranges(value_counts_df, searches_df), "quantile-targets"
        )
        drop_scratch_tables(previous_df)
    drop_scratch_tables(value_counts_df)
    quantile_expr = expr("min(low) + min(weight) * (max(low) - min(low)) AS quantile")
    quantiles_df = searches_df.groupBy("group").agg(quantile_expr)
    return quantiles_df.select(*(f"group.{name}" for name in keys), "quantile")


def _init_rank_searches(value_counts_df: DataFrame, probability: float) -> DataFrame:
    """Initialize a search for each of the two ranks that bracket a group's quantile.

    ``place`` is the 0-based target rank within the range ``low..high``.
    """
    group_stats_df = value_counts_df.groupBy("group").agg(
        count("*").alias("distinct_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        ((F.sum("count") - 1) * probability).alias("position"),
    )
    return group_stats_df.selectExpr(
        "group",
        "distinct_values",
        "position - floor(position) AS weight",
        "posexplode(array(floor(position), ceil(position))) AS (side, place)",
        "low",
        "high",
    )


def _narrow_search_ranges(
    value_counts_df: DataFrame, searches_df: DataFrame
) -> DataFrame:
    """Narrow each search range to the histogram bin that contains its target rank."""
    search_cols = ["group", "distinct_values", "weight", "side"]
    joined_df = join_spreading_hot_keys(
        value_counts_df, searches_df, ["group"], "distinct_values", "value"
    )
    # The maximum always gets its own bin, so the range shrinks even if high - low overflows.
    normalized_sql = (
        "if(value = high, 1, nanvl(try_divide(value - low, high - low), 0.5))"
    )
    bin_index = expr(f"floor({normalized_sql} * {HISTOGRAM_BINS}) AS cell")
    histogram_df = (
        joined_df.filter("value BETWEEN low AND high")
        .groupBy(*search_cols, "place", bin_index)
        .agg(
            F.sum("count").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group", "side").orderBy("cell")
    ) - col("size")
    bin_ranks_df = histogram_df.withColumn("place", col("place") - preceding_count)
    return bin_ranks_df.filter("place >= 0 AND place < size").select(
        *search_cols, "place", "low", "high"
    )
