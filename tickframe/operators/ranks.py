"""Percentile ranks within a series.

A value's percentile rank is its ascending rank divided by the series' non-null count. Ties get
their average rank, and nulls are not ranked. Neither ``percent_rank`` nor ``cume_dist`` has
these semantics.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickframe.operators.per_series import map_series
from tickframe.series import DAILY, UNBOUNDED_FRAME, SeriesSpec

type Ranking = Callable[[DataFrame, Mapping[str, str], SeriesSpec], DataFrame]


def add_percentile_ranks(
    df: DataFrame, rank_cols: Mapping[str, str], series: SeriesSpec = DAILY
) -> DataFrame:
    """Add percentile ranks over the whole series. ``rank_cols`` maps output columns to input columns.

    Any type can be ranked and unused ranks are pruned, but a task holds a sorted copy of its rows
    for each rank. For several double columns, ``add_ranks_in_one_pass`` uses less memory.
    """

    def build_rank_sql(column: str) -> str:
        window_sql = (
            f"PARTITION BY {', '.join(series.keys)} ORDER BY {column} NULLS LAST"
        )
        full_window_sql = f"{window_sql} {UNBOUNDED_FRAME}"
        avg_rank_sql = (
            f"(rank() OVER ({window_sql}) + count({column}) OVER ({window_sql})) / 2"
        )
        return f"if({column} IS NULL, NULL, try_divide({avg_rank_sql}, count({column}) OVER ({full_window_sql})))"

    return df.selectExpr(
        "*",
        *(f"{build_rank_sql(column)} AS {name}" for name, column in rank_cols.items()),
    )


def _compute_percentile_ranks(values: np.ndarray) -> np.ndarray:
    return pd.DataFrame(values).rank(pct=True).to_numpy()


def add_ranks_in_one_pass(
    df: DataFrame, rank_cols: Mapping[str, str], series: SeriesSpec = DAILY
) -> DataFrame:
    """Like ``add_percentile_ranks`` for doubles, but sorts one series at a time. NaN is not ranked."""
    return map_series(
        df, series, list(rank_cols.values()), _compute_percentile_ranks, list(rank_cols)
    )


def make_fused_ranking(
    input_cols: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    output_cols: Sequence[str],
) -> Ranking:
    """Return a variant of ``add_ranks_in_one_pass`` that also applies ``func`` in the same ``map_series`` pass."""

    def add_fused_ranks(
        df: DataFrame, rank_cols: Mapping[str, str], series: SeriesSpec
    ) -> DataFrame:
        def rank_and_apply(values: np.ndarray) -> np.ndarray:
            rank_inputs, func_inputs = np.hsplit(values, [len(rank_cols)])
            return np.column_stack(
                [_compute_percentile_ranks(rank_inputs), func(func_inputs)]
            )

        return map_series(
            df,
            series,
            [*rank_cols.values(), *input_cols],
            rank_and_apply,
            [*rank_cols, *output_cols],
        )

    return add_fused_ranks


def add_latest_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    series: SeriesSpec = DAILY,
    among: str = "true",
) -> DataFrame:
    """Like ``add_percentile_ranks``, but ranks only each series' latest row matching ``among``.

    Other rows get null. A single value can be ranked by counting, which avoids a sort per column.
    """
    full_window_sql = series.over(UNBOUNDED_FRAME)
    time_col = series.time

    def build_rank_sql(column: str) -> str:
        count_lt_sql, count_le_sql = (
            f"count_if({column} {op} _latest.{column}) {full_window_sql}"
            for op in ("<", "<=")
        )
        percentile_sql = f"try_divide(({count_lt_sql} + 1 + {count_le_sql}) / 2, count({column}) {full_window_sql})"
        return f"if({time_col} = _latest.{time_col} AND {column} IS NOT NULL, {percentile_sql}, NULL)"

    candidate_sql = (
        f"if({among}, struct({time_col}, {', '.join(rank_cols.values())}), NULL)"
    )
    with_latest_df = df.selectExpr(
        "*", f"last({candidate_sql}) IGNORE NULLS {full_window_sql} AS _latest"
    )
    ranked_df = with_latest_df.selectExpr(
        "*",
        *(f"{build_rank_sql(column)} AS {name}" for name, column in rank_cols.items()),
    )
    return ranked_df.drop("_latest")


def add_ranks_to_date(
    df: DataFrame, rank_cols: Mapping[str, str], series: SeriesSpec = DAILY
) -> DataFrame:
    """Like ``add_percentile_ranks``, but ranks over an expanding window ending at the current row."""

    def compute_expanding_ranks(values: np.ndarray) -> np.ndarray:
        return pd.DataFrame(values).expanding().rank(pct=True).to_numpy()

    return map_series(
        df, series, list(rank_cols.values()), compute_expanding_ranks, list(rank_cols)
    )
