"""Rolling means and standard deviations, exact on constant data and efficient on large windows.

Spark re-aggregates a sliding frame for every row, so a 50-row window costs 50 updates per row.
This module aggregates only ten-row blocks, once per column, and builds larger windows by merging
lagged blocks with the pairwise variance formula (Chan, Golub and LeVeque, 1979). Nothing is
subtracted from a running total, so an outlier causes no rounding error after leaving the window.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickframe.functions.columns import quote_column_names
from tickframe.functions.numbers import (
    SCALE_UP_FACTOR,
    LARGEST_SQUARED,
    SCALE_DOWN_FACTOR,
)
from tickframe.series import DAILY, SeriesSpec

BLOCK_ROWS = 10
NAN = "double('NaN')"


class _Block(NamedTuple):
    """A block of ``rows`` values of ``column``, ending ``age`` rows before the current row."""

    column: str
    rows: int
    age: int

    def name(self, statistic: str) -> str:
        return f"_{self.column}_{statistic}_{self.rows}_{self.age}"

    @property
    def current(self) -> "_Block":
        return self._replace(age=0)


@dataclass(frozen=True)
class TrailingWindow:
    """A window over the last ``rows`` values of ``column``, including the current row."""

    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError(f"A window needs at least one row, not {self.rows}")

    @property
    def full(self) -> str:
        """Name of the boolean column indicating that the window is full and has no nulls."""
        return f"_{self.column}_full_{self.rows}"

    @property
    def mean(self) -> str:
        """Name of the rolling mean column."""
        return f"_{self.column}_mean_{self.rows}"

    @property
    def std(self) -> str:
        """Name of the rolling sample standard deviation column."""
        return f"_{self.column}_std_{self.rows}"

    @property
    def blocks(self) -> list[_Block]:
        lags = range(0, self.rows, BLOCK_ROWS)
        return [
            _Block(self.column, min(BLOCK_ROWS, self.rows - lag), lag) for lag in lags
        ]


def _null_to_nan(expr: str) -> str:
    # This module represents missing values as NaN. NaN propagates through every statistic, so no
    # null counts are needed, and non-nullable arithmetic generates much less code.
    return f"coalesce(double({expr}), {NAN})"


def _downscaled_name(column: str) -> str:
    return f"_{column}_shrunk"


def _downscale_expr(column: str) -> str:
    scaled = f"if(abs(double({column})) < {LARGEST_SQUARED}, {column} * {SCALE_DOWN_FACTOR}, NULL)"
    return f"{_null_to_nan(scaled)} AS {_downscaled_name(column)}"


def _block_agg_exprs(block: _Block, series: SeriesSpec) -> list[str]:
    scaled_col = _downscaled_name(block.column)
    over_clause = series.over(f"ROWS {block.rows - 1} PRECEDING")
    is_partial = f"row_number() {series.over()} < {block.rows}"
    statistics = {
        "sum": _null_to_nan(f"if({is_partial}, NULL, sum({scaled_col}) {over_clause})"),
        "variance": _null_to_nan(f"var_pop({scaled_col}) {over_clause}"),
        # Repeated addition rounds the same way as sum(), so this matches a constant block exactly.
        "flat_sum": " + ".join([scaled_col] * block.rows),
    }
    return [
        f"{sql} AS {block.name(statistic)}" for statistic, sql in statistics.items()
    ]


def _block_lag_exprs(block: _Block, series: SeriesSpec) -> list[str]:
    return [
        f"lag({block.current.name(stat)}, {block.age}, {NAN}) {series.over()} AS {block.name(stat)}"
        for stat in ("sum", "variance")
    ]


def _merged(window: TrailingWindow) -> list[str]:
    shifted_sums = {
        block: f"({block.name('sum')} - {block.current.name('flat_sum')})"
        for block in window.blocks
    }
    shifted_total = " + ".join(shifted_sums.values())
    sum_squares = " + ".join(
        f"{block.rows} * {block.name('variance')} + pow({shifted_sum}, 2) * {1 / block.rows}D"
        for block, shifted_sum in shifted_sums.items()
    )
    sum_sq_deviations = (
        f"abs({sum_squares} - pow({shifted_total}, 2) * {1 / window.rows}D)"
    )
    return [
        f"nanvl({window.column} + ({shifted_total}) / {window.rows} * {SCALE_UP_FACTOR}, NULL) AS {window.mean}",
        f"nanvl(sqrt(try_divide({sum_sq_deviations}, {window.rows - 1})) * {SCALE_UP_FACTOR}, NULL) AS {window.std}",
        f"NOT isnan({' + '.join(block.name('sum') for block in shifted_sums)}) AS {window.full}",
    ]


def add_rolling_stats(
    df: DataFrame, windows: Iterable[TrailingWindow], series: SeriesSpec = DAILY
) -> DataFrame:
    """Add each window's ``full``, ``mean`` and ``std`` columns; statistics are null unless it is full.

    All windows share the same two passes, and unused statistics are pruned. Values with a magnitude
    of ``LARGEST_SQUARED`` or more are treated as missing, so a full window never overflows.
    """
    windows = list(dict.fromkeys(windows))
    blocks = list(dict.fromkeys(block for window in windows for block in window.blocks))
    current_blocks = dict.fromkeys(block.current for block in blocks)
    agg_exprs = [
        sql for block in current_blocks for sql in _block_agg_exprs(block, series)
    ]
    lag_exprs = [
        sql for block in blocks if block.age for sql in _block_lag_exprs(block, series)
    ]
    merge_exprs = [sql for window in windows for sql in _merged(window)]
    downscaled = df.selectExpr(
        "*", *dict.fromkeys(_downscale_expr(block.column) for block in blocks)
    )
    with_blocks = downscaled.selectExpr("*", *agg_exprs).selectExpr("*", *lag_exprs)
    return with_blocks.selectExpr(*quote_column_names(df), *merge_exprs)
