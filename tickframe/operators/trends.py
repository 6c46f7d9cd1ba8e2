"""Compute the trend line, regime, trading range and signal of each series from its features."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lag, least, row_number, when
from pyspark.sql.types import IntegerType

from tickframe.functions import labels
from tickframe.functions.columns import alias_expressions
from tickframe.functions.numbers import finite_or_null_sql, round_half_up
from tickframe.operators.per_series import reduce_series
from tickframe.schema import COVERAGE_SCHEMA, DOUBLE, LONG, build_struct
from tickframe.series import DAILY, SeriesSpec

TRADING_DAYS_PER_YEAR = 252
WEEKS_PER_YEAR = 52

# Support and resistance look back up to 252 rows (minimum 20); the signal's SMA uses 50.
RANGE_ROWS = 252
MIN_RANGE_ROWS = 20
SMA_ROWS = 50

# A slope or R-squared below this magnitude is floating-point noise and must not count as a trend.
ZERO_TOLERANCE = 1e-12

LATEST_FEATURES = ("ret_20d", "rsi", "macd_diff", "momentum")


def zero_if_negligible(expr: str) -> str:
    """Return SQL that replaces ``expr`` with 0 when its magnitude is below ``ZERO_TOLERANCE``."""
    return f"if(abs({expr}) < {ZERO_TOLERANCE}, 0, {expr})"


def annual_slope_pct(rows_per_year: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Return the annualized ``slope`` as a percentage of ``close``, or null if the close is zero."""
    return F.expr(
        finite_or_null_sql(f"try_divide(slope * {rows_per_year}, close) * 100")
    )


def fit_linear_trend(
    features: DataFrame,
    series: SeriesSpec = DAILY,
    rows_per_year: int = TRADING_DAYS_PER_YEAR,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per series with its least-squares trend, coverage and latest ``close``.

    Closes are regressed on the row number to give ``slope``, ``r2`` and ``annual_slope_pct``.
    ``extra`` adds named SQL aggregates to the same pass, where ``_age`` is 0 on the latest row.
    """
    r_squared = (
        "try_divide(pow(covar_pop(close, _age), 2), var_pop(close) * var_pop(_age))"
    )
    aggregates = {
        "row_count": "count(*)",
        "start_date": f"min({series.time})",
        "end_date": f"max({series.time})",
        "close": "min_by(close, _age)",
        "slope": zero_if_negligible("coalesce(-regr_slope(close, _age), 0)"),
        "r2": f"if(count(*) > 1, {zero_if_negligible(f'coalesce({r_squared}, 1)')}, NULL)",
        **(extra or {}),
    }
    numbered = features.withColumn("_age", row_number().over(series.newest_first) - 1)
    fitted = numbered.groupBy(*series.keys).agg(*alias_expressions(aggregates))
    return fitted.withColumn("annual_slope_pct", annual_slope_pct(rows_per_year))


def build_latest_snapshot(
    features: DataFrame,
    series: SeriesSpec = DAILY,
    rows_per_year: int = TRADING_DAYS_PER_YEAR,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one row per series with all of its signal inputs, unrounded.

    Extends ``fit_linear_trend`` with the latest features, the 50-row SMA and the trading range.
    The SMA and range are only needed for the latest row, so they use filtered aggregates.
    """

    def agg_recent_closes(agg_func: str, lookback_rows: int) -> str:
        return f"{agg_func}(close) FILTER (WHERE _age < {lookback_rows})"

    # Clamping the mean to [min, max] makes it exact when all closes are equal.
    low, mean, high = (
        agg_recent_closes(agg_func, SMA_ROWS) for agg_func in ("min", "avg", "max")
    )
    snapshot_aggs = {
        **{name: f"min_by({name}, _age)" for name in LATEST_FEATURES},
        "sma50": f"if(count(*) >= {SMA_ROWS}, least(greatest({mean}, {low}), {high}), NULL)",
        "support": f"if(count(*) >= {MIN_RANGE_ROWS}, {agg_recent_closes('min', RANGE_ROWS)}, NULL)",
        "resistance": f"if(count(*) >= {MIN_RANGE_ROWS}, {agg_recent_closes('max', RANGE_ROWS)}, NULL)",
    }
    return fit_linear_trend(
        features, series, rows_per_year, {**snapshot_aggs, **(extra or {})}
    )


def evaluate_signal_factors(
    snapshot: DataFrame, series: SeriesSpec = DAILY
) -> DataFrame:
    """Return one row per series and bullish condition, with its ``factor`` name and ``passed`` flag."""
    conditions = [
        condition.alias(name)
        for name, condition in labels.evaluate_bullish_conditions().items()
    ]
    factors = snapshot.select(*series.keys, *conditions)
    return factors.unpivot(list(series.keys), None, "factor", "passed")


def add_composite_signal(
    snapshot: DataFrame,
    min_buy_factors: int = labels.MIN_BUY_FACTORS,
    max_sell_factors: int = labels.MAX_SELL_FACTORS,
) -> DataFrame:
    """Add the ``regime``, the ``bullish_factors`` count and the resulting ``signal``."""
    with_factors = snapshot.withColumns(
        {"regime": labels.regime(), "bullish_factors": labels.bullish_factors()}
    )
    return with_factors.withColumn(
        "signal", labels.signal(min_buy_factors, max_sell_factors)
    )


def analyze_trends(
    features: DataFrame,
    series: SeriesSpec = DAILY,
    rows_per_year: int = TRADING_DAYS_PER_YEAR,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per series with its coverage and eleven trend metrics, rounded for display."""
    with_signal = add_composite_signal(
        build_latest_snapshot(features, series, rows_per_year, extra)
    )
    return with_signal.select(
        *series.keys,
        round_half_up("annual_slope_pct", 2).alias("annual_slope_pct"),
        round_half_up(finite_or_null_sql("r2"), 4).alias("r2"),
        "regime",
        round_half_up("support", 2).alias("support"),
        round_half_up("resistance", 2).alias("resistance"),
        round_half_up("close", 2).alias("current_price"),
        round_half_up("rsi", 1).alias("rsi"),
        round_half_up("macd_diff", 4).alias("macd_diff"),
        round_half_up("momentum", 3).alias("momentum_score"),
        "signal",
        "bullish_factors",
        *COVERAGE_SCHEMA.names,
        *(extra or {}),
    )


def add_rolling_range(
    features: DataFrame,
    window_size: int = RANGE_ROWS,
    min_rows: int = MIN_RANGE_ROWS,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add ``support`` and ``resistance``: the rolling min and max close over up to ``window_size`` rows.

    Splitting a series into blocks of ``window_size`` makes every window a suffix of one block plus
    a prefix of the next (van Herk, 1992), so the cost per row is independent of the window size.
    """
    numbered = features.withColumn("_position", row_number().over(series.ordered))
    with_blocks = numbered.withColumn(
        "_block", F.expr(f"(_position - 1) div {window_size}")
    )
    block_window = Window.partitionBy(*series.keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_position")
    suffix_window = block_window.orderBy(desc("_position"))

    def compute_extremum(agg_func, combine) -> Column:
        suffix_agg = lag(agg_func("close").over(suffix_window), window_size - 1).over(
            series.ordered
        )
        return when(
            col("_position") >= min_rows,
            combine(agg_func("close").over(prefix_window), suffix_agg),
        )

    levels = {
        "support": compute_extremum(F.min, least),
        "resistance": compute_extremum(F.max, greatest),
    }
    return with_blocks.withColumns(levels).drop("_position", "_block")


def add_regime_streaks(
    features: DataFrame,
    threshold: float = labels.REGIME_THRESHOLD,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add each row's ``regime``, plus the start time and running row count of its streak."""
    with_regime = features.withColumn("regime", labels.regime(threshold)).withColumns(
        {
            "_position": row_number().over(series.ordered).cast(LONG),
            "_continues": lag("regime").over(series.ordered).eqNullSafe(col("regime")),
        }
    )

    def get_streak_start(column: str) -> Column:
        return F.expr(f"max(if(_continues, NULL, {column}))").over(series.so_far)

    return with_regime.withColumns(
        {
            "regime_since": get_streak_start(series.time),
            "days_in_regime": col("_position") - get_streak_start("_position") + 1,
        }
    ).drop("_position", "_continues")


def fit_robust_trend(
    features: DataFrame, deviations: float = 3, series: SeriesSpec = DAILY
) -> DataFrame:
    """Fit each trend line iteratively, dropping outliers until none remain.

    A close is an outlier if its absolute residual exceeds ``deviations`` times the RMSE. Each
    series iterates independently within a task, so slow convergence does not block other tasks.
    """

    def fit_series(values: np.ndarray) -> dict[str, object]:
        x = np.arange(len(values))
        closes = values[:, 0]
        iterations = 0
        while True:
            iterations += 1
            x_centered = x - x.mean()
            y_shifted = closes - closes[0]
            slope = (
                (x_centered * y_shifted).sum() / (x_centered**2).sum()
                if len(closes) > 1
                else 0.0
            )
            residuals = y_shifted - y_shifted.mean() - slope * x_centered
            is_outlier = (
                np.abs(residuals) > deviations * np.sqrt((residuals**2).mean()) + 1e-9
            )
            if not is_outlier.any():
                break
            x, closes = x[~is_outlier], closes[~is_outlier]
        return {
            "rounds": iterations,
            "kept_rows": len(closes),
            "removed_rows": len(values) - len(closes),
            "slope": slope if abs(slope) >= ZERO_TOLERANCE else 0.0,
            "intercept": closes[0] + y_shifted.mean() - slope * x.mean(),
            "close": closes[-1],
        }

    if deviations < 1:
        raise ValueError(
            f"Fewer than one deviation could remove every close, got {deviations}"
        )
    output_schema = build_struct(
        rounds=IntegerType(),
        kept_rows=LONG,
        removed_rows=LONG,
        slope=DOUBLE,
        intercept=DOUBLE,
        close=DOUBLE,
    )
    fitted = reduce_series(features, series, ["close"], fit_series, output_schema)
    return fitted.withColumn("annual_slope_pct", annual_slope_pct()).drop("close")
