"""Point-in-time signal history and backtesting, without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
    regr_slope,
    row_number,
)

from tickframe.operators import trends
from tickframe.operators.features import add_momentum, drop_warmup, mark_complete
from tickframe.operators.indicators import add_indicators, moving_average
from tickframe.operators.ranks import add_ranks_to_date
from tickframe.operators.smoothing import add_macd
from tickframe.schema import BAR_VALUES_SCHEMA
from tickframe.series import DAILY, SeriesSpec

# Columns used by the six bullish conditions, directly or through the momentum score.
SIGNAL_MEASURES = (
    "close",
    "ret_5d",
    "ret_20d",
    "vol_10d",
    "rsi",
    "macd_diff",
    "sma50",
    "annual_slope_pct",
)

# Forward-return horizons, in trading days.
HORIZONS = (1, 5, 20)


def build_signal_history(bars: DataFrame) -> DataFrame:
    """Compute the trend, regime and signal as of each feature row's date.

    Ranks and the trend line use expanding windows instead of being recomputed per day, so
    building the full history costs about as much as a single run.
    """
    # Ranks include incomplete rows, but the trend line and moving average exclude them, so their
    # windows are also partitioned by ``complete``.
    by_completeness = SeriesSpec(keys=("ticker", "complete"))
    with_trend = (
        mark_complete(add_macd(bars))
        .withColumn("_position", row_number().over(by_completeness.ordered))
        .withColumn(
            "slope", regr_slope("close", "_position").over(by_completeness.so_far)
        )
        .withColumn("slope", expr(trends.zero_if_negligible("coalesce(slope, 0)")))
        .withColumn("annual_slope_pct", trends.annual_slope_pct())
    )
    with_sma = add_indicators(
        with_trend, {"sma50": moving_average(trends.SMA_ROWS)}, by_completeness
    )
    passthrough_cols = [
        name for name in bars.columns if name not in BAR_VALUES_SCHEMA.names
    ]
    measures = with_sma.select(*passthrough_cols, *SIGNAL_MEASURES, "complete")
    return trends.add_composite_signal(
        drop_warmup(add_momentum(measures, ranking=add_ranks_to_date))
    )


def count_signals_by_regime(history: DataFrame) -> DataFrame:
    """Count the days with each signal per ticker and regime."""
    return history.groupBy("ticker", "regime").agg(
        expr("count_if(signal = 'BUY') AS buy_days"),
        expr("count_if(signal = 'HOLD') AS hold_days"),
        expr("count_if(signal = 'SELL') AS sell_days"),
        count("*").alias("total_days"),
    )


def detect_signal_changes(history: DataFrame) -> DataFrame:
    """Return the rows where a ticker's signal changed from its previous feature row."""
    with_previous = history.withColumn(
        "previous_signal", lag("signal").over(DAILY.ordered)
    )
    return with_previous.filter("signal <> previous_signal").select(
        "ticker",
        "date",
        "previous_signal",
        "signal",
        "bullish_factors",
        "regime",
        "close",
    )


def build_signal_positions(history: DataFrame) -> DataFrame:
    """Build one row per position, entering on a ``BUY`` and exiting on the next ``SELL``.

    A position without a ``SELL`` is ``still_open`` and is valued at the ticker's last row. Return
    and maximum drawdown are null unless the entry price is positive.
    """
    preceding_window = DAILY.ordered.rowsBetween(Window.unboundedPreceding, -1)
    last_trade_signal = last(expr("nullif(signal, 'HOLD')"), ignorenulls=True).over(
        preceding_window
    )
    latest_entry_date = expr("max(if(signal = 'BUY' AND NOT _was_held, date, NULL))")
    by_position = SeriesSpec(keys=("ticker", "entry_date"))
    holdings = (
        history.withColumn("_was_held", last_trade_signal.eqNullSafe("BUY"))
        .withColumn("entry_date", latest_entry_date.over(DAILY.so_far))
        .filter("_was_held OR signal = 'BUY'")
        .withColumn("_peak", F.max("close").over(by_position.so_far))
    )
    positions = holdings.groupBy(*by_position.keys).agg(
        min_by("close", "date").alias("entry_close"),
        F.max("date").alias("end_date"),
        max_by("close", "date").alias("end_close"),
        expr("bool_and(signal <> 'SELL') AS still_open"),
        expr("count(*) - 1 AS days_held"),
        expr("max(1 - try_divide(close, _peak)) AS _fall"),
    )
    return positions.selectExpr(
        "* EXCEPT (_fall)",
        "if(entry_close > 0, end_close / entry_close - 1, NULL) AS position_return",
        "if(entry_close > 0, _fall, NULL) AS max_drawdown",
    )


def backtest_signals(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute the count, mean and positive fraction of forward returns per signal and horizon.

    Horizons count all subsequent bars, including incomplete ones that have no signal.
    """
    with_future_closes = bars.withColumns(
        {
            f"_close_in_{horizon}": lead("close", horizon).over(DAILY.ordered)
            for horizon in horizons
        }
    )
    stack_args = ", ".join(
        f"{horizon}, try_divide(_close_in_{horizon}, close) - 1" for horizon in horizons
    )
    forward_returns = build_signal_history(with_future_closes).selectExpr(
        "signal", f"stack({len(horizons)}, {stack_args}) AS (horizon, outcome)"
    )
    return (
        forward_returns.filter("outcome IS NOT NULL")
        .groupBy("signal", "horizon")
        .agg(
            count("*").alias("observations"),
            avg("outcome").alias("mean_return"),
            expr("count_if(outcome > 0) / count(*) AS positive_share"),
        )
    )
