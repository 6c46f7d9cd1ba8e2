"""Technical indicators over trailing windows of bars.

Each indicator declares a formula and the windows it depends on, so any set of indicators can
share one sort and three window passes::

    add_indicators(bars_df, {"rsi": relative_strength(), "vol_60d": volatility(60)})

Windows count rows, not calendar days, and return null unless they are full and contain no nulls.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickframe.functions.columns import quote_column_names, alias_expressions
from tickframe.functions.numbers import finite_or_null_sql
from tickframe.operators.rolling import TrailingWindow, add_rolling_stats
from tickframe.series import DAILY, SeriesSpec

# Added to divisors so that a constant window yields 0 rather than null.
EPSILON = "1e-9"


@dataclass(frozen=True)
class Indicator:
    """A SQL formula over bar columns, trailing ``windows`` and closes lagged by ``lags`` rows.

    The indicator is defined wherever its windows are full and ``condition`` is true.
    """

    formula: str
    windows: tuple[TrailingWindow, ...] = ()
    lags: tuple[int, ...] = ()
    condition: str = "true"


def _lagged_close_name(lag: int) -> str:
    return f"_close_{lag}_back"


def _relative_to_mean(numerator: str, window: TrailingWindow) -> Indicator:
    denominator = f"{window.mean} + {EPSILON}"
    return Indicator(
        f"try_divide({numerator}, {denominator})",
        (window,),
        condition=f"{denominator} <> 0",
    )


def price_return(period: int = 1) -> Indicator:
    """Define the fractional change in the close over ``period`` bars; null if the lagged close is zero."""
    ratio_sql = f"try_divide(close, {_lagged_close_name(period)})"
    return Indicator(
        f"{ratio_sql} - 1",
        lags=(period,),
        condition=f"abs({ratio_sql}) < double('inf')",
    )


def volatility(period: int = 10) -> Indicator:
    """Define the rolling standard deviation of one-bar returns, not annualised."""
    returns = TrailingWindow("_return", period)
    return Indicator(returns.std, (returns,))


def volume_zscore(period: int = 20) -> Indicator:
    """Define the z-score of volume over a trailing window."""
    volumes = TrailingWindow("volume", period)
    return Indicator(
        f"(volume - {volumes.mean}) / ({volumes.std} + {EPSILON})", (volumes,)
    )


def relative_strength(period: int = 14) -> Indicator:
    """Define RSI using simple moving averages of gains and losses. A window with no gains yields 0."""
    gains = TrailingWindow("_gain", period)
    losses = TrailingWindow("_loss", period)
    strength_sql = f"{gains.mean} / ({losses.mean} + {EPSILON})"
    return Indicator(f"100 - 100 / (1 + {strength_sql})", (gains, losses))


def bollinger_width(period: int = 20, num_std: float = 2) -> Indicator:
    """Define the distance from the mean close to one Bollinger band, as a fraction of that mean."""
    closes = TrailingWindow("close", period)
    return _relative_to_mean(f"{num_std} * {closes.std}", closes)


def moving_average(period: int = 50) -> Indicator:
    """Define the simple moving average (SMA) of the close."""
    closes = TrailingWindow("close", period)
    return Indicator(closes.mean, (closes,))


def price_vs_average(period: int = 50) -> Indicator:
    """Define the close's deviation from its moving average, as a fraction of that average."""
    closes = TrailingWindow("close", period)
    return _relative_to_mean(f"close - {closes.mean}", closes)


def add_indicators(
    bars_df: DataFrame,
    indicators: Mapping[str, Indicator],
    series: SeriesSpec = DAILY,
    defined: str | None = None,
) -> DataFrame:
    """Add one column per named indicator. A result that overflows is null.

    ``defined`` names an extra boolean column that is true where all indicators have their inputs.
    Filter on it rather than on the results: Spark inlines a column's expression into a filter,
    which would force it to compute indicators that could otherwise be pruned.
    """
    lags = sorted({1}.union(*(indicator.lags for indicator in indicators.values())))
    change_sql = f"(close - {_lagged_close_name(1)})"
    price_changes_df = bars_df.selectExpr(
        "*",
        *(
            f"lag(close, {lag}) {series.over()} AS {_lagged_close_name(lag)}"
            for lag in lags
        ),
    ).selectExpr(
        "*",
        f"{price_return(1).formula} AS _return",
        f"if({change_sql} <= 0, 0, {change_sql}) AS _gain",
        f"if({change_sql} >= 0, 0, -{change_sql}) AS _loss",
    )
    windows = [
        window for indicator in indicators.values() for window in indicator.windows
    ]
    exprs = {
        name: finite_or_null_sql(indicator.formula)
        for name, indicator in indicators.items()
    }
    if defined:
        conditions = [window.full for window in windows]
        conditions += [indicator.condition for indicator in indicators.values()]
        exprs[defined] = f"({' AND '.join(conditions)}) IS TRUE"
    return add_rolling_stats(price_changes_df, windows, series).select(
        *quote_column_names(bars_df, exprs), *alias_expressions(exprs)
    )
