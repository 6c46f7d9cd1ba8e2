"""Feature engineering: eleven indicators per bar, excluding warm-up and incomplete rows."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, lit

from tickframe.functions.columns import quote_column_names
from tickframe.functions.numbers import round_half_up
from tickframe.operators import indicators
from tickframe.operators.ranks import (
    Ranking,
    add_latest_ranks,
    add_percentile_ranks,
    add_ranks_in_one_pass,
    make_fused_ranking,
)
from tickframe.operators.smoothing import add_macd, compute_macd_lines
from tickframe.schema import FEATURES, OHLCV
from tickframe.series import DAILY, SeriesSpec

WINDOW_FEATURES = {
    "ret_1d": indicators.price_return(1),
    "ret_5d": indicators.price_return(5),
    "ret_20d": indicators.price_return(20),
    "vol_10d": indicators.volatility(10),
    "vol_30d": indicators.volatility(30),
    "vol_zscore": indicators.volume_zscore(20),
    "rsi": indicators.relative_strength(14),
    "bb_width": indicators.bollinger_width(20),
    "price_vs_sma50": indicators.price_vs_average(50),
}

# Number of leading bars before the longest window is full.
WARMUP_ROWS = 49

# Weights of the 5-bar return, the 20-bar return and low volatility in the momentum score.
MOMENTUM_WEIGHTS = (0.4, 0.4, 0.2)


def add_window_features(
    bars_df: DataFrame, *names: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add the named features from ``WINDOW_FEATURES`` to every bar."""
    return indicators.add_indicators(
        bars_df, {name: WINDOW_FEATURES[name] for name in names}, series
    )


def add_momentum(
    df: DataFrame,
    series: SeriesSpec = DAILY,
    weights: tuple[float, float, float] = MOMENTUM_WEIGHTS,
    ranking: Ranking = add_ranks_in_one_pass,
) -> DataFrame:
    """Add ``momentum``, between 0 and 1, from the ranks of ``ret_5d``, ``ret_20d`` and ``vol_10d``.

    By default the ranks span the whole series, so a new bar changes earlier scores. Backtests
    must use ``add_ranks_to_date``, which ranks over an expanding window to avoid look-ahead bias.
    """
    # Round off floating-point error first, so equal volatilities from different sums still tie.
    rounded_df = df.withColumn("_volatility", round_half_up("vol_10d", 12))
    rank_cols = {
        "_short_rank": "ret_5d",
        "_long_rank": "ret_20d",
        "_risk_rank": "_volatility",
    }
    ranked_df = ranking(rounded_df, rank_cols, series)
    short_weight, long_weight, low_vol_weight = weights
    score = expr(
        f"{short_weight}D * _short_rank + {long_weight}D * _long_rank + {low_vol_weight}D * (1 - _risk_rank)"
    )
    return ranked_df.withColumn("momentum", score).drop("_volatility", *rank_cols)


def mark_complete(bars_df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Add all window features and a ``complete`` flag.

    A complete row has all OHLCV values and every feature; corporate actions are not required.
    MACD and momentum are defined wherever the window features are.
    """
    windowed_df = indicators.add_indicators(
        bars_df, WINDOW_FEATURES, series, defined="complete"
    )
    has_ohlcv_sql = " AND ".join(f"{name} IS NOT NULL" for name in OHLCV)
    return windowed_df.withColumn("complete", expr(f"complete AND {has_ohlcv_sql}"))


def compact_bars(bars_df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Reduce the bars' shuffle size without changing their features, for outputs that omit raw bars.

    Features only null-check ``open``, ``high`` and ``low``, so those columns become true or null.
    """
    presence_exprs = [
        f"nvl2({name}, true, NULL) AS {name}" for name in ("open", "high", "low")
    ]
    return bars_df.selectExpr(
        *series.keys, series.time, *presence_exprs, "close", "volume"
    )


def add_native_features(
    bars_df: DataFrame,
    series: SeriesSpec = DAILY,
    ranking: Ranking = add_percentile_ranks,
) -> DataFrame:
    """Add ``complete`` and the ten features that need no Python UDF (all except MACD)."""
    return add_momentum(mark_complete(bars_df, series), series, ranking=ranking)


def add_features(
    bars_df: DataFrame,
    series: SeriesSpec = DAILY,
    ranking: Ranking = add_percentile_ranks,
    spread: bool = False,
) -> DataFrame:
    """Add all eleven features (null where undefined) and the ``complete`` flag to every bar.

    Spark loses partitioning information after a Python pass, so MACD runs first, while the rows
    are narrow. Later per-series steps then need no shuffle, and unused features are pruned.

    ``spread`` sets the partition count of the shuffle after MACD from the input size. Spark would
    otherwise use compressed bytes, giving each task more rows to sort the better they compress.
    """
    bars_df = bars_df.drop(*FEATURES)
    macd_df = add_macd(bars_df, series=series)
    features_df = add_native_features(
        series.spread(macd_df) if spread else macd_df, series, ranking
    )
    return features_df.select(*quote_column_names(bars_df), *FEATURES, "complete")


def drop_warmup(df: DataFrame) -> DataFrame:
    """Keep only ``complete`` rows. On clean data, this drops the first 49 rows of each series."""
    return df.filter("complete").drop("complete")


def engineer_features(bars_df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Build the feature table from clean bars with one shuffle and sort. Other columns pass through."""

    def compute_macd_diff(closes: np.ndarray) -> np.ndarray:
        return compute_macd_lines(closes[:, 0])[:, -1]

    bars_df = bars_df.drop(*FEATURES)
    ranking = make_fused_ranking(["close"], compute_macd_diff, ["macd_diff"])
    features_df = add_momentum(mark_complete(bars_df, series), series, ranking=ranking)
    return drop_warmup(features_df).select(*quote_column_names(bars_df), *FEATURES)


def build_series_features(bars_df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Build the feature table, optimized for downstream steps that read few features or run per series.

    The result matches ``engineer_features``, but selecting ``momentum`` here costs three extra sorts.
    """
    return drop_warmup(add_features(bars_df, series))


def build_trend_features(
    bars_df: DataFrame, series: SeriesSpec = DAILY, spread: bool = False
) -> DataFrame:
    """Build a cheaper feature table for trends and signals, with momentum on the latest row only."""
    ohlcv_df = bars_df.select(*series.keys, series.time, *OHLCV)
    ranking = partial(add_latest_ranks, among="complete")
    return drop_warmup(add_features(ohlcv_df, series, ranking, spread))


def audit_warmup(bars_df: DataFrame) -> DataFrame:
    """Count each ticker's bars that are dropped for warm-up, dropped as incomplete, or retained."""
    dates_df = mark_complete(bars_df).selectExpr(
        "ticker", "if(complete, date, NULL) AS kept"
    )
    counts_df = dates_df.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        least(count("*"), lit(WARMUP_ROWS)).alias("warmup_rows"),
        count("kept").alias("row_count"),
        F.min("kept").alias("start_date"),
        F.max("kept").alias("end_date"),
    )
    return counts_df.selectExpr(
        "ticker",
        "bar_count",
        "warmup_rows",
        "bar_count - warmup_rows - row_count AS incomplete_rows",
        "row_count",
        "start_date",
        "end_date",
    )
