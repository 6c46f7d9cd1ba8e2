"""Operators for trade-level data, where one ticker's series may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from tickframe.functions.numbers import finite_or_null
from tickframe.operators.anomalies import CONTAMINATION, get_cutoff_quantile
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.operators.smoothing import DEFAULT_SPANS, add_long_ema
from tickframe.workspace import materialize

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY. Each group's final
# merge reads one sketch per task, so keep the accuracy no higher than needed.
SKETCH_ACCURACY = 2_000

# Ranks are looked up in a grid of 2 ** 7 - 1 quantiles, for a discretization error below 0.004.
RANK_GRID_BITS = 7


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null timestamp and a finite price."""
    return trades.filter(
        col("traded_at").isNotNull() & finite_or_null("price").isNotNull()
    )


def clean_trades(trades: DataFrame) -> DataFrame:
    """Drop invalid trades and deduplicate. Rows sharing a ``trade_id`` are assumed identical."""
    return filter_valid_trades(trades).distinct()


def add_trade_ema(
    trades: DataFrame, spans: Sequence[int] = DEFAULT_SPANS, chunks: int | None = None
) -> DataFrame:
    """Add trade-level price EMAs, computed continuously across days."""
    return add_long_ema(
        trades, "price", ["traded_at", "trade_id"], spans, chunks=chunks
    )


def estimate_large_trade_cutoffs(
    trades: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Estimate each ticker's large-trade cutoff by notional value, with an exact count above it.

    Quantile sketches merge across tasks, so no sort is needed. The cutoffs are materialized
    before use because a sketch's result can depend on the merge order.
    """
    scores = trades.filter("shares IS NOT NULL").selectExpr(
        "ticker", "trade_id", "price * shares AS score"
    )
    approx_cutoff = percentile_approx(
        "score", get_cutoff_quantile(contamination), SKETCH_ACCURACY
    )
    cutoffs = materialize(
        scores.groupBy("ticker").agg(
            count("*").alias("trade_count"), approx_cutoff.alias("cutoff")
        ),
        "cutoffs",
    )
    joined = join_spreading_hot_keys(
        scores, cutoffs, ["ticker"], "trade_count", "trade_id"
    )
    return joined.groupBy("ticker", "trade_count", "cutoff").agg(
        expr("count_if(score > cutoff) AS flagged_trades")
    )


def add_approx_price_rank(trades: DataFrame) -> DataFrame:
    """Add ``price_rank``, the price's percentile rank within its ticker, accurate to 0.01.

    Each ticker's prices are summarized as evenly spaced quantiles. A trade's rank is the
    fraction of quantiles below its price, with ties counting as half.
    """
    num_quantiles = 2**RANK_GRID_BITS - 1
    probabilities = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    quantile_grids = materialize(
        trades.groupBy("ticker").agg(
            count("*").alias("_trades"),
            expr(
                f"percentile_approx(price, array({probabilities}), {SKETCH_ACCURACY}) AS _grid"
            ),
        ),
        "price-grids",
    )
    joined = join_spreading_hot_keys(
        trades, quantile_grids, ["ticker"], "_trades", "trade_id"
    )
    with_bounds = joined.selectExpr("*", "0 AS _below", "0 AS _up_to")
    # An unrolled binary search stays in codegen, unlike a higher-order array function.
    for bit in reversed(range(RANK_GRID_BITS)):
        step = 2**bit
        with_bounds = with_bounds.withColumns(
            {
                "_below": expr(
                    f"_below + if(_grid[_below + {step - 1}] < price, {step}, 0)"
                ),
                "_up_to": expr(
                    f"_up_to + if(_grid[_up_to + {step - 1}] <= price, {step}, 0)"
                ),
            }
        )
    rank = expr(
        f"least((_below + _up_to) / {2 * num_quantiles} + 1 / (2 * _trades), 1)"
    )
    return with_bounds.select(*trades.columns, rank.alias("price_rank"))
