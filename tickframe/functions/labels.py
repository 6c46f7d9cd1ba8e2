"""Fixed thresholds for classifying indicator values into regimes, anomaly types and signals."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# A 20-day gain or loss greater than this threshold indicates a bull or bear market.
REGIME_THRESHOLD = 0.05

# The RSI bands drawn on the dashboard.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Rules for classifying a flagged day. The first match applies; otherwise the fallback type is used.
ANOMALY_RULES = {
    "price_spike": "abs(ret_1d) > 0.03",
    "volume_surge": "abs(vol_zscore) > 2.5",
    "rsi_extreme": "rsi > 80 OR rsi < 20",
}
FALLBACK_ANOMALY_TYPE = "multivariate"
ANOMALY_TYPES = (*ANOMALY_RULES, FALLBACK_ANOMALY_TYPE)
NORMAL = "normal"

# Relative tolerance for comparing a close to its moving average; absorbs summation rounding error.
TIE_TOLERANCE = 1e-13

# The six signal conditions, and the minimum met for a buy and maximum met for a sell.
BULLISH_CONDITIONS = {
    "rsi_below_70": f"rsi < {RSI_OVERBOUGHT}",
    "macd_positive": "macd_diff > 0",
    "momentum_high": "momentum > 0.55",
    "trend_positive": "annual_slope_pct > 0",
    "bull_regime": f"ret_20d > {REGIME_THRESHOLD}",
    "above_sma50": f"close - sma50 > {TIE_TOLERANCE} * abs(close)",
}
MIN_BUY_FACTORS = 4
MAX_SELL_FACTORS = 2

# The dashboard re-evaluates the conditions on rounded summary values. Summaries have no moving
# average, so a margin above support is used as a proxy and the count may differ from the signal's.
DISPLAYED_CONDITIONS = (
    *(
        BULLISH_CONDITIONS[name]
        for name in ("rsi_below_70", "macd_positive", "trend_positive")
    ),
    "momentum_score > 0.55",
    "regime = 'BULL'",
    "current_price > support * 1.05D",
)


def regime(threshold: float = REGIME_THRESHOLD) -> Column:
    """Classify the ``ret_20d`` column as ``BULL``, ``BEAR`` or ``SIDEWAYS``."""
    ret_20d = col("ret_20d")
    return (
        when(ret_20d > threshold, "BULL")
        .when(ret_20d < -threshold, "BEAR")
        .otherwise("SIDEWAYS")
    )


def rsi_zone(rsi_col: str = "rsi") -> Column:
    """Classify an RSI value as overbought, oversold or neutral."""
    rsi = col(rsi_col)
    return (
        when(rsi > RSI_OVERBOUGHT, "Overbought")
        .when(rsi < RSI_OVERSOLD, "Oversold")
        .otherwise("Neutral zone")
    )


def type_if_flagged() -> Column:
    """Return the anomaly type to assign to a feature row if a detector flags it."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in ANOMALY_RULES.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{FALLBACK_ANOMALY_TYPE}' END")


def anomaly_type() -> Column:
    """Return the anomaly type where ``is_anomaly`` is true, and ``normal`` otherwise."""
    return when(col("is_anomaly"), type_if_flagged()).otherwise(NORMAL)


def evaluate_bullish_conditions() -> dict[str, Column]:
    """Return a boolean column per bullish condition, keyed by name. Nulls evaluate to false."""
    return {
        name: expr(f"({condition}) IS TRUE")
        for name, condition in BULLISH_CONDITIONS.items()
    }


def bullish_factors() -> Column:
    """Count the bullish conditions that each row meets."""
    return expr(
        " + ".join(
            f"bigint(({condition}) IS TRUE)"
            for condition in BULLISH_CONDITIONS.values()
        )
    )


def signal(
    min_buy_factors: int = MIN_BUY_FACTORS, max_sell_factors: int = MAX_SELL_FACTORS
) -> Column:
    """Derive a ``BUY``, ``HOLD`` or ``SELL`` signal from the ``bullish_factors`` column."""
    count = col("bullish_factors")
    return (
        when(count >= min_buy_factors, "BUY")
        .when(count <= max_sell_factors, "SELL")
        .otherwise("HOLD")
    )
