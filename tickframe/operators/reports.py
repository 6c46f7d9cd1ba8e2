"""Cross-ticker reports built from the processed table or the trend table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    row_number,
)

from tickframe.functions.dates import month_label
from tickframe.functions.numbers import round_half_up
from tickframe.series import DAILY

# Momentum scores above this threshold count as strong.
STRONG_MOMENTUM = 0.70

# True when MACD crosses above its signal line. Requires ``add_previous_macd``.
IS_CROSSOVER = "prev_macd_diff < 0 AND macd_diff >= 0"


def _sort_report(report: DataFrame, *sort_cols: Column | str) -> DataFrame:
    # A global sort samples its input first. Rebalancing the small report lets sampling reuse the
    # shuffle output instead of recomputing the features and isolation forests.
    return report.hint("rebalance").orderBy(*sort_cols)


def get_top_anomalies(processed: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-scoring anomalies across all tickers."""
    anomalies = processed.filter("is_anomaly").select(
        "ticker",
        "date",
        "anomaly_type",
        round_half_up("100 * ret_1d", 2).alias("daily_return_pct"),
        round_half_up("vol_zscore", 2).alias("volume_zscore"),
        round_half_up("rsi", 1).alias("rsi"),
        round_half_up("anomaly_score", 4).alias("anomaly_score"),
    )
    return anomalies.orderBy(desc("anomaly_score"), "ticker", "date").limit(limit)


def count_monthly_anomalies(processed: DataFrame) -> DataFrame:
    """Return the anomaly count and rate per ticker and calendar month."""
    monthly_counts = processed.groupBy(
        "ticker", month_label("date").alias("month")
    ).agg(
        count_if("is_anomaly").alias("anomaly_days"),
        count("*").alias("total_trading_days"),
    )
    rate = round_half_up("100 * anomaly_days / total_trading_days", 1)
    return _sort_report(
        monthly_counts.withColumn("anomaly_rate_pct", rate), "ticker", "month"
    )


def summarize_anomalies_by_type(processed: DataFrame) -> DataFrame:
    """Return the count, mean return and mean volume z-score per ticker and anomaly type."""
    anomalies = processed.filter("is_anomaly")
    type_stats = anomalies.groupBy("ticker", "anomaly_type").agg(
        count("*").alias("occurrences"),
        round_half_up("100 * avg(ret_1d)", 2).alias("avg_daily_return_pct"),
        round_half_up("avg(vol_zscore)", 2).alias("avg_volume_zscore"),
    )
    return _sort_report(type_stats, "ticker", desc("occurrences"), "anomaly_type")


def volatility_ranking(processed: DataFrame) -> DataFrame:
    """Rank tickers by mean 10-day volatility, highest first."""
    ticker_stats = processed.groupBy("ticker").agg(
        round_half_up("100 * avg(vol_10d)", 3).alias("avg_vol_10d_pct"),
        round_half_up("100 * max(vol_10d)", 3).alias("max_vol_10d_pct"),
        round_half_up("avg(rsi)", 1).alias("avg_rsi"),
        count_if("is_anomaly").alias("anomaly_count"),
        count("*").alias("total_days"),
    )
    return _sort_report(ticker_stats, desc("avg_vol_10d_pct"), "ticker")


def _filter_strong_momentum(features: DataFrame, threshold: float) -> DataFrame:
    return features.filter(col("momentum") > threshold).select(
        "ticker",
        "date",
        round_half_up("momentum", 3).alias("momentum_score"),
        round_half_up("100 * ret_5d", 2).alias("ret_5d_pct"),
        round_half_up("100 * ret_20d", 2).alias("ret_20d_pct"),
        round_half_up("rsi", 1).alias("rsi"),
    )


def get_momentum_leaders(
    features: DataFrame, threshold: float = STRONG_MOMENTUM, limit: int = 100
) -> DataFrame:
    """Return the latest strong-momentum rows across all tickers, strongest first within a day."""
    strong_days = _filter_strong_momentum(features, threshold)
    return strong_days.orderBy(desc("date"), desc("momentum_score"), "ticker").limit(
        limit
    )


def get_recent_momentum_days(
    features: DataFrame, threshold: float = STRONG_MOMENTUM, lookback_rows: int = 60
) -> DataFrame:
    """Rank strong-momentum days in each ticker's last ``lookback_rows`` (``position`` 1 is strongest)."""
    strong_days = _filter_strong_momentum(
        DAILY.last_rows(features, lookback_rows), threshold
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        desc("momentum_score"), desc("date")
    )
    position = row_number().over(rank_window).alias("position")
    return strong_days.select("ticker", "date", position, *strong_days.columns[2:])


def add_previous_macd(features: DataFrame) -> DataFrame:
    """Add ``prev_macd_diff`` from the ticker's previous feature row."""
    return features.withColumn("prev_macd_diff", lag("macd_diff").over(DAILY.ordered))


def crossover_alerts(features: DataFrame) -> DataFrame:
    """Return all rows where a ticker's MACD crossed above its signal line, without rounding."""
    crossovers = add_previous_macd(features).filter(IS_CROSSOVER)
    return crossovers.select(
        "ticker", "date", "macd_diff", "prev_macd_diff", "rsi", "ret_1d"
    )


def get_macd_crossovers(features: DataFrame, limit: int = 200) -> DataFrame:
    """Return the latest bullish MACD crossovers across all tickers."""
    alerts = crossover_alerts(features).select(
        "ticker",
        "date",
        round_half_up("macd_diff", 4).alias("macd_diff"),
        round_half_up("rsi", 1).alias("rsi"),
        round_half_up("100 * ret_1d", 2).alias("daily_return_pct"),
    )
    return alerts.orderBy(desc("date"), "ticker").limit(limit)


def get_current_signals(trends: DataFrame) -> DataFrame:
    """Return each ticker's current regime and signal, highest annualized slope first."""
    signals = trends.select(
        "ticker",
        "regime",
        "signal",
        "bullish_factors",
        "annual_slope_pct",
        "rsi",
        "current_price",
    )
    return _sort_report(signals, desc_nulls_last("annual_slope_pct"), "ticker")


def compute_range_position(trends: DataFrame) -> DataFrame:
    """Scale each price from support (0) to resistance (100); null if the range is missing or zero."""
    position = round_half_up(
        "try_divide((current_price - support) * 100, resistance - support)", 1
    )
    levels = trends.select(
        "ticker",
        "current_price",
        "support",
        "resistance",
        position.alias("position_in_range_pct"),
        "signal",
        "regime",
    )
    return _sort_report(levels, desc_nulls_last("position_in_range_pct"), "ticker")
