"""Queries for reports, summaries and dashboard data."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions import labels
from tickframe.operators import dashboard, market, reports, summary
from tickframe.plans import inputs
from tickframe.workspace import materialize


def nested_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested record per ticker with its trend, anomaly statistics and coverage."""
    return summary.build_ticker_summary(
        inputs.load_anomaly_flags(spark, data_dir, *summary.SUMMARY_INPUTS)
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most anomalous days across all tickers."""
    return reports.get_top_anomalies(inputs.load_anomaly_flags(spark, data_dir))


def monthly_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by ticker and month."""
    return reports.count_monthly_anomalies(inputs.load_anomaly_flags(spark, data_dir))


def anomaly_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's anomalies by type, such as price, volume or RSI."""
    return reports.summarize_anomalies_by_type(
        inputs.load_anomaly_flags(spark, data_dir)
    )


def signal_regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's current regime and signal, ordered by descending trend slope."""
    return reports.get_current_signals(inputs.load_trends(spark, data_dir))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mean 10-day volatility, including their mean RSI and anomaly count."""
    return reports.volatility_ranking(inputs.load_anomaly_flags(spark, data_dir))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent high-momentum rows across all tickers."""
    return reports.get_momentum_leaders(inputs.load_momentum_features(spark, data_dir))


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each ticker's price within its 52-week range."""
    return reports.compute_range_position(inputs.load_trends(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent MACD crossovers above the signal line."""
    return reports.get_macd_crossovers(inputs.load_features(spark, data_dir))


def recent_momentum_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the high-momentum days within each ticker's last 60 trading days."""
    return reports.get_recent_momentum_days(
        inputs.load_momentum_features(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily regime, RSI zone and crossover counts and the median return across tickers."""
    return market.compute_market_breadth(inputs.load_features(spark, data_dir))


def anomaly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of anomalous days per ticker."""
    return summary.compute_anomaly_stats(inputs.load_anomaly_flags(spark, data_dir))


def anomaly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's anomalies by type, most frequent first, with display labels."""
    return summary.count_anomalies_by_type(inputs.load_anomaly_flags(spark, data_dir))


def recent_anomaly_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each ticker's five most recent anomalies."""
    recent_df = summary.get_recent_anomalies(inputs.load_anomaly_flags(spark, data_dir))
    return recent_df.select("ticker", "position", "date")


def recent_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five most recent anomalies with their actual and displayed types."""
    return dashboard.get_recent_anomaly_events(
        inputs.load_anomaly_flags(spark, data_dir)
    )


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flattened run summary as a single lazy plan, without writing any exports."""
    return summary.flatten_summary(nested_summary(spark, data_dir))


def run_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's signal, regime, slope and anomaly count, plus the total ticker count."""
    return summary.build_run_digest(
        materialize(nested_summary(spark, data_dir), "summary")
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's price, trend direction, RSI zone and signal."""
    return dashboard.build_portfolio_overview(inputs.load_trends(spark, data_dir))


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's latest RSI as overbought, oversold or neutral."""
    zone_col = labels.rsi_zone().alias("rsi_zone")
    return inputs.load_trends(spark, data_dir).select("ticker", "rsi", zone_col)


def chart_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last 60 processed days as rounded chart points."""
    return dashboard.build_chart_points(
        inputs.load_anomaly_flags(spark, data_dir, "close")
    )


def chart_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart series: price with anomaly markers, RSI with bands, and volatility."""
    return dashboard.build_chart_overlays(chart_window(spark, data_dir))
