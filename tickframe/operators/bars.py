"""Normalize raw deliveries into daily bars, and filter and combine those bars."""

import datetime
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    create_map,
    date_add,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tickframe.functions.columns import alias_expressions
from tickframe.functions.dates import (
    DEFAULT_PERIOD,
    PERIOD_MONTHS,
    period_months,
    trading_date,
)
from tickframe.functions.numbers import finite_or_null_sql
from tickframe.functions.symbols import clean_symbol
from tickframe.schema import BAR_VALUES_SCHEMA
from tickframe.series import DAILY
from tickframe.session import estimate_num_partitions

type Tickers = DataFrame | Iterable[str] | str

# The deliveries for one ticker and date are salted across at most this many tasks.
SALT_BUCKETS_PER_DAY = 32


def add_trading_date(deliveries: DataFrame) -> DataFrame:
    """Derive the trading ``date`` from ``bar_time`` and drop rows where it is null."""
    return deliveries.withColumn("date", trading_date("bar_time")).filter(
        "date IS NOT NULL"
    )


def latest_value_aggs(revision: str) -> list[Column]:
    """Build aggregates that take the finite bar values from the row with the highest ``revision``.

    Rows with the same revision must be identical, so that per-column aggregation never mixes rows.
    Aggregating each column separately lets Spark use hash aggregation and prune unused columns.
    """
    value_exprs = {
        name: finite_or_null_sql(name) for name in BAR_VALUES_SCHEMA.names
    } | {"volume": "volume"}
    return alias_expressions(
        {name: f"max_by({expr}, {revision})" for name, expr in value_exprs.items()}
    )


def deduplicate_daily_bars(df: DataFrame, revision: str) -> DataFrame:
    """Return the bar with the highest ``revision`` for each ticker and date."""
    return df.groupBy("ticker", "date").agg(*latest_value_aggs(revision))


def _deduplicate_per_salt_bucket(df: DataFrame) -> DataFrame:
    """Keep at most ``SALT_BUCKETS_PER_DAY`` rows per ticker and date, including the latest."""
    keys = ("ticker", "date", "_lane")
    salted = df.withColumn("_lane", pmod(xxhash64("bar_id"), lit(SALT_BUCKETS_PER_DAY)))
    grouped = salted.repartition(estimate_num_partitions(df), *keys).groupBy(*keys)
    return grouped.agg(*latest_value_aggs("bar_id"), F.max("bar_id").alias("bar_id"))


def normalize_bars(deliveries: DataFrame, by_ticker: bool = False) -> DataFrame:
    """Return one clean bar per ticker and trading date, with all values from the latest delivery.

    Duplicates are combined map-side and the shuffle key includes the date, so a frequently
    redelivered ticker causes no hot partition, here or in downstream per-ticker steps. This
    requires each task to hold the bars of a whole input split in memory.

    ``by_ticker`` returns the same bars, prepared for per-series steps. They are deduplicated in
    small partitions instead and returned partitioned by ticker, avoiding a further shuffle.
    """
    df = add_trading_date(deliveries)
    return deduplicate_daily_bars(
        DAILY.spread(_deduplicate_per_salt_bucket(df)) if by_ticker else df, "bar_id"
    )


def get_distinct_tickers(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return the distinct normalized symbols as a ``ticker`` column.

    Accepts a comma-separated string, a collection or a DataFrame. A DataFrame's ``symbol`` column
    is used if present, otherwise its ``ticker`` column.
    """
    if not isinstance(tickers, DataFrame):
        symbols = tickers.split(",") if isinstance(tickers, str) else list(tickers)
        symbol_array = lit(symbols).cast("array<string>")
        tickers = spark.range(1, numPartitions=1).select(
            explode(symbol_array).alias("symbol")
        )
    symbol_col = "symbol" if "symbol" in tickers.columns else "ticker"
    return tickers.select(clean_symbol(symbol_col).alias("ticker")).dropna().distinct()


def select_tickers(bars: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter bars to the given symbols, ignoring case, padding and duplicates in ``tickers``."""
    universe = get_distinct_tickers(bars.sparkSession, tickers)
    if isinstance(tickers, DataFrame):
        return bars.join(universe, "ticker", "left_semi")
    # A caller-supplied list is small enough to collect, and the filter is pushed down to the scan.
    return bars.filter(col("ticker").isin([row.ticker for row in universe.collect()]))


def _period_end(bars: DataFrame, as_of: datetime.date | None) -> Column:
    return lit(as_of) if as_of else bars.select(F.max("date")).scalar()


def _is_within_lookback(months: Column, end_date: Column) -> Column:
    return (col("date") > add_months(end_date, -months)) & (col("date") <= end_date)


def filter_lookback_period(
    bars: DataFrame, period: str = DEFAULT_PERIOD, as_of: datetime.date | None = None
) -> DataFrame:
    """Filter to the trailing period ending at ``as_of``, by default the table's latest date."""
    return bars.filter(
        _is_within_lookback(lit(period_months(period)), _period_end(bars, as_of))
    )


def filter_recent_deliveries(
    deliveries: DataFrame, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the source deliveries for the bars that ``filter_lookback_period`` keeps.

    ``bar_time`` strings sort in date order, so filtering on them lets the scan skip older data.
    """
    start_date = date_add(add_months(F.max("date"), -period_months(period)), 1)
    min_bar_time = (
        add_trading_date(deliveries).select(start_date.cast("string")).scalar()
    )
    return deliveries.filter(col("bar_time") >= min_bar_time)


def split_by_period(
    bars: DataFrame,
    ticker_periods: DataFrame | None = None,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Return each ticker's bars once per lookback ``period``, filtered to that period.

    ``ticker_periods`` holds distinct ``(ticker, period)`` pairs. If omitted, every ticker gets all
    periods, and bars are partitioned by ticker before the explode so each is shuffled only once.
    """
    end_date = _period_end(bars, as_of)
    if ticker_periods is None:
        with_period = DAILY.spread(bars).withColumn(
            "period", explode(lit(list(PERIOD_MONTHS)))
        )
    else:
        # Spark can push a semi-join on a few tickers down to the scan, but not an inner join.
        requested_bars = bars.join(
            ticker_periods.select("ticker"), "ticker", "left_semi"
        )
        with_period = requested_bars.join(
            ticker_periods.select("ticker", "period"), "ticker"
        )
    months_by_period = create_map(
        *(lit(item) for pair in PERIOD_MONTHS.items() for item in pair)
    )
    return with_period.filter(
        _is_within_lookback(months_by_period[col("period")], end_date)
    )


def union_tickers(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def apply_source_fallback(
    primary: DataFrame,
    fallback: DataFrame,
    origins: tuple[str, str] = ("primary", "fallback"),
) -> DataFrame:
    """Take each ticker's full history from ``primary``, else ``fallback``, and add its ``origin``.

    Histories are never mixed, because two sources may have adjusted prices at different times.
    """
    fallback_only = fallback.join(
        primary.select("ticker").distinct(), "ticker", "left_anti"
    )
    return union_tickers(
        primary.withColumn("origin", lit(origins[0])),
        fallback_only.withColumn("origin", lit(origins[1])),
    )


def compute_series_coverage(deliveries: DataFrame) -> DataFrame:
    """Summarize each ticker's bar count, date range, null closes and delivered and dropped rows."""
    daily_stats = deliveries.groupBy(
        "ticker", trading_date("bar_time").alias("date")
    ).agg(count("*").alias("delivered"), *latest_value_aggs("bar_id"))
    return daily_stats.groupBy("ticker").agg(
        count("date").alias("row_count"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("delivered").alias("delivered_rows"),
        F.expr("sum(if(date IS NULL, delivered, 0)) AS undated_rows"),
        F.expr("sum(if(date IS NULL, 0, delivered - 1)) AS superseded_rows"),
        F.expr("count_if(date IS NOT NULL AND close IS NULL) AS null_closes"),
    )
