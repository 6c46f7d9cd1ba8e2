"""Tests for physical plan properties that matter at scale and for task failure recovery."""

import datetime
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import count, weekday

from tests.support import assert_same_rows, create_df, select_columns, get_physical_plan
from tickframe.operators.anomalies import detect_anomalies
from tickframe.operators.bars import select_tickers, split_by_period
from tickframe.operators.features import build_series_features
from tickframe.operators.smoothing import add_macd
from tickframe.plans import anomalies, bars, indicators, inputs, reports, trends
from tickframe.schema import TICKER_SCHEMA
from tickframe.workspace import materialize

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

MAX_SHUFFLES = {
    bars.normalize_bars: 1,
    indicators.rsi: 2,
    indicators.momentum: 2,
    indicators.engineer_features: 2,
    anomalies.detect_anomalies: 2,
    trends.analyze_trends: 3,
    trends.signal_history: 3,
    reports.top_anomalies: 2,
    reports.ticker_summary: 3,
}


@pytest.mark.parametrize("query", MAX_SHUFFLES)
def test_shuffle_count_is_bounded_with_no_single_partition_exchange(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("Exchange ") <= MAX_SHUFFLES[query]
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query", [bars.lookback_period, trends.period_signals])
def test_global_aggregates_require_no_join(spark, odd_dir, query):
    assert not re.search("Join|Cartesian", get_physical_plan(query(spark, odd_dir)))


def test_deliveries_are_partially_aggregated_before_shuffle_by_ticker_and_date(
    spark, odd_dir
):
    first_shuffle = get_physical_plan(trends.analyze_trends(spark, odd_dir)).split(
        "Exchange "
    )[-1]
    assert re.match(r"hashpartitioning\(ticker#\d+, date#\d+", first_shuffle)
    assert "partial_max_by" in first_shuffle


def test_window_indicators_run_in_jvm_with_column_pruning_and_filter_pushdown(
    spark, odd_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(indicators.rsi(spark, odd_dir).filter("ticker = 'LONG'"))
    assert "struct<bar_id:bigint,ticker:string,bar_time:string,close:double>" in plan
    assert "EqualTo(ticker,LONG)" in plan
    assert not re.search("Arrow|Python|var_pop", plan)


def test_ticker_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "In(ticker, [" in get_physical_plan(
        select_tickers(inputs.bars(spark, odd_dir), "a, b")
    )


def test_small_ticker_set_is_semi_joined_before_any_shuffle(spark, odd_dir):
    requested_df = spark.range(2).selectExpr("string(id) AS ticker", "'1y' AS period")
    period_bars_df = split_by_period(
        inputs.bars(spark, odd_dir), requested_df, datetime.date(2025, 1, 1)
    )
    assert "LeftSemi" in get_physical_plan(period_bars_df).split("partial_max_by")[-1]


def test_generated_code_is_within_jit_size_limit(spark, odd_dir, setting, capsys):
    setting("spark.sql.adaptive.enabled", "false")
    for query in (
        anomalies.detect_anomalies,
        anomalies.classify_anomaly,
        reports.top_anomalies,
    ):
        query(spark, odd_dir).explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_fused_python_pass_exactly_matches_separate_steps(spark, odd_dir):
    fused_df = anomalies.detect_anomalies(spark, odd_dir)
    assert get_physical_plan(fused_df).count("MapInArrow") == 1
    stepwise_df = detect_anomalies(build_series_features(inputs.bars(spark, odd_dir)))
    assert_same_rows(fused_df, stepwise_df, tolerance=0)


def test_unused_momentum_ranks_are_pruned(spark, odd_dir):
    assert "rank(" not in get_physical_plan(reports.top_anomalies(spark, odd_dir))


ADAPTIVE_JOINS = {
    "turned into a broadcast": {"autoBroadcastJoinThreshold": "10m"},
    "split for skew": {
        "skewJoin.skewedPartitionFactor": "1",
        "skewJoin.skewedPartitionThresholdInBytes": "1",
        "advisoryPartitionSizeInBytes": "1",
    },
}


@pytest.mark.parametrize("join", ADAPTIVE_JOINS)
def test_series_stays_in_one_partition_after_aqe_replans_join(
    spark, odd_dir, setting, join
):
    materialized_df = materialize(
        inputs.bars(spark, odd_dir, "close").repartition(4), "bars"
    )
    expected = add_macd(materialized_df).collect()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name, value in ADAPTIVE_JOINS[join].items():
        setting(f"spark.sql.adaptive.{name}", value)
    tickers_df = create_df(
        spark,
        [{"ticker": name} for name in {row.ticker for row in expected}],
        TICKER_SCHEMA,
    )
    assert set(
        add_macd(materialized_df.join(tickers_df, "ticker", "left_semi")).collect()
    ) == set(expected)


def test_series_order_is_preserved_after_finer_grained_window(spark, odd_dir):
    bars_df = inputs.bars(spark, odd_dir, "close").withColumn(
        "weekday", weekday("date")
    )
    counted_df = bars_df.withColumn(
        "days", count("*").over(Window.partitionBy("ticker", "weekday"))
    )
    assert_same_rows(
        select_columns(add_macd(counted_df), *add_macd(bars_df).columns),
        add_macd(bars_df),
    )


def test_task_retries_produce_identical_anomalies(spark, odd_dir):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    processed_df = anomalies.detect_anomalies(spark, odd_dir)
    assert_same_rows(
        processed_df.mapInArrow(fail_once, processed_df.schema),
        processed_df,
        tolerance=0,
    )


def test_results_are_the_same_without_ansi_mode(spark, odd_dir, setting):
    ansi_rows = reports.ticker_summary(spark, odd_dir).collect()
    setting("spark.sql.ansi.enabled", "false")
    assert sorted(reports.ticker_summary(spark, odd_dir).collect()) == sorted(ansi_rows)
