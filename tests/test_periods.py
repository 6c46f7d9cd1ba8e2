"""Test that lookback periods are analysed independently, without shuffling full bars per period."""

import re

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    as_deliveries,
    assert_same_rows,
    make_bar_rows,
    get_physical_plan,
    random_walk,
    collect_rows,
)
from tickframe.functions.dates import PERIOD_MONTHS
from tickframe.operators.bars import filter_lookback_period
from tickframe.operators.features import engineer_features
from tickframe.operators.trends import analyze_trends
from tickframe.plans import inputs
from tickframe.plans.trends import period_signals
from tickframe.schema import DELIVERY_SCHEMA


def write_data_dir(directory, deliveries: list[dict]) -> str:
    pq.write_table(
        create_arrow_table(deliveries, DELIVERY_SCHEMA),
        directory / "daily_bars.parquet",
    )
    return str(directory)


def test_bars_are_shuffled_by_ticker_before_explode(spark, odd_dir):
    arrow_input_plan = get_physical_plan(period_signals(spark, odd_dir)).partition(
        "MapInArrow"
    )[2]
    post_explode_plan, _, pre_explode_plan = arrow_input_plan.partition(
        "Generate explode"
    )
    assert "Exchange hashpartitioning" not in post_explode_plan
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", pre_explode_plan)


def test_period_signals_prune_unused_prices_between_shuffles(spark, odd_dir):
    plan = (
        period_signals(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    pre_repartition_plan = plan.rpartition("RepartitionByExpression")[2]
    for price in ("open", "high", "low"):
        assert re.search(
            rf"isnotnull\(max_by\([^,]*, bar_id[^,]* AS {price}#", pre_repartition_plan
        )


def test_period_partition_count_scales_with_input(spark, odd_dir, wide_shuffle):
    plan = get_physical_plan(period_signals(spark, odd_dir))
    partition_counts = re.findall(
        r"hashpartitioning\(ticker#\d+, (?:period#\d+, )?(\d+)\)", plan
    )
    assert partition_counts == [str(wide_shuffle)] * 2


def test_period_signals_match_per_period_runs_on_dirty_input(spark, tmp_path):
    # Synthetic data: bars with a missing ticker, price or date, plus duplicates.
    long_bars = make_bar_rows("LONG", random_walk(300, 1))
    for bar, overrides in zip(
        long_bars[-3:], ({"open": None}, {"high": float("nan")}, {"low": None})
    ):
        bar.update(overrides)
    stale_bars = make_bar_rows("ENDED", random_walk(80, 2), last="2024-06-28")
    deliveries = as_deliveries(
        long_bars + stale_bars + make_bar_rows(None, random_walk(70, 3))
    )
    undated = deliveries[0] | {"bar_id": 9000, "bar_time": None}
    input_dir = write_data_dir(tmp_path, [*deliveries, *deliveries[::7], undated])

    result, expected = period_signals(spark, input_dir), []
    for period in PERIOD_MONTHS:
        period_bars = filter_lookback_period(inputs.bars(spark, input_dir), period)
        trends = collect_rows(analyze_trends(engineer_features(period_bars)))
        expected += [
            {name: row.get(name, period) for name in result.columns} for row in trends
        ]
    assert {row["ticker"] for row in expected} == {"LONG", "ENDED", None}
    assert_same_rows(result, expected, tolerance=0)


def test_empty_input_yields_no_period_signals(spark, tmp_path):
    assert period_signals(spark, write_data_dir(tmp_path, [])).isEmpty()
