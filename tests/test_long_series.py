"""Test that operators stay correct when a single group is split across many tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    index_by_ticker,
    create_df,
    collect_rows,
    run_sql,
    collect_series,
)
from tickframe.operators.quantiles import exact_quantile
from tickframe.operators.skew import join_spreading_hot_keys
from tickframe.operators.trades import add_trade_ema
from tickframe.plans import anomalies, indicators, indicators_sql, inputs
from tickframe.plans.inputs_sql import TRADE_CTES

CLEAN_TRADES_SQL = f"{TRADE_CTES} SELECT * FROM clean_trades"


@pytest.mark.parametrize("chunks", [1, 150])
def test_trade_ema_is_independent_of_chunk_count(spark, odd_dir, setting, chunks):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "6")
    ema_df = add_trade_ema(inputs.load_trades(spark, odd_dir, "shares"), chunks=chunks)
    assert_same_rows(
        ema_df, run_sql(indicators_sql.TRADE_EMA, odd_dir), tolerance=1e-12
    )
    assert {row["ema_26"] for row in collect_rows(ema_df.where("ticker = 'FLAT'"))} == {
        0.1
    }


def test_approx_price_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    trades = pd.DataFrame(run_sql(CLEAN_TRADES_SQL, data_dir)).set_index("trade_id")
    ranked = pd.DataFrame(
        collect_rows(indicators.approx_percentile_rank(spark, data_dir))
    )
    ranked = ranked.set_index("trade_id").sort_values("price")
    assert sorted(ranked.index) == sorted(trades.index)
    exact_ranks = trades.groupby("ticker")["price"].rank(pct=True)
    assert (ranked["price_rank"] - exact_ranks).abs().max() <= 0.01
    assert ranked["price_rank"].between(0, 1).all()
    assert ranked.groupby("ticker")["price_rank"].is_monotonic_increasing.all()
    assert ranked.groupby(["ticker", "price"])["price_rank"].nunique().max() == 1


def test_large_trade_cutoffs_are_within_rank_error(spark, data_dir):
    trades_by_ticker = collect_series(
        run_sql(f"{CLEAN_TRADES_SQL} WHERE shares IS NOT NULL", data_dir), "trade_id"
    )
    cutoffs = index_by_ticker(anomalies.approx_contamination_threshold(spark, data_dir))
    assert cutoffs.keys() == trades_by_ticker.keys()
    for ticker, row in cutoffs.items():
        scores = np.array(
            [trade["price"] * trade["shares"] for trade in trades_by_ticker[ticker]]
        )
        cutoff_ranks = np.flatnonzero(np.sort(scores) == row["cutoff"]) + 1
        assert abs(cutoff_ranks - 0.95 * len(scores)).min() <= 0.001 * len(scores) + 1
        assert row["trade_count"] == len(scores)
        assert row["flagged_trades"] == (scores > row["cutoff"]).sum()


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "spread": rng.standard_cauchy(3000),
        "far outlier": np.r_[rng.normal(size=499), 1e12],
        "two heaps": np.repeat([-1.0, 1.0], 50),
        "mostly equal": np.r_[np.zeros(900), rng.normal(size=101)],
        "single": np.array([3.0]),
    }


@pytest.mark.parametrize(("keys", "fraction"), [(["name"], 0.5), ([], 0.95)])
def test_quantiles_are_exact_for_any_distribution(spark, groups, keys, fraction):
    rows = [
        {"name": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    df = create_df(spark, rows, "name string, x double")
    expected_groups = groups if keys else {None: np.concatenate(list(groups.values()))}
    expected = [
        dict.fromkeys(keys, name) | {"quantile": np.quantile(values, fraction)}
        for name, values in expected_groups.items()
    ]
    actual = exact_quantile(df, "x", fraction, keys)
    assert_same_rows(actual, expected, tolerance=1e-12)


def test_skew_join_matches_plain_join_and_splits_hot_key_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS key"
    )
    key_counts = skewed_df.groupBy("key").count()
    joined = join_spreading_hot_keys(
        skewed_df, key_counts, ["key"], "count", "id", rows_per_task=50
    )
    assert_same_rows(joined, skewed_df.join(key_counts, "key"))
    hot_key_df = joined.withColumn("task", spark_partition_id()).where("key = -1")
    assert hot_key_df.select("task").distinct().count() > 4
