"""Test that tasks buffer their rows only once and that rows per task stay bounded as input grows."""

from collections import Counter

import pytest

from tests.support import (
    assert_no_sort_by_feature,
    assert_same_rows,
    assert_tasks_scale_with_input,
    create_df,
    get_physical_plan,
)
from tickframe.operators.bars import (
    SALT_BUCKETS_PER_DAY,
    _deduplicate_per_salt_bucket,
    add_trading_date,
    normalize_bars,
)
from tickframe.operators.dashboard import build_dashboard_records
from tickframe.operators.features import add_momentum, mark_complete
from tickframe.operators.ranks import add_percentile_ranks
from tickframe.plans import (
    anomalies,
    indicators,
    inputs,
    reports,
)
from tickframe.schema import BAR_VALUES_SCHEMA, CHART_SCHEMA, SUMMARY_SCHEMA
from tickframe.session import estimate_num_partitions

RANKING_QUERIES = [
    anomalies.detect_anomalies,
    indicators.engineer_features,
    reports.run_digest,
    reports.ticker_summary,
    reports.recent_momentum_days,
    reports.momentum_leaders,
]

SIZED_QUERIES = [
    anomalies.detect_anomalies,
    indicators.engineer_features,
    reports.momentum_leaders,
    reports.ticker_summary,
    reports.run_digest,
]


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_ranking_queries_do_not_sort_by_feature(
    spark, odd_dir, setting, written_plans, query
):
    setting("spark.sql.debug.maxToStringFields", "100")
    result = query(spark, odd_dir)
    assert_no_sort_by_feature([*written_plans, get_physical_plan(result)])


def test_momentum_exactly_matches_window_rank_implementation(spark, odd_dir):
    marked = mark_complete(inputs.bars(spark, odd_dir))
    expected = add_momentum(marked, ranking=add_percentile_ranks)
    assert_same_rows(add_momentum(marked), expected, tolerance=0)


@pytest.mark.parametrize("query", SIZED_QUERIES)
def test_task_count_scales_with_input(
    spark, odd_dir, wide_shuffle, written_plans, query
):
    result = query(spark, odd_dir)
    assert_tasks_scale_with_input(
        [*written_plans, get_physical_plan(result)], wide_shuffle
    )


def test_partitioning_by_ticker_preserves_bars(spark, odd_dir):
    assert_same_rows(
        inputs.load_series_bars(spark, odd_dir),
        inputs.bars(spark, odd_dir),
        tolerance=0,
    )


def test_deduplication_salts_hot_key_and_keeps_latest_revision(spark):
    revisions = spark.range(5000).selectExpr(
        "id AS bar_id",
        "'BUSY' AS ticker",
        "'2025-03-03' AS bar_time",
        *(
            f"{field.dataType.simpleString()}(id) AS {field.name}"
            for field in BAR_VALUES_SCHEMA
        ),
    )
    assert (
        _deduplicate_per_salt_bucket(add_trading_date(revisions)).count()
        == SALT_BUCKETS_PER_DAY
    )
    (bar,) = normalize_bars(revisions, by_ticker=True).collect()
    assert {bar[name] for name in BAR_VALUES_SCHEMA.names} == {4999}


def test_unknown_source_size_falls_back_to_session_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "300")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("A",)]), "ticker string"
    )
    assert estimate_num_partitions(unknown_size_df) == 300
    assert (
        estimate_num_partitions(spark.range(1)) == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("tickers", [500, 2000])
def test_chart_join_task_count_scales_with_input(
    spark, monkeypatch, setting, tmp_path, tickers
):
    monkeypatch.setattr("tickframe.session.SOURCE_BYTES_PER_TASK", 3000)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        {"ticker": f"{n:04}", "points": [{"close": float(n)}]} for n in range(tickers)
    ]

    def round_trip_json(name, rows, schema):
        create_df(spark, rows, schema).write.json(str(tmp_path / name))
        return spark.read.json(str(tmp_path / name), schema)

    records = build_dashboard_records(
        round_trip_json("summary", rows, SUMMARY_SCHEMA),
        round_trip_json("chart", rows[1:], CHART_SCHEMA),
    )
    joined = records.selectExpr(
        "ticker", "points.close", "spark_partition_id() AS task"
    ).collect()
    assert [row.close for row in sorted(joined)] == [
        [],
        *([n] for n in range(1, tickers)),
    ]
    assert max(Counter(row.task for row in joined).values()) < 100
