"""Test that streaming jobs match their batch counterparts under late data, replays and restarts."""

import datetime
import os
import re
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    as_deliveries,
    as_raw_csv,
    assert_same_rows,
    make_bar_rows,
    create_df,
    random_walk,
    collect_rows,
)
from tickframe.operators.anomalies import detect_anomalies
from tickframe.operators.bars import normalize_bars
from tickframe.operators.features import engineer_features
from tickframe.operators.reports import crossover_alerts
from tickframe.operators.trends import analyze_trends
from tickframe.schema import DELIVERY_SCHEMA, TRADE_SCHEMA
from tickframe.sources.raw_csv import scan_raw_csv
from tickframe.streaming import bars
from tickframe.streaming.arrivals import (
    arriving_bars,
    arriving_trades,
    create_trigger_stream,
)
from tickframe.streaming.raw_files import LandingFileSignalJob
from tickframe.streaming.trades import TradeBars

STEADY = as_deliveries(make_bar_rows("STEADY", random_walk(90, 1)), 0)
REVISED = as_deliveries(make_bar_rows("REVISED", random_walk(120, 2)), 1000)
SPOILED = as_deliveries(make_bar_rows("SPOILED", random_walk(95, 3)), 2000)

FIRST_BATCH = STEADY + REVISED[:30] + REVISED[31:110] + SPOILED
SECOND_BATCH = [
    REVISED[30],
    *REVISED[100:],
    REVISED[80] | {"bar_id": 5000, "close": 60.0},
    REVISED[90] | {"bar_id": -1, "close": 1.0},
    SPOILED[47] | {"bar_id": 5001, "close": None},
    STEADY[0] | {"bar_id": 5002, "bar_time": None},
]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def store(tmp_path):
    return tmp_path / "store"


def write_input_file(directory: Path, rows: list[dict], schema=DELIVERY_SCHEMA) -> None:
    pq.write_table(
        create_arrow_table(rows, schema), directory / f"{uuid.uuid4()}.parquet"
    )


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("make_job", "derive"),
    [
        (bars.trend_refresh, analyze_trends),
        (bars.anomaly_refresh, detect_anomalies),
        (bars.crossover_refresh, crossover_alerts),
    ],
)
def test_refresh_matches_batch_run_after_each_restart(
    spark, landing, store, make_job, derive
):
    def restart():
        return make_job(spark, str(store)).catch_up(arriving_bars(spark, str(landing)))

    received = []
    for batch, expect_invalidated_ticker in (
        (FIRST_BATCH, True),
        (SECOND_BATCH, False),
    ):
        write_input_file(landing, batch)
        received += batch
        stored = restart()
        expected = derive(
            engineer_features(
                normalize_bars(create_df(spark, received, DELIVERY_SCHEMA))
            )
        )
        assert_same_rows(stored, expected.select(stored.columns), tolerance=0)
        assert (
            any(row["ticker"] == "SPOILED" for row in collect_rows(stored))
            == expect_invalidated_ticker
        )

    files_before = list_data_files(store)
    restart()
    assert list_data_files(store) == files_before


def test_batch_is_replayed_after_failure_between_table_writes(spark, landing, store):
    def crash(stored_bars):
        raise RuntimeError("power cut")

    write_input_file(landing, FIRST_BATCH)
    failing_job = bars.trend_refresh(spark, str(store))
    failing_job.derive = crash
    with pytest.raises(Exception, match="power cut"):
        failing_job.catch_up(arriving_bars(spark, str(landing)))
    assert (failing_job.history.read().count(), failing_job.result().count()) == (
        len(FIRST_BATCH),
        0,
    )

    job = bars.trend_refresh(spark, str(store))
    assert job.catch_up(arriving_bars(spark, str(landing))).count() == 3
    assert job.history.read().count() == len(FIRST_BATCH)


def test_batch_is_replayed_after_failed_history_write(spark, landing, store):
    def crash(partitions, rows):
        raise RuntimeError("power cut")

    write_input_file(landing, FIRST_BATCH)
    failing_job = bars.trend_refresh(spark, str(store))
    failing_job.history.overwrite = crash
    with pytest.raises(Exception, match="power cut"):
        failing_job.catch_up(arriving_bars(spark, str(landing)))
    assert (failing_job.history.read().count(), failing_job.result().count()) == (0, 3)

    write_input_file(landing, SECOND_BATCH)
    stored = bars.trend_refresh(spark, str(store)).catch_up(
        arriving_bars(spark, str(landing))
    )
    received = normalize_bars(
        create_df(spark, FIRST_BATCH + SECOND_BATCH, DELIVERY_SCHEMA)
    )
    assert_same_rows(
        stored, analyze_trends(engineer_features(received)).select(stored.columns)
    )


def test_new_day_for_all_tickers_does_not_rewrite_older_partitions(spark, store):
    all_deliveries = STEADY + REVISED + SPOILED
    last_day = [bar for bar in all_deliveries if bar["date"] == STEADY[-1]["date"]]
    job = bars.trend_refresh(spark, str(store), buckets=2, history_buckets=3)
    job.apply(
        create_df(
            spark,
            [bar for bar in all_deliveries if bar not in last_day],
            DELIVERY_SCHEMA,
        )
    )
    files_before = list_data_files(store / "bars")
    job.apply(create_df(spark, last_day, DELIVERY_SCHEMA))
    assert files_before <= list_data_files(store / "bars")
    written_dates = [
        pq.ParquetFile(path).read()["date"]
        for path in list_data_files(store / "bars") - files_before
    ]
    assert {
        date.month for dates in written_dates for date in dates.drop_null().to_pylist()
    } == {10}
    expected = analyze_trends(engineer_features(create_df(spark, all_deliveries)))
    assert_same_rows(job.result(), expected.select(job.result().columns))


def test_trade_batch_reads_and_writes_only_affected_hourly_partitions(spark, store):
    def create_trade_df(hour):
        values = (hour, "A", datetime.datetime(2025, 3, 3, hour), 1.0, 1)
        return create_df(spark, [dict(zip(TRADE_SCHEMA.names, values))], TRADE_SCHEMA)

    job = TradeBars(spark, str(store))
    job.apply(create_trade_df(10))
    original_files = {path: path.read_bytes() for path in list_data_files(store)}
    for path in original_files:
        path.write_text("deliberately corrupted for the test")
    job.apply(create_trade_df(14))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert job.result().count() == 2


def test_upsert_handles_out_of_order_and_duplicate_bars(spark, landing, store):
    for batch in (SECOND_BATCH, [SECOND_BATCH[-1]], FIRST_BATCH, SECOND_BATCH):
        write_input_file(landing, batch)
    stored = bars.BarUpsert(spark, str(store)).catch_up(
        arriving_bars(spark, str(landing), 1)
    )
    assert_same_rows(
        stored.drop("bar_id"),
        normalize_bars(create_df(spark, FIRST_BATCH + SECOND_BATCH, DELIVERY_SCHEMA)),
    )


def test_late_trade_updates_bar_and_duplicates_are_ignored(spark, landing, store):
    def make_trade(trade_id, day, minute, price, shares=10):
        timestamp = datetime.datetime(2025, 3, day, 10, minute)
        return dict(zip(TRADE_SCHEMA.names, (trade_id, "A", timestamp, price, shares)))

    first_batch = [
        make_trade(1, 3, 2, 5.0),
        make_trade(2, 3, 4, 6.0, None),
        make_trade(3, 3, 5, 7.0),
    ]
    invalid_batch = [make_trade(4, 28, 0, float("nan"))]
    second_batch = [
        first_batch[0],
        make_trade(5, 3, 0, 4.0),
        make_trade(6, 28, 0, 9.0),
        make_trade(6, 28, 0, 9.0),
    ]
    for batch in (first_batch, invalid_batch, second_batch, second_batch):
        write_input_file(landing, batch, TRADE_SCHEMA)
        stored = TradeBars(spark, str(store)).catch_up(
            arriving_trades(spark, str(landing))
        )
    assert [tuple(row)[2:] for row in sorted(stored.collect())] == [
        (4.0, 6.0, 4.0, 6.0, 20, 3),
        (7.0, 7.0, 7.0, 7.0, 10, 1),
        (9.0, 9.0, 9.0, 9.0, 10, 1),
    ]


def test_landing_files_are_processed_exactly_once(spark, landing, store):
    def restart():
        return LandingFileSignalJob(spark, str(store), str(landing), 3).catch_up(
            create_trigger_stream(spark)
        )

    (landing / "^A%20=X_raw.csv").write_text(as_raw_csv(STEADY))
    (landing / "STRAY_raw.csv.tmp").write_text(as_raw_csv(STEADY))
    assert [row.ticker for row in restart().collect()] == ["^A%20=X"]

    (landing / "OLD_raw.csv").write_text(
        as_raw_csv(REVISED, "Close,Volume,Date,Low,High,Open")
    )
    os.utime(landing / "OLD_raw.csv", (1e9, 1e9))
    for name in (".DJI_raw.csv", "_X_raw.csv", "^A%20=X_raw.csv"):
        (landing / name).write_text(as_raw_csv(SPOILED))
    # Simulate a corrupt input file.
    (landing / "BROKEN_raw.csv").write_bytes(b"\xff\xfe\x00")
    expected = analyze_trends(engineer_features(scan_raw_csv(spark, str(landing))))
    assert_same_rows(restart(), expected)

    files_before = list_data_files(store)
    assert restart().count() == 4
    assert list_data_files(store) == files_before


def get_results_plan(spark, store, make_job, written_plans) -> str:
    make_job(spark, str(store)).apply(create_df(spark, FIRST_BATCH, DELIVERY_SCHEMA))
    (plan,) = (plan for plan in written_plans if "MapInArrow" in plan)
    return plan


def get_downstream_operators(plan: str, node: str) -> list[str]:
    """Return the operators downstream of the first occurrence of ``node`` in the plan."""
    lines = plan[: plan.index(node)].splitlines()
    operators, depth = [], len(lines.pop())
    for match in (re.search(r"\w+", line) for line in reversed(lines)):
        if match and match.start() < depth:
            operators.append(match[0])
            depth = match.start()
    return operators


def test_anomaly_refresh_reuses_cached_merge_and_does_not_shuffle_output(
    spark, store, written_plans
):
    plan = get_results_plan(spark, store, bars.anomaly_refresh, written_plans)
    operators = get_downstream_operators(plan, "MapInArrow")
    assert "Union" in operators and "Exchange" not in operators
    merge_plans = [plan for plan in written_plans if "max_by" in plan]
    assert [
        "InMemoryRelation" in plan.partition("max_by")[0] for plan in merge_plans
    ] == [True, True]


def test_crossover_refresh_prunes_unused_prices_between_shuffles(
    spark, store, written_plans
):
    plan = get_results_plan(spark, store, bars.crossover_refresh, written_plans)
    assert re.search(
        r"isnotnull\(open#\d+\)[^,]* AS open#", plan.partition("MapInArrow")[2]
    )
    assert "dividends" not in re.search("MapInArrow.*", plan)[0]


def test_trend_refresh_prunes_unused_prices_between_shuffles(
    spark, store, written_plans
):
    plan = get_results_plan(spark, store, bars.trend_refresh, written_plans)
    assert re.search(
        r"isnotnull\(open#\d+\)[^,]* AS open#", plan.partition("MapInArrow")[2]
    )


def test_trend_refresh_excludes_bars_with_null_open_high_or_low(spark, store):
    incomplete_bars = [
        bar | {name: None} for bar, name in zip(STEADY[-3:], ("open", "high", "low"))
    ]
    batch = create_df(spark, STEADY[:-3] + incomplete_bars, DELIVERY_SCHEMA)
    job = bars.trend_refresh(spark, str(store))
    job.apply(batch)
    assert job.result().first().current_price == round(STEADY[-4]["close"], 2)


def test_trading_date_is_derived_before_micro_batch_is_cached(
    spark, landing, store, written_plans
):
    write_input_file(landing, FIRST_BATCH)
    bars.trend_refresh(spark, str(store)).catch_up(arriving_bars(spark, str(landing)))
    assert len(written_plans) == 3
    assert not any("bar_time" in plan or "loaded_at" in plan for plan in written_plans)


def test_trend_refresh_uses_only_valid_bars_from_dirty_batches(spark, landing, store):
    # Synthetic data: an empty batch, invalid or null bar times, null tickers and duplicates.
    invalid_date_rows = [
        STEADY[0] | {"bar_id": 6000, "bar_time": "2025-02-30"},
        SECOND_BATCH[-1],
    ]
    null_ticker_rows = as_deliveries(make_bar_rows(None, random_walk(60, 4)), 7000)
    job = bars.trend_refresh(spark, str(store))
    for batch in ([], invalid_date_rows):
        write_input_file(landing, batch)
        assert job.catch_up(arriving_bars(spark, str(landing))).isEmpty()
    assert (job.history.version, job.results.version) == (0, 0)

    write_input_file(
        landing, STEADY + STEADY[::3] + invalid_date_rows + null_ticker_rows
    )
    stored = job.catch_up(arriving_bars(spark, str(landing)))
    expected = analyze_trends(engineer_features(create_df(spark, STEADY)))
    assert_same_rows(stored, expected.select(stored.columns), tolerance=0)
    assert job.history.read().count() == len(STEADY)


def test_single_collect_finds_affected_partitions_of_both_tables(
    spark, store, monkeypatch
):
    job = bars.crossover_refresh(spark, str(store))
    batch = create_df(spark, FIRST_BATCH, DELIVERY_SCHEMA)
    collect_calls = []
    original_collect = type(batch).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(batch),
            "collect",
            lambda df: collect_calls.append(df) or original_collect(df),
        )
        job.apply(batch)
    assert len(collect_calls) == 1
    assert job.results.partitions == job.results.partitions_of(batch)
    assert job.history.partitions == job.history.partitions_of(normalize_bars(batch))
