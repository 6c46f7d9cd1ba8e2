import datetime
import math

import pytest

from tests.support import (
    as_deliveries,
    assert_same_rows,
    make_bar_rows,
    column,
    create_df,
    select_columns,
    collect_series,
)
from tickframe.operators import bars
from tickframe.operators.resample import resample_daily_bars, resample_trades
from tickframe.schema import DELIVERY_SCHEMA, TRADE_SCHEMA


def test_deduplication_keeps_all_fields_of_latest_delivery(spark):
    (original,) = as_deliveries(make_bar_rows("A", [10.0], [-(2**63)]))
    correction = {**original, "bar_id": 7, "open": math.nan, "close": None, "low": -1.0}
    normalized_df = bars.normalize_bars(
        create_df(spark, [correction, original, correction], DELIVERY_SCHEMA)
    )
    expected = {"open": None, "close": None, "low": -1.0, "volume": -(2**63)}
    assert select_columns(normalized_df, *expected) == [expected]


@pytest.mark.parametrize("tickers", ["a, b,,A", ["\xa0b", "a", "a", "unknown", None]])
def test_select_tickers_accepts_string_or_list(spark, tickers):
    rows = [
        bar for ticker in ("A", "B", "C", "a") for bar in make_bar_rows(ticker, [1.0])
    ]
    assert collect_series(
        bars.select_tickers(create_df(spark, rows), tickers)
    ).keys() == {"A", "B"}
    assert bars.select_tickers(create_df(spark, rows), tickers).count() == 2


def test_empty_ticker_list_returns_no_rows(spark):
    assert bars.select_tickers(
        create_df(spark, make_bar_rows("A", [1.0])), []
    ).isEmpty()


def test_lookback_period_starts_after_last_day_of_shorter_month(spark):
    rows = make_bar_rows("A", [1.0] * 60, last="2025-03-31") + make_bar_rows(
        "B", [1.0], last="2025-02-28"
    )
    filtered_series = collect_series(
        bars.filter_lookback_period(create_df(spark, rows), "1mo")
    )
    assert list(filtered_series) == ["A"]
    assert filtered_series["A"][0]["date"] == datetime.date(2025, 3, 3)


@pytest.mark.parametrize("suffix", ["", " 23:59:59-05:00"])
def test_filtering_deliveries_by_bar_time_matches_lookback_filter(spark, suffix):
    rows = as_deliveries(make_bar_rows("A", [1.0] * 40, last="2025-10-16"))
    timestamped_rows = [row | {"bar_time": f"{row['date']}{suffix}"} for row in rows]
    deliveries_df = create_df(
        spark,
        [*timestamped_rows, rows[0] | {"bar_time": "2025-13-01"}],
        DELIVERY_SCHEMA,
    )
    assert_same_rows(
        bars.normalize_bars(bars.filter_recent_deliveries(deliveries_df, "1mo")),
        bars.filter_lookback_period(bars.normalize_bars(deliveries_df), "1mo"),
    )


def test_lookback_period_accepts_explicit_end_date(spark):
    history_df = create_df(spark, make_bar_rows("A", [1.0] * 100))
    dates = column(
        bars.filter_lookback_period(history_df, "1mo", datetime.date(2025, 10, 15)),
        "date",
    )
    assert (dates[0], dates[-1]) == (
        datetime.date(2025, 9, 16),
        datetime.date(2025, 10, 15),
    )


def test_fallback_never_mixes_sources_and_aligns_columns(spark):
    primary_df = create_df(spark, make_bar_rows("A", [1.0])).drop("capital_gains")
    fallback_rows = [
        {**bar, "capital_gains": 0.5}
        for ticker in "AB"
        for bar in make_bar_rows(ticker, [2.0, 3.0])
    ]
    combined = collect_series(
        bars.apply_source_fallback(primary_df, create_df(spark, fallback_rows))
    )
    assert select_columns(combined["A"], "capital_gains", "origin") == [
        {"capital_gains": None, "origin": "primary"}
    ]
    assert [(bar["close"], bar["origin"]) for bar in combined["B"]] == [
        (2.0, "fallback"),
        (3.0, "fallback"),
    ]


def test_resample_intervals_need_not_be_multiples_of_each_other(spark):
    midnight = datetime.datetime(2025, 1, 2)
    trades = [
        {
            "trade_id": minute,
            "ticker": "A",
            "traded_at": midnight + datetime.timedelta(minutes=minute),
            "price": float(minute),
            "shares": 1,
        }
        for minute in range(180)
    ]
    resampled_df = resample_trades(
        create_df(spark, trades, TRADE_SCHEMA), ["1h", "90m"]
    )
    assert column(resampled_df.filter("bar_interval = '1h'"), "open", "bar_start") == [
        0,
        60,
        120,
    ]
    assert column(
        resampled_df.filter("bar_interval = '90m'"), "close", "bar_start"
    ) == [89, 179]


def test_rejects_unknown_calendar_interval(spark):
    with pytest.raises(ValueError, match="1yr"):
        resample_daily_bars(create_df(spark, []), ["1wk", "1yr"])
