import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    make_bar_rows,
    column,
    create_df,
    random_walk,
    collect_series,
)
from tickframe.operators.anomalies import process_bars
from tickframe.operators.features import add_features, engineer_features
from tickframe.operators.indicators import add_indicators, price_return, volatility
from tickframe.operators.ranks import (
    add_latest_ranks,
    add_percentile_ranks,
    add_ranks_to_date,
)
from tickframe.operators.rolling import TrailingWindow, add_rolling_stats
from tickframe.operators.smoothing import add_ema
from tickframe.schema import FEATURES

prices = st.one_of(
    st.none(), *[st.integers(-500, 10**6).map(lambda cents: cents / 100)] * 30
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(prices, min_size=30, max_size=60), min_size=1, max_size=4))
def test_rolling_stats_match_reference_for_any_window_size(spark, histories):
    windows = [TrailingWindow("close", size) for size in (2, 10, 13, 27)]
    bars = [
        bar
        for ticker, closes in enumerate(histories)
        for bar in make_bar_rows(str(ticker), closes)
    ]
    for ticker, rows in collect_series(
        add_rolling_stats(create_df(spark, bars), windows)
    ).items():
        for end, row in enumerate(rows, start=1):
            for window in windows:
                values = histories[int(ticker)][:end][-window.rows :]
                expected = (None, None)
                if len(values) == window.rows and None not in values:
                    exact = (statistics.mean(values), statistics.stdev(values))
                    expected = pytest.approx(exact, rel=1e-11, abs=1e-11)
                assert (row[window.mean], row[window.std]) == expected


def test_rolling_std_is_numerically_stable_for_large_values(spark):
    closes = [1e9 + step % 3 / 1024 for step in range(20)]
    window = TrailingWindow("close", 20)
    result = column(
        add_rolling_stats(create_df(spark, make_bar_rows("A", closes)), [window]),
        window.std,
    )
    assert result[-1] == pytest.approx(statistics.stdev(closes), rel=1e-4)


def test_outlier_outside_window_does_not_affect_volatility(spark):
    bars = create_df(spark, make_bar_rows("A", [1.0, 1e12] + [0.1] * 31))
    assert column(add_indicators(bars, {"risk": volatility(30)}), "risk")[-1] == 0


def test_constant_series_yields_exact_zeros(spark):
    features = engineer_features(
        create_df(spark, make_bar_rows("A", [0.1] * 60, [2**60 + 1] * 60))
    )
    columns = [
        "vol_10d",
        "vol_30d",
        "vol_zscore",
        "rsi",
        "bb_width",
        "macd_diff",
        "price_vs_sma50",
    ]
    assert {tuple(row) for row in features.select(columns).collect()} == {
        (0.0,) * len(columns)
    }


def test_returns_are_null_after_zero_or_missing_close_and_on_overflow(spark):
    bars = create_df(spark, make_bar_rows("A", [2.0, 0.0, 3.0, None, 1e-300, 1e300]))
    returns = column(add_indicators(bars, {"change": price_return()}), "change")
    assert returns == [None, -1.0, None, None, None, None]


def test_extreme_close_keeps_features_finite_and_is_flagged(spark):
    closes = random_walk(200, 1)
    bars = [
        bar
        for ticker, spike in (("SQUARABLE", 1e160), ("BEYOND", 1e300))
        for bar in make_bar_rows(ticker, [*closes[:100], spike, *closes[101:]])
    ]
    processed = collect_series(process_bars(create_df(spark, bars)))
    assert {ticker: len(rows) for ticker, rows in processed.items()} == {
        "SQUARABLE": 151,
        "BEYOND": 101,
    }
    for rows in processed.values():
        assert all(math.isfinite(row[name]) for row in rows for name in FEATURES)
    spike_row = processed["SQUARABLE"][100 - 49]
    assert spike_row["bb_width"] == pytest.approx(2 * math.sqrt(20))
    assert spike_row["anomaly_type"] == "price_spike"


def test_ema_matches_known_values(spark):
    ema_df = add_ema(create_df(spark, make_bar_rows("A", [1.0, 2.0, 3.0])), spans=[3])
    assert column(ema_df, "ema_3") == [1.0, 1.5, 2.25]


@pytest.mark.parametrize("span", [3, 7])
def test_ema_is_forward_filled_over_nulls_with_decaying_weight(spark, span):
    alpha = 2 / (span + 1)
    weight = (1 - alpha) ** 3
    ema_df = add_ema(
        create_df(spark, make_bar_rows("A", [None, 4.0, None, None, 8.0])), spans=[span]
    )
    after_gap = pytest.approx((weight * 4 + alpha * 8) / (weight + alpha))
    assert column(ema_df, f"ema_{span}") == [None, 4.0, 4.0, 4.0, after_gap]


def test_ties_get_average_rank(spark):
    bars = create_df(spark, make_bar_rows("A", [None, 2.0, 1.0, 2.0, 3.0]))
    overall_ranks = add_percentile_ranks(bars, {"rank": "close"})
    ranks_to_date = add_ranks_to_date(bars, {"rank": "close"})
    assert column(overall_ranks, "rank") == [None, 0.625, 0.25, 0.625, 1.0]
    assert column(ranks_to_date, "rank") == [None, 1.0, 0.5, 2.5 / 3, 1.0]
    latest_ranks = add_latest_ranks(bars, {"rank": "close"}, among="close < 3")
    assert column(latest_ranks, "rank") == [None, None, None, 0.625, None]


def test_features_are_independent_of_arrow_batch_boundaries_and_other_tickers(
    spark, setting
):
    target_bars = make_bar_rows("M", random_walk(80, 1))
    other_bars = [
        bar
        for ticker in "ABCDEFGHXYZ"
        for bar in make_bar_rows(ticker, random_walk(53, 2))
    ]
    expected = collect_series(add_features(create_df(spark, target_bars)))["M"]
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    actual = collect_series(
        add_features(create_df(spark, (target_bars + other_bars)[::-1]).repartition(5))
    )["M"]
    assert_same_rows(actual, expected, tolerance=0)
