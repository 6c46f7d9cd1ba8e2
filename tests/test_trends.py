import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_bar_rows,
    index_by_ticker,
    column,
    create_df,
    random_walk,
    run_sql,
    collect_series,
)
from tickframe.operators import trends
from tickframe.operators.features import engineer_features
from tickframe.operators.signals import build_signal_history
from tickframe.plans import indicators_sql
from tickframe.plans.trends import robust_trend


@pytest.fixture(scope="module")
def rising(spark):
    """Return the latest snapshots of linearly increasing series whose tickers are their bar counts."""
    lengths = (49, 50, 68, 69, 98, 99, 301, 302)
    bars = [
        bar
        for n in lengths
        for bar in make_bar_rows(str(n), [float(i) for i in range(1, n + 1)])
    ]
    return index_by_ticker(
        trends.build_latest_snapshot(engineer_features(create_df(spark, bars)))
    )


def test_first_feature_row_requires_50_bars(rising):
    assert "49" not in rising
    assert [rising["50"][name] for name in ("row_count", "slope", "r2")] == [1, 0, None]


def test_linear_series_is_fitted_exactly(rising):
    fit = [rising["99"][name] for name in ("slope", "r2", "annual_slope_pct")]
    assert fit == pytest.approx([1, 1, 252 / 99 * 100])


def test_rolling_range_requires_20_rows_and_spans_252(rising):
    assert [rising[ticker]["support"] for ticker in ("68", "69", "301", "302")] == [
        None,
        50,
        50,
        51,
    ]


def test_signal_sma50_requires_99_bars(rising):
    assert [rising[ticker]["sma50"] for ticker in ("98", "99")] == [None, 74.5]


@pytest.mark.parametrize("rows", [1, 7])
def test_rolling_range_supports_any_window_size(spark, rows):
    closes = random_walk(30, 1)
    range_df = trends.add_rolling_range(
        create_df(spark, make_bar_rows("A", closes)), rows, min_rows=1
    )
    assert column(range_df, "resistance") == [
        max(closes[: end + 1][-rows:]) for end in range(30)
    ]


def test_signal_history_matches_point_in_time_run_for_each_feature_date(spark):
    bars = make_bar_rows("A", random_walk(135, 4, 0.02))
    bars[70]["high"] = None
    replicated_bars = [
        {**bar, "ticker": str(as_of_bar["date"])} for as_of_bar in bars for bar in bars
    ]
    point_in_time_bars = create_df(
        spark, [bar for bar in replicated_bars if str(bar["date"]) <= bar["ticker"]]
    )
    signals = trends.add_composite_signal(
        trends.build_latest_snapshot(engineer_features(point_in_time_bars))
    )
    columns = (
        "annual_slope_pct",
        "momentum",
        "sma50",
        "regime",
        "bullish_factors",
        "signal",
    )
    assert_same_rows(
        build_signal_history(create_df(spark, bars)).select("date", *columns),
        signals.filter("ticker = string(end_date)").selectExpr(
            "end_date AS date", *columns
        ),
    )


def test_close_equal_to_sma50_is_not_above_it_in_any_signal(spark):
    cycles = {
        str(base): [(base + (-2, -1, 1, 2, 0)[day % 5]) / 100 for day in range(120)]
        for base in range(12_451, 13_051, 3)
    }
    bars = create_df(
        spark,
        [
            bar
            for ticker, closes in cycles.items()
            for bar in make_bar_rows(ticker, closes)
        ],
    )
    snapshot = trends.build_latest_snapshot(engineer_features(bars))
    assert (
        trends.evaluate_signal_factors(snapshot)
        .filter("factor = 'above_sma50' AND passed")
        .isEmpty()
    )
    columns = ("ticker", "regime", "bullish_factors", "signal")
    latest_signals = (
        build_signal_history(bars).filter("date = '2025-10-31'").select(*columns)
    )
    assert len(index_by_ticker(latest_signals)) == 200
    assert_same_rows(
        latest_signals, trends.add_composite_signal(snapshot).select(*columns)
    )


def reference_robust_trend(closes: np.ndarray) -> dict:
    inliers, iterations = np.arange(len(closes)), 0
    while True:
        iterations += 1
        slope, intercept = (
            np.polyfit(inliers, closes[inliers], 1)
            if len(inliers) > 1
            else (0.0, closes[0])
        )
        residuals = closes[inliers] - intercept - slope * inliers
        next_inliers = inliers[
            abs(residuals) <= 3 * np.sqrt(np.mean(residuals**2)) + 1e-9
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers = next_inliers
    slope = slope if abs(slope) >= 1e-12 else 0.0
    last_close = closes[inliers[-1]]
    return {
        "rounds": iterations,
        "kept_rows": len(inliers),
        "removed_rows": len(closes) - len(inliers),
        "slope": slope,
        "intercept": intercept,
        "annual_slope_pct": slope * 252 / last_close * 100 if last_close else None,
    }


def test_robust_trend_matches_iterative_polyfit(spark, data_dir):
    expected = [
        {"ticker": ticker}
        | reference_robust_trend(np.array([row["close"] for row in rows]))
        for ticker, rows in collect_series(
            run_sql(indicators_sql.FEATURE_TABLE, data_dir)
        ).items()
    ]
    assert any(row["removed_rows"] for row in expected)
    assert_same_rows(robust_trend(spark, data_dir), expected)
