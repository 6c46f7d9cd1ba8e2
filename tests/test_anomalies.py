import datetime

import numpy as np
import pytest

from tests.plain_forest import assert_close_scores, compute_reference_scores
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    create_df,
    select_columns,
    random_walk,
    collect_rows,
    run_sql,
    collect_series,
)
from tickframe.operators.anomalies import detect_anomalies, flag_top_fraction
from tickframe.operators.detectors import (
    detect_pooled_anomalies,
    detect_walk_forward_anomalies,
)
from tickframe.operators.features import engineer_features
from tickframe.operators.forest import ForestSettings
from tickframe.plans import anomalies, anomalies_sql, indicators_sql, inputs
from tickframe.schema import DETECTOR_FEATURES


def build_feature_matrix(rows: list[dict], prefix: str = "") -> np.ndarray:
    return np.array(
        [[row[prefix + name] for name in DETECTOR_FEATURES] for row in rows]
    )


def expected_anomaly_type(row: dict) -> str:
    if not row["is_anomaly"]:
        return "normal"
    conditions = {
        "price_spike": abs(row["ret_1d"]) > 0.03,
        "volume_surge": abs(row["vol_zscore"]) > 2.5,
        "rsi_extreme": not 20 <= row["rsi"] <= 80,
    }
    return next((name for name in conditions if conditions[name]), "multivariate")


def assert_top_five_percent_flagged(rows: list[dict], score_col: str) -> None:
    max_normal_score = sorted(row[score_col] for row in rows)[
        95 * (len(rows) - 1) // 100
    ]
    assert all(row["is_anomaly"] == (row[score_col] > max_normal_score) for row in rows)


def assert_detector_invariants(series: dict[str, list[dict]]) -> None:
    for rows in series.values():
        assert_top_five_percent_flagged(rows, "anomaly_score")
        assert all(row["is_anomaly"] == (row["anomaly_score"] > 0) for row in rows)
        assert all(row["anomaly_type"] == expected_anomaly_type(row) for row in rows)


@pytest.fixture(scope="module")
def odd_features(odd_dir):
    return collect_series(run_sql(indicators_sql.FEATURE_TABLE, odd_dir))


@pytest.mark.parametrize(
    ("rows", "flagged"), [(202, 11), (201, 10), (21, 1), (2, 1), (1, 0)]
)
def test_flagged_count_with_distinct_scores(spark, rows, flagged):
    scored_df = spark.range(rows).selectExpr("'A' AS ticker", "sqrt(id) AS score")
    assert flag_top_fraction(scored_df).filter("is_anomaly").count() == flagged


@pytest.mark.parametrize("contamination", [0, 0.6])
def test_rejects_out_of_range_contamination(spark, contamination):
    with pytest.raises(ValueError, match="contamination"):
        flag_top_fraction(spark.range(1), contamination=contamination)


def test_processed_table_preserves_features_and_has_valid_flags(data_dir, processed):
    features = run_sql(indicators_sql.FEATURE_TABLE, data_dir)
    assert_same_rows(select_columns(processed, *features[0]), features)
    assert_detector_invariants(collect_series(processed))


def test_injected_shocks_are_flagged_as_price_spikes(spark):
    closes = np.array(random_walk(400, 1, 0.004))
    volumes = [1000 + day % 7 for day in range(400)]
    shock_days = [120, 230, 340]
    for day in shock_days:
        closes[day:] *= 0.85
        volumes[day] = 20_000
    bars = make_bar_rows("A", closes.tolist(), volumes)
    result_df = detect_anomalies(engineer_features(create_df(spark, bars)))
    spikes = result_df.filter("anomaly_type = 'price_spike'").collect()
    assert {row.date for row in spikes} == {bars[day]["date"] for day in shock_days}


def test_detector_uses_available_features(spark):
    features_df = engineer_features(
        create_df(spark, make_bar_rows("A", random_walk(150, 1)))
    )
    flagged_df = detect_anomalies(
        features_df.drop("bb_width", "macd_diff"), contamination=0.1
    )
    assert flagged_df.filter("is_anomaly").count() == 10


def test_detection_can_be_rerun_with_different_contamination(spark):
    bars_df = create_df(spark, make_bar_rows("A", random_walk(150, 1)))
    processed_df = detect_anomalies(engineer_features(bars_df))
    reprocessed_df = detect_anomalies(processed_df, contamination=0.2)
    assert reprocessed_df.columns == processed_df.columns
    assert reprocessed_df.filter("anomaly_type <> 'normal'").count() == 20


def test_scores_match_reference_forest_and_ignore_other_tickers(
    spark, odd_dir, odd_features
):
    scored_series = collect_series(anomalies.isolation_forest_score(spark, odd_dir))
    for ticker in ("LONG", "^IDX", "STILL", "SPIKE"):
        points = build_feature_matrix(odd_features[ticker])
        assert_close_scores(
            [row["score"] for row in scored_series[ticker]],
            compute_reference_scores(points, points),
        )

    single_ticker_df = (
        inputs.bars(spark, odd_dir).filter("ticker = 'LONG'").repartition(3)
    )
    single_ticker_rows = collect_series(
        detect_anomalies(engineer_features(single_ticker_df))
    )["LONG"]
    scores = np.array([row["score"] for row in scored_series["LONG"]])
    assert [row["anomaly_score"] for row in single_ticker_rows] == list(
        scores - np.quantile(scores, 0.95)
    )


def test_hourly_anomalies_satisfy_detector_invariants(spark, data_dir):
    result = collect_rows(anomalies.intraday_anomalies(spark, data_dir))
    shared_columns = ("ticker", "bar_start", *anomalies.EXPLANATORY_FEATURES)
    expected = run_sql(indicators_sql.HOURLY_FEATURES, data_dir)
    assert_same_rows(
        select_columns(result, *shared_columns),
        select_columns(expected, *shared_columns),
    )
    assert_detector_invariants(collect_series(result, "bar_start"))


def assert_scores_match_trained_model(
    scored_rows: list[dict], train_rows: list[dict], test_rows: list[dict]
) -> None:
    expected = compute_reference_scores(
        build_feature_matrix(train_rows), build_feature_matrix(train_rows + test_rows)
    )
    assert_close_scores(
        [row["score"] for row in scored_rows], expected[len(train_rows) :]
    )
    (cutoff,) = {row["cutoff"] for row in scored_rows}
    assert cutoff == pytest.approx(
        np.quantile(expected[: len(train_rows)], 0.95), abs=0.04
    )
    for row, features in zip(scored_rows, test_rows, strict=True):
        assert row["is_anomaly"] == (row["score"] > cutoff)
        assert row["anomaly_type"] == expected_anomaly_type(features | row)


def test_new_days_are_scored_by_stored_models(spark, odd_dir, odd_features):
    scored_series = collect_series(anomalies.score_new_days(spark, odd_dir))
    train_counts = {
        ticker: sum(row["date"] < datetime.date(2025, 10, 1) for row in rows)
        for ticker, rows in odd_features.items()
    }
    assert {ticker: len(rows) for ticker, rows in scored_series.items()} == {
        ticker: len(rows) - train_counts[ticker]
        for ticker, rows in odd_features.items()
        if 0 < train_counts[ticker] < len(rows)
    }
    for ticker in ("LONG", "FLAT", "^IDX"):
        rows = odd_features[ticker]
        assert_scores_match_trained_model(
            scored_series[ticker],
            rows[: train_counts[ticker]],
            rows[train_counts[ticker] :],
        )


def test_walk_forward_trains_on_prior_years_only(spark, odd_dir, odd_features):
    scored_series = collect_series(anomalies.walk_forward_anomalies(spark, odd_dir))
    assert set(scored_series) == {"LONG"}
    for year in (2024, 2025):
        train_rows = [row for row in odd_features["LONG"] if row["date"].year < year]
        test_rows = [row for row in odd_features["LONG"] if row["date"].year == year]
        scored_rows = [row for row in scored_series["LONG"] if row["date"].year == year]
        assert {row["training_rows"] for row in scored_rows} == {len(train_rows)}
        assert_scores_match_trained_model(scored_rows, train_rows, test_rows)

    truncated_df = inputs.bars(spark, odd_dir).filter("date < '2025-04-01'")
    truncated_rows = collect_series(
        detect_walk_forward_anomalies(engineer_features(truncated_df))
    )["LONG"]
    assert (
        select_columns(truncated_rows, *scored_series["LONG"][0])
        == scored_series["LONG"][: len(truncated_rows)]
    )


def test_pooled_scores_match_reference_forest_over_all_tickers(spark, data_dir):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row["ticker"], row["date"]))

    scored_rows = sort_rows(collect_rows(anomalies.pooled_anomalies(spark, data_dir)))
    pooled_points = build_feature_matrix(
        sort_rows(run_sql(anomalies_sql.STANDARDIZED_FEATURES, data_dir)), "z_"
    )
    scores = [row["score"] for row in scored_rows]
    assert_close_scores(scores, compute_reference_scores(pooled_points, pooled_points))
    assert_top_five_percent_flagged(scored_rows, "score")
    (cutoff,) = {row["cutoff"] for row in scored_rows}
    assert cutoff == pytest.approx(np.quantile(scores, 0.95), rel=1e-12)


def test_sampled_pool_scores_are_independent_of_partitioning(spark, odd_dir):
    features_df = inputs.load_detector_features(spark, odd_dir)
    small_forest = ForestSettings(10, 32)
    single_partition_df, multi_partition_df = (
        detect_pooled_anomalies(features_df.repartition(n), forest=small_forest)
        for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df, tolerance=0)


def test_monthly_quantiles_are_within_rank_error(spark, data_dir):
    rows_by_month = {}
    for row in run_sql(indicators_sql.FEATURE_TABLE, data_dir):
        rows_by_month.setdefault(f"{row['date']:%Y-%m}", []).append(row)
    estimates = collect_rows(anomalies.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == len(rows_by_month) * len(DETECTOR_FEATURES)
    for row in estimates:
        values = np.array(
            [features[row["feature"]] for features in rows_by_month[row["month"]]]
        )
        assert row["row_count"] == len(values)
        for percentile in (1, 5, 50, 95, 99):
            estimate = row[f"p{percentile:02d}"]
            rank_tolerance = 0.001 * len(values) + 1
            min_rank = (values < estimate - 1e-9).sum() + 1
            max_rank = (values <= estimate + 1e-9).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(values)
                <= max_rank + rank_tolerance
            )
