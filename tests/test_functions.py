import datetime

import pytest

from tests.support import column, create_df
from tickframe.functions import labels
from tickframe.functions.dates import (
    bucket_start,
    interval_minutes,
    period_months,
    trading_date,
)
from tickframe.functions.numbers import parse_decimal, parse_whole, round_half_up


def assert_expression_results(spark, expression, schema_ddl: str, cases: dict) -> None:
    """Check ``expression`` against ``cases``, which maps a value or tuple of column values to its expected result."""
    names = [definition.split()[0] for definition in schema_ddl.split(",")]
    rows = [
        {
            "case": index,
            **dict(zip(names, values if isinstance(values, tuple) else [values])),
        }
        for index, values in enumerate(cases)
    ]
    result_df = create_df(spark, rows, f"case int, {schema_ddl}").withColumn(
        "result", expression
    )
    assert dict(zip(cases, column(result_df, "result", "case"))) == cases


def test_trading_date_parses_date_prefix_without_time_zone_conversion(spark):
    expected_date = datetime.date(2024, 2, 29)
    suffixes = ["", " 00:00:00-05:00", " 00:00:00+09:00", "T23:59:59Z", "x"]
    invalid_inputs = [
        None,
        "",
        "2025-02-29",
        "2024-2-29",
        "2024-02",
        " 2024-02-29",
        "0000-01-01",
    ]
    cases = {
        f"2024-02-29{suffix}": expected_date for suffix in suffixes
    } | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, trading_date("label"), "label string", cases)


def test_decimals_are_parsed_strictly(spark):
    valid_cases = {"1.5": 1.5, " -2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    invalid_inputs = [
        None,
        "",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "1 0",
        "\t1",
        "1\n",
        ".",
    ]
    assert_expression_results(
        spark,
        parse_decimal("text"),
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_integer_parsing_preserves_64_bit_precision(spark):
    valid_cases = {
        "1200": 1200,
        "1200.0": 1200,
        " 1.2e3 ": 1200,
        "-5": -5,
        "0.0": 0,
        "0e99": 0,
    }
    valid_cases |= {str(2**63 - 1): 2**63 - 1, f"{-(2**63)}.0": -(2**63)}
    invalid_inputs = [None, "", "1.5", "0.5", str(2**63), "1e30", "1e-999999999", "N/A"]
    assert_expression_results(
        spark,
        parse_whole("text"),
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_halves_round_away_from_zero(spark):
    assert_expression_results(
        spark,
        round_half_up("x", 2),
        "x double",
        {0.125: 0.13, -0.125: -0.13, 2.675: 2.68, None: None},
    )


def test_buckets_use_wall_clock_time_across_dst_gap(spark):
    def make_timestamp(hour, minute, microsecond=0):
        return datetime.datetime(2025, 3, 9, hour, minute, 0, microsecond)

    cases = {
        make_timestamp(2, 34, 999_999): make_timestamp(2, 30),
        make_timestamp(2, 35): make_timestamp(2, 35),
        make_timestamp(23, 59): make_timestamp(23, 55),
    }
    assert_expression_results(
        spark, bucket_start("time", 5), "time timestamp_ntz", cases
    )


@pytest.mark.parametrize("interval", ["0m", "2d", "5", "1wk", ""])
def test_rejects_unknown_intervals(interval):
    with pytest.raises(ValueError, match="Unknown interval"):
        interval_minutes(interval)


def test_unknown_period_error_lists_valid_choices():
    with pytest.raises(ValueError, match="1mo, 3mo, 6mo, 1y, 2y, 5y"):
        period_months("1Y")


def test_regime_thresholds_are_exclusive(spark):
    cases = {0.05: "SIDEWAYS", -0.05: "SIDEWAYS", 0.0500001: "BULL", -0.0500001: "BEAR"}
    assert_expression_results(spark, labels.regime(), "ret_20d double", cases)


def test_rsi_boundary_values_are_neutral(spark):
    cases = {
        70.0: "Neutral zone",
        30.0: "Neutral zone",
        70.1: "Overbought",
        29.9: "Oversold",
    }
    assert_expression_results(spark, labels.rsi_zone(), "rsi double", cases)


def test_anomaly_type_uses_first_matching_rule(spark):
    cases = {
        (True, 0.03, 2.5, 80.0): "multivariate",
        (True, -0.04, 3.0, 90.0): "price_spike",
        (True, 0.0, -2.6, 90.0): "volume_surge",
        (True, 0.0, 0.0, 19.9): "rsi_extreme",
        (False, 0.5, 4.0, 99.0): "normal",
    }
    schema_ddl = "is_anomaly boolean, ret_1d double, vol_zscore double, rsi double"
    assert_expression_results(spark, labels.anomaly_type(), schema_ddl, cases)


def test_signal_by_bullish_factor_count(spark):
    cases = {0: "SELL", 2: "SELL", 3: "HOLD", 4: "BUY", 6: "BUY"}
    assert_expression_results(spark, labels.signal(), "bullish_factors long", cases)
