"""Tests for raw CSV files on disk. The malformed file names and contents are synthetic."""

import pytest

from tests.support import (
    as_raw_csv,
    assert_same_rows,
    make_bar_rows,
    create_df,
    random_walk,
    collect_series,
)
from tickframe.operators.bars import get_distinct_tickers
from tickframe.sources import raw_csv
from tickframe.sources.tables import read_table


def test_directory_scan_maps_columns_by_header_name(spark, tmp_path):
    bars = make_bar_rows("", [1.5, 2.5], [10, 20])
    (tmp_path / "^A_raw.csv").write_text(
        as_raw_csv(bars, "Volume,Close,Low,High,Open,Date,Note")
    )
    (tmp_path / "B_raw.csv").write_text(as_raw_csv(bars))
    (tmp_path / "BINARY_raw.csv").write_bytes(bytes(range(256)))
    (tmp_path / "FOLDER_raw.csv").mkdir()
    expected_df = create_df(
        spark, [bar | {"ticker": ticker} for ticker in ("^A", "B") for bar in bars]
    )
    assert_same_rows(raw_csv.scan_raw_csv(spark, str(tmp_path)), expected_df)

    tickers_df = get_distinct_tickers(spark, ["b", "missing", "folder", "../B"])
    assert list(
        collect_series(raw_csv.scan_raw_csv(spark, str(tmp_path), tickers_df))
    ) == ["B"]


def test_raw_csv_round_trip_is_lossless(spark):
    closes = [*random_walk(20, 1), None, 1e-300, -0.0, 1.7e308]
    bars_df = create_df(
        spark, make_bar_rows("0007", closes, [2**63 - 1, None, 0, -4] * 6)
    )
    assert_same_rows(
        raw_csv.parse_raw_files(raw_csv.render_raw_files(bars_df)), bars_df, tolerance=0
    )
