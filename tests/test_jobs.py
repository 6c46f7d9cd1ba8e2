import csv
import json
import sys

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    as_deliveries,
    make_bar_rows,
    create_df,
    random_walk,
    collect_series,
)
from tickframe import cli
from tickframe.operators.summary import flatten_summary, build_ticker_summary
from tickframe.schema import DELIVERY_SCHEMA, PROVIDER_RESPONSE_SCHEMA
from tickframe.sources.provider import RecordedProvider

SERIES_LENGTHS = {"007": 140, "^B": 90, "C=X": 55, "TWO\nLINES": 60, "SHORT": 20}
BARS = [
    bar
    for ticker, count in SERIES_LENGTHS.items()
    for bar in make_bar_rows(ticker, random_walk(count, count))
]


@pytest.fixture(scope="module")
def deliveries(spark):
    return create_df(spark, as_deliveries(BARS), DELIVERY_SCHEMA)


def make_recorded_provider(spark, *tickers: str) -> RecordedProvider:
    responses = [
        {
            "reply_id": index,
            "ticker": ticker,
            "bars": as_deliveries(collect_series(BARS)[ticker]),
        }
        for index, ticker in enumerate(tickers)
    ]
    return RecordedProvider(create_df(spark, responses, PROVIDER_RESPONSE_SCHEMA))


def test_cli_runs_job_and_reads_its_export(spark, tmp_path, capsys):
    table_dir = tmp_path / "bars"
    export_dir = str(tmp_path / "export")
    table_dir.mkdir()
    pq.write_table(
        create_arrow_table(as_deliveries(BARS), DELIVERY_SCHEMA),
        table_dir / "part.parquet",
    )
    commands = [
        [
            "history",
            str(table_dir),
            "--tickers",
            "c=x",
            "--period",
            "1y",
            "--output",
            export_dir,
        ],
        ["report", "volatility_ranking", export_dir, str(tmp_path / "results")],
        ["dashboard", export_dir],
        ["stream", "trends", str(table_dir), str(tmp_path / "store")],
    ]
    for command in commands:
        cli.main(command)
        assert "|C=X" in capsys.readouterr().out


def test_cli_exits_with_error_message_on_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="No raw files at"):
        cli.main(["files", str(tmp_path / "nowhere")])
