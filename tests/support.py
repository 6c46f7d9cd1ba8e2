"""Helpers for building synthetic test data and comparing results."""

import datetime
import math
import re
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickframe.schema import BAR_SCHEMA
from tickframe.sources.tables import TABLE_SCHEMAS

type Rows = DataFrame | list[dict]


def parametrize_queries(*queries):
    """Parametrize a test over predefined queries, whose rows the ``result`` fixture provides."""
    return pytest.mark.parametrize("query", queries)


def trading_days(count: int, last: str = "2025-10-31") -> list[datetime.date]:
    return np.busday_offset(last, np.arange(1 - count, 1)).tolist()


def random_walk(count: int, seed: int, volatility: float = 0.012) -> list[float]:
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, volatility, count).cumsum())
    ).tolist()


def make_bar_rows(
    ticker: str,
    closes: Sequence[float | None],
    volumes: Sequence[int | None] | None = None,
    last: str = "2025-10-31",
) -> list[dict]:
    """Build one bar per closing price on consecutive weekdays."""
    if volumes is None:
        volumes = (
            np.random.default_rng(len(closes)).integers(900, 1100, len(closes)).tolist()
        )
    prices = {"open": 100.0, "high": 101.0, "low": 99.0}
    return [
        {"ticker": ticker, "date": day, **prices, "close": close, "volume": volume}
        for day, close, volume in zip(
            trading_days(len(closes), last), closes, volumes, strict=True
        )
    ]


def as_deliveries(bars: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Convert bars to provider delivery records loaded the next morning."""
    load_delay = datetime.timedelta(days=1, hours=8)
    return [
        {
            **bar,
            "bar_id": bar_id,
            "bar_time": f"{bar['date']} 00:00:00-05:00",
            "loaded_at": datetime.datetime.combine(bar["date"], datetime.time())
            + load_delay,
        }
        for bar_id, bar in enumerate(bars, first_id)
    ]


def as_raw_csv(
    bars: Iterable[dict], header: str = "Date,Open,High,Low,Close,Volume"
) -> str:
    names = header.lower().replace(" ", "_").split(",")
    lines = [",".join(str(bar.get(name, "")) for name in names) for bar in bars]
    return "\n".join([header, *lines, ""])


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str = BAR_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_rows(result: Rows) -> list[dict]:
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return result


def column(df: DataFrame, name: str, order_by: str = "date") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def index_by_ticker(result: Rows) -> dict[str, dict]:
    rows = collect_rows(result)
    rows_by_ticker = {row["ticker"]: row for row in rows}
    assert len(rows_by_ticker) == len(rows)
    return rows_by_ticker


def collect_series(result: Rows, time_col: str = "date") -> dict[str, list[dict]]:
    """Return rows grouped by ticker and sorted by time."""
    series = {}
    for row in sorted(collect_rows(result), key=lambda row: row[time_col]):
        series.setdefault(row["ticker"], []).append(row)
    return series


def select_columns(rows: Rows, *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in collect_rows(rows)]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | dict | list)]
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(
    actual: Rows, expected: Rows, tolerance: float = 1e-9, ordered: bool = False
) -> None:
    """Assert that columns and rows match, comparing doubles with a relative tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_sort_by_feature(plans: Iterable[str]) -> None:
    """Assert that momentum is computed without a feature sort, which would buffer a task's rows again."""
    plan_text = "\n".join(plans)
    assert "_volatility" in plan_text
    assert not re.findall(r"Sort \[[^\]]*(ret_5d|ret_20d|_volatility)#", plan_text)


def assert_tasks_scale_with_input(plans: Iterable[str], min_tasks: int) -> None:
    """Assert that no task aggregates a full deliveries split and series sorts use at least ``min_tasks`` tasks."""
    plan_text = "\n".join(plans)
    *scan_prefixes, _ = plan_text.split("FileScan parquet [bar_id")
    assert scan_prefixes
    assert not any(
        "Aggregate" in prefix.split("Exchange ")[-1] for prefix in scan_prefixes
    )
    partition_counts = re.findall(
        r"hashpartitioning\(ticker#.*, (\d+)\), REPARTITION_BY_NUM", plan_text
    )
    assert min(map(int, partition_counts)) == min_tasks
    assert not re.findall(
        r"Sort \[ticker#.* date#.*\n.*Exchange .*ENSURE_REQUIREMENTS", plan_text
    )
