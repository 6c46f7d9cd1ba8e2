"""Test that queries expressible in SQL match DuckDB on sample and edge-case tables."""

from tests.support import assert_same_rows, parametrize_queries, run_sql
from tickframe.plans import (
    bars,
    reports,
    reports_sql,
    trends,
)

ORDERED_QUERIES = {
    reports.macd_crossovers: reports_sql.LATEST_CROSSOVERS,
    reports.momentum_leaders: reports_sql.MOMENTUM_LEADERS,
    reports.signal_regime_distribution: reports_sql.CURRENT_SIGNALS,
    reports.support_resistance: reports_sql.POSITIONS_IN_RANGE,
}


@parametrize_queries(*ORDERED_QUERIES)
def test_query_matches_duckdb_rows_and_order(data_dir, query, result):
    expected = run_sql(ORDERED_QUERIES[query], data_dir)
    assert expected
    assert_same_rows(result, expected, ordered=True)
