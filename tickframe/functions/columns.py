"""Helpers for building select lists from SQL expressions."""

from collections.abc import Container, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def quote_column_names(df: DataFrame, without: Container[str] = ()) -> list[str]:
    """Return the quoted column names not in ``without``, for selecting passthrough columns."""
    return [quoted(name) for name in df.columns if name not in without]


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to SQL expression into a list of aliased columns."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
