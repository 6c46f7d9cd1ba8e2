"""Numeric cleaning and parsing. Missing values are always null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast also accepts "NaN", "1f" and hexadecimal, which are not valid prices.
DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
SMALL_INTEGER_PATTERN = r"^\d{1,18}\z"
ZERO_PATTERN = r"^[ +0.-]*+([eE]|\z)"

# Values are scaled down before squaring so that those below the limit cannot overflow. Scaling
# by a power of two loses no precision.
SCALE_DOWN_FACTOR = f"{2.0**-256!r}D"
SCALE_UP_FACTOR = f"{2.0**256!r}D"
LARGEST_SQUARED = "1e228D"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite values of the SQL expression ``expr`` with null."""
    return F.expr(finite_or_null_sql(expr))


def parse_decimal(text: str) -> Column:
    """Parse a string column as a double, or null if it is not a finite decimal number."""
    double_sql = finite_or_null_sql(f"try_cast({text} AS double)")
    return F.expr(f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {double_sql} END")


def parse_whole(text: str) -> Column:
    """Parse a string column as a bigint, or null if not a 64-bit integer. Accepts ``1200.0``."""
    decimal_sql = f"try_cast({text} AS decimal(38, 19))"
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{SMALL_INTEGER_PATTERN}' THEN try_cast({text} AS bigint)
             WHEN {text} NOT RLIKE r'{DECIMAL_PATTERN}' THEN NULL
             WHEN {text} RLIKE r'{ZERO_PATTERN}' THEN 0
             WHEN abs(try_cast({text} AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
             WHEN {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS bigint)
        END""")


def round_half_up(expr: str, decimals: int) -> Column:
    """Round the SQL expression ``expr`` for display, with ties rounded away from zero."""
    return F.expr(f"round({expr}, {decimals})")
