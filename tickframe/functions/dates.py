"""Trading dates, look-back periods and bar intervals, all independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Look-back periods and their length in calendar months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60}
DEFAULT_PERIOD = "1y"

# Bar intervals longer than a day, mapped to the calendar unit they are aligned to.
CALENDAR_INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
MINUTES_PER_UNIT = {"m": 1, "h": 60, "d": 1440}

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def trading_date_sql(timestamp_col: str) -> str:
    """Return SQL that parses the date prefix of a bar's timestamp string, giving null if invalid.

    The time and UTC offset are ignored: converting to an instant first would shift a bar
    timestamped at midnight in Tokyo to the previous day.
    """
    date_sql = f"try_cast(left({timestamp_col}, 10) AS date)"
    return f"CASE WHEN {timestamp_col} RLIKE r'{ISO_DATE_PATTERN}' THEN {date_sql} END"


def trading_date(timestamp_col: str) -> Column:
    """The exchange's own date of a label such as ``2025-03-03 00:00:00-05:00``."""
    return expr(trading_date_sql(timestamp_col))


def period_months(period: str) -> int:
    """Return the length of a look-back period in months."""
    if period not in PERIOD_MONTHS:
        raise ValueError(
            f"Unknown period {period!r}; choose from {', '.join(PERIOD_MONTHS)}"
        )
    return PERIOD_MONTHS[period]


def interval_minutes(interval: str) -> int:
    """Convert a bar interval such as ``5m``, ``1h`` or ``1d`` to minutes."""
    match = re.fullmatch(r"([1-9][0-9]*)([mhd])", interval)
    minutes = int(match[1]) * MINUTES_PER_UNIT[match[2]] if match else 0
    if not 0 < minutes <= MINUTES_PER_UNIT["d"]:
        raise ValueError(
            f"Unknown interval {interval!r}; use up to a day, such as 5m, 1h or 1d"
        )
    return minutes


def bucket_start(timestamp_col: str, minutes: int | str) -> Column:
    """Floor a wall-clock timestamp to the start of its midnight-aligned bucket."""
    offset_sql = f"(hour({timestamp_col}) * 60 + minute({timestamp_col})) div {minutes} * {minutes}"
    return expr(
        f"timestampadd(MINUTE, {offset_sql}, cast(cast({timestamp_col} AS date) AS timestamp_ntz))"
    )


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return expr(f"left(cast({date_col} AS string), 7)")
