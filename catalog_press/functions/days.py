"""Validate and parse snapshot dates and collector timestamp strings."""

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, substring, when

EARLIEST_DAY = date.min.isoformat()
LATEST_DAY = date.max.isoformat()

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.0)?\z"


def is_day(text: object) -> bool:
    """Return whether a Python value is a valid ``yyyy-MM-dd`` date string."""
    try:
        return date.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False


def check_day(day: str) -> str:
    """Validate and return ``day``, so an invalid value never reaches a path or SQL statement."""
    if not is_day(day):
        raise ValueError(f"The day must be a date written as yyyy-MM-dd, not {day!r}")
    return day


def resolve_day(spark: SparkSession, day: str | None) -> str:
    """Return the validated day, defaulting to today in the session time zone."""
    if day is None:
        return spark.sql("SELECT date_format(current_date(), 'yyyy-MM-dd')").first()[0]
    return check_day(day)


def shift_day(day: str, offset_days: int) -> str:
    """Add ``offset_days`` calendar days to ``day``. The offset may be negative."""
    return (
        date.fromisoformat(check_day(day)) + timedelta(days=offset_days)
    ).isoformat()


def parse_day(day: str = "p_day") -> Column:
    """Parse a ``yyyy-MM-dd`` string column as a date, returning null for invalid values."""
    text = col(day)
    return when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def parse_timestamp_date(timestamp_col: str) -> Column:
    """Extract the date from a ``yyyy-MM-dd HH:mm:ss[.0]`` column without time zone conversion.

    Return null for invalid values and years before 1900.
    """
    text = col(timestamp_col).cast("string")
    return when(text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 10).try_cast("date"))
