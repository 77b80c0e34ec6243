"""Strict date parsing and date truncation, independent of the session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = 86_400_000_000


def _parse_date(
    col_name: str, pattern: str, year_at: int, month_at: int, day_at: int
) -> Column:
    text = F.col(col_name)
    iso_date = F.concat_ws(
        "-", text.substr(year_at, 4), text.substr(month_at, 2), text.substr(day_at, 2)
    )
    return F.when(text.rlike(pattern), iso_date.try_cast("date"))


def parse_compact_date(col_name: str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for invalid input."""
    return _parse_date(
        col_name, r"\A(?!0000)[0-9]{8}\z", year_at=1, month_at=5, day_at=7
    )


def parse_day_first_date(col_name: str) -> Column:
    """Parse a ``dd-MM-yyyy`` string as a date, returning null for invalid input."""
    return _parse_date(
        col_name,
        r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z",
        year_at=7,
        month_at=4,
        day_at=1,
    )


def format_day_first_date(col_name: str) -> Column:
    return F.date_format(F.col(col_name).cast("timestamp_ntz"), "dd-MM-yyyy")


def week_start(col_name: str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(col_name, "week")


def to_utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({col_name})"
    midnight = f"{micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight}) div {_MICROSECONDS_PER_DAY}))")
