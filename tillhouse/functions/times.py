"""Event time parsing and date keys. Timestamps are timezone-naive; nothing here depends on the session time zone."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_DATE = date(1900, 1, 1)
# Partition columns shared by all daily tables.
DATE_PARTITION_COLUMNS = ("year", "month", "day")

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"


@dataclass(frozen=True)
class TimeFormat:
    """A date or timestamp format: a regex that matches it (`shape`) and a function that converts it to ISO order."""

    shape: str
    to_iso: Callable[[Column], Column]


def _day_first_to_iso(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))


def _named_month_to_iso(text: Column) -> Column:
    month = F.find_in_set(F.lower(text.substr(1, 3)), F.lit(_MONTH_NAMES))
    return F.concat_ws("-", text.substr(9, 4), month.cast("string"), text.substr(5, 2))


# 2024-03-07 18:05:00
ISO_TIME = TimeFormat(
    _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", lambda text: text
)
# 07-03-2024
DAY_FIRST_DATE = TimeFormat("[0-9]{2}-[0-9]{2}-" + _YEAR_PATTERN, _day_first_to_iso)
# 2024/03/07
SLASHED_DATE = TimeFormat(
    _YEAR_PATTERN + "/[0-9]{2}/[0-9]{2}",
    lambda text: F.replace(text, F.lit("/"), F.lit("-")),
)
# Mar 07, 2024
NAMED_MONTH_DATE = TimeFormat(
    "[A-Za-z]{3} [0-9]{2}, " + _YEAR_PATTERN, _named_month_to_iso
)


def parse_time(text: Column, formats: Sequence[TimeFormat] = (ISO_TIME,)) -> Column:
    """Parse `text` as a timestamp using whichever of `formats` matches each row. Return null for invalid input."""
    candidates = (
        F.when(text.rlike(rf"\A *{fmt.shape} *\z"), fmt.to_iso(F.trim(text)))
        for fmt in formats
    )
    return F.coalesce(*candidates).try_cast("timestamp_ntz")


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Derive the year, month and day partition columns from `timestamp`."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.day(timestamp),
    }


def partition_date() -> Column:
    """Build a date from a row's partition columns."""
    return F.make_date(*DATE_PARTITION_COLUMNS)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.day(timestamp)


def month_label() -> Column:
    """Format a row's year and month as yyyy-MM."""
    return F.format_string("%04d-%02d", "year", "month")


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def days_between(start_date: date, end_date: date) -> set[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return set(
        map(date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1))
    )
