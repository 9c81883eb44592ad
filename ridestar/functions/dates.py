"""Calendar helpers that read timestamps in UTC whatever the session zone.

The warehouse's dates are UTC dates.  Rather than depend on (or change) the
session time zone, the helpers work on the instant's microseconds since the
epoch, which keeps them plain arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    micros = F.unix_micros(_c(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour in which a timestamp lies."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a timestamp read in UTC."""
    micros = F.unix_micros(_c(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def iso_weekday(date: Column | str) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday."""
    return F.weekday(_c(date)) + F.lit(1)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day of month, day of year and ISO week of a UTC start.

    The ISO week stands beside the calendar year, so 2023-01-01 is year 2023,
    week 52.
    """
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_the_year": F.dayofyear(d),
        "week_of_the_year": F.weekofyear(d),
    }


def date_text(ts: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """The UTC date of a timestamp written as text."""
    return F.date_format(utc_date(ts), pattern)


def parse_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text parsed as a date; text that does not parse gives null."""
    return F.try_to_date(_c(text), pattern)


def due_date(ts: Column | str, days: int = 7) -> Column:
    """UTC start date plus a number of calendar days."""
    return F.date_add(utc_date(ts), days)


# ISO local date-time with an optional fraction, as the landed CSV files write it.
_ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?$"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Reads 'yyyy-MM-ddTHH:mm:ss[.fffffff]' as a UTC instant.

    The fraction is cut to microseconds and the text is read with an
    explicit 'Z' zone, so the session time zone plays no part.  Text that
    does not have that shape or names an impossible time gives null, never
    an error.
    """
    t = _c(text)
    micro = F.regexp_replace(t, r"(\.[0-9]{6})[0-9]+$", "$1")
    return F.when(t.rlike(_ISO_TS), F.concat(micro, F.lit("Z")).try_cast("timestamp"))
