"""Local wall-clock views of instants in an explicit zone.

All helpers go through ``from_utc_timestamp`` with a named zone and then plain
integer arithmetic on microseconds, so the session time zone never changes a
result: a cluster in UTC and a laptop in Tokyo write the same chunk text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def local_micros(ts: Column, tz: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall clock in ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(ts, F.lit(tz)))


def local_day(ts: Column, tz: str) -> Column:
    """The calendar day (DateType) of the instant in ``tz``."""
    day_number = F.floor(local_micros(ts, tz) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number)


def local_minute_text(ts: Column, tz: str) -> Column:
    """``YYYY-MM-DD HH:MM`` of the instant's wall clock in ``tz``."""
    micros = local_micros(ts, tz)
    day_number = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    minute_of_day = F.floor(
        F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_MINUTE)
    ).cast("int")
    return F.concat(
        F.date_from_unix_date(day_number).cast("string"),
        F.lit(" "),
        F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"),
    )


def compact_day(day: Column) -> Column:
    """``YYYYMMDD`` text of a DateType value, independent of the session zone."""
    return F.regexp_replace(day.cast("string"), "-", "")


def next_daily_run(ts: Column, tz: str, hour: int) -> Column:
    """The first instant at or after ``ts`` when the wall clock of ``tz`` shows ``hour``:00."""

    def at_hour(day: Column) -> Column:
        local = F.unix_date(day).cast("long") * F.lit(86_400_000_000) + F.lit(hour * 3_600_000_000)
        return F.to_utc_timestamp(F.timestamp_micros(local), tz)

    day = local_day(ts, tz)
    return F.when(at_hour(day) >= ts, at_hour(day)).otherwise(at_hour(F.date_add(day, 1)))
