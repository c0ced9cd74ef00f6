"""Strict parsing of export date text into instants.

Exports write local wall-clock time followed by a UTC offset. Only text that is
exactly ``YYYY-MM-DD HH:MM:SS`` plus ``+HH:MM``, ``-HH:MM``, ``+HHMM`` or
``-HHMM`` parses; anything else (``Z``, no offset, fractional seconds, day-first
dates, impossible dates, surrounding spaces) becomes null, silently. Run and
stoppage dates also accept ``T`` as the separator.

The offset makes the result an instant, so parsing never depends on the session
time zone. Once the regular expression has fixed the exact shape, Spark's own
string-to-timestamp cast (a hand-written parser, several times cheaper than a
pattern formatter) reads it, rejecting impossible dates and times and offsets
beyond 18 hours, exactly as a strict ``yyyy-MM-dd HH:mm:ssXXX`` pattern would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:?\d{2}\z"
RUN_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[+-]\d{2}:?\d{2}\z"


def parse_reading_time(text: Column) -> Column:
    """Reading time: space separator only; null when the text does not fit."""
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp"))


def parse_run_date(text: Column) -> Column:
    """Run and stoppage dates: ``T`` or space separator; null when the text does not fit."""
    spaced = F.overlay(text, F.lit(" "), F.lit(11), F.lit(1))
    return F.when(text.rlike(RUN_DATE_PATTERN), spaced.try_cast("timestamp"))
