"""Epoch seconds and local wall-clock text, independent of the session time zone.

Dates are derived with ``TIMESTAMP_NTZ`` arithmetic and ``convert_timezone``
with an explicit zone, so neither the host nor the session zone can move a
scan to another partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds around 1970 that a timestamp can hold in every time zone.
_MOST_SECONDS = 9_223_372_036_854 - 86_400
LOCAL_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(epoch_seconds: Column) -> Column:
    """Epoch seconds (a long) as the UTC wall clock, a TIMESTAMP_NTZ; NULL outside its range."""
    known = F.when(epoch_seconds.between(-_MOST_SECONDS, _MOST_SECONDS), epoch_seconds)
    return F.timestamp_add("SECOND", known, _epoch_ntz())


def local_wall_clock_of_epoch(epoch_seconds: Column, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(epoch_seconds))


def local_date_of_epoch(epoch_seconds: Column, zone: str) -> Column:
    """Calendar date in ``zone`` of an instant given in epoch seconds."""
    return F.to_date(local_wall_clock_of_epoch(epoch_seconds, zone))


def parse_local_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a TIMESTAMP_NTZ; NULL when malformed or invalid."""
    parts = [F.regexp_extract(text, LOCAL_TEXT_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(LOCAL_TEXT_PATTERN), F.try_make_timestamp_ntz(*parts))


def epoch_of_local(wall_clock: Column, zone: str) -> Column:
    """Epoch seconds of a wall-clock TIMESTAMP_NTZ read in ``zone``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall_clock)
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc)
