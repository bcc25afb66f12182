"""Time keys and labels.  Sessions run in UTC (see ``mentionlens.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
DISPLAY_TIME_FORMAT = "yyyy-MM-dd-HH:mm"
# Stamp shape of the minute keys: four-digit year, month, day, hour and minute.
MINUTE_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# Creation time as posts carry it, e.g. 'Mon Mar 02 00:00:42 +0000 2026'.
CREATED_AT_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"


def minute_stamp(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' of a timestamp, in UTC."""
    return F.date_format(ts, MINUTE_FORMAT)


def minute_start(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def series_label(dtt: Column) -> Column:
    """Display label of a minute stamp: every '-' becomes '/'."""
    return F.translate(dtt, "-", "/")


def is_minute_stamp(dtt: Column) -> Column:
    """True when a stamp has the full 'yyyy-MM-dd HH:mm' shape (digits in digit places)."""
    return F.coalesce(dtt.rlike(MINUTE_STAMP_PATTERN), F.lit(False))


def is_valid_minute_stamp(dtt: Column) -> Column:
    """Full shape and a real calendar date and time."""
    real = F.try_to_timestamp(dtt, F.lit(MINUTE_FORMAT)).isNotNull()
    return is_minute_stamp(dtt) & F.coalesce(real, F.lit(False))


def parse_created_at(created_at: Column) -> Column:
    """Creation time 'EEE MMM dd HH:mm:ss +hhmm yyyy' as a UTC timestamp, else null.

    The day name is checked by shape and skipped, because the date parser cannot
    read day names; the rest is parsed with its numeric zone offset.
    """
    shaped = F.coalesce(created_at.rlike(CREATED_AT_PATTERN), F.lit(False))
    rest = F.substring(created_at, 5, 64)
    return F.when(shaped, F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy")))
