"""Time rendering rules shared by the feeds.

Source times are instants (``timestamp``). The feeds write them as UTC text
or as local wall time of the store zone. ``date_format`` renders in the
session zone, so every rule first shifts the instant by the session zone with
``to_utc_timestamp(c, current_timezone())``; in a UTC session (the
recommended setting) that shift is the identity and folds away.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import _col
from feedwright.session import epoch_micros, instant_lit, stamp_text

# Row format of every written time.
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Wall-clock zone of the grooming stores.
STORE_ZONE = "America/Phoenix"
# Placeholder for an unknown birth date: 0001-01-01 00:00:00 UTC.
UNKNOWN_BIRTH = datetime(1, 1, 1, tzinfo=timezone.utc)


def as_utc_wall(c) -> Column:
    """Shifts an instant so that rendering it in the session zone shows its UTC wall time."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def timestamp_text(c) -> Column:
    """UTC 'yyyy-MM-dd HH:mm:ss', fraction dropped; NULL stays NULL."""
    return F.date_format(as_utc_wall(c), TEXT_FORMAT)


def timestamp_string(c) -> Column:
    """The plain text form of an instant in UTC: 'yyyy-MM-dd HH:mm:ss[.f]', trailing zeros dropped."""
    return as_utc_wall(c).cast("string")


def local_time_text(c, zone: str = STORE_ZONE) -> Column:
    """Wall time of a UTC instant in ``zone`` as 'yyyy-MM-dd HH:mm:ss'; NULL as ''."""
    local = F.from_utc_timestamp(_col(c), zone)
    return F.coalesce(F.date_format(as_utc_wall(local), TEXT_FORMAT), F.lit(""))


def blank_sentinel_date(c, sentinel: datetime = UNKNOWN_BIRTH) -> Column:
    """'' for NULL and for the placeholder instant; otherwise the plain UTC text."""
    col = _col(c)
    return F.when(col.isNull() | (col == instant_lit(sentinel)), F.lit("")).otherwise(timestamp_string(col))


def run_stamp(run_ts) -> Column:
    """The run time as a constant 'yyyy-MM-dd HH:mm:ss' column (folded at planning)."""
    return F.lit(stamp_text(run_ts))


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of an instant, sub-second digits truncated."""
    return F.unix_seconds(_col(c))


def month_start(c) -> Column:
    """First day of the UTC month of an instant, as a date."""
    return F.trunc(F.to_date(as_utc_wall(c)), "month")


def day_index(c, first) -> Column:
    """Index i of the day window [first + i days, first + i + 1 days) holding an instant."""
    return F.floor((F.unix_micros(_col(c)) - F.lit(epoch_micros(first))) / F.lit(86_400_000_000)).cast("int")


def day_start_text(first, index) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (UTC) of ``first`` plus ``index`` days."""
    micros = F.lit(epoch_micros(first)) + _col(index).cast("long") * F.lit(86_400_000_000)
    return timestamp_text(F.timestamp_micros(micros))


def utc_date(c) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(as_utc_wall(c))
