"""Code mappings and derived flags of the grooming feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import _col
from feedwright.functions.times import epoch_seconds

# Booking channel groups: upper-cased channel values and the group they map to.
CHANNEL_GROUPS: dict[str, tuple[str, ...]] = {
    "IN-STORE": ("STORE", "IN-STORE"),
    "DIGITAL": ("ONLINE", "ONLINE MOBILE"),
    "SRC": ("SRC",),
}
CHANNEL_OTHER = "OTHER"

# SKU class codes: primary grooming services and add-ons.
PRIMARY_CLASSES = (812, 813)
ADD_ON_CLASSES = (811,)

# Appointment status meaning a cancellation, and the work order reason meaning a no-show.
CANCELED_STATUS = "CANCELED"
NO_SHOW_REASON = "NO-SHOW"

# A booking made less than this many seconds before its start is a walk-in.
WALK_IN_SECONDS = 300


def map_category(c, mapping: dict[str, tuple[str, ...]], default: str) -> Column:
    """Case-insensitive recode: the label whose upper-cased values contain upper(c); else ``default`` (NULL too)."""
    up = F.upper(_col(c))
    out = None
    for label, values in mapping.items():
        cond = up.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def channel_group(c, groups: dict[str, tuple[str, ...]] = CHANNEL_GROUPS, other: str = CHANNEL_OTHER) -> Column:
    """Booking channel group: IN-STORE, DIGITAL, SRC or OTHER, ignoring letter case."""
    return map_category(c, groups, other)


def code_flag(c, yes=PRIMARY_CLASSES, no=ADD_ON_CLASSES) -> Column:
    """'1' for a code in ``yes``, '0' for one in ``no``, '' otherwise (NULL included)."""
    col = _col(c)
    return F.when(col.isin(*yes), F.lit("1")).when(col.isin(*no), F.lit("0")).otherwise(F.lit(""))


def cancelled_flag(status) -> Column:
    """1 when the upper-cased status is CANCELED, else 0 (NULL gives 0)."""
    return F.when(F.upper(_col(status)) == CANCELED_STATUS, F.lit(1)).otherwise(F.lit(0))


def no_show_flag(status, reason) -> Column:
    """1 for a cancellation or a NO-SHOW cancellation reason, case-insensitive; else 0."""
    cond = (F.upper(_col(status)) == CANCELED_STATUS) | (F.upper(_col(reason)) == NO_SHOW_REASON)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def status_flags(status, reason) -> Column:
    """Both appointment flags as a struct (cancelled_flag, no_show_flag)."""
    return F.struct(cancelled_flag(status).alias("cancelled_flag"), no_show_flag(status, reason).alias("no_show_flag"))


def walk_in_flag(start, created, seconds: int = WALK_IN_SECONDS) -> Column:
    """1 when the booking came less than ``seconds`` before the start (or after it); NULL gives 0."""
    gap = epoch_seconds(start) - epoch_seconds(created)
    return F.when(gap < seconds, F.lit(1)).otherwise(F.lit(0))


def lead_time_flag(start, created, minutes: int = WALK_IN_SECONDS // 60) -> Column:
    """``walk_in_flag`` with the threshold given in minutes."""
    return walk_in_flag(start, created, minutes * 60)


def line_amount(total, quantity, unit_price) -> Column:
    """The line total, or quantity times unit price when the total is missing."""
    return F.coalesce(_col(total), _col(quantity) * _col(unit_price))


def price_text(total, quantity, unit_price) -> Column:
    """Line amount as '1,234.50': grouped thousands, two decimals, half-even; NULL stays NULL."""
    return F.format_number(line_amount(total, quantity, unit_price), 2)
