"""Text cleaning rules shared by the feeds.

All are native ``Column`` expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder name key of a pet whose name has no usable character.
BLANK_NAME = "BLANK"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c) -> Column:
    """Any value as text, NULL as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def default_if_null(c, value) -> Column:
    """A typed default for a missing value: false for a flag, 0 for a count."""
    return F.coalesce(_col(c), F.lit(value))


def flag_text(*flags) -> Column:
    """SQL three-valued AND of boolean flags written 'true', 'false' or '' (unknown)."""
    cols = [_col(f) for f in flags]
    combined = cols[0]
    for other in cols[1:]:
        combined = combined & other
    return blank_if_null(combined)


def normalize_name(c) -> Column:
    """Name key used for display and deduplication.

    'BLANK' when NULL or without an ASCII letter or digit; otherwise every
    character that is not an ASCII letter or digit and is followed by a space
    is removed together with that space, and the rest is upper-cased.
    """
    name = _col(c)
    cleaned = F.upper(F.regexp_replace(name, r"[^a-zA-Z0-9] ", ""))
    return F.when(name.rlike("[a-zA-Z0-9]"), cleaned).otherwise(F.lit(BLANK_NAME))


def collapse_whitespace(c) -> Column:
    """Each whitespace run (space, tab, newline, VT, FF, CR) becomes one space; no trim; NULL as ''."""
    return F.coalesce(F.regexp_replace(_col(c), r"\s+", " "), F.lit(""))


def lower_text(c) -> Column:
    """Lower-cases; NULL stays NULL."""
    return F.lower(_col(c))


def concat_strict(*parts) -> Column:
    """Concatenation of columns that is NULL as soon as any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def full_name(first, last) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def prefixed(prefix: str, c) -> Column:
    """A constant prefix before a value; NULL when the value is NULL."""
    return F.concat(F.lit(prefix), _col(c))
