"""Change selection: which source rows belong to a batch.

Bounds are run parameters turned into typed literals before planning, and
each predicate compares a bare column with them, so Catalyst pushes the
filter into the Parquet scan (row-group skipping, partition pruning).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import _col
from feedwright.session import instant_lit, utc_instant

# Business days kept before the end of a transaction window.
LOOKBACK_DAYS = 90


def changed_between(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``; adjacent windows never share or miss a row. NULL never qualifies."""
    return df.where(changed_between_predicate(ts, start, end))


def changed_between_predicate(ts: str, start, end) -> Column:
    """The predicate ``start <= ts < end`` with typed literal bounds."""
    col = _col(ts)
    return (col >= instant_lit(start)) & (col < instant_lit(end))


def changed_at(df: DataFrame, ts: str, batch_ts) -> DataFrame:
    """Rows stamped exactly with the batch time, to the microsecond."""
    return df.where(_col(ts) == instant_lit(batch_ts))


def changed_in_any(df: DataFrame, rules: list[tuple[str, str]], batch_ts) -> DataFrame:
    """Keeps a joined row when any ``(column, op)`` rule holds against the batch time.

    ``op`` is one of '=', '<=', '<', '>=', '>'. A NULL time fails only its own
    rule. Such an OR spans several tables, so it runs after the joins.
    """
    bound = instant_lit(batch_ts)
    ops = {
        "=": lambda c: c == bound,
        "<=": lambda c: c <= bound,
        "<": lambda c: c < bound,
        ">=": lambda c: c >= bound,
        ">": lambda c: c > bound,
    }
    cond = None
    for column, op in rules:
        rule = F.coalesce(ops[op](_col(column)), F.lit(False))
        cond = rule if cond is None else cond | rule
    return df.where(cond)


def lookback_start(end, days: int = LOOKBACK_DAYS):
    """First business day inside the lookback: the UTC date of ``end`` minus ``days``."""
    return utc_instant(end).date() - timedelta(days=days)


def within_lookback(df: DataFrame, day: str, end, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows whose business day is on or after ``lookback_start(end, days)``; no upper bound."""
    return df.where(_col(day) >= F.lit(lookback_start(end, days)))


def filter_eligible(
    df: DataFrame,
    not_null: list[str] = (),
    equals: dict[str, object] | None = None,
    not_equals: dict[str, object] | None = None,
) -> DataFrame:
    """Requires non-NULL columns, exact values and excluded values; NULL fails every test."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & _col(c).isNotNull()
    for c, v in (equals or {}).items():
        cond = cond & F.coalesce(_col(c) == F.lit(v), F.lit(False))
    for c, v in (not_equals or {}).items():
        cond = cond & F.coalesce(_col(c) != F.lit(v), F.lit(False))
    return df.where(cond)
