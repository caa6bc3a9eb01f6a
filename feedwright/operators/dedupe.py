"""Top-1-per-group rules.

All three filter directly on ``row_number`` or ``rank`` equal to 1, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each map
task forwards at most the top row(s) of every group, so one hot key holding a
large share of the rows does not move them all into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import _col

_RN = "_rank_in_group"
_PEERS = "_peers_at_top"


def _order(spec) -> Column:
    return _col(spec) if isinstance(spec, (str, Column)) else spec


def keep_first(df: DataFrame, partition_by: list, order_by: list) -> DataFrame:
    """One row per group: the first by ``order_by`` (ties resolved by that order only)."""
    w = Window.partitionBy(*[_col(c) for c in partition_by]).orderBy(*[_order(o) for o in order_by])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedupe_entities(df: DataFrame, match_on: list, oldest: str, id_col: str) -> DataFrame:
    """One survivor per match key: the oldest ``oldest`` (NULL oldest), then the largest id."""
    return keep_first(df, match_on, [F.col(oldest).asc_nulls_first(), F.col(id_col).desc()])


def latest_per_key(df: DataFrame, keys: list[str], ts: str, tie_break: list[str] = ()) -> DataFrame:
    """Newest row per key, NULL last; remaining ties broken by ``tie_break``, each greatest first, NULL last."""
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    return keep_first(df, keys, order)


def unique_latest_per_key(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Newest row per key only when nothing ties it.

    A group keeps its one row with the greatest non-NULL ``ts`` when no other
    row has that time; a lone row is kept even with a NULL time; a group with
    a NULL key part gives nothing. ``rank() == 1`` keeps the tied top rows
    (partially limited before the shuffle), then the top set must have one row.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last())
    top = df.where(not_null).withColumn(_RN, F.rank().over(w)).where(F.col(_RN) == 1)
    peers = Window.partitionBy(*keys)
    return (
        top.withColumn(_PEERS, F.count(F.lit(1)).over(peers))
        .where(F.col(_PEERS) == 1)
        .drop(_RN, _PEERS)
    )
