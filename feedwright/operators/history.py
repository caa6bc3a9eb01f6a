"""States over time: versions made into periods, and overlapping validity made into periods with one winner.

A period holds from its first moment until just before its end; without an end
it still holds. Looking up what held at a time is then a join on the key with
one matching period at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_periods(versions: DataFrame, key: str, ts: str, tie_break: list[str]) -> DataFrame:
    """One row per period in which a key's other columns stayed equal, with valid_from, valid_to and is_current.

    Of versions with equal ``ts`` the first by ``tie_break`` counts, each greatest
    first and NULL last. A version with a NULL ``ts`` comes before all others, and its
    period has no known start. Repeated rows change nothing. Rows are shuffled once,
    by key: all steps below share its order.
    """
    ordered = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_first(), *(F.col(c).desc_nulls_last() for c in tie_break))
    state = F.struct(*(c for c in versions.columns if c not in (key, ts)))
    numbered = versions.withColumns({"_first": F.row_number().over(ordered) == 1, "_before": F.lag(ts).over(ordered)})
    by_time = numbered.where(F.col("_first") | ~F.col("_before").eqNullSafe(F.col(ts)))
    changed = by_time.withColumns({"_state": state, "_earlier": F.lag(state).over(ordered)})
    starts = changed.where(F.col("_first") | ~F.col("_earlier").eqNullSafe(F.col("_state")))
    ended = starts.withColumns({"valid_to": F.lead(ts).over(ordered), "is_current": F.lead(F.lit(False), 1, True).over(ordered)})
    return ended.select(*(c for c in versions.columns if c != ts), F.col(ts).alias("valid_from"), "valid_to", "is_current")


def winning_periods(rows: DataFrame, keys: list[str], start: str, end: str, order: list[str]) -> DataFrame:
    """(keys, order columns, valid_from, valid_to): which row counts when several of a key hold at once.

    A row holds from ``start`` until before ``end``, a NULL end being open and a NULL
    start never. Of those that hold, the one with the greatest ``order`` columns
    counts, NULL last. Periods of a key don't overlap; where no row holds there is
    none. NULL keys equal each other.
    """
    rows = rows.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).distinct()
    turns = rows.select(*keys, F.explode(F.array(start, end)).alias("valid_from")).where("valid_from is not null").distinct()
    row, turn = rows.alias("row"), turns.alias("turn")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"row.{k}").eqNullSafe(F.col(f"turn.{k}"))
    holds = (F.col(start) <= F.col("valid_from")) & (F.col(end).isNull() | (F.col(end) > F.col("valid_from")))
    joined = turn.join(row, same & holds, "left").select(*(F.col(f"turn.{k}").alias(k) for k in keys), "valid_from", F.when(F.col(f"row.{start}").isNotNull(), F.struct(*order)).alias("_row"))
    winners = joined.groupBy(*keys, "valid_from").agg(F.max("_row").alias("_row"))
    ended = winners.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))
    return ended.where(F.col("_row").isNotNull()).select(*keys, *(F.col(f"_row.{c}").alias(c) for c in order), "valid_from", "valid_to")


def holds_on(time: str) -> Column:
    """Whether a period (valid_from, valid_to) holds at ``time``."""
    return (F.col("valid_from") <= F.col(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time)))
