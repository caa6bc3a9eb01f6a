"""Replaying a sequence of keyed upserts in one pass.

A backfill applies batch 0, 1, 2, ... in order to a target that starts
empty, with the upsert rules of ``operators.merge``: a batch row replaces
the target rows with its key, an unmatched batch row is inserted, rows with
a NULL key part are always inserted, and a batch in which a key that is
already in the target repeats is a conflict that stops the run before that
batch. Applied one batch at a time, each step rewrites the whole target.

The same final target follows from a few grouped aggregates over all
batches at once, so the whole replay costs one pass instead of one target
rewrite per batch:

* per key and batch, the number of rows (``c``); per key, its first batch;
* the first failing batch F is the smallest batch in which a key repeats
  (``c >= 2``) after its first batch; batches from F on are not applied;
* a key's rows in the final target: if its last applied batch is its first,
  the rows inserted then; otherwise its single row of the last batch,
  repeated as many times as rows were inserted in the first batch (every
  one of those target rows was replaced);
* rows with a NULL key part from every applied batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ReplayResult:
    """The replayed target, the non-empty batches applied and the first failing batch."""

    target: DataFrame
    applied: list[int]
    first_failed: int | None


def _all_keys(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def replay_upserts(rows: DataFrame, keys: list[str], batch: str = "night") -> ReplayResult:
    """The target after applying the batches of ``rows`` (numbered by column ``batch``) in order.

    ``rows`` should be cached or staged by the caller: it is read by
    several aggregates. Returns the final target (without the batch column),
    the non-empty batches applied, and the first failing batch if any.
    """
    keyed = rows.where(_all_keys(keys))
    counts = keyed.groupBy(*keys, batch).agg(F.count(F.lit(1)).alias("_c"))
    firsts = counts.groupBy(*keys).agg(F.min(batch).alias("_first"))
    failing = (
        counts.join(firsts, keys)
        .where((F.col("_c") >= 2) & (F.col(batch) > F.col("_first")))
        .agg(F.min(batch).alias("_f"))
        .first()["_f"]
    )
    applied_rows = rows if failing is None else rows.where(F.col(batch) < F.lit(failing))
    applied = [r[batch] for r in applied_rows.select(batch).distinct().orderBy(batch).collect()]

    valid = counts if failing is None else counts.where(F.col(batch) < F.lit(failing))
    span = valid.groupBy(*keys).agg(
        F.min(batch).alias("_first"),
        F.max(batch).alias("_last"),
        F.min_by("_c", F.col(batch)).alias("_c0"),
    )
    data_cols = [c for c in rows.columns if c != batch]
    keyed_applied = applied_rows.where(_all_keys(keys))
    joined = keyed_applied.join(span, keys, "inner")
    inserted_once = joined.where((F.col("_first") == F.col("_last")) & (F.col(batch) == F.col("_first")))
    replaced = joined.where((F.col("_first") < F.col("_last")) & (F.col(batch) == F.col("_last")))
    replaced = replaced.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_c0").cast("int"))))
    unkeyed = applied_rows.where(~_all_keys(keys))
    target = (
        inserted_once.select(*data_cols)
        .unionByName(replaced.select(*data_cols))
        .unionByName(unkeyed.select(*data_cols))
    )
    return ReplayResult(target, applied, failing)


def replay_missed(target: DataFrame, rows: DataFrame, keys: list[str], stamp: str, batch: str = "night") -> ReplayResult:
    """``target`` after applying batches that it missed, none of which undoes a newer row.

    As in ``replay_upserts``, but a batch row replaces a target row with its key only
    if its ``stamp`` is later (a target row without one is older than any). All rows of
    a batch carry one stamp, and later batches later ones. A batch in which two rows
    would replace the same target row stops the run before it.
    """
    keyed, held = rows.where(_all_keys(keys)), target.where(_all_keys(keys))
    counts = keyed.groupBy(*keys, batch).agg(F.count(F.lit(1)).alias("_c"), F.max(stamp).alias("_stamp"))
    firsts = counts.groupBy(*keys).agg(F.min(batch).alias("_first"))
    oldest = held.groupBy(*keys).agg(F.min(F.struct(stamp)).alias("_oldest"))  # a missing stamp comes first
    seen = counts.join(firsts, keys).join(oldest, keys, "left")
    older = F.col(f"_oldest.{stamp}").isNull() | (F.col("_stamp") > F.col(f"_oldest.{stamp}"))
    replaces = F.when(F.col("_oldest").isNull(), F.col(batch) > F.col("_first")).otherwise(older)
    failing = seen.where((F.col("_c") >= 2) & replaces).agg(F.min(batch).alias("_f")).first()["_f"]
    if failing is not None:
        rows, keyed, counts = (x.where(F.col(batch) < failing) for x in (rows, keyed, counts))

    # The last batch has the latest stamp; if it repeats a key without failing, the target's rows are all newer.
    last = counts.groupBy(*keys).agg(F.max(batch).alias(batch), F.max_by("_c", batch).alias("_c")).where(F.col("_c") == 1)
    columns = [c for c in rows.columns if c != batch]
    newest = keyed.join(last, [*keys, batch]).select(*keys, F.struct(*columns).alias("_new"))
    joined = target.join(newest, keys, "left")
    newer = F.col("_new").isNotNull() & (F.col(stamp).isNull() | (F.col(f"_new.{stamp}") > F.col(stamp)))
    kept = joined.select(*[F.when(newer, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in target.columns])
    lacking = replay_upserts(rows.join(held.select(*keys).distinct(), keys, "left_anti").select(*rows.columns), keys, batch)
    applied = [r[batch] for r in rows.select(batch).distinct().orderBy(batch).collect()]
    return ReplayResult(kept.unionByName(lacking.target), applied, failing)
