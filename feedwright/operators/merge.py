"""Keyed upsert of a batch into a target, as a DataFrame transform.

Semantics (type 1 slowly changing dimension, no deletes):

* a target row whose key equals a batch row's key takes every batch column;
* a batch row matching no target row is inserted (repeats included);
* every other target row stays as it is;
* keys compare with '=', so a NULL key part never matches (it is inserted
  again on every run) unless ``null_safe`` is set;
* a target row matched by two or more batch rows is a conflict: the merge is
  refused before anything is written.

Schemas may differ: the result has the target's columns followed by the
batch-only ones. Batch-only columns are NULL on untouched target rows and
target-only columns keep their values on updated rows (NULL on inserts).
A match marker, not ``coalesce``, picks the side, so a NULL in the batch
overwrites.

``merge_changes`` does all of this in one join, for a target and a batch of any
size, and says for every row what became of it.

``upsert`` has two plans that give the same rows. When the batch row count is known and small,
the batch is broadcast and the target is streamed once with no shuffle of
the target; otherwise one full outer sort-merge join on the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.relational import BROADCAST_BYTE_LIMIT, fits_broadcast

_IN_BATCH = "_in_batch"
_B = "_batch_"


class UpsertConflict(RuntimeError):
    """A target row is matched by two or more batch rows; nothing was written.

    ``batch_rows`` holds the refused batch's row count when the guard had counted it.
    """

    batch_rows: int | None = None


def _key_cond(left: DataFrame, right: DataFrame, keys: list[str], right_names: dict[str, str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        lc, rc = left[k], right[right_names[k]]
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    return cond


def _non_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def conflicting_keys(target: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Keys that repeat in the batch and match at least one target row, with their batch copies.

    Repeats are found with a partial aggregate over the batch alone; only that
    short list is then semi-joined with the target's key columns.
    """
    b = batch if null_safe else batch.where(_non_null(keys))
    repeated = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    rnames = {k: f"{_B}{k}" for k in keys}
    rep = repeated.select(*[F.col(k).alias(rnames[k]) for k in keys], "copies")
    tk = target.select(*keys)
    hit = rep.join(tk, _key_cond(tk, rep, keys, rnames, null_safe), "left_semi")
    return hit.select(*[F.col(rnames[k]).alias(k) for k in keys], "copies")


def require_no_conflicts(target: DataFrame, batch: DataFrame, keys: list[str], null_safe: bool = False) -> None:
    """Raises ``UpsertConflict`` when a target row would be matched twice."""
    if not conflicting_keys(target, batch, keys, null_safe).isEmpty():
        raise UpsertConflict(f"a target row is matched by two or more batch rows on {keys}")


def _aligned_columns(target: DataFrame, batch: DataFrame) -> list[str]:
    return list(target.columns) + [c for c in batch.columns if c not in target.columns]


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    null_safe: bool = False,
    batch_rows: int | None = None,
    broadcast_limit: int = BROADCAST_BYTE_LIMIT,
    check: bool = True,
) -> DataFrame:
    """The target after merging ``batch`` on ``keys`` (see the module docstring).

    ``batch_rows`` is the batch's row count when the caller already knows it;
    when that many rows are estimated to fit ``broadcast_limit`` bytes the
    batch is broadcast.
    """
    if check:
        require_no_conflicts(target, batch, keys, null_safe)
    columns = _aligned_columns(target, batch)
    tcols, bcols = set(target.columns), set(batch.columns)
    renamed = {c: f"{_B}{c}" for c in batch.columns}
    b = batch.select(*[F.col(c).alias(renamed[c]) for c in batch.columns]).withColumn(_IN_BATCH, F.lit(True))

    def pick(c: str, t_side: DataFrame, b_side: DataFrame) -> Column:
        hit = b_side[_IN_BATCH].isNotNull()
        if c in tcols and c in bcols:
            return F.when(hit, b_side[renamed[c]]).otherwise(t_side[c]).alias(c)
        if c in bcols:
            return b_side[renamed[c]].alias(c)
        return t_side[c].alias(c)

    small = batch_rows is not None and fits_broadcast(batch, batch_rows, broadcast_limit)
    if small:
        bb = F.broadcast(b)
        kept_or_updated = target.join(bb, _key_cond(target, bb, keys, renamed, null_safe), "left").select(
            *[pick(c, target, bb) for c in columns]
        )
        bkeys = F.broadcast(batch.select(*[F.col(k).alias(renamed[k]) for k in keys]))
        mnames = {k: f"_matched_{k}" for k in keys}
        matched = (
            target.join(bkeys, _key_cond(target, bkeys, keys, renamed, null_safe), "left_semi")
            .select(*[F.col(k).alias(mnames[k]) for k in keys])
            .distinct()
        )
        mk = F.broadcast(matched)
        on = None
        for k in keys:
            c = b[renamed[k]].eqNullSafe(mk[mnames[k]]) if null_safe else b[renamed[k]] == mk[mnames[k]]
            on = c if on is None else on & c
        inserted = b.join(mk, on, "left_anti")
        inserted = inserted.select(
            *[(F.col(renamed[c]) if c in bcols else F.lit(None).cast(target.schema[c].dataType)).alias(c) for c in columns]
        )
        return kept_or_updated.unionByName(inserted)

    t = target.withColumn("_in_target", F.lit(True))
    j = t.join(b, _key_cond(t, b, keys, renamed, null_safe), "full_outer")
    out = []
    for c in columns:
        hit = F.col(_IN_BATCH).isNotNull()
        if c in tcols and c in bcols:
            out.append(F.when(hit, F.col(renamed[c])).otherwise(t[c]).alias(c))
        elif c in bcols:
            out.append(F.col(renamed[c]).alias(c))
        else:
            out.append(t[c].alias(c))
    return j.select(*out)


#: What became of a row of the merged target.
CHANGE = "_change"
KEPT, UPDATED, INSERTED, CONFLICT = "kept", "updated", "inserted", "conflict"


def merge_changes(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The target after merging ``batch`` on ``keys``, with the column ``_change``, from one read of both.

    A target row that several batch rows match appears once for each of them, as
    a conflict; with any conflict the merge must not take effect. Target and batch are
    dealt by the same function of the keys, so their size doesn't matter.
    """
    columns = _aligned_columns(target, batch)
    renamed = {c: f"{_B}{c}" for c in batch.columns}
    b = batch.select(*[F.col(c).alias(renamed[c]) for c in batch.columns])
    b = b.withColumn(_IN_BATCH, F.count(F.lit(1)).over(Window.partitionBy(*[renamed[k] for k in keys])))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(b, _key_cond(t, b, keys, renamed, False), "full_outer")
    new = F.col(_IN_BATCH).isNotNull()
    change = (
        F.when(~new, KEPT).when(F.col("_in_target").isNull(), INSERTED).when(F.col(_IN_BATCH) > 1, CONFLICT).otherwise(UPDATED)
    )

    def pick(c: str) -> Column:
        if c not in batch.columns:
            return t[c]
        return F.when(new, F.col(renamed[c])).otherwise(t[c]) if c in target.columns else F.col(renamed[c])

    return joined.select(*[pick(c).alias(c) for c in columns], change.alias(CHANGE))
