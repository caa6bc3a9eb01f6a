"""Publishing a feed batch: guard, upsert, export.

The batch is computed once and kept (memory, spilling to disk) for the
count, the merge and the export, and released on every path. An empty
batch is refused before anything is written. The upsert is one join of the
batch with the parts of the target that it touches; conflicts, updates and
inserts are counted while its result is written, and a conflict keeps that
result from taking effect. The upsert commits a new
target snapshot; only then is the export folder replaced, so a run that
stops between the two can simply be run again with the same window.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedwright.operators.merge import CHANGE, CONFLICT, INSERTED, UPDATED, UpsertConflict, merge_changes
from feedwright.sources.sinks import KeyedTarget, export_feed

# Run stamp column: stored in targets, left out of export files.
RUN_STAMP_COLUMN = "file_dt_tm"

log = logging.getLogger(__name__)


class EmptyBatchError(RuntimeError):
    """The batch has no rows; nothing is upserted or exported."""


def require_nonempty(df: DataFrame, label: str = "batch") -> int:
    """The row count of ``df``; raises ``EmptyBatchError`` when it is zero."""
    n = df.count()
    if n == 0:
        log.warning("%s is empty: nothing upserted or exported", label)
        raise EmptyBatchError(f"empty {label}: zero records, nothing published")
    return n


@dataclass
class PublishResult:
    """Outcome of a published batch: its rows, the target version, the export folder and what changed.

    ``updated`` counts the target rows that the batch matched, ``inserted`` the batch rows without a match.
    """

    rows: int
    target_version: int
    export_path: str | None
    updated: int = 0
    inserted: int = 0


def publish_batch(
    batch: DataFrame,
    target: KeyedTarget,
    keys: list[str],
    export_path: str | None,
    max_records: int | None = None,
    export: bool = True,
    label: str = "batch",
) -> PublishResult:
    """Counts, upserts and exports one batch (see the module docstring).

    The target is created from the batch when it does not exist yet. A
    partitioned target reads and rewrites only the partitions the batch
    touches. With
    ``max_records`` the export is split into files of at most that many rows,
    each with its own header; otherwise it is one file.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = require_nonempty(batch, label)
        touched = None if target.partition is None else target.partitions_of(batch)
        current = None if target.current_version() is None else target.read(touched)
        updated, inserted = 0, n
        if current is None:
            target.commit(batch, parts=touched)
        else:
            counts = Observation()
            merged = merge_changes(current, batch, keys)
            merged = merged.observe(counts, *(F.count_if(F.col(CHANGE) == c).alias(c) for c in (UPDATED, INSERTED, CONFLICT)))

            def refuse_conflicts() -> None:
                if counts.get[CONFLICT]:
                    refused = UpsertConflict(f"a target row is matched by two or more batch rows on {keys}")
                    refused.batch_rows = n
                    raise refused

            target.commit(merged.drop(CHANGE), replace_all=False, parts=touched, accept=refuse_conflicts)
            updated, inserted = counts.get[UPDATED], counts.get[INSERTED]
        version = target.current_version()[0]
        if export and export_path is not None:
            export_feed(
                batch.drop(RUN_STAMP_COLUMN),
                export_path,
                single_file=max_records is None,
                max_records=max_records,
                rows=n,
            )
        log.info("%s: %d rows upserted into %s (version %d), exported to %s",
                 label, n, target.path, version, export_path if export else "-")
        return PublishResult(n, version, export_path if export else None, updated, inserted)
    finally:
        batch.unpersist()
