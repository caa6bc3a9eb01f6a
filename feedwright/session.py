"""Where jobs keep their work tables, targets and export files.

Every folder a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that executors on any machine can read what
another one wrote and a lost executor never takes a work table with it.
A machine-local temporary folder is only used when the setting is missing
and Spark runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_dirs", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work files: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = _LOCAL_FALLBACK.get(master)
        if root is None:
            root = tempfile.mkdtemp(prefix="feedwright-")
            _LOCAL_FALLBACK[master] = root
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def join_path(*parts: str) -> str:
    """Joins path parts with '/', keeping URI schemes such as gs:// intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + p.strip("/")
    return out


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    path = join_path(shared_root(spark), "feedwright", f"{label}-{uuid.uuid4().hex[:12]}")
    temporary = _TEMPORARY.get()
    if temporary is not None:
        temporary.append(path)
    return path


@contextmanager
def temporary_dirs(spark: SparkSession) -> Iterator[None]:
    """Removes the folders that ``fresh_dir`` gives inside the block when it ends.

    Whatever the block makes of them must be written elsewhere by then.
    """
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def utc_instant(value) -> datetime:
    """Normalises a run parameter to an aware UTC datetime.

    Accepts an aware datetime, a naive datetime (read as UTC), a date
    (midnight UTC) or text 'yyyy-MM-dd[ HH:mm:ss[.ffffff]]' (UTC).
    """
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc) if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    if isinstance(value, str):
        return utc_instant(datetime.fromisoformat(value.strip()))
    raise TypeError(f"not a time: {value!r}")


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(value) -> int:
    """Microseconds since 1970-01-01 UTC on the proleptic Gregorian calendar."""
    delta = utc_instant(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value):
    """A timestamp literal for an instant, exact for any year.

    Built from epoch microseconds, so no calendar conversion touches it, and
    constant-folded before planning, so comparisons with it reach the scan.
    """
    from pyspark.sql import functions as F

    return F.timestamp_micros(F.lit(epoch_micros(value)))


def stamp_text(value) -> str:
    """Run stamp in the feeds' row format, 'yyyy-MM-dd HH:mm:ss' (UTC)."""
    return utc_instant(value).strftime("%Y-%m-%d %H:%M:%S")


def stamp_digits(value) -> str:
    """Run stamp in the export folder format, 'yyyyMMddHHmmss' (UTC)."""
    return utc_instant(value).strftime("%Y%m%d%H%M%S")
