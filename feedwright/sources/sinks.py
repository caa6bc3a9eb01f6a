"""Work tables, keyed targets and export files.

* ``stage_table``  - an intermediate extract, replaced (data and schema) on every run.
* ``KeyedTarget``  - the current state of a feed's keyed table as numbered
  Parquet snapshots plus a small commit log. A run writes a complete new
  snapshot next to the old one and only then appends its commit record,
  so readers always see the last complete snapshot, a failed run leaves the
  target as it was, and no job ever overwrites a path it is reading.
* ``export_feed``  - a batch as pipe-delimited text with a header.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.session import fresh_dir, join_path

# Writer settings of every export: '|' between fields, a header line, NULL and
# '' both as an empty field, inner quotes left alone, UTC times with milliseconds.
EXPORT_OPTIONS = {
    "header": "true",
    "sep": "|",
    "escapeQuotes": "false",
    "emptyValue": "",
    "nullValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd",
}


def stage_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes an extract to ``path``, replacing earlier data and schema, and reads it back.

    The read-back plan starts at the written files, so later stages do not
    recompute the extract and a lost executor cannot take it with it. With
    ``partition_by`` the extract is laid out in one folder per value, so a
    later filter on those columns reads only the matching folders.
    """
    if partition_by:
        # Each value's rows come together, so that folders hold few files; values with many rows are dealt to several tasks.
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns) if partition_by else out


_LOG_SCHEMA = "version long, location string, committed_at string, batch_id long, parts string"
# Partition column of partitioned targets: an integer derived from the key.
PART_COLUMN = "_part"


class TargetExists(RuntimeError):
    """A load that builds a whole target was pointed at one that already has rows."""


class KeyedTarget:
    """A feed's target table: numbered snapshots under one folder and a commit log.

    A commit may carry the id of the stream micro-batch it applies, so a
    micro-batch replayed after a failure can be recognised and skipped.

    With ``partition`` (an integer expression over the key columns, such as a
    range of transaction ids) every snapshot is written partitioned by it and
    the commit log maps each partition to the snapshot that holds its current
    rows. An upsert then reads and rewrites only the partitions its batch
    touches; the others are carried over by reference. Because the partition
    is a function of the key, every row a batch row can match lies in a
    touched partition.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = join_path(self.path, "_commits")
        self.partition = partition
        self._last: dict | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def _last_commit(self) -> dict | None:
        if self._last is None:
            log = self._log()
            if log is None:
                return None
            # The commit log has one short record per run.
            last = log.orderBy(F.col("version").desc()).limit(1).collect()
            if last:
                row = last[0]
                parts = None if row["parts"] is None else {int(k): v for k, v in json.loads(row["parts"]).items()}
                self._last = {"version": int(row["version"]), "location": row["location"],
                              "batch_id": row["batch_id"], "parts": parts}
        return self._last

    def current_version(self) -> tuple[int, str] | None:
        last = self._last_commit()
        return None if last is None else (last["version"], last["location"])

    def require_new(self) -> "KeyedTarget":
        """Refuses a target that already exists, so that a whole load never replaces published rows."""
        if self.current_version() is not None:
            raise TargetExists(f"{self.path} already has rows; load into a new folder, or run the missing windows one by one")
        return self

    def last_batch_id(self) -> int | None:
        last = self._last_commit()
        return None if last is None else last["batch_id"]

    def partitions_of(self, df: DataFrame) -> list[int]:
        """The partitions the rows of ``df`` fall in (one short list per batch)."""
        return sorted(r[0] for r in df.select(self.partition.alias(PART_COLUMN)).distinct().collect())

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """The last committed rows (only ``parts``, if given), or None when the target does not exist yet."""
        last = self._last_commit()
        if last is None:
            return None
        if last["parts"] is None:
            return self.spark.read.parquet(last["location"])
        mapping = last["parts"] if parts is None else {p: last["parts"][p] for p in parts if p in last["parts"]}
        if not mapping:
            latest = self.spark.read.parquet(last["location"])
            return latest.where(F.lit(False)).drop(PART_COLUMN)
        by_dir: dict[str, list[int]] = {}
        for p, loc in mapping.items():
            by_dir.setdefault(loc, []).append(p)
        frames = [
            self.spark.read.option("basePath", loc).parquet(*[join_path(loc, f"{PART_COLUMN}={p}") for p in sorted(ps)])
            for loc, ps in sorted(by_dir.items())
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.drop(PART_COLUMN)

    def commit(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replace_all: bool = True,
        parts: list[int] | None = None,
        accept: Callable[[], None] | None = None,
    ) -> None:
        """Writes ``df`` as the next snapshot and records it.

        ``accept`` is called between the two; if it raises, the target stays as it was.

        For a partitioned target with ``replace_all=False``, ``df`` holds the
        complete new contents of the partitions it covers and every other
        partition keeps its current rows. ``parts`` names the partitions
        ``df`` covers when the caller knows them; otherwise they are read
        from the written file names.
        """
        last = self._last_commit()
        version = 1 if last is None else last["version"] + 1
        location = join_path(self.path, f"v{version:08d}")
        parts_json = None
        if self.partition is None:
            df.write.mode("overwrite").parquet(location)
            parts = None
        else:
            df.withColumn(PART_COLUMN, self.partition).write.mode("overwrite").partitionBy(PART_COLUMN).parquet(location)
            if parts is not None:
                written = set(parts)
            else:
                written = {_part_of(f) for f in self.spark.read.parquet(location).inputFiles()}
            keep = {} if (replace_all or last is None or last["parts"] is None) else dict(last["parts"])
            keep.update({p: location for p in written})
            parts = keep
            parts_json = json.dumps({str(k): v for k, v in sorted(parts.items())})
        if accept is not None:
            accept()
        stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        record = self.spark.createDataFrame([(version, location, stamp, batch_id, parts_json)], _LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)
        self._last = {"version": version, "location": location, "batch_id": batch_id, "parts": parts}


def _part_of(file_path: str) -> int:
    marker = f"/{PART_COLUMN}="
    return int(file_path[file_path.rindex(marker) + len(marker):].split("/", 1)[0])


def export_feed(
    df: DataFrame,
    path: str,
    single_file: bool = True,
    max_records: int | None = None,
    rows: int | None = None,
) -> None:
    """Replaces the folder ``path`` with the batch as pipe-delimited text and a header.

    ``single_file`` writes exactly one data file (the batch is expected to be
    cached, so the single writer task only reads cached blocks). With
    ``max_records`` files hold at most that many rows each, every file with
    its own header, written in parallel by about ``rows / max_records`` tasks.
    """
    if single_file:
        out = df.coalesce(1)
    elif max_records and rows:
        out = df.coalesce(max(1, math.ceil(rows / max_records)))
    else:
        out = df
    writer = out.write.mode("overwrite").options(**EXPORT_OPTIONS)
    if max_records:
        writer = writer.option("maxRecordsPerFile", str(max_records))
    writer.csv(path)


def export_many(exports: list[tuple[DataFrame, str]], parallel: int = 8, **options) -> None:
    """Writes several independent exports, submitting up to ``parallel`` Spark jobs at a time.

    Each export is a small job (often one writer task); submitting them
    together lets the scheduler run them side by side instead of paying each
    job's start-up in turn. The first failure is raised after all finish.
    """
    if not exports:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(exports)))) as pool:
        futures = [pool.submit(export_feed, df, path, **options) for df, path in exports]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An export read back: one row per data line, every column a string, '' for an empty field.

    Several tasks read a large file. Only if a field somewhere has a line break are lines first put together to records.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    lines = _export_lines(spark, path)
    if lines.where("opens").isEmpty():  # then each line is a record, from the first on
        df = spark.read.schema(schema).options(header="true", sep="|", lineSep="\n", mode="FAILFAST").csv(path)
    else:
        df = _records(lines).select(F.from_csv("record", schema, {"sep": "|", "mode": "FAILFAST"}).alias("r")).select("r.*")
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


# What follows the first quote of an enclosed field, and all fields up to the end of a line.
_ENCLOSED = r'[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_FIELD = rf'(?:"{_ENCLOSED}|[^"|][^|]*+|)'
_FIELDS = rf"(?:{_FIELD}\|)*+{_FIELD}\z"


def _export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an export and their places: position ``pos`` in a ``block`` of a ``file``.

    ``opens`` says that a line leaves an enclosed field open if none was before it, ``stays`` that it does if one was.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
        (F.col("value").contains('"') & ~F.col("value").rlike(rf"\A{_FIELDS}")).alias("opens"),
        (~F.col("value").rlike(rf"\A{_ENCLOSED}(?:\|{_FIELDS}|\z)")).alias("stays"),
    )


def _with_open(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds whether a field is open before each row: ``if_closed`` and ``if_open``, by how it is before the group's first row."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("turned", F.count_if(F.col("opens") & ~F.col("stays")).over(before) % 2 == 1)
    # After a row with one outcome, only the turns since then count.
    rows = rows.withColumn("fixed", F.when(F.col("opens") == F.col("stays"), F.col("opens") != F.col("turned")))
    rows = rows.withColumn("fixed", F.last("fixed", True).over(before))
    both = {name: F.coalesce("fixed", F.lit(start)) != F.col("turned") for name, start in (("if_closed", False), ("if_open", True))}
    return rows.withColumns(both).drop("turned", "fixed")


def _records(lines: DataFrame) -> DataFrame:
    """(record) for each record after the header, its lines put together; each task has one block's lines."""
    spark = lines.sparkSession
    lines = stage_table(_with_open(lines, ["file", "block"], "pos"), fresh_dir(spark, "export-lines"))
    ends = [F.when(F.col(c), F.col("stays")).otherwise(F.col("opens")).alias(n) for c, n in (("if_closed", "opens"), ("if_open", "stays"))]
    blocks = lines.groupBy("file", "block").agg(F.max_by(F.struct(*ends), "pos").alias("end")).select("file", "block", "end.*")
    begun = _with_open(blocks, ["file"], "block").select("file", "block", F.col("if_closed").alias("begun"))
    lines = lines.join(begun, ["file", "block"])
    first = F.when(~F.when(F.col("begun"), F.col("if_open")).otherwise(F.col("if_closed")), F.struct("block", "pos"))
    lines = lines.select("file", "block", "pos", "value", first.alias("first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = lines.groupBy("file", "block").agg(F.max("first").alias("own"), F.min("pos").alias("top"))
    last = last.select("file", "block", "top", F.last("own", True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("file", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("first", F.last("first", True).over(so_far)).join(last, ["file", "block"])
    lines = lines.where((F.col("block") > 0) | (F.col("pos") > F.col("top")))
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "value")))
    records = lines.groupBy("file", F.coalesce("first", "carried").alias("first")).agg(parts.alias("parts"))
    return records.select(F.array_join("parts.value", "\n").alias("record"))


def export_file_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of an export: its first line (the header) and its data line count.

    A line's place in its file is (start of the file block it was read
    from, position within that block), so the first line is found even when
    a large file is read in several blocks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.col("value"), F.struct("block", "pos")).alias("header"),
    )
    return per_file.select("header", (F.col("lines") - 1).cast("long").alias("data_rows"), "file")
