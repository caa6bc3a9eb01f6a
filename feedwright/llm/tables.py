"""Reading the text tables, and the split of documents into learning and held-out rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import fresh_dir, join_path, temporary_dirs


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def fold(doc_id: str | Column, folds: int) -> Column:
    """A number below ``folds`` fixed by the document's id alone; a null id counts as the empty text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def written(frame: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """The rows written under the shared folder and read back, so that later steps don't compute them again."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def settled(spark: SparkSession, work: Callable[[], DataFrame], label: str) -> DataFrame:
    """The rows that ``work`` returns, written and read back; tables written on the way to them are removed."""
    path = fresh_dir(spark, label)
    with temporary_dirs(spark):
        rows = work()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_words(column: str = "text") -> Column:
    """The runs of characters other than ASCII white space in a text, in turn; none for null."""
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+"), "")
