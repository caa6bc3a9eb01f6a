"""Projections and joins the feeds are assembled from.

Joins are plain equi-joins declared through the DataFrame API, so the
optimizer picks the algorithm. The one explicit broadcast is for small
master tables, and only after their row count is checked against a bound;
above the bound the join falls back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

# Largest table, by estimated size, that is shipped whole to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Assumed width of a string value when estimating a table's size.
STRING_BYTES = 32


def estimated_row_bytes(schema: T.StructType) -> int:
    """A row's estimated in-memory width, from its column types."""
    total = 0
    for f in schema.fields:
        dt = f.dataType
        if isinstance(dt, (T.StringType, T.BinaryType)):
            total += STRING_BYTES
        elif isinstance(dt, T.DecimalType):
            total += 8 if dt.precision <= 18 else 16
        elif isinstance(dt, (T.BooleanType, T.ByteType)):
            total += 1
        elif isinstance(dt, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
            total += 4
        elif isinstance(dt, T.StructType):
            total += estimated_row_bytes(dt)
        else:
            total += 8
    return total + 8


def fits_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``rows`` rows of ``df``'s schema are estimated to stay within ``limit`` bytes."""
    return rows * estimated_row_bytes(df.schema) <= limit



def join_required(df: DataFrame, lookups: Iterable[tuple[DataFrame, list[str] | Column]]) -> DataFrame:
    """A chain of inner joins; a missing parent drops the row."""
    for other, on in lookups:
        df = df.join(other, on, "inner")
    return df


def join_optional(df: DataFrame, lookups: Iterable[tuple[DataFrame, list[str] | Column]]) -> DataFrame:
    """Left joins: a miss gives NULLs, several matches multiply the row."""
    for other, on in lookups:
        df = df.join(other, on, "left")
    return df


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Marks ``small`` for broadcast when its counted rows fit ``limit`` bytes (estimated).

    The count is an action over a small master table (Parquet footers
    answer it). Above the limit the frame is returned unmarked and the
    optimizer plans a shuffled join instead.
    """
    return F.broadcast(small) if fits_broadcast(small, small.count(), limit) else small


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one Spark job (shared inputs are scanned once)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("frame"), "n") for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # One short row per frame.
    return {r["frame"]: r["n"] for r in union.collect()}


def broadcast_if_fits(df: DataFrame, rows: int, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast when ``rows`` (a proven upper bound on its rows) fit ``limit``."""
    return F.broadcast(df) if fits_broadcast(df, rows, limit) else df


def join_broadcast_dims(fact: DataFrame, dims: Iterable[tuple[DataFrame, list[str]]], limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Inner star join of a fact table with small masters, each broadcast behind a size check."""
    for dim, on in dims:
        fact = fact.join(bounded_broadcast(dim, limit), on, "inner")
    return fact


def join_bridge(left: DataFrame, link: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Resolves a many-to-many relation through a link table with two inner joins."""
    return left.join(link, left_key, "inner").join(right, right_key, "inner")


def join_changed(df: DataFrame, other: DataFrame, on, ts: str, start, end) -> DataFrame:
    """Inner join limited to the changed rows of ``other`` (constant bounds, pushed to its scan)."""
    from feedwright.operators.changes import changed_between

    return df.join(changed_between(other, ts, start, end), on, "inner")


def join_latest(df: DataFrame, history: DataFrame, on: list[str], ts: str, tie_break: list[str] = ()) -> DataFrame:
    """Inner join to the newest row per key of ``history`` (NULL time last, then ``tie_break``)."""
    from feedwright.operators.dedupe import latest_per_key

    return df.join(latest_per_key(history, on, ts, tie_break), on, "inner")


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows distinct on the chosen columns (NULLs equal); aggregated partially before the shuffle."""
    return df.select(*columns).distinct()


def count_per_key(df: DataFrame, keys: list[str], column: str, name: str = "n") -> DataFrame:
    """Non-NULL ``column`` values per key, as a partial-then-final aggregate."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def semi_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (EXISTS); never multiplies rows."""
    return df.join(other, on, "left_semi")
