"""Connected components of a graph held as an edge table, by alternating stars.

Every round runs two steps over the edges. The large star links each node's
larger neighbours to the smallest node it knows; the small star links its
smaller neighbours and itself to the smallest of them. Components never mix
and never split, and the edges turn into one star per component, centred on
its smallest node. Long chains fold in a number of rounds that grows with
the logarithm of their length, whatever order their ids have.

Before the first round, each task joins the edges that it reads among
themselves, in portions of bounded size. Where edges are few or stand close
together, that leaves little or nothing for the rounds, each of which shuffles
all edges several times.

Each round is written under the shared folder and read back, so no round
depends on an executor's memory and the optimizer's size estimates start
fresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import fresh_dir, join_path

#: Edges that a task joins among themselves at a time.
PORTION = 1 << 20
#: Types of nodes that Arrow puts in the same order as Spark.
_SAME_ORDER = {"tinyint", "smallint", "int", "bigint", "string", "binary", "date"}


def connected_components(edges: DataFrame, left: str, right: str, portions: bool = True) -> DataFrame:
    """(node, label) for every node with an edge to another node; label is the component's smallest node.

    Node keys may be of any orderable type. Edges with a null end and edges
    from a node to itself connect nothing and are left out, as are repeats.
    Without ``portions`` tasks don't join edges first, so no Python runs in them.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    high, low = F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    edges = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))

    def kept(stars: DataFrame, name: str) -> DataFrame:
        path = join_path(folder, name)
        stars.write.parquet(path)
        return spark.read.parquet(path)

    stars, number = kept(edges.select(high, low).distinct(), "edges"), 0
    if portions and stars.schema["high"].dataType.simpleString() in _SAME_ORDER:
        stars = kept(stars.mapInArrow(_joined, stars.schema), "joined")
    while not _are_stars(stars):
        stars, number = kept(_small_star(_large_star(stars)), f"round-{number}"), number + 1
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links a-b connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A star for each component of every portion of the edges."""

    def stars(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = pa.Table.from_batches(held)
        ends = pa.concat_arrays([c for name in ("high", "low") for c in edges[name].chunks]).dictionary_encode()
        order = pc.sort_indices(ends.dictionary)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        at = rank[ends.indices.to_numpy()]
        root = forest(len(order), at[: len(edges)], at[len(edges) :])
        high, nodes = np.flatnonzero(root != np.arange(len(root))), ends.dictionary.take(order)
        yield pa.record_batch([nodes.take(pa.array(high)), nodes.take(pa.array(root[high]))], ["high", "low"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= PORTION:
            yield from stars(held)
            held, size = [], 0
    if size:
        yield from stars(held)


def _are_stars(stars: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or edges to larger ones alone."""
    up = stars.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = stars.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = up.unionByName(down).groupBy("node").agg((F.sum("up") + F.max("down")).alias("n"))
    return nodes.agg(F.count_if(F.col("n") > 1)).first()[0] == 0


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    smallest = both.groupBy("node").agg(F.min("near").alias("first"))
    return (
        both.where(F.col("near") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("near").alias("high"), F.least("node", "first").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("high").agg(F.min("low").alias("first"))
    moved = stars.join(smallest, "high").where(F.col("low") != F.col("first"))
    return (
        moved.select(F.col("low").alias("high"), F.col("first").alias("low"))
        .unionByName(smallest.select("high", F.col("first").alias("low")))
        .distinct()
    )
