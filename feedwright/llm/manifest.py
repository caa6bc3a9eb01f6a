"""A manifest of a dataset as a hash tree, and for every row a proof that it belongs to it.

Every source has a tree of its own: its rows in order of their ids, three
neighbours at a time hashed into one node, level by level, up to one node. The
nodes of all sources, in order of the sources, make the tree above them, and
its last node stands for the whole dataset. A row's proof holds the other nodes
of its run on every level, so that whoever has the row and the proof can work
out the last node.

The rows of a tree are dealt into parts of neighbours. A part can derive every
node above its own rows alone, so of all that its proofs need, it lacks only a
few nodes outside: the least set of them is worked out from the places of its
rows, fetched once for the whole part, and shared by all its proofs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.near_copies import whole_groups
from feedwright.llm.tables import written
from feedwright.operators.relational import bounded_broadcast

#: Nodes hashed into one.
RUN = 3
#: Levels that a part covers; it has RUN ** LEVELS rows at most.
LEVELS = 6
#: The tree above the trees of all sources.
TOP = ""


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256, in hexadecimal, of the values in turn: each as its size in bytes, a colon and its text; '-' for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def level_sizes(leaves: int) -> list[int]:
    """How many nodes each level of a tree has, from its leaves to the last node."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // RUN))
    return sizes


def missing_nodes(sizes: list[int], leaves: Iterable[int]) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes with which the proofs of all these leaves can be derived from the leaves."""
    out, known = [], set(leaves)
    for level, size in enumerate(sizes[:-1]):
        above = {i // RUN for i in known}
        out += [(level, i) for up in sorted(above) for i in range(up * RUN, min(up * RUN + RUN, size)) if i not in known]
        known = above
    return out


def derive(sizes: list[int], nodes: dict[tuple[int, int], str], leaves: Iterable[int]) -> None:
    """Adds to ``nodes``, which has these leaves and all that they lack, every node above them."""
    known = set(leaves)
    for level, size in enumerate(sizes[:-1]):
        known = {i // RUN for i in known}
        for up in known:
            run = [nodes[level, i] for i in range(up * RUN, min(up * RUN + RUN, size))]
            nodes[level + 1, up] = sha256("".join(run).encode()).hexdigest()


def proof(sizes: list[int], nodes: dict[tuple[int, int], str], leaf: int) -> list[tuple[str, str]]:
    """For each level the other nodes of the run: those to the left and those to the right, each joined."""
    out = []
    for level, size in enumerate(sizes[:-1]):
        first = leaf - leaf % RUN
        left = "".join([nodes[level, i] for i in range(first, leaf)])
        out.append((left, "".join([nodes[level, i] for i in range(leaf + 1, min(first + RUN, size))])))
        leaf //= RUN
    return out


def folded(leaf: Column, steps: Column) -> Column:
    """The last node worked out from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]).cast("binary"), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all nodes of a proof, level by level and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda x: F.concat(x["left"], x["right"]))).cast("binary"), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """The rows (tree, order, ...) with ``place``, their number in the tree by ``order``, and ``size``, the tree's rows.

    Rows are sorted over all tasks, so that no task has a whole tree; what is counted per task gives the places.
    """
    ordered = rows.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
    ordered = written(ordered.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered-leaves")
    tasks = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(bounded_broadcast(tasks), ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift", "order")


def _by_part(rows: DataFrame) -> DataFrame:
    """The rows (tree, part, ...), all of a part in one task and next to each other."""
    keyed = rows.withColumn("key", F.xxhash64("tree", "part"))
    return keyed.repartition("key").sortWithinPartitions("key", "tree", "part")


def _each_part(group: pa.Table) -> Iterator[pa.Table]:
    """The rows of each part, from a table of whole parts."""
    names = pa.StructArray.from_arrays([group[k].combine_chunks() for k in ("tree", "part")], ["tree", "part"]).to_pylist()
    start = 0
    for _, same in itertools.groupby(names, key=lambda x: (x["tree"], x["part"])):
        count = sum(1 for _ in same)
        yield group.slice(start, count)
        start += count


def _derived(nodes: DataFrame, level: int, least: int) -> DataFrame:
    """(tree, size, level, place, digest, last) of the nodes above those of one level, up to LEVELS above it.

    Of the levels in between, only those from ``least`` above it are returned, and the last node of a tree in any case.
    """

    def work(group: pa.Table) -> pa.RecordBatch:
        out: list[tuple] = []
        for part in _each_part(group):
            tree, size = part["tree"][0].as_py(), part["size"][0].as_py()
            height = len(level_sizes(size)) - 1
            sizes = level_sizes(size)[level : level + LEVELS + 1]
            places = part["place"].to_pylist()
            known = {(0, i): d for i, d in zip(places, part["digest"].to_pylist(), strict=True)}
            derive(sizes, known, places)
            out += [(tree, size, level + up, i, d, level + up == height) for (up, i), d in known.items() if up >= min(least, len(sizes) - 1)]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _NODE.types, strict=True)], _NODE.names)

    parts = nodes.select("tree", "size", "place", "digest", F.floor(F.col("place") / RUN**LEVELS).alias("part"))
    return _by_part(parts).mapInArrow(whole_groups("key", work), "tree string, size long, level int, place long, digest string, last boolean")


_NODE = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])


def _nodes(leaves: DataFrame, least: int) -> DataFrame:
    """The nodes of all trees from level ``least`` on, and the last node of each tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    found = written(_derived(leaves, 0, least), "tree-nodes")
    out, level = found, LEVELS
    while level < len(level_sizes(largest)) - 1:
        found = written(_derived(found.where((F.col("level") == level) & ~F.col("last")), level, 1), "tree-nodes")
        out, level = out.unionByName(found), level + LEVELS
    return out


def _lacking(parts: DataFrame) -> DataFrame:
    """(tree, part, of, level, place): the nodes that each part (tree, part, size, place_of_tree, trees) can't derive."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for x in batch.to_pylist():
                start = x["part"] * RUN**LEVELS
                own = missing_nodes(level_sizes(x["size"]), range(start, min(start + RUN**LEVELS, x["size"])))
                above = missing_nodes(level_sizes(x["trees"]), [x["place_of_tree"]])
                out += [(x["tree"], x["part"], of, level, i) for of, found in ((x["tree"], own), (TOP, above)) for level, i in found]
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], ["tree", "part", "of", "level", "place"]).cast(_LACKING)

    return parts.mapInArrow(work, "tree string, part long, of string, level int, place long")


_LACKING = pa.schema([("tree", pa.string()), ("part", pa.int64()), ("of", pa.string()), ("level", pa.int32()), ("place", pa.int64())])


def membership_proofs(rows: DataFrame, source: str, order: list[str], leaf: str) -> DataFrame:
    """(row, subroot, root, proof) for every row: the last node of its source, that of all, and the way there.

    ``row`` holds all columns of the row. ``leaf`` names the column with its
    digest (see ``leaf_digest``). The rows of a source go by ``order``, nulls first;
    equal ones by their digests. Sources go by their bytes, null first, and null is a
    source of its own. ``proof`` has a pair for each level, first those of the source:
    the digests left and right of the row's own node in its run, joined; see ``folded``
    and ``proof_digest``. Repeated rows are leaves of their own. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.struct(*order, leaf).alias("order"), F.col(leaf).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    leaves = _placed(leaves).withColumn("part", F.floor(F.col("place") / RUN**LEVELS))
    nodes = _nodes(leaves, LEVELS)
    trees = _placed(nodes.where("last").select(F.lit(TOP).alias("tree"), F.struct(F.col("tree").alias("name")).alias("order"), "digest", F.col("tree").alias("name"), F.col("size").alias("rows")))
    nodes = nodes.unionByName(_nodes(trees, 0))

    named = trees.select(F.col("name").alias("tree"), F.col("rows").alias("size"), F.col("place").alias("place_of_tree"), F.col("size").alias("trees"), F.col("digest").alias("subroot"))
    parts = named.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / RUN**LEVELS)))).withColumn("part", F.col("part").cast("long"))
    found = nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = _lacking(parts.drop("subroot")).join(bounded_broadcast(found), ["of", "level", "place"])
    own = leaves.select("tree", "part", F.col("tree").alias("of"), F.lit(0).alias("level"), "place", "digest", "row")
    known = own.unionByName(fetched, allowMissingColumns=True).join(bounded_broadcast(named), "tree")

    def work(group: pa.Table) -> pa.RecordBatch:
        out: list[tuple] = []
        kept = []
        for part in _each_part(group):
            size, trees, place, subroot = (part[k][0].as_py() for k in ("size", "trees", "place_of_tree", "subroot"))
            sizes, above = level_sizes(size), level_sizes(trees)
            levels, places, digests = (part[k].to_pylist() for k in ("level", "place", "digest"))
            mine = part["row"].combine_chunks().is_valid().to_pylist()
            outside = [of == TOP for of in part["of"].to_pylist()]
            inner = {(v, i): d for v, i, d, o in zip(levels, places, digests, outside, strict=True) if not o}
            outer = {(v, i): d for v, i, d, o in zip(levels, places, digests, outside, strict=True) if o} | {(0, place): subroot}
            at = [i for i, m in zip(places, mine, strict=True) if m]
            derive(sizes, inner, at)
            derive(above, outer, [place])
            shared, root = proof(above, outer, place), outer[len(above) - 1, 0]
            out += [(subroot, root, proof(sizes, inner, i) + shared) for i in at]
            kept.append(part["row"].combine_chunks().drop_null())
        subroots, roots, proofs = zip(*out, strict=True)
        steps = pa.array([[{"left": a, "right": b} for a, b in p] for p in proofs], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.record_batch([pa.concat_arrays(kept), pa.array(subroots), pa.array(roots), steps], ["row", "subroot", "root", "proof"])

    schema = T.StructType([leaves.schema["row"], *T.StructType.fromDDL("subroot string, root string, proof array<struct<left: string, right: string>>")])
    return _by_part(known).mapInArrow(whole_groups("key", work), schema)
