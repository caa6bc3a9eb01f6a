"""Joins all documents whose word shingles are similar, by chosen paths.

Shingles are runs of five words; two texts are near copies if their sets have
a Jaccard similarity of at least 0.8. Texts with the same shingles form one
class from the start, so exact copies are never compared.

Each class has a sketch of minimum hashes, its tokens. A path chooses a few
tokens at random, the same ones in every set that has them, and splits the
classes by them. Buckets that are small are compared by brute force. In a large
one, every member is compared with one pivot: members very close to it need no
further search, since whatever is similar to them is linked to the pivot as
well, and the others are split again on further tokens. Several runs with
different choices reach the wanted recall.

What the sketches link loosely is then measured exactly, on the shingles
themselves, group by group; large groups are cut into blocks, and a task
compares two blocks. Tasks return counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.tables import settled, table, written
from feedwright.llm.textarrays import by_slice, mixed, powers, words
from feedwright.operators.components import connected_components, forest
from feedwright.operators.relational import bounded_broadcast

SHINGLE = 5
SIMILAR = 0.8
TOKENS = 64
#: Estimates from sketches stray by about 0.05; similar sets hardly fall below LOOSE.
LOOSE = 0.6
#: In large buckets members above FAR are linked to the pivot. Whatever is similar to a member above NEAR is itself
#: above FAR, by the triangle inequality, so such members need no further search.
FAR, NEAR = 0.42, 0.7
SMALL_BUCKET = 32
#: Buckets that are still large after so many splits are linked as they are, and left to the exact comparison.
SPLITS = 6
BLOCK = 128
_STEPS = mixed(np.arange(101, 101 + TOKENS, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and how many each text has; a text of one to four words is one shingle."""
    found = words([t.lower() for t in texts])
    sizes = np.bincount(found.text, minlength=len(texts))
    place = np.arange(len(found.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place
    out = np.zeros(len(found.text), np.uint64)
    for k, power in enumerate(powers(SHINGLE)):
        there = np.flatnonzero(left > k)
        out[there] += found.hashes[there + k] * power
    starts = (place == 0) | (left >= SHINGLE)
    return mixed(out)[starts], np.where(sizes, np.maximum(sizes - SHINGLE + 1, 1), 0)


def sketches(rows: DataFrame) -> DataFrame:
    """(row, a, b, sketch) of the rows (row, text) with a word; a and b tell apart different sets of shingles."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch | None:
        found, sizes = shingles(texts)
        full = np.flatnonzero(sizes)
        if not len(full):
            return None
        first = np.cumsum(sizes[full]) - sizes[full]
        a, b = (np.add.reduceat(mixed(found + np.uint64(k)), first).view(np.int64) for k in (1, 2))
        small = (found >> np.uint64(32)).astype(np.uint32)
        sketch = np.column_stack([np.minimum.reduceat(small * step, first) for step in _STEPS])
        data = pa.array([x.tobytes() for x in sketch], pa.binary())
        return pa.record_batch([batch.column("row").take(pa.array(full)), pa.array(a), pa.array(b), data], ["row", "a", "b", "sketch"])

    return rows.select("row", "text").mapInArrow(by_slice(work), "row long, a long, b long, sketch binary")


def _tokens(data: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(data.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _chosen(path: np.ndarray, tokens: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sets and the new paths: similar sets share ``wanted`` of the chosen tokens on average."""
    step = mixed(tokens.astype(np.uint64) + (np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)))
    new = mixed(step ^ path[:, None])
    which, token = np.nonzero(new < np.uint64(int(wanted / (SIMILAR * TOKENS) * 2**64)))
    return which, mixed(new[which, token])


def runs_for(recall: float) -> int:
    """How many runs find a pair of similar sets with probability ``recall`` if it takes two splits.

    A pair shares two chosen tokens on average at first, and one in later splits.
    """
    miss = math.exp(-2 * (1 - math.exp(-1)))
    return max(1, math.ceil(math.log(1 - recall) / math.log(miss)))


def whole_groups(key: str, work: Callable[[pa.Table], pa.RecordBatch | None]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow over rows sorted by ``key``: calls ``work`` with tables that have all rows of the keys in them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
                out = work(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = [batch.slice(last)]
                if out is not None:
                    yield out
            else:
                held.append(batch)
        if held and (out := work(pa.Table.from_batches(held))) is not None:
            yield out

    return run


def _links(rows: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    linked = root != np.arange(len(root))
    return pa.record_batch([pa.array(rows[linked]), pa.array(rows[root[linked]])], ["row", "near"])


def loose_links(classes: DataFrame, recall: float) -> DataFrame:
    """(row, near): links that connect all classes (row, sketch) which the sketches find similar."""
    seeds = mixed(np.arange(1, runs_for(recall) + 1, dtype=np.uint64))

    def begin(batches):
        for batch in batches:
            rows, tokens = batch.column("row").to_numpy(), _tokens(batch.column("sketch"))
            for seed in seeds:
                which, path = _chosen(np.full(len(rows), seed), tokens, 2.0)
                yield pa.record_batch([pa.array(path.view(np.int64)), pa.array(rows[which])], ["path", "row"])

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        path, rows, tokens = group["path"].to_numpy(), group["row"].to_numpy(), _tokens(group["sketch"].combine_chunks())
        a, b = [], []
        for apart in range(1, SMALL_BUCKET):
            near = np.flatnonzero(path[apart:] == path[:-apart]) if len(path) > apart else np.zeros(0, int)
            if not len(near):
                break
            near = near[(tokens[near] == tokens[near + apart]).mean(axis=1) >= LOOSE]
            a.append(near)
            b.append(near + apart)
        if not a:
            return None
        return _links(rows, forest(len(rows), np.concatenate(a), np.concatenate(b)))

    members = written(classes.select("row", "sketch").mapInArrow(begin, "path long, row long"), "chosen-paths")
    links, splits = None, 0
    while True:
        splits += 1
        sizes = members.groupBy("path").agg(F.count("*").alias("n"), F.min_by("row", F.xxhash64("row", "path")).alias("pivot")).where("n > 1")
        sized = written(members.join(sizes, "path").join(classes.select("row", "sketch"), "row"), "buckets")
        small = sized.where(F.col("n") <= SMALL_BUCKET).select("path", "row", "sketch").repartition("path").sortWithinPartitions("path", "row")
        found = written(small.mapInArrow(whole_groups("path", compare), "row long, near long").distinct(), "small-buckets")
        links = found if links is None else links.unionByName(found)
        large = sized.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            return links
        pivots = written(large.where("row = pivot").select("path", F.col("sketch").alias("first")), "pivots")

        def split(batches, last=splits == SPLITS):
            for batch in batches:
                rows, tokens = batch.column("row").to_numpy(), _tokens(batch.column("sketch"))
                alike = (tokens == _tokens(batch.column("first"))).mean(axis=1)
                pivot = batch.column("pivot").to_numpy()
                linked = ((alike >= FAR) | last) & (rows != pivot)
                which, path = _chosen(batch.column("path").to_numpy().view(np.uint64), tokens, 1.0)
                further = (alike < NEAR)[which] & (not last)
                yield pa.record_batch([pa.nulls(int(linked.sum()), pa.int64()), pa.array(rows[linked]), pa.array(pivot[linked])], ["path", "row", "near"])
                yield pa.record_batch([pa.array(path[further].view(np.int64)), pa.array(rows[which[further]]), pa.nulls(int(further.sum()), pa.int64())], ["path", "row", "near"])

        parts = written(large.drop("n").join(pivots, "path").mapInArrow(split, "path long, row long, near long"), "splits")
        links = links.unionByName(parts.where("near is not null").select("row", "near").distinct())
        members = parts.where("path is not null").select("path", "row")


def exact_links(rows: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(row, near, links) for the members of each group, measured on the shingles of ``rows`` (row, text).

    ``groups`` has row, label and copies, the number of rows that each stands for. ``links`` are the similar
    rows found in one comparison of blocks, ``near`` a similar member there, or the row itself.
    """
    sizes = groups.groupBy("label").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = groups.join(sizes, "label").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("row"), "blocks"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "row", "copies", "own", F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("pair"), (F.col("own") == F.col("other")).alias("same"),
    )

    def compare(group: pa.Table) -> pa.RecordBatch:
        pair, row, copies, own, same = (group[k].to_numpy() for k in ("pair", "row", "copies", "own", "same"))
        edges = np.unique(np.concatenate([[0], np.flatnonzero(pair[1:] != pair[:-1]) + 1, [len(pair)]]))
        near, links = row.copy(), np.zeros(len(row), np.int64)
        texts = group["text"]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a > 1:
                alike = similar([x or "" for x in texts.slice(a, b - a).to_pylist()], similarity)
                if not same[a]:
                    alike &= own[a:b, None] != own[None, a:b]
                np.fill_diagonal(alike, False)
                links[a:b] = alike @ copies[a:b]
                near[a:b] = row[a:b][forest(b - a, *np.nonzero(alike))]
        return pa.record_batch([pa.array(row), pa.array(near), pa.array(links)], ["row", "near", "links"])

    members = bounded_broadcast(groups.select("row"))
    texts = rows.select("row", "text").join(members, "row", "left_semi").join(spread, "row").repartition("pair").sortWithinPartitions("pair", "row")
    return texts.mapInArrow(whole_groups("pair", compare), "row long, near long, links long")


def similar(texts: list[str], similarity: float) -> np.ndarray:
    """Which texts have shingles of at least that Jaccard similarity, as a square of booleans."""
    found, sizes = shingles([t.encode() for t in texts])
    of = np.repeat(np.arange(len(texts)), sizes)
    _, number = np.unique(found, return_inverse=True)
    both, kinds = np.zeros((len(texts), len(texts)), np.float32), int(number.max(initial=-1)) + 1
    width = max(1, (4 << 20) // len(texts))
    order = np.argsort(number, kind="stable")
    number, of = number[order], of[order]
    for start in range(0, kinds, width):
        a, b = np.searchsorted(number, [start, start + width])
        has = np.zeros((len(texts), min(width, kinds - start)), np.float32)
        has[of[a:b], number[a:b] - start] = 1
        both += has @ has.T
    own = np.diag(both)
    return both >= similarity * (own[:, None] + own[None, :] - both) - 1e-6


def near_copies(rows: DataFrame, similarity: float = SIMILAR, recall: float = 0.999) -> DataFrame:
    """(row, first, links) for the rows (row long, text) that have a word.

    ``first`` is the smallest row among all that similar pairs connect, ``links``
    the number of other rows with a similarity of at least ``similarity``, which
    must not be below 0.8. A pair is found with probability ``recall`` or more.
    Null, empty and blank texts are like no other text and don't appear.
    """
    found = written(sketches(rows), "sketches")
    classes = written(found.groupBy("a", "b").agg(F.min_by("sketch", "row").alias("sketch"), F.min("row").alias("row"), F.count("*").alias("copies")), "shingle-classes")
    groups = connected_components(loose_links(classes, recall), "row", "near").withColumnRenamed("node", "row")
    measured = written(exact_links(rows, groups.join(classes.select("row", "copies"), "row"), similarity), "exact-links")
    links = measured.groupBy("row").agg(F.sum("links").alias("links"))
    firsts = connected_components(measured, "row", "near").withColumnRenamed("node", "row")
    result = classes.join(links, "row", "left").join(firsts, "row", "left").select(
        "a", "b", F.coalesce("label", "row").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return found.select("row", "a", "b").join(result, ["a", "b"]).select("row", "first", "links")


def numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number for each row, written so that the numbers stay."""
    return written(documents.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies in ``documents``; all columns as they are.

    Repeated rows are copies too. Rows whose text is null or blank all stay.
    """
    inner = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), "text")
    rows = numbered(inner)
    later = settled(rows.sparkSession, lambda: near_copies(rows).where("row != first").select("row"), "later-copies")
    return rows.join(later, "row", "left_anti").select("document.*")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id of its group of near copies and its number of links.

    ``class_id`` is the smallest doc_id of the group, the document's own if it has no near copy.
    """
    rows = numbered(table(spark, source_dir, "documents").select("doc_id", "text"))
    found = written(rows.select("row", "doc_id").join(near_copies(rows), "row", "left"), "near-copies")
    names = found.where("first is not null").groupBy("first").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "first", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
