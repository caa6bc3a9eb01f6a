"""Near duplicates by MinHash signatures of which only a few bits of each minimum are kept.

A document is the set of its word shingles, and documents with equal sets form
one class from the start. Each class has many minimum hashes. Groups of them
make the keys of bands, which bring together the classes that may be similar;
of each minimum only the lowest bits are kept, packed in one signature. How many
of these agree, less those that agree by chance, estimates the similarity of two
classes, and links that it leaves possible are confirmed on the full sets.

Classes under one key are not compared in pairs. Each is tried against a few
central ones, those with the most company, and the likeliest link is confirmed
first. Links join classes into groups, and only classes of different groups that
still meet under a key are compared any further, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.near_copies import shingles, similar, whole_groups
from feedwright.llm.tables import table, written
from feedwright.llm.textarrays import by_slice, mixed, powers
from feedwright.operators.components import connected_components, forest
from feedwright.operators.relational import bounded_broadcast

SIMILAR = 0.85
HASHES, BITS = 128, 4
#: Minima that make a band's key. Sets with a similarity of 0.85 miss each other in all bands once in two million times.
BAND = 5
#: Estimates stray by 0.035 at SIMILAR; five times that below it, classes are taken to be unlike.
LOOSE = 0.18
#: Classes whose signatures are compared at once with those of as many others.
BLOCK = 1024
#: Shingles of texts that are compared at once with texts of as many others.
BLOCK_SHINGLES = 1 << 17
#: Texts compared with one central text by one task.
SHARE = 256
_MASKS, _STEPS = (mixed(np.arange(k, k + HASHES, dtype=np.uint64)).astype(np.uint32) for k in (301, 701))


def distinct_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, in ascending order, and how many each has."""
    found, sizes = shingles(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((found, text))
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(texts))


def _sums(found: np.ndarray, first: np.ndarray) -> list[bytes]:
    """16 bytes for each set of hashes that tell it apart from other sets."""
    parts = [np.add.reduceat(mixed(found + np.uint64(k)), first) for k in (1, 2)]
    return [x.tobytes() for x in np.column_stack(parts)]


def packed(minima: np.ndarray) -> np.ndarray:
    """The lowest BITS bits of each (mixed) minimum, a row of bytes for each set."""
    low = (mixed(minima) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    per_byte = 8 // BITS
    shifts = (np.arange(per_byte) * BITS).astype(np.uint8)
    return (low.reshape(len(low), -1, per_byte) << shifts).sum(axis=2, dtype=np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of signatures (rows of 64-bit numbers), corrected for agreement by chance."""
    differ = a ^ b
    for k in range(BITS.bit_length() - 1):
        differ |= differ >> np.uint64(1 << k)
    lowest = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    agree = 1 - np.bitwise_count(differ & lowest).sum(axis=-1, dtype=np.int64) / HASHES
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, shingle_set, signature, bands) of the rows (doc_id, text); null where there is no word."""
    bands = HASHES // BAND

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found, sizes = distinct_shingles(texts)
        full = np.flatnonzero(sizes)
        rows: list = [[None] * len(texts) for _ in range(3)]
        if len(full):
            first = np.cumsum(sizes[full]) - sizes[full]
            small = (found >> np.uint64(32)).astype(np.uint32)
            minima = np.column_stack([np.minimum.reduceat((small ^ mask) * (step | np.uint32(1)), first) for mask, step in zip(_MASKS, _STEPS, strict=True)]).astype(np.uint64)
            keys = minima[:, : bands * BAND].reshape(-1, bands, BAND)
            keys = mixed(mixed((mixed(keys) * powers(BAND)).sum(axis=2, dtype=np.uint64)) + np.arange(bands, dtype=np.uint64))
            for i, one, low, key in zip(full.tolist(), _sums(found, first), packed(minima), keys.view(np.int64), strict=True):
                rows[0][i], rows[1][i], rows[2][i] = one, low.tobytes(), key
        columns = [batch.column("doc_id"), pa.array(sizes), *(pa.array(r, t) for r, t in zip(rows, (pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True))]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "shingle_set", "signature", "bands"])

    schema = "doc_id long, n_shingles long, shingle_set binary, signature binary, bands array<long>"
    return documents.select("doc_id", "text").mapInArrow(by_slice(work), schema)


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, HASHES * BITS // 64)


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows (node, near) with their estimated ``likeness``, if they may be similar."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = likeness(_numbers(batch.column("signature")), _numbers(batch.column("other")))
            at = pa.array(np.flatnonzero(alike >= SIMILAR - LOOSE))
            yield pa.record_batch([batch.column("node").take(at), batch.column("near").take(at), pa.array(alike).take(at)], ["node", "near", "likeness"])

    signed = classes.select(F.col("shingle_set").alias("node"), "signature")
    others = signed.select(F.col("node").alias("near"), F.col("signature").alias("other"))
    joined = pairs.join(bounded_broadcast(others), "near").join(bounded_broadcast(signed), "node")
    return joined.mapInArrow(work, "node binary, near binary, likeness double")


def confirmed(documents: DataFrame, classes: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs (node, near) whose full sets of shingles have at least that Jaccard similarity.

    The texts that are compared with the same one come to it in shares of bounded
    size, and a task holds no more than that text's set and a slice of the others.
    """
    shares = pairs.groupBy("near").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
    others = pairs.join(bounded_broadcast(shares), "near").select(F.col("node").alias("shingle_set"), "near", F.pmod(F.xxhash64("node"), "shares").alias("share"), F.lit(True).alias("other"))
    heads = shares.select(F.col("near").alias("shingle_set"), "near", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.lit(False).alias("other"))
    wanted = written(others.unionByName(heads).join(bounded_broadcast(classes.select("shingle_set", "doc_id")), "shingle_set"), "texts-to-compare")
    texts = documents.select("doc_id", "text").join(bounded_broadcast(wanted), "doc_id").withColumn("key", F.xxhash64("near", "share"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, head_is = np.zeros(0, np.uint64), b""

        def compare(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            nonlocal head, head_is
            found, sizes = distinct_shingles(texts)
            ends = np.cumsum(sizes)
            linked = []
            rows = zip(*(batch.column(k).to_pylist() for k in ("shingle_set", "near", "other")), strict=True)
            for i, (one, near, other) in enumerate(rows):
                own = found[ends[i] - sizes[i] : ends[i]]
                if not len(own) or _sums(own, np.zeros(1, int)) != [one]:
                    continue  # another row with this id
                if not other:
                    head, head_is = own, near
                elif head_is == near:
                    both = len(np.intersect1d(own, head, assume_unique=True))
                    if both >= similarity * (len(own) + len(head) - both) - 1e-9:
                        linked.append(i)
            at = pa.array(linked, pa.int64())
            return pa.record_batch([batch.column("shingle_set").take(at), batch.column("near").take(at)], ["node", "near"])

        yield from by_slice(compare)(batches)

    texts = texts.repartition("key").sortWithinPartitions("key", "near", "other")
    return texts.mapInArrow(work, "node binary, near binary").distinct()


def _first_tries(shared: DataFrame) -> DataFrame:
    """(node, near): each class with the central class of every key that it shares with others."""
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    central = shared.join(bounded_broadcast(company), "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("central"))
    tries = shared.join(central, "key").select("node", F.col("central.node").alias("near"))
    return tries.where("node != near").distinct()


def _across_groups(shared: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """(main, node, outside): the classes that may be similar to a class of another group.

    Under each key the largest group, ``main``, stands against the rest. A class of
    the rest has a row with ``outside`` true if it may be similar to any class of another
    group under the key, and such a class has one with false, whichever group it is in. Both are dealt into blocks, and a task compares the
    signatures of one block with those of another.
    """
    placed = shared.join(bounded_broadcast(groups), "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    sizes = written(placed.groupBy("key", "label").agg(F.count("*").alias("n")), "groups-by-key")
    mixed_keys = sizes.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all")).where("main.n < all")
    keys = mixed_keys.select("key", F.col("main.label").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"), F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("rest"))
    rows = placed.join(bounded_broadcast(keys), "key").withColumn("at", F.xxhash64("node"))

    def blocks(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    every = rows.select("key", "main", "node", "label", F.pmod("at", "blocks").alias("block"), blocks("rest").alias("other"), F.lit(False).alias("rest"))
    apart = rows.where("label != main").select("key", "main", "node", "label", blocks("blocks").alias("block"), F.pmod("at", F.col("rest")).alias("other"), F.lit(True).alias("rest"))
    signed = bounded_broadcast(classes.select(F.col("shingle_set").alias("node"), "signature"))
    cells = every.unionByName(apart).join(signed, "node").withColumn("cell", F.xxhash64("key", "block", "other"))

    def work(group: pa.Table) -> pa.RecordBatch:
        cell, rest = group["cell"].to_numpy(), group["rest"].to_numpy()
        _, label = np.unique(np.array(group["label"].to_pylist(), object), return_inverse=True)
        signs, outside, inside = _numbers(group["signature"]), [], []
        edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            all_of, few = start + np.flatnonzero(~rest[start:end]), start + np.flatnonzero(rest[start:end])
            near = np.zeros(len(all_of), bool)
            for i in few.tolist():
                alike = (label[all_of] != label[i]) & (likeness(signs[i], signs[all_of]) >= SIMILAR - LOOSE)
                near |= alike
                outside += [i] if alike.any() else []
            inside += all_of[near].tolist()
        at = pa.array(outside + inside, pa.int64())
        return pa.record_batch([*(group[k].combine_chunks().take(at) for k in ("main", "node")), pa.array(np.arange(len(at)) < len(outside))], ["main", "node", "outside"])

    cells = cells.select("cell", "rest", "main", "label", "node", "signature").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(whole_groups("cell", work), "main binary, node binary, outside boolean").distinct()


def _compared(documents: DataFrame, classes: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """(node, near): links that join all similar classes of the rows (main, node, outside) with the same ``main``.

    Those outside are compared with the others, in full. Either side is dealt into blocks of bounded text, and a task compares one block with another.
    """
    sized = members.join(bounded_broadcast(classes.select(F.col("shingle_set").alias("node"), "doc_id", "n_shingles")), "node")
    text = F.greatest(F.ceil(F.sum(F.when(F.col("outside"), F.col("n_shingles"))) / BLOCK_SHINGLES), F.lit(1)).alias("others")
    own = F.greatest(F.ceil(F.sum(F.when(~F.col("outside"), F.col("n_shingles"))) / BLOCK_SHINGLES), F.lit(1)).alias("own")
    sized = sized.join(bounded_broadcast(sized.groupBy("main").agg(text, own)), "main")
    mine = F.when(F.col("outside"), F.col("others")).otherwise(F.col("own"))
    facing = F.when(F.col("outside"), F.col("own")).otherwise(F.col("others"))
    dealt = sized.withColumns({"mine": F.pmod(F.xxhash64("node"), mine), "facing": F.explode(F.sequence(F.lit(0).cast("long"), facing - 1))})
    block, other = (F.when(F.col("outside"), F.col(a)).otherwise(F.col(b)) for a, b in (("mine", "facing"), ("facing", "mine")))
    wanted = written(dealt.select("doc_id", "node", F.xxhash64("main", block, other).alias("cell")).distinct(), "texts-to-compare")
    texts = documents.select("doc_id", "text").join(bounded_broadcast(wanted), "doc_id")

    def work(group: pa.Table) -> pa.RecordBatch:
        cell, nodes = group["cell"].to_numpy(), group["node"].combine_chunks()
        left, right = [], []
        edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            texts = [x or "" for x in group["text"].slice(start, end - start).to_pylist()]
            found, sizes = distinct_shingles([t.encode() for t in texts])
            sets = iter(_sums(found, (np.cumsum(sizes) - sizes)[sizes > 0]))
            # Another row may have the same id; only the text that the class has counts.
            own = [i for i, n in enumerate(sizes.tolist()) if n and next(sets) == nodes[start + i].as_py()]
            at = start + np.array(own, int)
            root = forest(len(own), *np.nonzero(similar([texts[i] for i in own], similarity))) if own else np.zeros(0, int)
            left.append(at[root != np.arange(len(own))])
            right.append(at[root[root != np.arange(len(own))]])
        return pa.record_batch([nodes.take(pa.array(np.concatenate(x))) for x in (left, right)], ["node", "near"])

    texts = texts.repartition("cell").sortWithinPartitions("cell")
    return texts.mapInArrow(whole_groups("cell", work), "node binary, near binary").distinct()


def near_duplicates(documents: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Two documents are linked if the sets of their word shingles (see ``near_copies``)
    have a Jaccard similarity of at least ``similarity``, which must not be below
    0.85. ``component_id`` is the smallest id that links lead to, the document's own
    included, and ``kept`` is true for the document with that id. Null, empty and
    blank texts have no shingles and no links. Rows that repeat an id count as
    documents of their own that share it.
    """
    found = written(signatures(documents), "signatures")
    one = ["shingle_set", "n_shingles", "signature", "bands"]
    classes = written(found.where("shingle_set is not null").groupBy(*one).agg(F.min("doc_id").alias("doc_id")), "shingle-classes")
    members = classes.select(F.col("shingle_set").alias("node"), F.explode("bands").alias("key"))
    shared = written(members.join(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "shared-keys")

    likely = _likely(_first_tries(shared), classes).groupBy("node").agg(F.max(F.struct("likeness", "near")).alias("best"))
    links = written(confirmed(documents, classes, written(likely.select("node", "best.near"), "likely-links"), similarity), "links")
    groups = written(connected_components(links, "node", "near"), "linked-groups")
    further = written(_across_groups(shared, classes, groups), "possible-links")
    if not further.isEmpty():
        links = groups.withColumnRenamed("label", "near").unionByName(written(_compared(documents, classes, further, similarity), "links"))
        groups = written(connected_components(links, "node", "near"), "linked-groups")

    labelled = classes.select("shingle_set", "doc_id").join(groups.withColumnRenamed("node", "shingle_set"), "shingle_set")
    firsts = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    single = classes.select("shingle_set", F.col("doc_id").alias("first"))
    named = single.join(labelled.join(firsts, "label").select("shingle_set", "component_id"), "shingle_set", "left")
    named = named.select("shingle_set", F.coalesce("component_id", "first").alias("component_id"))
    result = found.select("doc_id", "n_shingles", "shingle_set").join(named, "shingle_set", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to; one document of each group is kept."""
    return near_duplicates(table(spark, source_dir, "documents"))
