"""Token ids of documents in compact binary files.

Ids are replaced by their rank in the whole corpus, so frequent tokens have
small numbers. Each number takes one to four bytes; how many is kept apart in
control bytes, two bits for each of four numbers, so that numpy decodes a
document with a table lookup for the control bytes and no loop.

A folder holds ``documents`` (Parquet files in ascending order of doc_id,
with the control and data bytes of each document) and ``ranks`` (the id of
each rank).
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm.tables import table, written
from feedwright.llm.textarrays import BYTE_CODES, by_slice, mixed, positions
from feedwright.session import fresh_dir, join_path, temporary_dirs

#: For each control byte, the sizes of its four numbers.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers below 2**32."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    sizes = 1 + (numbers >= 1 << 8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that were packed."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts and where pieces start that a byte-level tokenizer encodes each on its own.

    Such tokenizers never join a space or line break to what is before it.
    So a piece may start at each of them that follows neither white space nor
    a character that could be white space beyond ASCII.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    one, two, three = (np.concatenate([np.zeros(k, np.uint8), data[:-k]])[: len(data)] for k in (1, 2, 3))
    plain = ((one > 32) & (one < 127)) | ((one >= 128) & (two != 0xC2) & ((three < 0xE1) | (three > 0xE3)))
    start = ((data == 32) | (data == 10)) & plain
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    start[begin[sizes > 0]] = True
    return data, np.flatnonzero(start)


#: Pieces that the tokenizer encodes at once; what it returns takes far more memory than the ids.
BATCH = 1 << 14
#: Ids that are counted at once: many more than there are different ones, as each count goes through all of these.
COUNTED = 1 << 20


def piece_hashes(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece, a sum over its bytes.

    Every pair of byte and place counts with a number of its own, so unlike those of
    a polynomial, these sums have no pieces that collide whatever the numbers are.
    """
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(first, sizes)
    terms = mixed(np.arange(int(sizes.max()), dtype=np.uint64))[place]
    terms ^= BYTE_CODES[data]
    terms *= np.uint64(0xD6E8FEB86659FD93)
    terms ^= terms >> np.uint64(32)
    terms *= np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(terms, first)


class PieceEncoder:
    """Encodes each different piece once; it forgets them beyond ``most`` pieces."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1 << 20):
        self.tokenizer, self.most = tokenizer, most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, found: list[str]) -> None:
        batches = (found[i : i + BATCH] for i in range(0, len(found), BATCH))
        ids = [x.ids for batch in batches for x in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
        every = np.concatenate([self.keys, keys])
        order = np.argsort(every, kind="stable")
        self.keys, self.at, self.sizes = every[order], np.concatenate([self.at, at])[order], np.concatenate([self.sizes, sizes])[order]

    def __call__(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """The ids of each text with the end id after them."""
        if len(self.keys) > self.most:
            self._forget()
        data, first = pieces(texts)
        sizes = np.diff(first, append=len(data))
        back, keys = pd.factorize(piece_hashes(data, first, sizes))
        where = np.zeros(len(keys), np.int64)
        where[back[::-1]] = np.arange(len(back))[::-1]
        new = positions(self.keys, keys) < 0
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[a : a + n].decode() for a, n in zip(first[where[new]].tolist(), sizes[where[new]].tolist(), strict=True)])
        entry = np.searchsorted(self.keys, keys)[back]
        lengths = self.sizes[entry]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(before[-1]) - np.repeat(before[:-1] - self.at[entry], lengths)]
        edges = before[np.searchsorted(first, np.cumsum([0, *map(len, texts)]))]
        return [np.append(ids[a:b], np.uint32(end)) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own; more threads only take CPU time from the others
    return PieceEncoder(Tokenizer.from_str(tokenizer))


def encode(documents: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """(doc_id, n_tokens, ids): the ids of each text, with the end id, as compressed 32-bit integers."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = _encoder(shared.value)(texts, end)
        return pa.record_batch([batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()), pa.array([_small(x) for x in found], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(by_slice(work), f"doc_id {kind}, n_tokens long, ids binary")


def _small(ids: np.ndarray) -> bytes:
    """Ids with all their lowest bytes first, then the next ones: that compresses well."""
    return zstandard.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _large(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def id_counts(packed: Iterable[bytes], most: int = COUNTED) -> np.ndarray:
    """How often each id is in documents that ``_small`` packed; about ``most`` ids are counted at a time."""
    total, held, size = np.zeros(0, np.int64), [], 0

    def added() -> np.ndarray:
        n = np.bincount(np.concatenate(held), minlength=len(total))
        n[: len(total)] += total
        return n

    for data in packed:
        held.append(_large(data))
        size += len(held[-1])
        if size >= most:
            total, held, size = added(), [], 0
    return added() if held else total


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end: int = 2) -> None:
    """Encodes every row of ``documents`` (doc_id, text) into a new folder.

    Null texts count as empty and hold the end id alone. Rows without a doc_id
    come first; rows that share one stand together, in an order that their ids fix.
    """
    with temporary_dirs(documents.sparkSession):  # the ids before they are ranked
        _write_ranked(documents, path, tokenizer_path, end)


def _write_ranked(documents: DataFrame, path: str, tokenizer_path: str, end: int) -> None:
    spark = documents.sparkSession
    encoded = written(encode(documents, tokenizer_path, end), "token-ids")

    def count(batches):
        total = id_counts(data for batch in batches for data in batch.column("ids").to_pylist())
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    ids = ids[np.lexsort((ids, -n))]  # as many as the vocabulary has at most
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids}), "rank long, id long").write.parquet(join_path(path, "ranks"))
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(rank)

    def recode(batches):
        before = 0
        for batch in batches:
            packed = [pack(shared.value[_large(x)]) for x in batch.column("ids").to_pylist()]
            n = batch.column("n_tokens").to_numpy(zero_copy_only=False)
            ahead = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.record_batch(
                [batch.column("part"), batch.column("doc_id"), pa.array(ahead), batch.column("n_tokens"), *(pa.array(x, pa.binary()) for x in zip(*packed, strict=True))]
                if packed else [batch.column("part"), batch.column("doc_id"), pa.array(ahead), batch.column("n_tokens"), pa.array([], pa.binary()), pa.array([], pa.binary())],
                ["part", "doc_id", "before", "n_tokens", "control", "data"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(recode, f"part int, doc_id {kind}, before long, n_tokens long, control binary, data binary").write.option(
        "compression", "zstd"
    ).parquet(join_path(path, "documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, control, data); ``start`` is how many ids all documents before have."""
    rows = spark.read.parquet(join_path(path, "documents"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "control", "data")


def with_ids(rows: DataFrame, path: str, name: str, kind: str, digest) -> DataFrame:
    """The rows of ``read_token_files`` with ``digest`` of each document's ids (an array) in place of its bytes."""
    spark = rows.sparkSession
    ranks = spark.read.parquet(join_path(path, "ranks")).toArrow()
    ids = np.zeros(len(ranks), np.uint32)
    ids[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()
    shared = spark.sparkContext.broadcast(ids)

    def work(batches):
        for batch in batches:
            n, control, data = (batch.column(k).to_pylist() for k in ("n_tokens", "control", "data"))
            found = [digest(shared.value[unpack(c, d, k)]) for k, c, d in zip(n, control, data, strict=True)]
            made = pa.array(found, {"long": pa.int64(), "array<long>": pa.list_(pa.int64())}[kind])
            yield pa.record_batch([*(batch.column(k) for k in ("doc_id", "start", "n_tokens")), made], ["doc_id", "start", "n_tokens", name])

    doc = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {doc}, start long, n_tokens long, {name} {kind}")


def checksums(documents: DataFrame, tokenizer_path: str, end: int = 2) -> DataFrame:
    """Writes the documents as token files and returns from them each one's place, size and CRC-32 of its ids."""
    spark = documents.sparkSession
    path = fresh_dir(spark, "token-files")
    write_token_files(documents, path, tokenizer_path, end)
    return with_ids(read_token_files(spark, path), path, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of all documents, read back; the tokenizer is in the folder that TOKENIZER_DIR names."""
    return checksums(table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
