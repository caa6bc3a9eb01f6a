"""Finds passages of a benchmark in documents, small edits included.

Texts are compared by their letters and digits alone. Two passages within a
few edits of each other share many runs of ``Q`` letters, and those lie close
to one diagonal of the grid of both texts. So for each document and item the
shared runs are counted in overlapping bands of diagonals, and every window of
the item whose count reaches what the edits leave at least is a candidate. A
banded alignment measures the edits of candidates until one is within the limit
or none is left that could be.

The benchmark goes to every task in blocks of bounded size, and each block is
held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.tables import table
from feedwright.llm.textarrays import by_slice, mixed

Q = 8
#: Letters of a passage, and edits allowed in it. A passage is about twelve words, one of which may differ.
PASSAGE, EDITS = 64, 5
#: Items with fewer letters don't identify a text and are never found.
SHORTEST = 32
BLOCK_LETTERS = 8_000_000
#: Pairs of equal runs looked at together, and windows aligned together; they bound a task's memory, not what is found.
PORTION, ALIGNED = 1 << 20, 1 << 13

_KEPT = np.zeros(256, bool)
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts in lower case, where each was in the joined texts, and where each text's begin."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    places = np.flatnonzero(_KEPT[data])
    begin = np.searchsorted(places, np.cumsum([0, *map(len, texts)]))
    return _LOWER[data[places]], places, begin


def runs(data: np.ndarray) -> np.ndarray:
    """The ``Q`` letters from each place on as one number."""
    out = data.astype(np.uint64)
    for k in (1, 2, 4):
        out = out[:-k] | (out[k:] << np.uint64(8 * k)) if len(out) > k else out[:0]
    return out


def edit_distances(passages: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each passage and any part of its region, and where that part ends.

    Parts begin in the first letters of the region, as many as it is longer than the passage, and one more.
    """
    n, width = len(passages), regions.shape[1] - passages.shape[1] + 1
    passages, regions = np.ascontiguousarray(passages.T), np.ascontiguousarray(regions.T)  # so each step works on all pairs in turn
    row = np.zeros((width, n), np.int8)
    best, end = np.full(n, 1 << 20), np.zeros(n, np.int64)
    for i in range(len(passages)):
        here = row + (regions[i : i + width] != passages[i])
        here[:-1] = np.minimum(here[:-1], row[1:] + np.int8(1))
        for k in (1, 2, 4, 8, 16):  # letters that only the text has, up to 31 in turn
            here[k:] = np.minimum(here[k:], here[:-k] + np.int8(k))
        row = here
        last = sizes == i + 1
        if last.any():
            best[last], end[last] = row[:, last].min(axis=0), row[:, last].argmin(axis=0) + i + 1
    return best, end


class Passages:
    """The letter runs of some items, for looking up those of texts."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.letters, _, self.begin = letters([(t or "").encode() for t in texts])
        sizes = np.diff(self.begin)
        self.sizes = np.minimum(sizes, PASSAGE)
        self.edits = np.minimum(self.sizes * EDITS // PASSAGE, self.sizes // Q - 1)
        keys, item = runs(self.letters), np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(keys))
        own = (item[: len(keys)] == item[len(item) - len(keys) :]) & (sizes[item[: len(keys)]] >= SHORTEST)
        order = np.argsort(keys[own], kind="stable")
        self.places = place[own][order]
        self.keys, self.first, self.times = np.unique(keys[own][order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[(mixed(self.keys) >> np.uint64(44)).astype(np.int64)] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(number of the text, number of the item, start, end, edits) for a passage of each item in each text that has one, in bytes."""
        data, places, begin = letters(texts)
        keys = runs(data)
        at = np.flatnonzero(self.known[(mixed(keys) >> np.uint64(44)).astype(np.int64)]) if len(self.keys) and len(keys) else np.zeros(0, np.int64)
        if not len(at):
            return
        entry = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        text = np.searchsorted(begin, at, "right") - 1
        hit = (self.keys[entry] == keys[at]) & (at + Q <= begin[text + 1])
        at, entry, text = at[hit], entry[hit], text[hit]
        offsets = np.cumsum([0, *map(len, texts)])
        found: set[tuple[int, int]] = set()
        for a, b in self._portions(at, self.times[entry]):
            for (k, i), start, stop, edits in self._passages(data, begin, at[a:b], entry[a:b], text[a:b], found):
                yield k, i, int(places[start] - offsets[k]), int(places[stop] + 1 - offsets[k]), edits

    @staticmethod
    def _portions(at: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of the runs at ``at`` that stand for about ``PORTION`` pairs of places each; they overlap by a passage, so each passage lies in one."""
        upto, a = np.cumsum(times), 0
        while a < len(at):
            b = max(int(np.searchsorted(upto, upto[a] - times[a] + PORTION, "right")), a + 1)
            yield int(np.searchsorted(at, at[a] - PASSAGE - EDITS)), b
            a = b

    def _passages(self, data, begin, at, entry, text, found) -> Iterator[tuple[tuple[int, int], int, int, int]]:
        """((text, item), first letter, last letter, edits) for pairs that are not in ``found`` yet, which takes them up."""
        times = self.times[entry]
        which = np.repeat(self.first[entry] - np.cumsum(times) + times, times) + np.arange(times.sum())
        own = self.places[which]
        text, diagonal = np.repeat(text, times), np.repeat(at, times) - own
        stretches = [self._stretches(text, diagonal, own, shift) for shift in (0, EDITS)]
        pair, band, low, high = (np.concatenate(x) for x in zip(*stretches, strict=True))
        # The middle window of each stretch is aligned. One letter further the edits differ by one at most, so only windows further off than the excess are left.
        while len(pair):
            if found:
                todo = np.array([p not in found for p in map(tuple, pair.tolist())])
                pair, band, low, high = pair[todo], band[todo], low[todo], high[todo]
            middle, rest = (low + high) // 2, []
            for a in range(0, len(pair), ALIGNED):
                part = slice(a, a + ALIGNED)
                edits, ends = self._aligned(data, begin, pair[part], band[part], middle[part])
                excess = edits - self.edits[pair[part, 1]]
                for k in np.flatnonzero(excess <= 0).tolist():
                    key = tuple(pair[a + k].tolist())
                    if key not in found:
                        found.add(key)
                        stop = min(int(ends[k]), int(begin[key[0] + 1])) - 1
                        yield key, max(stop + 1 - int(self.sizes[key[1]]), int(begin[key[0]])), stop, int(edits[k])
                rest.append(np.maximum(excess, 1))
            off = np.concatenate(rest) if rest else np.zeros(0, np.int64)
            low, high = np.concatenate([low, middle + off]), np.concatenate([middle - off, high])
            left = low <= high
            pair, band, low, high = np.concatenate([pair, pair])[left], np.concatenate([band, band])[left], low[left], high[left]

    def _stretches(self, text, diagonal, own, shift) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """((text, item), first diagonal of the band, first and last start) of neighbouring windows of items that share enough runs with a band."""
        band = (diagonal + shift) // (2 * EDITS)
        lowest, width = int(band.min()), len(self.letters)
        bands, texts = int(band.max()) - lowest + 1, int(text.min())
        # A run counts once, wherever the text repeats it. The places of an item lie together, so groups do as well.
        key = np.sort(((text - texts) * bands + band - lowest) * width + own)
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
        group, own = np.divmod(key, width)
        item = np.searchsorted(self.begin, own, "right") - 1
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (item[1:] != item[:-1])))
        text, first = group // bands + texts, (group % bands + lowest) * 2 * EDITS - shift
        group = np.cumsum(new)
        sizes = self.sizes[item]
        least = sizes + 1 - Q * (self.edits[item] + 1)
        # Windows whose first shared run is this one start after the run before and reach the last run that they need.
        needed = np.minimum(np.arange(len(own)) + least - 1, len(own) - 1)
        enough = (np.arange(len(own)) + least <= len(own)) & (group[needed] == group)
        before = np.concatenate(([-1], np.where(group[1:] == group[:-1], own[:-1], -1)))
        low = np.maximum.reduce([before + 1, own[needed] - sizes + Q, self.begin[item]])
        high = np.minimum(own, self.begin[item + 1] - sizes)
        k = np.flatnonzero(enough & (low <= high))
        if not len(k):
            return np.zeros((0, 2), np.int64), k, k, k
        start = np.flatnonzero(np.concatenate(([True], (group[k][1:] != group[k][:-1]) | (low[k][1:] != high[k][:-1] + 1))))
        last = np.append(start[1:], len(k)) - 1
        return np.stack([text[k], item[k]], axis=1)[start], first[k][start], low[k][start], high[k][last]

    def _aligned(self, data, begin, pair, band, own) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between the window of each item at ``own`` and the text along the band, and where that part of the text ends."""
        text, sizes = pair[:, 0], self.sizes[pair[:, 1]]
        step = np.arange(PASSAGE + 4 * EDITS)
        # Letters outside a text or item equal nothing.
        inside = step[:PASSAGE] < sizes[:, None]
        passages = np.where(inside, self.letters[np.minimum(own[:, None] + step[:PASSAGE], len(self.letters) - 1)], 0).astype(np.uint8)
        start = own + band - EDITS
        spots = start[:, None] + step
        inside = (spots >= begin[text][:, None]) & (spots < begin[text + 1][:, None])
        regions = np.where(inside, data[np.clip(spots, 0, len(data) - 1)], 1).astype(np.uint8)
        edits, ends = edit_distances(passages, sizes, regions)
        return edits, start + ends


def blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The items of ``benchmark`` (item_id, text) in blocks of about ``BLOCK_LETTERS`` letters."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_LETTERS)
    for k in range(n):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toArrow()
        yield Passages(rows["item_id"].to_pylist(), rows["text"].to_pylist())


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each document and the items of which it has a passage.

    ``start`` and ``end`` are places in the characters of the text, ``edits`` how
    far the passage differs. Null and empty texts have none; repeated documents and
    items are each reported. An empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    doc, item = (x.schema[k].dataType for x, k in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc.simpleString()}, item_id {item.simpleString()}, start int, end int, edits int"
    out = spark.createDataFrame([], schema)
    for block in blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def work(batch: pa.RecordBatch, texts: list[bytes], shared=shared) -> pa.RecordBatch | None:
            found = list(shared.value.find(texts))
            if not found:
                return None
            rows, items, starts, ends, edits = zip(*found, strict=True)
            chars = [[len(texts[k][:x].decode("utf-8", "ignore")) for k, x in zip(rows, xs, strict=True)] for xs in (starts, ends)]
            ids = pa.array([shared.value.ids[i] for i in items])
            return pa.record_batch([batch.column("doc_id").take(pa.array(rows)), ids, *(pa.array(x, pa.int32()) for x in (*chars, edits))], ["doc_id", "item_id", "start", "end", "edits"])

        out = out.unionByName(documents.select("doc_id", "text").mapInArrow(by_slice(work), schema))
    return out


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text has no passage of any item, all columns as they are."""
    for block in blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def work(batch: pa.RecordBatch, texts: list[bytes], shared=shared) -> pa.RecordBatch:
            clean = np.ones(len(texts), bool)
            clean[[k for k, *_ in shared.value.find(texts)]] = False
            return batch.filter(pa.array(clean))

        documents = documents.mapInArrow(by_slice(work), documents.schema)
    return documents


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that has a passage of a benchmark item, with the item and the place."""
    return find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
