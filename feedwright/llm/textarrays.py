"""Words of many texts as numpy arrays, for tasks that read Arrow batches.

A batch of texts is taken in slices of a few megabytes, so a task's memory
stays bounded however many texts a batch holds; one text is never split.
Words are the runs of bytes other than ASCII white space. A word's hash
depends on its bytes alone, on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of codes; runs lie one after the other and are not empty."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(codes * powers(int(sizes.max()))[place], first))


@dataclass
class Words:
    """The words of a slice: bytes of all words without the space between, and where each word starts in them."""

    letters: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    text: np.ndarray  # the number, within the slice, of the text that each word is in
    hashes: np.ndarray

    def texts(self, at: np.ndarray) -> list[bytes]:
        raw = self.letters.tobytes()
        return [raw[a : a + n] for a, n in zip(self.first[at].tolist(), self.sizes[at].tolist(), strict=True)]


def words(texts: list[bytes], white: np.ndarray = WHITE) -> Words:
    """The words of the texts; ``white`` marks the bytes that part words, new lines among them."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    white = white[data]
    edge = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    sizes = ends - starts
    letters, first = data[~white], np.cumsum(sizes) - sizes
    return Words(letters, first, sizes, np.searchsorted(ends_of_text, starts, "right"), run_hashes(BYTE_CODES[letters], first, sizes))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, texts as UTF-8) for the texts of an Arrow column in turn; null counts as empty."""
    start, held, size = 0, [], 0
    for text in column.cast(pa.large_binary()).to_pylist():
        held.append(text or b"")
        size += len(held[-1])
        if size >= most:
            yield start, held
            start, held, size = start + len(held), [], 0
    if held:
        yield start, held


def by_slice(
    work: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch | None], column: str = "text", most: int = SLICE_BYTES
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that calls ``work`` with the rows and the texts of every slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(column), most):
                out = work(batch.slice(start, len(texts)), texts)
                if out is not None:
                    yield out

    return run


def positions(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted table, -1 if it doesn't."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)
