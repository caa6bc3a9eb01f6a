"""Models that guess a word letter by letter from the few letters before, kept in sorted hash arrays.

A run is a letter with those before it in its word, after a space that marks
the word's start; a space also ends the word. Runs are held as a grid of code
points with the last letter first, filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from feedwright.llm.textarrays import Words, mixed, positions


def symbols(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts one after the other, and the size of each text."""
    texts = list(texts)
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.fromiter(map(len, texts), np.int64, len(texts))


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys, the sums of their rows of values, and where each was first."""
    order = np.argsort(keys, kind="stable")
    different = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] ^ np.uint64(1)))
    return keys[order][different], np.add.reduceat(values[order], different, axis=0), order[different]


def run_grid(runs: list[str], order: int) -> np.ndarray:
    """A row of ``order`` code points for each run, last letter first; runs that begin a word may be shorter."""
    codes, sizes = symbols(runs)
    ends = np.cumsum(sizes)
    grid = np.zeros((len(runs), order), np.uint64)
    for back in range(order):
        there = sizes > back
        grid[there, back] = codes[ends[there] - 1 - back]
    return grid


def hashes(grid: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the last ``size`` letters, and of those without the last; grid has the last letter first."""
    before = np.full(len(grid), size, np.uint64)
    for back in range(1, size):
        before = mixed(before ^ (grid[:, back] * np.uint64(0x9E3779B97F4A7C15)))
    return mixed(before + grid[:, 0]), before


class LetterModel:
    """Probabilities that fall back from longer to shorter runs, for one or more classes (columns).

    ``levels`` has, from one letter up, the sorted hashes of known runs with
    their own share of the probability, and the sorted hashes of known
    contexts with the share that they leave to the level below.
    """

    order: int
    letters: int  # that can come next
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def chances(self, grid: np.ndarray) -> np.ndarray:
        """The probability of each run's last letter after the others, in each class."""
        chance = np.full((len(grid), self.levels[0][1].shape[1] if self.levels else 1), 1 / self.letters)
        for size, (keys, own, contexts, left) in enumerate(self.levels, 1):
            if not len(keys):
                continue
            run, before = hashes(grid, size)
            at, behind = positions(keys, run), positions(contexts, before)
            chance = np.where(behind[:, None] >= 0, left[behind], 1.0) * chance + np.where(at[:, None] >= 0, own[at], 0.0)
        return chance

    def scores(self, texts: list[str], given: int | np.ndarray = 1) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each text (rows) in each class after its first ``given`` letters, and its size."""
        codes, sizes = symbols(texts)
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(codes)) - np.repeat(first, sizes)
        guessed = np.flatnonzero(place >= np.repeat(np.broadcast_to(given, len(texts)), sizes))
        grid = np.zeros((len(guessed), self.order), np.uint64)
        for back in range(self.order):
            grid[:, back] = np.where(place[guessed] >= back, codes[np.maximum(guessed - back, 0)], 0)
        logs, of = np.log10(self.chances(grid)), np.repeat(np.arange(len(texts)), sizes)[guessed]
        return np.column_stack([np.bincount(of, x, len(texts)) for x in logs.T]), sizes


class WordCache:
    """Values of the words that a task has met, so that each is worked out once; it starts anew beyond ``most`` words."""

    def __init__(self, work, most: int = 1 << 19):
        self.work, self.most, self.keys, self.values = work, most, np.zeros(0, np.uint64), None

    def __call__(self, found: Words) -> np.ndarray:
        """A row of values for each word of a slice."""
        keys, first, back = np.unique(found.hashes, return_index=True, return_inverse=True)
        new = positions(self.keys, keys) < 0
        if new.any() or self.values is None:
            values = self.work(found.texts(first[new]))
            if self.values is None or len(self.keys) > self.most:
                new[:] = True
                self.keys, self.values = keys, self.work(found.texts(first))
            else:
                every = np.concatenate([self.keys, keys[new]])
                order = np.argsort(every, kind="stable")
                self.keys, self.values = every[order], np.concatenate([self.values, values])[order]
        return self.values[np.searchsorted(self.keys, keys)][back]
