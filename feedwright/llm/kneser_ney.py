"""Interpolated Kneser-Ney character models of several classes at once, kept in sorted hash arrays.

A word is scored letter by letter from its start, each letter after the few
letters before it, and then its end. Counts of the longest letter runs come
from Spark, summed for each class; the shorter orders follow from them as
Kneser-Ney continuation counts, i.e. in how many different surroundings a
run was seen. All classes share one array of run hashes for each order, so
a single search finds the counts of every class.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.letters import LetterModel, grouped, hashes, run_grid
from feedwright.llm.textarrays import Words, by_slice, words

#: Letters are ASCII letters and everything beyond ASCII; all other bytes part words.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[ord("A") : ord("Z") + 1] = NOT_LETTERS[ord("a") : ord("z") + 1] = NOT_LETTERS[128:] = False


def lower_words(texts: list[bytes]) -> Words:
    """Words of letters only; A to Z in lower case, other letters as they are."""
    return words([t.lower() for t in texts], NOT_LETTERS)


def read(word: bytes) -> str:
    """A word in lower case, with the spaces that mark its start and end."""
    return f" {word.decode('utf-8', 'replace').lower()} "


def run_counts(rows: DataFrame, order: int) -> DataFrame:
    """(label, run, n) of the letter runs in ``rows`` (text, label int): each letter with up to order - 1 before it."""

    def count(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found, labels = lower_words(texts), batch.column("label").to_numpy(zero_copy_only=False)
        totals: dict[int, Counter] = {}
        for label in np.unique(labels).tolist():
            at = np.flatnonzero(labels[found.text] == label)
            _, first, times = np.unique(found.hashes[at], return_index=True, return_counts=True)
            counter = totals.setdefault(label, Counter())
            for word, n in zip(found.texts(at[first]), times.tolist(), strict=True):
                s = read(word)
                for i in range(1, len(s)):
                    counter[s[max(0, i + 1 - order) : i + 1]] += n
        flat = [(label, run, n) for label, counter in totals.items() for run, n in counter.items()]
        label, run, n = zip(*flat, strict=True) if flat else ((), (), ())
        return pa.record_batch([pa.array(label, pa.int32()), pa.array(run, pa.string()), pa.array(n, pa.int64())], ["label", "run", "n"])

    return rows.select("text", "label").mapInArrow(by_slice(count), "label int, run string, n long").groupBy("label", "run").agg(F.sum("n").alias("n"))


class KneserNey(LetterModel):
    """Models of ``classes`` classes over runs of up to ``order`` letters.

    Orders up to ``shared`` take the counts of all classes together, so that
    what one class has hardly seen falls back to the same probability in each.
    """

    def __init__(self, label: np.ndarray, runs: list[str], n: np.ndarray, classes: int, order: int, shared: int = 0):
        self.order, self.levels = order, []
        grid = run_grid(runs, order)
        counts = np.zeros((len(runs), classes), np.float64)
        counts[np.arange(len(runs)), label] = n
        self.letters = len(np.unique(grid[:, 0])) + 1
        for size in range(order, 0, -1):
            run, before = hashes(grid, size)
            keys, totals, first = grouped(run, counts)
            grid, before = grid[first], before[first]
            used = np.repeat(totals.sum(axis=1, keepdims=True), classes, axis=1) if size <= shared else totals
            once, twice = (used == 1).sum(), (used == 2).sum()
            discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
            contexts, both, _ = grouped(before, np.hstack([used, used > 0]))
            sums, kinds = both[:, :classes], both[:, classes:]
            own = np.maximum(used - discount, 0) / np.maximum(sums[np.searchsorted(contexts, before)], 1)
            left = np.where(sums > 0, discount * kinds / np.maximum(sums, 1), 1.0)
            self.levels.append((keys, own.astype(np.float32), contexts, left.astype(np.float32)))
            counts = (totals > 0).astype(np.float64)
        self.levels.reverse()


def logistic(x: np.ndarray, y: np.ndarray, strength: float = 1e-3) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on a few columns, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + strength * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w = w - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
