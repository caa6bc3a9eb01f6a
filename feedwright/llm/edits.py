"""Edit distances of many pairs of texts at once, as numpy arrays.

A column of the usual table of distances is held as bits: where it rises and where
it falls from one letter of the first text to the next. All pairs take their next
letter of the second text together, and 64 rows of the table take a few operations.
"""

from __future__ import annotations

import numpy as np

#: Pairs that are measured together, and what their table of letters has at most.
PAIRS, CELLS = 2048, 1 << 21
ONE, TOP = np.uint64(1), np.uint64(63)


def edit_distances(texts: list[str], others: list[str]) -> np.ndarray:
    """The fewest letters to add, leave out or replace that turn each text into the other one in its place."""
    out = np.zeros(len(texts), np.int64)
    if not texts:
        return out
    points = np.frombuffer("".join([*texts, *others]).encode("utf-32-le"), "<u4")
    seen = np.zeros(int(points.max(initial=0)) + 1, bool)
    seen[points] = True
    letters = int(seen.sum())
    codes = (np.cumsum(seen) - 1)[points]
    sizes = np.fromiter(map(len, [*texts, *others]), np.int64, 2 * len(texts))
    first = np.cumsum(sizes) - sizes
    order, start = np.argsort(-sizes[: len(texts)], kind="stable"), 0
    while start < len(order):
        blocks = max(1, -(-int(sizes[order[start]]) // 64))
        at = order[start : start + min(PAIRS, max(1, CELLS // (blocks * max(letters, 1))))]
        start += len(at)
        at = at[np.argsort(-sizes[at + len(texts)], kind="stable")]
        out[at] = _measured(codes, letters, blocks, first[at], sizes[at], first[at + len(texts)], sizes[at + len(texts)])
    return out


def _measured(codes: np.ndarray, letters: int, blocks: int, first: np.ndarray, size: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The distances for texts of at most ``64 * blocks`` letters; the longest of the other texts come first."""
    n = len(first)
    pair = np.repeat(np.arange(n), size)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    where = np.zeros(blocks * n * letters, np.uint64)  # for each block, pair and letter, the places that have the letter
    np.add.at(where, ((place >> 6) * n + pair) * letters + codes[first[pair] + place], ONE << (place & 63).astype(np.uint64))
    where = where.reshape(blocks, -1)
    rise, fall = np.full((blocks, n), ~np.uint64(0)), np.zeros((blocks, n), np.uint64)
    base = np.arange(n) * letters
    going = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")  # pairs with a letter at each place
    for k, m in enumerate(going.tolist()):
        letter = base[:m] + codes[start[:m] + k]
        up, down = ONE, np.uint64(0)  # how the row above changes with this letter
        for same, r, f in zip(where, rise[:, :m], fall[:, :m], strict=True):
            equal = same[letter]
            level = equal | f
            equal |= down
            across = (((equal & r) + r) ^ r) | equal
            plus, minus = f | ~(across | r), r & across
            above, below = (plus << ONE) | up, (minus << ONE) | down
            up, down = plus >> TOP, minus >> TOP
            r[:] = below | ~(level | above)
            f[:] = above & level
    rows = np.clip(size - 64 * np.arange(blocks)[:, None], 0, 64)
    own = np.where(rows == 64, ~np.uint64(0), (ONE << (rows & 63).astype(np.uint64)) - ONE)
    return length + np.bitwise_count(rise & own).sum(axis=0, dtype=np.int64) - np.bitwise_count(fall & own).sum(axis=0, dtype=np.int64)
