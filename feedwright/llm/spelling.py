"""Groups the spellings of a word: rare forms that differ by one letter from a much more frequent word.

The words of all texts are counted, and every word is written in a small
alphabet: letters share a few symbols. Two words that differ by one letter
then have short forms that differ by at most one symbol. So all short forms
within one edit of a word's own are looked up among the short forms of the
whole vocabulary, and what is found is compared letter by letter.

The shorter the words, the more symbols tell them apart, so that no short form
has many words. A broadcast vocabulary is bounded in size; a larger one is
joined by a shuffle on the short forms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.tables import written
from feedwright.llm.textarrays import mixed, powers
from feedwright.operators.relational import bounded_broadcast

#: Words of so many letters at least, found so often at least, take part.
SHORTEST, LEAST = 6, 5
#: A spelling belongs to a word that is at least so many times as frequent.
TIMES = 5
#: A task passes its counts on when it holds so many different words, or words of so many letters in all.
HELD_WORDS, HELD_LETTERS = 200_000, 16 << 20
#: Codes that are worked out at once.
CODES = 1 << 20


def _is_letter(code: int) -> bool:
    return 65 <= code <= 90 or 97 <= code <= 122 or code >= 0xC0


#: For texts in Latin-1: A to Z in lower case, other letters as they are, and a space for anything else.
LETTERS = bytes((c + 32 if 65 <= c <= 90 else c) if _is_letter(c) else 32 for c in range(256))


def letters_only(text: str | None) -> bytes:
    """One byte for each character: letters up to U+00FF, A to Z in lower case, and spaces for all others."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def word_counts(documents: DataFrame, column: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n) for the runs of letters (A-Z, a-z, U+00C0 to U+00FF) in all texts; null and empty texts have none."""

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        size = 0
        for batch in batches:
            for text in batch.column(0):
                found = letters_only(text.as_py())
                held.update(w for w in found.split() if len(w) >= shortest)
                size += len(found) if len(found) > 1 << 16 else 0
                if len(held) >= HELD_WORDS or size >= HELD_LETTERS:
                    yield rows(held)
                    held, size = Counter(), 0
        yield rows(held)

    found = documents.select(F.col(column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def symbols(size: int) -> int:
    """How many symbols the short form of a word with ``size`` letters is made of."""
    return 16 if size < 8 else 8 if size < 12 else 4 if size < 32 else 2


def _terms(letters: np.ndarray, size: int) -> np.ndarray:
    """The letters' symbols, from 1, in the alphabet for words of ``size`` letters."""
    return (mixed(np.arange(1, 257, dtype=np.uint64)) % np.uint64(symbols(size)) + np.uint64(1))[letters]


def own_codes(letters: np.ndarray) -> np.ndarray:
    """The code of each word's short form; ``letters`` has a row for each word, all of the same length."""
    size = letters.shape[1]
    return mixed((_terms(letters, size) * powers(size)).sum(axis=1, dtype=np.uint64))


def near_codes(letters: np.ndarray) -> np.ndarray:
    """The codes of all short forms within one edit of each word's own, repeats included."""
    count, size = letters.shape
    power = powers(size + 2)
    none = np.zeros((count, 1), np.uint64)

    def before(terms: np.ndarray) -> np.ndarray:  # of the letters before each place, the end included
        return np.concatenate([none, np.cumsum(terms * power[:size], axis=1, dtype=np.uint64)], axis=1)

    def after(terms: np.ndarray, step: np.ndarray) -> np.ndarray:  # of the letters from each place on
        sums = np.cumsum((terms * step)[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
        return np.concatenate([sums, none], axis=1)

    out = []
    if size > 1:
        terms = _terms(letters, size - 1)
        out.append(before(terms)[:, :-1] + after(terms, np.concatenate([power[:1], power[: size - 1]]))[:, 1:])
    terms, new = _terms(letters, size), np.arange(1, symbols(size) + 1, dtype=np.uint64)
    gap = before(terms)[:, :-1] + after(terms, power[:size])[:, 1:]
    out.append((gap[:, :, None] + power[:size, None] * new).reshape(count, -1))
    terms, new = _terms(letters, size + 1), np.arange(1, symbols(size + 1) + 1, dtype=np.uint64)
    gap = before(terms) + after(terms, power[1 : size + 1])
    out.append((gap[:, :, None] + power[: size + 1, None] * new).reshape(count, -1))
    return mixed(np.concatenate(out, axis=1))


def short_forms(words: DataFrame) -> DataFrame:
    """The rows (word, n) with ``own``, the code of the word's short form, and ``near``, those within one edit of it."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            sizes = np.array([len(w) for w in texts])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                step = max(1, CODES // (size * 2 * symbols(size)))
                for start in range(0, len(rows), step):
                    at = rows[start : start + step]
                    letters = np.frombuffer(b"".join([texts[i] for i in at]), np.uint8).reshape(len(at), size)
                    near = np.sort(near_codes(letters), axis=1)
                    new = np.ones(near.shape, bool)
                    new[:, 1:] = near[:, 1:] != near[:, :-1]
                    ends = np.concatenate([[0], np.cumsum(new.sum(axis=1))]).astype(np.int32)
                    found = pa.ListArray.from_arrays(pa.array(ends), pa.array(near[new].view(np.int64)))
                    taken = batch.take(pa.array(at))
                    yield pa.record_batch([taken.column("word"), taken.column("n"), pa.array(own_codes(letters).view(np.int64)), found], ["word", "n", "own", "near"])

    return words.select("word", "n").mapInArrow(work, "word string, n long, own long, near array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all ordered pairs of words that differ by one letter added, left out or replaced."""
    forms = written(short_forms(words), "short-forms")
    others = bounded_broadcast(forms.select(F.col("own").alias("code"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    wanted = forms.select("word", "n", F.explode("near").alias("code"))
    return wanted.join(others, "code").where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the rows (word, form): the word that the forms lead to in the end.

    Forms must not lead back to where they began. Every round doubles the steps that a word has taken.
    """
    paths = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-paths")
    while not paths.where("moved").isEmpty():
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = paths.join(further, "root", "left")
        paths = written(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-paths")
    return paths.select("word", "root")


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words`` (word, n), which has each word once.

    ``n_near`` counts the words that differ by one letter. ``form`` is the most
    frequent of them (of equally frequent ones the first by code point), if it
    is at least ``times`` (two or more) as frequent as the word, and ``form_n``
    its count; else both are null. ``root`` is where the forms lead in the end,
    or the word itself. An empty table gives an empty table.
    """
    words = written(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    takes = -F.col("best.rank") >= times * F.col("n")
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("best.form")).alias("form"), F.when(takes, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
