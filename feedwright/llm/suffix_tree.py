"""How probable each document's text is, by a probabilistic suffix tree over letters and by plain word counts.

The tree's states are contexts of varying length: the letters before, which
may reach back into the word before. A context is a candidate if it is
frequent enough, and it becomes a state if what follows it differs enough
from what follows its longest shorter state. Each state's next-letter
probabilities are smoothed with those of the state above it, and a letter is
scored in the longest state that ends where it stands.

A word's first two letters depend on how the word before ended, the others
only on the word itself. So tasks score each different joint of two words and
each different word once. The states of joints and of words are held apart.

Above the tree's states stands the whole word: a token's probability is its share
of all tokens, less a discount, and what the discounts free is given out by the
tree, letter by letter. Words that training never saw have no share, so their
letters alone decide, and the probabilities of all possible words add up to one.
New words resemble rare ones, so inside words the tree learns from each different
word once.

The longest states are the whole word before. It is a state only if some token
follows it so much more often than anywhere that a divergence test keeps it: what
the texts gain by it must be more than half the logarithm of the number of tokens,
the usual price of one more value in a model. These followers get their share of what follows the state, less the discount;
the rest is given out as it is without the state. However many states the texts
have, they stay in tables. Each task holds the most frequent words and followers,
at most ``most`` of each, and a filter of fixed size that tells which other pairs
of words may be kept. Only these pairs, and rare words, are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.letters import LetterModel, WordCache, grouped, hashes, run_grid
from feedwright.llm.tables import fold, table, written
from feedwright.llm.textarrays import Words, by_slice, mixed, positions, words

#: What a state of letters must gain over the one above it, in nats over all that follows it.
LEAST_GAIN = 10.0
#: Bits of the filter that every task holds, as a power of two.
FILTER_BITS = 27
#: The number of a text's end. It also stands before a text's first word.
END = 0
#: Bytes of text whose pairs of words are counted at a time.
PAIR_SLICE = 8 << 20


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, hash, n): how often each word is in the texts, A to Z in lower case."""

    def count(_: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = words([t.lower() for t in texts])
        keys, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
        return pa.record_batch([pa.array(found.texts(first), pa.binary()).cast(pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["word", "hash", "n"])

    return documents.select("text").mapInArrow(by_slice(count), "word string, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n"))


def _level(n: str = "n") -> Column:
    """A count's place on a scale with four steps for each doubling."""
    return F.floor(F.log2(n) * 4).cast("int")


def most_frequent(counts: DataFrame, most: int) -> Column:
    """True for the rows with the largest counts ``n``: all from some count up, and at most ``most`` rows."""
    first = 0
    for level, size in sorted(counts.groupBy(_level()).agg(F.count("*")).collect(), reverse=True):
        most -= size
        if most < 0:
            first = level + 1
            break
    return _level() >= first


def numbers(keys: np.ndarray, found: Words) -> np.ndarray:
    """The number of each word: frequent words, whose sorted hashes are ``keys``, count from 1; all others have their hash."""
    at = positions(keys, found.hashes)
    return np.where(at >= 0, at + 1, found.hashes.view(np.int64))


def in_turn(found: Words, token: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word and every text's end: the token before, the token, the text, and whether it is a word."""
    of = np.concatenate([found.text, np.arange(texts)])
    order = np.argsort(of, kind="stable")
    token = np.concatenate([token, np.full(texts, END)])[order]
    return np.concatenate([[END], token[:-1]]), token, of[order], order < len(found.text)


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mixed(mixed(before.view(np.uint64) + np.uint64(1)) + token.view(np.uint64))


def least_gain(total: int) -> float:
    """What a token's share after a word must gain over its share anywhere, in nats, for a corpus of ``total`` tokens."""
    return log(max(total, 1)) / 2


def likely_pairs(documents: DataFrame, frequent: Broadcast, total: int) -> DataFrame:
    """(before, token, n): how often each token follows each other one, without pairs of ``frequent`` ones that fail the divergence test."""

    def count(_: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = words([t.lower() for t in texts])
        before, token, _, _ = in_turn(found, numbers(frequent.value[0], found), len(texts))
        _, first, n = np.unique(pair_keys(before, token), return_index=True, return_counts=True)
        return pa.record_batch([pa.array(before[first]), pa.array(token[first]), pa.array(n)], ["before", "token", "n"])

    def tested(batches):
        known = frequent.value[1]
        for batch in batches:
            before, token, n = (c.to_numpy() for c in batch.columns)
            passed = ~((before >= 0) & (before < len(known)) & (token >= 0) & (token < len(known)))
            at = np.flatnonzero(~passed)
            passed[at] = n[at] * np.log(n[at] / known[before[at]] * total / known[token[at]]) >= least_gain(total)
            yield batch.filter(pa.array(passed))

    kind = "before long, token long, n long"
    pairs = documents.select("text").mapInArrow(by_slice(count, most=PAIR_SLICE), kind)
    return pairs.groupBy("before", "token").agg(F.sum("n").alias("n")).mapInArrow(tested, kind)


def looked_up(rows: DataFrame, column: str, values: DataFrame, frequent: int, how: str = "inner") -> DataFrame:
    """The rows with what ``values`` has for their ``column``; its rows for the ``frequent`` first numbers go to every task."""
    often = F.col(column).between(0, frequent)
    return rows.where(often).join(F.broadcast(values.where(often)), column, how).unionByName(rows.where(~often).join(values.where(~often), column, how))


def word_states(pairs: DataFrame, counts: DataFrame, frequent: int, total: int, discount: float) -> tuple[DataFrame, DataFrame]:
    """The states among whole words, and their followers.

    ``pairs`` has (before, token, n), ``counts`` (token, n). Returns (token, left) with the share of what follows a
    state that isn't given to its own followers, and (before, token, n, weight) with a follower's share over ``left``.
    """
    before = counts.select(F.col("token").alias("before"), F.col("n").alias("n_before"))
    both = looked_up(looked_up(pairs, "before", before, frequent), "token", counts.withColumnRenamed("n", "n_token"), frequent)
    gain = F.col("n") * F.log(F.col("n") / F.col("n_before") * total / F.col("n_token"))
    own = (F.col("n") - discount) / F.col("n_before")
    kept = written(both.where(gain >= least_gain(total)).select("before", "token", "n", own.alias("own")), "followers")
    left = written(kept.groupBy("before").agg((1 - F.sum("own")).alias("left")), "word-states")
    followers = looked_up(kept, "before", left, frequent).select("before", "token", "n", (F.col("own") / F.col("left")).alias("weight"))
    return left.withColumnRenamed("before", "token"), written(followers, "weights")


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each key."""
    return keys >> np.uint64(64 - FILTER_BITS), keys & np.uint64((1 << FILTER_BITS) - 1)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A filter of fixed size that has the bits of all the pairs (before, token)."""

    def bits(batches):
        for batch in batches:
            places = np.concatenate(_places(pair_keys(*(batch.column(c).to_numpy() for c in ("before", "token")))))
            yield pa.record_batch([pa.array((places >> np.uint64(6)).view(np.int64)), pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = pairs.select("before", "token").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


class Joints:
    """Numbers for the joints of words: the last letters of a word, a space, and the first two letters of the next.

    A text starts and ends with a line break. A word of one letter has the
    space after it as its second.
    """

    def __init__(self):
        self.ends, self.starts = {"\n": 0}, {"\n": 0}
        self.cache = WordCache(self._parts)

    def _parts(self, found: list[bytes]) -> np.ndarray:
        texts = [w.decode("utf-8", "replace") for w in found]
        ends = [self.ends.setdefault(w[-3:], len(self.ends)) for w in texts]
        starts = [self.starts.setdefault(f"{w} "[:2], len(self.starts)) for w in texts]
        return np.column_stack([ends, starts]).astype(np.int64).reshape(-1, 2)

    def __call__(self, found: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The joint before each word and before each text's end, and which of them are before words."""
        of = np.concatenate([found.text, np.arange(texts)])
        order = np.argsort(of, kind="stable")
        parts = np.concatenate([self.cache(found), np.zeros((texts, 2), np.int64)])[order]
        before = np.concatenate([[0], parts[:-1, 0]])
        return (before << 32) | parts[:, 1], order < len(found.text)

    def read(self, joints: np.ndarray) -> list[str]:
        ends, starts = list(self.ends), list(self.starts)
        return [f"{ends[a]} {starts[b]}" for a, b in zip((joints >> 32).tolist(), (joints & 0xFFFFFFFF).tolist(), strict=True)]


def given(joint: str) -> int:
    """How many letters of a joint are there before those that are guessed: all but two, or one before a text's end."""
    return len(joint) - (1 if joint[-1] == "\n" else 2)


def word_runs(counts: DataFrame, depth: int) -> DataFrame:
    """(run, n) of the letters of all different words from the third on, each with up to ``depth`` letters before it."""

    def runs(batches):
        for batch in batches:
            found = Counter()
            for word in batch.column("word").to_pylist():
                s = f" {word} "
                found.update(s[max(0, i - depth) : i + 1] for i in range(3, len(s)))
            yield _runs(found)

    return counts.select("word").mapInArrow(runs, "run string, n long")


def joint_runs(documents: DataFrame, depth: int) -> DataFrame:
    """(run, n) of the first two letters of all words and of all texts' ends, each with what is before it."""

    def runs(batches):
        joints = Joints()

        def work(_: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            keys, n = np.unique(joints(words([t.lower() for t in texts]), len(texts))[0], return_counts=True)
            found = Counter()
            for s, k in zip(joints.read(keys), n.tolist(), strict=True):
                for i in range(given(s), len(s)):
                    found[s[max(0, i - depth) : i + 1]] += k
            return _runs(found)

        return by_slice(work)(batches)

    return documents.select("text").mapInArrow(runs, "run string, n long")


def _runs(found: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["run", "n"])


def frequent_runs(runs: DataFrame, share: float) -> pa.Table:
    """(run, n) of all runs and their shorter endings whose context makes up at least ``share`` of all letters."""
    longest = written(runs.groupBy("run").agg(F.sum("n").alias("n")), "letter-runs")
    letters = longest.agg(F.sum("n")).first()[0] or 0
    ends = F.explode(F.sequence(F.lit(1), F.length("run"))).alias("size")
    every = longest.select("run", "n", ends).groupBy(F.expr("right(run, size)").alias("run")).agg(F.sum("n").alias("n"))
    follow = every.groupBy(F.expr("left(run, length(run) - 1)").alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("run", "n")).alias("runs")
    )
    return follow.where(F.col("total") >= share * letters).select(F.inline("runs")).toArrow()


class SuffixTree(LetterModel):
    """The states whose divergence from the state above them, times their count, is at least ``least`` (in nats)."""

    def __init__(self, found: pa.Table, depth: int, least: float = LEAST_GAIN):
        runs, n = found["run"].to_pylist(), found["n"].to_numpy()
        self.order, self.levels = depth + 1, []
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        self.letters = int((sizes == 1).sum()) + 1
        grid, n = run_grid(runs, self.order), n.astype(float)
        for size in range(1, self.order + 1):
            at = np.flatnonzero(sizes == size)
            if not len(at):
                break
            run, before = hashes(grid[at], size)
            contexts, sums, _ = grouped(before, np.column_stack([n[at], np.ones(len(at))]))
            state = np.searchsorted(contexts, before)
            left = sums[:, 1] / sums.sum(axis=1)
            own = n[at] / sums.sum(axis=1)[state]
            above = self.chances(grid[at])[:, 0]
            gain = np.bincount(state, n[at] * np.log((own + left[state] * above) / above), len(contexts))
            kept = (gain >= least) | (size == 1)
            order = np.argsort(run[kept[state]])
            self.levels.append((
                run[kept[state]][order], own[kept[state]][order, None].astype(np.float32),
                contexts[kept], left[kept, None].astype(np.float32),
            ))


@dataclass
class WordModel:
    """What scoring needs in every task.

    ``n`` and ``left`` have a value for a text's end and for each frequent word, by its number.
    """

    joints: SuffixTree
    tree: SuffixTree
    keys: np.ndarray
    n: np.ndarray
    left: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray
    others: np.ndarray
    total: int
    discount: float
    freed: float

    def word_values(self, found: list[bytes]) -> np.ndarray:
        """log10 probability of each word from its third letter on, its end included."""
        return self.tree.scores([f" {w.decode('utf-8', 'replace')} " for w in found], given=3)[0][:, 0]

    def followers(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each pair of tokens, and whether it must be looked up."""
        keys = pair_keys(before, token)
        at = positions(self.pairs, keys)
        a, b = (self.others[p >> np.uint64(6)] >> (p & np.uint64(63)) for p in _places(keys))
        known = np.append(self.weights, 0.0)[at]  # the last for all that aren't there
        return known, (at < 0) & ((a & b & np.uint64(1)) > 0)


def score_texts(documents: DataFrame, training: DataFrame, depth: int = 6, share: float = 1e-6, most: int = 1 << 18) -> DataFrame:
    """Scores every row of ``documents`` (doc_id, text) with what ``training`` (text) teaches.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. A
    text's tokens are its words, in which A to Z count as a to z, and one end.
    ``base_score`` is the sum of log10((c + 1) / (train_tokens + kinds + 1)),
    where c is the token's count in training and kinds the number of different
    tokens there. ``score`` is the model's log10 probability of the text.
    ``share`` is the least share of all letters that makes a context of letters
    a candidate. ``most`` bounds what a task holds of words and of followers; the
    others are joined, with the same result. Null texts count as empty ones,
    which have their end alone; repeated rows are scored each. With nothing to
    learn from, all letters are as likely.
    """
    context = documents.sparkSession.sparkContext
    counts = written(word_counts(training), "word-counts")
    ends = training.count()
    total, kinds, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total, kinds = total + ends, kinds + (ends > 0)
    discount = (once + 1) / (once + 2 * twice + 2)  # what words seen once lack in new text, by those seen twice
    freed = discount * kinds / total if total else 1.0

    trees = [SuffixTree(frequent_runs(runs, share), depth) for runs in (joint_runs(training, depth), word_runs(counts, depth))]

    often = most_frequent(counts, most)
    held = counts.where(often).select("hash", "n").toArrow()
    hashed = held["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashed)
    keys, n = hashed[order], np.concatenate([[ends], held["n"].to_numpy()[order]])
    rare = counts.where(~often).select(F.col("hash").alias("token"), "n")
    numbered = written(documents.sparkSession.createDataFrame(pa.table({"token": np.arange(len(n)), "n": n})).unionByName(rare), "word-numbers")
    pairs = written(likely_pairs(training, context.broadcast((keys, n)), total), "word-pairs")
    left, followers = word_states(pairs, numbered, len(keys), total, discount)
    first = most_frequent(followers, most)
    top = followers.where(first).toArrow()
    pair = pair_keys(top["before"].to_numpy(), top["token"].to_numpy())
    by_key = np.argsort(pair)
    lefts, some = np.ones(len(n)), left.where(F.col("token").between(0, len(keys))).toArrow()
    lefts[some["token"].to_numpy()] = some["left"].to_numpy()
    followers = followers.where(~first)
    model = context.broadcast(WordModel(
        *trees, keys, n, lefts, pair[by_key], top["weight"].to_numpy()[by_key], pair_filter(followers), total, discount, freed,
    ))

    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        lambda batches: _scored(batches, model.value),
        f"row long, doc_id {kind}, n_tokens long, n_known long, base double, score double, before long, token long, chance float, known float",
    )
    parts = written(parts, "text-scores")
    more = parts.where("token is not null").select("row", "before", "token", "chance", "known")
    is_often = F.col("token").between(0, len(keys))
    # A long unseen word's probability may be too small for a number, its logarithm never is.
    chance = F.when(F.col("n").isNull(), F.col("chance") + log10(freed)).otherwise(
        F.log10((F.col("n") - discount) / float(max(total, 1)) + freed * F.pow(F.lit(10.0), "chance"))
    )
    looked = more.where(~is_often).join(rare.join(left, "token", "left"), "token", "left").withColumn("chance", chance)
    more = looked.unionByName(more.where(is_often), allowMissingColumns=True).join(followers.drop("n"), ["before", "token"], "left")
    weight = F.coalesce("weight", "known")
    score = F.when(weight > 0, F.log10(weight + F.pow(F.lit(10.0), "chance"))).otherwise(F.col("chance")) + F.log10(F.coalesce("left", F.lit(1.0)))
    more = more.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"), F.sum(score).alias("more_score"))
    scored = parts.where("token is null").select("row", "doc_id", "n_tokens", "n_known", "base", "score").join(more, "row", "left")
    return scored.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def _scored(batches, model: WordModel):
    """A row for each text, and one for each of its tokens that is a rare word or may follow a state that isn't held here.

    ``chance`` is the log10 probability of the token anywhere, or, for rare words, what the tree gives.
    ``before`` is there only if the pair must be looked up; else ``known`` is its weight.
    """
    cache = WordCache(model.word_values)
    joints = Joints()

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = words([t.lower() for t in texts])
        before, token, of, inner = in_turn(found, numbers(model.keys, found), len(texts))
        keys, back = np.unique(joints(found, len(texts))[0], return_inverse=True)
        read = joints.read(keys)
        chance = model.joints.scores(read, given=np.array([given(s) for s in read]))[0][:, 0][back]
        chance[inner] += cache(found)
        often = (token >= 0) & (token < len(model.n))
        n = model.n[token[often]]
        chance[often] = np.log10(np.maximum(n - model.discount, 0) / max(model.total, 1) + model.freed * 10 ** chance[often])
        weight, open_ = model.followers(before, token)
        done, rest = often & ~open_, np.flatnonzero(~often | open_)
        score = np.bincount(of[done], np.where(weight[done] > 0, np.log10(weight[done] + 10 ** chance[done]), chance[done]), len(texts))
        # Each word leaves a share to what follows; so does the end before the text, for which the text's own end stands here.
        score += np.bincount(of[often], np.log10(model.left[token[often]]), len(texts))
        own = [
            batch.column("row"), batch.column("doc_id"), pa.array(np.bincount(of, minlength=len(texts))),
            pa.array(np.bincount(of[often][n > 0], minlength=len(texts))), pa.array(np.bincount(of[often], np.log10(n + 1.0), len(texts))), pa.array(score),
            *(pa.nulls(len(texts), kind) for kind in (pa.int64(), pa.int64(), pa.float32(), pa.float32())),
        ]
        more = [
            pa.array(batch.column("row").to_numpy(zero_copy_only=False)[of[rest]]), *(pa.nulls(len(rest), x.type) for x in own[1:6]),
            pa.array(before[rest], mask=~open_[rest]), pa.array(token[rest]), pa.array(chance[rest].astype(np.float32)), pa.array(weight[rest].astype(np.float32)),
        ]
        names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "before", "token", "chance", "known"]
        return pa.record_batch([pa.concat_arrays(x) for x in zip(own, more, strict=True)], names)

    return by_slice(work)(batches)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both scores of every document; one document in seven is held out from learning."""
    documents = table(spark, source_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
