"""How likely each document is toxic, from two class-conditional Kneser-Ney models.

One character model is learned from documents marked toxic, one from
ordinary ones; their lowest order shares the counts of both classes, so rare
expressions cost the same in either. A word's evidence is the difference of
its two log-likelihoods. A document is judged by that difference for each
word, over the whole text and over the passage where it is greatest, so that
a long text does not thin out what it says in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.kneser_ney import KneserNey, logistic, lower_words, read, run_counts
from feedwright.llm.language import first_rows
from feedwright.llm.letters import WordCache
from feedwright.llm.tables import fold, table
from feedwright.llm.textarrays import by_slice

PASSAGE = 32  # words


class ToxicityModel:
    def __init__(self, model: KneserNey | None):
        self.model, self.weights = model, np.zeros(4)

    def word_values(self, found: list[bytes]) -> np.ndarray:
        logs, _ = self.model.scores([read(w) for w in found])
        return logs[:, 1] - logs[:, 0]

    def features(self, texts: list[bytes], cache: WordCache) -> np.ndarray:
        """For each text: the evidence for each word in all, and in its first and second passage by evidence."""
        found = lower_words(texts)
        out = np.zeros((len(texts), 3))
        if not len(found.text):
            return out
        evidence = cache(found)
        sizes = np.bincount(found.text, minlength=len(texts))
        out[:, 0] = np.bincount(found.text, evidence, len(texts)) / np.maximum(sizes, 1)
        place = np.arange(len(found.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.flatnonzero(place % PASSAGE == 0)
        passages = np.add.reduceat(np.maximum(evidence, 0), starts) / PASSAGE
        of = found.text[starts]
        order = np.lexsort((-passages, of))
        first = np.searchsorted(of[order], np.arange(len(texts)))
        for k in (0, 1):
            at = np.minimum(first + k, len(of) - 1)
            out[:, 1 + k] = np.where(of[order][at] == np.arange(len(texts)), passages[order][at], 0)
        return out

    def chance(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 8000, order: int = 5, shared: int = 1) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``per_class`` documents of either class are learned from, a
    quarter of them for the weights of the evidence. A document that is
    labelled more than once is toxic if any label says so; null labels and
    texts are left out. Without documents of both classes every score is 0.
    """
    spark = documents.sparkSession
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    picked = first_rows(marked, "label", per_class)
    rows = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
    counts = run_counts(rows.where("place % 4 != 0"), order).toArrow()
    label = counts["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return ToxicityModel(None)
    model = ToxicityModel(KneserNey(label, counts["run"].to_pylist(), counts["n"].to_numpy(), 2, order, shared=shared))
    sent = spark.sparkContext.broadcast(model)

    def measure(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = sent.value.features(texts, WordCache(sent.value.word_values))
        return pa.record_batch([*map(pa.array, found.T), batch.column("label").cast(pa.int32())], ["a", "b", "c", "label"])

    seen = rows.where("place % 4 = 0").select("text", "label").mapInArrow(by_slice(measure), "a double, b double, c double, label int").toArrow()
    known = marked.groupBy("label").count().collect()
    total = {r["label"]: r["count"] for r in known}
    y = seen["label"].to_numpy()
    if len(np.unique(y)) == 2:
        model.weights = logistic(np.column_stack([seen[k].to_numpy() for k in "abc"]), y)
        # The classes were drawn evenly; the constant moves to the share that toxic documents have.
        model.weights[-1] += np.log(total[1] / total[0]) - np.log((y == 1).sum() / (y == 0).sum())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``documents`` (doc_id, text): the probability that it is toxic.

    Null and empty texts are scored as texts without evidence. Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches):
        model = shared.value
        cache = WordCache(model.word_values) if model.model else None

        def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            chance = model.chance(model.features(texts, cache)) if model.model else np.zeros(len(texts))
            return pa.record_batch([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

        return by_slice(work)(batches)

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; one document in four is held out from learning. From 0.3 on it counts as toxic."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = learn_toxicity(documents, labels.where(fold("doc_id", 4) != 2))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
