"""The language of each document, by the character model that is least surprised by it.

For every language an interpolated Kneser-Ney character model is learned from
labelled documents. A document goes to the language with the lowest
cross-entropy for each letter. How far that language leads is turned into a
probability that was calibrated on labelled documents the models have not
seen; below the calibrated limit a prediction counts as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.kneser_ney import KneserNey, logistic, lower_words, read, run_counts
from feedwright.llm.letters import WordCache
from feedwright.llm.tables import fold, table
from feedwright.llm.textarrays import by_slice

UNKNOWN = "und"


def first_rows(rows: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, label, place) of at most ``most`` rows of each label, in an order that only the id decides.

    Rows are counted by ranges of that order first; only those of the ranges in front are sorted, however many a label has.
    """
    spot = F.xxhash64("doc_id")
    rows = rows.select("doc_id", label, F.shiftright(spot, 48).alias("range")).where(F.col("doc_id").isNotNull())
    earlier = Window.partitionBy(label).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(label, "range").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    front = ranges.where(F.col("before") < most).select(label, "range")  # at most ``most`` for each label
    place = F.row_number().over(Window.partitionBy(label).orderBy(spot, "doc_id"))
    return rows.join(F.broadcast(front), [label, "range"]).select("doc_id", label, place.alias("place")).where(F.col("place") <= most)


class LanguageModels:
    """The models with what was calibrated: weights of the lead, and the least probability of an accepted prediction."""

    def __init__(self, names: list[str], model: KneserNey | None):
        self.names, self.model, self.weights, self.least = names, model, np.array([4.0, 0.0]), 0.5

    def entropies(self, texts: list[bytes], cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy for each letter, of each text (rows) in each language (columns); and the letters in each text."""
        found = lower_words(texts)
        values = cache(found)
        sums = np.column_stack([np.bincount(found.text, values[:, k], len(texts)) for k in range(values.shape[1])])
        return -sums[:, 1:-1] / np.maximum(sums[:, :1], 1), sums[:, -1]

    def word_values(self, found: list[bytes]) -> np.ndarray:
        """For each word: its size with its end, log10 probabilities, and its letters."""
        logs, sizes = self.model.scores([read(w) for w in found])
        letters = [sum(map(str.isalpha, w.decode("utf-8", "replace"))) for w in found]
        return np.column_stack([sizes - 1, logs, letters])

    @staticmethod
    def lead(entropies: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """How far the best language leads the next, for each letter, growing with the root of the text's size."""
        if entropies.shape[1] < 2:
            return np.full(len(entropies), 5.0)
        two = np.partition(entropies, 1, axis=1)[:, :2]
        return (two[:, 1] - two[:, 0]) * np.sqrt(np.minimum(letters, 1000))

    def chance(self, lead: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] * lead + self.weights[1], -30, 30)))


def learn_languages(documents: DataFrame, per_language: int = 2000, order: int = 5, precision: float = 0.99) -> LanguageModels:
    """Models of the languages in ``documents`` (doc_id, text, lang); rows without lang or text are left out.

    At most ``per_language`` documents of a language are learned from, a
    fifth of them for the calibration. ``precision`` is the share of right
    predictions that accepted ones reach there.
    """
    spark = documents.sparkSession
    picked = first_rows(documents.where(F.col("lang").isNotNull()), "lang", per_language)
    names = sorted(r[0] for r in picked.select("lang").distinct().collect())
    if not names:
        return LanguageModels([], None)
    codes = spark.createDataFrame(list(enumerate(names)), "label int, lang string")
    rows = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(picked.join(codes, "lang").select("doc_id", "label", "place")), "doc_id"
    )
    counts = run_counts(rows.where("place % 5 != 0"), order).toArrow()
    if not len(counts):
        return LanguageModels([], None)
    models = LanguageModels(names, KneserNey(
        counts["label"].to_numpy(), counts["run"].to_pylist(), counts["n"].to_numpy(), len(names), order))
    shared = spark.sparkContext.broadcast(models)

    def measure(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        entropies, letters = shared.value.entropies(texts, WordCache(shared.value.word_values))
        right = entropies.argmin(axis=1) == batch.column("label").to_numpy(zero_copy_only=False)
        return pa.record_batch([pa.array(shared.value.lead(entropies, letters)), pa.array(right.astype(float))], ["lead", "hit"])

    seen = rows.where("place % 5 = 0").select("text", "label").mapInArrow(by_slice(measure), "lead double, hit double").toArrow()
    lead, right = seen["lead"].to_numpy(), seen["hit"].to_numpy()
    if len(lead):
        models.weights = logistic(lead[:, None], right)
        best = np.argsort(-lead)
        good = np.flatnonzero(np.cumsum(right[best]) >= precision * np.arange(1, len(best) + 1))
        models.least = float(models.chance(lead[best][good[-1:]])[0]) if len(good) else 1.0
    return models


def detect_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, accepted, cross_entropy) of every row of ``documents`` (doc_id, text).

    ``und`` with score 0 stands for texts that are null or have no letter,
    and for every text when nothing was learned. Languages that tie go to the
    first by name. Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches):
        models = shared.value
        cache = WordCache(models.word_values) if models.model else None

        def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            names, chance, entropy = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.full(len(texts), np.nan)
            if models.model:
                entropies, letters = models.entropies(texts, cache)
                known = letters > 0
                names[known] = np.array(models.names, object)[entropies.argmin(axis=1)][known]
                chance[known] = models.chance(models.lead(entropies, letters))[known]
                entropy[known] = entropies.min(axis=1)[known]
            return pa.record_batch(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(chance), pa.array((chance >= models.least) & (names != UNKNOWN)), pa.array(entropy, from_pandas=True)],
                ["doc_id", "lang_pred", "score", "accepted", "cross_entropy"],
            )

        return by_slice(work)(batches)

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, lang_pred string, score double, accepted boolean, cross_entropy double"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; one document in four is held out from learning."""
    documents = table(spark, source_dir, "documents")
    models = learn_languages(documents.where(fold("doc_id", 4) != 2))
    found = detect_languages(documents, models)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted", "cross_entropy")
