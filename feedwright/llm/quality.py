"""Rules that tell junk from text, learned as a decision list from labelled documents.

A few statistics describe each text. Sequential covering builds one rule after
the other: a rule starts empty and takes the threshold that best separates
junk from text among the rows it still covers, until it covers no text or has
enough conditions. It is then cut back to what holds on rows kept apart for
that. A rule that is precise enough there joins the list, and the rows it
covers are set aside for the next one. The list becomes one conditional
expression that Spark evaluates for every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.tables import fold, table, text_words, written
from feedwright.operators.relational import fits_broadcast

#: What rules may test, by name.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def with_statistics(documents: DataFrame) -> DataFrame:
    """Adds the statistics of ``text``; null counts as empty.

    word_chars is the number of characters in words, n_symbols that of # * $ % &
    | < >, n_dup_lines the lines with a word that equal an earlier one,
    n_repeat_words the words in windows of three that occur more than once in
    the text. Windows are told apart by the 64 bits that a hash and the
    window's place share, which leaves 49 bits for the hash in a text of 30,000 words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.withColumns({"_words": text_words(), "_lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words"))),
    })
    words = F.col("_words")
    marked = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")),
    )
    rows = rows.withColumn("_marked", F.sort_array(marked))
    sorted_ = F.col("_marked")

    def window(x: Column) -> Column:
        return F.call_function("shiftrightunsigned", x, F.col("_bits"))

    twice = F.filter(sorted_, lambda x, i: F.coalesce(window(x) == window(F.get(sorted_, i + 1)), F.lit(False)) | F.coalesce(window(x) == window(F.get(sorted_, i - 1)), F.lit(False)))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(place)))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        places, start, lambda s, p: F.struct((p + 3).alias("end"), (s["n"] + F.least(F.lit(3).cast("long"), p + 3 - s["end"])).alias("n"))
    )
    return rows.withColumn("n_repeat_words", covered["n"]).drop("_words", "_lines", "_bits", "_marked")


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.cut if self.at_least else value < self.cut


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def keeps(rules: list[Rule]) -> Column:
    """The decision list: false for what any rule covers, true for the rest."""
    out = F
    for rule in rules:
        out = out.when(covers(rule), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.95, cuts: int = 12) -> list[Rule]:
    """Rules for junk from rows with the statistics, ``doc_id`` and ``quality`` (0 junk, 1 text; others are left out).

    ``precision`` is the share of junk that a rule's rows must have among those kept apart.
    """
    rows = written(
        labelled.where("quality in (0, 1)").select(*STATISTICS, (1 - F.col("quality")).alias("junk"), (fold("doc_id", 3) == 0).alias("apart")),
        "labelled-statistics",
    )
    shares = [k / cuts for k in range(1, cuts)]
    found = rows.groupBy("junk").agg(*(F.percentile_approx(F.expr(v), shares, 10_000).alias(k) for k, v in FEATURES.items())).collect()
    edges = {k: sorted({x for r in found for x in r[k] or ()}) for k in FEATURES}
    rules: list[Rule] = []
    while any(edges.values()) and len(rules) < most_rules:
        left = rows.where(keeps(rules))
        rule = _grow(left.where("not apart"), edges, most_conditions)
        rule = _prune(left.where("apart"), rule, precision) if rule else None
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, edges: dict[str, list[float]], most: int) -> Rule:
    rule: Rule = ()
    while len(rule) < most:
        tests = [Condition(k, side, cut) for k, cut_list in edges.items() for cut in cut_list for side in (True, False)]
        binned = F.explode(F.array(*(
            F.struct(F.lit(k).alias("feature"), sum((F.expr(FEATURES[k]) >= cut).cast("int") for cut in cut_list).alias("bin"))
            for k, cut_list in edges.items() if cut_list
        ))).alias("b")
        counts = rows.where(covers(rule)).select("junk", binned).groupBy("b.feature", "b.bin").agg(F.sum("junk").alias("junk"), F.count("*").alias("n")).collect()
        total = [(r["junk"], r["n"]) for r in counts if r["feature"] == "words"]
        junk, n = sum(x[0] for x in total), sum(x[1] for x in total)
        if not junk or junk == n:
            break

        def gain(test: Condition) -> float:
            k = edges[test.feature].index(test.cut) + 1
            inside = [r for r in counts if r["feature"] == test.feature and (r["bin"] >= k) == test.at_least]
            p, m = sum(r["junk"] for r in inside), sum(r["n"] for r in inside)
            return p * (math.log2(p / m) - math.log2(junk / n)) if p else 0.0

        best = max(tests, key=gain, default=None)
        if best is None or gain(best) <= 0:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule, precision: float) -> Rule | None:
    """The shortest beginning of the rule that is best on ``rows``, or none if that is not precise enough."""
    starts = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.sum(F.when(covers(r), x)) for r in starts for x in (F.col("junk"), F.lit(1))]
    found = rows.agg(*(F.coalesce(x, F.lit(0)).alias(f"c{i}") for i, x in enumerate(sums))).first()
    scored = [((2 * found[2 * i] - found[2 * i + 1]), -i) for i in range(len(starts)) if found[2 * i + 1] and found[2 * i] >= precision * found[2 * i + 1]]
    return starts[-max(scored)[1]] if scored else None


def failed() -> Column:
    """Texts too short or too repetitive to need a learned rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def one_label(labels: DataFrame) -> DataFrame:
    """(doc_id, quality): junk if any of a document's labels says so; rows without id or label are left out."""
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))


def filter_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither fail outright nor fall under a rule learned from ``labels`` (doc_id, quality).

    All columns stay as they are. Without labels only the outright failures go.
    """
    own, known = documents.select("doc_id", "text"), one_label(labels)
    if fits_broadcast(known, known.count()):  # the labels go to the texts, which stay where they are
        seen = with_statistics(own.join(F.broadcast(known), "doc_id"))
    else:  # both are shuffled, but no text is
        seen = with_statistics(own).drop("text").join(known, "doc_id")
    rules = learn_rules(seen)
    judged = with_statistics(documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), "text"))
    # The partition's number, times zero, keeps Spark from moving the condition below the statistics, where each of
    # its parts would work them out again.
    judged = judged.withColumn("n_words", F.col("n_words") + F.spark_partition_id() * 0)
    return judged.where(~failed() & keeps(rules)).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document, whether it fails outright, and whether the rules keep it."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    seen = written(with_statistics(documents).drop("text"), "text-statistics")
    rules = learn_rules(seen.join(one_label(table(spark, source_dir, "labels")), "doc_id"))
    return seen.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed().alias("base_failed"), (~failed() & keeps(rules)).alias("kept")
    )
