"""A training mix in which each source makes up its target share of words.

Targets follow the sources' weights, but no source is repeated more than a
few times; what a source can't fill goes to the others by weight. Entropy
balancing then changes the rates of documents as little as possible: among
all rates that meet the targets, those with the least relative entropy, over
words, are exponentials of one multiplier for each source. Newton's method
finds the multipliers as minimum of the dual, which falls apart by source, so
Spark solves each source in its own row.

Rates become whole copies by size class, largest documents first. Each class
gets the number of copies that comes closest to its words plus what the
classes before it left over, so the error of a source ends up at about half of
one of its smallest documents. Within a class, the documents with the lowest
hashes take the odd copies. The result is a small table of classes, and a
document's copies follow from its source, size and hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.tables import table, text_words, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds to (source, source_size) the words that each source gives to the mix.

    Sources take the weights in turn, by code point and null last. Targets add
    up to all words; none is above ``most`` times its source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # In the order in which sources fill up, the level is right at the first that stays below its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("place", "level"))
    level = F.coalesce(F.min(fits).over(every)["level"], F.lit(0.0))
    return rows.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def balanced_rate(size: Column, target: Column) -> Column:
    """exp(m) at the minimum m of the dual ``size * exp(m) - target * m``, by Newton's method with bounded steps."""

    def step(m: Column, _: Column) -> Column:
        return m + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), target / (size * F.exp(m)) - 1))

    found = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), found).otherwise(0.0)


def size_class(size: Column) -> Column:
    """Classes in which sizes differ by a tenth at most; -1 for texts without words."""
    return F.when(size > 0, F.floor(F.log2(size) * 8)).otherwise(-1).cast("int")


def with_size(documents: DataFrame) -> DataFrame:
    """Adds _size, _class and _draw, a number that the document's id and size fix."""
    sized = documents.withColumn("_size", F.size(text_words()).cast("long"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "_size"), 1)
    return sized.withColumns({"_class": size_class(F.col("_size")), "_draw": draw})


def copy_table(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, class, source_size, target, copies, bound) for the rows of ``with_size``.

    Documents of a class are taken ``copies`` times, and once more if their
    draw is not above ``bound``.
    """
    part = F.shiftright("_draw", 57)
    cells = written(
        sized.groupBy("source", F.col("_class").alias("class"), part.alias("part")).agg(F.count("*").alias("n"), F.sum("_size").alias("words")),
        "mix-cells",
    )
    sources = targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    sources = sources.withColumn("rate", F.least(balanced_rate(F.col("source_size"), F.col("target")), F.lit(float(most))))
    classes = cells.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    listed = classes.groupBy(F.col("source").alias("of")).agg(F.sort_array(F.collect_list(F.struct("class", "n", "words")), asc=False).alias("classes"))
    rate = F.col("rate")

    def take(state: Column, row: Column) -> Column:
        wanted = rate * row["words"] + state["left"]
        mean = row["words"] / row["n"]
        total = F.when(row["words"] > 0, F.greatest(F.lit(0), F.least(F.round(wanted / mean).cast("long"), row["n"] * most))).otherwise(F.lit(0))
        total = total.cast("long")
        return F.struct(
            (wanted - total * mean).alias("left"),
            F.concat(state["done"], F.array(F.struct(row["class"].alias("class"), row["n"].alias("n"), total.alias("total")))).alias("done"),
        )

    start = F.struct(F.lit(0.0).alias("left"), F.expr("cast(array() as array<struct<class:int,n:bigint,total:bigint>>)").alias("done"))
    plan = sources.join(listed, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", F.explode(F.aggregate("classes", start, take)["done"]).alias("c")
    )
    plan = written(plan.select(
        "source", "source_size", "target", F.col("c.class").alias("class"),
        F.floor(F.col("c.total") / F.col("c.n")).cast("int").alias("copies"), (F.col("c.total") % F.col("c.n")).alias("odd"),
    ), "mix-plan")
    # The bound is the draw with the number ``odd`` in its class; only the part of the draws that holds it is ranked.
    earlier = Window.partitionBy("source", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same = lambda a, b, *keys: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
    there = ranges.alias("r").join(plan.alias("p"), same("r", "p", "source", "class")).where("odd > before and odd <= before + n").select(
        "r.source", "r.class", "r.part", (F.col("odd") - F.col("before")).alias("place")
    )
    draws = sized.select("source", F.col("_class").alias("class"), part.alias("part"), F.col("_draw").alias("draw"))
    found = draws.alias("d").join(there.alias("t"), same("d", "t", "source", "class", "part")).select("d.source", "d.class", "draw", "place")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("source", "class").orderBy("draw")))
    bounds = ranked.where("rank = place").select("source", "class", F.col("draw").alias("bound"))
    return written(plan.alias("p").join(bounds.alias("b"), same("p", "b", "source", "class"), "left").select(
        "p.source", "p.class", "source_size", "target", "copies", F.coalesce("bound", F.lit(-1)).alias("bound")
    ), "mix-copies")


def with_copies(sized: DataFrame, copies: DataFrame) -> DataFrame:
    """Adds source_size, target and _copies to the rows of ``with_size``."""
    keys = copies.withColumnsRenamed({"source": "_source", "copies": "_least", "class": "_of"})
    met = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_of"))
    return sized.join(keys, met).withColumn("_copies", F.col("_least") + (F.col("_draw") <= F.col("bound")).cast("int"))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, source and any others), each as often as the mix takes it.

    Documents without words add nothing and are left out. Repeated rows are
    drawn alike. Without any document the mix is empty.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    own = documents.select(F.struct(*columns).alias("row"), "doc_id", "text", "source")
    sized = with_size(own)
    taken = with_copies(sized, copy_table(with_size(documents.select("doc_id", "text", "source")), weights, most))
    return taken.where("_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "source")
    sized = written(with_size(documents).drop("text"), "document-sizes")
    taken = with_copies(sized, copy_table(sized))
    return taken.select("doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_copies")).alias("taken"))
