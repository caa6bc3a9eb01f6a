"""Near-duplicate pet registrations beyond the exact duplicate key.

The exact rule collapses registrations of one customer with the same name
key, species text and breed text. Re-registrations with a typo in the name
or the breed survive it. This job matches those:

* candidates come from two equi-joins within (customer, species text):
  one on the exact breed text plus a one-deletion key of the name key, one
  on the exact name key plus a one-deletion key of the breed text. A value's
  one-deletion keys are itself and every string obtained by deleting one of
  its characters; two strings within one edit of each other (insertion,
  deletion, substitution, neighbours swapped) share at least one. A pair is therefore only ever
  emitted when one attribute is equal and the other nearly so: the join
  never pairs every registration of a customer with every other, and each
  registration expands into as many keys as its text has characters, plus one;
* each candidate pair is then scored with the Levenshtein distance of the
  name keys and of the breed texts.

A pair matches when one attribute is equal and the other differs by one
edit, where swapping two neighbouring characters is one edit too. Values with
no character in common never match, nor does the BLANK name. Exact
duplicates are already collapsed by the duplicate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import BLANK_NAME
from feedwright.operators.components import connected_components
from feedwright.plans.pets import dedup_survivors, pet_match_columns
from feedwright.session import shared_root
from feedwright.sources.tables import Sources


def deletion_keys(col: str) -> F.Column:
    """The value and every string obtained by deleting one of its characters."""
    c = F.col(col)
    positions = F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1)))
    deleted = F.transform(positions, lambda i: F.concat(F.substring(c, 1, i - 1), F.substring(c, i + 1, 1 << 30)))
    return F.array_distinct(F.concat(F.array(c), deleted))


def _representatives(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    survivors = dedup_survivors(pet_owners, pets).select("customer_id", "pet_id")
    match = pet_match_columns(pets).select("pet_id", "name_key", "species_text", "breed_text")
    return survivors.join(match, "pet_id", "inner")


def _candidates(reps: DataFrame, fuzzy: str, exact: str) -> DataFrame:
    """Pairs equal in ``exact`` and sharing a one-deletion key of ``fuzzy``."""
    keyed = reps.select(
        "customer_id", "species_text", exact, "pet_id", F.explode(deletion_keys(fuzzy)).alias("_dkey")
    )
    on = ["customer_id", "species_text", exact, "_dkey"]
    left = keyed.select(*on, F.col("pet_id").alias("a"))
    right = keyed.select(*on, F.col("pet_id").alias("b"))
    pairs = left.join(right, on, "inner").where(F.col("a") < F.col("b"))
    return pairs.select("customer_id", "a", "b").distinct()


def one_edit(a: str, b: str, distance: str) -> F.Column:
    """Whether two texts are one edit or one swap of neighbouring characters apart, and share a character."""
    x, y = F.col(a), F.col(b)

    def swapped(i: F.Column) -> F.Column:
        return F.concat(F.substring(x, 1, i - 1), F.substring(x, i + 1, 1), F.substring(x, i, 1), F.substring(x, i + 2, 1 << 30))

    swap = F.exists(F.sequence(F.lit(1), F.length(x) - 1), lambda i: swapped(i) == y)
    return F.when(F.col(distance) == 1, F.greatest(F.length(x), F.length(y)) > 1).otherwise(
        (F.col(distance) == 2) & (F.length(x) == F.length(y)) & (F.length(x) > 1) & swap
    )


def match_rule() -> F.Column:
    """The matching rule over name_a/name_b, breed_a/breed_b and their distances."""
    name_typo = one_edit("name_a", "name_b", "name_distance")
    breed_typo = one_edit("breed_a", "breed_b", "breed_distance")
    return (name_typo & (F.col("breed_distance") == 0)) | ((F.col("name_distance") == 0) & breed_typo)


def near_duplicates(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Pairs of surviving registrations of one customer that likely denote the same animal."""
    reps = _representatives(pet_owners, pets).where(F.col("name_key") != F.lit(BLANK_NAME))
    by_name = _candidates(reps, fuzzy="name_key", exact="breed_text")
    by_breed = _candidates(reps, fuzzy="breed_text", exact="name_key")
    pairs = by_name.unionByName(by_breed).distinct()
    a = reps.select("customer_id", F.col("pet_id").alias("a"), F.col("name_key").alias("name_a"),
                    F.col("breed_text").alias("breed_a"), "species_text")
    b = reps.select("customer_id", F.col("pet_id").alias("b"), F.col("name_key").alias("name_b"),
                    F.col("breed_text").alias("breed_b"))
    scored = pairs.join(a, ["customer_id", "a"]).join(b, ["customer_id", "b"]).select(
        "customer_id", "species_text", "a", "b", "name_a", "name_b", "breed_a", "breed_b",
        F.levenshtein("name_a", "name_b").alias("name_distance"),
        F.levenshtein("breed_a", "breed_b").alias("breed_distance"),
    )
    matched = scored.where(match_rule())
    return matched.select(
        "customer_id",
        F.col("a").alias("pet_id"),
        F.col("b").alias("matched_pet_id"),
        "species_text",
        F.col("name_a").alias("name_key"),
        F.col("name_b").alias("matched_name_key"),
        F.col("breed_a").alias("breed_text"),
        F.col("breed_b").alias("matched_breed_text"),
        "name_distance",
        "breed_distance",
    )


def pet_duplicate_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a customer's registrations that differ by a typo in name or breed."""
    s = Sources(spark, source_dir)
    return near_duplicates(s.pet_owners, s.pets)


def duplicate_clusters(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Registrations of one customer linked by near-duplicate pairs, transitively.

    One row per (customer, pet) in at least one matched pair: the cluster's
    smallest pet id and its number of registrations. Clusters are the
    connected components of the pairs.
    """
    pairs = near_duplicates(pet_owners, pets)
    ends = pairs.select(
        F.struct("customer_id", "pet_id").alias("a"), F.struct("customer_id", F.col("matched_pet_id").alias("pet_id")).alias("b")
    )
    labels = connected_components(ends, "a", "b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node.customer_id").alias("customer_id"),
        F.col("node.pet_id").alias("pet_id"),
        F.col("label.pet_id").alias("cluster_pet_id"),
        "cluster_size",
    )


def pet_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of a customer's registrations that near-duplicate pairs link together."""
    shared_root(spark)
    s = Sources(spark, source_dir)
    return duplicate_clusters(s.pet_owners, s.pets)
