"""Pet profile feed and the pet deduplication rules behind it.

The pet master holds many re-registrations of the same animal for one
owner. A registration is matched by (customer, name key, species text,
breed text); the oldest registration of a group survives (NULL update time
counts as oldest, then the largest pet id). The same rule drives the loyalty
feed's active pet count.

Group survivors are found with aggregates (``min_by`` over an ordering
struct, distinct counts), which combine partially before the shuffle, so a
customer with a very large number of pets does not pull all its rows into
one task before reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import (
    blank_if_null,
    collapse_whitespace,
    flag_text,
    lower_text,
    normalize_name,
)
from feedwright.functions.times import blank_sentinel_date, run_stamp
from feedwright.operators.changes import changed_in_any
from feedwright.operators.dedupe import dedupe_entities
from feedwright.operators.relational import distinct_rows
from feedwright.operators.publish import EmptyBatchError, publish_batch
from feedwright.session import fresh_dir, instant_lit, join_path, stamp_digits
from feedwright.sources.sinks import KeyedTarget, read_export
from feedwright.sources.tables import Sources

KEYS = ["EID", "PetEID"]
EXPORT_PREFIX = "Pet_"
DEFAULT_BATCH = "2020-06-15 02:00:00"

# Free-text pet attributes shipped with whitespace runs collapsed.
TEXT_ATTRIBUTES = [
    ("breed", "breed_text"),
    ("color", "color_text"),
    ("markings", "markings_text"),
    ("service_restrictions", "restrictions_text"),
    ("medical_conditions", "conditions_text"),
]

GROUP_KEY = ["customer_id", "name_key", "species_text", "breed_text"]

FEED_COLUMNS = [
    "EID", "PetEID", "ActiveFlag", "PetName", "BirthDate", "SpeciesDescription", "SpeciesIsFirstParty",
    "BreedDescription", "BreedIsAgressive", "MixedBreedFlag", "Gender", "ColorDescription", "Markings",
    "Weight", "ChildFlag", "SpayedNeuteredFlag", "AdoptionFlag", "AdoptionDate", "ServiceRestrictions",
    "MedicalConditions", "DoNotBookFlag", "DoNotBookReason", "CreateDttm", "UpdateDttm", "file_dt_tm",
]
EXPORT_COLUMNS = FEED_COLUMNS[:-1]


def species_text(c="species") -> Column:
    """Species as matched for duplicates: NULL as '', nothing else changed."""
    return blank_if_null(c)


def pet_match_columns(pets: DataFrame) -> DataFrame:
    """pet_id, updated_at and the three pet-side parts of the duplicate key."""
    return pets.select(
        "pet_id",
        "updated_at",
        normalize_name("pet_name").alias("name_key"),
        species_text().alias("species_text"),
        collapse_whitespace("breed").alias("breed_text"),
    )


def linked_pets(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Distinct (customer, pet) links to existing pets with the pet's match columns."""
    return distinct_rows(pet_owners, ["customer_id", "pet_id"]).join(pet_match_columns(pets), "pet_id", "inner")


def _survivor_order() -> Column:
    # Ascending order of this struct: NULL update time first, oldest time, then largest id.
    return F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), -F.col("pet_id"))


def dedup_survivors(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    """One row per (customer, name key, species text, breed text) with its surviving pet and size."""
    linked = linked_pets(pet_owners, pets)
    return linked.groupBy(*GROUP_KEY).agg(
        F.min_by("pet_id", _survivor_order()).alias("pet_id"),
        F.countDistinct("pet_id").alias("group_pets"),
    )


def active_counts(pet_owners: DataFrame, pets: DataFrame) -> DataFrame:
    """Distinct duplicate groups per customer over links whose own flag is exactly true."""
    links = pet_owners.where(F.col("active") == F.lit(True)).select("customer_id", "pet_id").distinct()
    groups = links.join(pet_match_columns(pets), "pet_id", "inner").select(*GROUP_KEY).distinct()
    return groups.groupBy("customer_id").agg(F.count(F.lit(1)).alias("pet_count"))


def pet_feed_rows(shoppers: DataFrame, pet_owners: DataFrame, pets: DataFrame, batch_ts) -> DataFrame:
    """The pet profile batch: candidates by the change rule, cleaned, one row per duplicate group.

    A candidate is a (customer, link, pet) combination whose customer has a
    version stamped at ``batch_ts``, or whose pet or link was updated at or
    before it. Customer versions only decide that test, so they are reduced
    to one row per customer first instead of multiplying the join.
    """
    at_batch = F.coalesce(F.col("updated_at") == instant_lit(batch_ts), F.lit(False))
    customers = shoppers.groupBy("customer_id").agg(F.max(at_batch).alias("_customer_at_batch"))
    links = pet_owners.select(
        "customer_id", "pet_id", F.col("active").alias("_link_active"), F.col("updated_at").alias("_link_updated_at")
    )
    p = pets.withColumnRenamed("updated_at", "_pet_updated_at").withColumnRenamed("active", "_pet_active")
    joined = customers.join(links, "customer_id", "inner").join(p, "pet_id", "inner")
    bound = instant_lit(batch_ts)
    changed = joined.where(
        F.col("_customer_at_batch")
        | F.coalesce(F.col("_pet_updated_at") <= bound, F.lit(False))
        | F.coalesce(F.col("_link_updated_at") <= bound, F.lit(False))
    )
    stamp = run_stamp(batch_ts)
    rows = changed.select(
        F.col("customer_id").alias("EID"),
        F.col("pet_id").alias("PetEID"),
        flag_text("_link_active", "_pet_active").alias("ActiveFlag"),
        normalize_name("pet_name").alias("PetName"),
        blank_sentinel_date("birth_date").alias("BirthDate"),
        blank_if_null("species").alias("SpeciesDescription"),
        flag_text("species_first_party").alias("SpeciesIsFirstParty"),
        collapse_whitespace("breed").alias("BreedDescription"),
        flag_text("breed_aggressive").alias("BreedIsAgressive"),
        flag_text("mixed_breed").alias("MixedBreedFlag"),
        blank_if_null("gender").alias("Gender"),
        collapse_whitespace("color").alias("ColorDescription"),
        collapse_whitespace("markings").alias("Markings"),
        blank_if_null("weight").alias("Weight"),
        flag_text("child").alias("ChildFlag"),
        flag_text("spayed_neutered").alias("SpayedNeuteredFlag"),
        flag_text("adopted").alias("AdoptionFlag"),
        F.lit("").alias("AdoptionDate"),
        collapse_whitespace("service_restrictions").alias("ServiceRestrictions"),
        collapse_whitespace("medical_conditions").alias("MedicalConditions"),
        flag_text("do_not_book").alias("DoNotBookFlag"),
        lower_text("do_not_book_reason").alias("DoNotBookReason"),
        stamp.alias("CreateDttm"),
        stamp.alias("UpdateDttm"),
        stamp.alias("file_dt_tm"),
        F.col("_pet_updated_at"),
    )
    survivors = dedupe_entities(
        rows, ["PetName", "EID", "SpeciesDescription", "BreedDescription"], "_pet_updated_at", "PetEID"
    )
    return survivors.select(*FEED_COLUMNS)


class PetPaths:
    """Where a pet profile job keeps its target and exports."""

    def __init__(self, root: str):
        self.root = root
        self.target = join_path(root, "targets", "pet_profile")

    def export(self, batch_ts) -> str:
        return join_path(self.root, "exports", "pet_profile", EXPORT_PREFIX + stamp_digits(batch_ts))


def run_pet_profile(spark: SparkSession, sources: Sources, paths: PetPaths, batch_ts):
    """One nightly run: build, refuse if empty, upsert on (EID, PetEID), export one file."""
    sources.verified("shoppers", "pet_owners", "pets")
    batch = pet_feed_rows(sources.shoppers, sources.pet_owners, sources.pets, batch_ts)
    return publish_batch(
        batch, KeyedTarget(spark, paths.target), KEYS, paths.export(batch_ts), label=f"pet profile batch {batch_ts}"
    )


# ---------------------------------------------------------------- queries


def normalized_pet_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pet's name key: punctuation-and-space pairs removed, upper-cased, BLANK when unusable."""
    return Sources(spark, source_dir).pets.select("pet_id", normalize_name("pet_name").alias("name_key"))


def collapsed_pet_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-text pet attributes with whitespace runs collapsed and NULL as ''."""
    pets = Sources(spark, source_dir).pets
    return pets.select("pet_id", *[collapse_whitespace(src).alias(name) for src, name in TEXT_ATTRIBUTES])


def pet_flag_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per link to an existing pet: link AND pet activity as text, and the pet's own flag as text."""
    s = Sources(spark, source_dir)
    pets = s.pets.select("pet_id", F.col("active").alias("pet_active"))
    joined = s.pet_owners.select("customer_id", "pet_id", "active").join(pets, "pet_id", "inner")
    return joined.select(
        "customer_id",
        "pet_id",
        flag_text("active", "pet_active").alias("active_flag"),
        flag_text("pet_active").alias("pet_active_text"),
    )


def sentinel_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth date as text; the year-one placeholder and NULL both become ''."""
    return Sources(spark, source_dir).pets.select("pet_id", blank_sentinel_date("birth_date").alias("birth_text"))


def pet_dedup_survivors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One surviving (oldest) pet per customer and duplicate key, with the group's distinct pet count."""
    s = Sources(spark, source_dir)
    return dedup_survivors(s.pet_owners, s.pets).select(*GROUP_KEY, "pet_id", "group_pets")


def active_pet_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pets per customer over active links after collapsing duplicate registrations."""
    s = Sources(spark, source_dir)
    return active_counts(s.pet_owners, s.pets)


def duplicate_pet_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pets collapsed into an older registration of the same customer."""
    s = Sources(spark, source_dir)
    members = linked_pets(s.pet_owners, s.pets).select(*GROUP_KEY, "pet_id")
    survivors = dedup_survivors(s.pet_owners, s.pets).where(F.col("group_pets") >= 2)
    survivors = survivors.select(*GROUP_KEY, F.col("pet_id").alias("survivor_pet_id"))
    joined = members.join(survivors, GROUP_KEY, "inner").where(F.col("pet_id") != F.col("survivor_pet_id"))
    return joined.select("customer_id", "survivor_pet_id", F.col("pet_id").alias("dropped_pet_id"))


def customer_pet_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-to-pet relation through the link table, for existing customers and pets only."""
    s = Sources(spark, source_dir)
    links = s.pet_owners.select("customer_id", "pet_id", F.col("active").alias("link_active")).distinct()
    customers = s.shoppers.select("customer_id")
    pets = s.pets.select("pet_id", F.col("active").alias("pet_active"))
    bridged = links.join(customers, "customer_id", "left_semi").join(pets, "pet_id", "inner")
    return bridged.select("customer_id", "pet_id", "link_active", "pet_active")


def orphan_pet_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links naming a pet or a customer that does not exist, with what is missing."""
    s = Sources(spark, source_dir)
    links = s.pet_owners.select("customer_id", "pet_id").distinct()
    pets = s.pets.select("pet_id", F.lit(True).alias("_pet"))
    customers = s.shoppers.select("customer_id").distinct().withColumn("_customer", F.lit(True))
    checked = links.join(pets, "pet_id", "left").join(customers, "customer_id", "left")
    pet_missing, cust_missing = F.col("_pet").isNull(), F.col("_customer").isNull()
    missing = (
        F.when(pet_missing & cust_missing, F.lit("both"))
        .when(pet_missing, F.lit("pet"))
        .when(cust_missing, F.lit("customer"))
    )
    return checked.where(pet_missing | cust_missing).select("customer_id", "pet_id", missing.alias("missing"))


def pet_links_changed_any(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """Customer-link-pet combinations selected by the pet feed's change rule (each combination kept)."""
    s = Sources(spark, source_dir)
    shoppers = s.shoppers.select("customer_id", F.col("updated_at").alias("shopper_updated_at"))
    links = s.pet_owners.select("customer_id", "pet_id", F.col("updated_at").alias("link_updated_at"))
    pets = s.pets.select("pet_id", F.col("updated_at").alias("pet_updated_at"))
    joined = shoppers.join(links, "customer_id", "inner").join(pets, "pet_id", "inner")
    changed = changed_in_any(
        joined, [("shopper_updated_at", "="), ("pet_updated_at", "<="), ("link_updated_at", "<=")], batch_ts
    )
    return changed.select("customer_id", "pet_id", "shopper_updated_at", "link_updated_at", "pet_updated_at")


def pet_count_flag_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose loyalty pet count differs from the active pets of their pet profile rows."""
    s = Sources(spark, source_dir)
    loyalty = active_counts(s.pet_owners, s.pets).withColumnRenamed("pet_count", "loyalty_count")
    survivors = dedup_survivors(s.pet_owners, s.pets).select("customer_id", "pet_id")
    active_links = (
        s.pet_owners.where(F.col("active") == F.lit(True))
        .select("customer_id", "pet_id")
        .join(s.pets.where(F.col("active") == F.lit(True)).select("pet_id"), "pet_id", "left_semi")
        .distinct()
    )
    profile = (
        survivors.join(active_links, ["customer_id", "pet_id"], "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("profile_count"))
    )
    customers = s.pet_owners.select("customer_id", "pet_id").join(s.pets.select("pet_id"), "pet_id", "left_semi")
    customers = customers.select("customer_id").distinct()
    both = customers.join(loyalty, "customer_id", "left").join(profile, "customer_id", "left")
    both = both.select(
        "customer_id",
        F.coalesce("loyalty_count", F.lit(0)).cast("long").alias("loyalty_count"),
        F.coalesce("profile_count", F.lit(0)).cast("long").alias("profile_count"),
    )
    return both.where(F.col("loyalty_count") != F.col("profile_count"))


def pet_profile_feed(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """Runs the pet profile feed for one nightly batch into a new target and returns the batch."""
    paths = PetPaths(fresh_dir(spark, "pet_profile"))
    run_pet_profile(spark, Sources(spark, source_dir), paths, batch_ts)
    return KeyedTarget(spark, paths.target).read()


def pet_profile_target_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target after the 2020-01-10 batch and the 2020-06-10 batch: nothing is ever removed."""
    sources = Sources(spark, source_dir)
    paths = PetPaths(fresh_dir(spark, "pet_profile_upsert"))
    for batch_ts in ("2020-01-10 02:00:00", "2020-06-10 02:00:00"):
        try:
            run_pet_profile(spark, sources, paths, batch_ts)
        except EmptyBatchError:
            pass  # an empty night publishes nothing
    target = KeyedTarget(spark, paths.target).read()
    if target is None:
        return spark.createDataFrame([], pet_feed_rows(sources.shoppers, sources.pet_owners, sources.pets, DEFAULT_BATCH).schema)
    return target


def pet_profile_export_file(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """The exported pet profile file read back, one all-string row per data line."""
    paths = PetPaths(fresh_dir(spark, "pet_profile_export"))
    run_pet_profile(spark, Sources(spark, source_dir), paths, batch_ts)
    return read_export(spark, paths.export(batch_ts), EXPORT_COLUMNS)


def stale_pet_profile_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows that no longer survive deduplication but stay because the feed never deletes."""
    target = pet_profile_target_upsert(spark, source_dir).select("EID", "PetEID")
    s = Sources(spark, source_dir)
    survivors = dedup_survivors(s.pet_owners, s.pets).select(
        F.col("customer_id").alias("EID"), F.col("pet_id").alias("PetEID")
    )
    stale = target.join(survivors, ["EID", "PetEID"], "left_anti")
    linked = (
        s.pet_owners.select(F.col("customer_id").alias("EID"), F.col("pet_id").alias("PetEID"))
        .join(s.pets.select(F.col("pet_id").alias("PetEID")), "PetEID", "left_semi")
        .distinct()
        .withColumn("_linked", F.lit(True))
    )
    out = stale.join(linked, ["EID", "PetEID"], "left")
    reason = F.when(F.col("_linked"), F.lit("lost_dedup")).otherwise(F.lit("unlinked"))
    return out.select("EID", "PetEID", reason.alias("reason"))
