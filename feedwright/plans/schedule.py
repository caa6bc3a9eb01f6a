"""Run planning: how many rows each feed would publish on every night of a period.

All nights are counted in one pass per feed instead of one job per night:
each changed row is assigned the night whose window contains it, and rows
are counted per night with a grouped aggregate. The pet feed's rule
(customer stamped at the batch time, or pet or link updated at or before
it) is cumulative, so its count per night is a running sum of the nights on
which each duplicate group first qualifies, plus groups that qualify only
through a customer stamped on that night.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.times import day_index
from feedwright.plans.loyalty import loyalty_rows
from feedwright.plans.pets import pet_match_columns
from feedwright.plans.service import changed_bookings
from feedwright.plans.transactions import nightly_batches
from feedwright.session import epoch_micros, instant_lit, utc_instant
from feedwright.sources.tables import Sources

_DAY_MICROS = 86_400_000_000


def nightly_transaction_rows(sources: Sources, first_day, nights: int) -> DataFrame:
    """Transaction feed rows per daily window [d, d+1), for ``nights`` windows from ``first_day``."""
    batches = nightly_batches(sources, first_day, nights)
    return batches.groupBy("night").agg(F.count(F.lit(1)).alias("transaction_rows"))


def nightly_service_rows(sources: Sources, first_day, nights: int) -> DataFrame:
    """Service booking rows per daily window [d, d+1)."""
    first = utc_instant(first_day)
    bookings = changed_bookings(sources, first, first + timedelta(days=nights))
    customers = sources.shoppers.where(F.col("person_id").isNotNull()).select("person_id")
    rows = bookings.select("person_id", "appt_updated_at").join(customers, "person_id", "inner")
    idx = day_index("appt_updated_at", first)
    return rows.groupBy(idx.alias("night")).agg(F.count(F.lit(1)).alias("service_rows"))


def nightly_loyalty_rows(sources: Sources, first_batch, nights: int) -> DataFrame:
    """Loyalty feed rows per nightly batch time ``first_batch + i days``."""
    first = utc_instant(first_batch)
    rows = loyalty_rows(sources, [first + timedelta(days=i) for i in range(nights)])
    return rows.groupBy(day_index("_batch_ts", first).alias("night")).agg(F.count(F.lit(1)).alias("loyalty_rows"))


def nightly_pet_rows(sources: Sources, first_batch, nights: int) -> tuple[DataFrame, DataFrame]:
    """The two parts of the pet feed's nightly counts (see the module docstring).

    Returns (groups per first qualifying night, groups qualifying only through
    a customer stamped on that night).
    """
    first = utc_instant(first_batch)
    first_us = epoch_micros(first)
    customers = sources.shoppers.select("customer_id").distinct()
    links = sources.pet_owners.select("customer_id", "pet_id", F.col("updated_at").alias("link_updated_at"))
    pets = pet_match_columns(sources.pets).withColumnRenamed("updated_at", "pet_updated_at")
    combos = links.join(customers, "customer_id", "left_semi").join(pets, "pet_id", "inner")
    groups = combos.groupBy("customer_id", "name_key", "species_text", "breed_text").agg(
        F.min(F.least("pet_updated_at", "link_updated_at")).alias("qualifies_from")
    )
    # First night whose batch time is at or after the group's earliest pet or link update.
    offset = F.unix_micros("qualifies_from") - F.lit(first_us)
    first_night = F.when(offset <= 0, F.lit(0)).otherwise(F.ceil(offset / F.lit(_DAY_MICROS)).cast("int"))
    g = groups.withColumn("first_night", first_night)
    starts = g.where(F.col("first_night") < nights).groupBy("first_night").agg(F.count(F.lit(1)).alias("n"))
    stamps = [first + timedelta(days=i) for i in range(nights)]
    stamped = (
        sources.shoppers.where(F.col("updated_at").isin(*[instant_lit(s) for s in stamps]))
        .select("customer_id", day_index("updated_at", first).alias("night"))
        .distinct()
    )
    only_stamp = (
        g.join(stamped, "customer_id", "inner")
        .where(F.col("first_night").isNull() | (F.col("first_night") > F.col("night")))
        .groupBy("night").agg(F.count(F.lit(1)).alias("stamped_only"))
    )
    return starts, only_stamp


def feed_batch_profile(spark: SparkSession, source_dir: str, first_day="2020-06-01", nights: int = 30, hour: int = 2) -> DataFrame:
    """Rows each feed would publish on every night of a period (zero included)."""
    s = Sources(spark, source_dir)
    first = utc_instant(first_day)
    first_batch = first + timedelta(hours=hour)
    nights_df = spark.range(nights).select(F.col("id").cast("int").alias("night"))
    starts, only_stamp = nightly_pet_rows(s, first_batch, nights)
    cumulative = (
        nights_df.join(starts.withColumnRenamed("first_night", "night"), "night", "left")
        .withColumn("started", F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("night").rowsBetween(Window.unboundedPreceding, 0)))
        .select("night", "started")
    )
    out = (
        nights_df.join(nightly_loyalty_rows(s, first_batch, nights), "night", "left")
        .join(cumulative, "night", "left")
        .join(only_stamp, "night", "left")
        .join(nightly_service_rows(s, first, nights), "night", "left")
        .join(nightly_transaction_rows(s, first, nights), "night", "left")
    )
    batch_ts = F.timestamp_micros(F.lit(epoch_micros(first_batch)) + F.col("night").cast("long") * F.lit(_DAY_MICROS))
    return out.select(
        batch_ts.alias("batch_ts"),
        F.coalesce("loyalty_rows", F.lit(0)).cast("long").alias("loyalty_rows"),
        (F.coalesce("started", F.lit(0)) + F.coalesce("stamped_only", F.lit(0))).cast("long").alias("pet_rows"),
        F.coalesce("service_rows", F.lit(0)).cast("long").alias("service_rows"),
        F.coalesce("transaction_rows", F.lit(0)).cast("long").alias("transaction_rows"),
    )

