"""Households: customers connected through a shared pet or a shared person, transitively.

The customers and the things they share (a pet id, a person id) form a
bipartite graph; households are its connected components, labelled by the
smallest customer id in each.

Every shared thing links its customers to the smallest of them (a grouped
minimum, combined before the shuffle), so a thing shared by very many
customers gives one edge for each, and the components of those edges are the
households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.components import connected_components
from feedwright.session import shared_root
from feedwright.sources.tables import Sources


def shared_things(shoppers: DataFrame, pet_owners: DataFrame) -> DataFrame:
    """Edges (customer_id, kind, thing_id): kind 0 is a pet id, kind 1 a person id."""
    pets = pet_owners.select("customer_id", F.lit(0).alias("kind"), F.col("pet_id").alias("thing_id"))
    persons = shoppers.where(F.col("person_id").isNotNull()).select(
        "customer_id", F.lit(1).alias("kind"), F.col("person_id").alias("thing_id")
    )
    return pets.unionByName(persons).where(F.col("thing_id").isNotNull()).distinct()


def households(shoppers: DataFrame, pet_owners: DataFrame) -> DataFrame:
    """One row per customer: household_id (smallest member id) and household_size."""
    nodes = shoppers.select("customer_id").unionByName(pet_owners.select("customer_id")).distinct()
    nodes = nodes.where(F.col("customer_id").isNotNull())
    things = shared_things(shoppers, pet_owners)
    first = things.groupBy("kind", "thing_id").agg(F.min("customer_id").alias("first_id"))
    links = things.join(first, ["kind", "thing_id"]).select("customer_id", "first_id")
    found = connected_components(links, "customer_id", "first_id").withColumnRenamed("node", "customer_id")
    labels = nodes.join(found, "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("household_id"), "household_size"
    )


def household_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households of customers linked through shared pets or a shared person."""
    shared_root(spark)
    s = Sources(spark, source_dir)
    return households(s.shoppers, s.pet_owners)
