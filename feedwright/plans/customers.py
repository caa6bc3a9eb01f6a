"""Customers over time: their past states, the tier they held at a sale, what they buy together and when they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import as_utc_wall
from feedwright.operators.history import holds_on, version_periods, winning_periods
from feedwright.operators.relational import bounded_broadcast
from feedwright.plans.loyalty import SHOPPER_TIE_BREAK, latest_tiers, latest_versions
from feedwright.plans.reports import HOUSE_ACCOUNT, current_till_rows
from feedwright.session import fresh_dir
from feedwright.sources.sinks import stage_table
from feedwright.sources.tables import Sources

#: Products of one basket that are paired with the others by one task.
BASKET_SHARE = 256


def shopper_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every past state of a customer with the period in which it held; one row is current."""
    return version_periods(Sources(spark, source_dir).shoppers, "customer_id", "updated_at", SHOPPER_TIE_BREAK)


def tiers_of_customers(sources: Sources) -> DataFrame:
    """(customer_id, ranking_set, tier_level, valid_from, valid_to): the tier of each customer by day."""
    tiers = sources.member_tiers.select(
        "member_id", "ranking_set", "tier_level", "level_joined_at", F.to_date(as_utc_wall("level_joined_at")).alias("joined"), F.to_date(as_utc_wall("expires_at")).alias("expires")
    )
    periods = winning_periods(tiers, ["member_id", "ranking_set"], "joined", "expires", ["level_joined_at", "tier_level"])
    accounts = latest_tiers(sources.loyalty_accounts, sources.member_tiers).select(F.col("account_id").alias("loyalty_nbr"), "member_id")
    customers = latest_versions(sources.shoppers).where("loyalty_nbr != 0").select("customer_id", "loyalty_nbr")
    return customers.join(accounts, "loyalty_nbr").join(periods, "member_id").drop("loyalty_nbr", "member_id", "level_joined_at")


def sales_by_tier_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net sales per ranking set, tier and month, by the tier held on the day of each sale.

    Sales are summed per customer and day first, so the house account, which has
    a large share of all lines, comes to the join as one row a day.
    """
    s = Sources(spark, source_dir)
    current = current_till_rows(s.till_lines, ["customer_id", "business_day", "net_sales_amt"]).where("customer_id is not null")
    days = current.groupBy("customer_id", "business_day").agg(F.count("*").alias("lines"), F.sum("net_sales_amt").alias("net_sales"))
    held = days.join(tiers_of_customers(s), "customer_id").where(holds_on("business_day"))
    return held.groupBy("ranking_set", "tier_level", F.trunc("business_day", "month").alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("net_sales").cast("decimal(28,2)").alias("net_sales")
    )


def product_pairs(baskets: DataFrame) -> DataFrame:
    """(product_id, other_product_id, baskets) for the distinct rows (transaction_id, product_id).

    A very large basket is dealt over several tasks, each of which pairs a share of its products with all of them.
    """
    shares = baskets.groupBy("transaction_id").agg(F.ceil(F.count("*") / BASKET_SHARE).alias("shares"))
    sized = baskets.join(shares, "transaction_id")
    one = sized.select("transaction_id", "product_id", F.pmod(F.xxhash64("product_id"), "shares").alias("share"))
    other = sized.select("transaction_id", F.col("product_id").alias("other_product_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    pairs = one.join(other, ["transaction_id", "share"]).where("product_id < other_product_id")
    return pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("baskets"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share a transaction, and how much more often they do than by chance (lift)."""
    current = current_till_rows(Sources(spark, source_dir).till_lines, ["transaction_id", "product_id"])
    known = current.where("transaction_id is not null and product_id is not null").distinct()
    baskets = stage_table(known, fresh_dir(spark, "baskets"))
    total = baskets.select("transaction_id").distinct().count()
    having = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    first = bounded_broadcast(having.withColumnRenamed("n", "a"))
    second = bounded_broadcast(having.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("b")))
    found = product_pairs(baskets).join(first, "product_id").join(second, "other_product_id")
    return found.select("product_id", "other_product_id", "baskets", (F.col("baskets") * F.lit(float(total)) / (F.col("a") * F.col("b"))).alias("lift"))


def shopper_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first month of purchase came back so many months later.

    A customer's months are gathered in one pass; their number is bounded by the months that the tills have run.
    """
    s = Sources(spark, source_dir)
    house = bounded_broadcast(s.shoppers.where(F.col("member_descriptor") == HOUSE_ACCOUNT).select("customer_id").distinct())
    current = current_till_rows(s.till_lines, ["customer_id", "business_day"]).where("customer_id is not null").join(house, "customer_id", "left_anti")
    months = current.groupBy("customer_id").agg(F.collect_set(F.trunc("business_day", "month")).alias("months"))
    visits = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = visits.groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    sizes = months.groupBy(F.array_min("months").alias("cohort_month")).agg(F.count("*").alias("size"))
    return counted.join(bounded_broadcast(sizes), "cohort_month").select("cohort_month", "months_since", "customers", (F.col("customers") / F.col("size")).alias("retention"))
