"""Reports over the till lines, grooming bookings and customers.

"Current" till rows: a line version is superseded when another row has the
same transaction_id, product_id and loaded_at (NULLs equal) and a later
updated_at (NULL counts as oldest); every other row is current, repeated
rows included. The newest time per line is found with a partial aggregate
and joined back, so a line with very many versions is reduced before the
shuffle and the join can be split by adaptive skew handling. Grouping and
join use the same normalised key columns, so the grouped side is shuffled
once and the join reuses its partitioning.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions.codes import line_amount, no_show_flag, walk_in_flag
from feedwright.functions.times import month_start
from feedwright.operators.relational import bounded_broadcast
from feedwright.plans.loyalty import latest_tiers, latest_versions
from feedwright.plans.pets import active_counts
from feedwright.plans.service import current_lines
from feedwright.session import utc_instant
from feedwright.sources.tables import Sources

# Identity of a till line across its versions.
LINE_KEY = ["transaction_id", "product_id", "loaded_at"]
# member_descriptor of the customers that stand for anonymous till sales.
HOUSE_ACCOUNT = "House Account"


def null_safe_key(columns: list[str], types: dict) -> tuple[list, list[str]]:
    """Plain columns equal exactly when the given columns are equal or both NULL.

    Each column becomes (value or a zero of its type, is-NULL flag). Grouping
    and joining on these instead of a null-safe comparison lets the join reuse
    the grouping's partitioning, so the grouped side is not shuffled twice.
    """
    out, names = [], []
    for i, c in enumerate(columns):
        dt = types[c]
        zero = F.timestamp_micros(F.lit(0)) if isinstance(dt, T.TimestampType) else F.lit(0).cast(dt)
        out += [F.coalesce(F.col(c), zero).alias(f"_key{i}"), F.col(c).isNull().alias(f"_null{i}")]
        names += [f"_key{i}", f"_null{i}"]
    return out, names


def current_till_rows(till_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Till rows not superseded by a later version of the same line (see the module docstring)."""
    cols = columns or till_lines.columns
    need = list(dict.fromkeys(cols + LINE_KEY + ["updated_at"]))
    types = {f.name: f.dataType for f in till_lines.schema.fields}
    key, key_names = null_safe_key(LINE_KEY, types)
    keyed = till_lines.select(*need, *key)
    newest = keyed.groupBy(*key_names).agg(F.max("updated_at").alias("_newest"))
    joined = keyed.join(newest, key_names, "inner")
    keep = F.col("_newest").isNull() | (F.col("updated_at") == F.col("_newest"))
    return joined.where(keep).select(*cols)


def daily_site_totals(current: DataFrame) -> DataFrame:
    """Lines, net sales (NULL when all are NULL) and net units per site and business day."""
    units = F.coalesce(F.sum("sales_qty"), F.lit(0)) - F.coalesce(F.sum("return_qty"), F.lit(0))
    return current.groupBy("location_id", "business_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales_amt").alias("net_sales"),
        units.cast("long").alias("units"),
    )


def store_daily_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and business day over current till rows: lines, net sales and net units."""
    till = Sources(spark, source_dir).till_lines
    current = current_till_rows(till, ["location_id", "business_day", "net_sales_amt", "sales_qty", "return_qty"])
    return daily_site_totals(current)


def shopper_net_sales_lookback(spark: SparkSession, source_dir: str, end_date="2021-01-01", days: int = 90) -> DataFrame:
    """Per customer: distinct transactions, lines and net sales over the ``days`` before ``end_date``."""
    end = utc_instant(end_date).date()
    begin = end - timedelta(days=days)
    till = Sources(spark, source_dir).till_lines
    wanted = F.col("customer_id").isNotNull() & (F.col("business_day") >= F.lit(begin)) & (F.col("business_day") < F.lit(end))
    # All versions of a line share its load time, so only rows loaded when the window's lines were can replace them.
    first, last = till.where(wanted).agg(F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))).first()
    loaded = F.col("loaded_at").isNull()
    if first is not None:
        loaded = loaded | F.col("loaded_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    current = current_till_rows(till.where(loaded), ["customer_id", "transaction_id", "business_day", "net_sales_amt"])
    window = current.where(wanted)
    return window.groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales_amt").alias("net_sales"),
    )


def sku_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per SKU over current till rows."""
    s = Sources(spark, source_dir)
    current = current_till_rows(s.till_lines, ["product_id", "sales_qty", "return_qty"])
    skus = bounded_broadcast(s.products.where(F.col("sku").isNotNull()).select("product_id", "sku"))
    per_sku = current.join(skus, "product_id", "inner").groupBy("sku").agg(
        F.coalesce(F.sum("sales_qty"), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.sum("return_qty"), F.lit(0)).cast("long").alias("units_returned"),
    )
    rate = F.when(F.col("units_sold") == 0, F.lit(None).cast("double")).otherwise(
        F.col("units_returned").cast("double") / F.col("units_sold").cast("double")
    )
    return per_sku.select("sku", "units_sold", "units_returned", rate.alias("return_rate"))


def house_account_share_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: current lines, lines of the house account, lines without customer, identified share."""
    s = Sources(spark, source_dir)
    house = (
        s.shoppers.where(F.col("member_descriptor") == F.lit(HOUSE_ACCOUNT))
        .select("customer_id").distinct().withColumn("_house", F.lit(True))
    )
    current = current_till_rows(s.till_lines, ["location_id", "customer_id"])
    tagged = current.join(bounded_broadcast(house), "customer_id", "left")
    per_site = tagged.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_house"), F.lit(1))).alias("house_lines"),
        F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("anonymous_lines"),
    )
    share = (F.col("lines") - F.col("house_lines") - F.col("anonymous_lines")).cast("double") / F.col("lines").cast("double")
    return per_site.select("location_id", "lines", "house_lines", "anonymous_lines", share.alias("identified_share"))


def approx_distinct_shoppers_by_store(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per site: estimated distinct customers (HyperLogLog++, relative error ``rsd``) and exact line count."""
    till = Sources(spark, source_dir).till_lines
    return till.groupBy("location_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_net_sales_quantiles_by_store(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per site: approximate median, 90th and 99th percentile of current line net sales."""
    till = Sources(spark, source_dir).till_lines
    current = current_till_rows(till, ["location_id", "net_sales_amt"]).where(F.col("net_sales_amt").isNotNull())
    q = F.percentile_approx(F.col("net_sales_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_site = current.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_site.select(
        "location_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def _bookings_with_store(sources: Sources) -> DataFrame:
    appts = sources.appointments.select("work_order_id", "status", "scheduled_start", "created_at")
    wo = sources.work_orders.select("work_order_id", "order_id", "cancellation_reason")
    so = sources.service_orders.select("order_id", "store_nbr")
    return appts.join(wo, "work_order_id", "inner").join(so, "order_id", "inner")


def grooming_no_show_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rate per store and month of the scheduled start (every cancellation counts)."""
    b = _bookings_with_store(Sources(spark, source_dir))
    per = b.groupBy("store_nbr", month_start("scheduled_start").alias("month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.sum(no_show_flag("status", "cancellation_reason")).cast("long").alias("no_shows"),
    )
    return per.withColumn("no_show_rate", F.col("no_shows").cast("double") / F.col("appointments").cast("double"))


def walk_in_share_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of appointments per store booked less than five minutes before their start."""
    b = _bookings_with_store(Sources(spark, source_dir))
    per = b.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.sum(walk_in_flag("scheduled_start", "created_at")).cast("long").alias("walk_ins"),
    )
    return per.withColumn("walk_in_share", F.col("walk_ins").cast("double") / F.col("appointments").cast("double"))


def grooming_revenue_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of current service lines per store and month of the line's creation."""
    s = Sources(spark, source_dir)
    lines = current_lines(s.order_lines)
    wo = s.work_orders.select("work_order_id", "order_id")
    so = s.service_orders.select("order_id", "store_nbr")
    joined = lines.join(wo, "work_order_id", "inner").join(so, "order_id", "inner")
    return joined.groupBy("store_nbr", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount("total_price", "quantity", "unit_price")).cast("decimal(38,2)").alias("revenue"),
    )


def customer_profile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current profile per customer: tier, active pets, grooming appointments, lifetime till sales."""
    s = Sources(spark, source_dir)
    latest = latest_versions(s.shoppers).select("customer_id", "person_id", "loyalty_nbr", "registration_channel")
    tiers = latest_tiers(s.loyalty_accounts, s.member_tiers).select(
        F.col("account_id").alias("loyalty_nbr"), "tier_level"
    )
    pets = active_counts(s.pet_owners, s.pets)
    appts = (
        s.appointments.where(F.col("person_id").isNotNull())
        .groupBy("person_id").agg(F.countDistinct("appointment_id").alias("appointments"))
    )
    current = current_till_rows(s.till_lines, ["customer_id", "net_sales_amt"]).where(F.col("customer_id").isNotNull())
    sales = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_sales_amt").alias("net_sales")
    )
    joined = (
        latest.join(tiers, "loyalty_nbr", "left")
        .join(pets, "customer_id", "left")
        .join(appts, "person_id", "left")
        .join(sales, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "loyalty_nbr",
        "registration_channel",
        "tier_level",
        F.coalesce("pet_count", F.lit(0)).cast("long").alias("pet_count"),
        F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("net_sales", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("net_sales"),
    )
