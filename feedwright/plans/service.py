"""Service booking feed: grooming appointments changed in a window with their details.

Each appointment updated in ``[start, end)`` is joined to every customer
sharing its booking person, its work order, the work order's service order
(with the invoice), the work order's current service lines and their
products; a work order without a pet drops out. The batch is upserted on
(ServicesAppointmentId, EID, PetEID, SKU) and exported as one file under
``Service_Booking_<end>``.

Plan notes: the window filter reaches the appointments scan; the changed
work orders are semi-joined into the order lines before the newest-untied
rule runs, so a nightly window ranks only its own lines; the customer join
is last, as it is the one that multiplies rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.codes import (
    cancelled_flag,
    channel_group,
    code_flag,
    no_show_flag,
    price_text,
    walk_in_flag,
)
from feedwright.functions.text import blank_if_null, full_name, prefixed
from feedwright.functions.times import local_time_text, run_stamp
from feedwright.operators.changes import changed_between
from feedwright.operators.dedupe import unique_latest_per_key
from feedwright.operators.relational import broadcast_if_fits, join_broadcast_dims, join_required, semi_join
from feedwright.operators.merge import UpsertConflict
from feedwright.operators.publish import EmptyBatchError, publish_batch
from feedwright.session import fresh_dir, join_path, stamp_digits
from feedwright.sources.sinks import KeyedTarget, export_feed, read_export
from feedwright.sources.tables import Sources

KEYS = ["ServicesAppointmentId", "EID", "PetEID", "SKU"]
EXPORT_PREFIX = "Service_Booking_"
# Source label and status prefix of the grooming booking system; the service category shipped.
SOURCE_CODE = "PRISM"
STATUS_PREFIX = "PSVC_"
SERVICE_CATEGORY = "Grooming"

DEFAULT_START = "2020-04-01 00:00:00"
DEFAULT_END = "2020-05-01 00:00:00"
# Span of the one-off history load.
HISTORY_START = "2019-01-01 00:00:00"
HISTORY_END = "2021-03-29 15:00:01"

FEED_COLUMNS = [
    "EID", "ServicesSourceCD", "ServicesAppointmentId", "AppointmentNbr", "ServicesBookingNbr", "POSInvoiceId",
    "InvoiceCreateDttm", "ServicesOrderId", "WebOrderNbr", "ServicesRedemptionId", "StoreNbr", "AppointmentDttm",
    "AppointmentStatus", "SourceStatus", "AppointmentChannel", "OrderVoidReason", "OrderVoidDttm", "ServicesCategory",
    "PetEID", "SKU", "SKUDesc", "PrimaryFlag", "CancelledFlag", "NoShowFlag", "RebookFlag", "WalkInFlag", "TotalPrice",
    "Quantity", "AssignedEmployeeName", "RequestedEmployeeName", "AppointmentCreateDttm", "AppointmentUpdateDttm",
    "HardDeleteFlag", "file_dt_tm",
]
EXPORT_COLUMNS = FEED_COLUMNS[:-1]


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The newest line per (work order, product), only when nothing ties it."""
    return unique_latest_per_key(order_lines, ["work_order_id", "product_id"], "created_at")


def changed_bookings(sources: Sources, start, end) -> DataFrame:
    """Appointments updated in the window with work order, service order, current lines and products."""
    appts = changed_between(sources.appointments, "updated_at", start, end).withColumnRenamed("updated_at", "appt_updated_at")
    # Work order and order ids are unique, so the window's appointment count
    # bounds every step up to the orders; once counted, each step is
    # broadcast into the scan of the next table instead of shuffling it.
    bound = appts.count()
    with_pet = sources.work_orders.where(F.col("pet_id").isNotNull())
    with_wo = join_required(with_pet, [(broadcast_if_fits(appts, bound), ["work_order_id"])])
    orders = join_required(sources.service_orders, [(broadcast_if_fits(with_wo, bound), ["order_id"])])
    wanted = broadcast_if_fits(orders.select("work_order_id").distinct(), bound)
    lines = semi_join(sources.order_lines, wanted, "work_order_id")
    kept = current_lines(lines).withColumnRenamed("created_at", "line_created_at")
    dims = [(sources.products, ["product_id"])]
    return join_broadcast_dims(join_required(kept, [(broadcast_if_fits(orders, bound), ["work_order_id"])]), dims)


def service_feed_rows(sources: Sources, start, end) -> DataFrame:
    """The service booking batch for ``[start, end)`` (see the module docstring)."""
    bookings = changed_bookings(sources, start, end)
    customers = sources.shoppers.where(F.col("person_id").isNotNull()).select("customer_id", "person_id")
    # The window's bookings, once counted, are broadcast into the customer scan.
    joined = broadcast_if_fits(bookings, bookings.count()).join(customers, "person_id", "inner")
    return joined.select(
        F.col("customer_id").alias("EID"),
        F.lit(SOURCE_CODE).alias("ServicesSourceCD"),
        blank_if_null("appointment_id").alias("ServicesAppointmentId"),
        blank_if_null("work_order_number").alias("AppointmentNbr"),
        blank_if_null("appointment_number").alias("ServicesBookingNbr"),
        blank_if_null("invoice_number").alias("POSInvoiceId"),
        local_time_text("invoice_created_at").alias("InvoiceCreateDttm"),
        blank_if_null("order_id").alias("ServicesOrderId"),
        blank_if_null("order_number").alias("WebOrderNbr"),
        blank_if_null("redemption_id").alias("ServicesRedemptionId"),
        blank_if_null("store_nbr").alias("StoreNbr"),
        local_time_text("due_at").alias("AppointmentDttm"),
        blank_if_null("status").alias("AppointmentStatus"),
        prefixed(STATUS_PREFIX, "status").alias("SourceStatus"),
        channel_group("channel").alias("AppointmentChannel"),
        blank_if_null("void_reason").alias("OrderVoidReason"),
        local_time_text("voided_at").alias("OrderVoidDttm"),
        F.lit(SERVICE_CATEGORY).alias("ServicesCategory"),
        blank_if_null("pet_id").alias("PetEID"),
        blank_if_null("sku").alias("SKU"),
        F.col("sku_desc").alias("SKUDesc"),
        code_flag("class_id").alias("PrimaryFlag"),
        cancelled_flag("status").alias("CancelledFlag"),
        no_show_flag("status", "cancellation_reason").alias("NoShowFlag"),
        F.lit("0").alias("RebookFlag"),
        walk_in_flag("scheduled_start", "created_at").alias("WalkInFlag"),
        price_text("total_price", "quantity", "unit_price").alias("TotalPrice"),
        blank_if_null("quantity").alias("Quantity"),
        full_name("staff_first_name", "staff_last_name").alias("AssignedEmployeeName"),
        blank_if_null("requested_staff").alias("RequestedEmployeeName"),
        local_time_text("created_at").alias("AppointmentCreateDttm"),
        local_time_text("modified_at").alias("AppointmentUpdateDttm"),
        F.col("hard_deleted").alias("HardDeleteFlag"),
        run_stamp(end).alias("file_dt_tm"),
    )


class ServicePaths:
    """Where a service booking job keeps its target and exports."""

    def __init__(self, root: str):
        self.root = root
        self.target = join_path(root, "targets", "service_booking")

    def export(self, end) -> str:
        return join_path(self.root, "exports", "service_booking", EXPORT_PREFIX + stamp_digits(end))


def run_service_booking(spark: SparkSession, sources: Sources, paths: ServicePaths, start, end):
    """One scheduled run: build, refuse if empty, upsert on the four-part key, export one file."""
    sources.verified("shoppers", "appointments", "work_orders", "service_orders", "order_lines", "products")
    return publish_batch(
        service_feed_rows(sources, start, end),
        KeyedTarget(spark, paths.target),
        KEYS,
        paths.export(end),
        label=f"service booking batch [{start}, {end})",
    )


# ---------------------------------------------------------------- queries


def service_booking_feed(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Runs the service booking feed for one window into a new target and returns the batch."""
    paths = ServicePaths(fresh_dir(spark, "service_booking"))
    run_service_booking(spark, Sources(spark, source_dir), paths, start, end)
    return KeyedTarget(spark, paths.target).read()


def service_booking_export_file(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The exported service booking file read back, one all-string row per data line."""
    paths = ServicePaths(fresh_dir(spark, "service_booking_export"))
    run_service_booking(spark, Sources(spark, source_dir), paths, start, end)
    return read_export(spark, paths.export(end), EXPORT_COLUMNS)


def service_booking_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-off load over the whole recorded span: replaces the target and exports the rows."""
    sources = Sources(spark, source_dir).verified("shoppers", "appointments", "work_orders", "service_orders", "order_lines", "products")
    paths = ServicePaths(fresh_dir(spark, "service_booking_history"))
    rows = service_feed_rows(sources, HISTORY_START, HISTORY_END).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        KeyedTarget(spark, paths.target).commit(rows)
        export_feed(rows.drop("file_dt_tm"), paths.export(HISTORY_END))
    finally:
        rows.unpersist()
    return KeyedTarget(spark, paths.target).read()


def service_booking_target_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target built from March 2020 after merging April 2020 on the four-part key."""
    sources = Sources(spark, source_dir)
    paths = ServicePaths(fresh_dir(spark, "service_booking_upsert"))
    for start, end in (("2020-03-01", "2020-04-01"), ("2020-04-01", "2020-05-01")):
        try:
            run_service_booking(spark, sources, paths, start, end)
        except (EmptyBatchError, UpsertConflict):
            pass  # a refused window leaves the target as it was
    target = KeyedTarget(spark, paths.target).read()
    return target if target is not None else spark.createDataFrame([], service_feed_rows(sources, DEFAULT_START, DEFAULT_END).schema)


def changed_appointments(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Appointments changed in the window with every customer sharing the booking person."""
    s = Sources(spark, source_dir)
    appts = changed_between(s.appointments, "updated_at", start, end).select(
        "appointment_id", "person_id", "work_order_id", "updated_at"
    )
    customers = s.shoppers.where(F.col("person_id").isNotNull()).select("customer_id", "person_id")
    return customers.join(appts, "person_id", "inner").select("customer_id", "appointment_id", "work_order_id", "updated_at")


def latest_unique_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest order line per work order and product, kept only when nothing ties it."""
    lines = Sources(spark, source_dir).order_lines
    return current_lines(lines).select(*lines.columns)


def tied_order_lines_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line groups from which the newest-untied rule keeps nothing."""
    lines = Sources(spark, source_dir).order_lines
    groups = lines.groupBy("work_order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("created_at").alias("newest_created_at")
    )
    kept = current_lines(lines).select("work_order_id", "product_id")
    dropped = groups.join(
        kept,
        (groups["work_order_id"] == kept["work_order_id"]) & groups["product_id"].eqNullSafe(kept["product_id"]),
        "left_anti",
    )
    return dropped.select("work_order_id", "product_id", F.col("lines").cast("long"), "newest_created_at")


def service_booking_dropped_appointments(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Changed appointments that produce no booking row, with the first missing link."""
    s = Sources(spark, source_dir)
    appts = changed_between(s.appointments, "updated_at", start, end).select("appointment_id", "person_id", "work_order_id")
    persons = s.shoppers.where(F.col("person_id").isNotNull()).select("person_id").distinct().withColumn("_customer", F.lit(True))
    wo = s.work_orders.select("work_order_id", "order_id", "pet_id", F.lit(True).alias("_wo"))
    orders = s.service_orders.select("order_id", F.lit(True).alias("_order"))
    wanted = appts.select("work_order_id").distinct()
    kept = current_lines(s.order_lines.join(wanted, "work_order_id", "left_semi"))
    with_line = kept.select("work_order_id").distinct().withColumn("_line", F.lit(True))
    with_product = (
        kept.join(s.products.select("product_id"), "product_id", "left_semi")
        .select("work_order_id").distinct().withColumn("_product", F.lit(True))
    )
    checked = (
        appts.join(persons, "person_id", "left")
        .join(wo, "work_order_id", "left")
        .join(orders, "order_id", "left")
        .join(with_line, "work_order_id", "left")
        .join(with_product, "work_order_id", "left")
    )
    reason = (
        F.when(F.col("_customer").isNull(), F.lit("no_customer"))
        .when(F.col("_wo").isNull(), F.lit("no_work_order"))
        .when(F.col("_order").isNull(), F.lit("no_service_order"))
        .when(F.col("pet_id").isNull(), F.lit("no_pet"))
        .when(F.col("_line").isNull(), F.lit("no_order_line"))
        .when(F.col("_product").isNull(), F.lit("no_product"))
    )
    return checked.select("appointment_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def appointment_local_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment times as store-zone wall time text, '' when missing."""
    a = Sources(spark, source_dir).appointments
    return a.select(
        "appointment_id",
        local_time_text("due_at").alias("due_local"),
        local_time_text("scheduled_start").alias("start_local"),
        local_time_text("created_at").alias("created_local"),
        local_time_text("modified_at").alias("modified_local"),
        local_time_text("updated_at").alias("updated_local"),
    )


def appointment_channel_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking channel grouped into IN-STORE, DIGITAL, SRC or OTHER."""
    a = Sources(spark, source_dir).appointments
    return a.select("appointment_id", channel_group("channel").alias("channel_group"))


def appointment_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled and no-show flags of each appointment with an existing work order."""
    s = Sources(spark, source_dir)
    wo = s.work_orders.select("work_order_id", "cancellation_reason")
    joined = s.appointments.select("appointment_id", "work_order_id", "status").join(wo, "work_order_id", "inner")
    return joined.select(
        "appointment_id",
        cancelled_flag("status").alias("cancelled_flag"),
        no_show_flag("status", "cancellation_reason").alias("no_show_flag"),
    )


def sku_primary_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a SKU is a primary grooming service ('1'), an add-on ('0') or neither ('')."""
    p = Sources(spark, source_dir).products
    return p.select("product_id", code_flag("class_id").alias("primary_flag"))


def walk_in_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walk-in flag: booked less than five minutes before the start, or after it."""
    a = Sources(spark, source_dir).appointments
    return a.select("appointment_id", walk_in_flag("scheduled_start", "created_at").alias("walk_in_flag"))


def order_line_price_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line price as display text with thousands separators and two decimals."""
    lines = Sources(spark, source_dir).order_lines
    return lines.select("line_id", price_text("total_price", "quantity", "unit_price").alias("price_text"))


def staff_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned groomer's full name; NULL when either part is missing."""
    wo = Sources(spark, source_dir).work_orders
    return wo.select("work_order_id", full_name("staff_first_name", "staff_last_name").alias("full_name"))

