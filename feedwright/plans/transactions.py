"""Transaction details feed: changed, recent till lines with SKU and store numbers.

A run takes the till lines whose ``updated_at`` lies in the half-open window
``[start, end)``, that carry a transaction id and whose business day is within
the lookback before ``end``; stages that extract as a work table; joins the
small product and site masters; refuses an empty batch; upserts the batch
into the target keyed by (SKU, TransactionHeaderId); and exports it as one
pipe-delimited file under ``Transaction_Details_<run stamp>``.

Plan notes: the window and lookback predicates compare bare columns with
literals, so they reach the Parquet scan; the masters are broadcast only
after their row count is checked; there is no shuffle of the till lines.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import day_index, day_start_text, run_stamp, utc_date
from feedwright.operators.changes import LOOKBACK_DAYS, changed_between, lookback_start, within_lookback
from feedwright.operators.merge import UpsertConflict
from feedwright.operators.publish import EmptyBatchError, PublishResult, publish_batch
from feedwright.operators.relational import join_broadcast_dims
from feedwright.operators.replay import replay_upserts
from feedwright.session import fresh_dir, join_path, stamp_digits, utc_instant
from feedwright.sources.sinks import KeyedTarget, export_many, read_export, stage_table
from feedwright.sources.tables import Sources

# Upsert key of the transaction details target.
KEYS = ["SKU", "TransactionHeaderId"]
# Transaction ids per target partition. Ids grow with time, so a nightly batch
# (new sales and corrections within the lookback) touches only recent ranges.
TRANSACTION_ID_RANGE = 1_000_000


def target_partition() -> "F.Column":
    """Target partition of a row: its transaction id range (-1 for a NULL id)."""
    return F.coalesce(F.floor(F.col("TransactionHeaderId") / F.lit(TRANSACTION_ID_RANGE)), F.lit(-1)).cast("long")


def transaction_target(spark: SparkSession, path: str) -> KeyedTarget:
    """The transaction details target, partitioned by transaction id range."""
    return KeyedTarget(spark, path, partition=target_partition())
EXPORT_PREFIX = "Transaction_Details_"

# Default window of a one-off run: March 2020, stamped the morning after.
DEFAULT_START = "2020-03-01 00:00:00"
DEFAULT_END = "2020-04-01 00:00:00"
DEFAULT_RUN = "2020-04-01 06:00:00"

# Till line columns carried by the staged extract, in table order.
EXTRACT_COLUMNS = [
    "transaction_id", "business_day", "customer_id", "product_id", "location_id", "redemption_id",
    "sales_amt", "sales_qty", "return_amt", "return_qty", "discount_amt", "discount_qty",
    "discount_return_amt", "discount_return_qty", "clearance_amt", "clearance_qty",
    "clearance_return_amt", "clearance_return_qty", "coupon_amt", "coupon_qty",
    "net_sales_amt", "net_margin_amt", "exchange_rate", "loaded_at", "updated_at",
]

# Feed column <- source column, in output order (header spellings, misspelled ones included, are what receivers expect).
FEED_MAPPING = [
    ("TransactionHeaderId", "transaction_id"),
    ("TransactionDttm", "business_day"),
    ("EID", "customer_id"),
    ("SKU", "sku"),
    ("StoreNbr", "site_nbr"),
    ("LoyaltyRedemptionId", "redemption_id"),
    ("SalesAmount", "sales_amt"),
    ("SalesQuantity", "sales_qty"),
    ("ReturnAmount", "return_amt"),
    ("ReturnQuantity", "return_qty"),
    ("DiscountAmount", "discount_amt"),
    ("DiscountQuantity", "discount_qty"),
    ("DiscountReturnAmount", "discount_return_amt"),
    ("DiscountReturnQuantity", "discount_return_qty"),
    ("ClearenceAmount", "clearance_amt"),
    ("ClearenceQuantity", "clearance_qty"),
    ("ClearenceReturnAmount", "clearance_return_amt"),
    ("ClearenceReturnQuantity", "clearance_return_qty"),
    ("CouponAmount", "coupon_amt"),
    ("CouponQuantity", "coupon_qty"),
    ("NetSalesAmount", "net_sales_amt"),
    ("NetMarginAmount", "net_margin_amt"),
    ("ExchangeRatePCT", "exchange_rate"),
    ("CreateDttm", "loaded_at"),
    ("UpdateDttm", "updated_at"),
]
FEED_COLUMNS = [name for name, _ in FEED_MAPPING] + ["file_dt_tm"]
EXPORT_COLUMNS = FEED_COLUMNS[:-1]


def changed_lines(till_lines: DataFrame, start, end) -> DataFrame:
    """Till lines with ``start <= updated_at < end`` (all columns, repeats kept)."""
    return changed_between(till_lines, "updated_at", start, end)


def recent_lines(till_lines: DataFrame, end, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Till lines whose business day is on or after the UTC date of ``end`` minus ``days``."""
    return within_lookback(till_lines, "business_day", end, days)


def transaction_extract(till_lines: DataFrame, start, end, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The feed's extract: changed, recent till lines that carry a transaction id."""
    lines = recent_lines(changed_lines(till_lines, start, end), end, days)
    return lines.where(F.col("transaction_id").isNotNull()).select(*EXTRACT_COLUMNS)


def enrich_lines(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Till lines with ``sku`` and ``site_nbr``; a line missing either master drops out."""
    dims = [(products.select("product_id", "sku"), ["product_id"]), (stores.select("location_id", "site_nbr"), ["location_id"])]
    return join_broadcast_dims(lines, dims)


def feed_rows(enriched: DataFrame, run_ts) -> DataFrame:
    """Enriched lines renamed to the feed's columns, plus the run stamp."""
    cols = [F.col(src).alias(name) for name, src in FEED_MAPPING]
    return enriched.select(*cols, run_stamp(run_ts).alias("file_dt_tm"))


def nightly_batches(sources: Sources, first_day, nights: int) -> DataFrame:
    """Feed rows of the daily windows [d, d + 1 day) for ``nights`` days from ``first_day``, in one pass.

    Each row carries ``night`` (its window's index) and the run stamp of its
    window's end; the lookback is taken from each window's own end.
    """
    first = utc_instant(first_day)
    lines = changed_lines(sources.till_lines, first, first + timedelta(days=nights))
    lines = lines.where(F.col("transaction_id").isNotNull()).withColumn("night", day_index("updated_at", first))
    recent = lines.where(
        F.col("business_day") >= F.date_add(F.lit(first.date()), F.col("night") + 1 - LOOKBACK_DAYS)
    )
    enriched = enrich_lines(recent, sources.products, sources.stores)
    cols = [F.col(src).alias(name) for name, src in FEED_MAPPING]
    stamp = day_start_text(first, F.col("night") + 1)
    return enriched.select(*cols, stamp.alias("file_dt_tm"), "night")


def transaction_details_batch(sources: Sources, start, end, run_ts, staging_path: str | None = None) -> DataFrame:
    """The feed batch for one window. With ``staging_path`` the extract is staged there first."""
    extract = transaction_extract(sources.till_lines, start, end)
    if staging_path is not None:
        extract = stage_table(extract, staging_path)
    return feed_rows(enrich_lines(extract, sources.products, sources.stores), run_ts)


@dataclass
class TransactionPaths:
    """Where a transaction details job keeps its staged extract, target and exports."""

    root: str

    @property
    def staging(self) -> str:
        return join_path(self.root, "staging", "transaction_details_extract")

    @property
    def target(self) -> str:
        return join_path(self.root, "targets", "transaction_details")

    def export(self, run_ts) -> str:
        return join_path(self.root, "exports", "transaction_details", EXPORT_PREFIX + stamp_digits(run_ts))


def run_transaction_details(
    spark: SparkSession, sources: Sources, paths: TransactionPaths, start, end, run_ts, export: bool = True
) -> PublishResult:
    """One scheduled run: stage, build, refuse if empty, upsert, export."""
    sources.verified("till_lines", "products", "stores")
    batch = transaction_details_batch(sources, start, end, run_ts, staging_path=paths.staging)
    return publish_batch(
        batch,
        transaction_target(spark, paths.target),
        KEYS,
        paths.export(run_ts),
        export=export,
        label=f"transaction details batch [{start}, {end})",
    )


def _paths(spark: SparkSession, label: str) -> TransactionPaths:
    return TransactionPaths(fresh_dir(spark, label))


# ---------------------------------------------------------------- queries


def changed_till_lines(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Till lines whose update time falls in ``[start, end)``, all columns unchanged."""
    return changed_lines(Sources(spark, source_dir).till_lines, start, end)


def till_lines_in_lookback(spark: SparkSession, source_dir: str, end=DEFAULT_END, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Till lines whose business day is within ``days`` before ``end``, no upper bound."""
    lines = recent_lines(Sources(spark, source_dir).till_lines, end, days)
    return lines.select("transaction_id", "business_day", "product_id", "location_id", "updated_at")


def till_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every till line with its SKU and store number; lines without both masters drop out."""
    s = Sources(spark, source_dir)
    lines = s.till_lines.select("transaction_id", "business_day", "customer_id", "product_id", "location_id", "net_sales_amt")
    out = enrich_lines(lines, s.products, s.stores)
    return out.select(
        "transaction_id", "business_day", "customer_id", "product_id", "location_id", "net_sales_amt", "sku", "site_nbr"
    )


def transaction_details_staging(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The staged extract of one window, written as a work table (replacing the last one) and read back."""
    paths = _paths(spark, "transaction_details_staging")
    return stage_table(transaction_extract(Sources(spark, source_dir).till_lines, start, end), paths.staging)


def transaction_details_feed(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, run_ts=DEFAULT_RUN
) -> DataFrame:
    """Runs the feed for one window into a new target and returns the published batch."""
    paths = _paths(spark, "transaction_details")
    run_transaction_details(spark, Sources(spark, source_dir), paths, start, end, run_ts)
    return transaction_target(spark, paths.target).read()


def transaction_details_first_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run with no target: the target is created from the batch itself."""
    paths = _paths(spark, "transaction_details_first_run")
    run_transaction_details(spark, Sources(spark, source_dir), paths, DEFAULT_START, DEFAULT_END, DEFAULT_RUN)
    return transaction_target(spark, paths.target).read()


def transaction_details_export_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported file of one run read back: one all-string row per data line."""
    paths = _paths(spark, "transaction_details_export")
    run_transaction_details(spark, Sources(spark, source_dir), paths, DEFAULT_START, DEFAULT_END, DEFAULT_RUN)
    return read_export(spark, paths.export(DEFAULT_RUN), EXPORT_COLUMNS)


def _target_or_empty(spark: SparkSession, paths: TransactionPaths, source_dir: str) -> DataFrame:
    target = transaction_target(spark, paths.target).read()
    return target if target is not None else spark.createDataFrame([], feed_schema(spark, source_dir))


def _run_refusing(spark, sources, paths, start, end, run_ts, export: bool = True) -> None:
    """One run; a refused batch (empty, or matching a target row twice) leaves the target as it was."""
    try:
        run_transaction_details(spark, sources, paths, start, end, run_ts, export=export)
    except (EmptyBatchError, UpsertConflict):
        pass


def transaction_details_target_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target built from June 2020, after merging July 2020 (whose corrections update June's lines)."""
    sources = Sources(spark, source_dir)
    paths = _paths(spark, "transaction_details_upsert")
    _run_refusing(spark, sources, paths, "2020-06-01", "2020-07-01", "2020-07-01 00:00:00")
    _run_refusing(spark, sources, paths, "2020-07-01", "2020-08-01", "2020-08-01 00:00:00")
    return _target_or_empty(spark, paths, source_dir)


def daily_backfill(
    spark: SparkSession, sources: Sources, paths: TransactionPaths, first_day, last_day
) -> tuple[list[str], str | None]:
    """Runs one window per day, in order. Empty days are skipped; the first conflicting day stops the run.

    Returns the export folders written and the first failing day, if any.
    """
    day, last = utc_instant(first_day), utc_instant(last_day)
    exports, failed = [], None
    while day <= last:
        nxt = day + timedelta(days=1)
        try:
            run_transaction_details(spark, sources, paths, day, nxt, nxt)
            exports.append(paths.export(nxt))
        except EmptyBatchError:
            pass
        except UpsertConflict:
            failed = day.strftime("%Y-%m-%d")
            break
        day = nxt
    return exports, failed


def backfill(spark: SparkSession, sources: Sources, paths: TransactionPaths, first_day, last_day):
    """Daily windows from ``first_day`` to ``last_day`` applied in order, computed in one pass.

    Gives the target and exports of ``daily_backfill`` (one export folder per
    non-empty day before the first failing day), with one staged extract of
    all windows and one target write instead of one per day. Returns the
    replay result; ``first_failed`` is the index of the first failing day.
    A target that already exists is refused (``TargetExists``).
    """
    sources.verified("till_lines", "products", "stores")
    target = transaction_target(spark, paths.target).require_new()
    first, last = utc_instant(first_day), utc_instant(last_day)
    nights = (last - first).days + 1
    rows = stage_table(nightly_batches(sources, first, nights), paths.staging, partition_by=["night"])
    result = replay_upserts(rows, KEYS)
    # Exports come first: a target that exists is refused, so a run that stops between the two could not be repeated.
    export_many(
        [
            (rows.where(F.col("night") == n).drop("night", "file_dt_tm"), paths.export(first + timedelta(days=n + 1)))
            for n in result.applied
        ]
    )
    if result.applied:
        target.commit(result.target)
    if result.first_failed is not None:
        failed = (first + timedelta(days=result.first_failed)).strftime("%Y-%m-%d")
        logging.getLogger(__name__).warning("backfill stopped: the window of %s would match a target row twice", failed)
    return result


def transaction_details_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target after daily windows from 2020-10-01 to 2020-12-31, run in order from an empty target."""
    paths = _paths(spark, "transaction_details_backfill")
    sources = Sources(spark, source_dir)
    backfill(spark, sources, paths, "2020-10-01", "2020-12-31")
    target = transaction_target(spark, paths.target).read()
    if target is None:
        return spark.createDataFrame([], feed_schema(spark, source_dir))
    return target


def transaction_details_rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run that stopped after its upsert and before its export, run again with the same window and stamp."""
    sources = Sources(spark, source_dir)
    paths = _paths(spark, "transaction_details_rerun")
    start, end, run_ts = "2020-11-01", "2020-11-02", "2020-11-02 00:00:00"
    _run_refusing(spark, sources, paths, start, end, run_ts, export=False)
    _run_refusing(spark, sources, paths, start, end, run_ts)
    return _target_or_empty(spark, paths, source_dir)


def empty_batch_refusal(spark: SparkSession, source_dir: str) -> DataFrame:
    """An empty window is refused without touching target or export; a real window reports its row count."""
    sources = Sources(spark, source_dir)
    paths = _paths(spark, "transaction_details_guard")
    run_transaction_details(spark, sources, paths, "2020-02-01", "2020-03-01", "2020-03-01 06:00:00")
    target = transaction_target(spark, paths.target)
    before = target.current_version()
    try:
        run_transaction_details(spark, sources, paths, "2018-06-01", "2018-06-02", "2018-06-02 00:00:00")
        raise AssertionError("an empty batch was published")
    except EmptyBatchError:
        if target.current_version() != before:
            raise AssertionError("an empty batch changed the target")
    try:
        rows = run_transaction_details(spark, sources, paths, DEFAULT_START, DEFAULT_END, DEFAULT_RUN).rows
    except UpsertConflict as conflict:
        rows = conflict.batch_rows  # counted by the guard; the merge itself was refused
    return spark.createDataFrame([(rows,)], "batch_rows bigint")


def feed_schema(spark: SparkSession, source_dir: str):
    """The feed's output schema, from an unexecuted plan."""
    return transaction_details_batch(Sources(spark, source_dir), DEFAULT_START, DEFAULT_END, DEFAULT_RUN).schema


def _joined_batch(sources: Sources, start, end) -> DataFrame:
    extract = transaction_extract(sources.till_lines, start, end)
    return enrich_lines(extract, sources.products, sources.stores)


def batch_key_conflicts(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Upsert keys that repeat within a batch, with their copy count and whether all copies are equal."""
    batch = feed_rows(_joined_batch(Sources(spark, source_dir), start, end), DEFAULT_RUN)
    keyed = batch.where(F.col("TransactionHeaderId").isNotNull() & F.col("SKU").isNotNull())
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("TransactionHeaderId", "SKU").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") >= 2).select(
        "TransactionHeaderId", "SKU", F.col("copies").cast("long").alias("copies"),
        (F.col("versions") == 1).alias("identical"),
    )


def null_key_reinsertions(spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Batch rows whose SKU is NULL: they never match and are inserted again on every run."""
    joined = _joined_batch(Sources(spark, source_dir), start, end)
    return joined.where(F.col("sku").isNull()).select(
        F.col("transaction_id").alias("TransactionHeaderId"),
        F.col("business_day").alias("TransactionDttm"),
        F.col("site_nbr").alias("StoreNbr"),
        F.col("net_sales_amt").alias("NetSalesAmount"),
        "product_id",
    )


def lookback_missed_corrections(
    spark: SparkSession, source_dir: str, start=DEFAULT_START, end=DEFAULT_END, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Changed lines the feed skips because their business day is older than the lookback."""
    lines = changed_lines(Sources(spark, source_dir).till_lines, start, end)
    missed = lines.where(F.col("transaction_id").isNotNull() & (F.col("business_day") < F.lit(lookback_start(end, days))))
    return missed.select(
        "transaction_id", "product_id", "business_day", "updated_at",
        F.datediff(utc_date("updated_at"), F.col("business_day")).alias("days_late"),
    )
