"""Continuous versions of the feeds' current-state rules.

Every job reads a source table as a file stream (any number of files, in
any order, any micro-batch split), keeps what it knows in a keyed target
alone, never in Spark's state store, and can be stopped and started again on
the same folders: Spark resumes from the checkpoint, and the sinks record
the micro-batch id with each commit, so a micro-batch replayed after a
failure is recognised and not applied twice.

* ``latest_versions``  - newest version per key: each micro-batch is merged into
  a keyed target, where the newer row stays, whichever came first.
* ``daily_site_sales`` - current till rows and their daily totals per site,
  where a later version of a line retracts the one it supersedes.
* ``transaction_details`` - the transaction feed's rules applied to each
  micro-batch of till line changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import TEXT_FORMAT, utc_date
from feedwright.operators.changes import LOOKBACK_DAYS
from feedwright.plans.reports import LINE_KEY
from feedwright.plans.transactions import FEED_MAPPING, enrich_lines, transaction_target
from feedwright.session import fresh_dir, join_path
from feedwright.sources.sinks import KeyedTarget, export_feed
from feedwright.sources.tables import Sources, declared_schema


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a file stream with its declared schema.

    ``path`` may be a folder of Parquet files or a single file; the last
    character is written as a one-letter glob so that both forms list alike.
    """
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(glob)


@dataclass
class StreamPaths:
    """Checkpoint and output folders of one continuous job; reuse them to resume."""

    root: str

    @property
    def checkpoint(self) -> str:
        return join_path(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return join_path(self.root, "tables", name)

    def export(self, name: str) -> str:
        return join_path(self.root, "exports", name)


def _run_until_drained(query_df: DataFrame, sink, checkpoint: str) -> None:
    q = query_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _ordering(columns: list[str]) -> Column:
    # Greatest first with NULL last, at every position, under max().
    parts = []
    for c in columns:
        parts += [F.col(c).isNotNull().alias(f"_nn_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def _newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key, the greatest by ``order``; tasks combine their own rows before the shuffle."""
    top = rows.groupBy(*keys).agg(F.max(_ordering(order)).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in order])


def _already_applied(target: KeyedTarget, batch_id: int) -> bool:
    last = target.last_batch_id()
    return last is not None and last >= batch_id


# ------------------------------------------------------------- newest version per key


def latest_versions(
    spark: SparkSession,
    source_path: str,
    table: str,
    keys: list[str],
    order: list[str],
    paths: StreamPaths,
    required: list[str] = (),
    max_files_per_trigger: int | None = None,
    partition: Column | None = None,
) -> KeyedTarget:
    """Maintains the newest row per key of a streamed table in a keyed target.

    ``order`` lists the non-key columns that rank versions, most significant
    first, each greatest first with NULL last. Rows with a NULL in
    ``required`` are ignored. The newest of old and new rows doesn't depend on
    the order in which they come, so the target is all that the job remembers.
    With ``partition`` (an integer expression of the key) each micro-batch
    reads and rewrites only the target partitions it touches.
    """
    stream = table_stream(spark, source_path, table, max_files_per_trigger)
    for c in required:
        stream = stream.where(F.col(c).isNotNull())
    target = KeyedTarget(spark, paths.table(table + "_latest"), partition=partition)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(target, batch_id):
            return
        batch = _newest(batch, keys, order).persist()
        try:
            if batch.isEmpty():
                return
            touched = None if partition is None else target.partitions_of(batch)
            current = target.read(touched)
            merged = batch if current is None else _newest(current.select(*keys, *order).unionByName(batch), keys, order)
            target.commit(merged, batch_id, replace_all=touched is None, parts=touched)
        finally:
            batch.unpersist()

    _run_until_drained(stream, sink, paths.checkpoint)
    return target


# Ids per target partition of the continuous newest-version tables.
ID_RANGE = 1_000_000


def id_range(col: str) -> Column:
    """Partition of a row by a range of an id column (-1 for NULL)."""
    return F.coalesce(F.floor(F.col(col) / F.lit(ID_RANGE)), F.lit(-1)).cast("long")


TILL_ORDER = [
    "updated_at", "business_day", "customer_id", "location_id", "redemption_id", "sales_amt", "sales_qty",
    "return_amt", "return_qty", "discount_amt", "discount_qty", "discount_return_amt", "discount_return_qty",
    "clearance_amt", "clearance_qty", "clearance_return_amt", "clearance_return_qty", "coupon_amt", "coupon_qty",
    "net_sales_amt", "net_margin_amt", "exchange_rate", "loaded_at",
]
SHOPPER_ORDER = [
    "updated_at", "person_id", "loyalty_nbr", "enrollment_country", "profile_complete", "registration_channel",
    "member_descriptor",
]


def run_till_lines_latest(spark: SparkSession, source_path: str, paths: StreamPaths, max_files_per_trigger=None) -> DataFrame:
    """Drains the till line stream into the newest-version table and returns its rows."""
    target = latest_versions(
        spark, source_path, "till_lines", ["transaction_id", "product_id"], TILL_ORDER, paths,
        required=["transaction_id", "product_id", "updated_at"], max_files_per_trigger=max_files_per_trigger,
        partition=id_range("transaction_id"),
    )
    out = target.read()
    if out is None:
        out = spark.createDataFrame([], declared_schema("till_lines"))
    return out.select(
        "transaction_id", "product_id", "business_day", "customer_id", "location_id", "net_sales_amt", "updated_at"
    )


def run_shopper_changes(spark: SparkSession, source_path: str, paths: StreamPaths, max_files_per_trigger=None) -> DataFrame:
    """Drains the customer stream into the current-state table and returns its rows."""
    target = latest_versions(
        spark, source_path, "shoppers", ["customer_id"], SHOPPER_ORDER, paths,
        required=["customer_id"], max_files_per_trigger=max_files_per_trigger,
        partition=id_range("customer_id"),
    )
    cols = ["customer_id", "person_id", "loyalty_nbr", "enrollment_country", "profile_complete",
            "registration_channel", "member_descriptor", "updated_at"]
    out = target.read()
    return (out if out is not None else spark.createDataFrame([], declared_schema("shoppers"))).select(*cols)


def till_lines_latest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each (transaction, product) from till lines consumed as a stream."""
    paths = StreamPaths(fresh_dir(spark, "till_lines_latest_stream"))
    return run_till_lines_latest(spark, Sources(spark, source_dir).path("till_lines"), paths)


def shopper_changes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state customer table maintained from customer master changes consumed as a stream."""
    paths = StreamPaths(fresh_dir(spark, "shopper_changes_stream"))
    return run_shopper_changes(spark, Sources(spark, source_dir).path("shoppers"), paths)


# ------------------------------------------------------------- daily totals with retraction

_SALES_COLUMNS = LINE_KEY + ["updated_at", "location_id", "business_day", "net_sales_amt", "sales_qty", "return_qty"]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _current_rows(rows: DataFrame) -> DataFrame:
    """Rows at the newest update time of their line (all rows when that time is NULL)."""
    newest = rows.groupBy(*LINE_KEY).agg(F.max("updated_at").alias("_newest"))
    newest = newest.select(*[F.col(k).alias(f"_n_{k}") for k in LINE_KEY], "_newest")
    cond = None
    for k in LINE_KEY:
        c = rows[k].eqNullSafe(newest[f"_n_{k}"])
        cond = c if cond is None else cond & c
    joined = rows.join(newest, cond, "inner")
    return joined.where(F.col("_newest").isNull() | (F.col("updated_at") == F.col("_newest"))).select(*rows.columns)


_GROUPS = ["location_id", "business_day"]
# Width, in microseconds, of the load-time ranges that partition the current rows.
_LOAD_RANGE_MICROS = 30 * 86_400_000_000


def _line_partition() -> Column:
    """Partition of a current row: a 30-day range of its load time (part of the line's key)."""
    return F.coalesce(F.floor(F.unix_micros("loaded_at") / F.lit(_LOAD_RANGE_MICROS)), F.lit(-1)).cast("long")


def _day_partition() -> Column:
    """Partition of a daily total: the month of its business day."""
    return F.coalesce(F.year("business_day") * 12 + F.month("business_day"), F.lit(-1)).cast("long")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    units = F.coalesce(F.sum("sales_qty"), F.lit(0)) - F.coalesce(F.sum("return_qty"), F.lit(0))
    return rows.groupBy(*_GROUPS).agg(
        (F.count(F.lit(1)) * sign).cast("long").alias("lines"),
        (F.coalesce(F.sum("net_sales_amt"), F.lit(0)) * sign).cast("decimal(28,2)").alias("net_sales"),
        (F.count("net_sales_amt") * sign).cast("long").alias("net_count"),
        (units * sign).cast("long").alias("units"),
    )


def _add_totals(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Totals plus signed deltas per (site, day).

    A group left without lines stays, with zero lines, so that every touched
    partition is rewritten; the report form leaves such groups out.
    """
    both = current.select(*_GROUPS, "lines", "net_sales", "net_count", "units").unionByName(delta)
    summed = both.groupBy(*_GROUPS).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("net_sales").cast("decimal(28,2)").alias("net_sales"),
        F.sum("net_count").cast("long").alias("net_count"),
        F.sum("units").cast("long").alias("units"),
    )
    return summed


def daily_site_sales(spark: SparkSession, source_path: str, paths: StreamPaths, max_files_per_trigger=None) -> KeyedTarget:
    """Maintains current till rows and daily totals per site from a stream of till lines.

    Each micro-batch replaces the current rows of the lines it touches (a
    later version supersedes, equal newest versions all count) and applies
    the difference to the totals: the superseded rows' contributions are
    subtracted and the new current rows' added. Both tables are partitioned
    (current rows by load-time range, a key part; totals by month), so a
    micro-batch reads and rewrites only the partitions it touches. Totals
    commit before current rows, each with the micro-batch id, so a replayed
    micro-batch is applied exactly once.
    """
    stream = table_stream(spark, source_path, "till_lines", max_files_per_trigger).select(*_SALES_COLUMNS)
    lines_t = KeyedTarget(spark, paths.table("current_till_rows"), partition=_line_partition())
    totals_t = KeyedTarget(spark, paths.table("store_daily_sales"), partition=_day_partition())

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cached = [batch]
        try:
            apply(batch, batch_id, cached)
        finally:
            for df in cached:
                df.unpersist()

    def apply(batch: DataFrame, batch_id: int, cached: list) -> None:
        if _already_applied(lines_t, batch_id) or batch.isEmpty():
            return
        first = lines_t.current_version() is None
        touched_parts = None if first else lines_t.partitions_of(batch)
        old_part = batch.where(F.lit(False)) if first else lines_t.read(touched_parts).select(*_SALES_COLUMNS)
        keys = batch.select(*LINE_KEY).distinct()
        superseded = old_part.join(keys, _null_safe_on(old_part, keys, LINE_KEY), "left_semi").persist()
        rest = old_part.join(keys, _null_safe_on(old_part, keys, LINE_KEY), "left_anti")
        renewed = _current_rows(superseded.unionByName(batch)).persist()
        cached += [superseded, renewed]
        if not _already_applied(totals_t, batch_id):
            delta = _contributions(renewed, 1).unionByName(_contributions(superseded, -1))
            if totals_t.current_version() is None:
                totals_t.commit(_add_totals(delta.where(F.lit(False)), delta), batch_id)
            else:
                day_parts = totals_t.partitions_of(delta)
                merged = _add_totals(totals_t.read(day_parts), delta)
                totals_t.commit(merged, batch_id, replace_all=False, parts=day_parts)
        lines_t.commit(rest.unionByName(renewed), batch_id, replace_all=first, parts=touched_parts)

    _run_until_drained(stream, sink, paths.checkpoint)
    return totals_t


def daily_totals_view(totals: DataFrame) -> DataFrame:
    """The maintained totals in report form: net sales NULL when no line had one."""
    net = F.when(F.col("net_count") > 0, F.col("net_sales")).cast("decimal(28,2)")
    kept = totals.where(F.col("lines") > 0)
    return kept.select("location_id", "business_day", "lines", net.alias("net_sales"), "units")


def store_daily_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per site maintained from till lines consumed as a stream; late lines still count."""
    paths = StreamPaths(fresh_dir(spark, "store_daily_sales_stream"))
    totals = daily_site_sales(spark, Sources(spark, source_dir).path("till_lines"), paths).read()
    if totals is None:
        empty = "location_id bigint, business_day date, lines bigint, net_sales decimal(28,2), net_count bigint, units bigint"
        totals = spark.createDataFrame([], empty)
    return daily_totals_view(totals)


# ------------------------------------------------------------- continuous transaction feed


def continuous_feed_rows(changes: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The transaction feed's rules applied to a set of line changes.

    A change at time ``u`` is treated as belonging to the daily window that
    contains it: its lookback starts at (UTC date of u) + 1 day - 90 days and
    its run stamp is the end of that day.
    """
    day = utc_date("updated_at")
    recent = changes.where(
        F.col("transaction_id").isNotNull()
        & F.col("updated_at").isNotNull()
        & (F.col("business_day") >= F.date_add(day, 1 - LOOKBACK_DAYS))
    )
    enriched = enrich_lines(recent, products, stores)
    stamp = F.date_format(F.date_add(utc_date("updated_at"), 1).cast("timestamp"), TEXT_FORMAT)
    return enriched.select(
        *[F.col(src).alias(name) for name, src in FEED_MAPPING],
        stamp.alias("file_dt_tm"),
        F.coalesce("loaded_at", F.lit("1900-01-01").cast("timestamp")).alias(_LINE),
    )


# A product may be sold twice in one transaction; the time a line was loaded tells its lines apart,
# and its corrections repeat that time. The target keeps it, results and exports leave it out.
_LINE = "_line_loaded_at"
_FEED_KEYS = ["SKU", "TransactionHeaderId", _LINE]
# The first micro-batch holds all sales so far, too many for one file and one writer.
EXPORT_RECORDS = 1_000_000


def continuous_transaction_details(
    spark: SparkSession, sources: Sources, paths: StreamPaths, max_files_per_trigger=None
) -> KeyedTarget:
    """Runs the transaction details feed on each micro-batch of till line changes.

    The target keeps the newest version of each sales line: a
    version arriving after a newer one never replaces it, whatever the
    arrival order. Rows with a NULL key part never match and are kept as
    they arrive. Each non-empty micro-batch is exported before the target takes
    it, so a run that stops in between exports it again. Export files hold up to
    ``EXPORT_RECORDS`` rows each and are written side by side.
    """
    sources.verified("till_lines", "products", "stores")
    stream = table_stream(spark, sources.path("till_lines"), "till_lines", max_files_per_trigger)
    target = transaction_target(spark, paths.table("transaction_details"))
    order = [name for name, _ in FEED_MAPPING if name not in _FEED_KEYS]
    order = ["UpdateDttm"] + [c for c in order if c != "UpdateDttm"] + ["file_dt_tm"]

    def newest(rows: DataFrame) -> DataFrame:
        return _newest(rows.where(F.col("SKU").isNotNull() & F.col("TransactionHeaderId").isNotNull()), _FEED_KEYS, order)

    columns = [name for name, _ in FEED_MAPPING] + ["file_dt_tm", _LINE]

    def sink(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(target, batch_id):
            return
        rows = continuous_feed_rows(batch, sources.products, sources.stores).persist()
        try:
            n = rows.count()
            if not n:
                return
            folder = join_path(paths.export("transaction_details"), f"batch_{batch_id:08d}")
            export_feed(rows.drop("file_dt_tm", _LINE), folder, single_file=False, max_records=EXPORT_RECORDS, rows=n)
            unkeyed = rows.where(F.col("SKU").isNull() | F.col("TransactionHeaderId").isNull()).select(*columns)
            parts = target.partitions_of(rows)
            if target.current_version() is None:
                merged = newest(rows).select(*columns).unionByName(unkeyed)
                target.commit(merged, batch_id, parts=parts)
            else:
                # Only the id ranges this micro-batch touches are read and rewritten.
                current = target.read(parts)
                keys = rows.select(*_FEED_KEYS).where(F.col("SKU").isNotNull() & F.col("TransactionHeaderId").isNotNull()).distinct()
                touched = current.join(keys, _FEED_KEYS, "left_semi")
                rest = current.join(keys, _FEED_KEYS, "left_anti")
                renewed = newest(touched.unionByName(rows.select(*columns))).select(*columns)
                merged = rest.unionByName(renewed).unionByName(unkeyed)
                target.commit(merged.select(*columns), batch_id, replace_all=False, parts=parts)
        finally:
            rows.unpersist()

    _run_until_drained(stream, sink, paths.checkpoint)
    return target


def transaction_details_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction details target maintained continuously from till line changes."""
    paths = StreamPaths(fresh_dir(spark, "transaction_details_stream"))
    sources = Sources(spark, source_dir)
    rows = continuous_transaction_details(spark, sources, paths).read()
    if rows is None:  # nothing was sold
        rows = continuous_feed_rows(sources.till_lines.where(F.lit(False)), sources.products, sources.stores)
    return rows.drop(_LINE)
