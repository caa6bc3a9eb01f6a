"""Loyalty summary feed: changed loyalty customers with enrollment, current tier and pet count.

A nightly batch takes the customer versions stamped exactly at the batch
time that carry a real loyalty number, joins each to the newest member
version of its loyalty account (with one of its tier rankings, ties broken
deterministically) and to the customer's active pet count, upserts the
batch on EID and exports it in files of at most 12,000,000 rows.

The account ranking and the pet count are computed only for the accounts
and customers of the batch: the batch's keys are semi-joined into both
inputs before their windows and aggregates, so a nightly run does not rank
every account of the program.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import blank_if_null, default_if_null
from feedwright.functions.times import day_index, timestamp_text
from feedwright.operators.changes import changed_at, filter_eligible
from feedwright.operators.replay import ReplayResult, replay_missed, replay_upserts
from feedwright.operators.dedupe import latest_per_key
from feedwright.operators.relational import broadcast_if_fits, join_optional, row_counts
from feedwright.operators.merge import UpsertConflict, upsert
from feedwright.operators.publish import EmptyBatchError, publish_batch
from feedwright.plans.pets import active_counts
from feedwright.session import fresh_dir, instant_lit, join_path, stamp_digits, utc_instant
from feedwright.sources.sinks import KeyedTarget, export_file_report, export_many, read_export, stage_table
from feedwright.sources.tables import Sources

KEYS = ["EID"]
EXPORT_PREFIX = "Loyalty_Summary_"
# Rows per export file of the loyalty feed.
MAX_RECORDS_PER_FILE = 12_000_000
# id_type of the accounts that carry the loyalty number (compared exactly).
LOYALTY_ID_TYPE = "LoyaltyID"
DEFAULT_BATCH = "2020-06-15 02:00:00"

# Customer columns whose distinct combinations form the loyalty feed's input.
CUSTOMER_COLUMNS = [
    "customer_id", "enrollment_country", "profile_complete", "loyalty_nbr", "updated_at",
    "registration_channel", "member_descriptor",
]
TIER_COLUMNS = [
    "account_id", "member_id", "enrolled_at", "enrollment_location", "updated_at",
    "ranking_set", "tier_level", "level_joined_at", "expires_at",
]
# Tie-breaks after the newest member version, each greatest first, NULL last.
TIER_TIE_BREAK = ["member_id", "level_joined_at", "ranking_set", "tier_level", "expires_at", "enrolled_at", "enrollment_location"]
SHOPPER_TIE_BREAK = ["person_id", "loyalty_nbr", "enrollment_country", "profile_complete", "registration_channel", "member_descriptor"]

FEED_COLUMNS = [
    "EID", "LoyaltyNbr", "ProfileCompletionFlag", "CountryOfEnrollment", "EnrollmentDttm", "StoreOfEnrollment",
    "TotalPets", "RegistrationChannel", "MemberDescriptor", "RankingSet", "RankingSetLevel",
    "RankingSetLevelJoinDate", "RankingMemberDescriptorExpirationDate", "file_dt_tm",
]


def eligible_customers(shoppers: DataFrame) -> DataFrame:
    """Distinct customer versions with a real loyalty number (non-NULL, not 0); person_id ignored."""
    valid = filter_eligible(shoppers, not_null=["loyalty_nbr"], not_equals={"loyalty_nbr": 0})
    return valid.select(*CUSTOMER_COLUMNS).distinct()


def latest_tiers(
    accounts: DataFrame, tiers: DataFrame, only_accounts: DataFrame | None = None, member_rows: int | None = None
) -> DataFrame:
    """Per loyalty account: the newest member version with one of its rankings.

    ``only_accounts`` (one column, account_id) restricts the work to those
    accounts; ``member_rows``, when known, is the number of their distinct members.
    """
    acc = accounts.where(F.col("id_type") == F.lit(LOYALTY_ID_TYPE))
    rankings = tiers.select("member_id", "ranking_set", "tier_level", "level_joined_at", "expires_at")
    if only_accounts is not None:
        acc = acc.join(only_accounts, "account_id", "left_semi")
        # Reduce the rankings to the members of those accounts, broadcast behind a count.
        members = acc.select("member_id").distinct()
        n = member_rows if member_rows is not None else members.count()
        rankings = rankings.join(broadcast_if_fits(members, n), "member_id", "left_semi")
    acc = acc.select("account_id", "member_id", "enrolled_at", "enrollment_location", "updated_at")
    ranked = join_optional(acc, [(rankings, ["member_id"])])
    return latest_per_key(ranked, ["account_id"], "updated_at", TIER_TIE_BREAK).select(*TIER_COLUMNS)


def loyalty_feed_rows(sources: Sources, batch_ts) -> DataFrame:
    """The loyalty summary batch for one batch time (see the module docstring)."""
    return loyalty_rows(sources, [batch_ts]).drop("_batch_ts")


def loyalty_rows(sources: Sources, stamps: list) -> DataFrame:
    """Loyalty batches of several batch times at once; ``_batch_ts`` tells each row's batch.

    A customer version belongs to the batch whose time it carries exactly,
    so the batches of many nights are disjoint and computed in one pass.
    """
    changed = sources.shoppers.where(F.col("updated_at").isin(*[instant_lit(s) for s in stamps]))
    customers = eligible_customers(changed)
    # The batch's customer versions bound both key lists; once counted, the
    # lists are broadcast into the account and link scans, which then need no shuffle.
    bound = customers.count()
    accounts = broadcast_if_fits(customers.select(F.col("loyalty_nbr").alias("account_id")).distinct(), bound)
    batch_customers = broadcast_if_fits(customers.select("customer_id").distinct(), bound)
    links = sources.pet_owners.join(batch_customers, "customer_id", "left_semi")
    pet_ids = links.select("pet_id").distinct()
    batch_accounts = sources.loyalty_accounts.where(F.col("id_type") == F.lit(LOYALTY_ID_TYPE)).join(accounts, "account_id", "left_semi")
    sizes = row_counts({"members": batch_accounts.select("member_id").distinct(), "pets": pet_ids})
    tiers = latest_tiers(sources.loyalty_accounts, sources.member_tiers, only_accounts=accounts, member_rows=sizes["members"])
    batch_pets = sources.pets.join(broadcast_if_fits(pet_ids, sizes["pets"]), "pet_id", "left_semi")
    pets = active_counts(links, batch_pets)
    joined = (
        customers.join(tiers, customers["loyalty_nbr"] == tiers["account_id"], "inner")
        .join(pets, "customer_id", "left")
    )
    return joined.select(
        customers["customer_id"].alias("EID"),
        customers["loyalty_nbr"].alias("LoyaltyNbr"),
        default_if_null(customers["profile_complete"], False).alias("ProfileCompletionFlag"),
        blank_if_null(customers["enrollment_country"]).alias("CountryOfEnrollment"),
        timestamp_text(tiers["enrolled_at"]).alias("EnrollmentDttm"),
        blank_if_null(tiers["enrollment_location"]).alias("StoreOfEnrollment"),
        default_if_null(F.col("pet_count"), 0).cast("long").alias("TotalPets"),
        customers["registration_channel"].alias("RegistrationChannel"),
        customers["member_descriptor"].alias("MemberDescriptor"),
        tiers["ranking_set"].alias("RankingSet"),
        tiers["tier_level"].alias("RankingSetLevel"),
        timestamp_text(tiers["level_joined_at"]).alias("RankingSetLevelJoinDate"),
        timestamp_text(tiers["expires_at"]).alias("RankingMemberDescriptorExpirationDate"),
        timestamp_text(customers["updated_at"]).alias("file_dt_tm"),
        customers["updated_at"].alias("_batch_ts"),
    )


class LoyaltyPaths:
    """Where a loyalty summary job keeps its target and exports."""

    def __init__(self, root: str):
        self.root = root
        self.target = join_path(root, "targets", "loyalty_summary")

    def export(self, batch_ts) -> str:
        return join_path(self.root, "exports", "loyalty_summary", EXPORT_PREFIX + stamp_digits(batch_ts))


def run_loyalty_summary(spark: SparkSession, sources: Sources, paths: LoyaltyPaths, batch_ts, max_records: int = MAX_RECORDS_PER_FILE):
    """One nightly run: build, refuse if empty, upsert on EID, export capped files."""
    sources.verified("shoppers", "loyalty_accounts", "member_tiers", "pet_owners", "pets")
    return publish_batch(
        loyalty_feed_rows(sources, batch_ts),
        KeyedTarget(spark, paths.target),
        KEYS,
        paths.export(batch_ts),
        max_records=max_records,
        label=f"loyalty summary batch {batch_ts}",
    )


# ---------------------------------------------------------------- queries


def eligible_loyalty_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer versions that carry a real loyalty number, over all time."""
    return eligible_customers(Sources(spark, source_dir).shoppers)


def shoppers_changed_at_batch(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """Customer rows stamped exactly with one nightly batch time."""
    return changed_at(Sources(spark, source_dir).shoppers, "updated_at", batch_ts)


def latest_member_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each loyalty number, the newest member version with one of its tier rankings."""
    s = Sources(spark, source_dir)
    return latest_tiers(s.loyalty_accounts, s.member_tiers)


def latest_shopper_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each customer: its newest master row, ties broken by the other columns."""
    return latest_versions(Sources(spark, source_dir).shoppers)


def latest_versions(shoppers: DataFrame) -> DataFrame:
    """Newest version per customer, ties broken by the other columns, greatest first with NULL last."""
    return latest_per_key(shoppers, ["customer_id"], "updated_at", SHOPPER_TIE_BREAK).select(*shoppers.columns)


def loyalty_date_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier join and expiry times as UTC text; a missing time stays NULL."""
    tiers = Sources(spark, source_dir).member_tiers
    return tiers.select(
        "member_id",
        timestamp_text("level_joined_at").alias("joined_text"),
        timestamp_text("expires_at").alias("expires_text"),
    )


def loyalty_unmatched_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose loyalty number has no loyalty-program account."""
    s = Sources(spark, source_dir)
    numbers = filter_eligible(s.shoppers, not_null=["loyalty_nbr"], not_equals={"loyalty_nbr": 0})
    numbers = numbers.select("customer_id", "loyalty_nbr").distinct()
    accounts = s.loyalty_accounts.where(F.col("id_type") == F.lit(LOYALTY_ID_TYPE)).select(
        F.col("account_id").alias("loyalty_nbr")
    )
    return numbers.join(accounts, "loyalty_nbr", "left_anti").select("customer_id", "loyalty_nbr")


def loyalty_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty accounts per ranking set and tier level, by their current tier."""
    s = Sources(spark, source_dir)
    tiers = latest_tiers(s.loyalty_accounts, s.member_tiers)
    return tiers.groupBy("ranking_set", "tier_level").agg(F.count(F.lit(1)).alias("accounts"))


def loyalty_summary_feed(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """Runs the loyalty feed for one batch time into a new target and returns the batch."""
    paths = LoyaltyPaths(fresh_dir(spark, "loyalty_summary"))
    run_loyalty_summary(spark, Sources(spark, source_dir), paths, batch_ts)
    return KeyedTarget(spark, paths.target).read()


def nightly_runs(spark: SparkSession, sources: Sources, paths: LoyaltyPaths, first_day, last_day, hour: int = 2):
    """Applies one batch per day at ``hour``:00 UTC, in order; empty nights are skipped, a conflict stops."""
    day, last = utc_instant(first_day), utc_instant(last_day)
    published, failed = [], None
    while day <= last:
        batch_ts = day + timedelta(hours=hour)
        try:
            run_loyalty_summary(spark, sources, paths, batch_ts)
            published.append(batch_ts)
        except EmptyBatchError:
            pass
        except UpsertConflict:
            failed = batch_ts
            break
        day = day + timedelta(days=1)
    return published, failed


def _staged_nights(sources: Sources, paths: LoyaltyPaths, first_day, last_day, hour: int) -> tuple[DataFrame, list]:
    """The batches of all nights, told apart by column ``night`` and staged by it, and their batch times."""
    sources.verified("shoppers", "loyalty_accounts", "member_tiers", "pet_owners", "pets")
    first = utc_instant(first_day) + timedelta(hours=hour)
    nights = (utc_instant(last_day) - utc_instant(first_day)).days + 1
    stamps = [first + timedelta(days=i) for i in range(nights)]
    rows = loyalty_rows(sources, stamps).withColumn("night", day_index("_batch_ts", first)).drop("_batch_ts")
    return stage_table(rows, join_path(paths.root, "staging", "loyalty_nights"), partition_by=["night"]), stamps


def _publish_nights(target: KeyedTarget, rows: DataFrame, result: ReplayResult, stamps: list, paths: LoyaltyPaths) -> None:
    """Exports every applied night and then commits the target, so that a stopped run can simply be repeated."""
    export_many(
        [(rows.where(F.col("night") == n).drop("night", "file_dt_tm"), paths.export(stamps[n])) for n in result.applied],
        single_file=False,
        max_records=MAX_RECORDS_PER_FILE,
    )
    if result.applied:
        target.commit(result.target)


def replay_nights(spark: SparkSession, sources: Sources, paths: LoyaltyPaths, first_day, last_day, hour: int = 2):
    """``nightly_runs`` into a new target, computed in one pass: same target and capped exports, one target write.

    A target that already exists is refused (``TargetExists``).
    """
    target = KeyedTarget(spark, paths.target).require_new()
    rows, stamps = _staged_nights(sources, paths, first_day, last_day, hour)
    result = replay_upserts(rows, KEYS)
    _publish_nights(target, rows, result, stamps, paths)
    return result


def load_missed_nights(spark: SparkSession, sources: Sources, paths: LoyaltyPaths, first_day, last_day, hour: int = 2):
    """Loads nights that the target missed, in order, keeping its rows and whatever is newer than the night.

    A night on which two rows would replace one target row ends the load before it.
    Without a target, the nights make a new one.
    """
    target = KeyedTarget(spark, paths.target)
    held = target.read()
    if held is None:
        return replay_nights(spark, sources, paths, first_day, last_day, hour)
    rows, stamps = _staged_nights(sources, paths, first_day, last_day, hour)
    result = replay_missed(held, rows, KEYS, "file_dt_tm")
    _publish_nights(target, rows, result, stamps, paths)
    return result


def loyalty_summary_target_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target after the thirty nightly batches of June 2020, applied in order from an empty target."""
    sources = Sources(spark, source_dir)
    paths = LoyaltyPaths(fresh_dir(spark, "loyalty_summary_month"))
    replay_nights(spark, sources, paths, "2020-06-01", "2020-06-30")
    target = KeyedTarget(spark, paths.target).read()
    if target is None:
        return spark.createDataFrame([], loyalty_feed_rows(sources, DEFAULT_BATCH).schema)
    return target


def loyalty_summary_missed_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target of June 2020 after the second half of May, which it had missed, is loaded into it."""
    sources = Sources(spark, source_dir)
    paths = LoyaltyPaths(fresh_dir(spark, "loyalty_summary_missed"))
    replay_nights(spark, sources, paths, "2020-06-01", "2020-06-30")
    load_missed_nights(spark, sources, paths, "2020-05-16", "2020-05-31")
    target = KeyedTarget(spark, paths.target).read()
    return spark.createDataFrame([], loyalty_feed_rows(sources, DEFAULT_BATCH).schema) if target is None else target


def loyalty_capped_export(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH, max_records: int = 5) -> DataFrame:
    """The loyalty export written with a small row cap: one row per file with its header and row count."""
    paths = LoyaltyPaths(fresh_dir(spark, "loyalty_capped_export"))
    run_loyalty_summary(spark, Sources(spark, source_dir), paths, batch_ts, max_records=max_records)
    return export_file_report(spark, paths.export(batch_ts)).select("header", "data_rows")


def loyalty_summary_export_file(spark: SparkSession, source_dir: str, batch_ts=DEFAULT_BATCH) -> DataFrame:
    """The exported loyalty summary files read back, one all-string row per data line."""
    paths = LoyaltyPaths(fresh_dir(spark, "loyalty_summary_export"))
    run_loyalty_summary(spark, Sources(spark, source_dir), paths, batch_ts)
    return read_export(spark, paths.export(batch_ts), FEED_COLUMNS[:-1])


def upsert_with_new_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """A keyed upsert whose batch brings a column the target lacks, into a target with a column the batch lacks.

    Target: the channel of each customer before 2020, flagged as legacy.
    Batch: channel and descriptor of customers changed in 2020 (customers
    with one distinct version only). Updated rows keep their legacy flag and
    take the descriptor; untouched rows get a NULL descriptor; inserted rows
    a NULL legacy flag.
    """
    shoppers = Sources(spark, source_dir).shoppers
    before = shoppers.where(F.col("updated_at") < instant_lit("2020-01-01"))
    target = before.select("customer_id", "registration_channel").distinct().withColumn("legacy_flag", F.lit("L"))
    during = shoppers.where(
        (F.col("updated_at") >= instant_lit("2020-01-01")) & (F.col("updated_at") < instant_lit("2021-01-01"))
    )
    versions = during.select("customer_id", "registration_channel", "member_descriptor").distinct()
    single = versions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("customer_id")
    batch = versions.join(single, "customer_id", "left_semi")
    store = KeyedTarget(spark, join_path(fresh_dir(spark, "customer_channels"), "target"))
    store.commit(target)
    rows = batch.count()
    store.commit(upsert(store.read(), batch, ["customer_id"], batch_rows=rows))
    return store.read()
