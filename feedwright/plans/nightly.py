"""The nightly run: all four feeds, each with its own target, in order of the nights.

The feeds don't depend on each other, so they run side by side. A feed that has
nothing to publish, whose batch conflicts with its target, or whose sources don't
have their declared columns leaves its target as it is; it stops neither the other
feeds nor its own later nights. Any other failure ends the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.merge import UpsertConflict
from feedwright.operators.publish import EmptyBatchError, PublishResult
from feedwright.plans import loyalty, pets, service, transactions
from feedwright.session import fresh_dir, utc_instant
from feedwright.sources.sinks import KeyedTarget
from feedwright.sources.tables import CatalogSources, SchemaMismatch, Sources

log = logging.getLogger(__name__)

#: Hour of the day (UTC) whose stamp the loyalty and pet batches carry.
BATCH_HOUR = 2
REPORT = "night date, feed string, outcome string, batch_rows long, updated long, inserted long, target_rows long"


@dataclass
class Feed:
    """A feed's name, the folder of its target, and the run for one night."""

    name: str
    target: str
    run: Callable[[Sources, datetime], PublishResult]


def feeds(spark: SparkSession, root: str) -> list[Feed]:
    """The four feeds with their targets and exports under ``root``."""
    loyalty_paths, pet_paths = loyalty.LoyaltyPaths(root), pets.PetPaths(root)
    service_paths, till_paths = service.ServicePaths(root), transactions.TransactionPaths(root)
    stamp, day = timedelta(hours=BATCH_HOUR), timedelta(days=1)
    return [
        Feed("loyalty", loyalty_paths.target, lambda s, d: loyalty.run_loyalty_summary(spark, s, loyalty_paths, d + stamp)),
        Feed("pet", pet_paths.target, lambda s, d: pets.run_pet_profile(spark, s, pet_paths, d + stamp)),
        Feed("service", service_paths.target, lambda s, d: service.run_service_booking(spark, s, service_paths, d, d + day)),
        Feed("transaction", till_paths.target, lambda s, d: transactions.run_transaction_details(spark, s, till_paths, d, d + day, d + day)),
    ]


def run_night(spark: SparkSession, feed: Feed, sources: Sources, night: datetime) -> tuple:
    """Runs one feed for one night and reports what it changed, as a row of ``REPORT``."""
    rows = updated = inserted = 0
    try:
        result = feed.run(sources, night)
        outcome, rows, updated, inserted = "published", result.rows, result.updated, result.inserted
    except EmptyBatchError:
        outcome = "empty"
    except (UpsertConflict, SchemaMismatch) as refused:
        log.error("%s feed of %s failed: %s", feed.name, night.date(), refused)
        outcome, rows = "failed", getattr(refused, "batch_rows", None) or 0
    target = KeyedTarget(spark, feed.target).read()
    return night.date(), feed.name, outcome, rows, updated, inserted, 0 if target is None else target.count()


def run_nights(spark: SparkSession, open_sources: Callable[[], Sources], root: str, first: date | str, last: date | str) -> list[tuple]:
    """Runs all feeds for every night from ``first`` to ``last`` and returns a row of ``REPORT`` for each.

    ``open_sources`` is called for every feed and night, so that the sources' schemas are checked each time.
    """
    start = utc_instant(first)
    nights = [start + timedelta(days=i) for i in range((utc_instant(last) - start).days + 1)]

    def in_turn(feed: Feed) -> list[tuple]:
        return [run_night(spark, feed, open_sources(), night) for night in nights]

    found = feeds(spark, root)
    with ThreadPoolExecutor(len(found)) as pool:
        reports = list(pool.map(in_turn, found))
    return [row for night in zip(*reports, strict=True) for row in night]


def nightly_feeds_run(spark: SparkSession, source_dir: str, first="2020-06-14", last="2020-06-16") -> DataFrame:
    """The nights' runs into new targets, from the source tables as the catalog names them (here, temporary views)."""
    Sources(spark, source_dir).register_views()
    report = run_nights(spark, lambda: CatalogSources(spark), fresh_dir(spark, "nightly"), first, last)
    return spark.createDataFrame(report, REPORT)
