"""Jobs without a SQL statement, checked against plain-Python models of the same rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.catalog import JOBS
from feedwright.plans import pets, reports, service, transactions
from feedwright.sources.tables import Sources
from helpers import rows_of_spark


def apply_upserts(batches, key_positions):
    """Target rows after applying batches in order; None marks a refused batch (target kept)."""
    target = []
    for batch in batches:
        if not batch:
            continue
        key = lambda r: tuple(r[i] for i in key_positions)
        counts = Counter(key(r) for r in batch if None not in key(r))
        target_keys = {key(r) for r in target if None not in key(r)}
        if any(counts[k] >= 2 for k in target_keys):
            continue
        by_key = {key(r): r for r in batch if None not in key(r)}
        updated = [by_key.get(key(r), r) if None not in key(r) else r for r in target]
        inserted = [r for r in batch if None in key(r) or key(r) not in target_keys]
        target = updated + inserted
    return Counter(target)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_transaction_target_upsert_equals_model(spark, folder):
    s = Sources(spark, folder)
    june = rows_of_spark(transactions.transaction_details_batch(s, "2020-06-01", "2020-07-01", "2020-07-01 00:00:00"))
    july = rows_of_spark(transactions.transaction_details_batch(s, "2020-07-01", "2020-08-01", "2020-08-01 00:00:00"))
    keys = [transactions.FEED_COLUMNS.index("SKU"), transactions.FEED_COLUMNS.index("TransactionHeaderId")]
    got = Counter(rows_of_spark(JOBS["transaction_details_target_upsert"](spark, folder)))
    assert got == apply_upserts([june, july], keys)


def test_rerun_after_stop_equals_model(spark, folder):
    s = Sources(spark, folder)
    batch = rows_of_spark(transactions.transaction_details_batch(s, "2020-11-01", "2020-11-02", "2020-11-02 00:00:00"))
    keys = [transactions.FEED_COLUMNS.index("SKU"), transactions.FEED_COLUMNS.index("TransactionHeaderId")]
    got = Counter(rows_of_spark(JOBS["transaction_details_rerun_after_stop"](spark, folder)))
    assert got == apply_upserts([batch, batch], keys)


def test_service_target_upsert_equals_model(spark, folder):
    s = Sources(spark, folder)
    march = rows_of_spark(service.service_feed_rows(s, "2020-03-01", "2020-04-01"))
    april = rows_of_spark(service.service_feed_rows(s, "2020-04-01", "2020-05-01"))
    keys = [service.FEED_COLUMNS.index(k) for k in service.KEYS]
    got = Counter(rows_of_spark(JOBS["service_booking_target_upsert"](spark, folder)))
    assert got == apply_upserts([march, april], keys)


def test_pet_target_upsert_and_stale_rows_equal_model(spark, folder):
    s = Sources(spark, folder)
    first = rows_of_spark(pets.pet_feed_rows(s.shoppers, s.pet_owners, s.pets, "2020-01-10 02:00:00"))
    second = rows_of_spark(pets.pet_feed_rows(s.shoppers, s.pet_owners, s.pets, "2020-06-10 02:00:00"))
    expected = apply_upserts([first, second], [0, 1])
    assert Counter(rows_of_spark(JOBS["pet_profile_target_upsert"](spark, folder))) == expected
    survivors = {(r.customer_id, r.pet_id) for r in pets.dedup_survivors(s.pet_owners, s.pets).collect()}
    pet_ids = {r.pet_id for r in s.pets.select("pet_id").collect()}
    links = {(r.customer_id, r.pet_id) for r in s.pet_owners.collect()}
    stale = {}
    for row in expected:
        eid, pid = int(row[0]), int(row[1])
        if (eid, pid) not in survivors:
            stale[(eid, pid)] = "lost_dedup" if (eid, pid) in links and pid in pet_ids else "unlinked"
    got = {(r.EID, r.PetEID): r.reason for r in JOBS["stale_pet_profile_rows"](spark, folder).collect()}
    assert got == stale


def test_empty_batch_refusal_reports_the_batch_size(spark, folder):
    s = Sources(spark, folder)
    expected = transactions.transaction_details_batch(s, "2020-03-01", "2020-04-01", "2020-04-01 06:00:00").count()
    assert [tuple(r) for r in JOBS["empty_batch_refusal"](spark, folder).collect()] == [(expected,)]


def test_capped_export_holds_the_batch(spark, folder):
    from feedwright.plans import loyalty

    batch = loyalty.loyalty_feed_rows(Sources(spark, folder), loyalty.DEFAULT_BATCH).count()
    files = JOBS["loyalty_capped_export"](spark, folder).collect()
    assert all(f.header == "|".join(loyalty.FEED_COLUMNS[:-1]) for f in files)
    assert all(1 <= f.data_rows <= 5 for f in files)
    assert sum(f.data_rows for f in files) == batch


def test_approximate_reports_stay_within_their_bounds(spark, folder):
    till = Sources(spark, folder).till_lines
    exact = {r.location_id: (r.d, r.n) for r in till.groupBy("location_id").agg(
        F.countDistinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    for r in JOBS["approx_distinct_shoppers_by_store"](spark, folder).collect():
        d, n = exact[r.location_id]
        assert r.lines == n
        assert abs(r.customers_est - d) <= 0.05 * d
    current = reports.current_till_rows(till, ["location_id", "net_sales_amt"]).where(F.col("net_sales_amt").isNotNull())
    values = {}
    for r in current.collect():
        values.setdefault(r.location_id, []).append(float(r.net_sales_amt))
    for r in JOBS["approx_net_sales_quantiles_by_store"](spark, folder).collect():
        v = sorted(values[r.location_id])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
