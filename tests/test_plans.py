"""Physical plans: filters reach the scans, small masters are broadcast, nothing runs in Python."""

import pytest

from conftest import data_dir
from feedwright.plans import loyalty, pets, reports, service, transactions
from feedwright.sources.tables import Sources


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata (pushed filters) written out in full."""
    import contextlib
    import io

    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture
def sources(spark):
    return Sources(spark, data_dir("sf0.01"))


def test_transaction_batch_pushes_window_and_broadcasts_masters(sources):
    plan = plan_text(transactions.transaction_details_batch(sources, "2020-03-01", "2020-04-01", "2020-04-01"))
    assert "GreaterThanOrEqual(updated_at,2020-03-01" in plan and "LessThan(updated_at,2020-04-01" in plan
    assert "GreaterThanOrEqual(business_day,2020-01-02)" in plan
    assert plan.count("BroadcastHashJoin Inner") == 2
    assert "SortMergeJoin" not in plan


def test_loyalty_batch_pushes_the_exact_batch_time(sources):
    plan = plan_text(loyalty.loyalty_feed_rows(sources, "2020-06-15 02:00:00"))
    assert "EqualTo(updated_at,2020-06-15 02:00:00" in plan


def test_top_one_rules_limit_groups_before_the_shuffle(spark, sources):
    plan = plan_text(pets.pet_feed_rows(sources.shoppers, sources.pet_owners, sources.pets, "2020-06-15 02:00:00"))
    assert "WindowGroupLimit" in plan
    plan = plan_text(service.latest_unique_order_lines(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(reports.store_daily_net_sales(spark, data_dir("sf0.01")))
    assert "redemption_id" not in plan and "coupon_amt" not in plan


def test_no_python_evaluation_in_feeds(sources):
    frames = [
        transactions.transaction_details_batch(sources, "2020-03-01", "2020-04-01", "2020-04-01"),
        loyalty.loyalty_feed_rows(sources, "2020-06-15 02:00:00"),
        pets.pet_feed_rows(sources.shoppers, sources.pet_owners, sources.pets, "2020-06-15 02:00:00"),
        service.service_feed_rows(sources, "2020-04-01", "2020-05-01"),
    ]
    for df in frames:
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
