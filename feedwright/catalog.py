"""Catalogue of the jobs this package runs, by name.

Every job is a function ``(spark, source_dir) -> DataFrame``. Where plain SQL
can state a job's result, ``result_sql(name)`` returns that statement
(DuckDB dialect, source tables registered as views under their names); the
tests check each Spark job against it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans import customers, households, loyalty, matching, nightly, pets, propensity, quality, reports, schedule, service, transactions
from feedwright.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "transaction_details_feed": transactions.transaction_details_feed,
    "transaction_details_staging": transactions.transaction_details_staging,
    "changed_till_lines": transactions.changed_till_lines,
    "till_lines_in_lookback": transactions.till_lines_in_lookback,
    "till_lines_enriched": transactions.till_lines_enriched,
    "transaction_details_target_upsert": transactions.transaction_details_target_upsert,
    "transaction_details_backfill": transactions.transaction_details_backfill,
    "transaction_details_rerun_after_stop": transactions.transaction_details_rerun_after_stop,
    "transaction_details_first_run": transactions.transaction_details_first_run,
    "transaction_details_export_file": transactions.transaction_details_export_file,
    "empty_batch_refusal": transactions.empty_batch_refusal,
    "batch_key_conflicts": transactions.batch_key_conflicts,
    "null_key_reinsertions": transactions.null_key_reinsertions,
    "lookback_missed_corrections": transactions.lookback_missed_corrections,
    "pet_profile_feed": pets.pet_profile_feed,
    "pet_profile_target_upsert": pets.pet_profile_target_upsert,
    "pet_profile_export_file": pets.pet_profile_export_file,
    "normalized_pet_names": pets.normalized_pet_names,
    "collapsed_pet_texts": pets.collapsed_pet_texts,
    "pet_flag_texts": pets.pet_flag_texts,
    "sentinel_birth_dates": pets.sentinel_birth_dates,
    "pet_dedup_survivors": pets.pet_dedup_survivors,
    "active_pet_counts": pets.active_pet_counts,
    "duplicate_pet_registrations": pets.duplicate_pet_registrations,
    "customer_pet_bridge": pets.customer_pet_bridge,
    "orphan_pet_links": pets.orphan_pet_links,
    "pet_links_changed_any": pets.pet_links_changed_any,
    "pet_count_flag_disagreement": pets.pet_count_flag_disagreement,
    "stale_pet_profile_rows": pets.stale_pet_profile_rows,
    "pet_duplicate_matching": matching.pet_duplicate_matching,
    "pet_duplicate_clusters": matching.pet_duplicate_clusters,
    "loyalty_summary_feed": loyalty.loyalty_summary_feed,
    "loyalty_summary_target_upsert": loyalty.loyalty_summary_target_upsert,
    "loyalty_summary_missed_nights": loyalty.loyalty_summary_missed_nights,
    "loyalty_summary_export_file": loyalty.loyalty_summary_export_file,
    "loyalty_capped_export": loyalty.loyalty_capped_export,
    "latest_member_tier": loyalty.latest_member_tier,
    "eligible_loyalty_shoppers": loyalty.eligible_loyalty_shoppers,
    "shoppers_changed_at_batch": loyalty.shoppers_changed_at_batch,
    "latest_shopper_version": loyalty.latest_shopper_version,
    "loyalty_date_texts": loyalty.loyalty_date_texts,
    "loyalty_unmatched_shoppers": loyalty.loyalty_unmatched_shoppers,
    "loyalty_tier_distribution": loyalty.loyalty_tier_distribution,
    "upsert_with_new_columns": loyalty.upsert_with_new_columns,
    "service_booking_feed": service.service_booking_feed,
    "service_booking_export_file": service.service_booking_export_file,
    "service_booking_history_load": service.service_booking_history_load,
    "service_booking_target_upsert": service.service_booking_target_upsert,
    "service_booking_dropped_appointments": service.service_booking_dropped_appointments,
    "changed_appointments": service.changed_appointments,
    "latest_unique_order_lines": service.latest_unique_order_lines,
    "tied_order_lines_dropped": service.tied_order_lines_dropped,
    "appointment_local_times": service.appointment_local_times,
    "appointment_channel_groups": service.appointment_channel_groups,
    "appointment_status_flags": service.appointment_status_flags,
    "sku_primary_flags": service.sku_primary_flags,
    "walk_in_flags": service.walk_in_flags,
    "order_line_price_text": service.order_line_price_text,
    "staff_full_names": service.staff_full_names,
    "no_show_propensity": propensity.no_show_propensity,
    "store_daily_net_sales": reports.store_daily_net_sales,
    "shopper_net_sales_lookback": reports.shopper_net_sales_lookback,
    "sku_return_rates": reports.sku_return_rates,
    "house_account_share_by_store": reports.house_account_share_by_store,
    "approx_distinct_shoppers_by_store": reports.approx_distinct_shoppers_by_store,
    "approx_net_sales_quantiles_by_store": reports.approx_net_sales_quantiles_by_store,
    "grooming_no_show_rates": reports.grooming_no_show_rates,
    "walk_in_share_by_store": reports.walk_in_share_by_store,
    "grooming_revenue_by_store_month": reports.grooming_revenue_by_store_month,
    "customer_profile_snapshot": reports.customer_profile_snapshot,
    "nightly_feeds_run": nightly.nightly_feeds_run,
    "feed_batch_profile": schedule.feed_batch_profile,
    "household_groups": households.household_groups,
    "shopper_version_history": customers.shopper_version_history,
    "sales_by_tier_at_sale": customers.sales_by_tier_at_sale,
    "products_bought_together": customers.products_bought_together,
    "shopper_retention_cohorts": customers.shopper_retention_cohorts,
    "till_lines_quarantine": quality.till_lines_quarantine,
    "source_schema_check": quality.source_schema_check,
    "till_lines_latest_stream": streams.till_lines_latest_stream,
    "shopper_changes_stream": streams.shopper_changes_stream,
    "store_daily_sales_stream": streams.store_daily_sales_stream,
    "transaction_details_stream": streams.transaction_details_stream,
}


def result_sql(name: str) -> str | None:
    """The DuckDB statement stating job ``name``'s result, or None when SQL cannot state it."""
    f = resources.files("feedwright.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def result_sql_names() -> list[str]:
    """Names of the jobs whose result is stated in SQL."""
    folder = resources.files("feedwright.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
