"""Time rules give the same rows whatever the session time zone."""

from collections import Counter

import pytest

from conftest import data_dir
from feedwright.catalog import JOBS
from helpers import rows_of_spark


@pytest.mark.parametrize(
    "name", ["loyalty_date_texts", "appointment_local_times", "sentinel_birth_dates", "grooming_no_show_rates",
             "lookback_missed_corrections", "transaction_details_export_file"]
)
def test_session_zone_does_not_change_results(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(Counter(rows_of_spark(JOBS[name](spark, folder))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
