"""The one-pass run profile equals the row counts of each night's feed batches."""

from datetime import datetime, timedelta, timezone

from conftest import data_dir
from feedwright.plans import loyalty, pets, schedule, service, transactions
from feedwright.sources.tables import Sources


def test_feed_batch_profile_equals_per_night_counts(spark):
    folder = data_dir("odd")
    s = Sources(spark, folder)
    first = datetime(2020, 6, 10, tzinfo=timezone.utc)
    nights = 6
    got = {r.batch_ts: r for r in schedule.feed_batch_profile(spark, folder, first_day="2020-06-10", nights=nights).collect()}
    assert len(got) == nights
    for i in range(nights):
        day = first + timedelta(days=i)
        batch_ts = day + timedelta(hours=2)
        row = got[batch_ts.replace(tzinfo=None)]
        assert row.loyalty_rows == loyalty.loyalty_feed_rows(s, batch_ts).count()
        assert row.pet_rows == pets.pet_feed_rows(s.shoppers, s.pet_owners, s.pets, batch_ts).count()
        assert row.service_rows == service.service_feed_rows(s, day, day + timedelta(days=1)).count()
        nxt = day + timedelta(days=1)
        assert row.transaction_rows == transactions.transaction_details_batch(s, day, nxt, nxt).count()
