"""One-pass replays equal the same batches applied one run at a time."""

from datetime import timedelta

import pytest

from conftest import data_dir
from feedwright.operators.replay import replay_upserts
from feedwright.plans import loyalty, transactions
from feedwright.session import fresh_dir, utc_instant
from feedwright.sources.sinks import KeyedTarget
from feedwright.sources.tables import Sources
from helpers import assert_same_rows, rows_of_spark


def test_replay_rules_on_small_batches(spark):
    schema = "k long, v string, night int"
    rows = spark.createDataFrame(
        [
            (1, "a", 0), (2, "b", 0), (2, "b2", 0),  # key 2 inserted twice on night 0
            (None, "n0", 0),
            (1, "a1", 1), (2, "c", 1),  # both copies of key 2 take 'c'
            (3, "d", 2), (3, "d2", 2),  # new key repeated: both inserted
            (None, "n3", 3), (1, "x", 3), (1, "y", 3),  # key 1 repeats after its first night: night 3 fails
            (4, "late", 4),
        ],
        schema,
    )
    result = replay_upserts(rows, ["k"])
    assert result.first_failed == 3
    assert result.applied == [0, 1, 2]
    got = sorted(rows_of_spark(result.target), key=str)
    assert got == sorted([(1, "a1"), (2, "c"), (2, "c"), (3, "d"), (3, "d2"), (None, "n0")], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transaction_backfill_equals_daily_runs(spark, folder):
    sources = Sources(spark, data_dir(folder))
    first, last = "2020-10-01", "2020-10-12"
    seq = transactions.TransactionPaths(fresh_dir(spark, "test_backfill_seq"))
    exports, failed = transactions.daily_backfill(spark, sources, seq, first, last)
    one = transactions.TransactionPaths(fresh_dir(spark, "test_backfill_one"))
    result = transactions.backfill(spark, sources, one, first, last)
    expected = rows_of_spark(KeyedTarget(spark, seq.target).read())
    actual = rows_of_spark(KeyedTarget(spark, one.target).read())
    assert_same_rows(actual, expected)
    start = utc_instant(first)
    written = [one.export(start + timedelta(days=n + 1)).rsplit("/", 1)[1] for n in result.applied]
    assert written == [e.rsplit("/", 1)[1] for e in exports]
    assert (failed is None) == (result.first_failed is None)


def test_loyalty_nights_equal_nightly_runs(spark):
    sources = Sources(spark, data_dir("odd"))
    seq = loyalty.LoyaltyPaths(fresh_dir(spark, "test_loyalty_seq"))
    loyalty.nightly_runs(spark, sources, seq, "2020-06-10", "2020-06-20")
    one = loyalty.LoyaltyPaths(fresh_dir(spark, "test_loyalty_one"))
    loyalty.replay_nights(spark, sources, one, "2020-06-10", "2020-06-20")
    assert_same_rows(
        rows_of_spark(KeyedTarget(spark, one.target).read()), rows_of_spark(KeyedTarget(spark, seq.target).read())
    )
