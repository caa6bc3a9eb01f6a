"""Loads that build a whole target never replace one that already has rows."""

import pytest

from conftest import data_dir
from feedwright.plans import loyalty, transactions
from feedwright.session import fresh_dir
from feedwright.sources.sinks import KeyedTarget, TargetExists
from feedwright.sources.tables import Sources


def test_backfill_refuses_an_existing_target(spark):
    paths = transactions.TransactionPaths(fresh_dir(spark, "test_existing"))
    transactions.transaction_target(spark, paths.target).commit(spark.createDataFrame([(1, "1000001")], "SKU long, TransactionHeaderId string"))
    with pytest.raises(TargetExists):
        transactions.backfill(spark, Sources(spark, data_dir("odd")), paths, "2020-10-01", "2020-10-02")


def test_month_replay_refuses_an_existing_target(spark):
    paths = loyalty.LoyaltyPaths(fresh_dir(spark, "test_existing"))
    KeyedTarget(spark, paths.target).commit(spark.createDataFrame([(1,)], "EID long"))
    with pytest.raises(TargetExists):
        loyalty.replay_nights(spark, Sources(spark, data_dir("odd")), paths, "2020-06-01", "2020-06-02")
    assert KeyedTarget(spark, paths.target).read().count() == 1
