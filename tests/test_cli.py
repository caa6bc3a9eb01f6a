"""The command line publishes consecutive feed runs into one target."""

import tempfile

from conftest import data_dir
from feedwright.__main__ import main
from feedwright.plans import transactions
from feedwright.sources.sinks import KeyedTarget


def test_feed_command_publishes_consecutive_runs(spark):
    root = tempfile.mkdtemp(prefix="feedwright-cli-")
    source = data_dir("sf0.01")
    assert main(["feed", "transactions", source, root, "--start", "2020-03-01 00:00:00",
                 "--end", "2020-04-01 00:00:00", "--run-ts", "2020-04-01 06:00:00"]) == 0
    assert main(["feed", "transactions", source, root, "--start", "2020-04-01 00:00:00",
                 "--end", "2020-05-01 00:00:00"]) == 0
    paths = transactions.TransactionPaths(root)
    target = transactions.transaction_target(spark, paths.target)
    assert target.current_version()[0] == 2
    assert target.read().count() > 0
    assert isinstance(target, KeyedTarget)
