"""The nightly run, merges and missed nights against plain models; small rows are made up for these tests."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from conftest import data_dir
from feedwright.__main__ import main
from feedwright.operators.merge import CHANGE, CONFLICT, merge_changes
from feedwright.operators.replay import replay_missed
from feedwright.plans import loyalty, nightly, pets, service, transactions
from feedwright.sources.tables import CatalogSources, Sources
from helpers import rows_of_spark


def merge(target, batch, keys):
    """(target rows, updated, inserted) after a merge, or None for a conflict; rows are dicts."""
    def key(r):
        k = tuple(r[c] for c in keys)
        return None if None in k else k

    counts = Counter(key(r) for r in batch)
    held = {key(r) for r in target} - {None}
    if any(counts[k] > 1 for k in held):
        return None
    new = {key(r): r for r in batch}
    updated = [r | new[key(r)] if key(r) in held and key(r) in new else r for r in target]
    inserted = [r for r in batch if key(r) not in held]
    return updated + inserted, sum(key(r) in counts for r in target if key(r)), len(inserted)


def test_merge_in_one_pass_equals_model(spark):
    rng = random.Random(6)
    refused = 0
    for repeats in (1, 1, 2, 3):
        target = [{"a": rng.choice([None, *range(8)]), "b": rng.choice([None, 1, 2]), "old": i, "both": i} for i in range(20)]
        keys = {(rng.choice([None, *range(12)]), rng.choice([1, 2])) for _ in range(12)}
        batch = [{"a": a, "b": b, "both": None, "new": i} for i, (a, b) in enumerate(sorted(keys, key=str) * repeats)]
        got = merge_changes(
            spark.createDataFrame([tuple(r.values()) for r in target], "a int, b int, old int, both int"),
            spark.createDataFrame([tuple(r.values()) for r in batch], "a int, b int, both int, new int"), ["a", "b"],
        ).collect()
        expected = merge(target, batch, ["a", "b"])
        changes = Counter(r[CHANGE] for r in got)
        assert (changes[CONFLICT] > 0) == (expected is None)
        if expected is None:
            refused += 1
            continue
        assert (changes["updated"], changes["inserted"]) == expected[1:]
        columns = ["a", "b", "old", "both", "new"]
        assert Counter(tuple(r)[:-1] for r in got) == Counter(tuple(r.get(c) for c in columns) for r in expected[0])
    assert refused


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nightly_report_equals_model(spark, folder, tmp_path):
    s = Sources(spark, data_dir(folder))
    s.register_views()
    report = nightly.run_nights(spark, lambda: CatalogSources(spark), str(tmp_path), "2020-06-14", "2020-06-16")
    targets, expected = {}, []
    for i in range(3):
        night = datetime(2020, 6, 14 + i, tzinfo=timezone.utc)
        stamp, end = night + timedelta(hours=2), night + timedelta(days=1)
        batches = {
            "loyalty": (loyalty.loyalty_feed_rows(s, stamp), loyalty.KEYS, stamp),
            "pet": (pets.pet_feed_rows(s.shoppers, s.pet_owners, s.pets, stamp), pets.KEYS, stamp),
            "service": (service.service_feed_rows(s, night, end), service.KEYS, end),
            "transaction": (transactions.transaction_details_batch(s, night, end, end), transactions.KEYS, end),
        }
        for feed, (df, keys, named) in batches.items():
            batch = [r.asDict() for r in df.collect()]
            held = targets.setdefault(feed, [])
            merged = merge(held, batch, keys)
            outcome = "empty" if not batch else "failed" if merged is None else "published"
            if outcome == "published":
                targets[feed] = merged[0]
            counts = merged[1:] if outcome == "published" else (0, 0)
            expected.append((night.date(), feed, outcome, len(batch), *counts, len(targets[feed])))
            exported = [d for d, _, files in os.walk(tmp_path / "exports") if d.endswith(named.strftime("%Y%m%d%H%M%S")) and any(f.endswith(".csv") for f in files)]
            prefix = {"loyalty": "Loyalty", "pet": "Pet", "service": "Service", "transaction": "Transaction"}[feed]
            assert any(os.path.basename(d).startswith(prefix) for d in exported) == (outcome == "published")
    assert report == expected


def late_nights(target, nights):
    """Target rows (key, stamp, value) after missed nights in turn, and the night that fails."""
    for n, batch in nights:
        held = {r[0] for r in target if r[0] is not None}
        out = []
        for row in target:
            newer = [b for b in batch if b[0] is not None and b[0] == row[0] and (row[1] is None or b[1] > row[1])]
            if len(newer) > 1:
                return target, n
            out.append(newer[0] if newer else row)
        target = out + [b for b in batch if b[0] not in held]
    return target, None


def test_missed_nights_never_undo_newer_rows(spark):
    rng = random.Random(7)
    failures = 0
    for repeats in (0, 0, 0.05, 0.3):
        target = [(rng.choice([None, *range(9)]), rng.choice([None, "02", "05", "09"]), f"t{i}") for i in range(14)]
        nights = []
        for n, stamp in enumerate(["01", "03", "04", "06"]):
            batch = [(k, stamp, f"n{n}-{k}") for k in rng.sample([None, *range(14)], 6)]
            nights.append((n, batch + [(k, t, v + "+") for k, t, v in batch if rng.random() < repeats]))
        rows = spark.createDataFrame([(*r, n) for n, batch in nights for r in batch], "k int, stamp string, value string, night int")
        result = replay_missed(spark.createDataFrame(target, "k int, stamp string, value string"), rows, ["k"], "stamp")
        expected, failed = late_nights(target, nights)
        assert result.first_failed == failed and Counter(tuple(r) for r in result.target.collect()) == Counter(expected)
        failures += failed is not None
    assert failures


def test_missed_nights_give_what_all_nights_in_order_give(spark, tmp_path):
    """Holds where no batch repeats a customer, as in this folder."""
    source = data_dir("sf0.01")
    s = Sources(spark, source)
    late, whole = loyalty.LoyaltyPaths(str(tmp_path / "late")), loyalty.LoyaltyPaths(str(tmp_path / "whole"))
    loyalty.replay_nights(spark, s, late, "2020-06-10", "2020-06-20")
    assert main(["missed-loyalty", source, late.root, "--first", "2020-05-25", "--last", "2020-06-09"]) == 0
    loyalty.replay_nights(spark, s, whole, "2020-05-25", "2020-06-20")
    targets = [Counter(rows_of_spark(loyalty.KeyedTarget(spark, p.target).read())) for p in (late, whole)]
    assert targets[0] == targets[1]
    assert sorted(os.listdir(tmp_path / "late/exports/loyalty_summary")) == sorted(os.listdir(tmp_path / "whole/exports/loyalty_summary"))
