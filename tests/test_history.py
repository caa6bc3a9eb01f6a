"""States over time against plain versions, on rows made up for these tests."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from feedwright.operators.history import holds_on, version_periods, winning_periods
from feedwright.plans import customers


def at(day, month=1):
    return dt.datetime(2020, month, day, tzinfo=dt.timezone.utc)



def test_periods_of_ties_missing_times_and_states_that_return(spark):
    rows = [
        (1, "a", at(1)), (1, "a", at(2)), (1, "b", at(3)), (1, "b", at(3)), (1, "a", at(4)),  # the first state returns
        (2, None, None), (2, "x", at(5)), (2, "y", at(5)), (2, None, at(5)),  # a tie: the greatest text counts
        (3, None, at(1)), (3, None, at(2)),
        (4, "a", None), (4, "a", None),
    ]
    found = version_periods(spark.createDataFrame(rows, "id long, state string, seen timestamp"), "id", "seen", ["state"])
    day = lambda d: dt.datetime(2020, 1, d)
    assert found.columns == ["id", "state", "valid_from", "valid_to", "is_current"]
    assert Counter(tuple(r) for r in found.collect()) == Counter([
        (1, "a", day(1), day(3), False), (1, "b", day(3), day(4), False), (1, "a", day(4), None, True),
        (2, None, None, day(5), False), (2, "y", day(5), None, True),
        (3, None, day(1), None, True),
        (4, "a", None, None, True),
    ])


def test_one_winner_at_any_time(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(160):
        start = rng.choice([None, *range(1, 25)])
        end = rng.choice([None, *range(1, 28)])
        rows.append((rng.choice([1, 2, None]), start, end, rng.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "id long, first int, past int, name string")
    periods = winning_periods(df, ["id"], "first", "past", ["first", "name"])
    days = spark.range(0, 30).withColumnRenamed("id", "day")
    found = {(r.day, r.id): (r.first, r.name) for r in days.join(periods, holds_on("day")).collect()}
    expected = {}
    for day in range(30):
        for key in (1, 2, None):
            held = [(f, n or "") for k, f, p, n in rows if k == key and f is not None and f <= day and (p is None or p > day)]
            if held:
                expected[day, key] = max(held)
    assert {k: (f, n or "") for k, (f, n) in found.items()} == expected
    assert days.join(periods, holds_on("day")).count() == len(expected)


def test_pairs_of_large_baskets_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_SHARE", 4)
    baskets = {1: range(30), 2: [3], 3: [3, 7, 29]}
    rows = spark.createDataFrame([(t, p) for t, ps in baskets.items() for p in ps], "transaction_id long, product_id long")
    expected = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    assert {(r[0], r[1]): r[2] for r in customers.product_pairs(rows).collect()} == dict(expected)
