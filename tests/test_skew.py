"""Rules stay exact when one key holds a third of all rows (made-up skewed inputs)."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from feedwright.operators.dedupe import unique_latest_per_key
from feedwright.plans.households import households
from feedwright.plans.pets import dedup_survivors
from feedwright.plans.reports import current_till_rows

BASE = datetime(2020, 1, 1, tzinfo=timezone.utc)


def at(minutes):
    return None if minutes is None else BASE + timedelta(minutes=minutes)


def test_current_rows_with_a_hot_line(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        hot = i < 200
        key = (1, 1, at(0)) if hot else (rng.randint(2, 50), rng.randint(1, 3), at(rng.randint(0, 3)))
        rows.append((*key, at(rng.choice([None, 5, 10, 10, 20 if hot else 7])), 1, i))
    schema = "transaction_id long, product_id long, loaded_at timestamp, updated_at timestamp, location_id long, v long"
    df = spark.createDataFrame(rows, schema)
    newest = {}
    for r in rows:
        k = r[:3]
        if r[3] is not None and (newest.get(k) is None or r[3] > newest[k]):
            newest[k] = r[3]
    expected = Counter(r[5] for r in rows if newest.get(r[:3]) is None or r[3] == newest[r[:3]])
    got = Counter(r.v for r in current_till_rows(df, ["v"]).collect())
    assert got == expected


def test_unique_latest_with_a_hot_group(spark):
    rng = random.Random(2)
    rows = [(i, 1 if i < 300 else rng.randint(2, 40), 7, at(rng.randint(0, 400))) for i in range(900)]
    df = spark.createDataFrame(rows, "line_id long, wo long, product long, ts timestamp")
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    expected = set()
    for members in groups.values():
        top = max(m[3] for m in members)
        at_top = [m for m in members if m[3] == top]
        if len(members) == 1 or len(at_top) == 1:
            expected.add(at_top[0][0])
    got = {r.line_id for r in unique_latest_per_key(df, ["wo", "product"], "ts").collect()}
    assert got == expected


def test_dedup_with_a_customer_owning_a_third_of_pets(spark):
    rng = random.Random(3)
    names = ["Bo", "Max", "Luna", "Mr. Bo"]
    pets = [(i, rng.choice(names), "Dog", rng.choice(["Pug", "Beagle"]), at(rng.choice([None, 1, 2, 3]))) for i in range(600)]
    owners = [(1 if i < 200 else rng.randint(2, 60), i, True, at(0)) for i in range(600)]
    p = spark.createDataFrame(pets, "pet_id long, pet_name string, species string, breed string, updated_at timestamp")
    o = spark.createDataFrame(owners, "customer_id long, pet_id long, active boolean, updated_at timestamp")
    got = {(r.customer_id, r.name_key, r.breed_text): (r.pet_id, r.group_pets) for r in dedup_survivors(o, p).collect()}
    key_of = {"Bo": "BO", "Max": "MAX", "Luna": "LUNA", "Mr. Bo": "MRBO"}
    groups = {}
    for (cust, pid, _, _), (_, name, _, breed, ts) in zip(owners, pets):
        groups.setdefault((cust, key_of[name], breed), []).append((ts, pid))
    expected = {}
    for k, members in groups.items():
        best = min(members, key=lambda m: (m[0] is not None, m[0] or BASE, -m[1]))
        expected[k] = (best[1], len(members))
    assert got == expected


def test_households_with_a_person_shared_by_a_third_of_customers(spark):
    rng = random.Random(4)
    shoppers = [(c, 7 if c < 100 else rng.randint(1000, 1100)) for c in range(300)]
    links = [(rng.randint(0, 299), rng.randint(0, 400)) for _ in range(200)]
    s = spark.createDataFrame(shoppers, "customer_id long, person_id long")
    o = spark.createDataFrame(links, "customer_id long, pet_id long").withColumn("active", F.lit(True))
    parent = {c: c for c in range(300)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for key in ({p for _, p in shoppers}):
        members = [c for c, p in shoppers if p == key]
        for m in members[1:]:
            union(members[0], m)
    for pet in {p for _, p in links}:
        members = [c for c, p in links if p == pet]
        for m in members[1:]:
            union(members[0], m)
    sizes = Counter(find(c) for c in range(300))
    expected = {c: (find(c), sizes[find(c)]) for c in range(300)}
    got = {r.customer_id: (r.household_id, r.household_size) for r in households(s, o).collect()}
    assert got == expected
