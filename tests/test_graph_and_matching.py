"""Households against a union-find; near-duplicate pets against all pairs; no-show model on held-out data."""

import itertools
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.operators import components
from feedwright.plans import matching, propensity
from feedwright.plans.households import households
from feedwright.plans.pets import dedup_survivors, pet_match_columns
from feedwright.sources.tables import Sources


def union_find_households(customers, edges):
    parent = {c: c for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_thing = {}
    for c, thing in edges:
        by_thing.setdefault(thing, []).append(c)
    for members in by_thing.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in customers:
        groups.setdefault(find(c), []).append(c)
    out = {}
    for members in groups.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_households_match_union_find(spark, folder):
    s = Sources(spark, data_dir(folder))
    got = {r.customer_id: (r.household_id, r.household_size) for r in households(s.shoppers, s.pet_owners).collect()}
    customers = {r[0] for r in s.shoppers.select("customer_id").collect()} | {
        r[0] for r in s.pet_owners.select("customer_id").collect()
    }
    customers.discard(None)
    edges = [(r.customer_id, ("pet", r.pet_id)) for r in s.pet_owners.collect() if r.pet_id is not None]
    edges += [(r.customer_id, ("person", r.person_id)) for r in s.shoppers.collect() if r.person_id is not None]
    assert got == union_find_households(customers, edges)


def test_households_of_a_long_chain_with_shuffled_ids(spark):
    # Made-up chain of customers, each sharing a pet with the next, whose ids follow no order: one household.
    n = 10_000
    ids = list(range(n))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(
        [(ids[i], i) for i in range(n)] + [(ids[i + 1], i) for i in range(n - 1)], "customer_id long, pet_id long"
    )
    shoppers = spark.createDataFrame([(i, None) for i in range(n + 1)], "customer_id long, person_id long")
    out = households(shoppers, links).groupBy("household_id", "household_size").count().collect()
    assert sorted(tuple(r) for r in out) == [(0, n, n), (n, 1, 1)]


def brute_force_matches(spark, owners, pets):
    reps = dedup_survivors(owners, pets).select("customer_id", "pet_id").join(
        pet_match_columns(pets).select("pet_id", "name_key", "species_text", "breed_text"), "pet_id"
    ).where(F.col("name_key") != "BLANK")
    a = reps.select("customer_id", "species_text", F.col("pet_id").alias("a"), F.col("name_key").alias("name_a"),
                    F.col("breed_text").alias("breed_a"))
    b = reps.select("customer_id", "species_text", F.col("pet_id").alias("b"), F.col("name_key").alias("name_b"),
                    F.col("breed_text").alias("breed_b"))
    pairs = a.join(b, ["customer_id", "species_text"]).where(F.col("a") < F.col("b"))
    scored = pairs.withColumn("name_distance", F.levenshtein("name_a", "name_b")).withColumn(
        "breed_distance", F.levenshtein("breed_a", "breed_b")
    )
    return {(r.customer_id, r.a, r.b) for r in scored.where(matching.match_rule()).collect()}


def test_matching_equals_all_pairs_on_made_up_pets(spark):
    # Made-up registrations: typos in names and breeds, short names, a different species.
    t = datetime(2020, 1, 1, tzinfo=timezone.utc)
    pets = spark.createDataFrame(
        [
            (1, "Biscuit", "Dog", "Beagle", t), (2, "Bisquit", "Dog", "Beagle", t), (3, "Biscuit", "Dog", "Beagel", t),
            (4, "Bo", "Dog", "Pug", t), (5, "Bob", "Dog", "Pug", t), (6, "Biscuit", "Cat", "Beagle", t),
            (7, "Max", "Dog", "Labrador Retriever", t), (8, "Maxx", "Dog", "Labrador  Retriver", t),
            (9, "!!!", "Dog", "Pug", t), (10, "Pepper", "Dog", None, t), (11, "Peper", "Dog", "", t),
            (12, "Biscuit", "Dog", "Beaglr", t), (13, "Max", "Dog", "Boxer", t), (14, "Maxx", "Dog", "Boxer", t),
            (15, "A", "Dog", "Boxer", t), (16, "B", "Dog", "Boxer", t),
        ],
        "pet_id long, pet_name string, species string, breed string, updated_at timestamp",
    )
    owners = spark.createDataFrame([(100, i, True, t) for i in range(1, 17)], "customer_id long, pet_id long, active boolean, updated_at timestamp")
    got = {(r.customer_id, r.pet_id, r.matched_pet_id) for r in matching.near_duplicates(owners, pets).collect()}
    assert got == brute_force_matches(spark, owners, pets)
    # One edit in the name with equal breeds, or one edit in the breed with equal names.
    assert {(100, 1, 2), (100, 1, 12), (100, 10, 11)} <= got
    # Neighbouring letters swapped, and short names.
    assert {(100, 1, 3), (100, 4, 5), (100, 13, 14)} <= got
    # Another species; two attributes changed; nothing in common.
    assert not {(100, 1, 6), (100, 7, 8), (100, 15, 16)} & got


def test_matching_does_not_pair_every_same_named_pet(spark):
    # Made-up registrations: one customer with many pets of one name and unrelated breeds.
    t = datetime(2020, 1, 1, tzinfo=timezone.utc)
    breeds = [f"Breed{chr(65 + i)}{chr(65 + (i * 7) % 26)}xyz{i}" for i in range(40)]
    pets = spark.createDataFrame(
        [(i, "Biscuit", "Dog", b, t) for i, b in enumerate(breeds)],
        "pet_id long, pet_name string, species string, breed string, updated_at timestamp",
    )
    owners = spark.createDataFrame([(1, i, True, t) for i in range(40)], "customer_id long, pet_id long, active boolean, updated_at timestamp")
    reps = matching._representatives(owners, pets)
    by_name = matching._candidates(reps, fuzzy="name_key", exact="breed_text")
    assert by_name.count() == 0
    assert matching.near_duplicates(owners, pets).count() == brute_force_count(spark, owners, pets)


def brute_force_count(spark, owners, pets):
    return len(brute_force_matches(spark, owners, pets))


def test_matching_equals_all_pairs_on_odd_tables(spark):
    s = Sources(spark, data_dir("odd"))
    got = {(r.customer_id, r.pet_id, r.matched_pet_id) for r in matching.near_duplicates(s.pet_owners, s.pets).collect()}
    assert got == brute_force_matches(spark, s.pet_owners, s.pets)


def test_no_show_model_on_held_out_months(spark):
    s = Sources(spark, data_dir("sf0.1"))
    cut, end = datetime(2020, 7, 1, tzinfo=timezone.utc), datetime(2021, 1, 1, tzinfo=timezone.utc)
    feats = propensity.appointment_features(s, cut)
    train = feats.where(F.col("scheduled_start") < F.lit(cut))
    held = feats.where((F.col("scheduled_start") >= F.lit(cut)) & (F.col("scheduled_start") < F.lit(end)))
    rated = propensity.with_store_rates(train, train, trained=True)
    held_scored = propensity.fit_no_show_model(rated).transform(propensity.with_store_rates(held, train))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_scored)
    stats = held_scored.select(
        F.avg("label").alias("rate"), F.avg(vector_to_array("probability")[1]).alias("mean_p")
    ).first()
    print(f"held-out AUC {auc:.3f}, rate {stats.rate:.3f}, mean probability {stats.mean_p:.3f}")
    assert auc > 0.65
    assert abs(stats.mean_p - stats.rate) < 0.05


class ChangedOutcomes(Sources):
    """Source tables in which every appointment from 2021 on was cancelled; made up for the test."""

    def table(self, name):
        found = super().table(name)
        if name != "appointments":
            return found
        later = F.col("scheduled_start") >= F.lit(datetime(2021, 1, 1, tzinfo=timezone.utc))
        return found.withColumn("status", F.when(later, "Canceled").otherwise(F.col("status")))


def test_later_outcomes_change_no_score(spark):
    found = [
        {(r.appointment_id, round(r.no_show_probability, 9)) for r in propensity.score_upcoming(kind(spark, data_dir("sf0.01"))).collect()}
        for kind in (Sources, ChangedOutcomes)
    ]
    assert found[0] and found[0] == found[1]


def test_no_show_model_scores_after_a_job_observed_metrics(spark):
    rows = [("DIGITAL" if k % 3 else "IN-STORE", float(k % 2), *[float((k * j) % 7) for j in range(len(propensity.FEATURES))]) for k in range(40)]
    train = spark.createDataFrame(rows, ["channel_group", "label", *propensity.FEATURES])
    seen = Observation()
    train.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 40
    assert propensity.fit_no_show_model(train).transform(train).where(vector_to_array("probability")[1].between(0, 1)).count() == 40


def test_duplicate_clusters_are_components_of_the_pairs(spark):
    s = Sources(spark, data_dir("sf0.01"))
    pairs = [(r.customer_id, r.pet_id, r.matched_pet_id) for r in matching.near_duplicates(s.pet_owners, s.pets).collect()]
    nodes = {(c, a) for c, a, _ in pairs} | {(c, b) for c, _, b in pairs}
    expected = union_find_households(nodes, [((c, a), (c, a, b)) for c, a, b in pairs] + [((c, b), (c, a, b)) for c, a, b in pairs])
    got = {(r.customer_id, r.pet_id): ((r.customer_id, r.cluster_pet_id), r.cluster_size)
           for r in matching.duplicate_clusters(s.pet_owners, s.pets).collect()}
    assert got == expected


def test_few_links_are_joined_without_rounds(spark, monkeypatch):
    # Made-up chains whose ids follow no order.
    ids = [f"id {i}" for i in range(400)]
    random.Random(4).shuffle(ids)
    links = [(a, b) for k in (0, 150, 153) for a, b in itertools.pairwise(ids[k : {0: 150, 150: 153, 153: 400}[k]])]
    monkeypatch.setattr(components, "_large_star", None)  # the first step of a round
    found = components.connected_components(spark.createDataFrame([*links, (None, "x"), ("y", "y")], "a string, b string").coalesce(1), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, min(part)) for part in (ids[:150], ids[150:153], ids[153:]) for i in part}


def test_portions_of_links_keep_components_and_their_smallest_nodes(monkeypatch):
    monkeypatch.setattr(components, "PORTION", 4)
    links = [(b"\xff", b"b"), (b"b", b"a"), (b"d", b"c"), (b"d", b"a"), (b"z", b"\xff"), (b"z", b"y")]
    batches = [pa.record_batch([pa.array([link[k] for link in links[i : i + 2]]) for k in (0, 1)], ["high", "low"]) for i in (0, 2, 4)]
    found = [sorted((r["high"], r["low"]) for r in batch.to_pylist()) for batch in components._joined(batches)]
    assert found == [[(b"b", b"a"), (b"c", b"a"), (b"d", b"a"), (b"\xff", b"a")], [(b"z", b"y"), (b"\xff", b"y")]]
