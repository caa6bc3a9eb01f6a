"""Operators on small literal rows: change selection, dedupe, upsert, publish, export."""

import glob
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.operators.changes import changed_between, changed_in_any, filter_eligible, within_lookback
from feedwright.operators.dedupe import dedupe_entities, latest_per_key, unique_latest_per_key
from feedwright.operators.merge import UpsertConflict, conflicting_keys, upsert
from feedwright.operators.publish import EmptyBatchError, publish_batch
from feedwright.session import fresh_dir, join_path
from feedwright.sources.sinks import KeyedTarget, export_feed, export_file_report, read_export
from helpers import assert_same_rows, rows_of_spark


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_changed_between_is_half_open_and_windows_partition(spark):
    times = [utc(2020, 3, 1), utc(2020, 3, 15, 12), utc(2020, 4, 1), None, utc(2020, 2, 29, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, ts timestamp")
    whole = {r.id for r in changed_between(df, "ts", "2020-03-01", "2020-04-01").collect()}
    assert whole == {0, 1}
    a = [r.id for r in changed_between(df, "ts", "2020-03-01", "2020-03-15 12:00:00").collect()]
    b = [r.id for r in changed_between(df, "ts", "2020-03-15 12:00:00", "2020-04-01").collect()]
    assert sorted(a + b) == sorted(whole) and not set(a) & set(b)


def test_within_lookback_has_no_upper_bound(spark):
    from datetime import date

    df = spark.createDataFrame([(date(2020, 1, 2),), (date(2020, 1, 1),), (date(2020, 5, 1),)], "d date")
    assert [r.d for r in within_lookback(df, "d", "2020-04-01").collect()] == [date(2020, 1, 2), date(2020, 5, 1)]


def test_changed_in_any(spark):
    b = utc(2020, 6, 15, 2)
    rows = [
        (1, utc(2020, 1, 1), utc(2020, 1, 1), utc(2020, 1, 1)),  # pet and link before: kept
        (2, utc(2020, 7, 1), utc(2020, 7, 1), utc(2020, 7, 1)),  # all after: dropped
        (3, b, utc(2020, 7, 1), utc(2020, 7, 1)),  # only the customer at the batch time: kept
        (4, None, None, utc(2020, 6, 15, 2)),  # NULLs fail only their own test
        (5, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, s timestamp, l timestamp, p timestamp")
    kept = changed_in_any(df, [("s", "="), ("p", "<="), ("l", "<=")], b)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]


def test_filter_eligible_null_fails(spark):
    df = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id int, n long")
    assert [r.id for r in filter_eligible(df, not_null=["n"], not_equals={"n": 0}).collect()] == [1]


def test_dedupe_entities_oldest_wins(spark):
    jan, feb = utc(2020, 1, 1), utc(2020, 2, 1)
    df = spark.createDataFrame([("g", 1, jan), ("g", 2, jan), ("g", 3, feb)], "g string, id long, ts timestamp")
    assert [r.id for r in dedupe_entities(df, ["g"], "ts", "id").collect()] == [2]
    df2 = df.unionByName(spark.createDataFrame([("g", 4, None)], "g string, id long, ts timestamp"))
    assert [r.id for r in dedupe_entities(df2, ["g"], "ts", "id").collect()] == [4]


def test_latest_per_key_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, utc(2020, 1, 1), "a"), (1, utc(2020, 2, 1), "b"), (1, None, "c"), (2, None, "z"), (2, None, "y")],
        "k long, ts timestamp, v string",
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts", ["v"]).collect()}
    assert got == {1: "b", 2: "z"}


@pytest.mark.parametrize(
    "times, kept",
    [
        ([5, 4], [5]),
        ([5, 5, 3], []),
        ([None], [None]),
        ([5, None], [5]),
        ([None, None], []),
    ],
)
def test_unique_latest_per_key(spark, times, kept):
    rows = [(i, 1, 7, None if t is None else utc(2020, 1, t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "line long, wo long, product long, ts timestamp")
    out = [r.ts for r in unique_latest_per_key(df, ["wo", "product"], "ts").collect()]
    assert out == [None if t is None else utc(2020, 1, t).replace(tzinfo=None) for t in kept]


def test_unique_latest_drops_null_key(spark):
    df = spark.createDataFrame([(1, 1, None, utc(2020, 1, 1))], "line long, wo long, product long, ts timestamp")
    assert unique_latest_per_key(df, ["wo", "product"], "ts").count() == 0


@pytest.mark.parametrize("batch_rows", [None, 10])
def test_upsert_rules(spark, batch_rows):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    batch = spark.createDataFrame([(2, None), (3, "c"), (None, "m"), (4, "d"), (4, "e")], "k long, v string")
    out = upsert(target, batch, ["k"], batch_rows=batch_rows)
    assert sorted(rows_of_spark(out), key=str) == sorted(
        [(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m"), (4, "d"), (4, "e")], key=str
    )


@pytest.mark.parametrize("batch_rows", [None, 10])
def test_upsert_conflict_is_refused(spark, batch_rows):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(2, "x"), (2, "y")], "k long, v string")
    assert conflicting_keys(target, batch, ["k"]).collect()[0].copies == 2
    with pytest.raises(UpsertConflict):
        upsert(target, batch, ["k"], batch_rows=batch_rows)


@pytest.mark.parametrize("batch_rows", [None, 10])
def test_upsert_with_new_and_dropped_columns(spark, batch_rows):
    target = spark.createDataFrame([(1, "a", "L"), (1, "a2", "L"), (2, "b", "L")], "k long, ch string, legacy string")
    batch = spark.createDataFrame([(1, None, "m"), (3, "c", "n")], "k long, ch string, descr string")
    out = upsert(target, batch, ["k"], batch_rows=batch_rows)
    assert out.columns == ["k", "ch", "legacy", "descr"]
    assert sorted(rows_of_spark(out), key=str) == sorted(
        [(1, None, "L", "m"), (1, None, "L", "m"), (2, "b", "L", None), (3, "c", None, "n")], key=str
    )


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k long, v string")
    batch = spark.createDataFrame([(i, f"w{i}") for i in range(10, 30)], "k long, v string")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_publish_refuses_empty_batch(spark):
    root = fresh_dir(spark, "test_publish")
    target = KeyedTarget(spark, join_path(root, "target"))
    first = spark.createDataFrame([(1, "a", "2020-01-01 00:00:00")], "k long, v string, file_dt_tm string")
    publish_batch(first, target, ["k"], join_path(root, "export1"))
    before = target.current_version()
    empty = first.where(F.lit(False))
    with pytest.raises(EmptyBatchError):
        publish_batch(empty, target, ["k"], join_path(root, "export2"))
    assert target.current_version() == before
    assert not os.path.exists(join_path(root, "export2"))
    level = empty.storageLevel
    assert not level.useMemory and not level.useDisk


def test_export_format(spark):
    # Made-up rows for the writer: padding, an inner quote, a delimiter, a leading quote, NULL and ''.
    df = spark.createDataFrame(
        [(1, "  padded  ", 'say "hi" x', "a|b", '"lead', None, ""), (2, "plain", "x", "y", "z", "n", "e")],
        "id long, a string, b string, c string, d string, e string, f string",
    )
    path = join_path(fresh_dir(spark, "test_export"), "out")
    export_feed(df, path)
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "id|a|b|c|d|e|f"
    assert lines[1] == '1|padded|say "hi" x|"a|b"|"\\"lead"||'
    back = read_export(spark, path, df.columns)
    assert sorted(rows_of_spark(back)) == [
        ("1", "padded", 'say "hi" x', "a|b", '"lead', "", ""),
        ("2", "plain", "x", "y", "z", "n", "e"),
    ]


def test_capped_export_files_each_have_a_header(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(9)], "id long, v string")
    path = join_path(fresh_dir(spark, "test_capped"), "out")
    export_feed(df, path, single_file=False, max_records=4, rows=9)
    report = export_file_report(spark, path).collect()
    assert all(r.header == "id|v" for r in report)
    assert all(1 <= r.data_rows <= 4 for r in report)
    assert sum(r.data_rows for r in report) == 9


def test_feed_stops_on_schema_mismatch(spark):
    from feedwright.plans import transactions
    from feedwright.sources.tables import SchemaMismatch, Sources

    folder = fresh_dir(spark, "test_schema_src")
    for name in ("till_lines", "products"):
        spark.read.parquet(join_path(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(join_path(folder, f"{name}.parquet"))
    # A made-up store master whose site number arrives as text instead of int.
    stores = spark.createDataFrame([(1, "12", "A", "AZ")], "location_id long, site_nbr string, site_name string, state string")
    stores.write.parquet(join_path(folder, "stores.parquet"))
    paths = transactions.TransactionPaths(fresh_dir(spark, "test_schema_run"))
    with pytest.raises(SchemaMismatch):
        transactions.run_transaction_details(spark, Sources(spark, folder), paths, "2020-03-01", "2020-04-01", "2020-04-01")


def test_join_operators(spark):
    from feedwright.operators.relational import (
        count_per_key,
        distinct_rows,
        join_bridge,
        join_changed,
        join_latest,
        join_optional,
        join_required,
    )

    people = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "cid long, name string")
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 10), (4, 12)], "cid long, pid long")
    pets = spark.createDataFrame([(10, "x"), (11, "y")], "pid long, pet string")
    bridged = join_bridge(people, links, pets, "cid", "pid")
    assert sorted((r.cid, r.pid) for r in bridged.collect()) == [(1, 10), (1, 11), (2, 10), (2, 10)]
    assert sorted((r.cid, r.pid) for r in distinct_rows(bridged, ["cid", "pid"]).collect()) == [(1, 10), (1, 11), (2, 10)]
    assert join_required(people, [(links, ["cid"])]).count() == 4
    optional = join_optional(people, [(links, ["cid"])])
    assert optional.count() == 5 and optional.where("cid = 3 AND pid IS NULL").count() == 1
    counts = {r.cid: r.n for r in count_per_key(join_optional(people, [(links, ["cid"])]), ["cid"], "pid").collect()}
    assert counts == {1: 2, 2: 2, 3: 0}
    history = spark.createDataFrame(
        [(1, utc(2020, 1, 1), "old"), (1, utc(2020, 2, 1), "new"), (1, None, "unknown"), (2, None, "only")],
        "cid long, ts timestamp, v string",
    )
    latest = {r.cid: r.v for r in join_latest(people, history, ["cid"], "ts").collect()}
    assert latest == {1: "new", 2: "only"}
    changes = spark.createDataFrame([(1, utc(2020, 3, 1)), (2, utc(2020, 4, 1))], "cid long, ts timestamp")
    assert [r.cid for r in join_changed(people, changes, ["cid"], "ts", "2020-03-01", "2020-04-01").collect()] == [1]


def test_category_and_status_struct(spark):
    from feedwright.functions.codes import map_category, status_flags

    df = spark.createDataFrame([("a", "Canceled", None), ("B", "Done", "NO-SHOW"), (None, None, None)], "c string, s string, r string")
    out = df.select(
        map_category("c", {"FIRST": ("A",), "SECOND": ("B", "BB")}, "NONE").alias("g"), status_flags("s", "r").alias("f")
    ).collect()
    assert [(r.g, r.f.cancelled_flag, r.f.no_show_flag) for r in out] == [("FIRST", 1, 1), ("SECOND", 0, 1), ("NONE", 0, 0)]


def test_partitioned_target_rewrites_only_touched_partitions(spark):
    part = F.floor(F.col("k") / F.lit(10)).cast("long")
    root = fresh_dir(spark, "test_parts")
    plain = KeyedTarget(spark, join_path(root, "plain"))
    parted = KeyedTarget(spark, join_path(root, "parted"), partition=part)
    first = spark.createDataFrame([(i, f"a{i}", "s1") for i in range(0, 40, 3)], "k long, v string, file_dt_tm string")
    second = spark.createDataFrame([(3, "b3", "s2"), (5, "b5", "s2"), (12, "b12", "s2")], "k long, v string, file_dt_tm string")
    for target, name in ((plain, "plain"), (parted, "parted")):
        publish_batch(first, target, ["k"], join_path(root, f"{name}_e1"))
        publish_batch(second, target, ["k"], join_path(root, f"{name}_e2"))
    assert_same_rows(rows_of_spark(parted.read()), rows_of_spark(plain.read()))
    parts = KeyedTarget(spark, join_path(root, "parted"), partition=part)._last_commit()["parts"]
    assert parts[0].endswith("v00000002") and parts[1].endswith("v00000002")
    assert parts[2].endswith("v00000001") and parts[3].endswith("v00000001")
