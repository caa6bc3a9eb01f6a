"""Property tests: the top-1-per-group rules equal plain-Python models on random rows."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.operators.dedupe import dedupe_entities, latest_per_key, unique_latest_per_key

BASE = datetime(2020, 1, 1, tzinfo=timezone.utc)
times = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
groups = st.one_of(st.none(), st.integers(min_value=0, max_value=2))
rows = st.lists(st.tuples(groups, times), max_size=12)


def frame(spark, data):
    return spark.createDataFrame(
        [(i, g, None if t is None else BASE + timedelta(days=t)) for i, (g, t) in enumerate(data)],
        "id long, g long, ts timestamp",
    )


@settings(max_examples=20, deadline=None)
@given(data=rows)
def test_oldest_then_largest_id(spark, data):
    expected = {}
    for i, (g, t) in enumerate(data):
        rank = (t is not None, -1 if t is None else t, -i)
        if g not in expected or rank < expected[g][0]:
            expected[g] = (rank, i)
    got = {r.g: r.id for r in dedupe_entities(frame(spark, data), ["g"], "ts", "id").collect()}
    assert got == {g: i for g, (_, i) in expected.items()}


@settings(max_examples=20, deadline=None)
@given(data=rows)
def test_newest_with_nulls_last(spark, data):
    got = {r.g: r.id for r in latest_per_key(frame(spark, data), ["g"], "ts", ["id"]).collect()}
    expected = {}
    for i, (g, t) in enumerate(data):
        rank = (t is not None, -1 if t is None else t, i)
        if g not in expected or rank > expected[g][0]:
            expected[g] = (rank, i)
    assert got == {g: i for g, (_, i) in expected.items()}


@settings(max_examples=20, deadline=None)
@given(data=rows)
def test_newest_only_when_untied(spark, data):
    members = {}
    for i, (g, t) in enumerate(data):
        if g is not None:
            members.setdefault(g, []).append((i, t))
    expected = set()
    for lines in members.values():
        if len(lines) == 1:
            expected.add(lines[0][0])
            continue
        known = [t for _, t in lines if t is not None]
        if known:
            top = [i for i, t in lines if t == max(known)]
            if len(top) == 1:
                expected.add(top[0])
    got = {r.id for r in unique_latest_per_key(frame(spark, data), ["g"], "ts").collect()}
    assert got == expected
