"""Property tests: the upsert equals a plain-Python model on random small tables."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.operators.merge import UpsertConflict, upsert

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None])), max_size=8)


def model(target, batch):
    """Upsert rules written out row by row."""
    counts = Counter(k for k, _ in batch if k is not None)
    target_keys = {k for k, _ in target if k is not None}
    if any(counts[k] >= 2 for k in target_keys):
        return None
    by_key = {k: v for k, v in batch if k is not None}
    out = [(k, by_key[k]) if k in by_key else (k, v) for k, v in target]
    out += [(k, v) for k, v in batch if k is None or k not in target_keys]
    return Counter(out)


@settings(max_examples=25, deadline=None)
@given(target=rows, batch=rows, small=st.booleans())
def test_upsert_matches_model(spark, target, batch, small):
    schema = "k long, v string"
    expected = model(target, batch)
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(batch, schema)
    try:
        got = Counter(tuple(r) for r in upsert(t, b, ["k"], batch_rows=len(batch) if small else None).collect())
    except UpsertConflict:
        got = None
    assert got == expected
