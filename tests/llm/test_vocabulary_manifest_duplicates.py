"""Spelling variants, membership proofs and packed MinHash against plain versions, on rows made up for these tests."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import manifest, packed_minhash, spelling


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# ---------------------------------------------------------------- spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_plain_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {}
    for _ in range(60):
        base = "".join(rng.choices("abcdé", k=rng.choice([6, 7, 8, 11, 12, 31, 32, 40])))
        words[base] = rng.choice([5, 50, 700])
        for _ in range(6):  # made-up slips: letters replaced, left out and added
            i = rng.randrange(len(base))
            slip = base[:i] + rng.choice(["", rng.choice("abcdé"), base[i] + "ÿ"]) + base[i + 1 :]
            words.setdefault(slip, rng.choice([5, 6, 9, 50]))
    words = {w: n for w, n in words.items() if len(w) >= 6} | {"remember": 900, "rember": 5, "remembr": 30, "rememer": 150, "remebr": 6}
    near = {w: sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * words[w] else None for w in words}

    def root(w):
        return w if form[w] is None else root(form[w])

    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len(found) == len(words) and {tuple(r) for r in found} == expected
    assert any(form.values()) and root("remebr") == "remember" and form["remebr"] == "remembr"


def test_words_are_runs_of_letters_in_whole_texts(spark):
    texts = ["Straße STRASSE-café's", None, "", "x" * 70_000 + " café_Über ", "日本café  Übermut", "ÀÉÎ àéî×÷"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.n for r in spelling.word_counts(docs, shortest=1, least=1).collect()}
    expected = Counter()
    for t in texts:
        run = ""
        for c in (t or "") + " ":
            if "A" <= c <= "Z" or "a" <= c <= "z" or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
            elif run:
                expected[run] += 1
                run = ""
    assert found == dict(expected) and found["x" * 70_000] == 1
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


# ---------------------------------------------------------------- manifest


def plain_tree(nodes):
    """The last node, and for each leaf the digests left and right of its node on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            steps[leaf].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
            at[leaf] = i // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 1, 4], [28, 81, 82, 1, 9]])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "LEVELS", 2)  # parts of nine rows, so that small trees have several
    names = [None, "", "b", "ab", "é"][: len(sizes)]
    rows = [(100 * k + i if i else None, name, f"text {i % 7}") for k, (name, n) in enumerate(zip(names, sizes)) for i in range(n)]
    random.Random(1).shuffle(rows)
    # columns that are named like those of the result
    docs = spark.createDataFrame(rows, "doc_id long, source string, root string").withColumn("leaf", manifest.leaf_digest("doc_id", "source", "root"))
    found = manifest.membership_proofs(docs, "source", ["doc_id"], "leaf").withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("proof"))).collect()

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    by = defaultdict(list)
    for row in rows:
        by[row[1]].append(row)
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sorted(by[s], key=lambda r: (r[0] is not None, r[0]))]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = {}
    for s, last in zip(order, above):
        for row, steps in zip(sorted(by[s], key=lambda r: (r[0] is not None, r[0])), trees[s][1]):
            expected[row] = (leaf(row), trees[s][0], root, steps + last)
    assert len(found) == len(rows)
    for r in found:
        assert (r.row.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) == expected[tuple(r.row)[:3]]
        assert r.folded == root


def test_parts_lack_as_few_nodes_as_possible():
    sizes = manifest.level_sizes(14)
    nodes = {(0, i): sha(str(i)) for i in range(14)}
    manifest.derive(sizes, nodes, range(14))
    for leaves in itertools.combinations(range(14), 3):
        lacking = manifest.missing_nodes(sizes, leaves)
        known = {(0, i): nodes[0, i] for i in leaves} | {x: nodes[x] for x in lacking}
        manifest.derive(sizes, known, leaves)
        assert all(manifest.proof(sizes, known, i) == manifest.proof(sizes, nodes, i) for i in leaves)
        for x in lacking:  # none can be derived from the others
            level, place = x
            assert not any(i // 3**level == place for i in leaves)


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", None)], "doc_id long, source string, text string").withColumn("leaf", manifest.leaf_digest("doc_id", "source", "text"))
    found = manifest.membership_proofs(docs, "source", ["doc_id"], "leaf").collect()
    assert len(found) == 3 and len({r.root for r in found}) == 1
    assert manifest.membership_proofs(docs.limit(0), "source", ["doc_id"], "leaf").count() == 0


# ---------------------------------------------------------------- near duplicates


def plain_components(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = {i: new if p == old else p for i, p in part.items()}
    return {(i, len(s), part[i], part[i] == i) for i, s in sets.items()}


def variants(rng, count, size=140, kinds=400):
    """Made-up texts: chains in which neighbours are near copies, though the ends may not be."""
    vocabulary = [f"w{i}" for i in range(kinds)]
    text = rng.choices(vocabulary, k=size)
    for _ in range(count):
        yield " ".join(text)
        text = list(text)
        for _ in range(rng.choice([1, 1, 2, 3])):
            text[rng.randrange(size)] = rng.choice(vocabulary)


def test_duplicates_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [t for n in (1, 2, 30, 12, 5) for t in variants(rng, n)]
    texts += [None, "", " \t\n", "one two", "One  TWO", "one two three", "É a b c d e", "é a b c d e", texts[3], texts[3].upper()]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    found = packed_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == plain_components(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packed_minhash, "BLOCK", 8)
    monkeypatch.setattr(packed_minhash, "BLOCK_SHINGLES", 600)
    monkeypatch.setattr(packed_minhash, "SHARE", 4)
    rng = random.Random(8)
    base = next(variants(rng, 1)).split()
    texts = []
    for _ in range(90):  # all are made from one text; some are near copies of each other, some of nothing
        text = list(base)
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    rows = list(enumerate(texts))
    found = {tuple(r) for r in packed_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain_components(rows)


def test_estimates_are_corrected_for_agreement_by_chance():
    rng = np.random.default_rng(2)
    minima = rng.integers(0, 1 << 32, (2000, packed_minhash.HASHES), dtype=np.uint64)
    other = np.where(rng.random(minima.shape) < 0.7, minima, rng.integers(0, 1 << 32, minima.shape, dtype=np.uint64))
    a, b = (np.frombuffer(packed_minhash.packed(x).tobytes(), np.uint64).reshape(2000, -1) for x in (minima, other))
    assert abs(packed_minhash.likeness(a, b).mean() - 0.7) < 0.005 and packed_minhash.likeness(a, a).min() == 1


def test_duplicates_with_repeated_ids_and_none(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (2, "u v w x y z")], "doc_id long, text string")
    found = sorted(tuple(r) for r in packed_minhash.near_duplicates(docs).collect())
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert packed_minhash.near_duplicates(docs.limit(0)).count() == 0
