"""Training-text operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them."""

import itertools
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from feedwright.llm import contamination, edits, html_text, language, mixing, near_copies, quality, suffix_tree, token_files, toxicity
from feedwright.llm.tables import fold, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, path int, label string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, blank and very long texts, repeated rows, a null id, columns with names used inside."""
    long = made_up_words(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "one two"), (5, "one two"), (None, "a b c a b c"), (6, "Çé\x1fx  — !\n\nY"), (7, made_up_words(2, 80)), (8, made_up_words(2, 80) + " end")]
    return spark.createDataFrame([(i, t, None, "s" if i != 3 else None, "r", 1, "l") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def documents(spark, folder="sf0.01"):
    return table(spark, data_dir(folder), "documents")


def test_page_layout():
    page = """<title>no</title><h1>Big  title</h1>text <b>bold</b>word<p>One<p>Two<br>three<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
    <div style="display: none">no</div><p hidden>no</p><table><tr><th>Name<th>Size<tr><td>long name<td>1</table><pre>a
  b</pre>&amp;<script>if (a</b>) no</script>"""
    assert html_text.page_text(page) == (
        "Big title\n\ntext boldword\n\nOne\n\nTwo\nthree\n\n - a\n - b\n   1. x\n   2. y\n\nName       Size\nlong name  1\n\na\n  b\n\n&"
    )
    assert [html_text.page_text(x) for x in (None, "", "<", "<p", "<!-- a", "</p></table><td>x")] == ["", "", "<", "<p", "", "x"]
    assert html_text.page_text("<div>" * 20_000 + "deep") == "deep"


def test_hidden_tags_end_whatever_letters_a_page_has():
    assert html_text.page_text("<title>İstanbul</TITLE><style>p {}</Style><p>Boğaz") == "Boğaz"


def test_content_ends_an_open_head():
    for content in ("<p>text", "text", "<b>text</b>", "<body>text", "</head>text"):
        assert html_text.page_text(f"<html><head>\n<meta charset=utf-8><title>x</title>\n<style>p {{}}</style>{content}") == "text"


def test_cells_with_spans_keep_their_columns():
    page = "<table><tr><td rowspan=2>A<td>one<td>1<tr><td>two<td>2<tr><td colspan=2>both columns<td>3<tr><td>B<td colspan='x'>four<td>4</table>"
    assert html_text.page_text(page) == "A  one   1\n   two   2\nboth columns  3\nB  four  4"
    assert html_text.page_text("<table><tr><td rowspan=0>A<td>x<tr><td>y<tr><td>z</table>") == "A  x\n   y\n   z"


def test_lists_visibility_and_preformatted_text():
    assert html_text.page_text("<ol start=5><li>x<li value=9>y<li>z</ol>") == "5. x\n9. y\n10. z"
    assert html_text.page_text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert html_text.page_text("a<pre>\n b\n  c</pre>") == "a\n\n b\n  c"


@pytest.mark.parametrize("part", ["<a ", '<a ">" ', "<aaaa", "<a '>", "<div></b>", "<div><div></b></i>", "<tr><td rowspan=60000>x", "<tr><td colspan=1000>x<td>y"])
def test_broken_pages_take_time_in_proportion(part):
    """A megabyte of made-up markup; were the time quadratic, each would take many minutes."""
    start = time.process_time()
    html_text.page_text("<table>" + part * ((1 << 20) // len(part)))
    assert time.process_time() - start < 30


def test_page_table(spark):
    rows = [(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None), (2, "v", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.visible_texts(pages).collect()), key=str) == sorted([(1, "u", "a"), (1, "u", "a"), (None, None, ""), (2, "v", "")], key=str)
    assert html_text.visible_texts(pages.limit(0)).count() == 0


def test_base_scores_equal_brute_force(spark, odd, none):
    rows = odd.unionByName(documents(spark, "sf0.001").limit(40), allowMissingColumns=True)
    texts = [re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in rows.select("text").collect()]
    counts = Counter(w for t in texts for w in WORD.findall(t))
    ends, total = len(texts), sum(counts.values()) + len(texts)
    expected = sorted(
        (len(w) + 1, round(sum(log10(counts[x] + 1) for x in w) + log10(ends + 1) - (len(w) + 1) * log10(total + len(counts) + 2), 6)) for w in map(WORD.findall, texts)
    )
    found = suffix_tree.score_texts(rows, rows, share=1e-3).collect()
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == total and r.score < 0 for r in found)
    assert suffix_tree.score_texts(none, none).count() == 0
    assert suffix_tree.score_texts(odd, none).where("n_known = 0").count() == odd.count()


def test_suffix_tree_beats_word_counts_on_held_out_texts(spark):
    held = suffix_tree.document_scores(spark, data_dir("sf0.01")).where("held_out")
    score, base = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_unseen_words_are_scored_by_their_letters(spark):
    # Made-up texts: the letters of each held-out word in another order, and one word too long for its probability to be a number.
    r = random.Random(4)
    docs = documents(spark).select("doc_id", "text")
    real = docs.where(fold("doc_id", 7) == 2).limit(40).collect()
    texts = [(f"real {x.doc_id}", x.text) for x in real]
    texts += [(f"scrambled {x.doc_id}", " ".join("".join(r.sample(w, len(w))) for w in (x.text or "").split())) for x in real]
    rows = spark.createDataFrame([*texts, ("long", "qx" * 2000)], "doc_id string, text string")
    found = {x.doc_id: x.score for x in suffix_tree.score_texts(rows, docs.where(fold("doc_id", 7) != 2)).collect()}
    assert all(found[f"scrambled {x.doc_id}"] < found[f"real {x.doc_id}"] for x in real if len((x.text or "").split()) > 20)
    assert found["long"] < -1000


def test_words_are_likelier_after_those_they_followed(spark):
    # Made-up words: each of the second words follows one of the first words only.
    texts = [("left onyx",), ("right agate",)] * 200
    rows = spark.createDataFrame([("known", "left onyx"), ("new", "left agate")], "doc_id string, text string")
    for share in (1e-6, 0.9):
        found = {x.doc_id: x.score for x in suffix_tree.score_texts(rows, spark.createDataFrame(texts, "text string"), share=share).collect()}
        assert found["known"] > found["new"] + 0.3


def test_scores_do_not_depend_on_what_tasks_hold(spark, odd):
    docs = documents(spark, "sf0.001").select(F.col("doc_id").cast("string"), "text")
    rows = docs.unionByName(odd.select(F.col("doc_id").cast("string"), "text"))
    every = [
        sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3), round(r.score, 1)) for r in suffix_tree.score_texts(rows, docs, most=most).collect())
        for most in (1 << 20, 300, 0)
    ]
    for other in every[1:]:
        assert [x[:4] for x in other] == [x[:4] for x in every[0]]
        assert [x[4] for x in other] == pytest.approx([x[4] for x in every[0]], rel=1e-4, abs=0.2)


def test_word_states_equal_brute_force(spark):
    r = random.Random(8)
    tokens = [r.choice("aabbcdefgh") for _ in range(3000)]
    tokens = [x for t in tokens for x in ((t, "z") if t == "a" and r.random() < 0.7 else (t,))]
    code = {t: k for k, t in enumerate(sorted(set(tokens)))}
    tokens = [code[t] for t in tokens]
    n, pairs, discount = Counter(tokens), Counter(zip(tokens, tokens[1:], strict=False)), 0.6
    kept = {p: (c - discount) / n[p[0]] for p, c in pairs.items() if c * log(c / n[p[0]] * len(tokens) / n[p[1]]) >= log(len(tokens)) / 2}
    left = {a: 1 - sum(x for p, x in kept.items() if p[0] == a) for a, _ in kept}
    counted = spark.createDataFrame([(*p, c) for p, c in pairs.items()], "before long, token long, n long")
    for frequent in (3, 100):
        lefts, followers = suffix_tree.word_states(counted, spark.createDataFrame(list(n.items()), "token long, n long"), frequent, len(tokens), discount)
        assert {x.token: x.left for x in lefts.collect()} == pytest.approx(left)
        assert {(x.before, x.token): x.weight for x in followers.collect()} == pytest.approx({p: x / left[p[0]] for p, x in kept.items()})
    assert (code["a"], code["z"]) in kept and len(kept) < len(pairs)


def test_letter_probabilities_add_up():
    import pyarrow as pa

    runs = Counter(run for word in (" ab ", " abc ", " b ") for i in range(1, len(word)) for run in (word[j : i + 1] for j in range(i + 1)))
    tree = suffix_tree.SuffixTree(pa.table({"run": list(runs), "n": list(runs.values())}), 3, least=0.0)
    # Of the letters that can come next, one stands for all that were never seen.
    for before in (" ", " a", " ab", "x"):
        seen = 10 ** tree.scores([before + x for x in "abc "], given=len(before))[0][:, 0]
        assert seen.sum() == pytest.approx(1 - 10 ** tree.scores([before + "?"], given=len(before))[0][0, 0])


def test_packed_numbers_round_trip():
    r = random.Random(3)
    for n in (0, 1, 4, 5, 1000):
        numbers = np.array([r.choice([0, 255, 256, 70_000, 1 << 24, 2**32 - 1]) for _ in range(n)], np.uint32)
        assert (token_files.unpack(*token_files.pack(numbers), n) == numbers).all()


def test_tasks_encode_in_one_thread(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_files._encoder.__wrapped__(f.read())
    texts = [" ".join(f"w{i}x{k}" for k in range(20_000)).encode() for i in range(3)]
    cpu, own = time.process_time(), time.thread_time()
    encoder(texts, 2)
    cpu, own = time.process_time() - cpu, time.thread_time() - own
    assert cpu < 1.2 * own + 0.05


@pytest.mark.parametrize("most", [1, 7, 1 << 20])
def test_ids_are_counted_in_portions(most):
    texts = [[2], [5, 5, 70_000, 2], [0, 5, 2], []]
    packed = [token_files._small(np.array(ids, np.uint32)) for ids in texts]
    counts = token_files.id_counts(iter(packed), most)
    assert {int(i): int(counts[i]) for i in np.flatnonzero(counts)} == Counter(itertools.chain(*texts))
    assert not len(token_files.id_counts(iter([]), most))


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, none):
    rows = odd.unionByName(documents(spark, "sf0.001"), allowMissingColumns=True)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for r in rows.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    found = token_files.checksums(rows, TOKENIZER).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert token_files.checksums(none, TOKENIZER).count() == 0


def test_pieces_of_unusual_white_space():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["a  b", "x　\n y  z ", "  \n\n a\tb \r\n c's  don't", "é é", "", " ", "a\x85 b\xa0 \n c", "<|endoftext|> a"]
    encoder = token_files.PieceEncoder(tokenizer)
    assert [x.tolist() for x in encoder([t.encode() for t in texts], 2)] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def brute_links(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]


def test_near_copies_equal_brute_force(spark, odd, none):
    # Made-up texts: a group of near copies larger than a small bucket, whose members differ in one or two words.
    base = made_up_words(5, 120).split()
    copies = [(100 + i, " ".join(base[: i % 100] + [f"w{i}"] + base[i % 100 + 1 :])) for i in range(150)]
    rows = odd.select("doc_id", "text").unionByName(spark.createDataFrame(copies, "doc_id long, text string"))
    numbered = near_copies.numbered(rows)
    found = {r.row: (r.first, r.links) for r in near_copies.near_copies(numbered).collect()}
    texts = numbered.orderBy("row").collect()
    expected = {r.row: n for r, n in zip(texts, brute_links([r.text for r in texts]), strict=True)}
    assert {k: n for k, (_, n) in found.items()} == {k: n for k, n in expected.items() if k in found}
    assert len({found[r.row][0] for r in texts if (r.doc_id or 0) >= 100}) == 1
    kept = near_copies.one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]
    assert near_copies.one_of_each(none).count() == 0


def test_mix_meets_its_targets(spark, odd, none):
    found = mixing.document_mix(spark, data_dir("sf0.01")).join(documents(spark).select("doc_id", "source"), "doc_id")
    sources = found.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source))
    weights = [(5, 2, 1)[k % 3] for k in range(len(sources))]
    full, total = set(), sum(r.size for r in sources)
    while True:
        left = total - sum(3 * sources[k].size for k in full)
        share = {k: left * w / sum(w for j, w in enumerate(weights) if j not in full) for k, w in enumerate(weights) if k not in full}
        over = {k for k, x in share.items() if x > 3 * sources[k].size}
        if not over:
            break
        full |= over
    for k, r in enumerate(sources):
        assert r.target == pytest.approx(share.get(k, 3 * r.size))
        assert r.taken == pytest.approx(r.target, rel=0.03)
    assert found.where("taken > 3 * size or taken % greatest(size, 1) != 0").count() == 0
    mixed = mixing.mix(odd)
    assert mixed.columns == odd.columns and mixed.where("text is null or trim(text) = ''").count() == 0
    assert mixing.mix(none).count() == 0


def brute_statistics(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)}),
    )


def test_statistics_equal_brute_force(spark, odd):
    rows = odd.select("text").unionByName(documents(spark).select("text").limit(300))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.with_statistics(rows).collect():
        assert tuple(r[c] for c in columns) == brute_statistics(r.text), (r.text or "")[:80]


def test_quality_rules_agree_with_labels(spark, odd, none):
    found = quality.document_quality(spark, data_dir("sf0.1")).join(table(spark, data_dir("sf0.1"), "labels"), "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.2
    labels = spark.createDataFrame([(7, None), (7, 1), (None, 0)], "doc_id long, quality int")
    assert sorted(r.doc_id for r in quality.filter_quality(odd, labels).collect()) == [4, 7, 8]
    assert quality.filter_quality(none, labels).count() == 0


def test_toxicity_of_held_out_documents(spark, odd):
    folder = data_dir("sf0.1")
    found = toxicity.document_toxicity(spark, folder).join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").where("held_out")
    n = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    right = n.get((1, 1), 0)
    # With some 300 toxic documents to learn from, expressions that none of them has are missed.
    assert right / (right + n.get((0, 1), 0)) > 0.8 and right / (right + n.get((1, 0), 0)) > 0.6
    nothing = toxicity.learn_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(odd, nothing).collect()} == {0.0}


def test_language_of_held_out_documents(spark, odd):
    docs = documents(spark)
    models = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    held = language.detect_languages(docs.where(fold("doc_id", 4) == 2), models).join(docs.select("doc_id", "lang"), "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    unknown = language.detect_languages(odd, models).where("lang_pred = 'und'")
    assert {(r.doc_id, r.score) for r in unknown.collect()} == {(1, 0.0), (2, 0.0), (3, 0.0)}
    nothing = language.learn_languages(odd)
    assert {r.lang_pred for r in language.detect_languages(odd, nothing).collect()} == {"und"}


def test_edit_distances_of_many_pairs():
    # Made-up texts around the sizes of whole blocks, with few and with many edits.
    r, pairs = random.Random(3), [("", ""), ("", "abc"), ("abc", "")]
    for size in (1, 20, 63, 64, 65, 128, 150) * 6:
        text = "".join(r.choices("abcdé 字", k=size))
        at = r.randrange(size)
        pairs += [(text, f"{text[:at]}x{text[at + 2 :]}"), (text, "".join(r.choices("abcdé 字", k=r.randint(1, 150))))]

    def plainly(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert edits.edit_distances(*map(list, zip(*pairs, strict=True))).tolist() == [plainly(a, b) for a, b in pairs]
    assert not len(edits.edit_distances([], []))


def test_first_rows_of_each_label(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 'few', 'many') as lang").unionByName(spark.createDataFrame([(None, "few"), (7, "many")], "doc_id long, lang string"))
    found = language.first_rows(rows, "lang", 300).collect()
    ordered = [(r.lang, r.doc_id) for r in rows.where("doc_id is not null").orderBy("lang", F.xxhash64("doc_id"), "doc_id").collect()]
    want = [x for x in ordered if x[0] == "few"] + [x for x in ordered if x[0] == "many"][:300]
    assert sorted((r.lang, r.place, r.doc_id) for r in found) == [(x, k + 1 - 100 * (x == "many"), d) for k, (x, d) in enumerate(want)]


def test_passages_with_edits(spark, odd, none):
    items = [(k, made_up_words(20 + k, 40)) for k in range(4)] + [(4, None), (5, ""), (6, "too short")]
    changed = items[1][1].split()
    changed[7] = "zzz"
    texts = [(10, f"{made_up_words(40, 50)} {items[0][1].upper()} {made_up_words(41, 50)}"), (11, " ".join(changed)), (12, " ".join(items[2][1].split()[10:30])), (13, made_up_words(42, 500)), (14, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_passages(rows, benchmark).collect()} == {(10, 0), (11, 1), (12, 2)}
    assert sorted(r.doc_id for r in contamination.without_passages(rows, benchmark).collect()) == [13, 14]
    assert contamination.without_passages(odd, benchmark).count() == odd.count()
    assert contamination.find_passages(rows, benchmark.limit(0)).count() == contamination.find_passages(none, benchmark).count() == 0


def test_exact_passages_are_all_found(spark):
    docs, items = documents(spark), table(spark, data_dir("sf0.01"), "benchmark")
    texts = items.collect()
    expected = {(d.doc_id, b.item_id) for d in docs.collect() for b in texts if d.text and b.text and b.text in d.text}
    assert expected <= {(r.doc_id, r.item_id) for r in contamination.find_passages(docs, items).collect()}


def test_pieces_that_polynomial_hashes_confuse_keep_their_own_ids():
    """Made-up words: letter for letter opposite, and equal under any polynomial hash modulo 2**64."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = token_files.PieceEncoder(tokenizer)([one.encode(), other.encode()], 2)
    assert [x.tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in (one, other)]


def fewest_edits(passage: str, text: str) -> int:
    """Between the passage and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_passages_within_the_edits_are_all_found():
    """Made-up items, and texts that hold a passage of one of them with 0 to 7 letters changed, left out or put in."""
    r = random.Random(3)
    items = ["".join(r.choices("abcdefghij", k=r.choice([40, 64, 100, 400]))) for _ in range(160)]
    texts, expected = [], set()
    for k, item in enumerate(items):
        size = min(contamination.PASSAGE, len(item))
        start = r.randrange(len(item) - size + 1)
        passage = list(item[start : start + size])
        for spot in r.sample(range(size), k % 8):
            passage[spot] = r.choice(["", "x", passage[spot] + "y"])
        texts.append("".join([*r.choices("abcdefghij", k=90), *passage, *r.choices("abcdefghij", k=90)]))
        near = range(max(0, start - 12), min(len(item) - size, start + 12) + 1)
        if min(fewest_edits(item[o : o + size], texts[-1]) for o in near) <= min(size * contamination.EDITS // contamination.PASSAGE, size // contamination.Q - 1):
            expected.add((k, k))
    passages = contamination.Passages(list(range(len(items))), items)
    assert {(k, i) for k, i, *_ in passages.find([t.encode() for t in texts])} == expected
    assert {k % 8 for k, _ in expected} >= {0, 1, 2, 3, 4, 5}


def test_common_phrases_take_bounded_memory():
    """Made-up items that all begin alike, and a text that repeats this beginning and has one item in full."""
    phrase = "which of the following statements is true about "
    items = [phrase + made_up_words(k, 20) for k in range(1000)]
    text = " ".join([*(phrase + made_up_words(k, 3) for k in range(2000, 2060)), items[7]])
    passages = contamination.Passages(list(range(1000)), items)
    tracemalloc.start()
    found = [i for _, i, *_ in passages.find([text.encode()])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [7] and peak < 400 << 20
