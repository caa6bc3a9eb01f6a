"""Exports read back field by field equal the batch that was published, as text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.catalog import JOBS
from feedwright.plans import loyalty, service
from feedwright.sources.sinks import export_feed, read_export
from feedwright.sources.tables import Sources

WHITE = "".join(map(chr, range(33)))


def as_text(df):
    rows = df.select([F.col(c).cast("string") for c in df.columns if c != "file_dt_tm"]).collect()
    return Counter(tuple((v or "").strip(WHITE) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exports_read_back_as_published(spark, folder):
    s = Sources(spark, data_dir(folder))
    batches = {
        "loyalty_summary_export_file": loyalty.loyalty_feed_rows(s, loyalty.DEFAULT_BATCH),
        "service_booking_export_file": service.service_feed_rows(s, service.DEFAULT_START, service.DEFAULT_END),
    }
    for name, batch in batches.items():
        found = JOBS[name](spark, s.folder)
        assert found.columns == [c for c in batch.columns if c != "file_dt_tm"] and {t for _, t in found.dtypes} == {"string"}
        assert Counter(tuple(r) for r in found.collect()) == as_text(batch)


def test_fields_with_delimiters_and_quotes_come_back_whole(spark, tmp_path):
    """Texts made up for this test."""
    texts = ["a|b", 'say "hi"', '"quoted" first', "two\nlines | and more", " padded ", "", None, '|"|', "1,234.50"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    export_feed(df, str(tmp_path / "export"))
    found = {r.id: r.text for r in read_export(spark, str(tmp_path / "export"), df.columns).collect()}
    assert found == {str(i): (t or "").strip(WHITE) for i, t in enumerate(texts)}


def test_large_exports_are_read_by_several_tasks(spark, tmp_path):
    """Texts made up for this test; with line breaks in fields, records go on from block to block."""
    texts = ["plain", 'say "hi"', "a|b", "end\\\\", "cr\rx", "|", '"']
    breaks = ["two\nlines | and more", '"q"\n"|"\n|', "x|\\\\\ny", "\r\n.\r\n\r\n|x", "1|2|3\n4|5|6\n" * 60 + "."]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for name, found in (("lines", texts), ("breaks", texts + breaks)):
            rows = [(str(i), found[i * i % len(found)], found[i % len(found)]) for i in range(300)]
            path = str(tmp_path / name)
            export_feed(spark.createDataFrame(rows, "id string, a string, b string"), path)
            back = read_export(spark, path, ["id", "a", "b"])
            assert sorted(map(tuple, back.collect())) == sorted((i, a.strip(WHITE), b.strip(WHITE)) for i, a, b in rows)
            if name == "lines":
                assert back.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
