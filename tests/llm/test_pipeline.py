"""The corpus pipeline from documents to token files."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from feedwright.llm.tables import table, written


def test_stages_keep_columns_and_only_remove_or_repeat_rows(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        ids = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_stages_take_odd_rows_and_none(spark):
    """Rows made up for this test: nulls, blank and repeated ones, and columns named like those of the stages."""
    folder = data_dir("sf0.001")
    some = table(spark, folder, "documents").limit(40)
    odd = [(None, None, None, None, None), (7, "", "en", None, 0), (7, "", "en", None, 0), (8, " \n", None, "a", 2), (None, "one " * 60, None, "a", 240)]
    docs = some.unionByName(some.limit(3)).unionByName(spark.createDataFrame(odd, some.schema)).withColumns({"row": F.lit(1), "label": F.lit("x"), "n": F.lit(2.0)})
    docs = written(docs, "test-documents")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = written(stage(spark, rows, folder), "test-stage")
            assert rows.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, rows, folder).count() == rows.count()
