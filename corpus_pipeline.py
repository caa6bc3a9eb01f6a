"""From raw documents to token files: the stages that prepare a corpus for training a language model.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read back as the next one's docs. All but the last
return the columns of the documents. ``source_dir`` also holds the labels and
the benchmark.

    python corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm import contamination, mixing, near_copies, quality, token_files
from feedwright.llm.tables import table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out junk: what fails outright, and what rules learned from the labels reject."""
    return quality.filter_quality(docs, table(spark, source_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that have a passage of the benchmark."""
    return contamination.without_passages(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats and leaves out documents until each source has its share of words."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes the token files of the mix and returns each document's place, size and checksum in them."""
    return token_files.checksums(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn over the documents in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
