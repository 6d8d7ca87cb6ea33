"""From raw documents to packed training sequences, in stages that are written in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import contamination, packing, personal, simhash, toxicity
from sensorlake.llm.common import read_table, stored
from sensorlake.llm.tokens import default_tokenizer

CAPACITY = 1024
END_ID = 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a classifier learnt from the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(toxicity.labelled(docs, read_table(spark, sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.redact(docs, personal.train(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    pieces = stored(packing.token_pieces(docs, default_tokenizer(), END_ID, CAPACITY), "token_pieces")
    return packing.pack(pieces, CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
