"""Corpus pipeline: documents in, packed training sequences out.

Each stage is a function (spark, docs, location) -> DataFrame. ``run`` writes what
a stage keeps as Parquet and hands the next stage the table it reads back, so a
stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatline.llm import decontaminate, packing, quality, secrets, simhash
from seatline.llm.common import staged
from seatline.llm.jobs import source_owner, tokenizer_file
from seatline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that fail the quality rules, learned from the table of labels."""
    return quality.keep_good(docs, read_table(spark, location, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, location, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace secrets that look live; no document is dropped."""
    return secrets.mask_secrets(docs, *source_owner())


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, in pieces, with their places in sequences of at most 1,024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, location), "pipeline-" + name.replace(" ", "-"))
    return docs
