"""Jobs that apply each operator to a folder of tables: ``job(spark, location)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.llm import archive, decontaminate, divergence, html, packing, quality, repeats, secrets, shuffle, simhash, tokenfile, toxicity
from seatline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits, and whether it is kept."""
    return quality.judge_documents(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item found in a document."""
    return decontaminate.find_leaks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def source_owner() -> tuple:
    """Owner and repository of a document: its source, and its source and language."""
    return F.col("source"), F.concat_ws("/", "source", "lang")


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Per document: the secrets in its text, and those among them that look live."""
    return secrets.scan_documents(read_table(spark, location, "documents"), *source_owner())


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its toxicity from 0 to 1, by a model that a fifth of the documents had no part in."""
    return toxicity.score_documents(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives and return what reading them back finds, without the payloads."""
    return archive.read_archives(archive.write_archives(read_table(spark, location, "pages")), with_payload=False)


def shuffled_shards(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its shard and slot in a reproducible shuffle; shards hold equally many rows."""
    assigned = shuffle.assign_shards(read_table(spark, location, "documents"))
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Per piece of a document: its place in a sequence of at most 1,024 tokens."""
    return packing.pack(read_table(spark, location, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """(page_id, url, text): the visible text of every page."""
    return html.extract_text(read_table(spark, location, "pages"))


def token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to token files and return what reading them back finds, without the ids."""
    files = tokenfile.write_tokens(read_table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"))
    return tokenfile.read_tokens(files, with_ids=False)


def source_divergence(spark: SparkSession, location: str) -> DataFrame:
    """Per source of a language: its difference from every other source, and the terms it uses beyond the usual."""
    return divergence.source_divergence(read_table(spark, location, "documents"))


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its words, how many of them stand in passages of earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
