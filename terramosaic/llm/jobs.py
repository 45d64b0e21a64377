"""Corpus jobs: each reads whole tables from a folder and returns the full result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terramosaic.llm import (byte_bpe, decontamination, exact_dedup, packing, personal_data, repetition, sharding, simhash,
                             toxicity, warc)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def run_shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, for 8 shards."""
    return sharding.shard_manifest(_documents(spark, sf_dir), shards=8)


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_dedup.label_copies(_documents(spark, sf_dir))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def run_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in at most 3 bits."""
    return simhash.label_near_copies(_documents(spark, sf_dir), shingle=3, max_bits=3)


def run_repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document, and which documents are kept."""
    return repetition.repetition_rules(_documents(spark, sf_dir))


def run_byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_bpe.token_digests(_documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _held_out(key: str) -> Column:
    """A quarter of the documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.FactorizationMachine:
    """The toxicity model fitted to the labels of the folder, without the held-out documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.train(docs, labels.where(~_held_out("doc_id")))


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    return (toxicity.score(docs, train_toxicity(spark, docs, sf_dir))
            .select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))


def run_web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives, read back and indexed."""
    return warc.archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    return packing.pack(_documents(spark, sf_dir), word_tokenizer())


def word_tokenizer() -> str:
    """Path of the word-level BPE tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


WEB_ARCHIVE_SQL = """
WITH payloads AS (SELECT page_id, octet_length(encode(coalesce(html, ''))) AS n, sha256(coalesce(html, '')) AS digest FROM pages),
     firsts AS (SELECT *, min(page_id) OVER (PARTITION BY digest) AS first FROM payloads)
SELECT page_id, n AS payload_bytes, digest AS payload_digest,
       CASE WHEN n >= 100 AND first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 100 AND first < page_id THEN first END AS refers_to
FROM firsts
"""


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_report(_documents(spark, sf_dir))


def run_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of the benchmark, and in passages of which items."""
    report = decontamination.overlap_report(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
