"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of the input tables.
All but the last return the columns of the documents table.  Stages accept null and empty texts, repeated rows
and empty tables; a document leaves only where a stage says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terramosaic.llm import exact_dedup, jobs, packing, personal_data, simhash, toxicity
from terramosaic.llm.staging import Stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    scored = toxicity.score(docs, jobs.train_toxicity(spark, docs, sf_dir), name="_toxicity")
    return scored.where(scored["_toxicity"] < toxicity.THRESHOLD).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack(docs, jobs.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared checkpoint folder first."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = Stage(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}").rows
    return docs
