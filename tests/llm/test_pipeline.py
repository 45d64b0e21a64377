"""The corpus pipeline over supplied and empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from terramosaic.llm.staging import Stage


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    docs = first = spark.read.parquet(f"{data}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = Stage(stage(spark, docs, data), "test-stage").rows
        if name != "packing":
            assert docs.columns == first.columns
            counts.append(docs.count())
            assert docs.select("doc_id").exceptAll(first.select("doc_id")).count() == 0
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] == counts[4] > counts[0] * 0.5
    assert docs.agg(F.sum("length")).first()[0] > 0


def test_empty_documents_pass_every_stage(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = Stage(stage(spark, docs, data), "test-empty").rows
    assert docs.count() == 0
