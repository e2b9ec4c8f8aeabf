"""Pipeline stages keep the columns of documents, whatever these are called."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_texts, corpus_pipeline.drop_near_copies])
def test_columns_named_like_those_of_a_stage_stay(spark, data_dir, stage):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        F.lit("mine").alias("score"), "doc_id", (F.col("doc_id") + 1).alias("_row"), "text", F.lit(None).cast("int").alias("n"))
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.where("score != 'mine' OR _row != doc_id + 1 OR n IS NOT NULL").count() == 0
    assert kept.exceptAll(docs).isEmpty()
