"""Turn raw documents into training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir). ``docs`` holds what the stage
before has kept, ``sf_dir`` the folder with the labels and benchmark tables. All
but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import decontaminate, jaccard_join, packing, quality, secrets
from shopframe.llm.graph import saved
from shopframe.session import run_dir


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with all columns but doc_id and text under names that no stage uses, and their own names."""
    own = {f"_column_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: name for name, c in own.items()}), own


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from the labelled ones of ``docs``."""
    plain, own = _set_aside(docs)
    network = quality.fit(plain, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    good = quality.with_quality(plain, network).where(F.col("score") >= quality.ACCEPT)
    return good.select(*plain.columns).withColumnsRenamed(own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, with its smallest doc_id.

    Rows are told apart by doc_id and text together, so a doc_id may be repeated
    or have several texts. Texts without words are no copies of each other.
    """
    plain, own = _set_aside(docs)
    keyed = plain.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.jaccard_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("doc"), F.count("*").alias("n"))
    members = saved(groups.where("n_links > 0").select(F.col("doc_id").alias("_row"), "component_id").distinct().join(rows, "_row"))
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc", "_row")).alias("kept")).select("kept._row")
    repeated = saved(members.where("n > 1").join(kept, "_row").select("_row"))
    gone = members.join(kept, "_row", "left_anti").select("_row").union(repeated)
    once = keyed.join(gone, "_row", "left_anti")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return once.select(*plain.columns).withColumnsRenamed(own)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with some words changed."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences for training."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("keep_good_texts", keep_good_texts),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's rows are written to the shared folder and read again."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
