"""Bounded samples of labelled documents to fit classifiers on, and the rows kept apart from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """A fifth of all documents, by their doc_id, that no classifier learns from."""
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(5)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, most_bytes: int) -> DataFrame:
    """Up to ``rows`` documents for each of the labels 0 and 1, as text and label.

    Texts of more than ``most_bytes`` are left out, as are held-out documents and
    those without text or label.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(label).cast("int").alias("label"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(~held_out() & (F.octet_length("text") <= most_bytes))
    order = F.xxhash64("doc_id")
    # Choose by id first, so that only chosen texts travel.
    both = texts.select("doc_id").join(known, "doc_id")
    chosen = [both.where(F.col("label") == value).orderBy(order, "doc_id").limit(rows) for value in (0, 1)]
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")  # at most 2 * rows ids
