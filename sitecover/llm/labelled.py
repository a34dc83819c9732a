"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, learn, most_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``most_rows`` labelled documents for which ``learn`` holds.

    The rows are those whose ids have the least hashes, so reruns fit the same model.
    The sample is small enough to send to every task that reads the documents.
    """
    sample = (labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(sample), "doc_id").where("text is not null").select("text", "label"))
