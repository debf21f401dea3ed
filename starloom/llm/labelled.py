"""Bounded, balanced samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def class_counts(labels: DataFrame) -> dict[int, int]:
    """Rows of ``labels(doc_id, label)`` with label 0 and 1."""
    counted = labels.where("label in (0, 1)").groupBy("label").count()
    return {0: 0, 1: 0} | {int(r["label"]): r["count"] for r in counted.collect()}


def training_documents(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_class`` labelled documents of each class.

    Which ones is decided by a hash of the id.  The sample is bounded whatever
    the input, so it is sent to the tasks that read the documents, and no text
    is shuffled.
    """
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("label") == value).select("doc_id", F.col("label").cast("int").alias("label"))
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
