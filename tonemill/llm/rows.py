"""Shared helpers for packing, unpacking and sampling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.operators.ordering import take_ordered


def packed() -> Column:
    """Pack all input columns into a struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``size`` labelled documents, sampled by id hash.

    Null ids and null labels are ignored. Rows are deduplicated by id, keeping the highest label.
    """
    valid_labels = labels.where(F.isnotnull("doc_id") & F.isnotnull(label_col))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = take_ordered(doc_labels, size, [F.xxhash64("doc_id"), "doc_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
