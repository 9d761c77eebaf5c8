"""Queries for corpus inspection, label coverage and holdout splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label, is_train
from tonemill.operators import holdouts, joins
from tonemill.sources.tables import Tables

NO_SPLIT = "(none)"


def label_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count reviews per split and label to show class balance and invalid labels."""
    reviews = Tables(spark, input_dir).scan("reviews")
    return reviews.groupBy("split", "label").agg(F.count("*").alias("n"))


def filter_by_label(spark: SparkSession, input_dir: str, label: int = 1) -> DataFrame:
    """Return the training reviews with the given label."""
    reviews = Tables(spark, input_dir).scan("reviews")
    return reviews.where(is_train() & has_label(label)).select(
        "review_id", "text", "label"
    )


def attach_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join encoded reviews to their labels, dropping reviews with no label row."""
    tables = Tables(spark, input_dir)
    sequences = tables.scan("review_sequences")
    labels = tables.scan("sequence_labels")
    return joins.attach_labels(sequences, labels, "seq_id")


def corpus_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sequences, labels and unlabelled sequences per split as a check before training.

    Labels without a matching sequence are counted under the split ``(none)``.
    """
    tables = Tables(spark, input_dir)
    sequences = tables.scan("review_sequences")
    labels = tables.scan("sequence_labels")
    joined_df = joins.attach_labels(
        sequences.withColumn("stored", F.lit(1)), labels, "seq_id", "full"
    )
    return joined_df.groupBy(F.coalesce("split", F.lit(NO_SPLIT)).alias("split")).agg(
        F.count("stored").alias("n_sequences"),
        F.count("label").alias("n_labels"),
        F.count_if(F.isnotnull("stored") & F.isnull("label")).alias("n_unlabelled"),
    )


def holdout_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign training sequence roles, holding out the first 10,000 (at most 40%) for validation."""
    train_df = Tables(spark, input_dir).scan("review_sequences").where(is_train())
    return holdouts.hold_out_head(train_df, "seq_id").select("seq_id", "role")


def holdout_tail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign training sequence positions and roles, holding out the last 40% for validation."""
    train_df = Tables(spark, input_dir).scan("review_sequences").where(is_train())
    return holdouts.assign_positions_and_roles(train_df, "seq_id")


def lookup_rows(
    spark: SparkSession, input_dir: str, positions: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Return the reviews at the given 0-based positions of each split, ordered by ascending id."""
    reviews = (
        Tables(spark, input_dir)
        .scan("reviews")
        .select("split", "review_id", "text", "label")
    )
    rows = holdouts.get_rows_at_positions(reviews, positions, "review_id", "split")
    return rows.select("split", "pos", "review_id", "text", "label")
