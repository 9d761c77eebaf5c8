"""Expressions over labels, splits and classifier scores. Label 1 is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_CLIP = 1e-7


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"


def in_channel(name: str) -> Column:
    return F.col("channel") == name


def has_label(*labels: int) -> Column:
    """Return whether the row's label is one of ``labels`` (0 or 1 by default)."""
    return F.col("label").isin(*(labels or (0, 1)))


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def predicted_label(score: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


def cross_entropy(score: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the label, clipping the score to keep it finite."""
    clipped = F.least(F.greatest(score, F.lit(SCORE_CLIP)), F.lit(1 - SCORE_CLIP))
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def squared_error(score: Column, label: Column) -> Column:
    return (score - label) * (score - label)
