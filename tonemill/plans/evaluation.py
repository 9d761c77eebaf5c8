"""Evaluate scoring endpoints by comparing their logged replies with review labels.

Replies are deduplicated. A reply is included only if it references a labelled review and its
first entry has a 0/1 prediction and a score between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.sequences import KEEP_HEAD
from tonemill.functions.text import count_tokens
from tonemill.operators import metrics, traffic
from tonemill.sources.tables import Tables

LENGTH_BIN_WIDTH = 50


def compare_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each logged prediction with the true label of its review."""
    columns = ["reply_id", "endpoint", "review_id", "label", "prediction", "score"]
    return _judged(spark, input_dir).select(
        *columns, metrics.is_correct().alias("correct")
    )


def endpoint_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and hard-label ROC AUC per endpoint."""
    return metrics.compute_confusion_metrics(_judged(spark, input_dir), ["endpoint"])


def endpoint_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean cross-entropy, mean squared error and accuracy at threshold 0.5 per endpoint."""
    return metrics.compute_loss_metrics(_judged(spark, input_dir), ["endpoint"])


def score_roc_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each endpoint's scores."""
    return metrics.compute_roc_auc(_judged(spark, input_dir), ["endpoint"])


def score_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute ROC points and accuracy per endpoint at thresholds from 0 to 1 in steps of 0.01."""
    return metrics.threshold_sweep(_judged(spark, input_dir), ["endpoint"])


def accuracy_by_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy per endpoint and 50-word length bin; bin 250 includes all longer reviews."""
    tables = Tables(spark, input_dir)
    capped_length = F.least(count_tokens("text"), F.lit(KEEP_HEAD.length))
    length_bin = (F.floor(capped_length / LENGTH_BIN_WIDTH) * LENGTH_BIN_WIDTH).cast(
        "int"
    )
    reviews = tables.spread("reviews").select(
        "review_id", "label", length_bin.alias("length_from")
    )
    labelled_replies = traffic.join_replies_to_reviews(
        tables.spread("endpoint_replies").drop("answered_at"), reviews
    )
    return labelled_replies.groupBy("endpoint", "length_from").agg(
        F.count("*").alias("n"), metrics.accuracy().alias("accuracy")
    )


def endpoint_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise endpoint agreement on the latest predictions for reviews scored by both."""
    tables = Tables(spark, input_dir)
    latest_reply = F.max(F.struct("answered_at", "reply_id", "prediction"))
    latest_predictions = (
        traffic.extract_review_predictions(tables.spread("endpoint_replies"))
        .groupBy("review_id", "endpoint")
        .agg(latest_reply["prediction"].alias("prediction"))
    )
    labels = tables.scan("reviews").select("review_id", "label")
    return metrics.agreement(latest_predictions, labels, "endpoint", "review_id")


def _judged(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = Tables(spark, input_dir)
    labels = tables.scan("reviews").select("review_id", "label")
    return traffic.join_replies_to_reviews(
        tables.spread("endpoint_replies").drop("answered_at"), labels
    )
