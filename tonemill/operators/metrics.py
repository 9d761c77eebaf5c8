"""Evaluation metrics for any scored table with ``label``, ``prediction`` and ``score`` columns.

Rows whose label is neither 0 nor 1 are excluded. A metric that requires both classes is null for a
group that has only one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.labels import (
    cross_entropy,
    has_label,
    predicted_label,
    squared_error,
)
from tonemill.operators.ordering import with_exclusive_cumsum


def is_correct() -> Column:
    return F.col("prediction") == F.col("label")


def accuracy() -> Column:
    """Return an aggregate for the fraction of labelled rows whose prediction equals their label."""
    return F.avg(F.when(has_label(), is_correct().cast("double")))


def compute_confusion_metrics(
    scored_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp, fp, tn, fn, accuracy`` and ``hard_label_auc`` (ROC AUC of 0/1 predictions)."""
    return scored_df.where(has_label()).groupBy(*groups).agg(*_confusion_aggregates())


def compute_loss_metrics(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, mean ``cross_entropy`` and ``squared_error``, and ``accuracy`` at 0.5."""
    predictions = scored_df.where(has_label()).withColumn(
        "prediction", predicted_label(F.col("score"))
    )
    return predictions.groupBy(*groups).agg(
        *_loss_aggregates(), accuracy().alias("accuracy")
    )


def summary(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the loss and confusion matrix metrics in a single aggregation."""
    labelled_df = scored_df.where(has_label())
    return labelled_df.groupBy(*groups).agg(
        *_loss_aggregates(), *_confusion_aggregates()
    )


def compute_roc_auc(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc``: the probability that a positive scores higher than a negative.

    Ties count as half. Using the cumulative count of negatives below each distinct score avoids a
    pairwise join and lets a large group be distributed across tasks.
    """
    score_counts = _count_by_class(scored_df, [*groups, "score"])
    score_counts = with_exclusive_cumsum(
        score_counts, "below", F.col("n_negative"), ["score"], groups
    )
    u_statistic = F.sum(
        F.col("n_positive") * (F.col("below") + F.col("n_negative") / 2)
    )
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    return score_counts.groupBy(*groups).agg(
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def threshold_sweep(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ROC points and accuracy, treating scores above ``threshold_pct`` / 100 as positive.

    Rows are pre-aggregated by the number of thresholds they exceed, so only those counts are
    exploded across the thresholds.
    """
    nearest_pct = F.floor(F.col("score") * 100 + 0.5)
    n_exceeded = nearest_pct + (F.col("score") > nearest_pct / 100).cast("int")
    bucket_counts = _count_by_class(scored_df, [*groups, n_exceeded.alias("passed")])
    predicted_positive = F.col("passed") > F.col("threshold_pct")
    tp = F.sum(F.when(predicted_positive, F.col("n_positive")).otherwise(0))
    fp = F.sum(F.when(predicted_positive, F.col("n_negative")).otherwise(0))
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    return (
        bucket_counts.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy(*groups, "threshold_pct")
        .agg(
            tp.alias("tp"),
            fp.alias("fp"),
            F.try_divide(tp, positives).alias("tpr"),
            F.try_divide(fp, negatives).alias("fpr"),
            ((tp + negatives - fp) / (positives + negatives)).alias("accuracy"),
        )
    )


def agreement(
    predictions: DataFrame, labels: DataFrame, model_col: str, key: str
) -> DataFrame:
    """Compute pairwise model agreement over the items that both models have predicted.

    ``predictions`` has one row per model and item. Items are pre-aggregated by their pattern of
    correct and incorrect models, so model pairs are generated per pattern rather than per item.
    """

    def to_outcome(entry: Column) -> Column:
        correct = entry["prediction"] == F.col("label")
        return F.struct(entry[model_col].alias("model"), correct.alias("right"))

    item_predictions = predictions.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(model_col, "prediction"))).alias("answers")
    )
    pattern_counts = (
        item_predictions.join(labels.where(has_label()), key)
        .groupBy(F.transform("answers", to_outcome).alias("pattern"))
        .agg(F.count("*").alias("n"))
    )
    remaining_outcomes = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    pairs = pattern_counts.select(
        "*", F.posexplode("pattern").alias("place", "a")
    ).withColumn("b", F.explode(remaining_outcomes))

    def count_items(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    a_correct = F.col("a.right")
    b_correct = F.col("b.right")
    pair_cols = [F.col(f"{side}.model").alias(f"{model_col}_{side}") for side in "ab"]
    return pairs.groupBy(*pair_cols).agg(
        count_items(a_correct & b_correct).alias("both_right"),
        count_items(a_correct & ~b_correct).alias("only_a_right"),
        count_items(~a_correct & b_correct).alias("only_b_right"),
        count_items(~a_correct & ~b_correct).alias("both_wrong"),
        (count_items(a_correct == b_correct) / F.sum("n")).alias("agreement"),
    )


def _confusion_aggregates() -> list[Column]:
    def count_outcome(label: int, prediction: int) -> Column:
        return F.count_if(has_label(label) & (F.col("prediction") == prediction))

    tp = count_outcome(1, 1)
    fp = count_outcome(0, 1)
    tn = count_outcome(0, 0)
    fn = count_outcome(1, 0)
    balanced_accuracy = (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2
    counts = [tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn")]
    return [
        *counts,
        accuracy().alias("accuracy"),
        balanced_accuracy.alias("hard_label_auc"),
    ]


def _loss_aggregates() -> list[Column]:
    score, label = F.col("score"), F.col("label")
    return [
        F.count("*").alias("n"),
        F.avg(cross_entropy(score, label)).alias("cross_entropy"),
        F.avg(squared_error(score, label)).alias("squared_error"),
    ]


def _count_by_class(scored_df: DataFrame, groups: Sequence[Column | str]) -> DataFrame:
    return (
        scored_df.where(has_label())
        .groupBy(*groups)
        .agg(
            F.count_if(has_label(1)).alias("n_positive"),
            F.count_if(has_label(0)).alias("n_negative"),
        )
    )
