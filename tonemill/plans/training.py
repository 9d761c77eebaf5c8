"""Training diagnostics: term weights, regularisation tuning and learning curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label, is_train
from tonemill.models.featurizer import COUNTS
from tonemill.models.sequence_classifiers import EMBEDDING_BAG
from tonemill.models.vector_classifiers import (
    LASSO_PENALTIES,
    Logistic,
    TextClassifier,
    sweep_lasso,
)
from tonemill.operators.holdouts import FIT, hold_out_tail
from tonemill.plans.features import fit_training_featurizer
from tonemill.sources.tables import Tables
from tonemill.storage import Workspace, stage


def logistic_term_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an unregularised logistic count model and return each term's log-odds per occurrence."""
    tables = Tables(spark, input_dir)
    featurizer = fit_training_featurizer(tables, COUNTS)
    return TextClassifier.fit(
        tables.train_reviews(), featurizer, Logistic()
    ).term_weights(spark)


def logistic_penalty_sweep(
    spark: SparkSession, input_dir: str, penalties: Sequence[float] = LASSO_PENALTIES
) -> DataFrame:
    """Report the count model's holdout accuracy and sparsity per L1 penalty, and select one."""
    tables = Tables(spark, input_dir)
    labelled = (
        tables.train_reviews().where(has_label()).select("review_id", "label", "text")
    )
    with Workspace(spark) as workspace:
        vectors = workspace.stage(
            fit_training_featurizer(tables, COUNTS).vectors(labelled)
        )
        split_df = hold_out_tail(vectors, "review_id")
        is_fit_row = F.col("role") == FIT
        return sweep_lasso(
            split_df.where(is_fit_row), split_df.where(~is_fit_row), penalties
        )


def training_history(spark: SparkSession, input_dir: str, **overrides) -> DataFrame:
    """Return per-epoch training and validation loss and accuracy of the embedding-bag model."""
    train = Tables(spark, input_dir).labelled_sequences().where(is_train())
    with Workspace(spark) as workspace:
        return stage(
            EMBEDDING_BAG.adjusted(**overrides)
            .fit(workspace.stage(train), "seq_id")
            .history()
        )
