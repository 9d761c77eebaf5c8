"""Jobs that train the embedding classifiers on the encoded corpus.

Each job saves a checkpoint under ``states`` after every epoch. When rerun with the same
``output_dir`` and data, it resumes from the last completed epoch. ``settings`` override the
hyperparameters of the job's recipe, such as ``epochs``, ``batch_size``, ``learning_rate``,
``width`` or ``vocabulary_size``. If the input has a ``word_index``, it is saved with the model,
which can then also score raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.labels import is_test, is_train
from tonemill.jobs.reporting import publish_predictions, publish_report
from tonemill.models.sequence_classifiers import (
    CONVOLUTIONAL,
    DEEP_EMBEDDING_BAG,
    EMBEDDING_BAG,
    Recipe,
    SequenceClassifier,
)
from tonemill.models.training import EpochStore, scores
from tonemill.sources.tables import Tables
from tonemill.storage import Workspace, resolve_output_dir, write_table

RESUME_AFTER_EPOCH = 20


def conv_sequence_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train the convolutional classifier on the first 250 ids of each review; score the test split.

    Writes ``model``, ``history``, ``predictions`` and ``test_metrics``.
    """
    return _train_and_evaluate(
        spark, input_dir, output_dir, CONVOLUTIONAL.adjusted(**settings)
    )


def embedding_bag_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train the averaged-embedding classifier on the last 256 ids; score the test split.

    Writes ``model``, ``history``, ``predictions`` and ``test_metrics``.
    """
    return _train_and_evaluate(
        spark, input_dir, output_dir, EMBEDDING_BAG.adjusted(**settings)
    )


def embedding_deep_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train the batch-normalised embedding classifier with squared loss; score the test split.

    Writes ``model``, ``history``, ``predictions`` and ``test_metrics``.
    """
    return _train_and_evaluate(
        spark, input_dir, output_dir, DEEP_EMBEDDING_BAG.adjusted(**settings)
    )


def resume_embedding_training(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test checkpoint recovery by scoring the test split with a baseline run and a resumed run.

    The resumed run starts from only the checkpoint that the uninterrupted baseline saved halfway,
    after epoch 20. Writes ``states``, ``resumed_states`` and ``predictions``.
    """
    folder = resolve_output_dir(spark, output_dir, "resumed-training")
    sequences_df = Tables(spark, input_dir).labelled_sequences()
    train_df = sequences_df.where(is_train())
    baseline_run = EMBEDDING_BAG.fit(train_df, "seq_id", f"{folder}/states")

    resume_store = EpochStore(spark, f"{folder}/resumed_states", baseline_run.run_id)
    if not resume_store.finished_epochs():
        state = EpochStore(spark, f"{folder}/states", baseline_run.run_id).load(
            RESUME_AFTER_EPOCH
        )
        resume_store.save(RESUME_AFTER_EPOCH, state)
    resumed_run = EMBEDDING_BAG.fit(train_df, "seq_id", f"{folder}/resumed_states")

    weights = [baseline_run.model.weights, resumed_run.model.weights]
    run_scores = scores(
        spark, EMBEDDING_BAG.network, weights, EMBEDDING_BAG.padding.padded("ids")
    )
    test_df = sequences_df.where(is_test()).withColumn("scores", run_scores)
    scored_df = test_df.selectExpr(
        "seq_id", "label", "scores[0] AS score", "scores[1] AS resumed_score"
    )
    return write_table(scored_df, f"{folder}/predictions")


def _train_and_evaluate(
    spark: SparkSession, input_dir: str, output_dir: str | None, recipe: Recipe
) -> DataFrame:
    folder = resolve_output_dir(spark, output_dir, "sequence-model")
    tables = Tables(spark, input_dir)
    sequences_df = tables.labelled_sequences()
    with Workspace(spark) as workspace:
        fit_result = recipe.fit(
            workspace.stage(sequences_df.where(is_train())),
            "seq_id",
            f"{folder}/states",
        )
        publish_report(fit_result.history(), f"{folder}/history")
    if tables.has("word_index"):
        SequenceClassifier(tables.scan("word_index"), fit_result.model).save(
            f"{folder}/model"
        )
    else:
        fit_result.model.save(spark, f"{folder}/model")
    test_df = sequences_df.where(is_test()).select("seq_id", "label", "ids")
    return publish_predictions(fit_result.model.score(test_df), folder)
