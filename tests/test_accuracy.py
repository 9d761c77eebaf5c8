"""Test that each training job meets its accuracy target on the stored tables with defaults."""

import pytest

from tests.support import compute_accuracy
from tonemill.jobs import (
    ngram_models,
    sequence_models,
    study,
    vector_models,
)
from tonemill.plans import training


@pytest.fixture(scope="module")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    "job",
    [
        vector_models.linear_tfidf_job,
        ngram_models.ngram_bag_job,
        sequence_models.conv_sequence_job,
        sequence_models.embedding_deep_job,
        sequence_models.resume_embedding_training,
    ],
)
def test_accuracy_on_test_split(spark, large_data, job):
    assert compute_accuracy(job(spark, large_data)) >= 0.75


def test_embedding_bag_accuracy_on_test_and_validation_splits(
    spark, large_data, tmp_path
):
    assert (
        compute_accuracy(
            sequence_models.embedding_bag_job(spark, large_data, str(tmp_path))
        )
        >= 0.75
    )
    history = sorted(spark.read.parquet(f"{tmp_path}/history").collect())
    assert (
        history[-1].loss < history[0].loss
        and max(row.val_acc for row in history) >= 0.75
    )


@pytest.mark.parametrize(
    "job", [vector_models.perceptron_tfidf_job, vector_models.linear_tfidf_job]
)
def test_accuracy_with_one_thousand_reviews(spark, medium_data, job):
    assert compute_accuracy(job(spark, medium_data)) >= 0.65


@pytest.mark.parametrize(
    "job", [ngram_models.score_text_requests, vector_models.score_vector_requests]
)
def test_accuracy_on_validation_channel(spark, large_data, tmp_path, job):
    job(spark, large_data, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/validation_metrics").first().accuracy >= 0.70


def test_early_stopping_best_epoch_accuracy(spark, large_data):
    history = ngram_models.ngram_early_stopping(spark, large_data)
    assert history.where("is_best").first().val_acc >= 0.65


def test_penalty_sweep_sparsity_and_selected_model_accuracy(spark, large_data):
    rows = training.logistic_penalty_sweep(spark, large_data).collect()
    assert max(rows, key=lambda row: row.n_zero).penalty == 0.1
    assert [row.val_acc >= 0.70 for row in rows if row.chosen] == [True]


def test_study_logistic_and_perceptron_accuracy(spark, large_data):
    scores_df = study.encoded_corpus_study_job(spark, large_data)
    for score_col in ("logistic_score", "perceptron_score"):
        assert compute_accuracy(scores_df.withColumnRenamed(score_col, "score")) >= 0.70
