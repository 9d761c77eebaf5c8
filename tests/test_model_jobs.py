"""End-to-end tests for the training jobs, evaluated on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.samples import BIG_ID
from tests.support import compute_accuracy, assert_same_rows, to_sorted_rows
from tonemill.jobs import ngram_models, sequence_models, vector_models
from tonemill.plans import training
from tonemill.sources.lines import get_valid_label_lines

TABLES = samples.separable_tables()

TEXT_JOBS = [
    vector_models.logistic_counts_job,
    vector_models.perceptron_tfidf_job,
    vector_models.linear_tfidf_job,
    ngram_models.ngram_bag_job,
]


def _collect_scores(scored_df):
    rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    return {
        row[:-2] if "source" in scored_df.columns else row[0]: row.score for row in rows
    }


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_text_jobs_score_every_test_review(spark, separable_data, tmp_path, job):
    result = job(spark, separable_data, str(tmp_path))
    assert result.columns == ["review_id", "label", "score", "prediction"]
    expected = [(row[0], row[5]) for row in TABLES["reviews"] if row[2] == "test"]
    assert to_sorted_rows(result.select("review_id", "label")) == expected
    scores = _collect_scores(result)
    assert scores[BIG_ID] == scores[BIG_ID + 1] == scores[BIG_ID + 2]
    assert compute_accuracy(result) > 0.95
    test_metrics = spark.read.parquet(f"{tmp_path}/test_metrics").first()
    assert test_metrics.accuracy == pytest.approx(compute_accuracy(result))


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_csv_corpus_with_extra_test_rows_trains_same_model(
    spark, separable_data, tmp_path, job
):
    mislabelled_rows = [
        (-i, 1, "test", None, "great unheard " * 9, 0) for i in range(1, 200)
    ]
    samples.write_csv_pair(tmp_path, TABLES["reviews"] + mislabelled_rows)
    csv_scores = _collect_scores(job(spark, str(tmp_path)))
    parquet_scores = _collect_scores(job(spark, separable_data))
    assert {key: csv_scores[key] for key in parquet_scores} == pytest.approx(
        parquet_scores, abs=1e-6
    )


def test_term_weights_match_maximum_likelihood_estimates(spark, tmp_path):
    examples = [("good", 1)] * 9 + [("good", 0)] * 3 + [("", 1)] * 2 + [("", 0)] * 8
    reviews = [
        (review_id, 1, "train", None, *example)
        for review_id, example in enumerate(examples)
    ]
    weights_df = training.logistic_term_weights(
        spark, samples.write_tables(tmp_path, reviews=reviews)
    )
    assert to_sorted_rows(weights_df) == [
        (-1, "<INTERCEPT>", pytest.approx(np.log(2 / 8), abs=1e-3)),
        (0, "good", pytest.approx(np.log(9 / 3) - np.log(2 / 8), abs=1e-3)),
    ]


def test_single_class_input_gives_finite_weights(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path, reviews=samples.train_reviews(*["good"] * 6, label=0)
    )
    weights = [
        row.weight for row in training.logistic_term_weights(spark, input_dir).collect()
    ]
    assert np.isfinite(weights).all() and weights[0] < -10


def test_empty_vocabulary_raises_descriptive_error(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path, reviews=samples.train_reviews("each word once")
    )
    with pytest.raises(ValueError, match="vocabulary is empty"):
        vector_models.logistic_counts_job(spark, input_dir)


def test_penalty_sweep_breaks_ties_with_sparser_model(spark, separable_data):
    rows = sorted(training.logistic_penalty_sweep(spark, separable_data).collect())
    assert [row[:3] for row in rows] == [
        (penalty, 192, 129) for penalty in (0, 0.001, 0.01, 0.1)
    ]
    assert rows[0].n_zero == 0 and rows[-1].n_zero >= 30
    best = max(rows, key=lambda row: (row.val_acc, row.penalty))
    assert [row for row in rows if row.chosen] == [best] and best.val_acc > 0.95


def test_converged_fit_matches_newtons_method(spark, separable_data, tmp_path):
    rows = TABLES["feature_rows"][:-1]
    data = np.array([line.split(",")[:4] + ["1"] for _, _, line in rows], float)
    labels, features = data[:, 0], data[:, 1:]
    train_mask = np.array([channel == "train" for _, channel, _ in rows])
    x, y = features[train_mask], labels[train_mask]
    weights = np.zeros(4)
    penalty = np.diag([0.001, 0.001, 0.001, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    result = to_sorted_rows(
        vector_models.linear_converged_fit(spark, separable_data, str(tmp_path))
    )
    expected = 1 / (1 + np.exp(-features @ weights))
    assert [row[3] for row in result] == pytest.approx(list(expected), abs=1e-6)
    report = spark.read.parquet(f"{tmp_path}/convergence").first()
    assert report.converged and report.iterations > 0


def test_converged_fit_requires_both_classes(spark, tmp_path):
    rows = [
        (1, "train", f"1,{samples.make_numeric_row(1)}"),
        (2, "other", f"0,{samples.make_numeric_row()}"),
    ]
    input_dir = samples.write_tables(tmp_path, feature_rows=rows)
    assert vector_models.linear_converged_fit(spark, input_dir).isEmpty()


def test_vector_requests_are_scored_exactly_once(spark, separable_data, tmp_path):
    result = vector_models.score_vector_requests(spark, separable_data, str(tmp_path))
    assert result.count() == 2 + 80
    scores = _collect_scores(result)
    assert scores["request", 4, 0] > 0.9 and scores["request", 4, 1] < 0.1
    assert spark.read.parquet(f"{tmp_path}/validation_metrics").first().accuracy > 0.9


def test_text_requests_use_training_preprocessing(spark, separable_data, tmp_path):
    result = ngram_models.score_text_requests(spark, separable_data, str(tmp_path))
    assert result.count() == 4 + 80
    scores = _collect_scores(result)
    assert (
        scores["request", 1, 0]
        == scores["request", 2, 0]
        > 0.5
        > scores["request", 1, 1]
    )
    assert spark.read.parquet(f"{tmp_path}/validation_metrics").first().accuracy > 0.95


def test_validation_rows_do_not_affect_weights(spark, separable_data, tmp_path):
    last_train_id = sorted(
        row[0] for row in TABLES["review_sequences"] if row[1] == "train"
    )[191]
    labels = [
        (key, label ^ (key > last_train_id)) for key, label in TABLES["sequence_labels"]
    ]
    flipped_dir = samples.write_tables(
        tmp_path, review_sequences=TABLES["review_sequences"], sequence_labels=labels
    )
    baseline_df, flipped_df = (
        training.training_history(spark, path) for path in (separable_data, flipped_dir)
    )
    assert_same_rows(
        flipped_df.select("epoch", "loss", "acc", 1 - F.col("val_acc")),
        baseline_df.select("epoch", "loss", "acc", "val_acc"),
    )


def test_resumed_training_matches_uninterrupted_scores(spark, separable_data, tmp_path):
    result = sequence_models.resume_embedding_training(
        spark, separable_data, str(tmp_path)
    )
    assert max(abs(row.score - row.resumed_score) for row in result.collect()) < 1e-6
    assert compute_accuracy(result) > 0.95
    assert len(list(tmp_path.glob("resumed_states/*/*.npy"))) == 21
