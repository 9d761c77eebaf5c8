"""Tests for scoring with saved models, hyperparameter overrides and downstream jobs."""

import json

import pytest

from tests import samples
from tests.samples import make_numeric_row
from tests.support import to_sorted_rows
from tonemill import cli
from tonemill.jobs import ngram_models, study, vector_models
from tonemill.jobs.sequence_models import conv_sequence_job

TABLES = samples.separable_tables()
TEST_REVIEWS = [row for row in TABLES["reviews"] if row[2] == "test"]
WORD_INDEX = [(f"w{rank + 3}", rank) for rank in range(1, 47)]


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (vector_models.logistic_counts_job, {"weighting": "tfidf", "penalty": 0.1}),
        (vector_models.perceptron_tfidf_job, {"max_iterations": 3}),
        (vector_models.linear_tfidf_job, {"vocabulary_size": 20}),
        (ngram_models.ngram_bag_job, {"epochs": 2, "ngram_length": 3, "width": 4}),
    ],
)
def test_saved_model_reproduces_job_scores(
    spark, separable_data, tmp_path, job, settings
):
    expected_df = job(spark, separable_data, f"{tmp_path}/job", **settings)
    input_dir = samples.write_tables(tmp_path / "waiting", reviews=TEST_REVIEWS)
    path_args = ["--input", input_dir, "--output", f"{tmp_path}/out"]
    cli.main(["score", "--model", f"{tmp_path}/job/model", *path_args])
    scored_df = spark.read.parquet(f"{tmp_path}/out/scores")
    assert to_sorted_rows(scored_df.select("id", "score")) == to_sorted_rows(
        expected_df.select("review_id", "score")
    )


def test_study_job_runs_on_its_exported_csv_files(spark, tmp_path):
    tables = {
        name: TABLES[name]
        for name in ("review_sequences", "sequence_labels", "reviews")
    }
    input_dir = samples.write_tables(
        tmp_path / "in", word_index=WORD_INDEX, stop_words=[("W6", "general")], **tables
    )
    rows = to_sorted_rows(
        study.encoded_corpus_study_job(spark, input_dir, str(tmp_path))
    )
    sequences = TABLES["review_sequences"]
    labels = dict(TABLES["sequence_labels"])
    assert [row[:3] for row in rows] == [
        (key, labels[key], sum(token_id not in (1, 6) for token_id in ids or []))
        for key, split, ids in sequences
        if split == "test" and labels[key] in (0, 1)
    ]
    assert all(
        round(score_a) == round(score_b) == label
        for _, label, _, score_a, score_b in rows[:80]
    )
    for table in (
        "profile/report",
        "logistic/telling_terms",
        "perceptron/test_metrics",
    ):
        assert spark.read.parquet(f"{tmp_path}/{table}").count() > 0
