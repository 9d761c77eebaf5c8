"""Tests for features, distributions and metrics against hand-computed values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, to_sorted_rows
from tonemill.jobs.profile import corpus_profile_job
from tonemill.models.featurizer import UNIT_TFIDF, FeatureSpec, Featurizer
from tonemill.operators import distributions, metrics
from tonemill.plans import features, profile

TEXTS = [
    "Great film br br great cast",
    "the film was not great",
    "dull plot and dull cast",
    "a great plot",
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "key int, text string")


@pytest.fixture
def stop_words(spark):
    return spark.createDataFrame(
        [(word,) for word in "a and br not the was".split()], ["term"]
    )


def _compute_spectrum(spark, values):
    df = spark.createDataFrame(
        [("g", float(value)) for value in values], "name string, v double"
    )
    return distributions.spectrum(df, F.col("v"), "name")


def test_vocabulary_tie_breaking_and_idf(docs, stop_words):
    featurizer = Featurizer.fit(
        docs, stop_words, FeatureSpec(vocabulary_size=3, min_documents=2)
    )
    assert featurizer.vocabulary == ["great", "cast", "film"]
    assert featurizer.idf == pytest.approx(
        [math.log(5 / 4), math.log(5 / 3), math.log(5 / 3)]
    )


def test_normalised_tfidf_keeps_fixed_layout_after_save_and_load(
    spark, docs, stop_words, tmp_path
):
    Featurizer.fit(docs, stop_words, UNIT_TFIDF).save(str(tmp_path))
    loaded = Featurizer.load(spark, str(tmp_path))
    assert (loaded.vocabulary, loaded.width) == (
        ["cast", "dull", "film", "great", "plot"],
        500,
    )
    assert to_sorted_rows(loaded.stop_words) == to_sorted_rows(stop_words)
    vector = loaded.vectors(docs.where("key = 3")).first().features
    assert list(vector.toArray()) == pytest.approx(
        [0, 0, 0, 0.629228, 0.777221] + [0] * 495
    )


def test_tfidf_keeps_zero_weight_rows_for_term_in_every_review(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path, reviews=samples.train_reviews(*["film"] * 5)
    )
    assert to_sorted_rows(features.tfidf(spark, input_dir)) == [
        (review_id, "film", 0.0) for review_id in range(5)
    ]


def test_empty_vocabulary_gives_empty_matrix(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path, reviews=samples.train_reviews("rare words", None)
    )
    assert to_sorted_rows(features.count_vectors(spark, input_dir)) == []
    sparsity_df = features.feature_matrix_sparsity(spark, input_dir)
    assert to_sorted_rows(sparsity_df) == [("train", 2, 2, 0, 0.0, None)]


@pytest.mark.parametrize(
    "values", [[3, 3], [0, 10, 10, 20, 99, 100], list(range(7, 44))]
)
def test_fixed_bins_match_numpy(spark, values):
    rows = to_sorted_rows(
        distributions.histogram(_compute_spectrum(spark, values), "name", 10)
    )
    counts, edges = np.histogram(values, 10)
    assert [row[4] for row in rows] == list(counts)
    assert [row[2] for row in rows] + [rows[-1][3]] == pytest.approx(list(edges))


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([2] * 9, 1),
        ([0] * 20 + [5], 4),
        (list(range(100)), 5),
        ([*range(100), 10_000], 50),
    ],
)
def test_automatic_bins_integrate_to_one(spark, values, bins):
    rows = distributions.histogram(_compute_spectrum(spark, values), "name").collect()
    assert len(rows) == bins
    assert sum(row.density * (row.high - row.low) for row in rows) == pytest.approx(1)


def test_density_integrates_to_one_and_requires_two_distinct_values(spark):
    curve = to_sorted_rows(
        distributions.estimate_density(_compute_spectrum(spark, [1, 1, 2, 5]), "name")
    )
    step = curve[1][2] - curve[0][2]
    assert sum(row[3] for row in curve) * step == pytest.approx(1, abs=0.005)
    assert distributions.estimate_density(
        _compute_spectrum(spark, [4, 4]), "name"
    ).isEmpty()


def test_profile_job_outputs_match_standalone_queries(spark, odd_data, tmp_path):
    corpus_profile_job(spark, odd_data, str(tmp_path))
    queries_by_table = {
        "raw_frequencies": profile.term_freq_raw,
        "filtered_frequencies": profile.term_freq_filtered,
        "class_frequencies": profile.term_freq_by_label,
        "log_frequency_histogram": profile.log_freq_histogram,
        "log_frequency_density": profile.log_freq_density,
        "cloud_weights": profile.cloud_weights,
    }
    for table, query in queries_by_table.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}"), query(spark, odd_data)
        )


def test_plurals_are_merged_only_when_singular_exists(spark, tmp_path):
    reviews = samples.train_reviews("Films film's film, lens boss bos 1987")
    input_dir = samples.write_tables(tmp_path, reviews=reviews, stop_words=[])
    weights_df = profile.cloud_weights(spark, input_dir).select("word", "n")
    assert to_sorted_rows(weights_df) == [
        ("bos", 1),
        ("boss", 1),
        ("film", 3),
        ("lens", 1),
    ]


def test_accuracy_and_hard_label_auc_differ(spark):
    rows = [
        (1, 0.9, 1),
        (1, 0.8, 1),
        (1, 0.4, 0),
        (0, 0.3, 0),
        (None, 0.9, 1),
        (-1, 0.1, 0),
    ]
    scored_df = spark.createDataFrame(rows, "label int, score double, prediction int")
    assert metrics.summary(scored_df).first().asDict() == pytest.approx(
        dict(n=4, tp=2, fp=0, tn=1, fn=1, accuracy=0.75, hard_label_auc=5 / 6)
        | dict(cross_entropy=0.4003674, squared_error=0.125)
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, large_scale_plans):
    rng = random.Random(0)
    rows = [
        (label, round(rng.gauss(label, 1), 1)) for label in rng.choices([0, 1], k=300)
    ]
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    auc = (
        metrics.compute_roc_auc(spark.createDataFrame(rows, "label int, score double"))
        .first()
        .auc
    )
    assert auc == pytest.approx(concordant_pairs / len(positives) / len(negatives))
