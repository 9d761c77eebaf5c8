"""End-to-end pipeline that decodes and profiles the encoded corpus and evaluates two classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.jobs.exports import export_sequences
from tonemill.jobs.profile import write_profile
from tonemill.jobs.vector_models import publish_classifier, publish_term_weights
from tonemill.models.vector_classifiers import (
    LOGISTIC_COUNTS,
    PERCEPTRON_TFIDF,
    TextClassifier,
)
from tonemill.parallel import run_concurrently
from tonemill.plans.features import fit_training_featurizer
from tonemill.sources.tables import Tables
from tonemill.storage import resolve_output_dir, write_table


def encoded_corpus_study_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the labelled sequences to CSV, then profile those files and train two models on them.

    Writes ``corpus``, then ``profile``, ``logistic`` and ``perceptron`` as the standalone jobs do,
    and ``scores``: both models' scores for each test review, with its in-vocabulary token count.
    """
    folder = resolve_output_dir(spark, output_dir, "corpus-study")
    source = Tables(spark, input_dir)
    export_sequences(
        source.labelled_sequences(), source.scan("word_index"), f"{folder}/corpus"
    )

    tables = Tables(spark, input_dir, corpus_folder=f"{folder}/corpus")
    train_df = tables.train_reviews()
    test_df = tables.test_reviews()
    featurizer = fit_training_featurizer(
        tables, LOGISTIC_COUNTS.features
    ).require_terms()

    def run_logistic() -> DataFrame:
        classifier = TextClassifier.fit(train_df, featurizer, LOGISTIC_COUNTS.learner)
        publish_term_weights(classifier.term_weights(spark), f"{folder}/logistic")
        scored_df = publish_classifier(classifier, test_df, f"{folder}/logistic")
        return scored_df.select("review_id", F.col("score").alias("logistic_score"))

    def run_perceptron() -> DataFrame:
        classifier = TextClassifier.fit(
            train_df, featurizer.reweighted("tfidf"), PERCEPTRON_TFIDF.learner
        )
        scored_df = publish_classifier(classifier, test_df, f"{folder}/perceptron")
        return scored_df.select("review_id", F.col("score").alias("perceptron_score"))

    run_profile = partial(write_profile, tables, f"{folder}/profile")
    logistic_df, perceptron_df, _ = run_concurrently(
        spark, [run_logistic, run_perceptron, run_profile]
    )
    scores_df = (
        featurizer.known_occurrences(test_df)
        .join(logistic_df, "review_id")
        .join(perceptron_df, "review_id")
    )
    return write_table(
        scores_df.withColumnRenamed("review_id", "seq_id"), f"{folder}/scores"
    )
