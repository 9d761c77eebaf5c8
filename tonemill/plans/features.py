"""Vocabularies and feature matrices, fitted on the training split and applied to all reviews."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.models.featurizer import (
    COUNTS,
    TFIDF,
    UNIT_TFIDF,
    FeatureSpec,
    Featurizer,
)
from tonemill.operators import terms
from tonemill.sources.tables import Tables


def fit_training_featurizer(tables: Tables, spec: FeatureSpec) -> Featurizer:
    """Fit a featurizer on all training reviews, regardless of label, with the spec's stop words."""
    return Featurizer.fit(
        tables.train_reviews(), tables.stop_words(spec.stop_list_name), spec
    )


def fit_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the count models' vocabulary: the top 1,024 terms in at least 5 training reviews."""
    tables = Tables(spark, input_dir)
    vocabulary = COUNTS.choose_terms(tables.train_reviews(), tables.stop_words())
    return vocabulary.select("term", "pos", "n", "df")


def count_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each vocabulary term per review, as a sparse matrix in long format."""
    entries = _build_matrix_entries(spark, input_dir, COUNTS)
    return entries.select("review_id", F.col("slot").alias("pos"), "term", "n")


def tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute unnormalised TF-IDF: term counts multiplied by inverse document frequency."""
    return _build_matrix_entries(spark, input_dir, TFIDF).select(
        "review_id", "term", "value"
    )


def tfidf_l2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF over the 500 most frequent training words, in long format."""
    return _build_matrix_entries(spark, input_dir, UNIT_TFIDF).select(
        "review_id", "term", "value"
    )


def dense_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return L2-normalised TF-IDF as 500 float32 values per review, for dense-input trainers."""
    tables = Tables(spark, input_dir)
    vectors = fit_training_featurizer(tables, UNIT_TFIDF).vectors(
        tables.spread("reviews")
    )
    dense_array = vector_to_array(F.col("features"), "float32")
    return vectors.select("review_id", "split", "label", dense_array.alias("features"))


def class_term_contrast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each vocabulary term's per-class counts and their smoothed log ratio."""
    tables = Tables(spark, input_dir)
    counts = terms.compute_class_statistics(tables.train_reviews(), COUNTS.tokens())
    filtered_counts = terms.filter_stop_words(counts, tables.stop_words())
    vocabulary = terms.select_vocabulary(
        filtered_counts, COUNTS.vocabulary_size, COUNTS.min_documents
    )
    log_ratio = F.log1p("n_positive") - F.log1p("n_negative")
    return vocabulary.select(
        "term", "n_positive", "n_negative", log_ratio.alias("log_ratio")
    )


def feature_matrix_sparsity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute vocabulary coverage and count matrix sparsity per split."""
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").select("split", "text")
    sparsity = fit_training_featurizer(tables, COUNTS).sparsity(reviews, ["split"])
    return sparsity.withColumnRenamed("n_documents", "n_reviews")


def _build_matrix_entries(
    spark: SparkSession, input_dir: str, spec: FeatureSpec
) -> DataFrame:
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").select("review_id", "text")
    return fit_training_featurizer(tables, spec).entries(reviews)
