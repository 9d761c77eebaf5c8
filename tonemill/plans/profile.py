"""Corpus profiling: term frequencies, top terms, distributions and word-cloud weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import evaluate_once, zip_with_next
from tonemill.functions.labels import has_label
from tonemill.functions.text import whitespace_tokens
from tonemill.operators import cloud, distributions, joins, sketches, terms
from tonemill.operators.lexicon import stop_list
from tonemill.sources.tables import Tables


def term_freq_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each token in the training corpus, including stop words."""
    return terms.term_counts(
        Tables(spark, input_dir).train_reviews(), whitespace_tokens("text")
    )


def term_freq_filtered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each term in the training corpus, excluding stop words."""
    stop_words = Tables(spark, input_dir).stop_words()
    return terms.filter_stop_words(term_freq_raw(spark, input_dir), stop_words)


def term_freq_by_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count term occurrences per label in the training reviews, excluding stop words."""
    tables = Tables(spark, input_dir)
    return _filtered_counts_by_label(tables, tables.train_reviews().where(has_label()))


def top_terms_raw(
    spark: SparkSession, input_dir: str, k: int = terms.NUM_TOP_TERMS
) -> DataFrame:
    """Return the ``k`` most frequent training tokens (default 25), including stop words."""
    return terms.get_top_terms(term_freq_raw(spark, input_dir), k).select(
        "rank", "term", "n"
    )


def top_terms(
    spark: SparkSession, input_dir: str, k: int = terms.NUM_TOP_TERMS
) -> DataFrame:
    """Return the ``k`` most frequent training terms (default 25), excluding stop words."""
    return terms.get_top_terms(term_freq_filtered(spark, input_dir), k).select(
        "rank", "term", "n"
    )


def top_terms_by_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join documents to their labels and return the top 25 non-stop-word terms per class."""
    tables = Tables(spark, input_dir)
    labels = (
        tables.scan("labels")
        .withColumnRenamed("quality", "label")
        .where(F.isnotnull("label"))
    )
    labelled = joins.attach_labels(tables.spread("documents"), labels, "doc_id")
    ranked = terms.get_top_terms(
        _filtered_counts_by_label(tables, labelled), groups=["label"]
    )
    return ranked.select("label", "rank", "term", "n")


def top_terms_by_film(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 25 non-stop-word terms per film, with their document frequencies."""
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").where(F.isnotnull("film_id"))
    counts = terms.compute_term_statistics(
        reviews, whitespace_tokens("text"), ["film_id"]
    )
    filtered = terms.filter_stop_words(counts, tables.stop_words())
    ranked = terms.get_top_terms(filtered, groups=["film_id"])
    return ranked.select("film_id", "rank", "term", "n", F.col("df").alias("n_reviews"))


def frequency_spectrum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the non-stop-word terms at each frequency, to gauge the sparsity of count features."""
    return terms.frequency_spectrum(term_freq_filtered(spark, input_dir))


def log_freq_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of log term frequency, overall and per class."""
    return distributions.log_frequency_histogram(
        _frequency_spectra_by_scope(spark, input_dir)
    )


def log_freq_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log term frequency, overall and per class."""
    return distributions.log_frequency_density(
        _frequency_spectra_by_scope(spark, input_dir)
    )


def cloud_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute word-cloud weights for the top 200 training words, with plurals normalised."""
    stop_words = Tables(spark, input_dir).stop_words()
    return cloud.compute_word_weights(term_freq_filtered(spark, input_dir), stop_words)


def cloud_phrases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the collocations (statistically significant bigrams) of the training corpus."""
    tables = Tables(spark, input_dir)
    return cloud.count_words_and_collocations(
        tables.train_reviews(), tables.stop_words()
    )[1]


def cloud_merged_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 200 weighted word-cloud entries, combining single words and collocations."""
    tables = Tables(spark, input_dir)
    words, phrases = cloud.count_words_and_collocations(
        tables.train_reviews(), tables.stop_words()
    )
    ranked = cloud.top_items_with_weights(
        cloud.merge_cloud_entries(words, phrases), "entry"
    )
    return ranked.select("entry", "kind", "rank", "n", "weight")


def approx_vocabulary_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct terms and bigrams, overall and per class."""
    docs = _filtered_training_terms(Tables(spark, input_dir))
    bigrams = docs.select(
        "label", F.inline(zip_with_next("terms")).alias("term", "next")
    )
    hashes = {
        "distinct_terms": F.xxhash64("term"),
        "distinct_pairs": F.when(F.isnotnull("next"), F.xxhash64("term", "next")),
    }
    class_scope = F.when(has_label(1), "positive").when(has_label(0), "negative")
    scopes = F.array_compact(F.array(F.lit("all"), class_scope))
    estimates = sketches.estimate_distinct_counts(
        bigrams, hashes, F.col("label"), scopes
    )
    return estimates.withColumnRenamed("rows", "n_occurrences")


def approx_frequent_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the top 25 terms per class with a sketch, to within 0.01% of the class total."""
    docs = _filtered_training_terms(Tables(spark, input_dir)).where(has_label())
    occurrences = docs.select("label", F.explode("terms").alias("term"))
    ranked = sketches.frequent_items(
        occurrences, "term", terms.NUM_TOP_TERMS, ["label"]
    )
    return ranked.select("label", "rank", "term", "estimate", "total")


def _filtered_training_terms(tables: Tables) -> DataFrame:
    train = tables.train_reviews().select("label", "text")
    docs = stop_list(tables.stop_words()).remove(
        train, whitespace_tokens("text"), "terms"
    )
    return docs.select("label", evaluate_once(F.col("terms")).alias("terms"))


def _filtered_counts_by_label(tables: Tables, docs: DataFrame) -> DataFrame:
    counts = terms.term_counts(docs, whitespace_tokens("text"), ["label"])
    return terms.filter_stop_words(counts, tables.stop_words())


def _frequency_spectra_by_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = Tables(spark, input_dir)
    counts = terms.count_terms_by_class(
        tables.train_reviews(), whitespace_tokens("text")
    )
    return terms.frequency_spectra_by_scope(
        terms.filter_stop_words(counts, tables.stop_words())
    )
