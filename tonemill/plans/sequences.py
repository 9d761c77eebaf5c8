"""Word indexing, sequence encoding, length statistics and padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import count_occurrences
from tonemill.functions.labels import is_train
from tonemill.functions.sequences import (
    KEEP_HEAD,
    KEEP_TAIL,
    UNKNOWN_ID,
    Padding,
    replace_oov_ids,
    sequence_length,
)
from tonemill.functions.text import count_tokens, whitespace_tokens
from tonemill.operators import distributions, sequences, terms
from tonemill.sources.tables import Tables

LENGTH_BINS = 10
LENGTH_PERCENTILES = (25, 50, 75, 90, 95, 99)


def rank_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a word index of the training corpus, with each token's count and frequency rank."""
    train = Tables(spark, input_dir).train_reviews()
    return terms.rank_terms(terms.term_counts(train, whitespace_tokens("text")))


def encode_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each review with the stored word index and count its out-of-vocabulary tokens."""
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").select("review_id", "text")
    encoded = sequences.encode_texts(reviews, tables.scan("word_index"))
    return encoded.withColumn("n_unknown", count_occurrences(F.col("ids"), UNKNOWN_ID))


def decode_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each sequence to text, including the special start, padding and unknown tokens."""
    tables = Tables(spark, input_dir)
    encoded = tables.spread("review_sequences").select("seq_id", "ids")
    return sequences.decode_ids(encoded, tables.scan("word_index"))


def cap_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace ids outside the model vocabulary with the unknown id, preserving sequence length."""
    encoded = Tables(spark, input_dir).scan("review_sequences")
    return encoded.select("seq_id", replace_oov_ids("ids").alias("ids"))


def pad_keep_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cap the vocabulary and pad or truncate each sequence to 250 ids, keeping the start."""
    return _pad_sequences(spark, input_dir, KEEP_HEAD)


def pad_keep_tail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cap the vocabulary and pad or truncate each sequence to 256 ids, keeping the end."""
    return _pad_sequences(spark, input_dir, KEEP_TAIL)


def padding_effect_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report truncation, padding and out-of-vocabulary counts per split and padding rule."""
    encoded = Tables(spark, input_dir).scan("review_sequences")
    return sequences.summarize_padding_effects(
        encoded, [KEEP_HEAD, KEEP_TAIL], ["split"]
    )


def length_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total, mean and maximum sequence length per split, for choosing a padding length."""
    encoded = Tables(spark, input_dir).scan("review_sequences")
    return sequences.summarize_lengths(encoded, "seq_id", ["split"])


def length_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a histogram of training sequence lengths with ten equal-width bins."""
    train = Tables(spark, input_dir).scan("review_sequences").where(is_train())
    length_counts = distributions.spectrum(train, sequence_length("ids"), "split")
    return distributions.histogram(length_counts, "split", LENGTH_BINS).select(
        "bin", "low", "high", "n"
    )


def approx_length_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute review length percentiles per split, for choosing a padding length for raw text.

    Uses a count per distinct length, which is as compact as a quantile sketch and is exact.
    """
    reviews = Tables(spark, input_dir).spread("reviews")
    length_counts = distributions.spectrum(reviews, count_tokens("text"), "split")
    quantiles = distributions.percentiles(length_counts, "split", LENGTH_PERCENTILES)
    return quantiles.withColumnRenamed("x", "length")


def _pad_sequences(spark: SparkSession, input_dir: str, padding: Padding) -> DataFrame:
    encoded = Tables(spark, input_dir).scan("review_sequences")
    length = sequence_length("ids").alias("length_before")
    return encoded.select("seq_id", length, padding.padded("ids").alias("ids"))
