"""Text tokenisation and cleaning, with one output row per text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions import text
from tonemill.functions.labels import in_channel
from tonemill.models.ngram import common_terms, term_lexicon
from tonemill.operators.lexicon import stop_list
from tonemill.sources.lines import get_valid_label_lines
from tonemill.sources.tables import Tables
from tonemill.storage import checkpoint


def tokenize_whitespace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lowercase each review and split it on whitespace."""
    return _tokenize_reviews(spark, input_dir, text.whitespace_tokens)


def tokenize_treebank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenise each review into lowercase words, clitics and punctuation marks."""
    return _tokenize_reviews(spark, input_dir, text.treebank_tokens)


def tokenize_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenise each review into lowercase words of two or more characters."""
    return _tokenize_reviews(spark, input_dir, text.word_tokens)


def remove_stopwords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove stop words and leftover ``br`` tokens from each review, and count the removals."""
    tables = Tables(spark, input_dir)
    tokenized = tokenize_whitespace(spark, input_dir)
    filtered = stop_list(tables.stop_words()).remove(tokenized, F.col("tokens"), "kept")
    return filtered.select(
        "review_id",
        text.join_tokens("kept").alias("clean_text"),
        F.size("kept").alias("n_kept"),
        (F.size("tokens") - F.size("kept")).alias("n_removed"),
    )


def word_ngrams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unigrams of each valid label line, followed by its bigrams."""
    lines = get_valid_label_lines(Tables(spark, input_dir).spread("label_lines"))
    return lines.select(
        "line_id", text.with_word_pairs(F.col("tokens")).alias("ngrams")
    )


def prune_rare_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop tokens seen fewer than twice in the training channel from each valid label line."""
    lines = get_valid_label_lines(Tables(spark, input_dir).spread("label_lines"))
    vocabulary = checkpoint(common_terms(lines.where(in_channel("train"))))
    with_length = lines.select("line_id", "tokens", F.size("tokens").alias("length"))
    pruned = term_lexicon(vocabulary).keep(with_length, F.col("tokens"), "tokens")
    return pruned.withColumn("n_dropped", F.col("length") - F.size("tokens")).drop(
        "length"
    )


def _tokenize_reviews(
    spark: SparkSession, input_dir: str, tokenizer: Callable[[str], Column]
) -> DataFrame:
    reviews = Tables(spark, input_dir).spread("reviews")
    return reviews.select("review_id", tokenizer("text").alias("tokens"))
