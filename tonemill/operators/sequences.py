"""Encode and decode word id sequences. A word index is a table of ``word`` and ``word_rank``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import count_occurrences
from tonemill.functions.sequences import (
    CORPUS_VOCABULARY_SIZE,
    RANK_OFFSET,
    RESERVED_TOKENS,
    START_ID,
    UNKNOWN_ID,
    Padding,
    coalesce_ids,
    sequence_length,
)
from tonemill.functions.text import whitespace_tokens
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.terms import get_top_terms, term_counts

MISSING_WORD = "?"


def fit_word_index(docs: DataFrame, vocabulary_size: int) -> DataFrame:
    """Rank tokens by frequency, keeping those whose id is below ``vocabulary_size``."""
    counts = term_counts(docs, whitespace_tokens("text"))
    top_terms = get_top_terms(counts, vocabulary_size - len(RESERVED_TOKENS))
    return top_terms.select(
        F.col("term").alias("word"), F.col("rank").cast("bigint").alias("word_rank")
    )


def with_reserved_tokens(word_index: DataFrame) -> DataFrame:
    """Return the index as ``word, id``. Reserved tokens override entries with the same word."""
    words = _word_ids(word_index.where(~F.col("word").isin(*RESERVED_TOKENS)))
    return words.unionByName(_reserved_ids(word_index.sparkSession))


def encode_texts(
    docs: DataFrame,
    word_index: DataFrame,
    vocabulary_size: int = CORPUS_VOCABULARY_SIZE,
) -> DataFrame:
    """Replace ``text`` with ``ids``: ``START_ID``, then each token's id or ``UNKNOWN_ID``."""
    words = _word_ids(
        word_index.where(F.col("word_rank") < vocabulary_size - RANK_OFFSET)
    )
    lexicon = Lexicon(
        words.withColumn("id", F.col("id").try_cast("int")), "word", "id", ["id"]
    )
    encoded_df = lexicon.translate(docs, whitespace_tokens("text"), "ids")
    ids = F.transform("ids", lambda word_id: F.coalesce(word_id, F.lit(UNKNOWN_ID)))
    return encoded_df.withColumn("ids", F.array_prepend(ids, START_ID)).drop("text")


def decode_ids(
    sequences: DataFrame,
    word_index: DataFrame,
    vocabulary_size: int = CORPUS_VOCABULARY_SIZE,
) -> DataFrame:
    """Replace ``ids`` with ``text``.

    Out-of-vocabulary ids decode to the unknown token, and ids missing from the index to ``?``.
    """
    words = (
        _word_ids(word_index.where(F.col("word_rank") < vocabulary_size - RANK_OFFSET))
        .where(~F.col("id").between(0, RANK_OFFSET))
        .groupBy("id")
        .agg(F.min("word").alias("word"))
        .unionByName(_reserved_ids(sequences.sparkSession))
        .withColumn("digits", F.col("id").cast("string"))
    )

    def to_lookup_key(word_id: Column) -> Column:
        return (
            F.when(word_id >= vocabulary_size, UNKNOWN_ID)
            .otherwise(word_id)
            .cast("string")
        )

    lexicon = Lexicon(words, "digits", "word", ["id"])
    decoded_df = lexicon.translate(
        sequences, F.transform(coalesce_ids("ids"), to_lookup_key), "text"
    )
    return decoded_df.withColumn("text", F.array_join("text", " ", MISSING_WORD)).drop(
        "ids"
    )


def summarize_lengths(
    sequences: DataFrame, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, total, mean and max length, and the min key of the longest sequences."""
    lengths_df = sequences.withColumn("length", sequence_length("ids"))
    length_counts = lengths_df.groupBy(*groups, "length").agg(
        F.count("*").alias("n"), F.min(key).alias(key)
    )
    total_length = F.sum(F.col("n") * F.col("length"))
    return length_counts.groupBy(*groups).agg(
        F.sum("n").alias("n_sequences"),
        total_length.alias("total_length"),
        (total_length / F.sum("n")).alias("mean_length"),
        F.max("length").alias("max_length"),
        F.max_by(key, "length").alias(f"longest_{key}"),
    )


def summarize_padding_effects(
    sequences: DataFrame, rules: Sequence[Padding], groups: Sequence[str] = ()
) -> DataFrame:
    """Count the truncated, padding and unknown tokens under each rule in a single pass."""
    length = sequence_length("ids")
    rule_stats = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.greatest(length - rule.length, F.lit(0)).alias("lost"),
            F.greatest(rule.length - length, F.lit(0)).alias("padding"),
            count_occurrences(rule.kept("ids"), UNKNOWN_ID).alias("unknown"),
        )
        for rule in rules
    ]
    return (
        sequences.select(*groups, F.inline(F.array(*rule_stats)))
        .groupBy(*groups, "rule")
        .agg(
            F.count("*").alias("n_sequences"),
            F.count_if(F.col("lost") > 0).alias("n_cut"),
            F.sum("lost").alias("n_lost"),
            F.sum("padding").alias("n_padding"),
            F.sum("unknown").alias("n_unknown"),
        )
    )


def _word_ids(word_index: DataFrame) -> DataFrame:
    return word_index.select("word", (F.col("word_rank") + RANK_OFFSET).alias("id"))


def _reserved_ids(spark: SparkSession) -> DataFrame:
    word = F.lit(list(RESERVED_TOKENS))[F.col("id")]
    return spark.range(len(RESERVED_TOKENS), numPartitions=1).select(
        word.alias("word"), "id"
    )
