"""Word counts, collocations and weights for word clouds.

A plural is merged into its singular when both occur. Each stem always maps to exactly one word,
its shortest observed form, so merging is a group-by on the stem and needs no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.arrays import zip_with_next
from tonemill.functions.text import (
    cloud_words,
    join_tokens,
    singularize,
    whitespace_tokens,
)
from tonemill.operators.joins import join_many_to_one
from tonemill.operators.lexicon import stop_list
from tonemill.operators.ordering import order_by_frequency, top_k
from tonemill.operators.terms import filter_stop_words
from tonemill.storage import checkpoint

CLOUD_SIZE = 200
COLLOCATION_THRESHOLD = 30.0


def compute_word_weights(term_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``word, rank, n, weight`` from stop-filtered term counts, splitting each term once."""
    words = term_counts.select(F.explode(cloud_words("term")).alias("term"), "n")
    word_counts = _merge_plurals(
        filter_stop_words(words, stop_words).withColumnRenamed("term", "word")
    )
    return top_items_with_weights(word_counts, "word").select(
        "word", "rank", "n", "weight"
    )


def top_items_with_weights(
    counts: DataFrame, item_col: str, limit: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent items with their ``rank`` and ``weight`` (count / maximum count)."""
    top_items = top_k(counts, limit, order_by_frequency(item_col))
    return top_items.withColumn("weight", F.col("n") / F.expr("max(n) OVER ()"))


def count_words_and_collocations(
    docs: DataFrame, stop_words: DataFrame, threshold: float = COLLOCATION_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return plural-merged word counts and the bigrams whose likelihood ratio exceeds ``threshold``.

    The corpus is scanned once: each word is counted with its successor, and word counts are the
    marginal totals of that table. The bigrams have columns ``first_word, second_word, n, score``.
    """
    stop_lexicon = stop_list(stop_words)
    tokens_df = stop_lexicon.remove(
        docs.select("text"), whitespace_tokens("text"), "terms"
    )
    tokens_df = stop_lexicon.remove(
        tokens_df.select("terms"), cloud_words(join_tokens("terms")), "words"
    )
    bigrams = checkpoint(
        tokens_df.select(F.inline(zip_with_next("words")).alias("word", "successor"))
        .groupBy("word", singularize(F.col("successor")).alias("second_stem"))
        .agg(F.count("*").alias("n"))
    )
    word_counts = checkpoint(_merge_plurals(bigrams))
    total = word_counts.agg(F.sum("n")).first()[0] or 0

    complete_bigrams = bigrams.where(F.isnotnull("second_stem"))
    stemmed_bigrams = complete_bigrams.withColumn(
        "first_stem", singularize(F.col("word"))
    )
    pairs = stemmed_bigrams.groupBy("first_stem", "second_stem").agg(
        F.sum("n").alias("n")
    )
    for prefix in ("first", "second"):
        prefixed_counts = word_counts.toDF(
            *(f"{prefix}_{name}" for name in word_counts.columns)
        )
        pairs = join_many_to_one(
            pairs, prefixed_counts, f"{prefix}_stem", fact_keys=stemmed_bigrams
        )
    score = likelihood_ratio(
        F.col("n"), F.col("first_n"), F.col("second_n"), F.lit(total)
    )
    scored_pairs = pairs.select("first_word", "second_word", "n", score.alias("score"))
    return word_counts, scored_pairs.where(F.col("score") > threshold)


def likelihood_ratio(
    pair_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's (1993) G-squared from a bigram's count, its word counts and corpus size."""
    contingency_cells = [
        (pair_count, first_count, second_count),
        (first_count - pair_count, first_count, total - second_count),
        (second_count - pair_count, total - first_count, second_count),
        (
            total - first_count - second_count + pair_count,
            total - first_count,
            total - second_count,
        ),
    ]

    def cell_contribution(
        observed: Column, row_total: Column, column_total: Column
    ) -> Column:
        expected = F.try_divide(row_total.cast("double") * column_total, total)
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)

    return 2 * sum(cell_contribution(*cell) for cell in contingency_cells)


def merge_cloud_entries(word_counts: DataFrame, collocations: DataFrame) -> DataFrame:
    """Combine words and collocations into a single ``entry, kind, n`` table.

    Each collocation's count is subtracted from both its words; words with ``n <= 0`` are dropped.
    """

    def make_adjustment(entry: Column, kind: str, n: Column) -> Column:
        return F.struct(entry.alias("entry"), F.lit(kind).alias("kind"), n.alias("n"))

    first = F.col("first_word")
    second = F.col("second_word")
    n = F.col("n")
    adjustments = F.array(
        make_adjustment(F.concat_ws(" ", first, second), "phrase", n),
        make_adjustment(first, "word", -n),
        make_adjustment(second, "word", -n),
    )
    return (
        word_counts.select(
            F.col("word").alias("entry"), F.lit("word").alias("kind"), "n"
        )
        .unionByName(collocations.select(F.inline(adjustments)))
        .groupBy("entry", "kind")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
    )


def _merge_plurals(counts: DataFrame) -> DataFrame:
    stem = singularize(F.col("word"))
    stem_counts = counts.groupBy(stem.alias("stem")).agg(
        F.bool_or(F.col("word") == stem).alias("has_singular"), F.sum("n").alias("n")
    )
    word = F.concat("stem", F.when(F.col("has_singular"), "").otherwise("s"))
    return stem_counts.select("stem", word.alias("word"), "n")
