"""Term counting. With map-side aggregation, a hot term shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label
from tonemill.operators.ordering import order_by_frequency, top_k, with_row_index

# Maps each profiled subset of the corpus to its count column in ``count_terms_by_class``.
SCOPES = {"all": "n", "positive": "n_positive", "negative": "n_negative"}

NUM_TOP_TERMS = 25


def term_counts(
    docs: DataFrame, tokens: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences ``n`` of each ``term`` per group."""
    terms = docs.select(*groups, F.explode(tokens).alias("term"))
    return terms.groupBy(*groups, "term").agg(F.count("*").alias("n"))


def compute_term_statistics(
    docs: DataFrame, tokens: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n`` and document frequency ``df`` of each ``term`` per group."""
    return (
        _explode_term_occurrences(docs, tokens, groups)
        .groupBy(*groups, "term")
        .agg(*_sum_columns("n", "df"))
    )


def count_terms_by_class(docs: DataFrame, tokens: Column) -> DataFrame:
    """Count each ``term`` overall (``n``) and per class (``n_positive``, ``n_negative``)."""
    terms = docs.select("label", F.explode(tokens).alias("term"), F.lit(1).alias("n"))
    return terms.groupBy("term").agg(*_sum_columns("n"), *_class_count_aggregates())


def compute_class_statistics(docs: DataFrame, tokens: Column) -> DataFrame:
    """Compute the same counts as ``count_terms_by_class``, plus the document frequency ``df``."""
    terms = _explode_term_occurrences(docs, tokens, ["label"])
    return terms.groupBy("term").agg(
        *_sum_columns("n", "df"), *_class_count_aggregates()
    )


def filter_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word."""
    return terms.join(stop_words, "term", "left_anti").select(*terms.columns)


def get_top_terms(
    counts: DataFrame, k: int = NUM_TOP_TERMS, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent terms of each group, with their ``rank``."""
    return top_k(counts, k, order_by_frequency(), groups)


def rank_terms(counts: DataFrame) -> DataFrame:
    """Add a 1-based frequency ``rank`` to every term, with no frequency cutoff."""
    indexed_df = with_row_index(counts, "rank", order_by_frequency())
    return indexed_df.withColumn("rank", F.col("rank") + 1)


def frequency_spectrum(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_terms``, the number of terms that occur exactly ``n`` times."""
    return counts.groupBy(*groups, "n").agg(F.count("*").alias("n_terms"))


def frequency_spectra_by_scope(counts: DataFrame) -> DataFrame:
    """Compute the frequency spectrum per ``scope`` from the output of ``count_terms_by_class``."""
    wide_df = counts.select(
        *(F.col(name).alias(scope) for scope, name in SCOPES.items())
    )
    long_df = wide_df.unpivot([], list(SCOPES), "scope", "n").where(F.col("n") > 0)
    return frequency_spectrum(long_df, ["scope"])


def select_vocabulary(
    term_stats: DataFrame, size: int, min_documents: int
) -> DataFrame:
    """Select the top ``size`` terms with ``df >= min_documents`` and assign a 0-based ``pos``."""
    top_terms = get_top_terms(term_stats.where(F.col("df") >= min_documents), size)
    return top_terms.withColumn("pos", F.col("rank") - 1).drop("rank")


def inverse_document_frequency(n_documents: int) -> Column:
    """Compute the smoothed IDF from ``df``. It is 0 for a term that appears in every document."""
    return F.log((n_documents + 1) / (F.col("df") + 1))


def _explode_term_occurrences(
    docs: DataFrame, tokens: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Emit a row with ``n`` = 1 per token and one with ``df`` = 1 per distinct token of a document.

    Summing these yields both counts in one aggregation, whereas counting distinct documents would
    shuffle a row per document and term.
    """
    tokenized_df = docs.select(*keep_cols, tokens.alias("_tokens")).withColumn(
        "_length", F.size("_tokens")
    )
    combined_tokens = F.concat("_tokens", F.array_distinct("_tokens"))
    terms = tokenized_df.select(
        *keep_cols, "_length", F.posexplode(combined_tokens).alias("_place", "term")
    )
    is_occurrence = (F.col("_place") < F.col("_length")).cast("int")
    return terms.select(
        *keep_cols, "term", is_occurrence.alias("n"), (1 - is_occurrence).alias("df")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _class_count_aggregates() -> list[Column]:
    return [
        F.sum(F.when(has_label(label), F.col("n")).otherwise(0)).alias(name)
        for label, name in ((1, "n_positive"), (0, "n_negative"))
    ]
