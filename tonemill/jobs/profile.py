"""Exploratory profiling of the training corpus, in a single pass over its texts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label
from tonemill.functions.text import whitespace_tokens
from tonemill.operators import cloud, distributions, terms
from tonemill.parallel import run_concurrently
from tonemill.sources.tables import Tables
from tonemill.storage import Workspace, checkpoint, resolve_output_dir, write_table

SPECTRUM_TOP_N = 5


def corpus_profile_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report class balance, top terms and the frequency spectrum of the training reviews.

    Writes the ``report``, the full frequency tables and the chart data: log-frequency histograms,
    density curves and word-cloud weights.
    """
    folder = resolve_output_dir(spark, output_dir, "corpus-profile")
    return write_profile(Tables(spark, input_dir), folder)


def write_profile(tables: Tables, folder: str) -> DataFrame:
    """Write the outputs of ``corpus_profile_job`` under ``folder`` and return the report."""
    train_df = tables.train_reviews()
    stop_words = tables.stop_words()
    stop_flags_df = stop_words.distinct().withColumn("stop_mark", F.lit(True))
    counts_df = terms.count_terms_by_class(train_df, whitespace_tokens("text")).join(
        stop_flags_df, "term", "left"
    )
    with Workspace(tables.spark) as workspace:
        outputs = _build_outputs(train_df, stop_words, workspace.stage(counts_df))
        write_tasks = (
            partial(write_table, df, f"{folder}/{name}") for name, df in outputs.items()
        )
        return run_concurrently(tables.spark, write_tasks)[0]


def _build_outputs(
    train_df: DataFrame, stop_words: DataFrame, raw_df: DataFrame
) -> dict[str, DataFrame]:
    filtered_df = raw_df.where(F.isnull("stop_mark"))
    spectra_df = checkpoint(terms.frequency_spectra_by_scope(filtered_df))
    by_label_df = filtered_df.selectExpr(
        "term", "stack(2, 0, n_negative, 1, n_positive) AS (label, n)"
    )
    by_label_df = by_label_df.where(F.col("n") > 0).select("label", "term", "n")

    return {
        "report": _build_report(train_df, raw_df, filtered_df, by_label_df, spectra_df),
        "raw_frequencies": raw_df.select("term", "n"),
        "filtered_frequencies": filtered_df.select("term", "n"),
        "class_frequencies": by_label_df,
        "log_frequency_histogram": distributions.log_frequency_histogram(spectra_df),
        "log_frequency_density": distributions.log_frequency_density(spectra_df),
        "cloud_weights": cloud.compute_word_weights(filtered_df, stop_words),
    }


def _build_report(
    train_df: DataFrame,
    raw_df: DataFrame,
    filtered_df: DataFrame,
    by_label_df: DataFrame,
    spectra_df: DataFrame,
) -> DataFrame:
    label_name = F.coalesce(F.col("label").cast("string"), F.lit("null"))
    label_counts_df = train_df.groupBy(label_name.alias("term")).agg(
        F.count("*").alias("n")
    )
    spectrum_df = spectra_df.where(F.col("scope") == "all").selectExpr(
        "n AS term", "n_terms AS n"
    )
    sections = {
        "labels": terms.rank_terms(label_counts_df),
        "raw": terms.get_top_terms(raw_df),
        "filtered": terms.get_top_terms(filtered_df),
        "positive": terms.get_top_terms(by_label_df.where(has_label(1))),
        "negative": terms.get_top_terms(by_label_df.where(has_label(0))),
        "spectrum": terms.get_top_terms(spectrum_df, SPECTRUM_TOP_N),
    }
    item = F.col("term").cast("string").alias("item")
    return reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(name).alias("section"), F.col("rank").cast("int"), item, "n"
            )
            for name, df in sections.items()
        ),
    )
