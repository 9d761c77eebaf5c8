"""Streaming jobs that incrementally update tables from incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label, is_train
from tonemill.functions.text import whitespace_tokens
from tonemill.operators.terms import compute_term_statistics, filter_stop_words
from tonemill.sources.corpus_csv import parse_corpus_records
from tonemill.sources.tables import Tables
from tonemill.sources.validation import is_ok
from tonemill.storage import resolve_output_dir
from tonemill.streaming.merged_table import MergedTable, latest_by_key, sum_by_key
from tonemill.streaming.runner import cached, catch_up, read_stream, write_batch


def corpus_table(spark: SparkSession, output_dir: str) -> MergedTable:
    schema = (
        "split string, review_index bigint, record_id bigint, text string, label int"
    )
    merge_fn = latest_by_key(["split", "review_index"], version="record_id")
    return MergedTable(spark, f"{output_dir}/corpus", schema, merge_fn)


def term_count_table(spark: SparkSession, output_dir: str) -> MergedTable:
    schema = "label int, term string, n bigint, df bigint"
    return MergedTable(
        spark, f"{output_dir}/term_counts", schema, sum_by_key("label", "term")
    )


def daily_balance_table(spark: SparkSession, output_dir: str) -> MergedTable:
    schema = (
        "day date, split string, n_positive bigint, n_negative bigint, n_other bigint, "
        "positive_share double"
    )
    positive_share = F.try_divide(
        "n_positive", F.col("n_positive") + F.col("n_negative")
    )
    merge_fn = sum_by_key("day", "split", positive_share=positive_share)
    return MergedTable(spark, f"{output_dir}/daily_balance", schema, merge_fn)


def stream_corpus_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid CSV record for each split and review index into ``corpus``.

    Headers and invalid records are written to ``quarantine``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "corpus-stream")
    corpus = corpus_table(spark, job_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as records:
            invalid_df = records.where(~is_ok()).select(
                "record_id", "split", "status", "record"
            )
            write_batch(invalid_df, f"{job_dir}/quarantine", batch_id)
            corpus.apply(records.where(is_ok()).drop("status", "record"), batch_id)

    stream = read_stream(Tables(spark, input_dir), "review_csv", job_dir)
    catch_up(parse_corpus_records(stream), job_dir, upsert_batch)
    return corpus.read()


def stream_term_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``term_counts`` with per-class term and document frequencies of training reviews.

    Stop words are excluded.
    """
    job_dir = resolve_output_dir(spark, output_dir, "term-stream")
    tables = Tables(spark, input_dir)
    stop_words = tables.stop_words()
    term_counts = term_count_table(spark, job_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        term_stats = compute_term_statistics(
            batch, whitespace_tokens("text"), ["label"]
        )
        term_counts.apply(filter_stop_words(term_stats, stop_words), batch_id)

    train_stream = read_stream(tables, "reviews", job_dir).where(
        is_train() & has_label()
    )
    catch_up(train_stream.select("label", "text"), job_dir, merge_batch)
    return term_counts.read()


def stream_label_balance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_balance`` with per-class review counts by UTC posting date and split."""
    job_dir = resolve_output_dir(spark, output_dir, "balance-stream")
    daily_balance = daily_balance_table(spark, job_dir)
    positive, negative = (
        F.col("label").eqNullSafe(label).cast("bigint") for label in (1, 0)
    )
    reviews = read_stream(Tables(spark, input_dir), "reviews", job_dir)
    label_indicators = reviews.where(F.isnotnull("posted_at")).select(
        F.to_date("posted_at").alias("day"),
        "split",
        positive.alias("n_positive"),
        negative.alias("n_negative"),
        (1 - positive - negative).alias("n_other"),
    )
    catch_up(label_indicators, job_dir, daily_balance.apply)
    return daily_balance.read()
