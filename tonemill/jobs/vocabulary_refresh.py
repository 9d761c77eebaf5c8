"""Incremental monthly vocabulary refresh that avoids recounting already processed text."""

from __future__ import annotations

from datetime import date
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import is_train
from tonemill.models.featurizer import TFIDF
from tonemill.operators import terms
from tonemill.sources.tables import Tables
from tonemill.storage import StoragePath, Workspace, resolve_output_dir, write_table

_TOTALS_SCHEMA = "term string, n bigint, df bigint"
_VOCABULARY_SCHEMA = "month date, term string, pos int, n bigint, df bigint, idf double"


class _MonthSnapshot(NamedTuple):
    """Cumulative review count at the end of a month, and a digest of the source files."""

    n_reviews: int
    files: int


def incremental_vocabulary_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each month's vocabulary and IDF from all training reviews posted up to its end.

    Each month's directory holds the cumulative token ``totals`` and the ``vocabulary``, each with a
    marker file that fingerprints its inputs. Reruns skip up-to-date outputs, so the job resumes
    after an interruption, adds new months, recounts from the first month with a new or rewritten
    file, and applies stop word changes without recounting.
    """
    output_path = resolve_output_dir(spark, output_dir, "vocabulary-refresh")
    tables = Tables(spark, input_dir)
    snapshots = _get_month_snapshots(tables)
    if not snapshots:
        return spark.createDataFrame([], _VOCABULARY_SCHEMA)
    _refresh_totals(tables, output_path, snapshots)

    stop_words_df = tables.stop_words()
    stop_words_digest = (
        stop_words_df.distinct().agg(F.bit_xor(F.xxhash64("term"))).first()[0]
    )
    for month, snapshot in snapshots.items():
        marker = StoragePath(spark, f"{output_path}/{month}/vocabulary/_SOURCE")
        fingerprint = f"{snapshot}, stop list {stop_words_digest}".encode()
        if not marker.holds(fingerprint):
            totals_df = terms.filter_stop_words(
                _read_totals(spark, output_path, month), stop_words_df
            )
            top_terms_df = terms.select_vocabulary(
                totals_df, TFIDF.vocabulary_size, TFIDF.min_documents
            )
            idf = terms.inverse_document_frequency(snapshot.n_reviews)
            vocabulary_df = top_terms_df.withColumns(
                {"month": F.lit(month), "idf": idf}
            )
            write_table(vocabulary_df, f"{output_path}/{month}/vocabulary")
            marker.write_bytes(fingerprint)
    vocabulary_paths = [f"{output_path}/{month}/vocabulary" for month in snapshots]
    return spark.read.schema(_VOCABULARY_SCHEMA).parquet(*vocabulary_paths)


def _with_month(reviews_df: DataFrame) -> DataFrame:
    dated_df = reviews_df.where(is_train() & F.isnotnull("posted_at"))
    return dated_df.withColumn("month", F.trunc(F.to_date("posted_at"), "month"))


def _get_month_snapshots(tables: Tables) -> dict[date, _MonthSnapshot]:
    """Return one snapshot per calendar month, in order, without reading the review text."""
    metadata_cols = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    by_file = _with_month(tables.scan("reviews")).groupBy(
        "month", F.xxhash64(*metadata_cols).alias("file")
    )
    digest = F.bit_xor(F.xxhash64("month", "file"))
    snapshots, cumulative = {}, _MonthSnapshot(0, 0)
    monthly_df = by_file.count().groupBy("month").agg(F.sum("count"), digest)
    for month, n_reviews, month_digest in sorted(monthly_df.collect()):
        snapshots[month] = cumulative = _MonthSnapshot(
            cumulative.n_reviews + n_reviews, cumulative.files ^ month_digest
        )
    return snapshots


def _refresh_totals(
    tables: Tables, output_path: str, snapshots: dict[date, _MonthSnapshot]
) -> None:
    """Recompute stale monthly totals. Earlier totals are only read, so reruns are idempotent."""
    spark = tables.spark
    markers = {
        month: StoragePath(spark, f"{output_path}/{month}/totals/_SOURCE")
        for month in snapshots
    }
    fingerprints = {
        month: str(snapshot).encode() for month, snapshot in snapshots.items()
    }
    pending_months = list(
        dropwhile(lambda month: markers[month].holds(fingerprints[month]), snapshots)
    )
    if not pending_months:
        return
    is_pending = F.col("posted_at") >= F.lit(pending_months[0]).cast("timestamp_ntz")
    pending_df = _with_month(tables.spread("reviews")).where(is_pending)
    with Workspace(spark) as workspace:
        counts_df = workspace.stage(
            terms.compute_term_statistics(pending_df, TFIDF.tokens(), ["month"]),
            ["month"],
        )
        previous_month = max(snapshots.keys() - pending_months, default=None)
        for month in pending_months:
            partial_counts_df = counts_df.where(F.col("month") == month).drop("month")
            if previous_month:
                partial_counts_df = partial_counts_df.unionByName(
                    _read_totals(spark, output_path, previous_month)
                )
            totals_df = partial_counts_df.groupBy("term").agg(
                F.sum("n").alias("n"), F.sum("df").alias("df")
            )
            write_table(totals_df, f"{output_path}/{month}/totals")
            markers[month].write_bytes(fingerprints[month])
            previous_month = month


def _read_totals(spark: SparkSession, output_path: str, month: date) -> DataFrame:
    return spark.read.schema(_TOTALS_SCHEMA).parquet(f"{output_path}/{month}/totals")
