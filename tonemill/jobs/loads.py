"""Jobs that parse raw records into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.operators.sequences import with_reserved_tokens
from tonemill.sources import lines
from tonemill.sources.corpus_csv import parse_corpus_records
from tonemill.sources.tables import Tables
from tonemill.sources.validation import write_validated
from tonemill.sources.word_index import read_word_index, write_word_index
from tonemill.storage import resolve_output_dir


def corpus_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every raw CSV record against ``index,reviews,labels`` and return each with its status.

    Writes ``corpus``: accepted and quarantined records, each divided by split.
    """
    folder = resolve_output_dir(spark, output_dir, "corpus-csv-load")
    parsed_df = parse_corpus_records(Tables(spark, input_dir).spread("review_csv"))
    return write_validated(parsed_df, "record", f"{folder}/corpus", "split")


def label_lines_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every label line into its label and tokens and return each with its status.

    Writes ``lines``: accepted and quarantined lines, each partitioned by channel.
    """
    folder = resolve_output_dir(spark, output_dir, "label-lines-load")
    parsed_df = lines.parse_label_lines(Tables(spark, input_dir).spread("label_lines"))
    return write_validated(parsed_df, "line", f"{folder}/lines", "channel")


def feature_rows_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every feature row into its label and 500 values and return each with its status.

    Writes ``rows``: accepted and quarantined rows, each partitioned by channel.
    """
    folder = resolve_output_dir(spark, output_dir, "feature-rows-load")
    parsed_df = lines.parse_feature_lines(
        Tables(spark, input_dir).spread("feature_rows")
    )
    nonzero_count = F.array_size(F.array_remove("features", F.lit(0).cast("float")))
    features_df = parsed_df.withColumn("n_nonzero", nonzero_count)
    return write_validated(features_df, "line", f"{folder}/rows", "channel")


def word_index_json_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word index as JSON under ``word_index``, then read it back and return the word ids.

    Ranks are offset by 3 and the four reserved tokens are added.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'word-index')}/word_index"
    write_word_index(Tables(spark, input_dir).scan("word_index"), path)
    return with_reserved_tokens(read_word_index(spark, path))
