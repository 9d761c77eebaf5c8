"""Jobs that export the corpus in other tools' formats and read it back for verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label
from tonemill.functions.payloads import CSV_CONTENT_TYPE, JSON_CONTENT_TYPE
from tonemill.functions.records import format_numeric_row, parse_numeric_row
from tonemill.functions.sequences import KEEP_TAIL, strip_start_tokens
from tonemill.functions.text import join_tokens
from tonemill.models.featurizer import UNIT_TFIDF
from tonemill.models.ngram import prepare_tokens
from tonemill.operators import sequences
from tonemill.operators.joins import attach_labels
from tonemill.operators.lexicon import stop_list
from tonemill.operators.sketches import aggregate_by_position
from tonemill.operators.traffic import batch_requests, unbatch_requests
from tonemill.plans.features import fit_training_featurizer
from tonemill.sources import lines
from tonemill.sources.corpus_csv import read_corpus_csv, write_corpus_csv
from tonemill.sources.tables import Tables
from tonemill.storage import checkpoint, resolve_output_dir, write_table


def corpus_export_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the encoded reviews that have a label row and write them as labelled CSV.

    Writes ``corpus``, partitioned by split, which other jobs accept as their ``input_dir``.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'corpus-export')}/corpus"
    tables = Tables(spark, input_dir)
    encoded_df = tables.spread("review_sequences")
    labelled_df = attach_labels(encoded_df, tables.scan("sequence_labels"), "seq_id")
    export_sequences(labelled_df, tables.scan("word_index"), path)
    exported_df = read_corpus_csv(spark, path)
    return exported_df.select(
        F.col("review_id").alias("seq_id"), "split", "text", "label"
    )


def export_sequences(labelled_df: DataFrame, word_index: DataFrame, path: str) -> None:
    """Decode ``seq_id, split, ids, label`` rows and write them as CSV, overwriting ``path``."""
    decoded_df = sequences.decode_ids(labelled_df, word_index)
    write_corpus_csv(
        decoded_df.withColumn("text", strip_start_tokens("text")), path, key="seq_id"
    )


def write_labeled_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw reviews as labelled CSV under ``corpus``, preserving line breaks."""
    path = f"{resolve_output_dir(spark, output_dir, 'labeled-csv')}/corpus"
    write_corpus_csv(Tables(spark, input_dir).scan("reviews"), path)
    return read_corpus_csv(spark, path).select("review_id", "split", "text", "label")


def label_lines_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled reviews under ``lines`` as label lines, the n-gram trainer's input."""
    path = f"{resolve_output_dir(spark, output_dir, 'label-lines')}/lines"
    tables = Tables(spark, input_dir)
    labelled_df = (
        tables.spread("reviews").where(has_label()).select("split", "label", "text")
    )
    tokenized_df = prepare_tokens(labelled_df, stop_list(tables.stop_words()))
    lines.write_label_lines(tokenized_df, path, "split")
    return lines.read_lines(spark, path, "split")


def feature_csv_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled reviews under ``features`` as a label and 500 TF-IDF values per line.

    Returns control totals of the written lines for each split, label and position.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'feature-csv')}/features"
    tables = Tables(spark, input_dir)
    labelled_df = tables.spread("reviews").where(has_label())
    featurizer = fit_training_featurizer(tables, UNIT_TFIDF)
    lines.write_feature_lines(featurizer.vectors(labelled_df), path, "split")
    exported_df = lines.read_feature_lines(spark, path, "split")
    totals_df = aggregate_by_position(exported_df, "features", ["split", "label"])
    return totals_df.withColumnRenamed("rows", "n_lines")


def text_to_padded_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a word index on the training split, then encode and pad reviews for the embedding models.

    Writes the fitted ``word_index`` and the padded ``sequences``, partitioned by split.
    """
    folder = resolve_output_dir(spark, output_dir, "padded-sequences")
    tables = Tables(spark, input_dir)
    index_df = checkpoint(
        sequences.fit_word_index(tables.train_reviews(), KEEP_TAIL.vocabulary_size)
    )
    write_table(sequences.with_reserved_tokens(index_df), f"{folder}/word_index")
    reviews_df = tables.spread("reviews").select("review_id", "split", "label", "text")
    padded_df = sequences.encode_texts(reviews_df, index_df).withColumn(
        "ids", KEEP_TAIL.padded("ids")
    )
    return write_table(padded_df, f"{folder}/sequences", ["split"])


def text_payloads_encode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the test reviews as for training and batch them into JSON scoring requests.

    Writes ``requests``, each body with its ordered review ids, and returns the decoded instances.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'text-payloads')}/requests"
    tables = Tables(spark, input_dir)
    test_df = prepare_tokens(tables.test_reviews(), stop_list(tables.stop_words()))
    instances_df = test_df.select("review_id", join_tokens("tokens").alias("instance"))
    return _write_requests(instances_df, path, JSON_CONTENT_TYPE)


def vector_payloads_encode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Batch the test reviews' 500-dimensional TF-IDF vectors into CSV scoring requests.

    Writes ``requests``, each body with its ordered review ids, and returns the decoded instances.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'vector-payloads')}/requests"
    tables = Tables(spark, input_dir)
    test_df = fit_training_featurizer(tables, UNIT_TFIDF).vectors(tables.test_reviews())
    instances_df = test_df.select(
        "review_id", format_numeric_row(F.col("features")).alias("instance")
    )
    features = parse_numeric_row(F.col("instance"), "float").alias("features")
    return (
        _write_requests(instances_df, path, CSV_CONTENT_TYPE)
        .select("*", features)
        .drop("instance")
    )


def _write_requests(instances_df: DataFrame, path: str, content_type: str) -> DataFrame:
    requests_df = write_table(
        batch_requests(instances_df, "review_id", content_type), path
    )
    return unbatch_requests(requests_df, "review_id", content_type)
