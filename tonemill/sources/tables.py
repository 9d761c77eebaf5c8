"""Read the input tables of a data directory with explicit schemas."""

from __future__ import annotations

from functools import cached_property
from typing import Literal

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label, is_test, is_train
from tonemill.operators.joins import attach_labels
from tonemill.parallel import spread
from tonemill.sources.corpus_csv import read_corpus_csv, read_corpus_csv_pair
from tonemill.storage import StoragePath, stage

# The first column of each table is its key. Timestamps have no time zone and represent UTC.
SCHEMAS = {
    "reviews": (
        "review_id bigint, film_id bigint, split string, posted_at timestamp_ntz, text string, "
        "label int"
    ),
    "review_csv": "record_id bigint, split string, record string",
    "review_sequences": "seq_id bigint, split string, ids array<int>",
    "sequence_labels": "seq_id bigint, label int",
    "word_index": "word string, word_rank bigint",
    "stop_words": "word string, list_name string",
    "saved_model": "term string, weight double",
    "label_lines": "line_id bigint, channel string, line string",
    "feature_rows": "row_id bigint, channel string, line string",
    "scoring_requests": (
        "request_id bigint, sent_at timestamp_ntz, content_type string, body string"
    ),
    "endpoint_replies": (
        "reply_id bigint, review_id bigint, endpoint string, answered_at timestamp_ntz, body string"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}

# Tables that may contain duplicate keys.
_TABLES_WITH_DUPLICATES = ("sequence_labels", "scoring_requests", "endpoint_replies")

# The token that an HTML line break leaves in cleaned review text.
LINE_BREAK_TOKEN = "br"

StopList = Literal["general", "wide"]


class Tables:
    """Reader for a directory that stores each table as a ``<name>.parquet`` file or directory.

    Instead of ``reviews.parquet``, the corpus may be stored as ``train.csv`` and ``test.csv``, or
    as the CSV partitions ``split=train`` and ``split=test`` written by the export jobs. If
    ``corpus_folder`` is set, the reviews are read from there, in any of these formats.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, corpus_folder: str | None = None
    ):
        self.spark = spark
        self._folder = data_dir.rstrip("/")
        self._corpus_folder = (corpus_folder or data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._corpus_folder if name == 'reviews' else self._folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in any supported format."""
        return self._is_parquet(name) or name == "reviews" and bool(self._csv_entries())

    def scan(self, name: str) -> DataFrame:
        """Read the table without repartitioning, for cheap per-row operations."""
        if name == "reviews" and not self._is_parquet(name):
            return self._csv_reviews
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read the table with enough partitions for expensive per-row work, such as tokenising."""
        table = self.scan(name)
        return (
            spread(table)
            if name in _TABLES_WITH_DUPLICATES
            else spread(table, table.columns[0])
        )

    def train_reviews(self) -> DataFrame:
        return self.spread("reviews").where(is_train())

    def test_reviews(self) -> DataFrame:
        """Return ``review_id, label, text`` for the test split."""
        return (
            self.spread("reviews").where(is_test()).select("review_id", "label", "text")
        )

    def labelled_sequences(self) -> DataFrame:
        """Return the encoded reviews that are labelled 0 or 1."""
        labels = self.scan("sequence_labels").where(has_label())
        return attach_labels(self.spread("review_sequences"), labels, "seq_id")

    def stop_words(self, list_name: StopList = "general") -> DataFrame:
        """Return the words of a stop list as a lower-cased ``term`` column.

        The general list also includes ``LINE_BREAK_TOKEN``. Falls back to Spark's English list if
        there is no ``stop_words`` table.
        """
        extra_words = [LINE_BREAK_TOKEN] if list_name == "general" else []
        if not self.has("stop_words"):
            return self._terms(
                StopWordsRemover.loadDefaultStopWords("english") + extra_words
            )
        stop_list = self.scan("stop_words").where(F.col("list_name") == list_name)
        return stop_list.select(F.lower("word").alias("term")).union(
            self._terms(extra_words)
        )

    @cached_property
    def _csv_reviews(self) -> DataFrame:
        """The CSV corpus, staged as Parquet so that repeated reads do not parse it again."""
        corpus_dir = self._corpus_folder
        entries = self._csv_entries()
        if "train.csv" in entries:
            train_path = f"{corpus_dir}/train.csv"
            test_path = f"{corpus_dir}/test.csv"
            return stage(read_corpus_csv_pair(self.spark, train_path, test_path))
        if entries:
            return stage(read_corpus_csv(self.spark, corpus_dir))
        raise FileNotFoundError(
            f"{corpus_dir} holds neither reviews.parquet nor a CSV corpus."
        )

    def _csv_entries(self) -> list[str]:
        names = StoragePath(self.spark, self._corpus_folder).names()
        return [
            name for name in names if name == "train.csv" or name.startswith("split=")
        ]

    def _is_parquet(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def _terms(self, words: list[str]) -> DataFrame:
        terms = F.explode(F.lit(words).cast("array<string>"))
        return self.spark.range(1, numPartitions=1).select(terms.alias("term"))
