"""The labelled corpus as CSV with the header ``index,reviews,labels``. Text may span lines.

Files of every size are read by one grammar, RFC 4180 with three fields, and by many tasks. Header
records and blank lines are skipped wherever they stand, and an index or label that is not a number
reads as null. Any other fault stops the job, because after a broken quote nobody can tell where
the next record begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import settings
from tonemill.functions.arrays import evaluate_once
from tonemill.functions.records import (
    CSV_HEADER,
    parse_corpus_fields,
    is_corpus_header,
    parse_corpus_record,
)
from tonemill.operators.ordering import with_exclusive_cumsum
from tonemill.sources.validation import with_parsed_fields
from tonemill.storage import StoragePath

_CORPUS_SCHEMA = "review_id bigint, text string, label int, split string"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_corpus_csv(corpus: DataFrame, path: str, key: str = "review_id") -> None:
    """Overwrite ``path`` with the corpus as CSV, partitioned by split."""
    output_df = corpus.select(key, "text", "label", "split").toDF(*CSV_HEADER, "split")
    writer = output_df.write.options(**_CSV_OPTIONS, partitionOverwriteMode="static")
    writer.partitionBy("split").csv(path, mode="overwrite")


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``review_id, text, label, split`` from a CSV directory partitioned by split.

    A quoted empty text field is read as an empty string, and an unquoted one as null.
    """
    if not any(name.startswith("split=") for name in StoragePath(spark, path).names()):
        return spark.createDataFrame([], _CORPUS_SCHEMA)
    reader = spark.read.schema("value string, split string").option("basePath", path)
    return _read_records(reader.text(f"{path}/split=*", lineSep="\n"))


def read_corpus_csv_pair(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Read ``review_id, text, label, split`` from separate train and test files or directories.

    The index column may be unnamed and is numbered separately within each split.
    """
    train, test = (
        _read_records(
            spark.read.text(path, lineSep="\n").withColumn("split", F.lit(split))
        )
        for split, path in [("train", train_path), ("test", test_path)]
    )
    return train.union(test)


def parse_corpus_records(records: DataFrame) -> DataFrame:
    """Add ``status, review_index, text, label`` to a table with one raw CSV ``record`` per row."""
    return with_parsed_fields(records, parse_corpus_record(F.col("record")))


def _read_records(raw_df: DataFrame) -> DataFrame:
    lines = raw_df.select(
        F.col("value").alias("record"),
        "split",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd_quotes"),
    )
    is_multiline = not lines.where(F.col("odd_quotes") == 1).isEmpty()
    record, fields = F.col("record"), F.col("cells")
    parsed = (
        (_reassemble_multiline_records(lines) if is_multiline else lines)
        .withColumn("record", F.rtrim(record, F.lit("\r")))
        .where(record != "")
        .withColumn("cells", evaluate_once(parse_corpus_fields(record)))
    )
    error_msg = F.format_string("Malformed record in %s: %s", "file", _record_excerpt())
    is_review = F.when(fields.isNull(), F.raise_error(error_msg)).otherwise(
        ~is_corpus_header(fields)
    )
    return parsed.where(is_review).select(
        fields[0].try_cast("bigint").alias("review_id"),
        F.when((fields[1] != "") | record.contains(',"",'), fields[1]).alias("text"),
        fields[2].try_cast("int").alias("label"),
        "split",
    )


def _record_excerpt() -> Column:
    """Return the first 80 characters of a record, to identify it in error messages."""
    return F.substring("record", 1, 80)


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble complete records from lines that were read across multiple partitions.

    Lines with an odd number of quotes alternately open and close a multiline record, so the count
    of such lines preceding a line determines whether it is inside a record, and which one.
    """
    with_position = lines.withColumns(
        {
            "place": F.struct("block", F.monotonically_increasing_id()),
            "bytes": F.octet_length("record") + 1,
            "opening": F.when(F.col("odd_quotes") == 1, _record_excerpt()),
        }
    )
    with_counts = with_exclusive_cumsum(
        with_position, "turns", F.col("odd_quotes"), ["place"], ["file"]
    )
    is_single_line = (F.col("turns") % 2 == 0) & (F.col("odd_quotes") == 0)
    record_key = ["file", "split", F.floor(F.col("turns") / 2)]

    # Validate sizes before assembling any record, so an unclosed quote cannot exhaust task memory.
    max_bytes = settings.RECORD_BYTES.get(lines.sparkSession)
    is_closed = (F.sum("odd_quotes") == 2) & (F.sum("bytes") <= max_bytes)
    excerpt = F.min_by("opening", "place").alias("opening")
    spans = (
        with_counts.where(~is_single_line)
        .groupBy(*record_key)
        .agg(is_closed.alias("is_closed"), excerpt)
    )
    if unclosed := spans.where(~F.col("is_closed")).first():
        raise ValueError(
            f"Malformed record in {unclosed.file}: a quote in or before {unclosed.opening!r} is "
            f"not closed, or not within {settings.RECORD_BYTES.key} = {max_bytes}."
        )

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "record")))["record"]
    grouped = with_counts.groupBy(*record_key, F.when(is_single_line, F.col("place")))
    return grouped.agg(F.array_join(sorted_lines, "\n").alias("record"))
