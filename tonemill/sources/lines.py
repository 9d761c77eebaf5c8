"""Readers and writers for the two training text formats: label lines and label-first feature rows.

Both are stored as UTF-8 text without a header, partitioned by split or channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions import records
from tonemill.functions.arrays import evaluate_once
from tonemill.functions.records import FEATURE_WIDTH, Precision
from tonemill.sources.validation import is_ok, require_ok, with_parsed_fields


def write_label_lines(docs: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite ``path`` with one line for each row's ``label`` and ``tokens``."""
    _write_lines(
        docs,
        records.format_label_line(F.col("label"), F.col("tokens")),
        path,
        partition_col,
    )


def write_feature_lines(docs: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite ``path`` with one line for each row's ``label`` and sparse ``features`` vector."""
    values = records.format_numeric_row(F.col("features"))
    _write_lines(
        docs,
        F.concat_ws(",", F.col("label").cast("string"), values),
        path,
        partition_col,
    )


def read_lines(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Read each raw ``line`` along with its partition column."""
    df = spark.read.schema(f"value string, {partition_col} string").text(path)
    if not df.inputFiles():
        # With no partition directories, the text source would treat the partition column as data.
        df = spark.createDataFrame([], df.schema)
    return df.select(partition_col, F.col("value").alias("line"))


def read_label_lines(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Read label lines into ``label`` and ``tokens``. A malformed line fails the job."""
    return require_ok(
        parse_label_lines(read_lines(spark, path, partition_col)), path
    ).drop("line")


def read_feature_lines(
    spark: SparkSession, path: str, partition_col: str, width: int = FEATURE_WIDTH
) -> DataFrame:
    """Read feature rows into ``label`` and ``features``. A width mismatch fails the job."""
    parsed = parse_feature_lines(read_lines(spark, path, partition_col), width)
    return require_ok(parsed, path).drop("line")


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse the raw ``line`` column and add ``status, label, tokens``."""
    return with_parsed_fields(lines, records.parse_label_line(F.col("line")))


def parse_feature_lines(
    lines: DataFrame, width: int = FEATURE_WIDTH, precision: Precision = "float"
) -> DataFrame:
    """Parse the raw ``line`` column and add ``status, label, features``."""
    line = F.col("line")
    with_values = lines.withColumn(
        "_values", evaluate_once(records.parse_feature_values(line, width, precision))
    )
    parsed = with_parsed_fields(
        with_values, records.parse_feature_record(line, F.col("_values"), width)
    )
    return parsed.drop("_values")


def get_valid_label_lines(lines: DataFrame) -> DataFrame:
    """Return the valid rows, with ``line`` parsed into ``label`` and ``tokens``."""
    return parse_label_lines(lines).where(is_ok()).drop("line", "status")


def get_valid_feature_lines(lines: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Return the valid rows, with ``line`` parsed into ``label`` and ``features`` as doubles."""
    return (
        parse_feature_lines(lines, width, "double")
        .where(is_ok())
        .drop("line", "status")
    )


def _write_lines(docs: DataFrame, line: Column, path: str, partition_col: str) -> None:
    writer = docs.select(line.alias("line"), partition_col).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(partition_col).text(
        path
    )
