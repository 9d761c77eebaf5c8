"""Read Parquet tables from a directory without enforcing a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.storage import StoragePath

_SMALL_TABLE_BYTES = 128 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``documents`` table.

    A single small file would be processed by one task, so it is repartitioned across all cores.
    """
    docs = read_table(spark, directory, "documents")
    table_path = StoragePath(spark, f"{directory}/documents.parquet")
    if len(docs.inputFiles()) == 1 and table_path.size() < _SMALL_TABLE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
