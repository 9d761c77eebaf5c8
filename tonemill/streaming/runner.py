"""Helpers for reading a stored table as a stream and processing all of its available data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonemill.sources.tables import SCHEMAS, Tables
from tonemill.storage import StoragePath

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Deduplication has no watermark, so its state is unbounded. RocksDB lets it outgrow the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(tables: Tables, name: str, job_dir: str) -> DataFrame:
    """Read a table as a file stream. New rows must arrive as new files in the table's directory.

    A single-file table is first split into files under ``job_dir`` and must not change afterwards.
    """
    spark, path = tables.spark, tables.path(name)
    if not (source := StoragePath(spark, path)).is_folder():
        path = _split_into_files(tables.scan(name), source, f"{job_dir}/input")
    num_files = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    files_per_batch = min(max(1, ceil(num_files / MIN_BATCHES)), MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive.

    Spark shuffles all duplicates in a batch to the task that holds the state for their key. Each
    Arrow batch is deduplicated before the shuffle so that a retry storm does not cause skew.
    """

    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield record_batch.take(np.unique(record_batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates([key])


def catch_up(
    stream: DataFrame, job_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Run ``batch_fn`` on each unprocessed micro-batch, then stop the query.

    ``batch_fn`` must be idempotent because the last batch may be replayed.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(batch_fn).trigger(availableNow=True)
    partition_conf = {"spark.sql.shuffle.partitions": str(_num_state_partitions(spark))}
    with _apply_default_conf(spark, _STATE_STORE_CONF | partition_conf):
        query = writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to an append-only table. A replayed batch overwrites its own partition."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if no batch has been written."""
    if not StoragePath(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully materialise ``batch`` for the duration of the ``with`` block.

    Full evaluation ensures that the batch's state is committed even if only part of it is read.
    """
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def partition_and_sort_by_key(df: DataFrame) -> DataFrame:
    """Repartition and sort by the first column, the join key.

    Once the result is cached, per-batch joins do not shuffle it again.
    """
    key = df.columns[0]
    num_partitions = _num_state_partitions(df.sparkSession)
    num_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(num_partitions))
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return one partition per core, with a minimum of 200 on a cluster.

    The count is fixed on a stream's first run, when the cluster may still be starting up.
    """
    sc = spark.sparkContext
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)


def _split_into_files(df: DataFrame, source: StoragePath, path: str) -> str:
    """Copy a single-file table into multiple files under ``path``.

    The copy is made only once: a second copy would have new file names and be read as new rows.
    """
    completion_marker = StoragePath(df.sparkSession, f"{path}/_COMPLETE")
    version = source.version().encode()
    if not completion_marker.exists():
        rows_per_file = max(1, ceil(df.count() / (4 * MIN_BATCHES)))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, mode="overwrite"
        )
        completion_marker.publish_bytes(version)
    elif not completion_marker.holds(version):
        raise ValueError(
            f"{source.path} has changed since this stream read it. Deliver new rows as new files "
            "in a folder, or start again with another output folder."
        )
    return path


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
