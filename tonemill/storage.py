"""Shared working directories, reliable checkpoints and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.names import quoted_column_names
from tonemill.settings import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tonemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared root."""
    return output_dir or f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(quoted_column_names(df))
    )


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet so that reads of wide tables can prune columns."""
    return write_table(
        df, resolve_output_dir(df.sparkSession, None, "staged"), partition_by
    )


class StoragePath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def version(self) -> str:
        """Return a fingerprint of the file's size and modification time, to detect rewrites."""
        status = self._system.getFileStatus(self._hadoop_path)
        return f"{status.getLen()} bytes, modified at {status.getModificationTime()}"

    def holds(self, content: bytes) -> bool:
        return self.exists() and self.read_bytes() == content

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = StoragePath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(content)
        if not self._system.rename(temp_file._hadoop_path, self._hadoop_path):
            raise OSError(f"Could not publish {self.path}")


class TempDirectory(StoragePath):
    """A directory with a unique random name, which makes it safe for its creator to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)


class Workspace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    The tables live in a dedicated directory under the shared root, so they survive executor loss.
    Anything needed after the ``with`` block must be written elsewhere, for example with the
    module-level ``stage``.
    """

    def __init__(self, spark: SparkSession):
        self._folder = TempDirectory(spark, f"{get_shared_root(spark)}/work")
        self._tables: dict[DataFrame, TempDirectory] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``df`` and free its shuffle files without waiting for garbage collection."""
        table_dir = TempDirectory(df.sparkSession, f"{self._folder.path}/table")
        # The setting is session-wide, so concurrent jobs on other threads must not change it.
        is_main_thread = threading.current_thread() is threading.main_thread()
        with session_settings(
            df.sparkSession, _SHUFFLE_CLEANUP_CONF if is_main_thread else {}
        ):
            staged_df = write_table(df, table_dir.path, partition_by)
        self._tables[staged_df] = table_dir
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        """Delete a table returned by ``stage`` without waiting for the ``with`` block to exit."""
        self._tables.pop(staged_df).remove()
