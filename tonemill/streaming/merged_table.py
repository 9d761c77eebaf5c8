"""A keyed Parquet table that applies each micro-batch of a stream exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import settings
from tonemill.storage import TempDirectory, StoragePath

MergeFn = Callable[[DataFrame], DataFrame]

_PART_NAME_PATTERN = re.compile(r"(?P<batch>\d{12})-(?P<kind>snapshot|changes)-\w+")
_COMMITTED = "_COMMITTED"


def sum_by_key(*keys: str, **derived_cols: Column) -> MergeFn:
    """Return a merge function that sums rows by key and computes ``derived_cols`` from the sums."""

    def merge(df: DataFrame) -> DataFrame:
        measures = [name for name in df.columns if name not in (*keys, *derived_cols)]
        sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
        return sums.withColumns(derived_cols)

    return merge


def latest_by_key(keys: Sequence[str], version: str) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``version`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        latest_df = df.groupBy(*keys).agg(F.max_by(values, version).alias("_row"))
        return latest_df.select(*keys, "_row.*")

    return merge


class _Part(NamedTuple):
    batch_id: int
    folder: StoragePath
    size: int


class MergedTable:
    """A merge-on-read table: the latest ``snapshot`` directory plus later ``changes`` directories.

    A small table is rewritten as a new snapshot on every batch. A large one appends only each
    batch's changes and compacts them once they total half the snapshot's size, so the cost of a
    batch scales with the batch rather than the table. A directory is visible only once it has a
    commit marker, and batches that were already applied are skipped. ``merge_fn`` must be
    associative and commutative, returning the same rows however its input is grouped or ordered.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge_fn: MergeFn):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge_fn
        self._parts = self._committed_parts()
        self._superseded: list[TempDirectory] = []

    def read(self) -> DataFrame:
        if not self._parts:
            return self._spark.createDataFrame([], self._schema)
        return self._stored() if len(self._parts) == 1 else self._merge(self._stored())

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if self._parts and batch_id <= self._parts[-1].batch_id:
            return
        should_rewrite = self._is_rewrite_due()
        if should_rewrite and self._parts:
            changes = self._stored().unionByName(changes, allowMissingColumns=True)
        kind = "snapshot" if should_rewrite else "changes"
        part_dir = TempDirectory(self._spark, f"{self._path}/{batch_id:012}-{kind}")
        self._merge(changes).write.parquet(part_dir.path)
        (part_dir / _COMMITTED).write_bytes(b"")
        if should_rewrite:
            self._retire_parts()
        self._parts.append(_Part(batch_id, part_dir, part_dir.size()))

    def _stored(self) -> DataFrame:
        paths = [part.folder.path for part in self._parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _is_rewrite_due(self) -> bool:
        snapshot_size, *change_sizes = [part.size for part in self._parts] or [0]
        return snapshot_size <= max(
            settings.REWRITE_BYTES.get(self._spark), 2 * sum(change_sizes)
        )

    def _retire_parts(self) -> None:
        """Delete this run's superseded parts one snapshot later, so active readers can finish."""
        for part_dir in self._superseded:
            part_dir.remove()
        part_dirs = [part.folder for part in self._parts]
        self._superseded = [
            part_dir for part_dir in part_dirs if isinstance(part_dir, TempDirectory)
        ]
        self._parts = []

    def _committed_parts(self) -> list[_Part]:
        root = StoragePath(self._spark, self._path)
        parts = []
        for match in filter(
            None, map(_PART_NAME_PATTERN.fullmatch, reversed(root.names()))
        ):
            part_dir = root / match[0]
            if (part_dir / _COMMITTED).exists():
                parts.append(_Part(int(match["batch"]), part_dir, part_dir.size()))
                if match["kind"] == "snapshot":
                    break
        return parts[::-1]
