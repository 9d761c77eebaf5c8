from __future__ import annotations

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from tests import samples
from tonemill import settings
from tonemill.settings import session_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write all tables with edge-case rows and return their directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def separable_data(tmp_path_factory) -> str:
    """Write tables whose labels are determined by a few marker words and return their directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("separable"), **samples.separable_tables()
    )


@pytest.fixture
def large_scale_plans(spark):
    """Lower size thresholds so that small inputs use the query plans intended for large ones."""
    overrides = {
        settings.MAX_INLINE_ENTRIES.key: 3,
        settings.MAX_BROADCAST_BYTES.key: 0,
        settings.HOT_KEY_ROWS.key: 2,
        settings.REWRITE_BYTES.key: 0,
        settings.MERGE_BYTES.key: 1 << 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.windowGroupLimitThreshold": 2,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def new_shuffle_bytes(spark, monkeypatch):
    """Return a callable that sums the sizes of the test's shuffle files that are still on disk.

    Shuffle cleanup is patched to block until it completes.
    """
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def iter_file_sizes():
        for local_dir in disk_manager.localDirsString():
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    yield file, file.stat().st_size

    existing_files = dict(iter_file_sizes())
    cleanup = RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD, "cleanShuffleDependencies", lambda rdd: cleanup(rdd, blocking=True)
    )
    return lambda: sum(
        size for file, size in iter_file_sizes() if file not in existing_files
    )
