"""Helpers for maximising parallelism when inputs have few partitions or jobs are small."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than half the core count.

    Large tables already have enough partitions and are returned unchanged, without a shuffle. With
    a key, rows are hash-partitioned, so a row's partition does not depend on other rows; without
    one, they are distributed round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *unique_key)
        if 2 * df.rdd.getNumPartitions() < cores
        else df
    )


def collect_and_clean_shuffle(df: DataFrame) -> list[Row]:
    """Collect the small result of one loop iteration and clean up its shuffle files.

    Shuffle files upstream of a cached input are kept, as are those of concurrent jobs.
    """
    rdd = df.rdd
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies()


def cache_for_loop(df: DataFrame) -> DataFrame:
    """Cache a loop's input with its current partitions and clean up its shuffle files.

    This truncates the query plan for downstream steps, but lost partitions can still be recomputed.
    Rows are serialised through Python once, so the schema should be narrow and flat.
    """
    rdd = df.rdd
    cached_df = df.sparkSession.createDataFrame(
        rdd, df.schema, verifySchema=False
    ).persist()
    try:
        cached_df.write.format("noop").mode("overwrite").save()
    except BaseException:
        cached_df.unpersist()
        raise
    finally:
        rdd.cleanShuffleDependencies()
    return cached_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return list(pool.map(lambda action: action(), actions))
