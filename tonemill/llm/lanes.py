"""Skew-resistant joins that salt every key, so hot keys need not be identified in advance.

The rows of each key are hashed into salt buckets (``_lane``), one per shuffle partition. The other
side is replicated only for the salts that a key actually uses, so rare keys add no overhead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, like a window partitioned by ``key``.

    ``salt_by`` is a column that varies within a key. Groups that fail ``having`` are dropped.
    """
    salted = _with_salt(df, salt_by)
    groups = salted.groupBy(key).agg(*aggregates, F.collect_set("_lane").alias("_lane"))
    if having is not None:
        groups = groups.where(having)
    return salted.join(
        groups.withColumn("_lane", F.explode("_lane")), [key, "_lane"]
    ).drop("_lane")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table that has at most one row per key."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(key, "_lane").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_lane"], "left").drop("_lane")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "_lane", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)).cast("int")
    )
