"""Skew-resistant joins that use broadcasting or hot key salting."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill import settings
from tonemill.operators.sketches import heavy_hitters
from tonemill.storage import checkpoint

_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table of numeric and string columns is within the broadcast size limit."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        F.lit(8 + 8 * len(df.columns)),
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return estimated_bytes <= settings.MAX_BROADCAST_BYTES.get(df.sparkSession)


def join_many_to_one(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
    *,
    fact_keys: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``fact_df`` to a dimension table, ``dim_df``, that has at most one row per key.

    A small dimension table is broadcast. Otherwise each hot key is salted to spread its fact rows
    over as many tasks as needed, and only the dimension rows for hot keys are replicated.
    ``fact_keys`` is an optional cheaper table with similar key counts, used to detect hot keys.
    ``spread_by`` lists the columns hashed to compute the salt (all fact columns by default).
    """
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)

    hot_keys = F.broadcast(
        find_hot_keys(fact_df if fact_keys is None else fact_keys, key)
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    salted_fact_df = fact_df.join(hot_keys, key, "left").select(
        *fact_df.columns,
        F.pmod(F.xxhash64(*spread_by or fact_df.columns), num_salts).alias("_salt"),
    )
    replicated_dim_df = dim_df.join(hot_keys, key, "left").select(
        *dim_df.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_fact_df.join(replicated_dim_df, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to 10,000 keys too frequent for one task, each with its salt count, ``_shares``."""
    rows_per_task = settings.HOT_KEY_ROWS.get(df.sparkSession)
    top_keys = heavy_hitters(df, key, _MAX_HOT_KEYS).select(
        F.inline("leaders").alias(key, "_rows")
    )
    salt_counts = top_keys.select(
        key, F.ceil(F.col("_rows") / rows_per_task).alias("_shares")
    )
    return checkpoint(salt_counts.where(F.col("_shares") > 1))


def attach_labels(
    df: DataFrame, labels: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``label`` onto uniquely keyed rows after deduplicating the (key, label) pairs."""
    return df.join(labels.select(key, "label").distinct(), key, how)
