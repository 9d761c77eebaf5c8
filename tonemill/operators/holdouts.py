"""Train/validation splits and row selection by position in key order."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.operators.joins import fits_broadcast
from tonemill.operators.ordering import take_ordered, top_k, with_row_index
from tonemill.storage import checkpoint

FIT, VALIDATION = "fit", "validation"
VALIDATION_FRACTION = Fraction(2, 5)


def hold_out_head(
    df: DataFrame,
    key: str,
    max_rows: int = 10_000,
    fraction: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``role``, assigning the first ``fraction`` of rows (up to ``max_rows``) to validation.

    Only the cutoff key is computed, so the full rows are not shuffled.
    """
    num_validation_rows = min(max_rows, floor(df.count() * fraction))
    cutoff_key = (
        take_ordered(df.select(key), num_validation_rows, [key])
        .agg(F.max(key))
        .first()[0]
    )
    return df.withColumn(
        "role", F.when(F.col(key) <= F.lit(cutoff_key), VALIDATION).otherwise(FIT)
    )


def assign_positions_and_roles(
    df: DataFrame, key: str, fraction: Fraction = VALIDATION_FRACTION
) -> DataFrame:
    """Return each key with its zero-based ``pos`` and ``role``; the last ``fraction`` is held out."""
    num_fit_rows = floor(df.count() * (1 - fraction))
    indexed_df = with_row_index(df.select(key), "pos", [key])
    return indexed_df.withColumn(
        "role", F.when(F.col("pos") < num_fit_rows, FIT).otherwise(VALIDATION)
    )


def hold_out_tail(
    df: DataFrame, key: str, fraction: Fraction = VALIDATION_FRACTION
) -> DataFrame:
    """Add ``role``, assigning the last ``fraction`` of rows to validation. Only keys are sorted."""
    cutoff_key = (
        assign_positions_and_roles(df, key, fraction)
        .where(F.col("role") == FIT)
        .agg(F.max(key))
        .first()[0]
    )
    return df.withColumn(
        "role", F.when(F.col(key) <= F.lit(cutoff_key), FIT).otherwise(VALIDATION)
    )


def hold_out_by_hash(df: DataFrame, key: str, percent: int = 10) -> DataFrame:
    """Add ``channel``: ``validation`` for about ``percent`` percent of keys, otherwise ``train``.

    Assignments are stable as the table grows and require no extra scan.
    """
    is_held_out = F.pmod(F.xxhash64(key), F.lit(100)) < percent
    return df.withColumn("channel", F.when(is_held_out, VALIDATION).otherwise("train"))


def get_rows_at_positions(
    df: DataFrame, positions: Sequence[int], key: str, group_col: str
) -> DataFrame:
    """Return each group's rows at zero-based ``positions`` in ascending key order, with ``pos``.

    Only keys are ranked. The selected key range is then used to prune the scan of the full rows.
    """
    ranked_keys = top_k(
        df.select(group_col, key), max(positions, default=0) + 1, [key], [group_col]
    )
    indexed_keys = ranked_keys.select(
        group_col, key, (F.col("rank") - 1).cast("bigint").alias("pos")
    )
    selected_keys = checkpoint(indexed_keys.where(F.col("pos").isin(*positions)))
    min_key, max_key = selected_keys.agg(F.min(key), F.max(key)).first()
    pruned_df = df.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    joined_df = pruned_df.join(
        F.broadcast(selected_keys) if fits_broadcast(selected_keys) else selected_keys,
        [group_col, key],
    )
    return joined_df.select(*df.columns, "pos")
