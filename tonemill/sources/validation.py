"""Shared loader helpers for parsing rows, quarantining invalid ones and rejecting corrupt files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.arrays import evaluate_once
from tonemill.functions.records import STATUS_OK
from tonemill.storage import write_table


def is_ok() -> Column:
    return F.col("status") == STATUS_OK


def with_parsed_fields(df: DataFrame, parsed: Column) -> DataFrame:
    """Evaluate the ``parsed`` struct once and add its fields as columns."""
    return df.withColumn("_parsed", evaluate_once(parsed)).select(
        *df.columns, "_parsed.*"
    )


def write_validated(
    df: DataFrame, raw_col: str, path: str, partition_col: str
) -> DataFrame:
    """Overwrite ``path`` with valid and invalid rows in one pass; return both without ``raw_col``.

    The ``outcome=accepted`` partition holds the valid, typed rows. ``outcome=quarantined`` holds
    the invalid rows with their status and raw text. ``raw_col`` is null for accepted rows to avoid
    storing their data twice.
    """
    with_outcome = df.withColumns(
        {
            raw_col: F.when(~is_ok(), F.col(raw_col)),
            "outcome": F.when(is_ok(), "accepted").otherwise("quarantined"),
        }
    )
    return write_table(with_outcome, path, ["outcome", partition_col]).drop(
        raw_col, "outcome"
    )


def require_ok(df: DataFrame, path: str) -> DataFrame:
    """Assert that every row is valid and drop ``status``. An invalid row fails the job on read."""
    error_message = F.concat(F.lit(f"Damaged line in {path}: "), "status")
    return df.where(F.assert_true(is_ok(), error_message).isNull()).drop("status")
