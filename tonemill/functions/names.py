"""Helpers for safely referencing arbitrary column names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted_column_names(df: DataFrame, *exclude: str) -> list[str]:
    """Return backtick-quoted column names so that Spark does not parse dots as field access."""
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name not in exclude
    ]
