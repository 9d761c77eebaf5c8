"""Shared test helpers for evaluating small inputs, running DuckDB SQL and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results, with structs as dicts."""
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return (
        df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_accuracy(scored_df: DataFrame) -> float:
    rows = scored_df.where("label IN (0, 1)").collect()
    return sum((row.score > 0.5) == (row.label == 1) for row in rows) / len(rows)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns so rounding cannot affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_indices = [
        i for i, field in enumerate(table.schema) if not _has_floats(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{str(got)[:300]} != {str(wanted)[:300]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result on the same tables."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"{_type_name(data_type.value_type)}[]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _has_floats(data_type: pa.DataType) -> bool:
    return (
        _has_floats(data_type.value_type)
        if pa.types.is_list(data_type)
        else pa.types.is_floating(data_type)
    )


def _sort_key(value):
    if isinstance(value, list):
        return True, [_sort_key(item) for item in value]
    return value is not None, value


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=2e-7, abs_tol=1e-10)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
