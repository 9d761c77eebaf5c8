"""Validating parsers for the line-based corpus and feature formats.

Each returns a struct whose ``status`` is ``ok`` or the first validation error, so an invalid record
is an ordinary row and can never fail a task or affect other records.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.arrays import let
from tonemill.functions.text import split_on_whitespace

STATUS_OK = "ok"
LABEL_PREFIX = "__label__"
FEATURE_WIDTH = 500
CSV_HEADER = ("index", "reviews", "labels")

Precision = Literal["float", "double"]

_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"
_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"


def _parse_binary_label(field: Column) -> Column:
    return F.when(field == "0", 0).when(field == "1", 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_corpus_fields(record: Column) -> Column:
    """Split a CSV record into three fields; return null for a wrong field count or invalid quoting.

    Quoting must follow RFC 4180 exactly; Spark's ``from_csv`` would repair broken quotes silently.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"{_CSV_FIELD},"), 1
    )
    return F.when(record.rlike(_CSV_RECORD), F.transform(raw_fields, _unquote))


def is_corpus_header(fields: Column) -> Column:
    """Check whether the fields are the CSV header. The index column may have any name, or none."""
    return (fields[1] == CSV_HEADER[1]) & (fields[2] == CSV_HEADER[2])


def parse_corpus_record(record: Column) -> Column:
    """One CSV record ``index,reviews,labels`` as ``struct<status, review_index, text, label>``.

    Faults are ``malformed``, ``header``, ``bad_index`` and ``bad_label``.
    """

    def build_struct(fields: Column) -> Column:
        is_header = is_corpus_header(fields)
        index = F.when(fields[0].rlike(r"\A\d{1,18}\z"), fields[0].try_cast("bigint"))
        label = _parse_binary_label(fields[2])
        status = (
            F.when(fields.isNull(), "malformed")
            .when(is_header, "header")
            .when(index.isNull(), "bad_index")
            .when(label.isNull(), "bad_label")
            .otherwise(STATUS_OK)
        )
        return F.struct(
            status.alias("status"),
            F.when(~is_header, index).alias("review_index"),
            F.when(~is_header & (fields[1] != ""), fields[1]).alias("text"),
            label.alias("label"),
        )

    return let(parse_corpus_fields(record), build_struct)


def format_label_line(label: Column, tokens: Column) -> Column:
    """Format a label and its tokens as ``__label__1 first second``, without quoting."""
    return F.concat_ws(" ", F.concat(F.lit(LABEL_PREFIX), label.cast("string")), tokens)


def parse_label_line(line: Column) -> Column:
    """Parse a label line into ``struct<status, label, tokens>``.

    Error statuses are ``empty``, ``no_label`` and ``bad_label``.
    """

    def build_struct(fields: Column) -> Column:
        first = F.get(fields, 0)
        label = F.when(first == f"{LABEL_PREFIX}0", 0).when(
            first == f"{LABEL_PREFIX}1", 1
        )
        status = (
            F.when(first.isNull(), "empty")
            .when(~first.startswith(LABEL_PREFIX), "no_label")
            .when(label.isNull(), "bad_label")
            .otherwise(STATUS_OK)
        )
        tokens = F.when(label.isNotNull(), F.slice(fields, 2, F.size(fields)))
        return F.struct(
            status.alias("status"), label.alias("label"), tokens.alias("tokens")
        )

    return let(split_on_whitespace(line), build_struct)


def is_numeric_row(line: Column, width: int) -> Column:
    """Check whether the line is exactly ``width`` comma-separated decimal numbers."""
    # Most values are zeros, so try the faster literal match first.
    return line.rlike(rf"\A(?:0\.0,|{_NUMBER},){{{width - 1}}}+{_NUMBER}\z")


def parse_numeric_row(line: Column, precision: Precision = "double") -> Column:
    """Parse a line that passed ``is_numeric_row`` into a numeric array."""
    return F.split(line, ",").try_cast(f"array<{precision}>")


def max_abs_value(values: Column) -> Column:
    return F.greatest(F.array_max(values), -F.array_min(values))


def all_finite(values: Column, precision: Precision = "double") -> Column:
    """Check whether all values are finite when cast to ``precision``."""
    return max_abs_value(values).cast(precision) < float("inf")


def format_numeric_row(vector: Column) -> Column:
    """Format a sparse Spark ML vector as comma-separated single-precision numbers, zeros included.

    Each run of zeros is one repeated string, so the cost scales with the number of non-zero entries.
    """

    def format_vector(sparse: Column) -> Column:
        def format_zeros_before(position: Column, entry_index: Column) -> Column:
            previous = F.coalesce(F.get(sparse["indices"], entry_index - 1), F.lit(-1))
            return F.repeat(F.lit(",0.0"), position - previous - 1)

        def format_entry(position: Column, entry_index: Column) -> Column:
            value = sparse["values"][entry_index].cast("float").cast("string")
            return F.concat(
                format_zeros_before(position, entry_index), F.lit(","), value
            )

        trailing_zeros = format_zeros_before(sparse["size"], F.size(sparse["indices"]))
        row = F.concat_ws(
            "", F.transform(sparse["indices"], format_entry), trailing_zeros
        )
        return F.ltrim(row, F.lit(","))

    return let(F.unwrap_udt(vector), format_vector)


def parse_feature_values(line: Column, width: int, precision: Precision) -> Column:
    """Parse the ``width`` values that follow a 0/1 label; return null if the line is invalid."""
    is_valid = F.substring(line, 1, 2).isin("0,", "1,") & is_numeric_row(
        line, width + 1
    )
    return F.when(is_valid, F.slice(parse_numeric_row(line, precision), 2, width))


def parse_feature_record(line: Column, values: Column, width: int) -> Column:
    """Build ``struct<status, label, features>`` from a line and its ``parse_feature_values`` result.

    Error statuses are ``bad_width``, ``bad_label`` and ``bad_value``. A value must be a decimal
    number that is finite in the precision it was read in.
    """
    label = _parse_binary_label(F.substring_index(line, ",", 1))
    error = (
        F.when(~F.regexp_count(line, F.lit(",")).eqNullSafe(width), "bad_width")
        .when(label.isNull(), "bad_label")
        .otherwise("bad_value")
    )
    valid = F.struct(
        F.lit(STATUS_OK).alias("status"), label.alias("label"), values.alias("features")
    )
    null_fields = (F.lit(None).alias(name) for name in ("label", "features"))
    return F.when(all_finite(values), valid).otherwise(
        F.struct(error.alias("status"), *null_fields)
    )
