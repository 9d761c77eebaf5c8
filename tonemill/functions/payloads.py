"""Encode and decode the payloads of scoring requests and replies.

A text request is ``{"instances": ["text", ...]}``, a vector request is lines of comma-separated
numbers, and a reply is ``{"predictions": [{"prediction": 1, "score": 0.93}, ...]}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.arrays import let
from tonemill.functions.records import FEATURE_WIDTH, is_numeric_row

JSON_CONTENT_TYPE = "application/json"
CSV_CONTENT_TYPE = "text/csv"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _parse_json_field(body: Column, field_name: str, field_type: str) -> Column:
    """Extract a JSON field, or null if the body is malformed or the field has the wrong type.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    body is parsed as the middle of a three-element array, between two sentinels holding its hash.
    """
    digest = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit('{"_seal":'), digest, F.lit("}"))
    wrapped_body = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def extract_field(parsed: Column) -> Column:
        first, payload, last = (F.get(parsed["items"], i) for i in range(3))
        sentinels_match = (first["_seal"] == digest) & (last["_seal"] == first["_seal"])
        return F.when(parsed["fault"].isNull() & sentinels_match, payload[field_name])

    # Any JSON value parses as a string, so a body can safely contain its own `_seal` field.
    schema = (
        f"items array<struct<_seal: string, {field_name}: {field_type}>>, fault string"
    )
    return let(F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS), extract_field)


def encode_text_request(texts: Column) -> Column:
    return F.to_json(F.struct(texts.alias("instances")))


def decode_text_request(body: Column) -> Column:
    """Return the request's texts, or null unless they are a non-empty array of non-null strings."""
    # Parse as a variant to preserve JSON types; array<string> would also accept numbers.
    texts = let(
        _parse_json_field(body, "instances", "variant"),
        lambda instances: F.when(
            F.schema_of_variant(instances) == "ARRAY<STRING>",
            instances.try_cast("array<string>"),
        ),
    )
    return let(
        texts, lambda arr: F.when(F.forall(arr, lambda text: text.isNotNull()), arr)
    )


def encode_vector_request(rows: Column) -> Column:
    return F.array_join(rows, "\n")


def decode_vector_request(body: Column, width: int = FEATURE_WIDTH) -> Column:
    """Return the non-empty lines, or null if there are none or any is not ``width`` numbers."""
    return let(
        F.array_remove(F.split(body, "\n"), ""),
        lambda rows: F.when(
            (F.size(rows) > 0) & F.forall(rows, lambda row: is_numeric_row(row, width)),
            rows,
        ),
    )


def encode_reply(predictions: Column) -> Column:
    """Serialise an array of ``struct<prediction, score>`` as a JSON reply body."""
    return F.to_json(F.struct(predictions.alias("predictions")))


def encode_error_reply(message: str) -> Column:
    return F.to_json(F.struct(F.lit(message).alias("error")))


def decode_reply(body: Column) -> Column:
    """Parse a reply into ``struct<prediction, score>`` entries, or null if it has no such array.

    Predictions other than the number 0 or 1 and non-numeric scores become null.
    If an entry has duplicate keys, the last numeric value is used.
    """

    def parse_entry(entry: Column) -> Column:
        def parse_number(name: str) -> Column:
            return F.from_json(entry, f"{name} double", _STRICT_JSON_OPTIONS)[
                name
            ].alias(name)

        return F.struct(parse_number("prediction"), parse_number("score"))

    def validate_entry(entry: Column) -> Column:
        prediction = F.when(entry["prediction"] == 0, 0).when(
            entry["prediction"] == 1, 1
        )
        return F.struct(prediction.alias("prediction"), entry["score"].alias("score"))

    # Fall back to per-entry parsing only if the body does not match the expected schema. Escaped
    # quotes are replaced first so that a string entry cannot be parsed as an object.
    typed_entries = _parse_json_field(
        body, "predictions", "array<struct<prediction: double, score: double>>"
    )
    sanitised_body = F.regexp_replace(body, r'\\(?:"|u0022|\\)', r"\\/")
    fallback_entries = F.transform(
        _parse_json_field(sanitised_body, "predictions", "array<string>"), parse_entry
    )
    return F.transform(F.coalesce(typed_entries, fallback_entries), validate_entry)
