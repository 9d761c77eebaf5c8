"""Batch, encode and parse tables of scoring requests and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.functions import payloads
from tonemill.functions.arrays import let, evaluate_once
from tonemill.functions.labels import has_label
from tonemill.functions.payloads import CSV_CONTENT_TYPE, JSON_CONTENT_TYPE
from tonemill.functions.records import (
    STATUS_OK,
    Precision,
    all_finite,
    parse_numeric_row,
)
from tonemill.operators.joins import join_many_to_one

REQUEST_SIZE = 100

_ENCODERS = {
    JSON_CONTENT_TYPE: payloads.encode_text_request,
    CSV_CONTENT_TYPE: payloads.encode_vector_request,
}
_DECODERS = {
    JSON_CONTENT_TYPE: payloads.decode_text_request,
    CSV_CONTENT_TYPE: payloads.decode_vector_request,
}


def batch_requests(
    instances: DataFrame, key: str, content_type: str, request_size: int = REQUEST_SIZE
) -> DataFrame:
    """Batch ``instance`` strings into requests with ``request_no``, sorted ``keys`` and ``body``.

    Keys are hashed into buckets that are numbered independently, which takes one shuffle and no
    global sort. Each request contains at most ``request_size`` instances.
    """
    n_buckets = 4 * int(instances.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index_in_bucket = F.row_number().over(Window.partitionBy("lane").orderBy(key)) - 1
    return (
        instances.withColumn("lane", F.pmod(F.xxhash64(key), F.lit(n_buckets)))
        .withColumn("turn", F.floor(index_in_bucket / request_size))
        .groupBy("lane", "turn")
        .agg(F.sort_array(F.collect_list(F.struct(key, "instance"))).alias("members"))
        .select(
            (F.col("turn") * n_buckets + F.col("lane")).alias("request_no"),
            F.col(f"members.{key}").alias("keys"),
            _ENCODERS[content_type](F.col("members.instance")).alias("body"),
        )
    )


def unbatch_requests(requests: DataFrame, key: str, content_type: str) -> DataFrame:
    """Invert ``batch_requests``, returning ``request_no``, ``pos`` and ``instance`` per key."""
    keyed_instances = F.zip_with(
        "keys",
        _DECODERS[content_type](F.col("body")),
        lambda key_value, instance: F.struct(
            key_value.alias(key), instance.alias("instance")
        ),
    )
    exploded_df = requests.select(
        "request_no", F.posexplode(keyed_instances).alias("pos", "member")
    )
    return exploded_df.select(f"member.{key}", "request_no", "pos", "member.instance")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into one row of ``request_id, pos, status, instance`` per instance.

    An invalid request yields a single row with ``pos`` -1 and status ``bad_type`` or ``bad_body``.
    """
    content_type = F.col("content_type")
    body = F.col("body")
    instances = F.coalesce(
        *(
            F.when(content_type == name, decode(body))
            for name, decode in _DECODERS.items()
        )
    )
    status = (
        F.when(F.col("pos").isNotNull(), STATUS_OK)
        .when(content_type.isin(*_DECODERS), "bad_body")
        .otherwise("bad_type")
    )
    return (
        requests.select(
            "request_id",
            content_type,
            F.posexplode_outer(instances).alias("pos", "instance"),
        )
        .select("request_id", "pos", status.alias("status"), "instance")
        .fillna({"pos": -1})
    )


def get_valid_instances(requests: DataFrame, content_type: str) -> DataFrame:
    """Return ``request_id, pos, instance`` for valid requests of a type, deduplicating retries."""
    bodies = requests.where(F.col("content_type") == content_type).select(
        "request_id", "body"
    )
    instances = _DECODERS[content_type](F.col("body"))
    return bodies.distinct().select(
        "request_id", F.posexplode(instances).alias("pos", "instance")
    )


def vector_requests(requests: DataFrame, precision: Precision = "double") -> DataFrame:
    """Parse each CSV request into ``request_id, vectors``, deduplicating retries.

    ``vectors`` is null if any line is malformed or has a value that overflows ``precision``.
    """
    bodies = requests.where(F.col("content_type") == CSV_CONTENT_TYPE).select(
        "request_id", "body"
    )
    rows = payloads.decode_vector_request(F.col("body"))
    vectors = let(
        F.transform(rows, lambda row: parse_numeric_row(row)),
        lambda parsed: F.when(
            F.forall(parsed, lambda row: all_finite(row, precision)), parsed
        ),
    )
    return bodies.distinct().select(
        "request_id", evaluate_once(vectors).alias("vectors")
    )


def union_with_validation_rows(
    requests: DataFrame, validation: DataFrame, key: str, content_col: str
) -> DataFrame:
    """Union request instances and validation rows for scoring, with ``source, id, pos, label``."""
    request_rows = requests.select(
        F.lit("request").alias("source"),
        F.col("request_id").alias("id"),
        "pos",
        content_col,
    )
    validation_rows = validation.select(
        F.lit("validation").alias("source"),
        F.col(key).alias("id"),
        "label",
        content_col,
    )
    return request_rows.unionByName(
        validation_rows.withColumn("pos", F.lit(0)), allowMissingColumns=True
    )


def encode_replies(scored_df: DataFrame) -> DataFrame:
    """Encode one reply ``body`` per ``request_id``, with predictions in instance order."""
    indexed_entry = F.struct("pos", F.struct("prediction", "score").alias("entry"))
    request_entries = scored_df.groupBy("request_id").agg(
        F.sort_array(F.collect_list(indexed_entry)).alias("all")
    )
    return request_entries.select(
        "request_id", payloads.encode_reply(F.col("all.entry")).alias("body")
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with one row of ``pos, prediction, score`` per entry.

    A reply with no parsed entries yields a single row with ``pos`` -1.
    """
    keep_cols = [name for name in replies.columns if name != "body"]
    entries = F.posexplode_outer(payloads.decode_reply(F.col("body"))).alias(
        "pos", "entry"
    )
    return (
        replies.select(*keep_cols, entries)
        .select(*keep_cols, "pos", "entry.*")
        .fillna({"pos": -1})
    )


def extract_review_predictions(replies: DataFrame) -> DataFrame:
    """Return valid review replies with the ``prediction`` and ``score`` of their first entry."""
    first_entry = F.get(payloads.decode_reply(F.col("body")), 0)
    return (
        replies.where(F.col("review_id").isNotNull())
        .withColumn("entry", evaluate_once(first_entry))
        .select("*", "entry.*")
        .drop("body", "entry")
        .where(F.col("prediction").isNotNull() & F.col("score").between(0, 1))
    )


def join_replies_to_reviews(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Deduplicate the valid replies and join each to its labelled review.

    Bodies are parsed before deduplication so that only a few small columns are shuffled.
    """
    predictions = extract_review_predictions(replies).distinct()
    return join_many_to_one(
        predictions, reviews.where(has_label()), "review_id", fact_keys=replies
    )
