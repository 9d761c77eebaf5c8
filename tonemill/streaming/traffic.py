"""Streaming jobs over incoming scoring requests and replies. Retries are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label
from tonemill.functions.payloads import JSON_CONTENT_TYPE, decode_text_request
from tonemill.models.term_model import TermModel
from tonemill.operators.metrics import is_correct
from tonemill.operators.traffic import extract_review_predictions
from tonemill.sources.tables import Tables
from tonemill.storage import resolve_output_dir
from tonemill.streaming.merged_table import MergedTable, sum_by_key
from tonemill.streaming.runner import (
    cached,
    catch_up,
    read_batches,
    read_stream,
    partition_and_sort_by_key,
    deduplicate_stream,
    write_batch,
)


def daily_accuracy_table(spark: SparkSession, output_dir: str) -> MergedTable:
    schema = "day date, endpoint string, n bigint, n_correct bigint, accuracy double"
    merge_fn = sum_by_key("day", "endpoint", accuracy=F.col("n_correct") / F.col("n"))
    return MergedTable(spark, f"{output_dir}/daily_accuracy", schema, merge_fn)


def stream_score_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each text in each new JSON request with the saved model and append to ``scores``.

    JSON requests with a malformed body are written to ``quarantine``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "request-stream")
    tables = Tables(spark, input_dir)
    model = TermModel(tables.scan("saved_model"))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.withColumn("texts", decode_text_request(F.col("body")))
        ) as requests:
            invalid_df = requests.where(F.isnull("texts")).drop("texts")
            write_batch(invalid_df, f"{job_dir}/quarantine", batch_id)
            texts = requests.select(
                "request_id", F.posexplode("texts").alias("pos", "text")
            )
            write_batch(model.score(texts), f"{job_dir}/scores", batch_id)

    stream = read_stream(tables, "scoring_requests", job_dir)
    unique_requests = deduplicate_stream(
        stream.where(F.col("content_type") == JSON_CONTENT_TYPE), "request_id"
    )
    catch_up(unique_requests, job_dir, score_batch)
    schema = "request_id bigint, pos int, margin double, score double, prediction int"
    return read_batches(spark, f"{job_dir}/scores", schema)


def stream_daily_accuracy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_accuracy`` with valid and correct reply counts per endpoint and UTC day.

    The labels are read once per run and cached, partitioned and sorted by ``review_id``, so that
    only the batch side of the join is shuffled.
    """
    job_dir = resolve_output_dir(spark, output_dir, "accuracy-stream")
    tables = Tables(spark, input_dir)
    labels = partition_and_sort_by_key(
        tables.scan("reviews").where(has_label()).select("review_id", "label")
    )
    daily_accuracy = daily_accuracy_table(spark, job_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Aggregate before the join to avoid skew from frequently requested reviews.
        day = F.to_date("answered_at").alias("day")
        counts = batch.groupBy("review_id", day, "endpoint", "prediction").count()
        with cached(counts.withColumnRenamed("count", "n")) as prediction_counts:
            n_correct = F.when(is_correct(), F.col("n")).otherwise(0).alias("n_correct")
            accuracy_counts = prediction_counts.join(labels, "review_id").select(
                "day", "endpoint", "n", n_correct
            )
            daily_accuracy.apply(accuracy_counts, batch_id)

    stream = extract_review_predictions(
        read_stream(tables, "endpoint_replies", job_dir)
    )
    with cached(labels):
        catch_up(deduplicate_stream(stream, "reply_id"), job_dir, merge_batch)
    return daily_accuracy.read()
