"""Parse scoring requests and replies, and score reviews with the saved linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label
from tonemill.models.term_model import TermModel, extreme_weights
from tonemill.operators import metrics, traffic
from tonemill.sources.tables import Tables


def scoring_requests_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse requests into one row per instance, or one error status row per invalid request."""
    requests = Tables(spark, input_dir).spread("scoring_requests")
    return traffic.parse_requests(requests.drop("sent_at").distinct())


def endpoint_replies_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse logged replies into one row per prediction, or a placeholder row if there are none."""
    replies = Tables(spark, input_dir).spread("endpoint_replies")
    entries = traffic.parse_replies(
        replies.select("reply_id", "endpoint", "body")
    ).distinct()
    return entries.select("reply_id", "pos", "endpoint", "prediction", "score")


def top_weighted_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the saved model's ten lowest- and highest-weighted terms and its zero-weight count."""
    return extreme_weights(Tables(spark, input_dir).scan("saved_model"))


def explain_review_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each review's top ten terms by absolute contribution to the saved model's score."""
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").select("review_id", "text")
    return TermModel(tables.scan("saved_model")).explain(reviews)


def film_score_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the saved model's predictions per film, with accuracy on the labelled reviews."""
    tables = Tables(spark, input_dir)
    reviews = tables.spread("reviews").where(F.isnotnull("film_id"))
    scored = TermModel(tables.scan("saved_model")).score(
        reviews.select("film_id", "label", "text")
    )
    return scored.groupBy("film_id").agg(
        F.count("*").alias("n_reviews"),
        F.sum("prediction").alias("n_predicted_positive"),
        F.avg("score").alias("mean_score"),
        F.count_if(has_label()).alias("n_labelled"),
        metrics.accuracy().alias("accuracy"),
    )
