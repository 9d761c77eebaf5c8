"""Jobs that apply saved models and featurizers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.payloads import JSON_CONTENT_TYPE
from tonemill.models.featurizer import TFIDF, Featurizer
from tonemill.models.term_model import TermModel
from tonemill.operators import traffic
from tonemill.plans.features import fit_training_featurizer
from tonemill.sources.tables import Tables
from tonemill.storage import resolve_output_dir, write_table

logger = logging.getLogger(__name__)


def score_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved linear model to every review and write the result as ``scores``."""
    folder = resolve_output_dir(spark, output_dir, "review-scores")
    tables = Tables(spark, input_dir)
    reviews_df = tables.spread("reviews").select("review_id", "text")
    return write_table(
        TermModel(tables.scan("saved_model")).score(reviews_df), f"{folder}/scores"
    )


def answer_text_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid JSON request with the saved linear model, as an inference endpoint would.

    Writes one JSON response body per request as ``replies`` and returns the parsed responses.
    """
    folder = resolve_output_dir(spark, output_dir, "replies")
    tables = Tables(spark, input_dir)
    instances_df = traffic.get_valid_instances(
        tables.spread("scoring_requests"), JSON_CONTENT_TYPE
    )
    scored_df = TermModel(tables.scan("saved_model")).score(
        instances_df, text="instance"
    )
    return traffic.parse_replies(
        write_table(traffic.encode_replies(scored_df), f"{folder}/replies")
    )


def saved_features_on_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a TF-IDF featurizer, save it as ``featurizer``, and apply it to request texts.

    Requests are transformed with the reloaded featurizer, as they would be in a downstream job.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'request-features')}/featurizer"
    tables = Tables(spark, input_dir)
    fit_training_featurizer(tables, TFIDF).save(path)

    featurizer = Featurizer.load(spark, path)
    logger.info(
        "%s: %d terms, width %d", path, len(featurizer.vocabulary), featurizer.width
    )
    instances_df = traffic.get_valid_instances(
        tables.spread("scoring_requests"), JSON_CONTENT_TYPE
    )
    entries_df = featurizer.entries(instances_df, text="instance")
    return entries_df.select("request_id", "pos", "term", "n", "value")
