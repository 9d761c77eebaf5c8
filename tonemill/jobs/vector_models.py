"""Jobs that train and apply the classifiers over count and TF-IDF vectors.

``settings`` override a job's model configuration in ``models.vector_classifiers``, for example
``vocabulary_size``, ``min_documents``, ``weighting``, ``penalty`` or ``max_iterations``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import has_label, in_channel
from tonemill.jobs.reporting import (
    publish_predictions,
    publish_report,
    publish_request_scores,
)
from tonemill.models.classifiers import fit_classifier
from tonemill.models.term_model import extreme_weights
from tonemill.models.vector_classifiers import (
    CONVERGED_RIDGE,
    LINEAR_TFIDF,
    LOGISTIC_COUNTS,
    PERCEPTRON_TFIDF,
    RIDGE,
    TextClassifier,
    as_vectors,
    score_vectors,
    steepest_ridge_slope,
)
from tonemill.operators import metrics, traffic
from tonemill.operators.holdouts import VALIDATION, hold_out_by_hash
from tonemill.parallel import run_concurrently
from tonemill.plans.features import fit_training_featurizer
from tonemill.sources import lines
from tonemill.sources.tables import Tables
from tonemill.storage import Workspace, resolve_output_dir, write_table

GRADIENT_TOLERANCE = 1e-7


def logistic_counts_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train unregularised logistic regression on word counts and score the test reviews.

    Writes ``model``, ``predictions``, ``test_metrics``, ``term_weights`` and ``telling_terms``.
    """
    output_path = resolve_output_dir(spark, output_dir, "logistic-counts")
    tables = Tables(spark, input_dir)
    config = LOGISTIC_COUNTS.adjusted(**settings)
    classifier = fit_classifier(config, tables, tables.train_reviews())
    publish_term_weights(classifier.term_weights(spark), output_path)
    return publish_classifier(classifier, tables.test_reviews(), output_path)


def perceptron_tfidf_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train a multilayer perceptron on TF-IDF features and score the test reviews.

    Writes ``model``, ``predictions`` and ``test_metrics``, whose ``hard_label_auc`` is the ROC AUC
    of the 0/1 predictions.
    """
    output_path = resolve_output_dir(spark, output_dir, "perceptron-tfidf")
    tables = Tables(spark, input_dir)
    config = PERCEPTRON_TFIDF.adjusted(**settings)
    classifier = fit_classifier(config, tables, tables.train_reviews())
    return publish_classifier(classifier, tables.test_reviews(), output_path)


def linear_tfidf_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train a linear classifier from L2-normalised TF-IDF files and score the test reviews.

    Holds out 10% of the training reviews for validation. Writes ``features``, ``model``,
    ``validation_metrics``, ``predictions`` and ``test_metrics``.
    """
    output_path = resolve_output_dir(spark, output_dir, "linear-tfidf")
    tables = Tables(spark, input_dir)
    config = LINEAR_TFIDF.adjusted(**settings)
    featurizer = fit_training_featurizer(tables, config.features)
    labelled_df = tables.train_reviews().where(has_label())
    labelled_df = hold_out_by_hash(labelled_df, "review_id", config.validation_percent)
    lines.write_feature_lines(
        featurizer.vectors(labelled_df), f"{output_path}/features", "channel"
    )

    features_df = lines.read_feature_lines(
        spark, f"{output_path}/features", "channel", featurizer.width
    )
    vectors_df = as_vectors(features_df)
    model = config.learner(vectors_df.where(in_channel("train")))
    TextClassifier(featurizer, model).save(f"{output_path}/model")
    validation_scores_df = score_vectors(
        model, vectors_df.where(in_channel(VALIDATION))
    )
    publish_report(
        metrics.summary(validation_scores_df), f"{output_path}/validation_metrics"
    )

    classifier = TextClassifier.load(spark, f"{output_path}/model")
    return publish_predictions(classifier.score(tables.test_reviews()), output_path)


def score_vector_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train the linear classifier on precomputed feature rows and classify CSV requests.

    Rows and requests whose vectors are not exactly 500 finite values are dropped. The validation
    rows are also scored. Writes ``model``, ``scores`` and ``validation_metrics``.
    """
    output_path = resolve_output_dir(spark, output_dir, "vector-requests")
    tables = Tables(spark, input_dir)
    vectors_df = as_vectors(
        lines.get_valid_feature_lines(tables.spread("feature_rows"))
    )
    learner = replace(RIDGE, **settings)
    learner(vectors_df.where(in_channel("train"))).write().overwrite().save(
        f"{output_path}/model"
    )

    model = LogisticRegressionModel.load(f"{output_path}/model")
    requests_df = traffic.vector_requests(tables.spread("scoring_requests"))
    instances = F.posexplode("vectors").alias("pos", "features")
    instances_df = as_vectors(requests_df.select("request_id", instances))
    validation_df = vectors_df.where(in_channel(VALIDATION))
    unscored_df = traffic.union_with_validation_rows(
        instances_df, validation_df, "row_id", "features"
    )
    return publish_request_scores(score_vectors(model, unscored_df), output_path)


def linear_converged_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the linear classifier to convergence and score every valid feature row.

    The loss has a unique minimum, so scores are reproducible on any cluster. Writes ``scores`` and
    ``convergence``, which is based on the final gradient. If the training rows do not contain both
    classes, there is no minimum and no rows are scored.
    """
    output_path = resolve_output_dir(spark, output_dir, "linear-converged")
    valid_df = lines.get_valid_feature_lines(
        Tables(spark, input_dir).spread("feature_rows")
    )
    with Workspace(spark) as workspace:
        return _fit_to_convergence(workspace.stage(valid_df), output_path)


def publish_classifier(
    classifier: TextClassifier, test_df: DataFrame, output_path: str
) -> DataFrame:
    """Write ``model``, along with its ``predictions`` and ``test_metrics`` on the test reviews."""
    save_model = partial(classifier.save, f"{output_path}/model")
    write_predictions = partial(
        publish_predictions, classifier.score(test_df), output_path
    )
    return run_concurrently(test_df.sparkSession, [write_predictions, save_model])[0]


def publish_term_weights(weights_df: DataFrame, output_path: str) -> None:
    """Write all ``term_weights`` in the format ``TermModel`` reads, plus ``telling_terms``.

    ``telling_terms`` holds the ten lowest and ten highest weights, and the count of zero weights.
    """
    stored_df = write_table(weights_df, f"{output_path}/term_weights")
    publish_report(extreme_weights(stored_df), f"{output_path}/telling_terms")


def _fit_to_convergence(valid_df: DataFrame, output_path: str) -> DataFrame:
    train_df = as_vectors(valid_df.where(in_channel("train")))
    if train_df.select("label").distinct().count() == 2:
        model = CONVERGED_RIDGE(train_df)
        iterations = model.summary.totalIterations
        max_gradient = steepest_ridge_slope(model, train_df)
        scored_df = score_vectors(model, as_vectors(valid_df))
    else:
        iterations, max_gradient = 0, float("inf")
        scored_df = valid_df.limit(0).withColumn("score", F.lit(None).cast("double"))

    convergence_df = valid_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(iterations).alias("iterations"),
        F.lit(max_gradient).alias("steepest_slope"),
        F.lit(max_gradient < GRADIENT_TOLERANCE).alias("converged"),
    )
    publish_report(convergence_df, f"{output_path}/convergence")
    return write_table(
        scored_df.select("row_id", "channel", "label", "score"), f"{output_path}/scores"
    )
