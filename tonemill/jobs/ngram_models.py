"""Jobs that train and apply the unigram and bigram classifier.

``settings`` override the hyperparameters of ``models.ngram.NgramRecipe``, such as ``epochs``,
``learning_rate``, ``width``, ``min_count``, ``ngram_length`` or ``early_stopping``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.labels import has_label, in_channel
from tonemill.functions.payloads import JSON_CONTENT_TYPE
from tonemill.jobs.reporting import (
    publish_predictions,
    publish_report,
    publish_request_scores,
)
from tonemill.models.ngram import (
    NGRAM_BAG,
    NgramClassifier,
    NgramRecipe,
    prepare_tokens,
)
from tonemill.operators import traffic
from tonemill.operators.holdouts import VALIDATION, hold_out_by_hash
from tonemill.operators.lexicon import stop_list
from tonemill.sources import lines
from tonemill.sources.tables import Tables
from tonemill.storage import resolve_output_dir


def ngram_bag_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Convert raw reviews to label lines, train and save an n-gram model, and score the test split.

    A tenth of the training reviews is held out for early stopping. Writes ``lines``, ``model``,
    ``history``, ``predictions`` and ``test_metrics``.
    """
    folder = resolve_output_dir(spark, output_dir, "ngram-bag")
    tables = Tables(spark, input_dir)
    recipe, stop_words = _load_recipe_and_stop_words(tables, settings)
    labelled_df = hold_out_by_hash(
        tables.train_reviews().where(has_label()), "review_id"
    )
    tokenized_df = prepare_tokens(labelled_df, stop_list(stop_words))
    lines.write_label_lines(tokenized_df, f"{folder}/lines", "channel")
    lines_df = lines.read_label_lines(spark, f"{folder}/lines", "channel")
    _train_with_early_stopping(recipe, lines_df, stop_words, folder)

    classifier = NgramClassifier.load(spark, f"{folder}/model")
    return publish_predictions(classifier.score(tables.test_reviews()), folder)


def ngram_early_stopping(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train from stored label lines until validation accuracy stops improving.

    Writes the best epoch's ``model`` and the training ``history``, and returns the history.
    """
    folder = resolve_output_dir(spark, output_dir, "ngram-early-stopping")
    tables = Tables(spark, input_dir)
    recipe, stop_words = _load_recipe_and_stop_words(tables, settings)
    valid_lines_df = lines.get_valid_label_lines(tables.spread("label_lines"))
    return _train_with_early_stopping(recipe, valid_lines_df, stop_words, folder)


def score_text_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train from stored label lines and classify the raw texts of JSON requests.

    Validation lines are excluded from training and scored along with the requests. Writes
    ``model``, ``scores`` and ``validation_metrics``.
    """
    folder = resolve_output_dir(spark, output_dir, "text-requests")
    tables = Tables(spark, input_dir)
    valid_lines_df = lines.get_valid_label_lines(tables.spread("label_lines"))
    recipe, stop_words = _load_recipe_and_stop_words(tables, settings)
    fit_result = recipe.fit(valid_lines_df.where(in_channel("train")))
    NgramClassifier(stop_words, fit_result.model).save(f"{folder}/model")

    classifier = NgramClassifier.load(spark, f"{folder}/model")
    instances_df = traffic.get_valid_instances(
        tables.spread("scoring_requests"), JSON_CONTENT_TYPE
    )
    requests_df = prepare_tokens(
        instances_df, stop_list(classifier.stop_words), text="instance"
    )
    validation_df = valid_lines_df.where(in_channel(VALIDATION))
    scoring_df = traffic.union_with_validation_rows(
        requests_df, validation_df, "line_id", "tokens"
    )
    return publish_request_scores(classifier.model.score(scoring_df), folder)


def _load_recipe_and_stop_words(
    tables: Tables, settings: dict
) -> tuple[NgramRecipe, DataFrame]:
    recipe = NGRAM_BAG.adjusted(**settings)
    return recipe, tables.stop_words(recipe.stop_list_name)


def _train_with_early_stopping(
    recipe: NgramRecipe, valid_lines_df: DataFrame, stop_words: DataFrame, folder: str
) -> DataFrame:
    fit_result = recipe.fit(
        *(valid_lines_df.where(in_channel(name)) for name in ("train", VALIDATION))
    )
    NgramClassifier(stop_words, fit_result.model).save(f"{folder}/model")
    return publish_report(
        fit_result.history(valid_lines_df.sparkSession), f"{folder}/history"
    )
