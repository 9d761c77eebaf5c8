"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A document's sparse term features are mapped to a latent score, which ordered thresholds divide
into grades: ``P(grade is above the k-th) = sigmoid(score - threshold[k])``. The weights are shared
across all k.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import let, evaluate_once, tally
from tonemill.llm.fitting import minimise, sigmoid
from tonemill.llm.rows import sample_labelled_docs
from tonemill.llm.words import coalesce_text
from tonemill.models.recipes import read_manifest, write_manifest
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.ordering import with_row_index
from tonemill.storage import Workspace, stage, write_table

# Chi-squared critical value for p = 0.01 with one degree of freedom.
_MIN_G_STATISTIC = 6.63

# The L1 penalty is smoothed within this distance of zero to make it differentiable.
_PENALTY_SMOOTHING = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model that predicts a document's toxicity grade.

    ``weights[i]`` is the coefficient of the term with ``feature`` index i, and each threshold
    separates two adjacent grades.

    Null or empty text has no terms and a latent score of 0, and long text is never truncated.
    All rows are scored, including duplicates and rows with a null ID. Null grades are ignored in
    training. A model trained on a single grade always predicts it, and one trained on no grades
    predicts 0. A score exactly on a threshold gets the lower grade. Empty input produces empty
    output, and extra columns are ignored regardless of their names.
    """

    terms: DataFrame
    weights: Sequence[float]
    thresholds: Sequence[float]
    grades: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        penalty: float = 0.5,
    ) -> SeverityModel:
        """Fit on ``doc_id, grade`` labels, where 0 is non-toxic and higher integers are more severe.

        Samples at most ``max_examples`` labelled documents and uses every term that a G-test
        associates with toxicity as a feature. ``penalty`` is the L1 regularization strength, which
        shrinks uninformative weights towards zero.
        """
        with Workspace(docs.sparkSession) as workspace:
            sample = sample_labelled_docs(docs, labels, "grade", max_examples)
            sample = workspace.stage(
                sample.select("doc_id", "label", _terms("text").alias("terms"))
            )
            terms = stage(_select_discriminative_terms(sample))
            features_df = _with_features(sample, F.col("terms"), terms)
            examples = (
                features_df.select("doc_id", "label", "features")
                .toArrow()
                .sort_by("doc_id")
            )
        grades, ranks = np.unique(examples["label"].to_numpy(), return_inverse=True)
        features = examples["features"].combine_chunks()
        weights, thresholds = _fit(features, ranks, terms.count(), penalty)
        return cls(terms, weights.tolist(), thresholds.tolist(), grades.tolist() or [0])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SeverityModel:
        manifest = read_manifest(spark, path)
        terms = spark.read.schema("term string, feature int").parquet(f"{path}/terms")
        return cls(
            terms, manifest["weights"], manifest["thresholds"], manifest["grades"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.terms, f"{path}/terms")
        params = {"thresholds": self.thresholds, "grades": self.grades}
        write_manifest(spark, path, "severity", weights=self.weights, **params)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, expected_severity, grade, toxic, grade_probabilities`` per document.

        ``grade`` is the median of the predicted distribution, and ``toxic`` is ``grade > 0``.
        """
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        latent = F.aggregate(
            "features",
            F.lit(0.0),
            lambda acc, x: acc + weights[x["feature"]] * x["value"],
        )
        df = _with_features(docs.select("doc_id", "text"), _terms("text"), self.terms)
        df = df.select("doc_id", evaluate_once(latent).alias("latent"))

        tail_probs = [
            1 / (1 + F.exp(threshold - F.col("latent")))
            for threshold in self.thresholds
        ]
        grade_probs = [
            upper - lower
            for upper, lower in pairwise([F.lit(1.0), *tail_probs, F.lit(0.0)])
        ]
        expected = sum(grade * prob for grade, prob in zip(self.grades, grade_probs))
        rank = sum(
            (
                (F.col("latent") > threshold).cast("int")
                for threshold in self.thresholds
            ),
            F.lit(0),
        )
        grade = F.lit(list(self.grades))[rank]
        return df.select(
            "doc_id",
            expected.alias("expected_severity"),
            grade.alias("grade"),
            (grade > 0).alias("toxic"),
            F.array(*grade_probs).alias("grade_probabilities"),
        )


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``ranks`` and its score and threshold gradients."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    logit_below = edges[ranks] - scores
    logit_above = scores - edges[ranks + 1]
    exp_neg_gap = np.exp(logit_below + logit_above)
    loss = (
        np.logaddexp(0, logit_below)
        + np.logaddexp(0, logit_above)
        - np.log1p(-exp_neg_gap)
    )
    grad_lower = sigmoid(logit_below) + exp_neg_gap / (1 - exp_neg_gap)
    grad_upper = -sigmoid(logit_above) - exp_neg_gap / (1 - exp_neg_gap)
    grad_edges = np.bincount(
        np.append(ranks, ranks + 1), np.append(grad_lower, grad_upper), len(edges)
    )
    return loss.sum(), -grad_lower - grad_upper, grad_edges[1:-1]


def _fit(
    examples: pa.ListArray, ranks: np.ndarray, n_terms: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    n_thresholds = ranks.max(initial=0)
    if n_thresholds == 0:
        return np.zeros(n_terms), np.zeros(0)
    row_idx = examples.value_parent_indices().to_numpy()
    feature_idx, values = (column.to_numpy() for column in examples.flatten().flatten())

    def to_thresholds(steps: np.ndarray) -> np.ndarray:
        """Add positive softplus increments to the first threshold, keeping the thresholds ordered."""
        return np.cumsum([steps[0], *np.logaddexp(0, steps[1:]) + 1e-9])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, steps = np.split(params, [n_terms])
        scores = np.bincount(row_idx, weights[feature_idx] * values, len(ranks))
        loss, grad_scores, grad_thresholds = cumulative_link_loss(
            scores, to_thresholds(steps), ranks
        )
        smooth_abs = np.hypot(weights, _PENALTY_SMOOTHING)
        grad_weights = np.bincount(feature_idx, grad_scores[row_idx] * values, n_terms)
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *sigmoid(steps[1:])]
        gradient = np.concatenate(
            [grad_weights + penalty * weights / smooth_abs, grad_steps]
        )
        return loss + penalty * smooth_abs.sum(), gradient

    solution = minimise(objective, np.zeros(n_terms + n_thresholds), max_steps=400)
    return solution[:n_terms], to_thresholds(solution[n_terms:])


def _terms(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(coalesce_text(text_col)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _with_features(df: DataFrame, words: Column, terms: DataFrame) -> DataFrame:
    """Add ``features``, an array of ``feature, value`` structs for the known terms in each row.

    Values are sublinear term frequencies divided by the square root of the number of distinct
    known terms, so the first toxic terms affect the score most.
    """

    def weight_counts(counts: Column) -> Column:
        def to_feature(count: Column) -> Column:
            value = (1 + F.log(count["n"])) / F.sqrt(F.size(counts))
            return F.struct(count["item"].alias("feature"), value.alias("value"))

        return F.transform(counts, to_feature)

    encoded = Lexicon(terms, "term", "feature").translate(df, words, "features")
    return encoded.withColumn(
        "features", let(tally(F.array_compact("features")), weight_counts)
    )


def _select_discriminative_terms(sample: DataFrame) -> DataFrame:
    """Return ``term, feature`` for terms overrepresented in toxic documents, using a G-test."""
    is_toxic = F.col("label") > 0
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(is_toxic)).first()
    toxic_rate = n_toxic / max(n_docs, 1)
    doc_freqs = sample.select(
        "label", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs = doc_freqs.groupBy("term").agg(
        F.count("*").alias("n"), F.count_if(is_toxic).alias("k")
    )
    n, k = F.col("n"), F.col("k")
    cells = [
        (k, n * toxic_rate),
        (n - k, n * (1 - toxic_rate)),
        (n_toxic - k, (n_docs - n) * toxic_rate),
        (n_docs - n_toxic - n + k, (n_docs - n) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    candidates = doc_freqs.where((k >= 2) & (k > n * toxic_rate)).withColumn(
        "evidence", g_statistic
    )
    significant = candidates.where(F.col("evidence") >= _MIN_G_STATISTIC)
    indexed = with_row_index(significant, "feature", [F.desc("evidence"), "term"])
    return indexed.select("term", F.col("feature").cast("int"))
