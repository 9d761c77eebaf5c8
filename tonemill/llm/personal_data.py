"""Detect and redact PII using weak supervision (Ratner et al., 2016).

No manual labels are required. Regex, gazetteer and context labelers vote on candidate spans across
the corpus. Expectation-maximisation estimates each labeler's accuracy from their agreement, and
the resulting soft labels train a span classifier.

Text is processed only with DataFrame expressions. Both models are fitted on candidate counts
grouped by kind, votes and shapes, and any corpus has fewer than 70,000 such patterns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import let, evaluate_once, prefix_scan
from tonemill.llm.fitting import minimise, sigmoid
from tonemill.llm.rows import packed, unpack_row
from tonemill.llm.span_labelers import (
    ENTITY_TYPES,
    LABELER_PRIORS,
    SHAPE_PATTERNS,
    find_candidate_spans,
)
from tonemill.llm.words import coalesce_text
from tonemill.models.recipes import read_manifest, write_manifest

# Weight of the prior accuracies, as a pseudo-count of votes.
_PRIOR_VOTES = 50

_PAGE_CHARACTERS = 2048


@dataclass(frozen=True)
class PiiDetector:
    """PII span detector with labeler ``reliabilities`` and classifier ``weights``.

    The weights are ordered by feature group: kinds, votes, shapes. Valid email addresses, IP
    addresses, card numbers and international phone numbers are always detected. The classifier adds
    other spans with a probability of at least ``threshold``, unless they are nested in a span that
    was already detected.

    Null or empty text has no spans and is left unchanged; long text is never truncated. Every row
    is scanned, including duplicates and rows with a null id. A corpus with no candidates retains
    the prior reliabilities, and empty input gives an empty result. When spans share a start offset,
    the longest determines the placeholder, with ties broken by ``ENTITY_TYPES`` order. Other
    columns are ignored, regardless of their names.
    """

    reliabilities: Mapping[str, float]
    weights: Sequence[float]
    threshold: float

    @classmethod
    def fit(
        cls, docs: DataFrame, threshold: float = 0.6, penalty: float = 1.0
    ) -> PiiDetector:
        candidates = docs.select(F.inline(find_candidate_spans(coalesce_text("text"))))
        patterns = sorted(
            candidates.groupBy("kind", "votes", "shapes").count().collect()
        )
        counts = np.array([pattern["count"] for pattern in patterns], float)
        kinds = np.eye(len(ENTITY_TYPES))[[pattern.kind for pattern in patterns]]
        votes = np.reshape(
            [pattern.votes for pattern in patterns], (-1, len(LABELER_PRIORS))
        )
        shapes = np.reshape(
            [pattern.shapes for pattern in patterns], (-1, len(SHAPE_PATTERNS))
        )

        accuracies = estimate_reliabilities(
            votes, counts, np.array(list(LABELER_PRIORS.values()))
        )
        vote_weights = _log_odds(accuracies)
        prior = np.concatenate(
            [np.zeros(len(ENTITY_TYPES)), vote_weights, np.zeros(len(SHAPE_PATTERNS))]
        )
        features = np.hstack([kinds, votes, shapes])
        # Candidates with no votes are unlabelled; the classifier generalises by kind and shape.
        labelled_counts = counts * votes.any(axis=1)
        weights = _fit_classifier(
            features, sigmoid(votes @ vote_weights), labelled_counts, prior, penalty
        )
        return cls(
            dict(zip(LABELER_PRIORS, accuracies.tolist())), weights.tolist(), threshold
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        return cls(**read_manifest(spark, path)["model"])

    def save(self, spark: SparkSession, path: str) -> None:
        write_manifest(spark, path, "personal_data", model=asdict(self))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and its detected ``spans``, sorted by start offset.

        Each span has the fields ``kind, start, end, certain, probability``.
        """
        return docs.select(
            "doc_id", evaluate_once(self._spans(coalesce_text("text"))).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span, or run of overlapping spans, with a placeholder like ``[EMAIL]``."""
        text = F.col("text")
        redacted = let(
            self._spans(coalesce_text(text)), lambda spans: _redact_spans(text, spans)
        )
        rows = docs.select(packed(), evaluate_once(redacted).alias("redacted"))
        return unpack_row(
            rows.select(F.col("row").withField("text", F.col("redacted")).alias("row"))
        )

    def _spans(self, text: Column) -> Column:
        def score_span(span: Column) -> Column:
            certain = F.lit([kind.certain for kind in ENTITY_TYPES])[span["kind"]]
            is_valid = (span["votes"][0] == 1).cast("double")
            probability = F.when(certain, is_valid).otherwise(self._probability(span))
            return F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                span["kind"].alias("kind"),
                certain.alias("certain"),
                probability.alias("probability"),
            )

        def to_output_span(span: Column) -> Column:
            return F.struct(
                F.lit([kind.name for kind in ENTITY_TYPES])[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                (-span["longest_first"]).alias("end"),
                span["certain"].alias("certain"),
                span["probability"].alias("probability"),
            )

        spans = F.transform(find_candidate_spans(text), score_span)
        accepted = F.filter(spans, lambda span: span["probability"] >= self.threshold)
        return let(
            F.transform(F.sort_array(accepted), to_output_span), _drop_nested_spans
        )

    def _probability(self, span: Column) -> Column:
        kind_weights = self.weights[: len(ENTITY_TYPES)]
        feature_weights = self.weights[len(ENTITY_TYPES) :]
        features = F.concat(span["votes"], span["shapes"].cast("array<int>"))
        terms = F.zip_with(
            features, F.lit(feature_weights), lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms, F.lit(kind_weights)[span["kind"]], lambda acc, term: acc + term
        )
        return 1 / (1 + F.exp(-logit))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and counts."""
    # Single-vote patterns carry no agreement information and would only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = priors
    for _ in range(1000):
        pii_prob = sigmoid(votes @ _log_odds(accuracies))[:, None]
        n_correct = counts @ (pii_prob * (votes > 0) + (1 - pii_prob) * (votes < 0))
        previous = accuracies
        accuracies = (n_correct + _PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Clip so that a labeler's weight can reach zero but is never negative or infinite.
        accuracies = accuracies.clip(0.5, 0.999)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def _fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularisation towards ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior
        loss = (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * delta @ delta
        )
        return loss, (counts * (sigmoid(logits) - targets)) @ features + penalty * delta

    return minimise(objective, np.zeros(len(prior)))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    return let(_running_max_end(spans), filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    def join_segments(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = _paged_substring(pages, max_ends[i], span["start"])
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= max_ends[i], F.concat(gap, placeholder))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    paged_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
    redacted = let(
        paged_text,
        lambda pages: let(_running_max_end(spans), partial(join_segments, pages)),
    )
    return F.when(F.size(spans) == 0, text).otherwise(redacted)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text that has been split into fixed-size pages.

    Spark locates a code point by scanning from the start of the string, so extracting many
    substrings from the full text would take quadratic time.
    """
    first, last = (
        F.floor(offset / _PAGE_CHARACTERS).cast("int") for offset in (start, end)
    )
    page_text = F.array_join(F.slice(pages, first + 1, last - first + 1), "")
    return F.substring(page_text, start % _PAGE_CHARACTERS + 1, end - start)
