"""Document quality from a linear-chain conditional random field over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its unary score depends on its own features and those of the
adjacent lines, and a coupling weight rewards neighbours with the same label. Forward-backward
gives each line's marginal probability of being good, and the document's quality is the mean of
these probabilities, weighted by line length.

Labels exist only at the document level. For training, lines inherit their document's label and
documents are concatenated into longer chains. This exposes the CRF to transitions between good
and bad text, so it does not learn that all lines in a chain share a label.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    RaggedArray,
    TokenizedTexts,
    sizes_to_bounds,
    combine_hashes,
    map_text_chunks,
    concat_ranges,
    hash_windows,
)
from tonemill.llm.fitting import minimise, sigmoid
from tonemill.llm.rows import sample_labelled_docs
from tonemill.models.recipes import read_manifest, write_manifest
from tonemill.operators.ordering import take_ordered

# Each character class yields one feature, based on the fraction of the line it makes up.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`|~",
)

N_FEATURES = len(CHARACTER_CLASSES) + 7

_TRAINING_CHAIN_LINES = 32
_SCORES_SCHEMA = "doc_id bigint, score double, n_lines bigint, n_bad_lines bigint, line_scores array<double>"


@dataclass(frozen=True)
class LineQuality:
    """Line-level CRF model for scoring document quality.

    ``weights`` holds the feature weights for the previous, current and next line, followed by the
    bias and the coupling weight.

    Texts are split on line feeds, and lines without words are skipped. A null text or a text
    without words has no lines and scores 0. Texts are never truncated. Every row is scored,
    including duplicates and rows with a null id. Labels other than 0 and 1 are ignored; with no
    labels, every line scores 0.5. Empty input gives an empty result. Scores depend only on the
    text, so identical texts get the same score regardless of other columns.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8_000,
        max_lines: int = 150_000,
        l2_penalty: float = 0.3,
    ) -> LineQuality:
        """Fit the model to ``labels``, which has columns ``doc_id, quality``.

        Training uses at most ``max_examples`` documents and ``max_lines`` lines.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1))
        sample = sample_labelled_docs(docs, valid_labels, "quality", max_examples)
        sort_key = F.xxhash64("doc_id").alias("draw")
        sample = sample.select(sort_key, F.col("label").cast("int"), "text")
        lines = map_text_chunks(
            sample,
            _build_training_examples,
            "draw bigint, line int, label int, own array<double>",
        )
        examples = take_ordered(lines, max_lines, ["draw", "line"]).toArrow()

        line_features = (
            examples["own"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FEATURES)
        )
        chains = LinearChains(
            np.append(
                np.arange(0, len(line_features), _TRAINING_CHAIN_LINES),
                len(line_features),
            )
        )
        features = chains.with_neighbours(line_features)
        line_labels = examples["label"].to_numpy()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = chains.loss(features, line_labels, weights)
            return (
                loss + l2_penalty / 2 * weights @ weights,
                gradient + l2_penalty * weights,
            )

        return cls(minimise(objective, np.zeros(features.shape[1] + 1), tolerance=1e-6))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineQuality:
        return cls(np.array(read_manifest(spark, path)["weights"]))

    def save(self, spark: SparkSession, path: str) -> None:
        write_manifest(spark, path, "line_quality", weights=self.weights.tolist())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, n_lines, n_bad_lines`` and each line's probability of being good."""
        return map_text_chunks(
            docs.select(F.col("doc_id").cast("bigint"), "text"),
            self._score,
            _SCORES_SCHEMA,
        )

    def _score(self, chunk: pa.RecordBatch) -> dict:
        line_features, lengths = extract_line_features(chunk["text"])
        chains = LinearChains(lengths.bounds)
        unary_scores = chains.with_neighbours(line_features) @ self.weights[:-1]
        forward, backward = chains.beliefs(unary_scores, self.weights[-1])
        line_scores = RaggedArray(
            sigmoid(forward + backward - unary_scores), lengths.bounds
        )
        total_length = np.bincount(lengths.rows, lengths.values, len(lengths))
        weighted_sum = np.bincount(
            lengths.rows, lengths.values * line_scores.values, len(lengths)
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": weighted_sum / np.maximum(total_length, 1),
            "n_lines": line_scores.sizes,
            "n_bad_lines": line_scores.where(line_scores.values < 0.5).sizes,
            "line_scores": line_scores.to_arrow(),
        }


class LinearChains:
    """Concatenated binary-label chains. Beliefs and messages are log-odds of good versus bad."""

    def __init__(self, bounds: np.ndarray):
        sizes = np.diff(bounds)
        positions = concat_ranges(0, sizes)
        self._has_previous = positions > 0
        self._has_next = positions < np.repeat(sizes, sizes) - 1
        order = np.argsort(positions, kind="stable")
        # Line indices grouped by position: the second line of every chain, then the third, etc.
        self._steps = np.split(order, np.cumsum(np.bincount(positions)))[1:-1]

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Stack the previous, current and next line's features with a bias column.

        At either end of a chain, the line's own features replace those of the missing neighbour.
        """
        indices = np.arange(len(features))
        previous = features[indices - self._has_previous]
        following = features[indices + self._has_next]
        return np.column_stack([previous, features, following, np.ones(len(features))])

    def beliefs(
        self, unary_scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's forward and backward log-odds, both including its own unary score."""
        forward = unary_scores.copy()
        backward = unary_scores.copy()
        for indices in self._steps:
            forward[indices] += _message(forward[indices - 1], coupling)
        for indices in reversed(self._steps):
            backward[indices - 1] += _message(backward[indices], coupling)
        return forward, backward

    def loss(
        self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient."""
        unary_scores = features @ weights[:-1]
        coupling = weights[-1]
        forward, backward = self.beliefs(unary_scores, coupling)
        left = forward[self._has_next]
        right = backward[self._has_previous]
        log_partition = np.logaddexp(
            forward, np.where(self._has_next, coupling, 0)
        ).sum()
        n_agreements = np.sum(labels[self._has_next] == labels[self._has_previous])
        p_agreement = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        feature_gradient = (
            sigmoid(forward + backward - unary_scores) - labels
        ) @ features
        loss = log_partition - unary_scores @ labels - coupling * n_agreements
        return loss, np.append(feature_gradient, p_agreement.sum() - n_agreements)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return a feature row for each line that has words, and each text's line lengths in bytes."""
    words = TokenizedTexts.of(texts, lower=False)
    word_to_line = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    first_words = np.flatnonzero(np.diff(word_to_line, prepend=-1))
    n_words = np.diff(first_words, append=len(word_to_line))
    starts = words.starts[first_words]
    ends = words.ends[first_words + n_words - 1]
    word_bytes = words.ends - words.starts
    hashes = words.hashes.values
    n_bytes = np.add.reduceat(word_bytes, first_words)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_words, dtype=np.int64) / n_words

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[words.data]
    positions = np.flatnonzero(classes)
    class_counts = np.zeros((len(first_words), len(CHARACTER_CLASSES)))
    np.add.at(
        class_counts,
        (np.searchsorted(starts, positions, "right") - 1, classes[positions] - 1),
        1,
    )

    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[first_words] = False
    features = [
        np.sqrt(class_counts / n_bytes[:, None]),
        np.log(n_words) / 4 - 1,
        np.log(n_bytes / n_words / 5),
        word_fraction(word_bytes <= 3),
        word_fraction(repeats_previous),
        word_fraction(_starts_repeated_trigram(words.hashes)),
        np.isin(words.data[starts], list(string.ascii_lowercase.encode())),
        np.isin(words.data[ends - 1], list(b".!?\"'")),
    ]
    lengths = RaggedArray(
        ends - starts, np.searchsorted(first_words, words.hashes.bounds)
    )
    return np.column_stack(features), lengths


def _starts_repeated_trigram(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words that start a trigram occurring more than once in their text."""
    trigrams = hash_windows(words, 3)
    keys = combine_hashes(trigrams.rows.astype(np.uint64), trigrams.values)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[concat_ranges(words.bounds[:-1], trigrams.sizes)] = counts[inverse] > 1
    return is_repeated


def _message(belief: np.ndarray, coupling: float) -> np.ndarray:
    return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)


def _build_training_examples(chunk: pa.RecordBatch) -> dict:
    features, lengths = extract_line_features(chunk["text"])
    return {
        "draw": chunk["draw"].take(lengths.rows),
        "line": concat_ranges(0, lengths.sizes),
        "label": chunk["label"].take(lengths.rows),
        "own": RaggedArray(
            features.ravel(), sizes_to_bounds(np.full(len(features), N_FEATURES))
        ).to_arrow(),
    }
