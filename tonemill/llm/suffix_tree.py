"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model over the full vocabulary. A context of preceding words becomes a state
only if it is frequent and its next-token distribution diverges from that of its suffix. Each token
is scored by the longest state that is a suffix of its history.

Counts and states are stored in partitioned tables, so the tree scales with the corpus. Scoring
broadcasts the most frequent n-grams and joins only the rest, which keeps hot keys out of the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill import settings
from tonemill.llm.batches import (
    RaggedArray,
    TokenizedTexts,
    sizes_to_bounds,
    combine_hashes,
    map_text_chunks,
    to_signed,
)
from tonemill.llm.key_filter import BloomFilter
from tonemill.models.recipes import read_manifest, write_manifest
from tonemill.storage import Workspace, stage, write_table

_END_TOKEN = 0

# The end token is never a context, so its key can be reused for the empty context.
_ROOT_KEY = _END_TOKEN

_COUNTING_CHUNK_BYTES = 2 << 20
_TOKENS_PER_BUCKET = 250_000
_TOKENS_PER_SALT = 50_000
_BROADCAST_ENTRY_BYTES = 32
_COUNTS_SCHEMA = "key bigint, n bigint"
_PACKED_COUNTS_SCHEMA = "bucket bigint, contexts binary, tokens binary, n binary"
_FOLLOWERS_SCHEMA = "key bigint, context bigint, token bigint, n bigint"
_SEQUENCES_SCHEMA = "key bigint, n bigint, is_word boolean, gain double"
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, over_unseen double, gain double, "
    "rare array<bigint>"
)


@dataclass(frozen=True)
class LevelStats:
    """Counts of frequent followers (context, next-token pairs) and states at one context length."""

    n_followers: int
    n_states: int


@dataclass(frozen=True)
class SuffixTree:
    """A variable-order Markov language model over ASCII-lowercased words plus an end token.

    ``sequences`` contains every word, every state and every frequent follower of a state. Its
    ``gain`` column is the change in a text's log10 probability per occurrence, relative to the
    root model.

    Null or empty text yields only the end token, and long text is never truncated. All rows are
    used in training and scored, including duplicates and rows with a null ID. Unseen words share
    one out-of-vocabulary entry, so a tree fitted on no data returns probability 1. A context whose
    divergence exactly equals its penalty is pruned. Empty input produces empty output, and extra
    columns are ignored regardless of their names.
    """

    sequences: DataFrame
    train_tokens: int
    pseudo_count: float
    root_mass: float
    levels: Sequence[LevelStats]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = 3,
        min_count: int = 3,
        divergence: float = 1.0,
        smoothing: float = 20.0,
        pseudo_count: float = 0.1,
    ) -> SuffixTree:
        """Fit on all of ``docs``, with one pass for the vocabulary and one per context depth.

        An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
        A context is kept if its count times its Kullback-Leibler divergence from its suffix
        exceeds ``divergence`` times the Bayesian information criterion penalty for its followers.
        Each state adds ``smoothing`` pseudo-counts distributed according to its suffix, and the
        root adds ``pseudo_count`` to every word count.
        """
        texts, n = docs.select("text"), F.col("n")
        with Workspace(docs.sparkSession) as workspace:
            vocabulary = workspace.stage(_count_words(texts))
            n_tokens, vocab_size = vocabulary.agg(
                F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
            ).first()
            root_mass = n_tokens + pseudo_count * (vocab_size + 1)
            bic_penalty = divergence * math.log(max(n_tokens, 1)) / 2
            lower_order = vocabulary.where(n >= min_count).withColumns(
                {
                    "context": F.lit(_ROOT_KEY).cast("bigint"),
                    "suffix": F.lit(_ROOT_KEY).cast("bigint"),
                    "token": F.col("key"),
                    "share": n / max(n_tokens, 1),
                    "chance": (n + pseudo_count) / root_mass,
                }
            )
            counter = _BucketedCounter.of(vocabulary, n_tokens)
            levels = []
            gains = []
            for length in range(2, max_depth + 2):
                counts = workspace.stage(counter.followers(texts, length, min_count))
                followers = workspace.stage(_with_suffix_stats(counts, lower_order))
                workspace.discard(counts)
                states = workspace.stage(
                    _select_states(followers, bic_penalty, smoothing)
                )
                lower_order = workspace.stage(
                    _smooth_probabilities(followers, states, smoothing)
                )
                workspace.discard(followers)
                gains.append(lower_order.select("key", "n", "gain").dropna())
                gains.append(
                    states.select("context", "total", "escape").toDF("key", "n", "gain")
                )
                levels.append(LevelStats(lower_order.count(), states.count()))
                if not levels[-1].n_followers:
                    break
            return cls(
                stage(_merge_gains(vocabulary, gains)),
                n_tokens,
                pseudo_count,
                root_mass,
                levels,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixTree:
        manifest = read_manifest(spark, path)
        sequences = spark.read.schema(_SEQUENCES_SCHEMA).parquet(f"{path}/sequences")
        return cls(
            sequences,
            levels=[LevelStats(**level) for level in manifest["levels"]],
            **manifest["root"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.sequences, f"{path}/sequences")
        root = {
            name: getattr(self, name)
            for name in ("train_tokens", "pseudo_count", "root_mass")
        }
        write_manifest(
            spark, path, "suffix_tree", root=root, levels=[*map(asdict, self.levels)]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known`` and the log10 probabilities ``root_score, score``."""
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        over_unseen = F.when(
            F.col("is_word"), F.log10(1 + F.col("n") / self.pseudo_count)
        )
        sequences = self.sequences.withColumn("over_unseen", over_unseen.otherwise(0.0))
        score_fn = partial(
            _score_chunk, _BroadcastModel.of(sequences), len(self.levels) + 1
        )
        with Workspace(docs.sparkSession) as workspace:
            partial_scores = map_text_chunks(texts, score_fn, _PARTIAL_SCORES_SCHEMA)
            partial_scores = workspace.stage(
                partial_scores.withColumn("row", F.monotonically_increasing_id())
            )
            # Force a sort-merge join: the stored size of the arrays is a poor estimate of their
            # exploded size, so Spark must not broadcast them.
            rare_scores = (
                partial_scores.select("row", F.explode("rare").alias("key"))
                .join(sequences.hint("merge"), "key")
                .groupBy("row")
                .agg(
                    F.count_if("is_word").alias("rare_known"),
                    F.sum("over_unseen").alias("rare_over_unseen"),
                    F.sum("gain").alias("rare_gain"),
                )
            )
            oov_baseline = F.col("n_tokens") * math.log10(
                self.pseudo_count / self.root_mass
            )
            root_score = oov_baseline + F.col("over_unseen") + F.col("rare_over_unseen")
            joined = partial_scores.join(rare_scores, "row", "left").fillna(
                0, rare_scores.columns
            )
            scores = joined.select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.col("rare_known")).alias("n_known"),
                root_score.alias("root_score"),
                (root_score + F.col("gain") + F.col("rare_gain")).alias("score"),
            )
            return stage(scores)


def _tokens(chunk: pa.RecordBatch) -> RaggedArray:
    words = TokenizedTexts.of(chunk["text"]).hashes
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], _END_TOKEN),
        sizes_to_bounds(words.sizes + 1),
    )


def _iter_ngram_keys(
    tokens: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-grams ending at each token, for each length from 1 to ``max_length``.

    Each item holds a mask of the n-grams that lie within one document, the context keys and the
    n-gram keys.
    """
    is_valid = np.ones(len(tokens), bool)
    keys = tokens
    yield is_valid, np.full_like(tokens, _ROOT_KEY), keys
    for _ in range(1, max_length):
        is_valid = np.roll(is_valid & (tokens != _END_TOKEN), 1)
        contexts = np.roll(keys, 1)
        keys = combine_hashes(contexts, tokens)
        yield is_valid, contexts, keys


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ["key", "n"],
                np.unique(to_signed(_tokens(chunk).values), return_counts=True),
            )
        )

    partial_counts = map_text_chunks(
        texts, count_chunk, _COUNTS_SCHEMA, _COUNTING_CHUNK_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class _BucketedCounter:
    """Counts n-grams in evenly sized hash buckets, whose number scales with the corpus.

    Most n-grams occur once, so shuffling one row for each would cost more than the counting
    itself. They are shuffled as packed binary columns instead, sorted by last token so that the
    token column compresses well. N-grams ending in a hot token are salted across as many buckets
    as needed to avoid skew.
    """

    n_buckets: int
    hot_tokens: pd.Index
    n_salts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_tokens: int) -> _BucketedCounter:
        hot_counts = vocabulary.where(F.col("n") >= _TOKENS_PER_SALT).toArrow()
        # The last entry is the default for all other tokens, for which get_indexer returns -1.
        n_salts = np.append(
            hot_counts["n"].to_numpy() // _TOKENS_PER_SALT + 1, 1
        ).astype(np.uint64)
        return cls(
            n_tokens // _TOKENS_PER_BUCKET + 1,
            pd.Index(hot_counts["key"].to_numpy()),
            n_salts,
        )

    def followers(self, texts: DataFrame, length: int, min_count: int) -> DataFrame:
        """Return ``key, context, token, n`` for all frequent n-grams of the given length."""

        def count_bucket(bucket: pa.Table) -> pa.Table:
            contexts, tokens, counts = (
                np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
                for name, dtype in [
                    ("contexts", np.uint64),
                    ("tokens", np.uint64),
                    ("n", np.uint32),
                ]
            )
            keys = combine_hashes(contexts, tokens)
            order = np.argsort(keys)
            starts = _run_starts(keys[order])
            counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
            is_frequent = counts >= min_count
            columns = [
                to_signed(values[order[starts[is_frequent]]])
                for values in (keys, contexts, tokens)
            ]
            return pa.table(
                [*columns, counts[is_frequent]], ["key", "context", "token", "n"]
            )

        packed_counts = map_text_chunks(
            texts,
            partial(self._pack, length),
            _PACKED_COUNTS_SCHEMA,
            _COUNTING_CHUNK_BYTES,
        )
        return packed_counts.groupBy("bucket").applyInArrow(
            count_bucket, _FOLLOWERS_SCHEMA
        )

    def _pack(self, length: int, chunk: pa.RecordBatch) -> dict:
        tokens = _tokens(chunk).values
        *_, (is_valid, contexts, keys) = _iter_ngram_keys(tokens, length)
        keys = keys[is_valid]
        contexts = contexts[is_valid]
        tokens = tokens[is_valid]
        salts = keys % self.n_salts[self.hot_tokens.get_indexer(to_signed(tokens))]
        salted_hashes = combine_hashes(salts, tokens) >> 32
        order = np.argsort((salted_hashes << 32) | (keys >> 32))
        starts = _run_starts(keys[order])
        unique_idx = order[starts]
        counts = np.diff(starts, append=len(order)).astype(np.uint32)
        buckets = (salted_hashes[unique_idx] * self.n_buckets) >> 32
        bucket_starts = _run_starts(buckets)
        bounds = list(pairwise([*bucket_starts.tolist(), len(buckets)]))
        columns = {
            "contexts": contexts[unique_idx],
            "tokens": tokens[unique_idx],
            "n": counts,
        }
        return {"bucket": to_signed(buckets[bucket_starts])} | {
            name: [values[start:end].tobytes() for start, end in bounds]
            for name, values in columns.items()
        }


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _with_suffix_stats(counts: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each context's ``total`` count and the token's probabilities under the context's suffix.

    ``expected`` is the empirical probability and ``inherited`` is the smoothed one.
    """
    contexts = lower_order.select("key", "n", "suffix").toDF(
        "context", "total", "shorter_context"
    )
    suffixes = lower_order.select("context", "token", "key", "share", "chance").toDF(
        "shorter_context", "token", "suffix", "expected", "inherited"
    )
    joined = counts.join(contexts, "context").join(
        suffixes, ["shorter_context", "token"]
    )
    return joined.drop("shorter_context").withColumn(
        "share", F.col("n") / F.col("total")
    )


def _select_states(
    followers: DataFrame, bic_penalty: float, smoothing: float
) -> DataFrame:
    """Return ``context, total, escape`` for the contexts that pass the divergence test.

    ``escape`` is the log10 backoff weight. A context's infrequent followers are pooled into one
    class whose probability mass is distributed according to the suffix, so each state's
    probabilities sum to 1.
    """
    n = F.col("n")
    total = F.col("total")
    n_others = F.col("n_others")
    epsilon = F.lit(float(np.finfo(float).eps))
    contexts = followers.groupBy("context", "total").agg(
        F.count("*").alias("n_listed"),
        F.sum(n * F.log(F.col("share") / F.col("expected"))).alias("evidence"),
        (total - F.sum(n)).alias("n_others"),
        F.greatest(1 - F.sum("expected"), epsilon).alias("others_expected"),
        F.greatest(1 - F.sum("inherited"), epsilon).alias("others_inherited"),
    )
    others_log_ratio = F.log(
        F.greatest(n_others, F.lit(1)) / total / F.col("others_expected")
    )
    is_state = F.col("evidence") + n_others * others_log_ratio > bic_penalty * F.col(
        "n_listed"
    )
    escape = F.log10(
        (n_others / F.col("others_inherited") + smoothing) / (total + smoothing)
    )
    return contexts.where(is_state).select("context", "total", escape.alias("escape"))


def _smooth_probabilities(
    followers: DataFrame, states: DataFrame, smoothing: float
) -> DataFrame:
    """Compute each follower's probability (``chance``), and its ``gain`` if its context is a state.

    Scoring applies a state's backoff weight at every occurrence, so it is subtracted from the gain
    of frequent followers, which do not back off.
    """
    inherited = F.col("inherited")
    smoothed = (F.col("n") + smoothing * inherited) / (F.col("total") + smoothing)
    probability = (
        F.when(F.isnotnull("escape"), smoothed).otherwise(inherited).alias("chance")
    )
    gain = (F.log10(smoothed / inherited) - F.col("escape")).alias("gain")
    joined = followers.join(states.drop("total"), "context", "left")
    return joined.select(
        "key", "context", "token", "suffix", "n", "share", probability, gain
    )


def _merge_gains(vocabulary: DataFrame, gains: Sequence[DataFrame]) -> DataFrame:
    """Return one row per n-gram, summing its gains as a follower and as a state."""
    words = vocabulary.withColumns({"gain": F.lit(0.0), "is_word": F.lit(True)})
    gain_dfs = (df.withColumn("is_word", F.lit(False)) for df in gains)
    by_key = reduce(
        lambda left, right: left.unionByName(right), gain_dfs, words
    ).groupBy("key")
    return by_key.agg(
        F.max("n").alias("n"),
        F.max("is_word").alias("is_word"),
        F.sum("gain").alias("gain"),
    )


@dataclass(frozen=True)
class _BroadcastModel:
    """The most frequent n-grams, plus a Bloom filter over the rest to prefilter the join."""

    keys: pd.Index
    is_word: np.ndarray
    over_unseen: np.ndarray
    gain: np.ndarray
    others: BloomFilter

    @classmethod
    def of(cls, sequences: DataFrame) -> _BroadcastModel:
        """Build the lookup table and the Bloom filter, giving each half of the broadcast limit.

        The limit does not affect the scores.
        """
        max_bytes = settings.MAX_BROADCAST_BYTES.get(sequences.sparkSession) // 2
        histogram = (
            sequences.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        over_limit = (
            np.cumsum(histogram["count"].to_numpy())
            > max_bytes // _BROADCAST_ENTRY_BYTES
        )
        is_common = F.col("n") > int(
            histogram["n"].to_numpy()[over_limit].max(initial=0)
        )
        common = sequences.where(is_common).select(
            "key", "is_word", "over_unseen", "gain"
        )
        keys, *values = (column.to_numpy() for column in common.toArrow().columns)
        return cls(
            pd.Index(keys),
            *values,
            BloomFilter.of(sequences.where(~is_common), max_bytes),
        )


def _score_chunk(
    shipped: _BroadcastModel, max_length: int, chunk: pa.RecordBatch
) -> dict:
    """Compute partial scores from the broadcast model and collect the rare keys to join.

    The factors of nested states telescope to the probability under the longest matching state.
    """
    tokens = _tokens(chunk)
    is_valid, _, keys = zip(*_iter_ngram_keys(tokens.values, max_length))
    is_valid = np.concatenate(is_valid)
    row_idx = np.tile(tokens.rows, max_length)[is_valid]
    keys = to_signed(np.concatenate(keys)[is_valid])
    lookup_idx = shipped.keys.get_indexer(keys)
    rare_idx = np.flatnonzero((lookup_idx < 0) & shipped.others.may_hold(keys))
    rare_idx = rare_idx[np.argsort(row_idx[rare_idx], kind="stable")]
    n_rare = np.bincount(row_idx[rare_idx], minlength=len(tokens))
    sum_by_row = partial(np.bincount, row_idx[lookup_idx >= 0], minlength=len(tokens))
    lookup_idx = lookup_idx[lookup_idx >= 0]
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": tokens.sizes,
        "n_known": sum_by_row(shipped.is_word[lookup_idx]).astype(np.int64),
        "over_unseen": sum_by_row(shipped.over_unseen[lookup_idx]),
        "gain": sum_by_row(shipped.gain[lookup_idx]),
        "rare": RaggedArray(keys[rare_idx], sizes_to_bounds(n_rare)).to_arrow(),
    }
