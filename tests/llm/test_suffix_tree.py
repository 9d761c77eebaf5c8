"""Test the suffix tree against a recursive, dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, words_of
from tonemill.llm.queries import language_model_scores
from tonemill.llm.suffix_tree import SuffixTree
from tonemill.settings import MAX_BROADCAST_BYTES, session_settings


def tokens_of(text):
    return (*words_of(text, lower=True), None)


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in map(tokens_of, texts)
            for length in range(1, 5)
            for start in range(len(tokens) - length + 1)
        )
        unigram_counts = [n for ngram, n in self.counts.items() if len(ngram) == 1]
        self.total = sum(unigram_counts)
        self.size = len(unigram_counts)
        self.followers = {}
        for ngram, n in self.counts.items():
            if n >= 3:
                self.followers.setdefault(ngram[:-1], {})[ngram[-1]] = n
        self.state = cache(self._state)

    def _state(self, context):
        """Return the count and backoff mass of unlisted next tokens, or None if not a state."""
        n = self.counts[context]
        follower_counts = self.followers.get(context, {})
        suffix = context[1:]
        n_unlisted = n - sum(follower_counts.values())
        n_suffix = self.counts[suffix] if suffix else self.total
        suffix_probs = [
            self.counts[(*suffix, token)] / n_suffix for token in follower_counts
        ]
        classes = [
            *zip(follower_counts.values(), suffix_probs),
            (n_unlisted, 1 - sum(suffix_probs)),
        ]
        log_likelihood_ratio = sum(k * math.log(k / n / p) for k, p in classes if k)
        if (
            log_likelihood_ratio
            > max(len(follower_counts), 1) * math.log(self.total) / 2
        ):
            return n_unlisted, 1 - sum(
                self.chance(token, suffix) for token in follower_counts
            )
        return None

    def chance(self, token, context):
        if not context:
            return (self.counts[token,] + 0.1) / (self.total + 0.1 * (self.size + 1))
        backoff_prob = self.chance(token, context[1:])
        if not self.state(context):
            return backoff_prob
        n_unlisted, backoff_mass = self.state(context)
        count = self.followers[context].get(
            token, n_unlisted * backoff_prob / backoff_mass
        )
        return (count + 20 * backoff_prob) / (self.counts[context] + 20)

    def score(self, text, depth):
        tokens = tokens_of(text)
        return sum(
            math.log10(self.chance(token, tokens[max(pos - depth, 0) : pos]))
            for pos, token in enumerate(tokens)
        )


def make_patterned_text(rng):
    """Generate text in which the token after "b" depends on the token before it."""
    return " ".join(rng.choices(["a b c", "d b e", "c", "e"], k=rng.randint(0, 12)))


def test_scores_match_reference_implementation(spark, small_data, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(make_patterned_text(rng) for _ in range(200)),
        "A b " * 30_000,
    ]
    texts += corpora.read_texts_by_id(small_data).values()
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(len(texts))]
    reference = ReferenceSuffixTree(
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    )
    data_dir = corpora.write_parquet_tables(tmp_path, documents=enumerate(texts))
    rows = collect_by_id(language_model_scores(spark, data_dir))
    for doc_id, text in enumerate(texts):
        n_known = sum((token,) in reference.counts for token in tokens_of(text))
        assert rows[doc_id][1:5] == (
            held_out[doc_id],
            len(tokens_of(text)),
            n_known,
            reference.total,
        )
        assert rows[doc_id].base_score == pytest.approx(reference.score(text, 0))
        assert rows[doc_id].score == pytest.approx(reference.score(text, 3))
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_large_corpus_keeps_ngrams_seen_three_times_at_any_broadcast_limit(spark):
    rng = random.Random(5)
    texts = ["quaint old turn phrase", "filler seldom"] * 3 + [
        make_patterned_text(rng) for _ in range(50)
    ]
    train_texts = texts + ["filler " * 10_000] * 160
    reference = ReferenceSuffixTree(train_texts)
    tree = SuffixTree.fit(documents(spark, train_texts))
    texts += ["quaint old filler unseen", None]
    for limit in (MAX_BROADCAST_BYTES.default, 1_000, 0):
        with session_settings(spark, {MAX_BROADCAST_BYTES.key: limit}):
            rows = collect_by_id(tree.score(documents(spark, texts)))
        for doc_id, text in enumerate(texts):
            n_known = sum((token,) in reference.counts for token in tokens_of(text))
            expected = (n_known, reference.score(text, 0), reference.score(text, 3))
            assert rows[doc_id][2:] == pytest.approx(expected)


def test_reference_probabilities_sum_to_one():
    rng = random.Random(2)
    reference = ReferenceSuffixTree(
        [make_patterned_text(rng) for _ in range(200)] + ["a b rare"]
    )
    for context in [(), ("b",), ("a", "b"), ("c", "d", "b")]:
        tokens = [*"abcde", "rare", "unseen", None]
        assert sum(
            reference.chance(token, context) for token in tokens
        ) == pytest.approx(1)


def test_only_contexts_that_change_the_prediction_become_states(spark):
    rng = random.Random(3)
    tree = SuffixTree.fit(
        documents(spark, [make_patterned_text(rng) for _ in range(600)])
    )
    assert [level.n_states for level in tree.levels] == [5, 2, 0]

    rows = [(1, "a b c new"), (1, "a b c new"), (None, "a b c new"), (2, "a b e new")]
    docs = corpora.with_colliding_columns(corpora.create_df(spark, "documents", rows))
    worst, *others = tree.score(docs).orderBy("score").collect()
    assert len(others) == 3 and len({row[1:] for row in others}) == 1
    assert worst.doc_id == 2 and worst.score < others[0].score - 1


def test_empty_training_set_gives_zero_scores(spark):
    docs = documents(spark, ["a b", None])
    assert sorted(SuffixTree.fit(docs.limit(0)).score(docs).collect()) == [
        (0, 3, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
    ]


def test_save_and_load_preserves_scores(spark, tmp_path):
    rng = random.Random(4)
    tree = SuffixTree.fit(
        documents(spark, [*(make_patterned_text(rng) for _ in range(300)), "a b rare"])
    )
    tree.save(spark, str(tmp_path))
    docs = documents(spark, ["a b c d b e", "a b e rare unseen", *EDGE_CASE_TEXTS])
    assert collect_by_id(
        SuffixTree.load(spark, str(tmp_path)).score(docs)
    ) == collect_by_id(tree.score(docs))
