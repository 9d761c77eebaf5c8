"""Test repeated passage removal against a brute-force index of all sliding windows."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    words_of,
)
from tonemill.llm.queries import texts_without_repeats
from tonemill.llm.repeated_passages import RepeatedPassages
from tonemill.settings import session_settings


def assert_matches_brute_force(rows, texts, width):
    ids_by_window = defaultdict(set)
    repeated_positions = defaultdict(set)
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width])
            if ids_by_window[window]:
                repeated_positions[doc_id].update(range(start, start + width))
            ids_by_window[window].add(doc_id)
    overlapping_ids = set().union(
        *(ids for ids in ids_by_window.values() if len(ids) > 1)
    )

    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        expected = [
            word
            for i, word in enumerate(words_of(text))
            if i not in repeated_positions[doc_id]
        ]
        assert words_of(row.text) == expected
        assert row.n_removed_words == len(repeated_positions[doc_id])
        assert row.shares_passage == (doc_id in overlapping_ids)
        restored = row.text
        for start, end in row.removed:
            restored = restored[:start] + text[start:end] + restored[start:]
        assert restored == text


def test_removes_only_repeated_passages_of_at_least_fifty_words(
    spark, small_data, tmp_path
):
    rng = random.Random(1)
    passage = random_words(rng, 50)
    long_passage = random_words(rng, 40_000)

    def add_filler(words):
        return "é😀 " + " ".join(
            [*random_words(rng, rng.randint(0, 40)), *words, f"{rng.random()}"]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        add_filler(passage),
        re.sub(" ", "\n\t", add_filler(passage)),
        add_filler(passage[1:]),
    ]
    texts += [
        add_filler(long_passage),
        add_filler(long_passage[-300:]),
        " ".join(passage).upper(),
        "la " * 500,
    ]
    texts += corpora.read_texts_by_id(small_data).values()
    data_dir = corpora.write_parquet_tables(tmp_path, documents=enumerate(texts))
    rows = collect_by_id(texts_without_repeats(spark, data_dir))
    assert [rows[len(EDGE_CASE_TEXTS) + i].n_removed_words for i in range(3)] == [
        0,
        50,
        0,
    ]
    assert_matches_brute_force(rows, texts, 50)


@pytest.mark.parametrize(("min_words", "prefix_words"), [(9, 3), (10, 8)])
def test_matches_brute_force_when_many_suffixes_share_a_prefix(
    spark, min_words, prefix_words
):
    """With a three-word vocabulary, the best match is rarely an adjacent suffix."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 120))) for _ in range(80)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        rows = collect_by_id(
            RepeatedPassages(min_words, prefix_words).remove(documents(spark, texts))
        )
    assert_matches_brute_force(rows, texts, min_words)


def test_duplicate_row_does_not_count_as_repeated_passage(spark):
    text = " ".join(random_words(random.Random(3), 80))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    docs = corpora.with_colliding_columns(corpora.create_df(spark, "documents", rows))
    result = collect_by_id(RepeatedPassages().remove(docs))
    assert {doc_id: row.text for doc_id, row in result.items()} == {1: text, 2: ""}
