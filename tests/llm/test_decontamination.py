"""Test containment search against a brute-force comparison of all item-document pairs."""

import random
from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    random_words,
    reference_shingles,
)
from tonemill.llm.decontamination import Decontamination
from tonemill.llm.queries import benchmark_leaks


def brute_force_containments(texts, items):
    doc_shingles = {
        doc_id: reference_shingles(text, 5) for doc_id, text in texts.items()
    }
    item_shingles = {
        item_id: reference_shingles(text, 5) for item_id, text in items.items()
    }
    return {
        (doc_id, item_id, len(item & doc) / len(item))
        for item_id, item in item_shingles.items()
        for doc_id, doc in doc_shingles.items()
        if item and 5 * len(item & doc) >= 4 * len(item)
    }


@pytest.mark.parametrize("block_bytes", [8 << 20, 20_000])
def test_matches_brute_force_across_item_and_document_sizes(spark, block_bytes):
    rng = random.Random(1)
    items = [
        random_words(rng, size)
        for size in (5, 6, 9, 14, 24, 59, 204, 1004)
        for _ in range(5)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for words in items:
        min_words = 4 + -(-4 * (len(words) - 4) // 5)
        reordered = [
            *words[len(words) // 2 - 2 :],
            "gap",
            *words[: len(words) // 2 + 2],
        ]
        for excerpt in (words[:min_words], words[: min_words - 1], reordered):
            filler = random_words(rng, rng.choice([0, 30, 1000, 12_000]))
            texts.append(" ".join([*filler, *map(str.upper, excerpt)]))
    items = [*map(" ".join, items), *EDGE_CASE_TEXTS]
    matcher = Decontamination(block_bytes=block_bytes)
    actual = matcher.matches(
        documents(spark, texts), create_df(spark, "benchmark", enumerate(items))
    )
    assert sorted(actual.collect()) == sorted(
        brute_force_containments(dict(enumerate(texts)), dict(enumerate(items)))
    )


def test_large_benchmark_with_hot_shingles_scans_documents_once(
    spark, large_scale_plans
):
    rng = random.Random(2)
    template = random_words(rng, 12)
    items = [" ".join(template + random_words(rng, size)) for size in range(12)] + [
        "one",
        " ",
    ]
    texts = [f"before {item} after" for item in items[::3]] + ["one", "clean", None]
    rows = [*enumerate(texts), (0, texts[0]), (None, items[5])]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_df(spark, "documents", rows)
    actual = Decontamination(block_bytes=500).matches(
        docs.mapInArrow(count_rows, docs.schema),
        create_df(spark, "benchmark", enumerate(items)),
    )
    expected = brute_force_containments(dict(rows), dict(enumerate(items)))
    assert Counter(actual.collect()) == Counter(expected)
    assert rows_read.value == len(rows)


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    bits = Decontamination().signature_bits
    assert bits(5, 14) > bits(5, 8) > bits(7, 8)
    assert 2 ** bits(7, 12) < 2**12


def test_report_matches_brute_force_on_sample_data(spark, medium_data):
    texts = corpora.read_texts_by_id(medium_data)
    expected = brute_force_containments(
        texts, corpora.read_texts_by_id(medium_data, "benchmark")
    )
    rows = collect_by_id(benchmark_leaks(spark, medium_data))
    assert expected and rows.keys() == texts.keys()
    flagged = [row for row in rows.values() if row.contaminated]
    assert {row.doc_id: row.n_items for row in flagged} == Counter(
        pair[0] for pair in expected
    )
    assert {(row.doc_id, row.item_id, row.containment) for row in flagged} <= expected


def test_duplicate_and_null_id_rows_are_evaluated_independently(spark):
    leaked_text = "a b c d e f g"
    clean_rows = [(None, "clean"), (2, None), (3, "clean"), (3, "clean")]
    rows = [(None, leaked_text), (1, leaked_text), (1, leaked_text), *clean_rows]
    docs = corpora.with_colliding_columns(create_df(spark, "documents", rows))
    items = create_df(
        spark,
        "benchmark",
        [(8, leaked_text), (8, leaked_text), (7, leaked_text), (None, "clean")],
    )
    clean_df = Decontamination().keep(docs, items)
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)
    flagged_df = Decontamination().report(docs, items).where("contaminated")
    assert Counter(flagged_df.collect()) == {
        (None, True, 2, 7, 1.0): 1,
        (1, True, 2, 7, 1.0): 2,
    }
    assert Decontamination().keep(docs, items.limit(0)).count() == len(rows)
