"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_words,
    random_words,
    reference_shingles,
)
from tonemill.llm.batches import shingle_sets
from tonemill.llm.components import find_component_roots
from tonemill.llm.near_duplicates import NearDuplicates
from tonemill.llm.odd_sketch import SketchConfig
from tonemill.llm.queries import near_duplicate_groups
from tonemill.storage import Workspace


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts, width):
    shingles = [reference_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = reference_component_roots(range(len(shingles)), edges)
    return {i: (i, len(shingles[i]), root, i == root) for i, root in roots.items()}


def test_groups_match_brute_force(spark, small_data, tmp_path):
    rng = random.Random(1)
    base = random_words(rng, 103)
    long_doc = random_words(rng, 60_000)
    at_threshold = base[:83]
    below_threshold = base[21:]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É",
        "é",
        mutate_words(rng, long_doc, 0),
        mutate_words(rng, long_doc, 900),
    ]
    texts += [" ".join(words) for words in (base, at_threshold, below_threshold)]
    texts += corpora.read_texts_by_id(small_data).values()
    data_dir = corpora.write_parquet_tables(tmp_path, documents=enumerate(texts))
    assert collect_by_id(near_duplicate_groups(spark, data_dir)) == brute_force_groups(
        texts, 4
    )


def test_finds_all_edges_when_candidates_span_many_blocks(spark):
    """Variants of one text share buckets, but each matches only the other variant in its pair."""
    rng = random.Random(2)
    base = random_words(rng, 300)
    texts = [" ".join(base)]
    for _ in range(60):
        pair_words = random_words(rng, 44)
        texts += [" ".join(base + pair_words + random_words(rng, 42)) for _ in range(2)]
    chain_words = random_words(rng, 600)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    rng.shuffle(texts)
    deduplicator = NearDuplicates(
        sketching=SketchConfig(bands=10, band_samples=1), block_rows=8
    )
    assert collect_by_id(
        deduplicator.groups(documents(spark, texts))
    ) == brute_force_groups(texts, 5)


def test_skips_pairwise_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    """Every page is over 80% template, but only pages with short bodies reach 80% similarity."""
    rng = random.Random(5)
    template = random_words(rng, 404)
    body_sizes = [40, 60, 61, *(rng.randint(61, 95) for _ in range(150))]
    texts = [" ".join(template + random_words(rng, size)) for size in body_sizes]
    texts.append(" ".join(template[:300]))
    compared_ids = set()
    original_compare = NearDuplicates._links_across_components

    def spy_compare(deduplicator, members):
        compared_ids.update(row.doc_id for row in members.select("doc_id").collect())
        return original_compare(deduplicator, members)

    monkeypatch.setattr(NearDuplicates, "_links_across_components", spy_compare)
    groups = collect_by_id(NearDuplicates(block_rows=4).groups(documents(spark, texts)))
    assert groups == brute_force_groups(texts, 5)
    assert [doc_id for doc_id, row in groups.items() if not row.kept] == [1]
    assert {0, 1} <= compared_ids <= {0, 1, len(body_sizes)}


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    base = random_words(rng, 400)
    rows = [(i, mutate_words(rng, base, i % 3)) for i in range(5, 300)]
    rows += [rows[0], (-7, "alone"), (-7, "alone"), (None, "no id"), (1, None), (2, "")]
    docs = corpora.with_colliding_columns(corpora.create_df(spark, "documents", rows))
    deduped_df = NearDuplicates().drop(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (-7, "alone"),
        (1, None),
        (2, ""),
        rows[0],
    ]


@pytest.mark.parametrize("shared", [160, 190])
def test_odd_sketches_estimate_high_similarities_within_standard_error(shared):
    config = SketchConfig()
    n_unique = (200 - shared) // 2
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + shared + n_unique))
        for pair in range(400)
        for start in (0, n_unique)
    ]
    buckets, sketches = config.summarise(shingle_sets(pa.array(texts), 1))
    pairs = sketches.values.reshape(400, 2, -1)
    estimates = config.estimate(pairs[:, 0], pairs[:, 1])
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert estimates.std() == pytest.approx(
        config.standard_error(shared / 200), rel=0.15
    )
    keys = buckets.values.reshape(400, 2, -1)
    assert np.mean(keys[:, 0] == keys[:, 1]) == pytest.approx(
        (shared / 200) ** 6, abs=0.015
    )


def test_connected_components_of_paths_stars_and_self_loops(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            spark.createDataFrame(edges * 2, "a bigint, b bigint"), workspace
        )
        assert sorted(roots.collect()) == sorted(
            p for p in expected.items() if p[0] != p[1]
        )
