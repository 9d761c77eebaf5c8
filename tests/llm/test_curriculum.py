"""Test per-source targets, upsampling and training order of the source mix."""

import random
from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_df, words_of
from tonemill.llm.curriculum import Curriculum
from tonemill.llm.queries import training_mix


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("large_scale_plans")
def test_sources_reach_capped_targets_regardless_of_input_order(spark, tmp_path):
    rng = random.Random(1)
    counts = {"B": 3, "a": 400, "": 60, "\uffee": 25, "😀": 90, None: 40}
    pairs = [
        ("w " * rng.randint(1, 40), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    pairs += [(text, "odd") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    docs = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(pairs)]
    rows = collect_by_id(
        training_mix(spark, corpora.write_parquet_tables(tmp_path, documents=docs))
    )

    sizes, sampled_words = Counter(), Counter()
    for doc_id, (text, source) in enumerate(pairs):
        sizes[source] += len(words_of(text))
        sampled_words[source] += rows[doc_id].taken
    targets = reference_targets(sizes)
    assert targets["B"] == 3 * sizes["B"] and targets["a"] < sizes["a"]
    for doc_id, (text, source) in enumerate(pairs):
        row = rows[doc_id]
        assert (row.size, row.source_size) == (len(words_of(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        assert abs(sampled_words[source] - row.target) <= 20
    positions = sorted(position for row in rows.values() for position in row.positions)
    assert positions == list(range(len(positions)))

    (tmp_path / "reversed").mkdir()
    reversed_dir = corpora.write_parquet_tables(
        tmp_path / "reversed", documents=docs[::-1]
    )
    assert collect_by_id(training_mix(spark, reversed_dir)) == rows


def test_cumulative_source_counts_match_schedule_integrals(spark):
    rows = [
        (i, "one two", None, ("early", "late", "unused")[i % 3]) for i in range(1200)
    ]
    schedules = {"early": (1, 0), "late": (0, 0.5, 1), "unused": (0, 0)}
    stream = (
        Curriculum(schedules).arrange(create_df(spark, "documents", rows)).collect()
    )
    assert [row.position for row in stream] == list(range(1200))
    for progress in (0.1, 0.25, 0.5, 0.9, 1):
        counts = Counter(row.source for row in stream[: int(1200 * progress)])
        assert (
            counts["late"] == pytest.approx(600 * progress**2, abs=1)
            and not counts["unused"]
        )
    epochs = [row.epoch for row in stream if row.source == "late"]
    assert epochs == [0] * 400 + [1] * 200


def test_budget_above_all_caps_samples_each_document_max_epochs_times(spark):
    rows = [
        (1, "a", None, "x"),
        (1, "a", None, "x"),
        (2, "b " * 90_000),
        (None, "c"),
        (3, ""),
    ]
    docs = corpora.with_colliding_columns(create_df(spark, "documents", rows))
    stream = Curriculum(budget=9, max_epochs=2).arrange(
        docs.withColumn("position", docs["text"])
    )
    assert stream.columns == [*docs.columns, "epoch", "position"]
    assert [(row.doc_id, row.epoch) for row in stream.collect()] == [
        (1, 0),
        (2, 0),
        (1, 1),
        (2, 1),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="schedule"):
        Curriculum({"a": (1, -1)})
