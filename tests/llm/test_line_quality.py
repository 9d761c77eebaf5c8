"""Test the line-level CRF against exhaustive label enumeration and on held-out documents."""

import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    junk,
    prose,
)
from tonemill.llm.fitting import sigmoid
from tonemill.llm.line_quality import LinearChains, LineQuality
from tonemill.llm.queries import quality_scores


def enumerate_labellings(unary_scores, coupling):
    labellings = np.array(list(itertools.product([0, 1], repeat=len(unary_scores))))
    weights = np.exp(
        labellings @ unary_scores + coupling * (np.diff(labellings) == 0).sum(axis=1)
    )
    return labellings, weights / weights.sum()


def test_marginals_likelihood_and_gradient_match_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 5, 5, 6, 9])
    features = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)
    weights = rng.normal(size=4)
    doc_slices = [
        slice(*pair) for pair in itertools.pairwise(offsets) if pair[0] < pair[1]
    ]

    def brute_force(weights):
        loss, marginals = 0, []
        for doc_slice in doc_slices:
            labellings, probs = enumerate_labellings(
                features[doc_slice] @ weights[:-1], weights[-1]
            )
            loss -= np.log(probs[(labellings == labels[doc_slice]).all(axis=1)].item())
            marginals.extend(probs @ labellings)
        return loss, marginals

    chains = LinearChains(offsets)
    unary_scores = features @ weights[:-1]
    assert sigmoid(
        sum(chains.beliefs(unary_scores, weights[-1])) - unary_scores
    ) == pytest.approx(brute_force(weights)[1])
    loss, gradient = chains.loss(features, labels, weights)
    numeric_grad = [
        (brute_force(weights + h)[0] - brute_force(weights - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(4)
    ]
    assert loss == pytest.approx(brute_force(weights)[0])
    assert gradient == pytest.approx(numeric_grad, abs=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.7) for _ in range(300)]
    texts = [(prose if is_good else junk)(rng, rng.randint(1, 6)) for is_good in labels]
    edge_case_labels = [
        (0, labels[0]),
        (1, None),
        (2, -1),
        (None, 0),
        (300, 1),
        (301, 0),
    ]
    labels_df = create_df(spark, "labels", [*enumerate(labels), *edge_case_labels])
    return LineQuality.fit(documents(spark, [*texts, None, ""]), labels_df)


def test_mixed_quality_document_gets_per_line_labels(spark, model):
    rng = random.Random(3)
    text = "\n".join([prose(rng, 3), junk(rng, 2), " ", prose(rng, 2)])
    row = model.score(documents(spark, [text])).first()
    assert [round(score) for score in row.line_scores] == [1, 1, 1, 0, 0, 1, 1]
    lengths = [len(line) for line in text.split("\n") if line.strip()]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert (row.n_lines, row.n_bad_lines) == (7, 2) and model.weights[-1] > 0


def test_reloaded_model_scores_edge_case_rows(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    model = LineQuality.load(spark, str(tmp_path))
    rng = random.Random(4)
    long_text = prose(rng, 10) + "\n" + junk(rng, 5_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    scored = model.score(
        corpora.with_colliding_columns(create_df(spark, "documents", rows))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert scored[-1].n_lines == 5_010 and scored[-1].score < 0.05


def test_model_fit_without_labels_returns_neutral_score(spark):
    docs = documents(spark, ["a\nb"])
    assert (
        LineQuality.fit(docs, create_df(spark, "labels", [])).score(docs).first().score
        == 0.5
    )


def test_held_out_labels_are_predicted_without_leakage(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"] for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    flipped = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out)) for row in labels
    ]
    texts = corpora.read_texts_by_id(medium_data).items()
    rows = collect_by_id(quality_scores(spark, medium_data))
    flipped_dir = corpora.write_parquet_tables(
        tmp_path, documents=texts, labels=flipped
    )
    rescored = collect_by_id(quality_scores(spark, flipped_dir))
    assert [rescored[i].score for i in rows] == pytest.approx(
        [row.score for row in rows.values()]
    )
    for quality in (0, 1):
        ids = [row["doc_id"] for row in labels if row["quality"] == quality]
        assert (
            np.mean([rows[i].predicted == quality for i in ids if rows[i].held_out])
            > 0.9
        )
        assert {i for i in ids if rows[i].held_out} == held_out.intersection(ids)
