"""Test ordinal regression on synthetic documents with three grades of toxicity."""

import random

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_words
from tonemill.llm.fitting import sigmoid
from tonemill.llm.toxicity import SeverityModel, cumulative_link_loss

# Placeholder insults for severity grades 1, 2 and 5.
INSULTS_BY_GRADE = {
    0: [],
    1: ["dolt", "oaf"],
    2: ["wretch", "knave"],
    5: ["vermin", "fiend"],
}


def create_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(1)
    grades = rng.choices(list(INSULTS_BY_GRADE), [6, 2, 1, 1], k=700)
    texts = []
    for grade in grades:
        insults = [
            f"{word.upper()}!"
            for word in rng.sample(INSULTS_BY_GRADE[grade], min(grade, 1))
        ]
        texts.append(" ".join(random_words(rng, rng.randint(5, 120)) + insults))
    labels = create_grades_df(
        spark, [*list(enumerate(grades))[:500], (0, None), (None, 5), (9999, 5)]
    )
    docs = documents(spark, texts)
    return SeverityModel.fit(docs, labels), docs, grades


def test_predicts_held_out_grades_with_ordered_thresholds(trained):
    model, docs, grades = trained
    rows = collect_by_id(model.score(docs))
    held_out = range(500, 700)
    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    assert np.mean([rows[i].grade == grades[i] for i in held_out]) > 0.97
    assert np.mean([abs(rows[i].expected_severity - grades[i]) for i in held_out]) < 0.1
    for row in rows.values():
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert min(row.grade_probabilities) >= 0 and row.toxic == (row.grade > 0)


def test_every_informative_term_in_large_vocabulary_gets_a_weight(spark):
    # Each synthetic insult is the entire text of a few toxic documents.
    insults = [f"insult{i}" for i in range(1_200)]
    texts = insults * 4 + ["calm"] * 12_000
    labels = create_grades_df(
        spark, [(i, int(text != "calm")) for i, text in enumerate(texts)]
    )
    model = SeverityModel.fit(documents(spark, texts), labels)
    rows = collect_by_id(model.score(documents(spark, [*insults, "calm", ""])))
    assert [rows[i].toxic for i in range(len(rows))] == [True] * len(insults) + [
        False
    ] * 2
    assert sorted(row.feature for row in model.terms.collect()) == list(
        range(len(insults))
    )


def test_loaded_model_scores_edge_case_rows(spark, trained, tmp_path):
    trained[0].save(spark, str(tmp_path))
    model = SeverityModel.load(spark, str(tmp_path))
    long_toxic_text = "calm " * 100_000 + "vermin"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "oaf"),
        (50, long_toxic_text),
        (50, long_toxic_text),
    ]
    scored_df = model.score(
        corpora.with_colliding_columns(corpora.create_df(spark, "documents", rows))
    )
    assert [row.grade for row in scored_df.collect()] == [0] * len(EDGE_CASE_TEXTS) + [
        1,
        5,
        5,
    ]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 2), (1, 2)], 2), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_label_prior_without_informative_terms(spark, labels, expected):
    docs = documents(spark, ["oaf", None])
    scored_df = SeverityModel.fit(docs, create_grades_df(spark, labels)).score(docs)
    assert [row.expected_severity for row in scored_df.collect()] == pytest.approx(
        [expected] * 2
    )


def test_cumulative_link_loss_matches_reference_and_numerical_gradient():
    rng = np.random.default_rng(2)
    params = np.append(rng.normal(size=9), [-1, 0.2, 1.5])
    ranks = np.arange(9) % 4

    def reference_loss(params):
        prob_above = sigmoid(params[:9, None] - [-np.inf, *params[9:], np.inf])
        return -np.log(
            prob_above[range(9), ranks] - prob_above[range(9), ranks + 1]
        ).sum()

    loss, *gradient = cumulative_link_loss(params[:9], params[9:], ranks)
    numerical_gradient = [
        (reference_loss(params + h) - reference_loss(params - h)) / 2e-6
        for h in 1e-6 * np.eye(12)
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradient) == pytest.approx(numerical_gradient, abs=1e-6)
