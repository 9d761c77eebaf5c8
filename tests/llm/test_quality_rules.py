"""Test quality signals and the statistical guarantee of their calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    junk,
    prose,
    words_of,
)
from tonemill.llm.binomial import binomial_cdf
from tonemill.llm.quality_rules import QualityRules
from tonemill.llm.queries import quality_verdicts


def plain_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 50 or 2 * len(covered) > len(words),
    )


def exact_cdf(k, n, p):
    numer, denom = Fraction(p).limit_denominator().as_integer_ratio()
    terms = (
        math.comb(n, i) * numer**i * (denom - numer) ** (n - i) for i in range(k + 1)
    )
    return sum(terms) / denom**n


def make_text_with_symbols(rng, n_symbols):
    """Generate 100 words and append a symbol to the first ``n_symbols`` of them."""
    words = corpora.random_words(rng, 100)
    return " ".join(word + "#" * (i < n_symbols) for i, word in enumerate(words))


def test_signals_match_reference(spark, small_data, tmp_path):
    rng = random.Random(1)
    repeated_passage = " ".join(corpora.random_words(rng, 25))
    at_threshold = f"{repeated_passage} {prose(rng, 1, 50)} {repeated_passage}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        at_threshold,
        "a b " * 60_000,
    ]
    texts += corpora.read_texts_by_id(small_data).values()
    data_dir = corpora.write_parquet_tables(tmp_path, documents=enumerate(texts))
    rows = collect_by_id(quality_verdicts(spark, data_dir))
    assert [rows[i][1:7] for i in range(len(texts))] == list(map(plain_signals, texts))
    assert all(row.kept != row.base_failed for row in rows.values())
    assert rows[texts.index(at_threshold)].kept


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 10), (3, 10), (10, 10), (2, 200), (700, 16_000)]
    df = spark.createDataFrame(cases, "k bigint, n bigint")
    actual = [
        row[0]
        for row in df.select(binomial_cdf(F.col("k"), F.col("n"), 0.05)).collect()
    ]
    assert actual == pytest.approx([exact_cdf(k, n, 0.05) for k, n in cases], rel=1e-9)


def test_binomial_cdf_handles_billions_of_trials(spark):
    """For odd n and p = 0.5, the CDF at (n - 1) / 2 is 0.5 by symmetry."""
    df = spark.createDataFrame([(5 * 10**9, 10**10 + 1)], "k bigint, n bigint")
    actual = df.select(binomial_cdf(F.col("k"), F.col("n"), 0.5)).first()[0]
    assert actual == pytest.approx(0.5, rel=1e-3)


@pytest.fixture(scope="module")
def strata(spark):
    """Build labelled documents in strata with different symbol rates.

    Good "code" has many symbols, good "prose" occasionally has a few, and "rare" has few labels.
    """
    rng = random.Random(2)
    groups = [
        ("prose", 1, [0] * 197 + [12, 14, 25]),
        ("prose", 0, [13] * 10 + [30] * 10),
        ("code", 1, [35] * 200),
        ("code", 0, [90] * 10),
        (None, 1, [0] * 200),
        (None, 0, [30] * 10),
        ("rare", 1, [0] * 70),
        ("rare", 0, [90] * 10),
    ]
    rows = [(lang, label, count) for lang, label, counts in groups for count in counts]
    docs = [
        (i, make_text_with_symbols(rng, count), lang)
        for i, (lang, _, count) in enumerate(rows)
    ]
    labels = [(i, label) for i, (_, label, _) in enumerate(rows)]
    return (
        rows,
        create_df(spark, "documents", docs),
        create_df(spark, "labels", labels * 2 + [(0, None)]),
    )


def test_cutoffs_are_calibrated_per_stratum(strata):
    _, docs, labels = strata
    cutoffs = collect_by_id(QualityRules(ladder=(1, 2, 4)).cutoffs(docs, labels))
    assert {lang: row.symbol_rate for lang, row in cutoffs.items()} == {
        "prose": 0.1,
        "code": 0.4,
        None: 0.2,
    }
    assert (cutoffs["prose"].n_good, cutoffs["prose"].good_rejected) == (200, 3)
    assert cutoffs["prose"].p_value == pytest.approx(exact_cdf(3, 200, 0.05))
    assert exact_cdf(3, 200, cutoffs["prose"].risk_bound) == pytest.approx(0.05 / 4)
    assert cutoffs["code"].risk_bound == pytest.approx(1 - (0.05 / 4) ** (1 / 200))
    assert all(row.risk_bound <= 0.05 for row in cutoffs.values())


def test_applies_bonferroni_correction_across_strata(strata):
    _, docs, labels = strata
    assert 0.05 / 4 < exact_cdf(0, 70, 0.05) < 0.05
    rare_cutoffs = QualityRules(ladder=(1, 2, 4)).cutoffs(
        docs.where("lang = 'rare'"), labels
    )
    assert list(collect_by_id(rare_cutoffs)) == ["rare"]


def test_lower_risk_selects_more_lenient_cutoff(strata):
    _, docs, labels = strata
    low_risk_rules = QualityRules(risk=0.035, ladder=(1, 2, 4))
    assert collect_by_id(low_risk_rules.cutoffs(docs, labels))["prose"].slack == 2


@pytest.mark.usefixtures("large_scale_plans")
def test_verdicts_match_cutoffs(strata):
    rows, docs, labels = strata
    verdicts = collect_by_id(QualityRules(ladder=(1, 2, 4)).verdicts(docs, labels))
    max_symbols = {"prose": 10, "code": 40, None: 20, "rare": 100}
    for doc_id, (lang, _, n_symbols) in enumerate(rows):
        assert verdicts[doc_id].kept == (n_symbols <= max_symbols[lang])
        assert verdicts[doc_id].broken_rules == ["symbol_rate"] * (
            n_symbols > max_symbols[lang]
        )


def test_filter_preserves_passing_rows_and_columns(spark):
    rng = random.Random(3)
    good_rows = [(i, prose(rng, 4)) for i in range(80)]
    edge_cases = [(None, prose(rng, 4)), good_rows[0], (100, None), (101, junk(rng, 4))]
    docs = corpora.with_colliding_columns(
        create_df(spark, "documents", good_rows + edge_cases)
    )
    labels = create_df(
        spark, "labels", [(i, 1) for i in range(80)] + [(101, 0), (None, 1)]
    )
    filtered_df = QualityRules().keep(docs, labels)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        good_rows + edge_cases[:2]
    )
