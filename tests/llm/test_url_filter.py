"""Test the URL rules and the n-gram classifier. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import collect_by_id, random_words
from tonemill.llm.queries import URL_RULES
from tonemill.llm.url_filter import UrlRule, UrlFilter

URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/es/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
    "http://example.com": ("example.com", "", None),
    "http://net/es/1": ("net", "/es/1", "net/es/"),
    "x://É.net/fr/\n://a.com/": ("É.net", "/fr/\n://a.com/", "net/fr/"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None),
    "http://a.net?/es/": ("a.net", "", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def create_pages_df(spark, urls):
    rows = [(page_id, url, "clash", "clash") for page_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, host string, features string"
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.mark.parametrize(
    ("labels", "fallback"), [([], "allow"), ([("http://a/", True)], "block")]
)
def test_longest_matching_rule_takes_precedence(spark, labels, fallback):
    rows = collect_by_id(
        UrlFilter.fit(create_labels_df(spark, labels)).judge(
            create_pages_df(spark, URL_RULE_CASES), URL_RULES
        )
    )
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert [rows[i][1:4] for i in range(len(URL_RULE_CASES))] == list(
        URL_RULE_CASES.values()
    )
    assert all(row.verdict == verdicts.get(row.rule, fallback) for row in rows.values())


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    result_df = UrlFilter.fit(create_labels_df(spark, [])).judge(
        create_pages_df(spark, ["http://a.org/"]), rules
    )
    assert result_df.first().verdict == "block"


def test_classifier_generalizes_to_unseen_hosts_and_paths(spark, tmp_path):
    rng = random.Random(1)
    url_templates = {
        "http://{}casino.org/{}": True,
        "http://{}.org/buy-pills/{}": True,
        "http://{}.org/news/{}": False,
        "http://{}.org/history-of-the-casino/{}": False,
    }
    examples = [
        (template.format(*random_words(rng, 2)), blocked)
        for template, blocked in rng.choices(list(url_templates.items()), k=500)
    ]
    model = UrlFilter.fit(
        create_labels_df(
            spark, examples[:400] * 2 + [(None, True), ("http://a/", None)]
        )
    )
    model.save(spark, str(tmp_path))
    model = UrlFilter.load(spark, str(tmp_path))
    edge_case_urls = [None, "", "http://a.org/" + "x" * 200_000]
    rows = collect_by_id(
        model.judge(
            create_pages_df(spark, [url for url, _ in examples[400:]] + edge_case_urls)
        )
    )
    is_correct = [
        (rows[i].verdict == "block") == blocked
        for i, (_, blocked) in enumerate(examples[400:])
    ]
    assert sum(is_correct) >= 98
    assert len(rows) == 103 and all(
        0 <= row.block_probability <= 1 for row in rows.values()
    )
    assert model.judge(create_pages_df(spark, [])).count() == 0
