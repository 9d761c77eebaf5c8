"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.support import physical_plan
from tonemill.catalog import discover_tasks
from tonemill.settings import session_settings
from tonemill.streaming.runner import cached, partition_and_sort_by_key

QUERIES = {
    name: task.run
    for name, task in discover_tasks().items()
    if not task.writes_output and task.run.__module__ != "tonemill.plans.training"
}

ROW_WISE_QUERIES = [
    "count_vectors",
    "decode_sequences",
    "encode_sequences",
    "explain_review_scores",
    "holdout_head",
    "pad_keep_tail",
    "prune_rare_terms",
    "remove_stopwords",
    "tfidf_l2",
    "tokenize_treebank",
    "word_ngrams",
]


@pytest.fixture(scope="module")
def plans(spark, small_data):
    """Return each query's physical plan, using many input splits to simulate large tables."""
    many_splits_conf = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, many_splits_conf):
        return {
            name: physical_plan(query(spark, small_data))
            for name, query in QUERIES.items()
        }


def test_queries_avoid_python_udfs_and_cartesian_products(plans):
    slow_operators = re.compile(
        "EvalPython|MapInArrow|MapInPandas|CartesianProduct|NestedLoopJoin"
    )
    assert [name for name, plan in plans.items() if slow_operators.search(plan)] == []


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(plans, name):
    assert "Exchange" not in plans[name]


@pytest.mark.parametrize(
    "name", [*ROW_WISE_QUERIES, "fit_vocabulary", "feature_matrix_sparsity"]
)
def test_text_is_tokenised_at_most_once(plans, name):
    assert plans[name].count("regexp_extract_all") <= 1


def test_replies_are_parsed_once(plans):
    (node,) = [
        node for node in plans["endpoint_accuracy"].splitlines() if "from_json" in node
    ]
    assert (
        node.count("predictions,ArrayType(Struct")
        == node.count("ArrayType(StringType")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plans):
    assert "EqualTo(split,train)" in plans["term_freq_raw"]
    assert "ReadSchema: struct<split:string,text:string>" in plans["term_freq_raw"]
    assert "text:string" not in plans["endpoint_accuracy"]
    assert "ids:array" not in plans["corpus_counts"]


@pytest.mark.parametrize("name", ["top_terms_by_film", "top_terms_by_label"])
def test_top_n_group_limit_is_applied_before_shuffle(plans, name):
    assert re.search(r"WindowGroupLimit .* Partial", plans[name])


def _shuffled_columns(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    plan = df._jdf.queryExecution().explainString(mode)
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_large_dictionary_shuffles_one_token_array_without_materialising_corpus(
    spark, small_data, large_scale_plans
):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        pruned_df = QUERIES["prune_rare_terms"](spark, small_data)
        shuffled_arrays = re.findall(
            r"\b(_words|tokens|line)#", " ".join(_shuffled_columns(pruned_df))
        )
    assert shuffled_arrays == ["_words"]
    assert not re.search(r"Scan ExistingRDD\[line_id", physical_plan(pruned_df))


def test_join_with_prepartitioned_table_shuffles_only_the_batch(
    spark, large_scale_plans
):
    with cached(
        partition_and_sort_by_key(spark.range(99).selectExpr("id * 2 AS key"))
    ) as table_df:
        joined_df = spark.range(9).selectExpr("id * 3 AS key").join(table_df, "key")
        assert physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
