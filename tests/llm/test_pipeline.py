"""Test the pipeline end to end, along with behaviour shared by all queries."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    mutate_words,
    junk,
    prose,
    words_of,
)
from tonemill.llm import queries
from tonemill.storage import get_shared_root

ROW_WISE_QUERIES = [
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.quality_scores,
]
PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.training_mix,
]


def test_pipeline_drops_bad_documents_and_redacts_pii(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = prose(rng, 1, 30)
    clean_texts = [prose(rng, 8) for _ in range(100)]
    # The email address is synthetic.
    pii_text = prose(rng, 8) + " Write to ann@example.org"
    bad_texts = [
        junk(rng, 8),
        clean_texts[0],
        mutate_words(rng, words_of(clean_texts[1]), 1),
        f"{prose(rng, 200)} {benchmark_item}",
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (i, text, "en", "web")
        for i, text in enumerate([*clean_texts, pii_text, *bad_texts])
    ]
    data_dir = corpora.write_parquet_tables(
        tmp_path,
        documents=[*docs, docs[5], (None, prose(rng, 8))],
        labels=[*((i, 1) for i in range(100)), (101, 0)],
        benchmark=[(0, benchmark_item), (1, None)],
    )
    stream = corpus_pipeline.run(spark, data_dir)
    assert stream.columns == [*corpora.SCHEMAS["documents"].names, "epoch", "position"]
    rows = stream.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        *clean_texts,
        pii_text.replace("ann@example.org", "[EMAIL]"),
    ]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert sorted(row.position for row in rows) == list(range(101))
    assert not list(Path(urlparse(get_shared_root(spark)).path).glob("work-*"))


def internal_column_names():
    """Return the names quoted in the operators' source code, plus some that require escaping."""
    code = "".join(
        file.read_text() for file in Path(queries.__file__).parent.glob("*.py")
    )
    return sorted(
        {
            *re.findall(r'"([a-z_]+)"', code),
            "_block",
            "_row",
            "col",
            "a.b",
            "c`d",
            "e f",
        }
    )


def test_extra_columns_pass_through_all_stages_despite_name_collisions(spark, tmp_path):
    rng = random.Random(3)
    texts = [prose(rng, 8) for _ in range(4)]
    tables = {
        "documents": [
            (i, text, "en", "web") for i, text in enumerate([*texts, texts[0], None])
        ],
        "labels": [(0, 1), (5, 0)],
        "benchmark": [(0, texts[3])],
    }
    for name, rows in tables.items():
        extra_columns = {
            column: [column] * len(rows) for column in internal_column_names()
        }
        base_table = corpora.table(name, rows)
        columns = extra_columns | dict(zip(base_table.column_names, base_table.columns))
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    rows = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "*")
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == dict(
        enumerate(texts[:3])
    )
    assert sorted(row.position for row in rows.values()) == [0, 1, 2]
    overwritten = {*corpora.SCHEMAS["documents"].names, "epoch", "position"}
    assert all(
        rows[0][name] == name for name in set(internal_column_names()) - overwritten
    )


@pytest.mark.parametrize(
    "query", [*ROW_WISE_QUERIES, *PER_DOCUMENT_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, corpora.write_parquet_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [*ROW_WISE_QUERIES, *PER_DOCUMENT_QUERIES])
def test_handles_null_rows_and_duplicate_ids(spark, tmp_path, query):
    rng = random.Random(2)
    words = corpora.random_words(rng, 200)
    texts = [
        mutate_words(rng, words, 1),
        None,
        " ",
        " ".join(words[:60]),
        prose(rng, 9),
    ]
    docs = [(1, " ".join(words)), *((2, text) for text in texts), (None, None)]
    data_dir = corpora.write_parquet_tables(
        tmp_path,
        documents=docs,
        labels=[(None, None), (2, 0), (2, 1)],
        benchmark=[(None, None)],
    )
    id_counts = Counter(row.doc_id for row in query(spark, data_dir).collect())
    assert id_counts == (
        {1: 1, 2: 1} if query in PER_DOCUMENT_QUERIES else {1: 1, 2: 5, None: 1}
    )
