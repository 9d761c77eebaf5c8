"""Test record parsers, payloads and file round trips. All malformed records are synthetic."""

import csv
import json

import pytest
from pyspark.ml.linalg import Vectors

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    evaluate_column_function,
    to_sorted_rows,
)
from tonemill.functions import payloads, records
from tonemill.jobs import exports, loads
from tonemill.jobs.profile import corpus_profile_job
from tonemill.plans import features, profile
from tonemill.plans.shared_sql import PREPARED_REVIEWS
from tonemill.sources import lines
from tonemill.sources.tables import Tables
from tonemill.sources.word_index import read_word_index, write_word_index


def _parsed(spark, parser, cases):
    return [
        tuple(result.values())
        for result in evaluate_column_function(spark, parser, list(cases))
    ]


def test_parse_corpus_record(spark):
    cases = {
        '4,"a, ""b""\nc\\",1': ("ok", 4, 'a, "b"\nc\\', 1),
        '"5",,"0"': ("ok", 5, None, 0),
        ",reviews,labels": ("header", None, None, None),
        "x,text,1": ("bad_index", None, "text", 1),
        "6,text,pos": ("bad_label", 6, "text", None),
        '7,"unclosed,1': ("malformed", None, None, None),
        "8,one,two,1": ("malformed", None, None, None),
        None: ("malformed", None, None, None),
    }
    assert _parsed(spark, records.parse_corpus_record, cases) == list(cases.values())


def test_parse_label_line(spark):
    cases = {
        " __label__0\tA  __label__1\r": ("ok", 0, ["A", "__label__1"]),
        "__label__1": ("ok", 1, []),
        "__label__10 a": ("bad_label", None, None),
        "__Label__1 a": ("no_label", None, None),
        " ": ("empty", None, None),
    }
    assert _parsed(spark, records.parse_label_line, cases) == list(cases.values())


def test_parse_feature_lines(spark):
    cases = {
        "1,-.5,2e1": ("ok", 1, [-0.5, 20.0]),
        "1,1e39,0": ("bad_value", None, None),
        "0,,0": ("bad_value", None, None),
        "2,nan,0": ("bad_label", None, None),
        "2,0": ("bad_width", None, None),
    }
    raw_df = spark.createDataFrame([(line,) for line in cases], ["line"])
    assert {
        row[0]: row[1:] for row in lines.parse_feature_lines(raw_df, width=2).collect()
    } == cases


def test_sparse_vectors_are_formatted_as_dense_rows(spark):
    vectors = [{}, {0: 0.5}, {3: 1e-5}, {1: -2.0, 2: 0.1}]
    df = spark.createDataFrame(
        [(Vectors.sparse(4, entries),) for entries in vectors], ["v"]
    )
    assert [
        row[0] for row in df.select(records.format_numeric_row(df.v)).collect()
    ] == [
        "0.0,0.0,0.0,0.0",
        "0.5,0.0,0.0,0.0",
        "0.0,0.0,0.0,1.0E-5",
        "0.0,-2.0,0.1,0.0",
    ]


def test_text_requests_must_be_strict_json(spark):
    valid = '{"instances": ["a\\n", ""], "other": 1}'
    invalid = [
        valid + "]",
        valid + ", 1",
        valid + valid,
        valid[:-1],
        '{"instances": [1]}',
        "[]",
    ]
    invalid += [
        valid + ', "more": 1',
        f"{valid},{valid}",
        '{}],"items":[{},' + valid,
        f"[{valid}]",
    ]
    decoded = evaluate_column_function(
        spark, payloads.decode_text_request, [valid, *invalid]
    )
    assert decoded == [["a\n", ""]] + [None] * len(invalid)


def test_invalid_reply_entry_does_not_affect_other_entries(spark):
    body = '{"predictions": [{"prediction": "1", "score": 2}, 7, {"prediction": 1.0}]}'
    assert evaluate_column_function(spark, payloads.decode_reply, [body]) == [
        [
            {"prediction": None, "score": 2.0},
            {"prediction": None, "score": None},
            {"prediction": 1, "score": None},
        ]
    ]


@pytest.mark.parametrize(
    ("job", "table", "raw", "source"),
    [
        (loads.corpus_csv_load, "corpus", "record", "review_csv"),
        (loads.label_lines_load, "lines", "line", "label_lines"),
        (loads.feature_rows_load, "rows", "line", "feature_rows"),
    ],
)
def test_loaders_quarantine_invalid_records_with_raw_text(
    spark, odd_data, tmp_path, job, table, raw, source
):
    job(spark, odd_data, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/{table}/outcome=accepted").collect()
    quarantined = spark.read.parquet(
        f"{tmp_path}/{table}/outcome=quarantined"
    ).collect()
    raw_text_by_key = {key: text for key, _, text in samples.edge_case_tables()[source]}
    assert sorted(row[0] for row in accepted + quarantined) == sorted(raw_text_by_key)
    assert {row.status for row in accepted} == {"ok"}
    assert all(
        row.status != "ok" and row[raw] == raw_text_by_key[row[0]]
        for row in quarantined
    )


def test_export_writes_standard_csv_and_overwrites_on_rerun(
    spark, small_data, odd_data, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("stays")
    exports.corpus_export_job(spark, small_data, str(tmp_path))
    result_df = exports.corpus_export_job(spark, odd_data, str(tmp_path)).where(
        "split = 'train'"
    )
    exported_texts = {}
    for file in (tmp_path / "corpus" / "split=train").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream, strict=True)
        assert header == ["index", "reviews", "labels"]
        exported_texts.update((int(index), text) for index, text, _ in rows)
    assert exported_texts == {row.seq_id: row.text for row in result_df.collect()}
    assert (tmp_path / "unrelated.txt").exists()


def test_exported_corpus_is_accepted_as_input(spark, small_data, tmp_path):
    exports.write_labeled_csv(spark, small_data, str(tmp_path))
    csv_result_df = profile.term_freq_raw(spark, f"{tmp_path}/corpus")
    assert to_sorted_rows(csv_result_df) == to_sorted_rows(
        profile.term_freq_raw(spark, small_data)
    )


@pytest.mark.parametrize(
    "job", [corpus_profile_job, exports.label_lines_export, exports.feature_csv_export]
)
def test_csv_and_parquet_inputs_give_same_result(spark, odd_data, tmp_path, job):
    samples.write_tables(tmp_path, stop_words=samples.STOP_WORDS)
    samples.write_csv_pair(tmp_path, samples.edge_case_tables()["reviews"])
    csv_result_df = job(spark, str(tmp_path))
    parquet_result_df = job(spark, odd_data)
    if "split" in parquet_result_df.columns:
        parquet_result_df = parquet_result_df.where("split IN ('train', 'test')")
    assert_same_rows(csv_result_df, parquet_result_df)


def test_csv_pair_uses_positional_columns_and_default_stop_words(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        b',reviews,labels\n0,"The ""cast""\nbr",1\nx,so\\,pos\n'
    )
    (tmp_path / "test.csv").write_bytes(b"index,reviews,labels\r\n0, dull ,0\r\n")
    assert to_sorted_rows(Tables(spark, str(tmp_path)).scan("reviews")) == [
        (None, "so\\", None, "train"),
        (0, " dull ", 0, "test"),
        (0, 'The "cast"\nbr', 1, "train"),
    ]
    assert to_sorted_rows(profile.term_freq_filtered(spark, str(tmp_path))) == [
        ('"cast"', 1),
        ("so\\", 1),
    ]


def test_missing_corpus_raises_file_not_found(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="neither reviews.parquet nor a CSV corpus"
    ):
        Tables(spark, str(tmp_path)).scan("reviews")


def test_read_feature_lines_fails_on_wrong_width(spark, tmp_path):
    (tmp_path / "split=train").mkdir()
    (tmp_path / "split=train" / "rows.txt").write_text("1,0.5,0.5\n0,0.5\n")
    with pytest.raises(Exception, match="Damaged line .* bad_width"):
        lines.read_feature_lines(spark, str(tmp_path), "split", width=2).collect()


@pytest.mark.parametrize("size", [0, 100])
def test_word_index_round_trips_as_single_json_object(spark, odd_data, tmp_path, size):
    index_df = Tables(spark, odd_data).scan("word_index").limit(size)
    write_word_index(index_df.repartition(3), f"{tmp_path}/index")
    (file,) = (tmp_path / "index").glob("part-*")
    assert sorted(json.loads(file.read_bytes()).items()) == to_sorted_rows(index_df)
    assert to_sorted_rows(
        read_word_index(spark, f"{tmp_path}/index")
    ) == to_sorted_rows(index_df)


def test_text_payloads_apply_training_preprocessing_to_test_reviews(
    spark, odd_data, tmp_path
):
    result_df = exports.text_payloads_encode(spark, odd_data, str(tmp_path))
    expected_sql = f"""WITH {PREPARED_REVIEWS}
        SELECT review_id, coalesce(array_to_string(tokens, ' '), '') AS instance
        FROM prepared WHERE split = 'test'"""
    assert_matches_sql(
        result_df.select("review_id", "instance"), expected_sql, odd_data
    )
    written_rows = [
        (key, request.request_no, pos, instance)
        for request in spark.read.parquet(f"{tmp_path}/requests").collect()
        for pos, (key, instance) in enumerate(
            zip(request["keys"], json.loads(request.body)["instances"], strict=True)
        )
    ]
    assert sorted(written_rows) == to_sorted_rows(result_df)


def test_vector_payloads_decode_to_dense_features(spark, odd_data):
    decoded_df = exports.vector_payloads_encode(spark, odd_data)
    dense_df = features.dense_features(spark, odd_data).where("split = 'test'")
    columns = ["review_id", "features"]
    assert to_sorted_rows(decoded_df.select(*columns)) == to_sorted_rows(
        dense_df.select(*columns)
    )


def test_padded_sequences_decode_with_exported_word_index(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path / "in", reviews=samples.train_reviews("b A b")
    )
    (row,) = exports.text_to_padded_sequences(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    word_by_id = dict(
        spark.read.parquet(f"{tmp_path}/out/word_index").select("id", "word").collect()
    )
    assert [word_by_id[token_id] for token_id in row.ids] == [
        "<START>",
        "b",
        "a",
        "b",
    ] + ["<PAD>"] * 252
