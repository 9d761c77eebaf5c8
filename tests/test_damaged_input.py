"""Fuzz the parsers against Python's standard library using corrupted synthetic records."""

import contextlib
import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import evaluate_column_function, to_sorted_rows
from tonemill import settings
from tonemill.functions import payloads, records
from tonemill.jobs.exports import label_lines_export
from tonemill.settings import session_settings
from tonemill.sources.corpus_csv import (
    read_corpus_csv,
    read_corpus_csv_pair,
    write_corpus_csv,
)

CSV_CHARACTERS = ['"', '"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "é", "👍"]


def _corrupt_bodies(seed_bodies, count=4000):
    rng = random.Random(0)
    for _ in range(count):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(body) + 1)
            inserted = rng.choice(["", "", *"{}[],:\"'\\ \t\n01.e-+xN/"])
            body = body[:pos] + inserted + body[pos + rng.choice([0, 1, 1, 3]) :]
        yield body


def _get_list_field(body, name):
    try:
        document = json.loads(body)
    except ValueError:
        return None
    value = document.get(name) if isinstance(document, dict) else None
    return value if isinstance(value, list) else None


def _has_duplicate_keys(body):
    """Check for duplicate keys, which JSON leaves undefined, so parsers may validly differ."""
    objects = []
    with contextlib.suppress(ValueError):
        json.loads(body, object_pairs_hook=objects.append)
    return any(len(dict(pairs)) < len(pairs) for pairs in objects)


def _find_mismatches(spark, decode, reference_decode, seed_bodies):
    bodies = [
        body for body in _corrupt_bodies(seed_bodies) if not _has_duplicate_keys(body)
    ]
    pairs = zip(bodies, evaluate_column_function(spark, decode, bodies), strict=True)
    return [
        (body, actual)
        for body, actual in pairs
        if (actual or None) != (reference_decode(body) or None)
    ]


def _random_csv_texts(count=2000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(CSV_CHARACTERS, k=rng.randint(1, 7))) for _ in range(count)
    ]


def test_decode_text_request_matches_stdlib_json(spark):
    def reference_decode(body):
        texts = _get_list_field(body, "instances") or []
        return texts if all(isinstance(text, str) for text in texts) else None

    seed_bodies = [
        '{"instances": ["a\\"", "1", ""]}',
        '{"k":[{},1.5],"instances":["b"]}',
    ]
    assert (
        _find_mismatches(
            spark, payloads.decode_text_request, reference_decode, seed_bodies
        )
        == []
    )


def test_decode_reply_matches_stdlib_json(spark):
    def get_numeric_field(entry, name):
        value = entry.get(name) if isinstance(entry, dict) else None
        return value if type(value) in (int, float) else None

    def reference_decode(body):
        return [
            {
                "prediction": {0: 0, 1: 1}.get(get_numeric_field(entry, "prediction")),
                "score": get_numeric_field(entry, "score"),
            }
            for entry in _get_list_field(body, "predictions") or []
        ]

    seed_bodies = [
        '{"predictions": [{"prediction": 1, "score": 0.25}], "v": [2]}',
        '{"predictions":[{"score":1e-3,"prediction":0},{"prediction":"1","score":[1]},7,""]}',
    ]
    assert (
        _find_mismatches(spark, payloads.decode_reply, reference_decode, seed_bodies)
        == []
    )


def test_duplicate_keys_do_not_drop_reply_entries(spark):
    template = '{"predictions": [{"score": 0.1, "prediction": %s, "score": 0.9}]}'
    unrelated_duplicate_body = '{"predictions":[{"prediction":1,"score":0.9,"m":1,"m":2},{"prediction":"1","score":0.2}]}'
    bodies = [template % "1", template % '"1"', unrelated_duplicate_body]
    assert evaluate_column_function(spark, payloads.decode_reply, bodies) == [
        [{"prediction": 1, "score": 0.9}],
        [{"prediction": None, "score": 0.9}],
        [{"prediction": 1, "score": 0.9}, {"prediction": None, "score": 0.2}],
    ]


def test_json_encoded_string_is_not_parsed_as_reply_entry(spark):
    entries = [
        json.dumps({"score": 0.5}),
        {"note": 'a\\"', "path": "\\", "score": 0.25},
    ]
    (decoded,) = evaluate_column_function(
        spark, payloads.decode_reply, [json.dumps({"predictions": entries})]
    )
    assert [entry["score"] for entry in decoded] == [None, 0.25]


@pytest.mark.parametrize("value", ["x", 1.5, [1], {"a": None}])
def test_unknown_keys_are_ignored(spark, value):
    body = json.dumps(
        {"instances": ["a"], "predictions": [{"prediction": 1}], "_seal": value}
    )
    assert evaluate_column_function(spark, payloads.decode_text_request, [body]) == [
        ["a"]
    ]
    assert evaluate_column_function(spark, payloads.decode_reply, [body]) == [
        [{"prediction": 1, "score": None}]
    ]


def test_parses_stdlib_csv_writer_output_exactly(spark):
    def to_csv_record(text):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, text, 0])
        return buffer.getvalue().removesuffix("\r\n")

    texts = _random_csv_texts()
    parsed = evaluate_column_function(
        spark, records.parse_corpus_record, [to_csv_record(text) for text in texts]
    )
    assert [record["text"] for record in parsed] == texts


def test_csv_round_trip_preserves_every_character(spark, tmp_path):
    rows = [
        (key, text, 1, "train")
        for key, text in enumerate([*_random_csv_texts(), "", None])
    ]
    corpus_df = spark.createDataFrame(
        rows, "review_id bigint, text string, label int, split string"
    )
    write_corpus_csv(corpus_df, f"{tmp_path}/corpus")
    assert to_sorted_rows(read_corpus_csv(spark, f"{tmp_path}/corpus")) == rows


@pytest.fixture
def split_csv_files(spark, large_scale_plans):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        yield


def test_reads_multiline_csv_across_partitions(spark, tmp_path, split_csv_files):
    texts = [
        *_random_csv_texts(),
        None,
        "longer than a split\n" * 400,
        "0,like a record,1\n" * 3,
    ]
    rows = [(key, text, key % 3 - 1, "train") for key, text in enumerate(texts)]
    samples.write_csv_pair(
        tmp_path, [(row[0], 1, "train", None, *row[1:3]) for row in rows]
    )
    corpus_df = read_corpus_csv_pair(
        spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    )
    assert corpus_df.select(F.spark_partition_id()).distinct().count() > 4
    assert to_sorted_rows(corpus_df) == rows


@pytest.fixture(params=["128m", "2000"], ids=["one task", "many tasks"])
def export_damaged(spark, tmp_path, request):
    """Yield a function that exports 1,000 valid records with lines injected after the second."""

    def run_export(*injected_lines, file="train.csv"):
        valid_records = [f"{key},word{key},1" for key in range(1000)]
        path = tmp_path / file
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            "\n".join(
                [
                    ",reviews,labels",
                    *valid_records[:2],
                    *injected_lines,
                    *valid_records[2:],
                    "",
                ]
            )
        )
        (tmp_path / "test.csv").write_text("")
        return [row.line for row in label_lines_export(spark, str(tmp_path)).collect()]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield run_export


@pytest.mark.parametrize("file", ["train.csv", "split=train/part.csv"])
@pytest.mark.parametrize(
    "damaged",
    [
        ['7,"unclosed,1'],
        ['7,a 12" record,1'],
        ["7,rated 10,1,0"],
        ['7,"one,1', '8,"two,1'],
    ],
)
def test_malformed_record_fails_job_and_appears_in_error(export_damaged, damaged, file):
    with pytest.raises(Exception, match=f"Malformed record in .*{file}.*{damaged[0]}"):
        export_damaged(*damaged, file=file)


def test_repeated_headers_and_blank_lines_are_skipped(export_damaged):
    lines = export_damaged("index,reviews,labels", "", '7,"two', "", 'lines",0')
    assert sorted(lines) == sorted(
        ["__label__0 two lines", *(f"__label__1 word{key}" for key in range(1000))]
    )


def test_oversized_multiline_record_is_rejected_before_reassembly(
    spark, export_damaged
):
    with session_settings(spark, {settings.RECORD_BYTES.key: 100}):
        with pytest.raises(ValueError, match="not closed, or not within"):
            export_damaged('7,"opens', *["more"] * 30, 'closes",1')
