"""Small sample tables for tests. All texts, records, requests and replies are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tonemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}

START_TIME = datetime(2024, 1, 31, 23, 59, 59)
BIG_ID = 1 << 40

STOP_WORDS = [
    ("the", "general"),
    ("The", "general"),
    ("a", "general"),
    ("a", "general"),
    ("And", "general"),
    ("was", "general"),
    ("not", "general"),
    ("it's", "general"),
    ("the", "wide"),
    ("Plot", "wide"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "the a br AND",
    "  Great   FILM\tgreat\r\ncast ",
    "don't shouldn't've he'dn't it's 's n't 'tis actors' well-made -x a--b x-n't",
    "café cafe\u0301 no\u00a0break ＯＫ 👍 ￭ it’s ½ 𝒜𝒷",
    'say "so", then \\"so\\" <br /><br />1,000 80s 1987',
    "films film's FILMS boss bosses s ss lens the's __",
    "<INTERCEPT> <START> <unk> null nan",
    "x" * 20_000 + " " + "-".join(["y"] * 5_000),
    "dull plot " * 200,
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema((field, _ARROW_TYPES[data_type]) for field, data_type in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_csv_pair(data_dir: Path, reviews: list[tuple]) -> None:
    """Write reviews as ``train.csv`` and ``test.csv``, with an unnamed index column."""
    for split in ("train", "test"):
        rows = [(row[0], *row[4:]) for row in reviews if row[2] == split]
        with (data_dir / f"{split}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as stream:
            csv.writer(stream).writerows([("", "reviews", "labels"), *rows])


def append_table_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def train_reviews(*texts: str | None, label: int = 1) -> list[tuple]:
    return [
        (key, 1, "train", START_TIME, text, label) for key, text in enumerate(texts)
    ]


def make_numeric_row(*leading_values: object, width: int = 500) -> str:
    return ",".join(
        [*map(str, leading_values), *["0.0"] * (width - len(leading_values))]
    )


def make_reply_body(prediction: object, score: object) -> str:
    return json.dumps({"predictions": [{"prediction": prediction, "score": score}]})


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    words = "great dull film films cast plot the br twist ending 👍 ￭".split()
    texts = EDGE_CASE_TEXTS * 6 + [
        " ".join(rng.choices(words, k=rng.randint(1, 70))) for _ in range(80)
    ]
    reviews = [
        (
            BIG_ID + 3 * key,
            rng.choice([None, 7, 7, 7, 8, BIG_ID]),
            rng.choice(["train", "train", "train", "test", "other"]),
            rng.choice(
                [
                    None,
                    START_TIME,
                    START_TIME + timedelta(seconds=1),
                    START_TIME + timedelta(days=70),
                ]
            ),
            text,
            rng.choice([0, 0, 0, 1, 1, 1, -1, None]),
        )
        for key, text in enumerate(texts)
    ]
    rng.shuffle(reviews)

    id_lists = [
        None,
        [],
        [1],
        [1, 1, 4, 1],
        [0, 2, 3, None, -5, 5, 6, 7, 8, 9, 10, 11, 12],
    ]
    id_lists += [[9_999, 10_000, 99_999, 100_000]]
    id_lists += [
        list(range(length)) for length in (249, 250, 251, 255, 256, 257, 600, 600)
    ]
    sequences = [
        (BIG_ID - 7 * key, "test" if key % 3 == 0 else "train", ids)
        for key, ids in enumerate(id_lists * 3)
    ]
    labels = [(key, rng.choice([0, 1, 1, None, -1])) for key, _, _ in sequences[2:]] + [
        (5, 1)
    ]

    vocabulary = [
        "great",
        'say"',
        "a,b",
        "back\\",
        "<unk>",
        "<PAD>",
        " padded ",
        "null",
        "two\nlines",
    ]
    ranks = [
        *zip(vocabulary, range(1, 10)),
        ("film", 99_996),
        ("cast", 99_997),
        ("👍", BIG_ID),
    ]
    weights = [("<INTERCEPT>", -0.25), ("great", 0.25), ("dull", -0.25), ("film", 0.0)]
    weights += [("cast", -0.0), ("the", 0.125), ("👍", 0.5), ("￭", 0.5), ("plot", -4.0)]
    return {
        "reviews": reviews,
        "documents": [(row[0], row[4]) for row in reviews],
        "labels": [(row[0], row[5]) for row in reviews[5:]] + [(1, 1)],
        "review_sequences": sequences,
        "sequence_labels": labels + labels[::4],
        "word_index": ranks,
        "stop_words": STOP_WORDS,
        "saved_model": weights,
        "review_csv": _edge_case_csv_records(),
        "label_lines": _edge_case_label_lines(),
        "feature_rows": _edge_case_feature_rows(),
        "scoring_requests": _edge_case_requests(),
        "endpoint_replies": _edge_case_replies(rng, reviews),
    }


def _edge_case_csv_records() -> list[tuple]:
    records = [
        None,
        "",
        ",reviews,labels",
        "7,reviews,labels",
        '"index","reviews","labels"',
    ]
    records += [
        "1,first,0",
        "1,corrected,1",
        "1,bad correction,2",
        "01,zeros,0",
        "2,,1",
        '3,"",0',
    ]
    records += [
        '4,"a, ""b""\r\nc\\",1',
        '"5"," x ","1"',
        '6,"open,1',
        '7,"a"b,1',
        '8,a"b,1',
    ]
    records += ["9,few", "10,too,many,1", "r11,x,1", " 12,x,1", "13,x,1 ", "14,x,"]
    records += [",,", "15,x,1\n"]
    records += [
        "9" * 18 + ",x,1",
        "9" * 19 + ",x,1",
        "١,x,1",
        '16,"' + 'q""' * 20_000 + '",1',
    ]
    rows = [(split, record) for split in ("train", "test") for record in records]
    return [(2 * key, *row) for key, row in enumerate(rows)][::-1]


def _edge_case_label_lines() -> list[tuple]:
    lines = [None, "", " \t", "great film", "__LABEL__1 x", "__label__2 x", "__label__"]
    lines += [
        "  __label__0\tDull  dull __label__1\r",
        "__label__1 twice twice",
        "__label__01 dull",
    ]
    rows = [("train", line) for line in lines + ["__label__1", "__label__1 once dull"]]
    rows += [("validation", line) for line in lines + ["__label__0 new new once"]]
    return [(key, *row) for key, row in enumerate(rows)]


def _edge_case_feature_rows() -> list[tuple]:
    cells = ["1", "-2.5", "+.5", "5.", "1e-3", "1E+2", "-0.0", "1e-60", "1e39", "-1e39"]
    cells += ["", "nan", "inf", "n/a", " 1", "0x1", "1f", "1e", "."]
    lines = [f"{key % 2},{make_numeric_row(cell)}" for key, cell in enumerate(cells)]
    lines += [
        None,
        "",
        "1",
        f"2,{make_numeric_row()}",
        f"1.0,{make_numeric_row()}",
        f"1,{make_numeric_row()}\n",
    ]
    lines += [
        f"1,{make_numeric_row(width=499)}",
        f"1,{make_numeric_row(width=501)}",
        f"x,{make_numeric_row('nan')}",
    ]
    return [
        (key, "train" if key % 3 else "validation", line)
        for key, line in enumerate(lines)
    ]


def _edge_case_requests() -> list[tuple]:
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    bodies = [json.dumps({"instances": texts})]
    bodies += ['{ "k": {"instances": 1},\n"instances": ["great"] } ']
    bodies += [
        None,
        "",
        "null",
        '["great"]',
        '{"instances": []}',
        '{"instances": "great"}',
    ]
    bodies += [
        '{"instances": ["great", null]}',
        '{"instances": ["great", 1]}',
        '{"inputs": ["a"]}',
    ]
    bodies += [
        '{"instances": ["great"',
        '{"instances": ["great"]} x',
        "{'instances': ['great']}",
    ]
    bodies += [
        '{"instances": [["great"]]}',
        '{"Instances": ["a"]}',
        '{"instances": ["a"]},1',
    ]
    rows = [("application/json", body) for body in bodies]
    bodies = [
        make_numeric_row(1),
        f"\n{make_numeric_row('1e-3')}\n\n{make_numeric_row(-2)}\n",
        None,
        "",
        "\n",
    ]
    bodies += [
        f"{make_numeric_row()}\n{make_numeric_row('nan')}",
        make_numeric_row(width=499),
        f"{make_numeric_row()}\r\n",
    ]
    rows += [("text/csv", body) for body in bodies]
    invalid_content_types = (None, "text/plain", "APPLICATION/JSON")
    rows += [
        (content_type, '{"instances": ["great"]}')
        for content_type in invalid_content_types
    ]
    requests = [(BIG_ID + key, START_TIME, *row) for key, row in enumerate(rows)]
    return requests + requests[::-1]


def _edge_case_replies(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    edge_cases = [
        None,
        "",
        '{"error": "timed out"}',
        '{"predictions": []}',
        '{"predictions": [{"pre',
    ]
    edge_cases += [
        '{"predictions": [null, 3, {"score": 1e-3}]}',
        '{"predictions": {"prediction": 1}}',
    ]
    edge_cases += [
        make_reply_body("1", "0.5"),
        make_reply_body(True, True),
        make_reply_body(2, 0.5),
        make_reply_body(0.5, 0.5),
        make_reply_body(1.0, 1),
    ]
    edge_cases += [
        make_reply_body(1, 1.01),
        make_reply_body(0, -0.1),
        make_reply_body(None, 0.5),
        make_reply_body(1, [0.5]),
    ]
    edge_cases += [
        make_reply_body(1, 0.5) + "}",
        make_reply_body(1, "NaN"),
        make_reply_body(1, 0.5).replace("0.5", "0.5x"),
    ]
    scores = [0, 0.07, 0.29, 0.5, 0.5, 0.57, 0.570001, 0.999, 1]
    bodies = edge_cases * 2 + [
        make_reply_body(rng.randint(0, 1), rng.choice(scores)) for _ in range(400)
    ]
    positive_review_id = next(row[0] for row in reviews if row[5] == 1)
    review_ids = [
        None,
        1,
        *[positive_review_id] * 20,
        *(row[0] for row in reviews[:40]),
    ]
    replies = [
        (
            key,
            rng.choice(review_ids),
            rng.choice("aabÉ"),
            START_TIME + timedelta(seconds=key % 3),
            body,
        )
        for key, body in enumerate(bodies)
    ]
    replies.append(
        (BIG_ID, positive_review_id, "one-class", START_TIME, make_reply_body(1, 0.9))
    )
    return replies + replies[::5]


def make_separable_text(rng: random.Random, label: int) -> str:
    """Generate text from shared noise words and a few label-specific words."""
    label_words = (["dull", "awful", "boring"], ["great", "superb", "moving"])[label]
    words = (
        [f"noise{rng.randrange(30)}" for _ in range(12)]
        + rng.choices(label_words, k=4)
        + ["the"]
    )
    rng.shuffle(words)
    return " ".join(words)


def separable_tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    examples = [(3 * key, key % 2, key % 10 >= 8) for key in range(400)]
    reviews = [
        (
            key,
            1,
            "test" if is_held_out else "train",
            START_TIME,
            make_separable_text(rng, label),
            label,
        )
        for key, label, is_held_out in examples
    ]
    edge_cases = [
        (None, 1),
        ("", None),
        ("unheard of", -1),
        ("Great dull", None),
        ("dull GREAT", None),
    ]
    reviews += [
        (BIG_ID + key, 1, "test", START_TIME, *row)
        for key, row in enumerate(edge_cases)
    ]
    reviews += [
        (2 * BIG_ID + key, 1, "train", START_TIME, *row)
        for key, row in enumerate(edge_cases)
    ]

    def make_token_ids(label: int) -> list[int]:
        return [1] + [
            rng.choice([4 + label, rng.randrange(6, 50), 20_000]) for _ in range(200)
        ]

    def make_features(label: int) -> str:
        return make_numeric_row(
            round(rng.gauss(label, 0.25), 3), round(rng.random(), 3), 1
        )

    channels = ("train", "validation")
    requests = [
        (
            1,
            START_TIME,
            "application/json",
            json.dumps({"instances": ["GREAT, superb!", "dull awful"]}),
        ),
        (
            2,
            START_TIME,
            "application/json",
            json.dumps({"instances": ["great the , SUPERB !", ""]}),
        ),
        (3, START_TIME, "application/json", '{"instances": [null]}'),
        (
            4,
            START_TIME,
            "text/csv",
            f"{make_numeric_row(1.2, 0, 1)}\n\n{make_numeric_row(-0.2, 0, 1)}",
        ),
        (5, START_TIME, "text/csv", make_numeric_row(1, width=499)),
    ]
    return {
        "reviews": reviews,
        "stop_words": STOP_WORDS,
        "review_sequences": [
            (key, "test" if is_held_out else "train", make_token_ids(label))
            for key, label, is_held_out in examples
        ]
        + [(BIG_ID, "test", None), (BIG_ID + 1, "test", []), (BIG_ID + 2, "test", [1])],
        "sequence_labels": [(key, label) for key, label, _ in examples * 2]
        + [(BIG_ID, 0), (BIG_ID + 1, 0), (BIG_ID + 2, -1)],
        "label_lines": [
            (
                key,
                channels[is_held_out],
                f"__label__{label} {make_separable_text(rng, label)}",
            )
            for key, label, is_held_out in examples
        ]
        + [(BIG_ID, "train", "no label"), (BIG_ID + 1, "train", "__label__1")],
        "feature_rows": [
            (key, channels[is_held_out], f"{label},{make_features(label)}")
            for key, label, is_held_out in examples
        ]
        + [(BIG_ID, "train", f"1,{make_numeric_row('nan')}")],
        "scoring_requests": requests * 2,
    }
