"""Synthetic documents and pure Python reference implementations for the curation tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé\u00a0ΣΊΣΥΦΟΣ İ 😀😀 \x00 \x85\u2028end",
    "x" * 70_000,
    "\n\nsame line\nsame line\n \n \nsame line\r\n",
]

# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = "row key size count kept signals stratum slack spans text_hash label _lane a.b moments".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, lines: int, words_per_line: int = 20) -> str:
    sentences = (
        " ".join(random_words(rng, words_per_line)).capitalize() for _ in range(lines)
    )
    return ".\n".join(sentences) + "."


def junk(rng: random.Random, lines: int) -> str:
    """Generate low-quality text that is either symbol-heavy or all uppercase."""
    corrupt = rng.choice([lambda word: word + "$$$", lambda word: word.upper() + "!!"])
    return "\n".join(
        " ".join(map(corrupt, random_words(rng, 20))) for _ in range(lines)
    )


def mutate_words(rng: random.Random, words: list[str], n_edits: int) -> str:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(table(name, list(rows)))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, "documents", enumerate(texts))


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, docs["doc_id"]))


def write_parquet_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, list(tables.get(name, []))), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_texts_by_id(data_dir: str, name: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> Mapping[int, Row]:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
