"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the output of the previous stage and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Every stage processes
texts of any length without truncation, returns an empty result for an empty table, and passes
extra columns through unchanged regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.decontamination import Decontamination
from tonemill.llm.near_duplicates import NearDuplicates
from tonemill.llm.personal_data import PiiDetector
from tonemill.llm.quality_rules import QualityRules
from tonemill.llm.queries import CURRICULUM
from tonemill.llm.tables import read_documents, read_table
from tonemill.storage import Workspace, stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base or calibrated quality rules.

    Null and empty texts are dropped. A null ``lang`` forms its own stratum, and a rate equal to
    its cutoff passes. Duplicate rows and rows with a null id are evaluated like any other row.
    """
    return QualityRules().keep(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    The 80% similarity threshold is inclusive. Null, empty and whitespace-only texts never match
    and are kept. Duplicate rows are reduced to one, and rows with a null id are dropped.
    """
    return NearDuplicates().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item.

    Documents with null, empty or whitespace-only text are kept, and benchmark items with such text
    never match. Duplicate rows and rows with a null id are each evaluated on their own text.
    """
    return Decontamination().keep(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Overlapping spans are merged into one placeholder.
    Empty text stays empty, and null text stays null with a null ``n_chars``.
    """
    redacted = PiiDetector.fit(docs).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled by the curriculum, sorted by training ``position``.

    Rows with a null id or with null, empty or whitespace-only text are excluded, and duplicate
    rows count once. A null source is treated as a separate source, and scheduling ties are broken
    by id. The added ``epoch`` and ``position`` columns overwrite input columns of the same name.
    """
    return CURRICULUM.arrange(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("curriculum", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_transform) = STAGES
    with Workspace(spark) as workspace:
        for _, transform in cleaning_stages:
            docs = workspace.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
