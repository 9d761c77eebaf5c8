"""Queries that run the curation operators with production settings on an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.arrays import count_occurrences
from tonemill.llm.curriculum import Curriculum
from tonemill.llm.decontamination import Decontamination
from tonemill.llm.line_quality import LineQuality
from tonemill.llm.near_duplicates import NearDuplicates
from tonemill.llm.personal_data import PiiDetector
from tonemill.llm.quality_rules import QualityRules
from tonemill.llm.repeated_passages import RepeatedPassages
from tonemill.llm.span_labelers import ENTITY_TYPES
from tonemill.llm.suffix_tree import SuffixTree
from tonemill.llm.tables import read_documents, read_table
from tonemill.llm.url_filter import UrlRule

# Sources are assigned round-robin to weight schedules with areas 5, 2 and 1. The first schedule
# decays and the last ramps up.
CURRICULUM = Curriculum(rotation=((6, 5.5, 3), (2, 2, 2), (0, 0.5, 3)))

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

MIN_QUALITY = 0.7


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, with rules calibrated per language."""
    labels = read_table(spark, input_dir, "labels")
    verdicts = QualityRules().verdicts(read_documents(spark, input_dir), labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the ones to keep."""
    return NearDuplicates(shingle_words=4).groups(read_documents(spark, input_dir))


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return RepeatedPassages().remove(read_documents(spark, input_dir))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its best-matching item."""
    items = read_table(spark, input_dir, "benchmark")
    return Decontamination().report(read_documents(spark, input_dir), items)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on a 90% split."""
    docs = read_documents(spark, input_dir)
    held_out = _in_fold(0, of=10)
    tree = SuffixTree.fit(docs.where(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("root_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    docs = read_documents(spark, input_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    count_cols = [
        count_occurrences(F.col("spans.kind"), kind.name)
        .cast("bigint")
        .alias(f"n_{kind.name}")
        for kind in ENTITY_TYPES
        if kind.certain
    ]
    digest = F.sha2(_format_spans(certain_spans), 256).alias("base_sha256")
    detections = PiiDetector.fit(docs).find(docs)
    return detections.select(
        "doc_id", *count_cols, digest, _format_spans(F.col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a line-level quality model trained on a 75% split of the labels."""
    docs = read_documents(spark, input_dir)
    held_out = _in_fold(2, of=4)
    model = LineQuality.fit(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_lines",
        "n_bad_lines",
    )


def training_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words the curriculum samples per document, and their training positions."""
    return CURRICULUM.report(read_documents(spark, input_dir))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and start."""
    kind_names = F.lit([kind.name for kind in ENTITY_TYPES])

    def with_sort_key(span: Column) -> Column:
        entry = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "entry"
        )
        return F.struct(
            F.array_position(kind_names, span["kind"]), span["start"], entry
        )

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["entry"], ",")
