"""Count and TF-IDF text vectorization, fitted on one corpus and applied unchanged to others."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.records import FEATURE_WIDTH
from tonemill.functions.text import whitespace_tokens, word_tokens
from tonemill.operators import terms
from tonemill.operators.lexicon import stop_list
from tonemill.storage import StoragePath, write_table

_TOKENIZERS = {"whitespace": whitespace_tokens, "words": word_tokens}


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for vocabulary selection and term weighting.

    ``tfidf`` multiplies counts by the inverse document frequency. ``unit_tfidf`` adds 1 to that
    factor and L2-normalizes each vector. With ``fixed_layout``, terms are indexed in code point
    order and vectors have ``vocabulary_size`` dimensions even if fewer terms qualify.
    """

    tokenizer: Literal["whitespace", "words"] = "whitespace"
    weighting: Literal["count", "tfidf", "unit_tfidf"] = "count"
    vocabulary_size: int = 1024
    min_documents: int = 5
    fixed_layout: bool = False
    stop_list_name: Literal["general", "wide"] = "general"

    def tokens(self, text: str = "text") -> Column:
        return _TOKENIZERS[self.tokenizer](text)

    def choose_terms(self, docs: DataFrame, stop_words: DataFrame) -> DataFrame:
        """Return the vocabulary of ``docs`` as ``term, n, df, pos``, most frequent first."""
        term_stats = terms.filter_stop_words(
            terms.compute_term_statistics(docs, self.tokens()), stop_words
        )
        return terms.select_vocabulary(
            term_stats, self.vocabulary_size, self.min_documents
        )


COUNTS = FeatureSpec()
TFIDF = FeatureSpec(weighting="tfidf")
UNIT_TFIDF = FeatureSpec(
    "words",
    "unit_tfidf",
    FEATURE_WIDTH,
    min_documents=1,
    fixed_layout=True,
    stop_list_name="wide",
)


@dataclass(frozen=True)
class Featurizer:
    """A fitted vocabulary and its IDF weights, applied through a Spark ML pipeline.

    ``CountVectorizer.fit`` is avoided because its tie-breaking depends on partitioning. A single
    aggregation selects the terms and computes their document frequencies; the transform is map-only.
    """

    spec: FeatureSpec
    vocabulary: list[str]
    idf: list[float]
    stop_words: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, stop_words: DataFrame, spec: FeatureSpec
    ) -> Featurizer:
        idf = terms.inverse_document_frequency(docs.count())
        vocabulary_df = spec.choose_terms(docs, stop_words).select(
            "term", "pos", idf.alias("idf")
        )
        # Collects at most ``spec.vocabulary_size`` rows to the driver.
        rows = sorted(
            vocabulary_df.collect(),
            key=lambda row: row.term if spec.fixed_layout else row.pos,
        )
        return cls(
            spec, [row.term for row in rows], [row.idf for row in rows], stop_words
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Featurizer:
        payload = json.loads(StoragePath(spark, f"{path}/vocabulary.json").read_bytes())
        stop_words = spark.read.schema("term string").parquet(f"{path}/stop_words")
        return cls(
            FeatureSpec(**payload["spec"]),
            payload["vocabulary"],
            payload["idf"],
            stop_words,
        )

    def save(self, path: str) -> None:
        """Save the stop words, spec, vocabulary and IDF weights under ``path``."""
        write_table(self.stop_words, f"{path}/stop_words")
        payload = {
            "spec": asdict(self.spec),
            "vocabulary": self.vocabulary,
            "idf": self.idf,
        }
        vocabulary_file = StoragePath(
            self.stop_words.sparkSession, f"{path}/vocabulary.json"
        )
        vocabulary_file.write_bytes(json.dumps(payload).encode())

    def reweighted(self, weighting: str) -> Featurizer:
        """Return a copy with the same vocabulary and a different weighting scheme."""
        return replace(self, spec=replace(self.spec, weighting=weighting))

    def require_terms(self) -> Featurizer:
        """Return this featurizer, or raise ``ValueError`` if its vocabulary is empty."""
        if not self.vocabulary:
            raise ValueError(
                "The vocabulary is empty: no term outside the stop list occurs in at least "
                f"{self.spec.min_documents} training texts."
            )
        return self

    @property
    def width(self) -> int:
        """The dimension of the feature vectors."""
        return (
            self.spec.vocabulary_size
            if self.spec.fixed_layout
            else max(len(self.vocabulary), 1)
        )

    @cached_property
    def stages(self) -> PipelineModel:
        """The pipeline that turns ``tokens`` into the sparse vectors ``counts`` and ``features``."""
        padding_indices = range(len(self.vocabulary), self.width)
        # Tokens never contain a space, so these placeholder terms never match.
        vocabulary = self.vocabulary + [f"unused {index}" for index in padding_indices]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "counts"
        )
        term_weights = {
            "count": [1.0] * len(self.idf),
            "tfidf": self.idf,
            "unit_tfidf": [idf + 1 for idf in self.idf],
        }[self.spec.weighting] + [0.0] * len(padding_indices)
        scaler = ElementwiseProduct(
            scalingVec=term_weights, inputCol="counts", outputCol="features"
        )
        if self.spec.weighting != "unit_tfidf":
            return PipelineModel([vectorizer, scaler])
        normalizer = Normalizer(inputCol="weighted", outputCol="features")
        return PipelineModel([vectorizer, scaler.setOutputCol("weighted"), normalizer])

    def vectors(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with a ``features`` vector column."""
        return self._transform(docs, text).drop(text, "tokens", "counts", "weighted")

    def entries(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Explode the text column into one ``slot, term, n, value`` row per in-vocabulary term."""
        passthrough_cols = [name for name in docs.columns if name != text]
        counts = F.unwrap_udt("counts")
        features = F.unwrap_udt("features")
        sparse_entries = F.arrays_zip(
            counts["indices"], counts["values"], features["values"]
        )
        entry = F.inline(sparse_entries).alias("slot", "n", "value")
        entries_df = self._transform(docs, text).select(*passthrough_cols, entry)
        vocabulary = F.from_json(F.lit(json.dumps(self.vocabulary)), "array<string>")
        return entries_df.withColumns(
            {"term": vocabulary[F.col("slot")], "n": F.col("n").cast("int")}
        )

    def known_occurrences(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_known``, its number of in-vocabulary tokens."""
        passthrough_cols = [name for name in docs.columns if name != "text"]
        return self._transform(docs, "text").select(
            *passthrough_cols, _in_vocabulary_count().cast("int").alias("n_known")
        )

    def sparsity(self, docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute vocabulary coverage and document-term matrix density for each group."""
        filtered_df = stop_list(self.stop_words).remove(
            docs, self.spec.tokens(), "tokens"
        )
        doc_stats = self.stages.transform(filtered_df).select(
            *group_cols,
            F.size("tokens").alias("terms"),
            F.size(F.unwrap_udt("counts")["values"]).alias("filled"),
            _in_vocabulary_count().alias("covered"),
        )
        return doc_stats.groupBy(*group_cols).agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("filled") == 0).alias("n_empty"),
            F.sum("filled").alias("n_nonzero"),
            F.try_divide(F.sum("covered"), F.sum("terms")).alias("coverage"),
            F.try_divide(F.sum("filled"), F.count("*") * len(self.vocabulary)).alias(
                "density"
            ),
        )

    def _transform(self, docs: DataFrame, text: str) -> DataFrame:
        # No stop word filtering is needed: the vocabulary already excludes them.
        return self.stages.transform(docs.withColumn("tokens", self.spec.tokens(text)))


def _in_vocabulary_count() -> Column:
    return F.aggregate(
        F.unwrap_udt("counts")["values"], F.lit(0.0), lambda acc, x: acc + x
    )
