"""Allow or block pages by URL, using explicit rules first and a trained classifier as fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm.words import ascii_lower, coalesce_text
from tonemill.models.recipes import read_manifest, write_manifest
from tonemill.operators.ordering import take_ordered
from tonemill.storage import Workspace

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """Logistic regression on hashed character n-grams of a URL's host and path.

    A null URL, or one without ``://``, has an empty host and path and is scored by the intercept
    alone. Long URLs are never truncated. All rows are classified, including duplicates and rows
    with a null ID. Training drops rows with nulls and deduplicates the rest. A model trained on a
    single class always predicts it, and one trained on no labels allows everything. Empty input
    produces empty output, and extra columns are ignored regardless of their names.
    """

    model: LogisticRegressionModel | None
    blocked_share: float
    n_features: int

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 100_000,
        n_features: int = 1 << 16,
        penalty: float = 1e-4,
    ) -> UrlFilter:
        """Fit on at most ``max_examples`` rows with a ``url`` and a boolean ``blocked`` label."""
        examples = labelled_urls.select(
            "url", F.col("blocked").cast("double").alias("label")
        ).dropna()
        sample = take_ordered(
            examples.distinct(), max_examples, [F.xxhash64("url"), "url", "label"]
        )
        with Workspace(labelled_urls.sparkSession) as workspace:
            sample = workspace.stage(sample.select("label", *split_url("url")))
            blocked_share = sample.agg(F.avg("label")).first()[0] or 0.0
            if blocked_share in (0, 1):
                return cls(None, blocked_share, n_features)
            estimator = LogisticRegression(
                regParam=penalty, standardization=False, maxIter=60
            )
            model = estimator.fit(_with_features(sample, n_features))
            return cls(model, blocked_share, n_features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlFilter:
        manifest = read_manifest(spark, path)
        is_constant = manifest["blocked_share"] in (0, 1)
        model = (
            None if is_constant else LogisticRegressionModel.load(f"{path}/regression")
        )
        return cls(model, manifest["blocked_share"], manifest["n_features"])

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(f"{path}/regression")
        params = {"blocked_share": self.blocked_share, "n_features": self.n_features}
        write_manifest(spark, path, "url_filter", **params)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Return ``page_id, host, path, rule, verdict, block_probability`` per ``page_id, url``.

        The longest matching rule takes precedence, with ties going to block rules. If no rule
        matches, the page is blocked when its probability exceeds ``threshold``.
        """
        df = pages.select("page_id", *split_url("url"))
        probability = F.lit(self.blocked_share)
        if self.model is not None:
            df = self.model.transform(_with_features(df, self.n_features))
            probability = vector_to_array("probability")[1]

        sorted_rules = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
        conditions = [
            (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
        ]
        rule_names = [F.when(is_match, rule.name) for is_match, rule in conditions]
        rule_verdicts = [
            F.when(is_match, rule.verdict) for is_match, rule in conditions
        ]
        model_verdict = F.when(probability > threshold, "block").otherwise("allow")
        return df.select(
            "page_id",
            "host",
            "path",
            F.coalesce(*rule_names, F.lit(None).cast("string")).alias("rule"),
            F.coalesce(*rule_verdicts, model_verdict).alias("verdict"),
            probability.alias("block_probability"),
        )


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased ``host`` after the first ``://`` and the ``path`` up to ``?`` or ``#``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(coalesce_text(url), pattern, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    ngrams_df = df.withColumn(
        "grams", F.concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="hashed", numFeatures=n_features, binary=True
    )
    return Normalizer(inputCol="hashed", outputCol="features").transform(
        hashing_tf.transform(ngrams_df)
    )


def _char_ngrams(col_name: str) -> Column:
    """Return the character n-grams of a column, including start and end markers.

    Each n-gram is prefixed with the column name to keep host and path features distinct.
    """
    padded = F.concat(F.lit("^"), col_name, F.lit("$"))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in NGRAM_LENGTHS
    ]
    return F.transform(
        F.concat(*ngrams), lambda ngram: F.concat(F.lit(f"{col_name}:"), ngram)
    )
