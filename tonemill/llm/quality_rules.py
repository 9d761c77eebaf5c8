"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule has a nominal threshold. A grid of slack factors scales all thresholds together, from
lenient to strict. Within each stratum, labelled documents are used to test each slack factor
against the null hypothesis that it rejects too many good documents, following Learn then Test
(Angelopoulos et al., 2021). Signals, tests and verdicts are all DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.functions.arrays import let, evaluate_once
from tonemill.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tonemill.llm.rows import packed, unpack_row
from tonemill.llm.words import WORD_PATTERN, coalesce_text, words
from tonemill.operators.joins import fits_broadcast, join_many_to_one
from tonemill.storage import Workspace, stage

# Nominal threshold for each rate. Units, in order: symbols per word, fraction of lines, fraction of
# words, fraction of characters, and characters per word.
NOMINAL_THRESHOLDS = {
    "symbol_rate": 0.1,
    "duplicate_line_share": 0.5,
    "repeated_word_share": 0.4,
    "capital_share": 0.3,
    "word_length": 12.0,
}

SLACK_GRID = tuple(2 ** (step / 4) for step in range(12, -4, -1))


@dataclass(frozen=True)
class QualityRules:
    """Filter documents with fixed base rules, followed by calibrated rules.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules together
    reject at most a fraction ``risk`` of the good documents that pass the base rules. This assumes
    the labelled documents are a random sample of their strata. A stratum with too few labels to
    certify any slack factor uses only the base rules.

    Null or empty text has no words and fails the base rules; long text is never truncated. Null is
    treated as a separate stratum. Labels other than 0 and 1 are ignored, and labelled documents are
    deduplicated by ``doc_id``. Every input row is evaluated, including duplicates and rows with a
    null id. Empty inputs give empty results or no calibrated rules. A rate equal to its threshold
    passes. Other columns are ignored, regardless of their names.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeated_percent: int = 50
    limits: Mapping[str, float] = field(default_factory=NOMINAL_THRESHOLDS.copy)
    ladder: Sequence[float] = SLACK_GRID

    def verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, the signals, ``base_failed``, ``kept`` and ``broken_rules``.

        ``broken_rules`` lists the calibrated rules that the document violates. ``labels`` has the
        columns ``doc_id`` and ``quality``, which is 1 for a good document.
        """
        metrics = stage(self._measured(docs))
        results = self._judged(metrics, self._calibrate(metrics, labels), docs)
        return results.select(
            "doc_id", "signals.*", "base_failed", "kept", "broken_rules"
        )

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass every rule, preserving all columns."""
        calibration = self._calibrate(
            self._measured(_select_holdout(docs, labels)), labels
        )
        return unpack_row(
            self._judged(self._measured(docs, packed()), calibration, docs).where(
                "kept"
            )
        )

    def cutoffs(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``slack``, test statistics and rule thresholds per certified ``stratum``.

        ``risk_bound`` is the exact upper bound on the false rejection rate at the corrected
        significance ``level``. A slack factor is certified if and only if it has a bound of at most
        ``risk``.
        """
        calibration = self._calibrate(
            self._measured(_select_holdout(docs, labels)), labels
        )
        stratum = F.from_json("stratum", "array<string>")[0]
        bound = clopper_pearson_upper_bound(
            F.col("good_rejected"), F.col("n_good"), F.col("level")
        )
        limits = {name: F.col("slack") * limit for name, limit in self.limits.items()}
        return calibration.withColumns(
            {"stratum": stratum, "risk_bound": bound, **limits}
        )

    def _stratum_key(self) -> Column:
        """Encode the stratum as a JSON array to get a null-safe join key."""
        return F.to_json(F.array(F.col(self.stratum).cast("string"))).alias("stratum")

    def _measured(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        counts = evaluate_once(signals("text")).alias("signals")
        metrics = docs.select("doc_id", self._stratum_key(), *extra_cols, counts)
        n_words = F.col("signals.n_words")
        n_repeated = F.col("signals.n_repeat_words")
        too_repetitive = 100 * n_repeated > self.max_repeated_percent * n_words
        return metrics.withColumn(
            "base_failed", (n_words < self.min_words) | too_repetitive
        )

    def _judged(
        self, metrics: DataFrame, calibration: DataFrame, docs: DataFrame
    ) -> DataFrame:
        slacks = calibration.select("stratum", "slack")
        strata = docs.select(self._stratum_key())
        violations = [
            F.when(ratio > F.col("slack"), name)
            for name, ratio in self._limit_uses().items()
        ]
        return (
            join_many_to_one(
                metrics,
                slacks,
                "stratum",
                "left",
                fact_keys=strata,
                spread_by=["doc_id"],
            )
            .withColumn("broken_rules", F.array_compact(F.array(*violations)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        )

    def _limit_uses(self) -> dict[str, Column]:
        """Return each rate divided by its nominal threshold: the minimum slack needed to pass."""
        rates = _compute_rates(F.col("signals"))
        return {name: rates[name] / limit for name, limit in self.limits.items()}

    def _calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Select the certified slack factor with the fewest holdout errors in each stratum.

        Ties go to the most lenient factor. The significance level is Bonferroni-corrected across
        strata. Within a stratum, rejections grow monotonically as slack decreases, so
        fixed-sequence testing needs no further correction.
        """
        with Workspace(metrics.sparkSession) as workspace:
            outcomes = workspace.stage(self._holdout_outcomes(metrics, labels))
            level = (1 - self.confidence) / max(
                outcomes.select("stratum").distinct().count(), 1
            )
            n_good = F.col("n_good")
            n_rejected = F.col("good_rejected")
            # A slack factor cannot be certified unless its empirical risk is below the target.
            is_below_risk = n_rejected < self.risk * n_good
            p_value = F.when(is_below_risk, binomial_cdf(n_rejected, n_good, self.risk))
            n_errors = n_rejected + F.col("bad_kept")
            rank_window = Window.partitionBy("stratum").orderBy(
                n_errors, F.desc("slack")
            )
            certified = outcomes.withColumn("p_value", p_value).where(
                F.col("p_value") <= level
            )
            ranked = certified.withColumn("rank", F.row_number().over(rank_window))
            return stage(
                ranked.where("rank = 1").drop("rank").withColumn("level", F.lit(level))
            )

    def _holdout_outcomes(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``stratum, slack, n_good, good_rejected, bad_kept`` for each slack factor."""
        min_slack = F.greatest(F.lit(0.0), *self._limit_uses().values()).alias("needed")
        valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
            "doc_id", "quality"
        )
        holdout = (
            metrics.where(~F.col("base_failed"))
            .select("doc_id", "stratum", min_slack)
            .join(valid_labels, "doc_id")
            .groupBy("doc_id", "stratum")
            .agg(F.max("needed").alias("needed"), (F.max("quality") == 1).alias("good"))
        )
        is_good = F.col("good")
        is_rejected = F.col("needed") > F.col("slack")
        grid = holdout.withColumn(
            "slack", F.explode(F.lit(sorted(set(map(float, self.ladder)))))
        )
        return grid.groupBy("stratum", "slack").agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )


def _select_holdout(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents if their ids can be broadcast; otherwise return all of them."""
    ids = labels.select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if fits_broadcast(ids)
        else docs
    )


def signals(text: Column | str) -> Column:
    """Return a struct of the text counts used by the quality rules."""
    text = coalesce_text(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(lines_with_words, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def build_trigram(word: Column, place: Column) -> Column:
        prefix = F.concat(word, F.lit(" "), F.get(tokens, place + 1), F.lit(" "))
        return F.concat(prefix, F.get(tokens, place + 2))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_trigrams, i - 1)
            after = F.get(sorted_trigrams, i + 1)
            return (entry["triple"] == before["triple"]) | (
                entry["triple"] == after["triple"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["place"]
        return F.size(
            F.array_distinct(F.flatten(F.transform(starts, _trigram_positions)))
        )

    def count_repeated_words(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams, lambda t, i: F.struct(t.alias("triple"), i.alias("place"))
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed), count_covered_words)
        )

    return let(
        F.array_compact(F.transform(tokens, build_trigram)), count_repeated_words
    )


def _trigram_positions(place: Column) -> Column:
    return F.array(place, place + 1, place + 2)


def _compute_rates(counts: Column) -> dict[str, Column]:
    return {
        "symbol_rate": F.try_divide(counts["n_symbols"], counts["n_words"]),
        "duplicate_line_share": F.try_divide(counts["n_dup_lines"], counts["n_lines"]),
        "repeated_word_share": F.try_divide(
            counts["n_repeat_words"], counts["n_words"]
        ),
        "capital_share": F.try_divide(counts["n_capitals"], counts["word_chars"]),
        "word_length": F.try_divide(counts["word_chars"], counts["n_words"]),
    }
