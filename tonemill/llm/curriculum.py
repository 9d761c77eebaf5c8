"""Mix sources into a single training order whose proportions change over time.

A source's schedule gives its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. Its integral determines the source's share of the word budget.
The integral up to a given time, scaled to the source's target, is its cumulative demand: the number
of its words that training should have consumed by then. Inverting that curve gives each document a
scheduled time, and a range sort on those times interleaves the sources. Everything is a DataFrame
expression, and no source has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.arrays import let
from tonemill.functions.names import quoted_column_names
from tonemill.llm.lanes import salted_lookup_join
from tonemill.llm.words import word_count
from tonemill.operators.ordering import with_row_index, with_exclusive_cumsum
from tonemill.storage import Workspace, stage

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """A data mix of ``budget`` times the corpus word count, capped at ``max_epochs`` per source.

    A source uses its entry in ``schedules``, or else an entry of ``rotation``, assigned round-robin
    over all sources in code point order with nulls last. A source's shortfall is redistributed to
    the others by weight. Documents are sampled whole, in a random order determined by ``seed``, so
    each source ends up within half a document of its target.

    Null or wordless text has size 0 and is never sampled. A null source is treated as a separate
    source. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and empty
    input gives an empty result. Ties in scheduled time are broken by ``doc_id``. Text is never
    truncated for counting, and other columns are ignored regardless of their names.
    """

    schedules: Mapping[str, Schedule] = field(default_factory=dict)
    rotation: Sequence[Schedule] = ((1, 1),)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        for schedule in [*self.schedules.values(), *self.rotation]:
            if len(schedule) < 2 or not all(
                0 <= weight < math.inf for weight in schedule
            ):
                raise ValueError(
                    f"A schedule needs two or more weights from 0 up: {schedule}"
                )

    def plan(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, moments`` for each document.

        ``moments`` holds the scheduled time of each copy, as a fraction of training from 0 to 1.
        """
        with Workspace(docs_df.sparkSession) as workspace:
            sizes_df = workspace.stage(_sizes(docs_df))
            sources_df = self._with_targets(workspace.stage(self._sources(sizes_df)))
            sort_keys = [F.xxhash64("doc_id", F.lit(self.seed)), "doc_id"]
            offsets_df = with_exclusive_cumsum(
                sizes_df, "before", F.col("size"), sort_keys, ["source"]
            )
            joined_df = salted_lookup_join(
                _with_null_safe_key(offsets_df),
                _with_null_safe_key(sources_df).drop("source"),
                "key",
                "doc_id",
            )

            def midpoint_offset(epoch: Column) -> Column:
                return (
                    epoch * F.col("source_size") + F.col("before") + F.col("size") / 2
                )

            midpoints = F.transform(
                F.sequence(F.lit(0), F.lit(self.max_epochs - 1)), midpoint_offset
            )
            within_target = F.filter(
                midpoints,
                lambda offset: (offset < F.col("target")) & (F.col("size") > 0),
            )
            scheduled_times = F.transform(
                within_target, lambda offset: _time_at_demand(offset / F.col("target"))
            )
            plan_df = joined_df.withColumn("moments", scheduled_times)
            sampled_words = (F.col("size") * F.size("moments")).alias("taken")
            columns = [
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "source",
                "moments",
            ]
            return stage(plan_df.select(*columns))

    def report(self, docs_df: DataFrame) -> DataFrame:
        """Return the plan with ``moments`` replaced by the ``positions`` of each document's copies."""
        plan_df = self.plan(docs_df)
        sorted_positions = F.sort_array(F.collect_list("position")).alias("positions")
        positions_df = training_order(plan_df).groupBy("doc_id").agg(sorted_positions)
        report_df = plan_df.drop("moments").join(positions_df, "doc_id", "left")
        return report_df.withColumn("positions", F.coalesce("positions", F.array()))

    def arrange(self, docs_df: DataFrame) -> DataFrame:
        """Return the training data: one row of ``docs_df`` per copy, sorted by ``position``.

        The added ``epoch`` and ``position`` columns replace any input columns with those names.
        """
        order_by_doc = training_order(self.plan(docs_df)).groupBy("doc_id")
        copies_df = order_by_doc.agg(
            F.collect_list(F.struct("epoch", "position")).alias("position")
        )
        base_df = docs_df.drop("epoch", "position")
        sampled_df = base_df.join(copies_df, "doc_id").dropDuplicates(["doc_id"])
        exploded_df = sampled_df.select(
            *quoted_column_names(base_df), F.inline("position")
        )
        return exploded_df.repartitionByRange("position").sortWithinPartitions(
            "position"
        )

    def _sources(self, sizes_df: DataFrame) -> DataFrame:
        """Return ``source, source_size, weight`` and the demand curve ``pieces`` for each source."""
        totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        ranked_df = with_row_index(totals_df, "turn", [F.asc_nulls_last("source")])
        rotation_index = (F.col("turn") % len(self.rotation)).cast("int")
        overrides = [
            F.when(F.col("source") == source, _build_schedule_curve(schedule))
            for source, schedule in self.schedules.items()
        ]
        curve = F.coalesce(
            *overrides,
            F.array(*map(_build_schedule_curve, self.rotation))[rotation_index],
        )
        return ranked_df.withColumn("curve", curve).select(
            "source", "source_size", "curve.*"
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add each source's word ``target`` by weighted water-filling of the budget, up to its cap."""
        cap = self.max_epochs * F.col("source_size")
        weight = F.col("weight")
        words_per_weight, prev_n_capped = 0.0, -1
        while True:
            is_capped = cap <= words_per_weight * weight
            remaining_budget = self.budget * F.sum("source_size") - F.sum(
                F.when(is_capped, cap).otherwise(0)
            )
            budget_per_weight = F.try_divide(
                remaining_budget, F.sum(F.when(~is_capped, weight))
            )
            n_capped, next_words_per_weight = sources_df.agg(
                F.count_if(is_capped), budget_per_weight
            ).first()
            if n_capped <= prev_n_capped or next_words_per_weight is None:
                return sources_df.withColumn(
                    "target", F.least(cap.cast("double"), words_per_weight * weight)
                )
            words_per_weight = next_words_per_weight
            prev_n_capped = n_capped


def training_order(plan_df: DataFrame) -> DataFrame:
    """Return ``doc_id, epoch, moment, position`` for each copy in a plan. Positions are 0-based."""
    copies_df = plan_df.select(
        "doc_id", F.posexplode("moments").alias("epoch", "moment")
    )
    return with_row_index(copies_df, "position", ["moment", "doc_id", "epoch"])


def _sizes(docs_df: DataFrame) -> DataFrame:
    source = F.col("source").cast("string").alias("source")
    size_and_source = F.struct(word_count("text").alias("size"), source)
    sizes_df = docs_df.where(F.isnotnull("doc_id")).select(
        "doc_id", size_and_source.alias("sized")
    )
    return (
        sizes_df.groupBy("doc_id")
        .agg(F.max("sized").alias("sized"))
        .select("doc_id", "sized.*")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``source`` in a struct."""
    return df.withColumn("key", F.struct("source"))


def _build_schedule_curve(schedule: Schedule) -> Column:
    """Return a schedule's integral as ``weight`` and its linear ``pieces`` scaled to unit area."""
    width = 1 / (len(schedule) - 1)
    cumulative_areas = [
        0,
        *accumulate(width * (left + right) / 2 for left, right in pairwise(schedule)),
    ]
    scale = cumulative_areas[-1] or 1
    segments = [
        F.struct(
            F.lit(i * width).alias("start"),
            F.lit(cumulative_areas[i] / scale).alias("demand"),
            F.lit(left / scale).alias("rate"),
            F.lit((right - left) / width / scale).alias("slope"),
        )
        for i, (left, right) in enumerate(pairwise(schedule))
    ]
    return F.struct(
        F.lit(float(cumulative_areas[-1])).alias("weight"),
        F.array(*segments).alias("pieces"),
    )


def _time_at_demand(demand: Column) -> Column:
    """Return the time at which cumulative demand, as a fraction of target, reaches ``demand``."""

    def solve(segment: Column) -> Column:
        # Solve rate * t + slope * t^2 / 2 = remaining, in a form that allows a slope of 0.
        remaining = demand - segment["demand"]
        sqrt_discriminant = F.sqrt(
            F.greatest(
                segment["rate"] ** 2 + 2 * segment["slope"] * remaining, F.lit(0.0)
            )
        )
        return segment["start"] + 2 * remaining / (segment["rate"] + sqrt_discriminant)

    started_segments = F.filter("pieces", lambda segment: segment["demand"] < demand)
    return let(F.element_at(started_segments, -1), solve)
