"""Fixed-size sketches and summaries that are built per partition and then merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.operators.ordering import top_k
from tonemill.storage import stage

# Each input task builds its own sketch. These are first merged into this many buckets, so that no
# single task has to read all of them.
_MERGE_BUCKETS = 512

# Tracking this many items takes 65,536 slots and bounds the error at 3.5 / 65,536 of the rows.
_MAX_TRACKED_ITEMS = 40_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def _lane() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def heavy_hitters(
    df: DataFrame, item_col: str, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null ``total`` and its approximate top items as ``leaders``.

    ``leaders`` is an array of at most ``k`` ``item, count`` structs in descending count order. It
    omits items whose count is within the sketch's error bound.
    """
    sketch = F.expr(f"approx_top_k_accumulate(`{item_col}`, {_MAX_TRACKED_ITEMS})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {k})"
    )
    partial_sketches = (
        df.where(F.col(item_col).isNotNull())
        .groupBy(*groups, _lane())
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
    )
    # Group by a dummy key: a global aggregate on empty input fails, as Spark cannot combine zero sketches.
    grouped = partial_sketches.groupBy(*groups, (F.col("total") > 0).alias("_filled"))
    return grouped.agg(F.sum("total").alias("total"), top_items.alias("leaders")).drop(
        "_filled"
    )


def frequent_items(
    df: DataFrame, item_col: str, k: int, groups: Sequence[str]
) -> DataFrame:
    """Return each group's top ``k`` items with ``rank``, ``estimate`` and the group's ``total``.

    For a near-uniform group, the sketch may return fewer than ``k`` items. The remaining items are
    then all tied within the error bound, so the first ``k`` are counted exactly as a fallback.
    """
    group_key = F.struct(*groups).alias("_group")
    sketch_results = stage(
        heavy_hitters(df, item_col, k, groups).select(group_key, "total", "leaders")
    )
    estimates = sketch_results.select(
        "_group", F.inline("leaders").alias(item_col, "estimate"), "total"
    )
    covered_count = F.aggregate(
        "leaders.count", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    incomplete_groups = sketch_results.where(
        (F.size("leaders") < k) & (covered_count != F.col("total"))
    )
    if not incomplete_groups.isEmpty():
        group_rows = (
            df.where(F.isnotnull(item_col))
            .select(group_key, item_col)
            .join(incomplete_groups, "_group")
        )
        remaining_rows = group_rows.where(
            ~F.array_contains("leaders.item", F.col(item_col))
        )
        # Each task keeps only the rows of its first ``k`` items before the shuffle.
        item_rank = F.dense_rank().over(Window.partitionBy("_group").orderBy(item_col))
        fallback_rows = remaining_rows.withColumn("_place", item_rank).where(
            F.col("_place") <= k
        )
        exact_counts = fallback_rows.groupBy("_group", item_col, "total").agg(
            F.count("*").alias("estimate")
        )
        estimates = estimates.unionByName(exact_counts)
    candidates = estimates.select("_group.*", item_col, "estimate", "total")
    return top_k(candidates, k, [F.desc("estimate"), item_col], groups)


def estimate_distinct_counts(
    df: DataFrame, values: Mapping[str, Column], group_key: Column, scopes: Column
) -> DataFrame:
    """Estimate the distinct non-null ``values`` per ``scope``, with an exact count of ``rows``.

    Rows are sketched once per ``group_key``. ``scopes`` lists the scopes that each group belongs
    to, so overlapping scopes need only a sketch merge rather than a second pass.
    """
    partial_sketches = df.groupBy(group_key, _lane()).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(value, _LOG_REGISTERS).alias(name)
            for name, value in values.items()
        ),
    )
    return (
        partial_sketches.withColumn("scope", F.explode(scopes))
        .groupBy("scope")
        .agg(
            F.sum("rows").alias("rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in values
            ),
        )
    )


def aggregate_by_position(
    df: DataFrame, array_col: str, groups: Sequence[str]
) -> DataFrame:
    """Compute exact ``rows, n_nonzero, total`` per group and ``pos`` of equal-length arrays."""
    summary = Summarizer.metrics("count", "numNonZeros", "sum").summary(
        array_to_vector(array_col)
    )
    partial_summaries = df.groupBy(*groups, _lane()).agg(summary.alias("summary"))
    position_stats = F.zip_with(
        vector_to_array("summary.numNonZeros"),
        vector_to_array("summary.sum"),
        lambda n_nonzero, total: F.struct(
            n_nonzero.cast("bigint").alias("filled"), total.alias("total")
        ),
    )
    return (
        partial_summaries.select(
            *groups, "summary.count", F.posexplode(position_stats).alias("pos", "cell")
        )
        .groupBy(*groups, "pos")
        .agg(
            F.sum("count").alias("rows"),
            F.sum("cell.filled").alias("n_nonzero"),
            F.sum("cell.total").alias("total"),
        )
    )
