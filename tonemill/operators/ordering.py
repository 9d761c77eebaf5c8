"""Ranks, row indexes and cumulative sums that never move a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.storage import checkpoint

Order = Sequence[Column | str]

_MAX_MERGED_ROWS = 20_000_000

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def order_by_frequency(item_col: str = "term") -> Order:
    """Order by ``n`` descending, breaking ties in code point order for deterministic results."""
    return [F.desc("n"), F.asc(item_col)]


def take_ordered(df: DataFrame, k: int, order: Order) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order``.

    Each task sends its local top ``k`` to a single final task. If that would be too many rows, they
    are first merged in an intermediate stage with fewer partitions.
    """
    merge_partitions = max(2, _MAX_MERGED_ROWS // max(k, 1))
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > merge_partitions:
        local_index = F.monotonically_increasing_id() % _IDS_PER_TASK
        df = (
            df.sortWithinPartitions(*order)
            .where(local_index < k)
            .repartition(merge_partitions)
        )
    return df.coalesce(merge_partitions).orderBy(*order).limit(k)


def top_k(df: DataFrame, k: int, order: Order, groups: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based ``rank``.

    Each task keeps only ``k`` rows per group before the shuffle. Spark applies this window group
    limit only up to a configured ``k``; above it, groups are ranked with a distributed sort.
    """
    if not groups:
        df = take_ordered(df, k, order)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_exclusive_cumsum(df, "rank", F.lit(1), order, groups).where(
            F.col("rank") < k
        )
        return ranked_df.withColumn("rank", (F.col("rank") + 1).cast("int"))
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def with_row_index(df: DataFrame, output_col: str, order: Order) -> DataFrame:
    """Add a 0-based global row index sorted by ``order``, using a single range shuffle."""
    blocks = _materialize_sorted_blocks(df, order)
    block_stats = blocks.groupBy("_block").agg(
        F.count("*").alias("rows"), F.min("_row").alias("first")
    )
    offsets = block_stats.select(
        "_block",
        (_exclusive_cumsum(F.col("rows"), [], ["_block"]) - F.col("first")).alias(
            "_shift"
        ),
    )
    # Safe to broadcast: ``offsets`` has one row per partition.
    joined_df = blocks.join(F.broadcast(offsets), "_block")
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Order,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, excluding the current row.

    A large group is range-partitioned into consecutive blocks. Each block is summed independently
    and then offset by the totals of the preceding blocks.
    """
    blocks = _materialize_sorted_blocks(df, [*groups, *order]).withColumn(
        "_part", F.struct("_block", *groups)
    )
    block_totals = blocks.groupBy("_part").agg(F.sum(weight).alias("total"))
    preceding_total = _exclusive_cumsum(
        F.col("total"), [f"_part.{group}" for group in groups], ["_part._block"]
    )
    # Only a block's first group can have preceding blocks, so at most one row per partition remains.
    offsets = block_totals.select("_part", preceding_total.alias("_shift")).where(
        F.col("_shift") != 0
    )
    cumsum = _exclusive_cumsum(weight, ["_part"], order) + F.coalesce(
        "_shift", F.lit(0)
    )
    return blocks.join(F.broadcast(offsets), "_part", "left").select(
        *df.columns, cumsum.alias(output_col)
    )


def _materialize_sorted_blocks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, then checkpoint because Spark resamples range bounds per job."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _exclusive_cumsum(value: Column, groups: Sequence[str], order: Order) -> Column:
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
