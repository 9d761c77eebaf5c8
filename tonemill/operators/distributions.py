"""Histograms, density curves and quantiles of term frequencies and text lengths.

Each takes a frequency table (a spectrum): one row per group and distinct value ``x``, with its
number of observations in ``weight``. Counts that sum to T have at most ``sqrt(2T) + 1`` distinct
values, so the table stays small enough for window functions on any corpus, and results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BINS = 50
CURVE_POINTS = 200

# Prevents floating-point rounding from putting a value exactly on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-11


def spectrum(df: DataFrame, value: Column, group_col: str) -> DataFrame:
    """Count the rows for each group and distinct ``value``."""
    return df.groupBy(group_col, value.alias("x")).agg(F.count("*").alias("weight"))


def histogram(
    value_counts: DataFrame, group_col: str, bins: int | None = None
) -> DataFrame:
    """Compute equal-width bins per group as ``bin, low, high, n, density``, including empty bins.

    If ``bins`` is omitted, the bin count follows the Freedman-Diaconis rule. A group with a single
    distinct value gets a range of width 1 centered on it.
    """
    group_window = Window.partitionBy(group_col)
    min_x = F.min("x").over(group_window)
    max_x = F.max("x").over(group_window)
    total = F.sum("weight").over(group_window)
    padding = F.when(min_x == max_x, 0.5).otherwise(0.0)
    if bins is None:
        quartiles = F.percentile("x", [0.25, 0.75], F.col("weight")).over(group_window)
        bin_count = _freedman_diaconis_bins(
            max_x - min_x, quartiles[1] - quartiles[0], total
        )
    else:
        bin_count = F.lit(bins)
    binning_cols = {
        "start": min_x - padding,
        "span": max_x - min_x + 2 * padding,
        "bins": bin_count,
        "total": total,
    }
    start = F.col("start")
    span = F.col("span")
    n_bins = F.col("bins")

    bin_index = F.floor(n_bins * (F.col("x") - start) / span + _EDGE_TOLERANCE)
    binned_df = (
        value_counts.withColumns(binning_cols)
        .groupBy(
            group_col,
            *binning_cols,
            F.least(bin_index, n_bins - 1).cast("int").alias("bin"),
        )
        .agg(F.sum("weight").alias("n"))
        .groupBy(group_col, *binning_cols)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled"))
    )
    n = F.coalesce(F.col("filled")[F.col("bin")], F.lit(0))
    return binned_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), n_bins - 1))
    ).select(
        group_col,
        "bin",
        (start + F.col("bin") * span / n_bins).alias("low"),
        (start + (F.col("bin") + 1) * span / n_bins).alias("high"),
        n.alias("n"),
        (n / (F.col("total") * span / n_bins)).alias("density"),
    )


def _freedman_diaconis_bins(span: Column, iqr: Column, total: Column) -> Column:
    bin_width = 2 * iqr * F.pow(total, -1 / 3)
    bins = (
        F.when(span == 0, 1)
        .when(bin_width == 0, F.floor(F.sqrt(total)))
        .otherwise(F.ceil(F.try_divide(span, bin_width)))
    )
    return F.least(bins, F.lit(MAX_BINS)).cast("int")


def estimate_density(
    value_counts: DataFrame, group_col: str, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE per group as ``point, x, density``, using Scott's bandwidth rule.

    The curve extends three bandwidths beyond the data. Groups with one distinct value are omitted.
    """
    group_window = Window.partitionBy(group_col)
    x, weight, total, bandwidth = (
        F.col(name) for name in ("x", "weight", "total", "bandwidth")
    )
    stats_df = value_counts.withColumns(
        {
            "total": F.sum(weight).over(group_window),
            "least": F.min(x).over(group_window),
            "greatest": F.max(x).over(group_window),
            "mean": F.sum(weight * x).over(group_window)
            / F.sum(weight).over(group_window),
        }
    ).where(F.col("least") < F.col("greatest"))
    variance = F.sum(weight * (x - F.col("mean")) ** 2).over(group_window) / (total - 1)

    start = F.col("least") - 3 * bandwidth
    end = F.col("greatest") + 3 * bandwidth
    grid_x = start + F.col("point") * (end - start) / (num_points - 1)
    distance = (grid_x - x) / bandwidth
    kernel = F.exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        stats_df.withColumn("bandwidth", F.sqrt(variance) * F.pow(total, -1 / 5))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .groupBy(group_col, "point")
        .agg(F.min(grid_x).alias("x"), F.sum(kernel * weight / total).alias("density"))
    )


def percentiles(
    value_counts: DataFrame, group_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile ``x`` per group and ``pct``, with the group size ``n``."""
    group_window = Window.partitionBy(group_col)
    cumulative_df = value_counts.select(
        group_col,
        "x",
        F.sum("weight").over(group_window).alias("n"),
        F.sum("weight").over(group_window.orderBy("x")).alias("reached"),
    )
    return (
        cumulative_df.withColumn("pct", F.explode(F.lit(list(percents))))
        .where(100 * F.col("reached") >= F.col("pct") * F.col("n"))
        .groupBy(group_col, "pct", "n")
        .agg(F.min("x").alias("x"))
    )


def log_frequency_histogram(spectra: DataFrame) -> DataFrame:
    """Compute the histogram of log term frequency, ``ln(n)``, over each scope's distinct terms."""
    return histogram(_to_log_frequencies(spectra), "scope").withColumnRenamed(
        "n", "n_terms"
    )


def log_frequency_density(spectra: DataFrame) -> DataFrame:
    """Estimate the density of log term frequency, ``ln(n)``, over each scope's distinct terms."""
    return estimate_density(_to_log_frequencies(spectra), "scope")


def _to_log_frequencies(spectra: DataFrame) -> DataFrame:
    return spectra.select(
        "scope", F.log("n").alias("x"), F.col("n_terms").alias("weight")
    )
