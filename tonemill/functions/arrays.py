"""Array expressions that Spark does not have built in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream expressions reuse its result.

    Spark inlines a projected expression into the filters and lambdas that reference it, which
    would evaluate it several times per row. Generator output is never inlined.
    """
    return F.explode(F.array(value))


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each adjacent pair, returning one element fewer than ``items``."""

    def map_pairs(arr: Column) -> Column:
        num_pairs = F.greatest(F.size(arr) - 1, F.lit(0))
        return F.zip_with(F.slice(arr, 1, num_pairs), F.slice(arr, 2, num_pairs), func)

    return let(items, map_pairs)


def prefix_scan(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of ``items`` under an associative ``func``, such as a sum.

    Appending to an accumulator would copy it for every element, so this uses a Hillis-Steele
    scan, which doubles the offset at each step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda item, i: F.when(i < offset, item).otherwise(
                func(acc[i - offset], item)
            ),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        )

    return let(items, scan)


def zip_with_next(items: str) -> Column:
    """Pair each array element with its successor in a struct; the last is paired with null."""
    return F.arrays_zip(items, F.slice(items, 2, F.size(items)))


def tally(items: Column) -> Column:
    """Count each distinct item, returning ``struct<item, n>`` entries in ascending item order."""

    def run_length_encode(sorted_items: Column) -> Column:
        def mark_run_start(item: Column, index: Column) -> Column:
            return F.when(~item.eqNullSafe(F.get(sorted_items, index - 1)), index)

        def compute_run_lengths(run_starts: Column) -> Column:
            return F.transform(
                run_starts,
                lambda start, i: F.struct(
                    sorted_items[start].alias("item"),
                    (
                        F.coalesce(F.get(run_starts, i + 1), F.size(sorted_items))
                        - start
                    ).alias("n"),
                ),
            )

        return let(
            F.array_compact(F.transform(sorted_items, mark_run_start)),
            compute_run_lengths,
        )

    return let(F.sort_array(items), run_length_encode)


def count_occurrences(items: Column, value: int | float | str) -> Column:
    """Count the array elements equal to ``value``."""
    return F.size(F.filter(items, lambda item: item == value))
