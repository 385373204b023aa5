"""Order-dependent calculations over groups that are too large for one task.

A plain window sorts each group in a single task. These operators range-partition the rows into
slices, run windows within each slice, and carry only one aggregate per slice across its boundary.
Boundaries are chosen up front from a sample, so the rows are materialized once and shuffled once.

Ordering is always ascending, with nulls first. Negate a numeric column to sort it descending.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaargraph.functions.values import explode_rows
from bazaargraph.operators.joins import lookup_join
from bazaargraph.session import get_shuffle_partitions
from bazaargraph.sources.scratch import materialize

# Approximate number of rows sampled per slice to choose boundaries, regardless of table size.
_SAMPLES_PER_SLICE = 32


class _RangeSlices(NamedTuple):
    """Rows tagged with their ``slice``, and the sort key at which the next slice begins."""

    rows: DataFrame
    next_cut: Column


def _slice_boundaries(sort_keys: DataFrame, n_slices: int) -> Column:
    """Return a sorted array of up to ``n_slices - 1`` approximate quantiles of ``_place``."""
    n_samples = _SAMPLES_PER_SLICE * n_slices
    sampled = sort_keys.sample(n_samples / max(n_samples, sort_keys.count()), seed=0)
    sorted_sample = (
        sampled.orderBy("_place")
        .limit(2 * n_samples)
        .toArrow()["_place"]
        .combine_chunks()
    )
    indices = sorted(
        {i * len(sorted_sample) // n_slices for i in range(n_slices)} - {0}
    )
    boundaries = pa.ListArray.from_arrays(
        [0, len(indices)], sorted_sample.take(pa.array(indices, pa.int64()))
    )
    schema = sort_keys.select(F.array("_place").alias("cuts")).schema
    return sort_keys.sparkSession.createDataFrame(
        pa.table({"cuts": boundaries}), schema
    ).scalar()


def _assign_slices(df: DataFrame, order: Sequence[Column | str]) -> _RangeSlices:
    """Assign rows to slices by binary search on the boundaries. Materialized row ids break ties."""
    materialized = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    sliced = materialized.withColumns(
        {"_place": F.struct(*order, "_row"), "slice": F.lit(0)}
    )
    n_slices = get_shuffle_partitions(df.sparkSession)
    slice_id = F.col("slice")
    boundaries = _slice_boundaries(sliced.select("_place"), n_slices)
    for bit in reversed(range((n_slices - 1).bit_length())):
        reaches_boundary = F.get(boundaries, slice_id + (2**bit - 1)) <= F.col("_place")
        sliced = sliced.withColumn(
            "slice", slice_id + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    return _RangeSlices(sliced.drop("_row", "_place"), F.get(boundaries, "slice"))


def _repartition_by_slice(slices: _RangeSlices) -> DataFrame:
    """Use the slice id as the partition id, since hashing would put several slices in one task."""
    return slices.rows.repartitionById(
        get_shuffle_partitions(slices.rows.sparkSession), "slice"
    )


def with_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a ``slice`` column numbering consecutive, roughly equal-sized ranges of ``order``.

    Each slice is a partition, so a window within slices needs no further shuffle. Tied rows may
    be split across slices.
    """
    return _repartition_by_slice(_assign_slices(df, order))


def _with_preceding_aggregate(
    slices: _RangeSlices,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows of each group.

    Adds ``in_slice`` for rows in the current slice and ``before_slice`` for rows in earlier slices.
    """
    boundary_group = {key: slices.next_cut[key] for key in keys}
    in_boundary_group = reduce(
        and_, [F.col(key).eqNullSafe(boundary_group[key]) for key in keys], F.lit(True)
    )
    carry_window = Window.partitionBy(*keys).orderBy("slice")
    carryover = (
        slices.rows.groupBy("slice")
        .agg(aggregate(F.when(in_boundary_group, value)).alias("part"))
        .withColumns({**boundary_group, "slice": F.col("slice") + 1})
        .select(
            *keys,
            "slice",
            aggregate(F.col("part")).over(carry_window).alias("before_slice")
        )
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggregates = _repartition_by_slice(slices).withColumn(
        "in_slice", aggregate(value).over(preceding_window)
    )
    # Only one group can span each boundary, so there is at most one carryover row per slice.
    return lookup_join(
        local_aggregates, F.broadcast(carryover), [*keys, "slice"], "left"
    )


def _preceding_sum() -> Column:
    return F.coalesce("before_slice", F.lit(0)) + F.coalesce("in_slice", F.lit(0))


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, or 0 for its first row."""
    summed = _with_preceding_aggregate(
        _assign_slices(df, [*keys, *order]), keys, order, value, F.sum
    )
    return summed.select(*df.columns, _preceding_sum().alias(output_col))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. With no keys, the whole table is one group."""
    return with_preceding_sum(df, keys, order, F.lit(1), output_col).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_preceding_max(
    df: DataFrame, order: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows, or null if there is none."""
    aggregated = _with_preceding_aggregate(
        _assign_slices(df, order), (), order, F.col(value_col), F.max
    )
    return aggregated.select(
        *df.columns, F.greatest("before_slice", "in_slice").alias(output_col)
    )


def lower_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median per key, taking the lower middle value when the count is even."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(key, value_col).count()
    slices = _assign_slices(counts, [key, value_col])
    median_ranks = slices.rows.groupBy(key).agg(
        F.ceil(F.sum("count") / 2).alias("middle")
    )
    cumulative = _with_preceding_aggregate(
        slices, [key], [value_col], F.col("count"), F.sum
    )
    is_median = (F.col("middle") - _preceding_sum()).between(1, F.col("count"))
    return (
        lookup_join(cumulative, median_ranks, key)
        .filter(is_median)
        .select(key, F.col(value_col).alias(output_col))
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_micros: int,
    output_col: str,
) -> DataFrame:
    """Add a per-group sum of ``value_col`` over the trailing ``window_micros``, bounds inclusive.

    Uses a sweep line: each value is added to a running sum at its timestamp and subtracted just
    after its window ends, and each row reads the sum at its own timestamp. This takes one sort,
    regardless of how many rows fall in a window.
    """
    time_micros = F.unix_micros(time_col)
    amount = F.col(value_col)
    sweep_events = explode_rows(
        {"_instant": time_micros, "_reads": F.lit(False), "_change": amount},
        {"_instant": time_micros, "_reads": F.lit(True), "_change": 0 * amount},
        {
            "_instant": time_micros + window_micros + 1,
            "_reads": F.lit(False),
            "_change": -amount,
        },
    )
    order = ["_instant", "_reads"]
    summed = with_preceding_sum(
        df.select("*", sweep_events), keys, order, F.col("_change"), output_col
    )
    return summed.filter("_reads").select(*df.columns, output_col)
