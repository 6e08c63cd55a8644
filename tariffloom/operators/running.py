"""Skew-resistant window functions that split hot keys across tasks.

``Window.partitionBy("customer_id")`` sends a reseller with a third of all events to a single
task. :func:`add_window_measures` produces the same results with balanced tasks:

1. Sampling identifies the keys that are too large for one task, and the range boundaries at which
   to split them into slices. Every other key is a single slice.
2. The rows are shuffled once, by key and slice, and a regular window runs over each slice.
3. For split keys, the carry (the contribution of the key's other slices) is computed from one
   partial aggregate per slice and joined back. There are only a few boundaries and carry rows per
   task, regardless of the data, so both are broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tariffloom.session import materialize

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 50

_SLICE_COLUMN = "_slice"
_GLOBAL_KEY_COLUMN = "_everything"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over a window frame of a key's rows. Build one with the functions below.

    ``fold`` is the aggregate function, and ``merge`` combines the carry from other slices with
    the result within the row's own slice. ``backwards`` scans the rows in descending order.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_FRAME
    backwards: bool = False

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.backwards else F.asc
        return Window.partitionBy(*keys).orderBy(*map(direction, order_by))

    def slice_summary(self, order_by: Sequence[str]) -> Column:
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = F.min_by if self.backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _merge_sums(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))


def _merge_prefer_local(carried: Column, own: Column) -> Column:
    return F.coalesce(own, carried)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return cumulative_sum(F.lit(1))


def cumulative_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum up to and including the current row; 0 if all are null."""
    return WindowMeasure(value, F.sum, _merge_sums, _CUMULATIVE_FRAME)


def partition_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key; null if all are null."""
    return WindowMeasure(value, F.sum, F.coalesce, _UNBOUNDED_FRAME)


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the maximum value over the preceding rows."""
    return WindowMeasure(value, F.max, F.greatest)


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(value, _last_non_null, _merge_prefer_local)


def next_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(value, _last_non_null, _merge_prefer_local, backwards=True)


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    materialized: bool = False,
    slice_rows: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Without keys, all rows form one global window. Null is treated as a regular key. ``order_by``
    should be unique within a key, because tied rows stay in one slice. Pass only the required
    columns: the input is read more than once, so it is checkpointed unless the caller has already
    ``materialized`` it.

    With ``slice_rows``, keys are split only into slices of about that many rows, and there is at
    least one task per ``slice_rows`` input rows. The result can then be written partitioned by key
    without another shuffle: one file for a small key, and one per slice for a large one.
    """
    columns = df.columns
    if not keys:
        df, keys = df.withColumn(_GLOBAL_KEY_COLUMN, F.lit(True)), [_GLOBAL_KEY_COLUMN]
    if not materialized:
        df = materialize(df)
    num_rows = max(df.count(), 1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(shuffle_partitions, math.ceil(num_rows / _SAMPLES_PER_SLICE))
    num_slices = num_tasks * _SLICES_PER_TASK
    if slice_rows:
        num_slices = math.ceil(num_rows / slice_rows)
        num_tasks = max(num_tasks, num_slices)
        num_rows = num_slices * slice_rows
    sliced = _assign_slices(df, num_rows, keys, order_by, num_slices)
    carry = _compute_slice_carry(sliced.filter("_is_cut"), keys, order_by, measures)

    # Assign a key's slices to consecutive partitions; hashing could put several in the same one.
    partition_id = F.pmod(
        F.hash(*keys).cast("long") + F.col(_SLICE_COLUMN), F.lit(num_tasks)
    ).cast("int")
    repartitioned = sliced.withColumn("_task", partition_id).repartitionById(
        num_tasks, "_task"
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_carry_{name}"))
        for name in (*keys, _SLICE_COLUMN)
    ]
    measure_columns = []
    for name, measure in measures.items():
        slice_window = measure.window(
            [*keys, _SLICE_COLUMN, "_task"], order_by
        ).rowsBetween(*measure.frame)
        local_result = measure.fold(measure.value).over(slice_window)
        measure_columns.append(
            measure.merge(F.col(f"_carry_{name}"), local_result).alias(name)
        )
    return repartitioned.join(F.broadcast(carry), join_conditions, "left").select(
        *columns, *measure_columns
    )


def _assign_slices(
    df: DataFrame,
    num_rows: int,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Add each row's slice index: the number of its key's range boundaries that precede it."""
    key = F.struct(*keys)
    sort_key = F.struct(*order_by)
    sample_size = min(num_rows, num_slices * _SAMPLES_PER_SLICE)
    rank = F.row_number().over(Window.partitionBy("_key").orderBy("_place"))
    boundaries = materialize(
        df.sample(sample_size / num_rows, seed=0)
        .select(key.alias("_key"), sort_key.alias("_place"))
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % math.ceil(sample_size / num_slices) == 0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )
    sliced = df.join(F.broadcast(boundaries), key == F.col("_key"), "left").withColumns(
        {
            "_is_cut": F.col("_cuts").isNotNull(),
            "_place": sort_key,
            _SLICE_COLUMN: F.lit(0),
        }
    )
    # Binary search over the boundaries, resolving one bit of the slice index per step.
    for bit in reversed(range((2 * num_slices).bit_length())):
        is_past_boundary = f"get(_cuts, {_SLICE_COLUMN} + {2**bit - 1}) < _place"
        sliced = sliced.withColumn(
            _SLICE_COLUMN,
            F.expr(f"{_SLICE_COLUMN} + if({is_past_boundary}, {2**bit}, 0)"),
        )
    return sliced.drop("_key", "_cuts", "_place")


def _compute_slice_carry(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """For each slice of a split key, aggregate the contribution of the key's other slices."""
    partial_aggregates = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            measure.slice_summary(order_by).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_columns = {name: F.col(name) for name in (*keys, _SLICE_COLUMN)}
    for name, measure in measures.items():
        frame = (
            _UNBOUNDED_FRAME if measure.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
        )
        carry_window = measure.window(keys, [_SLICE_COLUMN]).rowsBetween(*frame)
        carry_columns[name] = measure.fold(F.col(name)).over(carry_window)
    return partial_aggregates.select(
        *(value.alias(f"_carry_{name}") for name, value in carry_columns.items())
    )
