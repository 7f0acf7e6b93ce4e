"""Skew-tolerant window functions over ordered groups that may be too large for a single task.

`Window.partitionBy(key)` sends each group to a single task. This module range-partitions skewed groups into *segments*
by their order column and evaluates windows per segment. State that spans segments (running totals, group totals and
lookback rows) is computed from the skewed groups only and merged back in. Results never depend on the segment
boundaries. All other groups use a regular window.

There are at most `MAX_SEGMENT_BOUNDARIES` boundaries in total, which bounds the size of every broadcast in this module.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    get,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from castgauge.functions.numbers import defined
from castgauge.session import MIN_SEGMENT_ROWS, get_setting, get_parallelism
from castgauge.sources.storage import materialize

MAX_SEGMENT_BOUNDARIES = 20_000

_SEGMENTS_PER_TASK = 8
_SAMPLES_PER_SEGMENT = 20
_SEGMENT = "_segment"
_LAST_SEGMENT = "_last_segment"
_OVERLAP = "_borrowed"
_GLOBAL_KEY = "_everything"


def _estimate_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> pa.Table | None:
    """Return each skewed group's key and its sorted segment start values as `_cuts`, or None if no group is skewed.

    Like Spark's range partitioning, this estimates the boundaries from a random sample. They are collected once,
    because every later pass must use the same boundaries.
    """
    spark = df.sparkSession
    total_rows = df.count()
    num_segments = min(
        MAX_SEGMENT_BOUNDARIES, _SEGMENTS_PER_TASK * get_parallelism(spark)
    )
    rows_per_segment = max(
        get_setting(spark, MIN_SEGMENT_ROWS), total_rows // num_segments
    )
    if total_rows <= rows_per_segment:
        return None
    samples_per_segment = min(_SAMPLES_PER_SEGMENT, rows_per_segment)
    boundaries = (
        df.select(*keys, order_column)
        .sample(fraction=samples_per_segment / rows_per_segment, seed=0)
        .withColumn(
            "_probe", row_number().over(Window.partitionBy(*keys).orderBy(order_column))
        )
        .filter(col("_probe") % samples_per_segment == 0)
        .limit(MAX_SEGMENT_BOUNDARIES)
        .groupBy(*keys)
        .agg(sort_array(collect_set(order_column)).alias("_cuts"))
        .toArrow()
    )
    return boundaries if boundaries.num_rows else None


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups, if any, with a segment index added."""
    boundaries = _estimate_segment_boundaries(df, keys, order_column)
    if boundaries is None:
        return df, None
    schema = df.select(*keys, array(order_column).alias("_cuts")).schema
    boundaries_df = broadcast(df.sparkSession.createDataFrame(boundaries, schema))
    skewed_df = df.join(boundaries_df, list(keys)).withColumns(
        {_SEGMENT: lit(0), _LAST_SEGMENT: size("_cuts")}
    )
    # Binary search for the number of boundaries at or before each row, using one projection per step.
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        candidate_segment = col(_SEGMENT) + (1 << bit)
        boundary_reached = get("_cuts", candidate_segment - 1) <= col(order_column)
        skewed_df = skewed_df.withColumn(
            _SEGMENT, when(boundary_reached, candidate_segment).otherwise(col(_SEGMENT))
        )
    return df.join(boundaries_df, list(keys), "left_anti"), skewed_df.drop("_cuts")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and ordered by a non-null column that is unique within each group.

    `whole` holds the groups that fit in one task and `segmented` the skewed ones, as returned by `split_skewed_groups`.
    """

    whole: DataFrame
    segmented: DataFrame | None
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_column: str) -> Self:
        """Group `df`, which should be cheap to scan more than once. Without keys, all rows form one group."""
        if not keys:
            df = df.withColumn(_GLOBAL_KEY, lit(True))
            keys = [_GLOBAL_KEY]
        return cls(*split_skewed_groups(df, keys, order_column), keys, order_column)

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns that depend only on the current row."""
        return self.with_windowed(lambda _: columns)

    def with_windowed(self, columns: Callable[[WindowSpec], dict[str, Column]]) -> Self:
        """Add or replace columns over the ordered window. Lookback is limited to the rows provided by `with_history`."""
        unsegmented_df = self.whole.withColumns(columns(self._window()))
        if self.segmented is None:
            return replace(self, whole=unsegmented_df)
        return replace(
            self,
            whole=unsegmented_df,
            segmented=self.segmented.withColumns(columns(self._window(_SEGMENT))),
        )

    def with_history(self, lookback: int, category: Column | None = None) -> Self:
        """Add the preceding `lookback` rows to each segment as overlap for window functions. Call this at most once.

        If `category` (a low-cardinality expression) is given, the last `lookback` rows *per category* are added,
        however far back they are. This is needed to forward-fill across long gaps.
        """
        if self.segmented is None:
            return self
        df = self.segmented.withColumn(
            "_kind", lit(0) if category is None else category
        )
        reverse_row_number = row_number().over(
            Window.partitionBy(*self.keys, _SEGMENT, "_kind").orderBy(desc(self.order))
        )
        tails_df = df.withColumn("_from_end", reverse_row_number).filter(
            col("_from_end") <= lookback
        )
        # Replicate each row to later segments, up to the one where `lookback` rows of its category have followed it.
        expiry_segment = lead(_SEGMENT, lookback).over(self._window("_kind"))
        overlap_df = (
            tails_df.withColumn("_until", coalesce(expiry_segment, col(_LAST_SEGMENT)))
            .filter(col("_until") > col(_SEGMENT))
            .withColumn(_SEGMENT, explode(sequence(col(_SEGMENT) + 1, "_until")))
            .withColumn(_OVERLAP, lit(True))
            .drop("_kind", "_from_end", "_until")
        )
        return replace(
            self,
            segmented=self.segmented.withColumn(_OVERLAP, lit(False)).unionByName(
                overlap_df
            ),
        )

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add the cumulative sum of a non-null integer `amount` within each group, including the current row."""
        unsegmented_df = self.whole.withColumn(
            name, F.sum(amount).over(cumulative_window(self._window()))
        )
        if self.segmented is None:
            return replace(self, whole=unsegmented_df)
        segment_keys = [*self.keys, _SEGMENT]
        non_overlap_amount = when(self._is_own(), amount)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        segment_totals_df = self.segmented.groupBy(*segment_keys).agg(
            F.sum(non_overlap_amount).alias("_amount")
        )
        offsets_df = segment_totals_df.select(
            *segment_keys, F.sum("_amount").over(preceding_window).alias("_offset")
        )
        partial_sums_df = self.segmented.withColumn(
            name,
            F.sum(non_overlap_amount).over(cumulative_window(self._window(_SEGMENT))),
        )
        running_totals_df = partial_sums_df.join(
            broadcast(offsets_df), segment_keys
        ).withColumn(name, col(name) + zeroifnull("_offset"))
        return replace(
            self, whole=unsegmented_df, segmented=running_totals_df.drop("_offset")
        )

    def with_position(self, name: str) -> Self:
        """Add a zero-based row number within each group."""
        return self.with_running_total(name, lit(1)).with_columns(
            **{name: col(name) - 1}
        )

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to every row. Each expression must be a single aggregate function."""
        group_window = Window.partitionBy(*self.keys)
        unsegmented_df = self.whole.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.segmented is None:
            return replace(self, whole=unsegmented_df)
        groups = self.segmented.filter(self._is_own()).groupBy(*self.keys)
        totals_df = groups.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return replace(
            self,
            whole=unsegmented_df,
            segmented=self.segmented.join(broadcast(totals_df), list(self.keys)),
        )

    def to_lists(self, entry: Column, name: str) -> DataFrame:
        """Collect each group's entries into a sorted array. `entry` must be a struct that starts with the order column.

        Segments are sorted separately and then concatenated, but the resulting array must still fit in one row.
        """
        sorted_entries = sort_array(collect_list(entry)).alias(name)
        arrays_df = self.whole.groupBy(*self.keys).agg(sorted_entries)
        if self.segmented is None:
            return arrays_df
        segment_arrays_df = (
            self.segmented.filter(self._is_own())
            .groupBy(*self.keys, _SEGMENT)
            .agg(sorted_entries)
        )
        concatenated = flatten(sort_array(collect_list(struct(_SEGMENT, name)))[name])
        return arrays_df.unionByName(
            segment_arrays_df.groupBy(*self.keys).agg(concatenated.alias(name))
        )

    def to_frame(self) -> DataFrame:
        """Return the original rows with the added columns."""
        if self.segmented is None:
            return self.whole.drop(_GLOBAL_KEY)
        non_overlap_df = self.segmented.filter(self._is_own()).drop(
            _SEGMENT, _LAST_SEGMENT, _OVERLAP
        )
        return self.whole.unionByName(non_overlap_df).drop(_GLOBAL_KEY)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _is_own(self) -> Column:
        return ~col(_OVERLAP) if _OVERLAP in self.segmented.columns else lit(True)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to run from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_position(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a zero-based row number, per group or globally. `order_by` must be unique within each group."""
    groups = OrderedGroups.of(
        df.withColumn("_order", struct(*order_by)), keys, "_order"
    )
    return groups.with_position("position").to_frame().drop("_order")


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute the exact median of each group's non-missing values. Groups with no such values are omitted.

    Spark's `median` holds all distinct values of a group in one task's memory. This function instead counts each
    distinct value, ranks the values by cumulative count and averages the middle one or two.
    """
    values_df = df.select(*keys, defined(value).alias("_value")).filter(
        isnotnull("_value")
    )
    counts_df = materialize(values_df.groupBy(*keys, "_value").count(), "value-counts")
    ranked_df = (
        OrderedGroups.of(counts_df, keys, "_value")
        .with_running_total("_through", col("count"))
        .with_totals(_all=F.sum("count"))
        .to_frame()
    )
    middle_values_df = ranked_df.filter(
        "2 * _through >= _all AND 2 * (_through - count) <= _all"
    )
    return middle_values_df.groupBy(*keys).agg(defined(avg("_value")).alias(name))
