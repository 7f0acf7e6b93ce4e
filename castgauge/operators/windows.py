"""Evaluation windows: split every series into history and forecast horizon at each task cutoff.

A window *keeps* the valid series in its task's dataset that have enough points on both sides of the cutoff. A *slot*
is one (task, window, series, target) combination, the unit of forecasting and scoring. All tasks and windows share one
query plan, and each series is sliced within its own row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    median,
    size,
    struct,
    transform,
    when,
)

from castgauge.functions import arrays, calendar, frequency
from castgauge.functions.names import column
from castgauge.functions.text import first_match, texts
from castgauge.operators import series as series_ops
from castgauge.session import has_few_splits, repartition_evenly
from castgauge.sources.storage import materialize
from castgauge.sources.tables import read_table

WINDOW_KEY = ["task_id", "window_idx"]
KEPT_KEY = [*WINDOW_KEY, "series_id"]
SLOT_KEY = [*KEPT_KEY, "target_name"]

DEFAULT_TARGETS = ("demand", "visits")
BACKTEST_FOLDS = 3
STEP_PATTERN = "step_pattern"

# Prefix data columns to avoid collisions with task columns, since a dataset may have its own "target" column.
_DATA_PREFIX = "data:"
_CUTOFFS = "_cutoffs"


def expand_windows(tasks: DataFrame) -> DataFrame:
    """Return one row per task and `window_idx`, with either a `cutoff_index` or a `cutoff_time`.

    A time cutoff advances by a calendar step, or by a number of periods at the frequency added by `with_step_patterns`.
    """
    return _explode_windows(_with_cutoffs(tasks))


def _with_cutoffs(tasks: DataFrame) -> DataFrame:
    """Add an array of window cutoffs to each task."""
    step = col("window_step_size")
    cutoff = col("initial_cutoff")
    cutoff_index = cutoff.try_cast("bigint")
    parsed_cols = {
        "_index": cutoff_index,
        "_time": when(cutoff_index.isNull(), cutoff.try_cast("timestamp_ntz")),
        "_unit": calendar.step_unit(step),
        "_count": calendar.step_count(step),
    }

    def build_cutoff(window_idx: Column) -> Column:
        offset = col("_count") * window_idx
        shifted_time = calendar.advance(col("_time"), col("_unit"), offset)
        if STEP_PATTERN in tasks.columns:
            pattern = (
                col(STEP_PATTERN)[name] for name in ("unit", "multiple", "first_time")
            )
            shifted_time = coalesce(
                shifted_time,
                frequency.advance_by_frequency(col("_time"), offset, *pattern),
            )
        return struct(
            window_idx.alias("window_idx"),
            (col("_index") + offset).try_cast("int").alias("cutoff_index"),
            when(window_idx == 0, col("_time"))
            .otherwise(shifted_time)
            .alias("cutoff_time"),
        )

    cutoffs = transform(arrays.indices(col("num_windows")), build_cutoff)
    return (
        tasks.withColumns(parsed_cols)
        .withColumn(_CUTOFFS, arrays.compute_once(cutoffs))
        .drop(*parsed_cols, STEP_PATTERN)
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    return df.select("*", inline(_CUTOFFS)).drop(_CUTOFFS)


def _has_time_cutoff_with_integer_step() -> Column:
    cutoff = col("initial_cutoff").try_cast("bigint")
    step = col("window_step_size").try_cast("bigint")
    return cutoff.isNull() & step.isNotNull()


def needs_frequency(tasks: DataFrame) -> bool:
    """Return whether any task has a time cutoff with an integer step, which requires the dataset's frequency."""
    return not tasks.filter(_has_time_cutoff_with_integer_step()).isEmpty()


def with_step_patterns(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """Add the frequency of each dataset's first series, if any task has a time cutoff with an integer step."""
    if not needs_frequency(tasks):
        return tasks
    reference_series = series_ops.infer_series_frequencies(series).filter(
        "sets_dataset"
    )
    patterns = reference_series.select(
        "dataset_id", struct("unit", "multiple", "first_time").alias(STEP_PATTERN)
    )
    return materialize(tasks.join(patterns, "dataset_id", "left"), "patterned-tasks")


def find_column_problems(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """Find columns referenced by tasks that are missing from the series table or of the wrong kind (static/dynamic)."""
    dynamic_cols = series_ops.dynamic_columns(series)
    static_cols = series_ops.static_columns(series)
    roles = {
        "target": ("target", dynamic_cols),
        "known": ("known_dynamic_columns", dynamic_cols),
        "past": ("past_dynamic_columns", dynamic_cols),
        "static": ("static_columns", static_cols),
    }
    invalid_by_role = [
        struct(
            lit(role).alias("role"),
            array_except(array_compact(task_col), texts(allowed)).alias("names"),
        )
        for role, (task_col, allowed) in roles.items()
    ]
    invalid = tasks.select("task_id", inline(array(*invalid_by_role))).withColumn(
        "column_name", explode("names")
    )
    problem = when(col("column_name").isin(series.columns), "wrong_kind").otherwise(
        "absent"
    )
    return invalid.select("task_id", "role", "column_name", problem.alias("problem"))


def allows_backtest(past_length: Column) -> Column:
    """Return whether the history covers the backtest folds plus more than one horizon of training data."""
    return past_length > (BACKTEST_FOLDS + 1) * col("horizon").cast("bigint")


def has_enough_series_to_tune(n_backtestable: Column, n_total: Column) -> Column:
    """Return whether enough series can be backtested for tuning: 10% of the total, clamped to between 1 and 10."""
    return n_backtestable >= least(lit(10), greatest(lit(1), floor(n_total / 10)))


@dataclass(frozen=True)
class Benchmark:
    """A table of tasks and the series they are evaluated on.

    `targets` are the columns that tasks may forecast. `covariates` default to all other dynamic columns. `spread`
    repartitions the series across all cores before slicing, which only helps if their table has too few input splits.
    `stored_cut` holds the windows materialized by `cut_once`.
    """

    tasks: DataFrame
    series: DataFrame
    targets: Sequence[str] = DEFAULT_TARGETS
    covariates: Sequence[str] | None = None
    spread: bool = False
    stored_cut: DataFrame | None = None

    def __post_init__(self) -> None:
        series_ops.validate_series_schema(
            self.series, [*self.targets, *(self.covariates or ())]
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        targets: Sequence[str] = DEFAULT_TARGETS,
    ) -> Self:
        """Load a benchmark from the `eval_tasks` and `series` tables in `data_dir`."""
        tasks = read_table(spark, data_dir, "eval_tasks")
        series = read_table(spark, data_dir, "series")
        return cls(
            with_step_patterns(tasks, series),
            series,
            targets,
            spread=has_few_splits(series),
        )

    def only(self, condition: Column | str) -> Self:
        """Return a copy with the tasks filtered by `condition`."""
        return replace(self, tasks=self.tasks.filter(condition), stored_cut=None)

    def persist(self) -> Self:
        """Return a copy with the series cached for reuse across models. Release the cache with `series.unpersist()`."""
        return replace(self, series=self.series.persist())

    def cut_once(self, with_covariates: bool = True) -> Self:
        """Return a copy with the windows materialized, so that forecasting and scoring don't each recompute them.

        Only the history and horizon of the array columns that a task references are stored.
        """
        covariates = self.covariate_columns if with_covariates else []
        start = col("cut") - col("past_length") + 1

        def slice_window(name: str) -> Column:
            return F.slice(
                column(_DATA_PREFIX + name), start, col("past_length") + col("horizon")
            )

        dynamic_cols = (*self.targets, *covariates)
        slices = {
            name: when(is_target(name) | is_covariate(name), slice_window(name))
            for name in dynamic_cols
        }
        data_cols = (
            slices
            | {"timestamps": slice_window("timestamps")}
            | {c: self.static(c) for c in self.static_columns}
        )
        sliced_windows = self.kept.select(
            *self.windows.columns,
            "series_id",
            "past_length",
            col("past_length").alias("cut"),
            *(expr.alias(_DATA_PREFIX + name) for name, expr in data_cols.items()),
        )
        return replace(
            self,
            covariates=covariates,
            stored_cut=materialize(sliced_windows, "windows"),
        )

    @property
    def covariate_columns(self) -> list[str]:
        """The dynamic columns that tasks may use as covariates."""
        if self.covariates is not None:
            return list(self.covariates)
        return [
            name
            for name in series_ops.dynamic_columns(self.series)
            if name not in self.targets
        ]

    @property
    def static_columns(self) -> list[str]:
        """The static columns that tasks may use."""
        return series_ops.static_columns(self.series)

    @cached_property
    def windows(self) -> DataFrame:
        """One row per task and window, with the task's columns and the cutoff."""
        return expand_windows(self.tasks)

    @property
    def task_series(self) -> DataFrame:
        """Every `task_id` paired with each `series_id` in its dataset, before filtering. Reads only the key columns."""
        return self.tasks.select("task_id", "dataset_id").join(
            self.series.select(*series_ops.SERIES_KEY), "dataset_id"
        )

    @cached_property
    def kept(self) -> DataFrame:
        """One row per window and valid series of sufficient length, with the task's columns, `cut` and `past_length`.

        Access the series data through `past`, `future` and `static`.
        """
        if self.stored_cut is not None:
            return self.stored_cut
        data_cols = [
            column(c).alias(_DATA_PREFIX + c)
            for c in self.series.columns
            if c not in series_ops.SERIES_KEY
        ]
        well_formed = series_ops.filter_well_formed(self.series).select(
            *series_ops.SERIES_KEY, *data_cols
        )
        well_formed = repartition_evenly(well_formed) if self.spread else well_formed
        # Explode after the join: a row per window would hit the broadcast threshold sooner and shuffle the series.
        series_windows = _explode_windows(
            series_ops.join_valid_series(
                well_formed, self.series, _with_cutoffs(self.tasks)
            )
        )

        timestamps = column(_DATA_PREFIX + "timestamps")
        horizon = col("horizon")
        min_context = col("min_context_length")
        length = size(timestamps)
        index = col("cutoff_index")
        cutoff_time = col("cutoff_time")
        index_split = greatest(
            lit(0), least(length, when(index < 0, length + index).otherwise(index))
        )
        time_split = size(F.filter(timestamps, lambda ts: ts <= cutoff_time))
        # Timestamps are sorted, so two lookups check that a time cutoff leaves enough points before any array scan.
        long_enough = when(
            index.isNotNull(),
            (index_split >= min_context) & (length - index_split >= horizon),
        ).otherwise(
            (get(timestamps, min_context - 1) <= cutoff_time)
            & (get(timestamps, length - horizon) > cutoff_time)
        )
        return (
            series_windows.filter(long_enough)
            .withColumn(
                "cut", when(index.isNotNull(), index_split).otherwise(time_split)
            )
            .withColumn("past_length", least("cut", "max_context_length"))
        )

    @cached_property
    def slots(self) -> DataFrame:
        """`kept` exploded to one row per `target_name`, with that target's `past` and held-out `actual` values."""
        target_name = col("target_name")
        target_arrays = {
            target: column(_DATA_PREFIX + target).cast("array<double>")
            for target in self.targets
        }
        values = first_match(target_arrays, lambda target: target_name == target)
        slots = self.kept.withColumn(
            "target_name", explode(array_intersect("target", texts(self.targets)))
        )
        return slots.withColumns(
            {
                "past": arrays.nan_to_null(_slice_past(values)),
                "actual": arrays.nan_to_null(_slice_future(values)),
            }
        )

    def past(self, name: str) -> Column:
        """Slice an array in `kept` or `slots` to the last `max_context_length` values before the cutoff, NaN as null."""
        return series_ops.nan_to_null(
            _slice_past(column(_DATA_PREFIX + name)), self.series.schema[name].dataType
        )

    def future(self, name: str) -> Column:
        """Slice an array in `kept` or `slots` to the first `horizon` values after the cutoff, NaN as null."""
        return series_ops.nan_to_null(
            _slice_future(column(_DATA_PREFIX + name)),
            self.series.schema[name].dataType,
        )

    def static(self, name: str) -> Column:
        """Return a static column of `kept` or `slots`, or null if the task doesn't reference it."""
        return when(array_contains("static_columns", name), column(_DATA_PREFIX + name))

    def coverage(self) -> DataFrame:
        """Report each window's kept and dropped series counts, history lengths, and whether tuning is possible."""
        past_length = col("past_length")
        # Lengths have low cardinality, so the built-in exact median needs little state even for a huge dataset.
        window_stats = self.kept.groupBy(*WINDOW_KEY).agg(
            count("*").alias("n_kept"),
            F.min(past_length).alias("min_past"),
            median(past_length).alias("median_past"),
            count_if(allows_backtest(past_length)).alias("n_tunable"),
        )
        valid_counts = (
            series_ops.filter_valid_series(self.series)
            .groupBy("dataset_id")
            .agg(count("*").alias("n_sound"))
        )
        counts = self.windows.join(valid_counts, "dataset_id", "left").join(
            window_stats, WINDOW_KEY, "left"
        )
        return counts.fillna(0, ["n_sound", "n_kept", "n_tunable"]).select(
            *WINDOW_KEY,
            "n_kept",
            (col("n_sound") - col("n_kept")).alias("n_dropped"),
            "min_past",
            "median_past",
            "n_tunable",
            has_enough_series_to_tune(col("n_tunable"), col("n_kept")).alias(
                "can_tune"
            ),
        )


def is_target(name: str) -> Column:
    """Return whether the task forecasts this column."""
    return array_contains("target", name)


def is_known_covariate(name: str) -> Column:
    """Return whether the task exposes this column's future values to models. Never true for one of its targets."""
    return array_contains("known_dynamic_columns", name) & ~is_target(name)


def is_covariate(name: str) -> Column:
    """Return whether the task lists this column as a known or past-only covariate."""
    return array_contains("known_dynamic_columns", name) | array_contains(
        "past_dynamic_columns", name
    )


def _slice_past(values: Column) -> Column:
    return F.slice(values, col("cut") - col("past_length") + 1, "past_length")


def _slice_future(values: Column) -> Column:
    return F.slice(values, col("cut") + 1, "horizon")
