"""Combine datasets that share a schema into one benchmark, applying each task's column mapping."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from castgauge.functions.calendar import from_nanos
from castgauge.functions.names import column
from castgauge.functions.text import first_match, texts
from castgauge.operators import series as series_ops
from castgauge.operators.joins import lookup_join
from castgauge.operators.series import ALL_NUMERIC, SERIES_KEY, SeriesProfile
from castgauge.operators.windows import Benchmark, with_step_patterns
from castgauge.sources.storage import materialize

# Tasks read the same series if they share these settings and the target name used for univariate expansion.
_SOURCE_COLUMNS = [
    "dataset_path",
    "dataset_config",
    "id_column",
    "timestamp_column",
    "generate_univariate_targets_from",
]
# These columns are part of the series key in this library's own tables, so they are included in the series ID.
_KEY_PARTS = ("dataset_id", "file_id", "target_name")
_TIME_ARRAY_TYPES = ("array<timestamp_ntz>", "array<timestamp>", "array<date>")
# Spark reads arrays of nanosecond timestamps as this type.
_NANOSECOND_ARRAY_TYPE = "array<bigint>"


class LoadedTasks(NamedTuple):
    """Tasks with their series, plus the series profile if validation was required."""

    benchmark: Benchmark
    inspection: SeriesProfile | None


def _has_univariate_expansion() -> Column:
    return isnotnull("generate_univariate_targets_from")


def dataset_id() -> Column:
    """Hash a task's source settings into an ID shared by all tasks that read the same series."""
    return xxhash64(
        to_json(
            struct(
                *_SOURCE_COLUMNS,
                when(_has_univariate_expansion(), col("target")).alias("expanded_as"),
            )
        )
    )


class _ColumnRoles:
    """The columns of a schema, grouped by the roles their data types support."""

    def __init__(self, rows: DataFrame, tasks: DataFrame):
        dtypes = {
            field.name: field.dataType
            for field in rows.schema
            if field.name != "_source"
        }
        candidates = [
            name
            for name, dtype in dtypes.items()
            if dtype.simpleString() == _NANOSECOND_ARRAY_TYPE
        ]
        referenced_df = (
            tasks.filter(col("timestamp_column").isin(candidates))
            .select("timestamp_column")
            .distinct()
        )
        nanosecond_columns = (
            [name for (name,) in referenced_df.collect()] if candidates else []
        )
        timestamp_columns = [
            name
            for name, dtype in dtypes.items()
            if dtype.simpleString() in _TIME_ARRAY_TYPES
        ]
        self.times = {
            name: transform(column(name), from_nanos) for name in nanosecond_columns
        }
        self.times |= {
            name: column(name).cast("array<timestamp_ntz>")
            for name in timestamp_columns
        }
        self.scalars = [
            name for name, dtype in dtypes.items() if isinstance(dtype, AtomicType)
        ]
        values_df = rows.select(
            *(
                column(n)
                for n in dtypes
                if n not in (*self.times, *SERIES_KEY, "timestamps")
            )
        )
        self.dynamic = series_ops.dynamic_columns(values_df)
        self.numeric = series_ops.numeric_columns(values_df)
        self.static = series_ops.static_columns(values_df)

    def expanded(self) -> Column:
        """Return the columns that a task expands into univariate series, or null if it has no expansion."""
        requested = col("generate_univariate_targets_from")
        return when(requested == texts([ALL_NUMERIC]), texts(self.numeric)).otherwise(
            array_distinct(requested)
        )

    def first_misfit(self) -> Column:
        """Return an error message for a task's first missing or incompatible column, or null if all are valid."""
        roles = {
            "id": (array("id_column"), texts(self.scalars)),
            "timestamp": (array("timestamp_column"), texts(self.times)),
            "target": (coalesce(self.expanded(), "target"), texts(self.numeric)),
            "known": (col("known_dynamic_columns"), texts(self.dynamic)),
            "past": (col("past_dynamic_columns"), texts(self.dynamic)),
            "static": (
                col("static_columns"),
                array_remove(texts(self.static), col("id_column")),
            ),
        }
        errors = []
        for role, (requested, allowed) in roles.items():
            invalid_name = get(array_except(requested, allowed), 0)
            column_exists = invalid_name.isin(
                [*self.times, *self.scalars, *self.dynamic]
            )
            reason = when(column_exists, ": wrong_kind").otherwise(": absent")
            errors.append(concat(lit(f"{role} column "), invalid_name, reason))
        return coalesce(*errors)


def load_named_datasets(
    tasks: DataFrame, rows: DataFrame, require_clean: bool
) -> tuple[LoadedTasks | None, DataFrame]:
    """Return the valid tasks (None if there are none) and the `task_id`, `status` and `reason` of rejected tasks.

    A task's dataset consists of the rows with the same `_source`.
    """
    roles = _ColumnRoles(rows, tasks)
    tasks = tasks.withColumn("reason", roles.first_misfit())
    valid_tasks_df = tasks.filter("reason IS NULL")

    def collect_column_names(*array_columns: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(concat(*array_columns)))))

    # Only valid tasks are aggregated, so each name is either a schema column or a univariate expansion target.
    column_names_df = valid_tasks_df.agg(
        collect_column_names("target"),
        collect_column_names("known_dynamic_columns", "past_dynamic_columns"),
    )
    targets, covariates = column_names_df.first()
    loaded_tasks = None
    if targets:
        series_table_df = _build_series_table(rows, valid_tasks_df, roles)
        series_df = series_table_df.drop("_expanded", "_expanded_as")
        profile = SeriesProfile.of(series_df).stored() if require_clean else None
        if require_clean:
            first_error = F.min(
                format_string("series %s: %s", "series_id", "problem")
            ).alias("flaw")
            tasks = tasks.join(
                profile.problems().groupBy("dataset_id").agg(first_error),
                "dataset_id",
                "left",
            )
            tasks = materialize(
                tasks.withColumn("reason", coalesce("reason", "flaw")).drop("flaw"),
                "checked-tasks",
            )
        runnable_df = with_step_patterns(
            tasks.filter("reason IS NULL").drop("reason", "_source"), series_df
        )
        loaded_tasks = LoadedTasks(
            Benchmark(
                runnable_df,
                _expand_to_univariate(series_table_df, roles, targets),
                targets,
                covariates,
            ),
            profile,
        )
    return loaded_tasks, tasks.filter("reason IS NOT NULL").select(
        "task_id", lit("bad_dataset").alias("status"), "reason"
    )


def _match_option(options: Mapping[str, Column], selector_column: str) -> Column:
    return first_match(options, lambda option: col(selector_column) == option)


def _build_series_table(
    rows: DataFrame, tasks: DataFrame, roles: _ColumnRoles
) -> DataFrame:
    """Build a series table with one copy of each source row per distinct task column mapping."""
    mappings_df = tasks.select(
        "_source",
        col("dataset_id").alias("_dataset_id"),
        col("id_column").alias("_id_column"),
        col("timestamp_column").alias("_time_column"),
        roles.expanded().alias("_expanded"),
        when(_has_univariate_expansion(), col("target")[0]).alias("_expanded_as"),
    )
    base_id = _match_option(
        {name: column(name).cast("string") for name in roles.scalars}, "_id_column"
    )
    qualifiers = [
        when(col("_id_column") != name, col(name))
        for name in _KEY_PARTS
        if name in roles.scalars
    ]
    mappings_df = materialize(mappings_df.distinct(), "dataset-readings")
    return lookup_join(
        rows, mappings_df, ["_source"], list(map(column, roles.scalars))
    ).select(
        col("_dataset_id").alias("dataset_id"),
        concat_ws("/", *qualifiers, base_id).alias("series_id"),
        _match_option(roles.times, "_time_column").alias("timestamps"),
        *map(column, [*roles.dynamic, *roles.static]),
        "_expanded",
        "_expanded_as",
    )


def _expand_to_univariate(
    series_df: DataFrame, roles: _ColumnRoles, targets: list[str]
) -> DataFrame:
    """Unpivot each expanded column into its own row, with ID `<id>_<column>` and its values in the target column.

    A target that is not a numeric column in the schema is added as a new column, with arrays of nulls in all other rows.
    """
    values = _match_option(
        {name: column(name).cast("array<double>") for name in roles.numeric}, "_column"
    )
    null_array = array_repeat(lit(None).cast("double"), size("timestamps"))
    defaults = {
        name: column(name) if name in roles.numeric else null_array for name in targets
    }
    target_columns = {
        name: when(col("_expanded_as") == name, values).otherwise(default)
        for name, default in defaults.items()
    }
    rows = series_df.withColumn(
        "_column", explode(coalesce("_expanded", array(lit(None))))
    )
    rows = rows.withColumns(
        target_columns | {"series_id": concat_ws("_", "series_id", "_column")}
    )
    return rows.drop("_expanded", "_expanded_as", "_column")
