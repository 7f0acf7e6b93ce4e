"""Parse files with one row per variable, where the `timestamps` and `values` cells each contain an array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    explode,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from castgauge.functions import arrays, calendar, frequency
from castgauge.functions.numbers import defined, integer_divide
from castgauge.functions.text import lookup, to_time
from castgauge.operators.file_series import FILE_KEY, with_problem
from castgauge.sources.files import get_column_cells, row_count

TARGET = "target"
COVARIATE = "covariate"

_COLUMNS = ("variable_name", "variable_type", "timestamps", "values")


def _parse_array(cell: Column, element_type: str) -> Column:
    """Parse a JSON or Python-style list (single quotes, None); return null if it is not a list of `element_type`."""
    as_json = when(
        cell.rlike(r"(?s)\A\s*\[.*\]\s*\z"), replace(cell, lit("None"), lit("null"))
    )
    return from_json(as_json, f"array<{element_type}>")


def _parse_variable(row: Column, variable_type: str | None) -> Column:
    """Parse a row into a variable struct. Non-list cells become empty arrays; non-numeric lists leave `values` null."""
    times = transform(
        coalesce(_parse_array(row["timestamps"], "string"), array()), to_time
    )
    empty_fallback = when(_parse_array(row["values"], "string").isNull(), array())
    values = coalesce(
        transform(_parse_array(row["values"], "double"), defined), empty_fallback
    )
    if variable_type is not None:
        matches_type = row["variable_type"] == variable_type
        times = when(matches_type, times)
        values = when(matches_type, values)
    metadata_fields = row["variable_name"].alias("name"), row["variable_type"].alias(
        "type"
    )
    return struct(*metadata_fields, times.alias("times"), values.alias("values"))


def with_variables(parsed: DataFrame, variable_type: str | None = None) -> DataFrame:
    """Replace a parsed file's `columns` with `variables`, an array of struct(name, type, times, values).

    If `variable_type` is given, only arrays for that type are parsed. Other variables keep just their name and type.
    """
    null_cells = array_repeat(lit(None).cast("string"), row_count())
    rows = arrays_zip(
        *(coalesce(get_column_cells(name), null_cells).alias(name) for name in _COLUMNS)
    )
    variables = transform(rows, lambda row: _parse_variable(row, variable_type))
    return parsed.withColumn("variables", arrays.compute_once(variables)).drop(
        "columns"
    )


def _filter_variables_by_type(variable_type: str | None) -> Column:
    return (
        col("variables")
        if variable_type is None
        else F.filter("variables", lambda v: v["type"] == variable_type)
    )


def _any_malformed(variables: Column | str) -> Column:
    def is_well_formed(variable: Column) -> Column:
        has_unique_name = (
            size(F.filter("variables.name", lambda name: name == variable["name"])) == 1
        )
        lengths_match = array_size(variable["values"]).eqNullSafe(
            size(variable["times"])
        )
        return has_unique_name & lengths_match & forall(variable["times"], isnotnull)

    return ~forall(variables, is_well_formed)


def summarise_file_variables(
    parsed: DataFrame, variable_type: str | None = None
) -> DataFrame:
    """Return each file's `variables`, optionally filtered by type, and its target and covariate counts."""
    selected = _filter_variables_by_type(variable_type)
    return with_problem(
        with_variables(parsed), {"a variable is malformed": _any_malformed(selected)}
    ).withColumns(
        {
            "variables": selected,
            "n_targets": size(_filter_variables_by_type(TARGET)),
            "n_covariates": size(_filter_variables_by_type(COVARIATE)),
        }
    )


def align_variables(files: DataFrame) -> DataFrame:
    """Return one row per file and timestamp in any variable, with each variable's mean non-null value at that time.

    All of a file's points are already in one row, so they are sorted and grouped within it to avoid a shuffle.
    """

    def to_points(variable: Column, index: Column) -> Column:
        return zip_with(
            variable["times"],
            variable["values"],
            lambda ts, value: struct(
                ts.alias("ts"), index.alias("variable"), value.alias("value")
            ),
        )

    def group_by_timestamp(points: Column) -> Column:
        segments = arrays.split_segments(
            points, lambda i: points[i]["ts"] != get(points, i - 1)["ts"]
        )
        return transform(
            segments,
            lambda segment: F.slice(points, segment["start"] + 1, segment["length"]),
        )

    def compute_variable_mean(_: Column, index: Column) -> Column:
        return arrays.mean(
            F.filter("moment", lambda point: point["variable"] == index)["value"]
        )

    point_groups = arrays.let(
        sort_array(flatten(transform("variables", to_points))), group_by_timestamp
    )
    count_cols = ["n_targets", "n_covariates"]
    valid_files = files.filter("problem IS NULL").select(
        "file_id",
        col("variables.name").alias("variable_names"),
        *count_cols,
        arrays.compute_once(point_groups).alias("all"),
    )
    return valid_files.withColumn("moment", explode("all")).select(
        "file_id",
        col("moment")[0]["ts"].alias("ts"),
        "variable_names",
        transform("variable_names", compute_variable_mean).alias("variable_values"),
        *count_cols,
    )


def prepare_target_files(parsed: DataFrame) -> DataFrame:
    """Return each file's `targets`, a resampling `grid` inferred from their most common time step, and task settings."""
    times = sort_array(array_distinct(array_compact(flatten("targets.times"))))
    step = calendar.interval_to_seconds(
        arrays.commonest(arrays.lagged_differences(col("times"), 1))
    )
    files = (
        with_variables(parsed, TARGET)
        .withColumn("targets", _filter_variables_by_type(TARGET))
        .withColumn("times", times)
        .withColumn("step", step)
        .withColumn("unit", frequency.resampling_unit(col("step")))
    )
    unit = col("unit")
    grid = struct(
        unit,
        frequency.resampling_count(col("step"), unit).alias("count"),
        get("times", 0).alias("first"),
        arrays.last(col("times")).alias("last"),
    )
    settings = frequency.task_settings(
        frequency.SETTINGS_BY_RESAMPLING_UNIT, lambda name: unit == name
    )
    checks = {
        "a target is malformed": _any_malformed("targets"),
        "fewer than two times": size("times") < 2,
    }
    validated = with_problem(files, checks).withColumns(
        {"grid": grid, "settings": settings}
    )
    return validated.select(
        *FILE_KEY, "path", "problem", "targets", "grid", "settings.*"
    )


class _TimeGrid:
    """A file's zero-indexed resampling periods: fixed-width from the first day's or week's start, or whole months."""

    def __init__(self, grid: Column):
        unit = grid["unit"]
        first_ts = grid["first"]
        self._label_shift = calendar.seconds_to_interval(
            when(unit == "W", 6 * calendar.DAY).otherwise(0)
        )
        first_label = when(unit == "W", calendar.week_end(first_ts)).otherwise(
            calendar.midnight(first_ts)
        )
        self._origin = first_label - self._label_shift
        seconds = lookup({**calendar.FIXED_UNIT_SECONDS, "W": calendar.WEEK}, unit)
        self._width = calendar.seconds_to_interval(seconds * grid["count"])
        self._months = lookup(calendar.PERIOD_END_MONTHS, unit)
        self._skipped = self._from_origin(first_ts)
        self.size = self.period(grid["last"]) + 1

    def _from_origin(self, ts: Column) -> Column:
        month_based_index = integer_divide(calendar.month_number(ts), self._months)
        return coalesce(
            integer_divide(ts - self._origin, self._width), month_based_index
        )

    def period(self, ts: Column) -> Column:
        """Return the index of the period containing the timestamp."""
        return (self._from_origin(ts) - self._skipped).cast("int")

    def labels(self) -> Column:
        """Return each period's label: its start if it is shorter than a week, otherwise 00:00 on its last day."""
        first = self._skipped
        last = self._skipped + self.size - 1
        start = self._origin + self._label_shift
        period_ends = transform(
            sequence(
                (first + 1) * self._months,
                (last + 1) * self._months,
                self._months.cast("bigint"),
            ),
            lambda next_month: calendar.midnight(
                date_sub(calendar.month_start(next_month), 1)
            ),
        )
        return coalesce(
            sequence(
                start + self._width * first, start + self._width * last, self._width
            ),
            period_ends,
        )


def regular_series(files: DataFrame) -> DataFrame:
    """Resample each target with a non-null value to its file's grid: the mean per period, or null for empty periods."""
    grid = _TimeGrid(col("grid"))
    group_keys = [*FILE_KEY, "grid", "name"]
    variables = files.filter("problem IS NULL").select(
        *FILE_KEY, "grid", inline("targets")
    )
    points = variables.select(
        *group_keys, inline(arrays_zip("times", "values"))
    ).filter("values IS NOT NULL")
    periods = points.groupBy(*group_keys, grid.period(col("times")).alias("period"))
    means = periods.agg(defined(avg("values")).alias("mean"))
    sparse_series = means.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("period", "mean"))).alias("known")
    )

    def make_null_array(length: Column) -> Column:
        return array_repeat(lit(None).cast("double"), length)

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        previous_period = coalesce(get("known", index - 1)["period"], lit(-1))
        return array_append(
            make_null_array(entry["period"] - previous_period - 1), entry["mean"]
        )

    trailing_nulls = make_null_array(
        grid.size - arrays.last(col("known"))["period"] - 1
    )
    return sparse_series.select(
        *FILE_KEY,
        col("name").alias("series_id"),
        grid.labels().alias("timestamps"),
        concat(flatten(transform("known", pad_preceding_gap)), trailing_nulls).alias(
            "target"
        ),
    )
