"""Convert parsed long, wide and sequence files into time series.

Each layout has one function that adds file-level metadata, including the `problem` that causes a file to be skipped,
and one that builds series from the valid files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    format_string,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from castgauge.functions import arrays, calendar
from castgauge.functions.text import first_matching_name, is_number, texts, to_time
from castgauge.sources.files import get_column_cells, row_count

# Candidate names for the ID and timestamp columns of a long table, in order of preference.
ID_NAMES = ("id", "series_id", "item_id", "unique_id", "ts_id", "ID")
TIME_NAMES = ("timestamp", "date", "time", "datetime", "ds", "Date", "Timestamp")

DEFAULT_SERIES_ID = "series_0"
TIME_SAMPLE_SIZE = 5
FILE_KEY = ["file_id", "dataset_id"]

_SEQUENCE_START = "2000-01-01"
_INVALID_TIME_MESSAGE = "a cell of the time column is not a time"


def with_problem(files: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Set `problem` to the name of the first matching check, unless it is already set."""
    return files.withColumn("problem", coalesce("problem", first_matching_name(checks)))


def first_existing_column(names: Sequence[str]) -> Column:
    """Return the first of `names` that exists as a column in the file."""
    return get(array_intersect(texts(names), "columns.name"), 0)


def _is_numeric(column: Column) -> Column:
    return forall(column["cells"], lambda cell: cell.isNull() | is_number(cell))


def _first_text_column(predicate: Callable[[Column], Column]) -> Column:
    matches = F.filter(
        "columns",
        lambda c: ~array_contains("numeric_columns", c["name"]) & predicate(c["cells"]),
    )
    return get(matches, 0)["name"]


def detect_long_layout(parsed_df: DataFrame) -> DataFrame:
    """Add `id_column`, `timestamp_column` and `target_columns`, matched by name or else inferred from the values."""

    def has_low_cardinality(cells: Column) -> Column:
        return 2 * size(array_distinct(array_compact(cells))) < size(cells)

    def starts_with_timestamps(cells: Column) -> Column:
        return forall(
            F.slice(cells, 1, TIME_SAMPLE_SIZE),
            lambda cell: cell.isNull() | to_time(cell).isNotNull(),
        )

    roles = {
        "id_column": coalesce(
            first_existing_column(ID_NAMES), _first_text_column(has_low_cardinality)
        ),
        "timestamp_column": coalesce(
            first_existing_column(TIME_NAMES),
            _first_text_column(starts_with_timestamps),
        ),
    }
    return (
        parsed_df.withColumn(
            "numeric_columns", F.filter("columns", _is_numeric)["name"]
        )
        .withColumns(roles)
        .withColumn("target_columns", array_except("numeric_columns", array(*roles)))
    )


def long_files(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate each long-format file and return its `ids`, `times` and `targets`, plus the columns in `keep`."""
    layout_df = detect_long_layout(parsed_df).withColumn(
        "times", transform(get_column_cells(col("timestamp_column")), to_time)
    )
    checks = {
        "no time column": isnull("timestamp_column"),
        "no numeric column": size("target_columns") == 0,
        _INVALID_TIME_MESSAGE: exists("times", isnull),
    }
    return with_problem(layout_df, checks).select(
        *FILE_KEY,
        *keep,
        "path",
        "problem",
        coalesce(
            get_column_cells(col("id_column")),
            array_repeat(lit(DEFAULT_SERIES_ID), row_count()),
        ).alias("ids"),
        "times",
        F.filter(
            "columns", lambda column: array_contains("target_columns", column["name"])
        ).alias("targets"),
    )


def long_series(files: DataFrame) -> DataFrame:
    """Build one series per file, ID and target column. Duplicate timestamps are preserved in file order."""
    row_index = col("row")
    targets_df = files.filter("problem IS NULL").select("*", inline("targets"))
    points_df = targets_df.select("*", posexplode("cells").alias("row", "cell")).select(
        *FILE_KEY,
        col("ids")[row_index].alias("series_id"),
        col("name").alias("target_name"),
        struct(
            col("times")[row_index].alias("ts"),
            row_index,
            col("cell").cast("double").alias("value"),
        ).alias("point"),
    )
    group_keys = [*FILE_KEY, "series_id", "target_name"]
    grouped_df = (
        points_df.filter("series_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(sort_array(collect_list("point")).alias("p"))
    )
    return grouped_df.selectExpr(*group_keys, "p.ts AS timestamps", "p.value AS target")


def detect_wide_layout(parsed_df: DataFrame) -> DataFrame:
    """Extract `times` from each wide file's timestamp (or else first) column, and other numeric columns as `targets`."""
    # Resolve the time column once per file. Inside the lambda below, the name lookup would run for every column.
    with_time_column_df = parsed_df.withColumn(
        "time_column",
        coalesce(first_existing_column(["timestamp"]), get("columns.name", 0)),
    )
    time_column = col("time_column")
    layout_df = with_time_column_df.select(
        *FILE_KEY,
        "path",
        "problem",
        transform(get_column_cells(time_column), to_time).alias("times"),
        F.filter(
            "columns",
            lambda column: (column["name"] != time_column) & _is_numeric(column),
        ).alias("targets"),
    )
    return with_problem(layout_df, {_INVALID_TIME_MESSAGE: exists("times", isnull)})


def wide_series(files: DataFrame) -> DataFrame:
    """Build one series per file and non-empty column, dropping nulls and sorting by timestamp, then file order."""

    def build_point(cell: Column, row_index: Column) -> Column:
        fields = (
            col("times")[row_index].alias("ts"),
            row_index.alias("row"),
            cell.cast("double").alias("value"),
        )
        return when(cell.isNotNull(), struct(*fields))

    points = sort_array(array_compact(transform("cells", build_point)))
    targets_df = files.filter("problem IS NULL").select("*", inline("targets"))
    series_df = targets_df.withColumn("p", arrays.compute_once(points)).filter(
        "size(p) > 0"
    )
    return series_df.selectExpr(
        *FILE_KEY, "name AS series_id", "p.ts AS timestamps", "p.value AS target"
    )


def sequence_series(files: DataFrame) -> DataFrame:
    """Build one series per line of numbers, with an ID derived from the line index and synthetic daily timestamps."""
    start = lit(_SEQUENCE_START).cast("timestamp_ntz")
    day_offsets = arrays.indices(size("target"))
    lines_df = files.select(*FILE_KEY, posexplode("sequences").alias("line", "target"))
    return lines_df.select(
        *FILE_KEY,
        format_string("series_%04d", "line").alias("series_id"),
        transform(
            day_offsets,
            lambda day: start + calendar.seconds_to_interval(calendar.DAY) * day,
        ).alias("timestamps"),
        "target",
    )
