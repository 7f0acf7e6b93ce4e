"""Detect the id, time and target columns of a long-format table of any size and convert it to series.

The detection rules match `file_series.detect_long_layout`, which applies them to many small files at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from castgauge.functions.names import column
from castgauge.functions.numbers import defined
from castgauge.functions.text import to_time
from castgauge.operators.file_series import (
    ID_NAMES,
    DEFAULT_SERIES_ID,
    TIME_NAMES,
    TIME_SAMPLE_SIZE,
)
from castgauge.operators.ordered import OrderedGroups
from castgauge.sources.storage import materialize
from castgauge.sources.tables import SchemaError, require_columns

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


@dataclass(frozen=True)
class Layout:
    """Column roles of a long-format table. Without an id column, all rows form one series."""

    id_column: str | None
    time_column: str
    targets: Sequence[str]
    static_columns: Sequence[str] = ()


def _columns_of_type(df: DataFrame, data_types: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def _detect_id_column(df: DataFrame) -> str | None:
    candidates = [name for name in ID_NAMES if name in df.columns]
    string_columns = _columns_of_type(df, StringType)
    if candidates or not string_columns:
        return next(iter(candidates), None)
    low_cardinality = df.agg(
        *(2 * count_distinct(column(name)) < count("*") for name in string_columns)
    ).first()
    return next(
        (
            name
            for name, is_candidate in zip(string_columns, low_cardinality)
            if is_candidate
        ),
        None,
    )


def _detect_time_column(df: DataFrame, sort_key: Column | None) -> str | None:
    candidates = [name for name in TIME_NAMES if name in df.columns] + _columns_of_type(
        df, _TIME_TYPES
    )
    string_columns = _columns_of_type(df, StringType)
    if candidates or not string_columns:
        return next(iter(candidates), None)
    checks = [
        bool_and(column(name).isNull() | to_time(column(name)).isNotNull())
        for name in string_columns
    ]
    sample = (df if sort_key is None else df.orderBy(sort_key)).limit(TIME_SAMPLE_SIZE)
    return next(
        (
            name
            for name, is_parseable in zip(string_columns, sample.agg(*checks).first())
            if is_parseable
        ),
        None,
    )


def detect_layout(
    df: DataFrame,
    id_column: str | None = None,
    time_column: str | None = None,
    static_columns: Sequence[str] = (),
    targets: Sequence[str] | None = None,
    order_column: str | None = None,
) -> Layout:
    """Infer unspecified id and time columns by name, then by content. Targets default to the other numeric columns.

    `order_column` defines the row order and is excluded from detection.
    """
    require_columns(
        df,
        filter(None, [id_column, time_column, *static_columns, *(targets or ())]),
        "The table",
    )
    data = df.drop(order_column) if order_column else df
    id_column = id_column or _detect_id_column(data)
    time_column = time_column or _detect_time_column(
        data, column(order_column) if order_column else None
    )
    numeric_columns = [
        name
        for name in _columns_of_type(data, NumericType)
        if name not in (id_column, time_column, *static_columns)
    ]
    if time_column is None or not (targets or numeric_columns):
        raise SchemaError(
            f"Found no time column or no numeric column among {data.columns}"
        )
    return Layout(id_column, time_column, targets or numeric_columns, static_columns)


def _place(df: DataFrame) -> Column:
    """Return a sort key for the source row order.

    A scan may read file splits in any order, so the key starts with the file path and block offset when available.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    return struct(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )


def assign_row_keys(
    df: DataFrame, layout: Layout, order_column: str | None = None
) -> DataFrame:
    """Pack each row into a `row` struct keyed by `series_id`, `ts` and `line` (`order_column` or source position)."""
    time = column(layout.time_column)
    is_string = layout.time_column in _columns_of_type(df, StringType)
    series_id = (
        lit(DEFAULT_SERIES_ID) if layout.id_column is None else column(layout.id_column)
    )
    return df.select(
        series_id.cast("string").alias("series_id"),
        (to_time(time) if is_string else time.cast("timestamp_ntz")).alias("ts"),
        (column(order_column) if order_column else _place(df)).alias("line"),
        struct(*map(column, df.columns)).alias("row"),
    )


def long_to_series(
    df: DataFrame, layout: Layout, dataset_id: int = 0, order_column: str | None = None
) -> DataFrame:
    """Convert a long-format table to a series table, dropping rows with a null id or timestamp.

    Duplicate timestamps are kept in `line` order. Static values come from the first point of each series.
    """
    keyed = assign_row_keys(df, layout, order_column)
    row = col("row")
    targets = [defined(row[name].cast("double")).alias(name) for name in layout.targets]
    values = struct(
        *targets, *(row[name].alias(name) for name in layout.static_columns)
    ).alias("values")
    points = keyed.dropna(subset=["series_id", "ts"]).select(
        "series_id", struct("ts", "line").alias("at"), values
    )
    # Generated row ids can change when the DataFrame is recomputed, so materialize them once.
    points = points if order_column else materialize(points, "points")
    series = OrderedGroups.of(points, ["series_id"], "at").to_lists(
        struct("at", "values"), "points"
    )
    return series.select(
        lit(dataset_id).cast("bigint").alias("dataset_id"),
        "series_id",
        col("points.at.ts").alias("timestamps"),
        *(col("points.values")[name].alias(name) for name in layout.targets),
        *(
            col("points")[0]["values"][name].alias(name)
            for name in layout.static_columns
        ),
    )
