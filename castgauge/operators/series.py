"""Series tables: one row per time series, with timestamps, targets and covariates stored as equal-length arrays."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    broadcast,
    col,
    concat_ws,
    count,
    create_map,
    exists,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
)

from castgauge.functions import arrays, frequency
from castgauge.functions.names import column
from castgauge.functions.numbers import defined
from castgauge.functions.text import matching_names, first_matching_name
from castgauge.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from castgauge.sources.storage import materialize
from castgauge.sources.tables import SchemaError, read_table, require_columns

SERIES_KEY = ["dataset_id", "series_id"]
ALL_NUMERIC = "__ALL__"

_FLOAT_TYPES = (DoubleType, FloatType)


def dynamic_columns(series: DataFrame) -> list[str]:
    """Return the names of the array columns, excluding `timestamps`."""
    return [
        f.name
        for f in series.schema
        if isinstance(f.dataType, ArrayType) and f.name != "timestamps"
    ]


def numeric_columns(series: DataFrame) -> list[str]:
    """Return the names of the dynamic columns with a numeric element type."""
    schema = series.schema
    return [
        name
        for name in dynamic_columns(series)
        if isinstance(schema[name].dataType.elementType, NumericType)
    ]


def static_columns(series: DataFrame) -> list[str]:
    """Return the names of the non-array columns, excluding the series key."""
    return [
        f.name
        for f in series.schema
        if not isinstance(f.dataType, ArrayType) and f.name not in SERIES_KEY
    ]


def nan_to_null(values: Column, dtype: DataType) -> Column:
    """Replace NaN with null in a floating-point scalar or array column. Other types are returned unchanged."""
    if isinstance(dtype, ArrayType):
        return (
            arrays.nan_to_null(values)
            if isinstance(dtype.elementType, _FLOAT_TYPES)
            else values
        )
    return defined(values) if isinstance(dtype, _FLOAT_TYPES) else values


def validate_series_schema(
    series: DataFrame,
    required: Sequence[str] = (),
    id_column: str = "series_id",
    timestamp_column: str = "timestamps",
) -> DataFrame:
    """Return the table if it has a scalar id, a list of timestamps, one more list column and the required columns."""
    require_columns(
        series, [id_column, timestamp_column, *required], "The series table"
    )
    dtypes = {field.name: field.dataType for field in series.schema}
    if not isinstance(dtypes[id_column], AtomicType):
        raise SchemaError(
            f"The id column {id_column} must be a scalar, not {dtypes[id_column].simpleString()}"
        )
    if dtypes[timestamp_column].simpleString() not in (
        "array<timestamp_ntz>",
        "array<timestamp>",
        "array<date>",
    ):
        raise SchemaError(
            f"{timestamp_column} must be a list of timestamps, not {dtypes[timestamp_column]}"
        )
    if sum(isinstance(dtype, ArrayType) for dtype in dtypes.values()) < 2:
        raise SchemaError(
            f"The series table needs a list column besides {timestamp_column}"
        )
    return series


def read_series(
    spark: SparkSession, data_dir: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read the series table from `data_dir` and validate its schema, including the `required` columns."""
    return validate_series_schema(read_table(spark, data_dir, "series"), required)


def _shape_checks(series: DataFrame) -> dict[str, Column]:
    timestamps = col("timestamps")
    lengths = array(*(array_size(column(name)) for name in dynamic_columns(series)))
    return {
        "null_list": exists(lengths, isnull),
        "unequal_length": exists(
            lengths, lambda length: length.isNotNull() & (length != size(timestamps))
        ),
        "unordered": ~arrays.rises_strictly(timestamps),
    }


def _count_rows_by_key(series: DataFrame) -> DataFrame:
    return series.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))


def _find_duplicate_keys(series: DataFrame) -> DataFrame:
    return _count_rows_by_key(series).filter("n_rows > 1").drop("n_rows")


def filter_well_formed(series: DataFrame) -> DataFrame:
    """Keep rows with non-null, equal-length arrays and strictly increasing timestamps."""
    checks = _shape_checks(series)
    return series.filter(
        ~(checks["null_list"] | checks["unequal_length"] | checks["unordered"])
    )


def filter_valid_series(series: DataFrame) -> DataFrame:
    """Keep well-formed series whose key is unique in the table.

    Duplicates are detected from the key columns alone, so the arrays are not shuffled if there are few duplicate keys.
    """
    return filter_well_formed(series).join(
        broadcast_if_small(_find_duplicate_keys(series)), SERIES_KEY, "left_anti"
    )


def join_valid_series(
    df: DataFrame, series: DataFrame, dataset_lookup: DataFrame
) -> DataFrame:
    """Join the valid series in `df` with a lookup table keyed by dataset.

    `df` must be derived from `filter_well_formed(series)`. The arrays are shuffled at most once, regardless of the
    number of duplicate keys or the size of the lookup table.
    """
    duplicate_keys = _find_duplicate_keys(series)
    if is_broadcastable(duplicate_keys):
        valid_series = df.join(broadcast(duplicate_keys), SERIES_KEY, "left_anti")
        return lookup_join(
            valid_series,
            dataset_lookup,
            ["dataset_id"],
            ["series_id"],
            keys_from=series,
        )
    unique_keys = _count_rows_by_key(series).filter("n_rows = 1").drop("n_rows")
    series_lookup = lookup_join(
        unique_keys, dataset_lookup, ["dataset_id"], ["series_id"], keys_from=series
    )
    return df.join(series_lookup.hint("merge"), SERIES_KEY)


@dataclass(frozen=True)
class SeriesProfile:
    """Row-level profile of a series table (`problems`, `n_points` and `row_hash`), computed in a single pass."""

    rows: DataFrame
    layout: str

    @classmethod
    def of(cls, series: DataFrame, check_frequency: bool = True) -> Self:
        """Profile a series table.

        Without `check_frequency`, the reported problems are exactly those for which `filter_valid_series` drops rows.
        """
        checks = _shape_checks(series)
        time_checks = {"unordered": checks.pop("unordered")}
        timestamps = col("timestamps")
        if check_frequency:
            time_checks |= {
                "too_short": size(timestamps) < 3,
                "irregular": ~frequency.is_regular(timestamps),
            }
        content_schema = StructType(
            [field for field in series.schema if field.name != "dataset_id"]
        )
        rows = series.select(
            *SERIES_KEY,
            array_compact(
                array_append(matching_names(checks), first_matching_name(time_checks))
            ).alias("problems"),
            size(timestamps).alias("n_points"),
            _row_hash(content_schema).alias("row_hash"),
        )
        return cls(rows, content_schema.simpleString())

    def stored(self) -> Self:
        """Return a materialized copy of the profile, so multiple reports can reuse it without recomputation."""
        return replace(self, rows=materialize(self.rows, "inspection"))

    def problems(self) -> DataFrame:
        """Return one row per series key and failed check, with the number of failing rows."""
        # A plain explode would make Spark add a filter for empty arrays, evaluating the checks twice.
        failures = self.rows.select(
            *SERIES_KEY, explode_outer("problems").alias("problem")
        ).dropna(subset="problem")
        failure_counts = failures.groupBy(*SERIES_KEY, "problem").agg(
            count("*").alias("n_rows")
        )
        duplicate_keys = _count_rows_by_key(self.rows).filter("n_rows > 1")
        return failure_counts.unionByName(
            duplicate_keys.withColumn("problem", lit("duplicate_id"))
        )

    def fingerprints(self) -> DataFrame:
        """Return each dataset's size and a hash of its schema and content, independent of row order and dataset id.

        Row hashes are summed exactly rather than XOR-ed, so that a pair of identical rows doesn't cancel out.
        """
        hash_input = concat_ws(
            "|",
            lit(self.layout),
            count("*"),
            F.sum(col("row_hash").cast("decimal(28, 0)")),
        )
        return self.rows.groupBy("dataset_id").agg(
            count("*").alias("n_series"),
            F.sum("n_points").alias("n_points"),
            sha2(hash_input, 256).alias("fingerprint"),
        )


def _row_hash(schema: StructType) -> Column:
    """Hash the columns in `schema`, adding null flags and array sizes since Spark ignores nulls and array boundaries."""
    hash_inputs = []
    for field in schema:
        value = column(field.name)
        hash_inputs += [value.isNull(), value]
        if isinstance(field.dataType, ArrayType):
            hash_inputs += [array_size(value), transform(value, isnull)]
    return xxhash64(*hash_inputs)


def to_long(series: DataFrame) -> DataFrame:
    """Explode to long format: one row per series and position, with `ts` and the dynamic and static values."""
    schema = series.schema
    position = col("position")
    dynamic_values = [
        nan_to_null(column(name)[position], schema[name].dataType.elementType).alias(
            name
        )
        for name in dynamic_columns(series)
    ]
    exploded = series.select("*", posexplode("timestamps").alias("position", "ts"))
    return exploded.select(
        *SERIES_KEY,
        "position",
        "ts",
        *dynamic_values,
        *map(column, static_columns(series)),
    )


def expand_univariate(
    series: DataFrame, columns: Sequence[str] | str, target_name: str = "target"
) -> DataFrame:
    """Expand each row into one series per selected column, with id `<id>_<column>` and the values in `target_name`.

    `columns` may be `ALL_NUMERIC`. The remaining covariates and static values are copied to every new series.
    """
    targets = numeric_columns(series) if columns == ALL_NUMERIC else list(columns)
    if invalid_columns := [
        name for name in targets if name not in numeric_columns(series)
    ]:
        raise SchemaError(
            f"{invalid_columns} are not numeric list columns of the series table"
        )
    covariates = [
        field
        for field in series.schema
        if field.name not in (*SERIES_KEY, "timestamps", *targets)
    ]
    if target_name in series.columns and target_name not in targets:
        raise SchemaError(
            f"Cannot name the target {target_name!r}: another column already has that name"
        )
    target_map = create_map(
        *(
            expr
            for name in targets
            for expr in (lit(name), column(name).cast("array<double>"))
        )
    )
    cleaned = series.withColumns(
        {
            field.name: nan_to_null(column(field.name), field.dataType)
            for field in covariates
        }
    )
    return cleaned.select("*", explode(target_map).alias("_name", "_values")).select(
        "dataset_id",
        concat_ws("_", "series_id", "_name").alias("series_id"),
        "timestamps",
        arrays.nan_to_null("_values").alias(target_name),
        *(column(field.name) for field in covariates),
    )


def infer_series_frequencies(series: DataFrame) -> DataFrame:
    """Infer the frequency (`unit` and `multiple`) of each valid series.

    `sets_dataset` flags the series with the lowest id in each dataset, which determines the dataset's frequency.
    """
    inferred = filter_valid_series(series).select(
        *SERIES_KEY,
        get("timestamps", 0).alias("first_time"),
        frequency.infer_frequency(col("timestamps")).alias("frequency"),
    )
    inferred = materialize(inferred, "frequencies").select(
        *SERIES_KEY, "first_time", "frequency.*"
    )
    min_ids = inferred.groupBy("dataset_id").agg(
        F.min("series_id").alias("series_id"), lit(True).alias("_first")
    )
    return (
        inferred.join(min_ids, SERIES_KEY, "left")
        .withColumn("sets_dataset", isnotnull("_first"))
        .drop("_first")
    )


def resample(
    series: DataFrame, target: str, label_fn: Callable[[Column], Column]
) -> DataFrame:
    """Resample valid series to the mean of `target` per period, dropping periods whose mean is undefined.

    `label_fn` maps a timestamp to its period label. Periods are contiguous runs within a row, so no shuffle is needed.
    """

    def compute_period_means(labels: Column) -> Column:
        def aggregate_run(run: Column) -> Column:
            values = arrays.nan_to_null(
                F.slice(column(target), run["start"] + 1, run["length"])
            )
            return struct(
                labels[run["start"]].alias("label"), arrays.mean(values).alias("mean")
            )

        return F.filter(
            transform(arrays.runs(labels), aggregate_run),
            lambda period: period["mean"].isNotNull(),
        )

    periods = arrays.let(transform("timestamps", label_fn), compute_period_means)
    resampled = series.select(
        *SERIES_KEY, arrays.compute_once(periods).alias("periods")
    )
    return resampled.selectExpr(
        *SERIES_KEY, "periods.label AS timestamps", "periods.mean AS target"
    )
