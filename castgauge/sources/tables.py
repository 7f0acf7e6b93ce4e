"""Read input tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from castgauge.sources.schemas import TABLES, to_ddl


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required_cols: Iterable[str], label: str) -> None:
    """Raise a `SchemaError` listing all missing columns if the DataFrame lacks any of `required_cols`."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise SchemaError(
            f"{label} lacks the columns {missing_cols}; it has {df.columns}"
        )


def _to_ntz_type(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_ntz_type(dtype.elementType), dtype.containsNull)
    return TimestampNTZType() if isinstance(dtype, TimestampType) else dtype


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs. Timezone-aware timestamps are returned as `timestamp_ntz` in UTC."""
    df = spark.read.parquet(*paths)
    ntz_fields = [
        StructField(field.name, _to_ntz_type(field.dataType)) for field in df.schema
    ]
    if [field.dataType for field in ntz_fields] == [
        field.dataType for field in df.schema
    ]:
        return df
    return spark.read.schema(StructType(ntz_fields)).parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema. Extra columns are preserved."""
    df = read_parquet(spark, table_path(data_dir, name))
    expected = TABLES[name]
    require_columns(df, expected, f"Table {name}")
    actual = dict(df.dtypes)
    mismatches = [
        f"{col} is {actual[col]}, not {dtype}"
        for col, dtype in expected.items()
        if actual[col] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"Table {name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a directory or a glob, so use a glob to support single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
