"""Load summaries from DataFrames, dicts or files for use with `castgauge.operators.comparisons`."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from castgauge.operators.result_files import (
    SUMMARY_PARSERS,
    summary_files,
    parse_summary_rows,
)
from castgauge.operators.summaries import as_published
from castgauge.sources.files import NO_ROWS_ERROR, parse_tables, read_folder
from castgauge.sources.schemas import LEGACY_FIELD_NAMES
from castgauge.sources.storage import materialize

Source = DataFrame | Sequence[Mapping[str, Any]] | str


def load_summaries(spark: SparkSession, *sources: Source) -> DataFrame:
    """Union DataFrames, lists of dicts, and CSV or JSON files, folders or globs into one typed table.

    Legacy columns are renamed and missing columns are null. Rows get a new `summary_id`, so if a model has several
    summaries for a setup, the one from the later source takes precedence. An unreadable file raises ValueError.
    """
    rows = reduce(
        DataFrame.unionByName, (_to_typed_rows(spark, source) for source in sources)
    )
    return materialize(
        rows.select(monotonically_increasing_id().alias("summary_id"), "*"), "summaries"
    )


def as_summary_table(summaries: DataFrame, dataset_path: str = "series") -> DataFrame:
    """Convert this library's summaries to the `summaries` table read by leaderboard jobs, preserving extra columns."""
    published = as_published(summaries, dataset_path)
    extra_cols = [name for name in published.columns if name not in SUMMARY_PARSERS]
    typed_df = _to_typed_rows(summaries.sparkSession, published, extra_cols)
    return typed_df.select(monotonically_increasing_id().alias("summary_id"), "*")


def _to_typed_rows(
    spark: SparkSession, source: Source, extra_cols: Sequence[str] = ()
) -> DataFrame:
    if isinstance(source, str):
        return _from_files(spark, source)
    df = source if isinstance(source, DataFrame) else _from_dicts(spark, source)
    df = df.withColumnsRenamed(LEGACY_FIELD_NAMES)
    missing_cols = SUMMARY_PARSERS.keys() - {name.lower() for name in df.columns}
    padded_df = df.withColumns({name: lit(None) for name in missing_cols})
    typed_cols = [
        parse(col(name).cast("string")).alias(name)
        for name, parse in SUMMARY_PARSERS.items()
    ]
    return padded_df.select(*typed_cols, *extra_cols)


def _from_files(spark: SparkSession, path: str) -> DataFrame:
    files = materialize(
        summary_files(parse_tables(read_folder(spark, path))), "summary-files"
    )
    if (
        failure := files.filter(~col("problem").endswith(NO_ROWS_ERROR))
        .select("path", "problem")
        .first()
    ):
        raise ValueError(f"{failure.path}: {failure.problem}")
    return parse_summary_rows(files).drop("file_id", "row")


def _from_dicts(
    spark: SparkSession, summaries: Sequence[Mapping[str, Any]]
) -> DataFrame:
    rows = [
        {name: str(value) for name, value in summary.items() if value is not None}
        for summary in summaries
    ]
    schema = pa.schema({name: pa.string() for row in rows for name in row})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
