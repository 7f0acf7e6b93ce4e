"""Read and parse files whose schema is not known in advance.

Downloads arrive as many files with different columns. Spark's readers use one schema per scan, so they can't load these
files together. Instead, a *files DataFrame* has one row per file (`file_id`, `dataset_id`, `path`, `content`), and
Python only parses each file into string cells. Casting, detection and reshaping are column expressions over the cells.

Use `read_by_extension` for a single file that is too large to fit in one row.
"""

import csv
import io
import json
import posixpath
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from castgauge.session import has_few_splits, repartition_evenly
from castgauge.sources.tables import read_parquet, read_table

TableColumns = list[tuple[str, list[str | None]]]

NO_ROWS_ERROR = "no data row"

_ENCODING = "utf-8-sig"
_DELIMITERS = {".csv": ",", ".tsv": "\t"}
_TABLE_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("cells", pa.list_(pa.string()))])
)


def get_extension(path: str) -> str:
    """Return the lowercase file extension, including the leading dot."""
    return posixpath.splitext(path)[1].lower()


def read_by_extension(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table of any size with the native Spark reader for its extension: CSV, TSV, JSON, JSON Lines or Parquet.

    For text formats, column types are inferred unless `schema` is given.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    extension = get_extension(path.rstrip("/").removesuffix(".gz").removesuffix(".bz2"))
    if extension in _DELIMITERS:
        return reader.csv(
            path,
            header=True,
            inferSchema=True,
            sep=_DELIMITERS[extension],
            escape='"',
            mode="FAILFAST",
        )
    if extension in (".json", ".jsonl"):
        return reader.json(path, multiLine=extension == ".json", mode="FAILFAST")
    if extension == ".parquet":
        return read_parquet(spark, path)
    raise ValueError(f"No reader for the ending of {path}")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory or glob into a files DataFrame. IDs are hashes of the file path and its parent."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        xxhash64(regexp_replace("path", "/[^/]*$", "")).alias("dataset_id"),
        "path",
        "content",
    )


def load_files(
    spark: SparkSession, data_dir: str, kind: str, folder: str | None = None
) -> DataFrame:
    """Load a files DataFrame from `folder` if given, otherwise from the `raw_files` table filtered by `kind`."""
    if folder is not None:
        return read_folder(spark, folder)
    raw_files_df = read_table(spark, data_dir, "raw_files")
    files_df = raw_files_df.where(col("kind") == kind).select(
        "file_id", "dataset_id", "path", "content"
    )
    return repartition_evenly(files_df) if has_few_splits(files_df) else files_df


def parse_tables(files_df: DataFrame) -> DataFrame:
    """Replace `content` with `columns` (an array of struct(name, cells), null on failure) and `problem` (the error)."""
    return _parse_files(files_df, _table, "columns", _TABLE_TYPE)


def parse_sequences(files_df: DataFrame) -> DataFrame:
    """Replace `content` with `sequences` (one numeric array per line) and `problem` (any parse error)."""
    return _parse_files(
        files_df, _parse_sequence_file, "sequences", pa.list_(pa.list_(pa.float64()))
    )


def parse_task_lists(files_df: DataFrame) -> DataFrame:
    """Replace `content` with `entries` (each item of the YAML `tasks` list as JSON) and `problem` (any parse error)."""
    return _parse_files(files_df, _parse_task_list, "entries", pa.list_(pa.string()))


def get_column_cells(name: Column | str) -> Column:
    """Return a column's cells from `parse_tables` output, or null if no column name matches exactly."""
    return get("columns", array_position("columns.name", name).cast("int") - 1)["cells"]


def row_count() -> Column:
    """Return the number of data rows per file in `parse_tables` output."""
    return array_size(get("columns", 0)["cells"])


def skipped_files(files_df: DataFrame) -> DataFrame:
    """Return the files with a non-null `problem`."""
    return files_df.where("problem IS NOT NULL").select(
        "file_id", "dataset_id", "path", "problem"
    )


def _parse_files(
    df: DataFrame,
    parser: Callable[[str, bytes], list],
    output_col: str,
    dtype: pa.DataType,
) -> DataFrame:
    def try_parse(path: str, content: bytes) -> tuple[pa.Array, str | None]:
        try:
            return pa.array([parser(get_extension(path), content)], dtype), None
        except (
            ValueError,
            TypeError,
            RecursionError,
            OSError,
            csv.Error,
            yaml.YAMLError,
        ) as error:
            return pa.nulls(1, dtype), f"unreadable: {error}"

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, errors = zip(
                *map(try_parse, batch["path"].to_pylist(), batch["content"].to_pylist())
            )
            parsed = batch.drop_columns(["content"]).append_column(
                output_col, pa.concat_arrays(values)
            )
            yield parsed.append_column("problem", pa.array(errors, pa.string()))

    new_fields = [
        StructField(output_col, from_arrow_type(dtype)),
        StructField("problem", StringType()),
    ]
    binary_df = df.withColumn("content", col("content").cast("binary"))
    return binary_df.mapInArrow(
        parse_batches, StructType(df.drop("content").schema.fields + new_fields)
    )


class _RawJsonNumber(str):
    """A JSON number kept as its source text, so an ID such as 1.50 parses identically from JSON and CSV."""


def _parse_json_objects(
    ending: str, content: bytes, parse_number: Callable[[str], Any]
) -> list[dict]:
    decode = json.JSONDecoder(
        parse_float=parse_number, parse_int=parse_number, parse_constant=lambda _: None
    ).decode
    if ending not in (".json", ".jsonl"):
        raise ValueError(f"unsupported ending {ending!r}")
    text = content.decode(_ENCODING)
    records = (
        decode(text)
        if ending == ".json"
        else list(map(decode, text.removesuffix("\n").split("\n")))
    )
    if not (
        isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        and any(records)
    ):
        raise ValueError("no list of objects")
    return records


def _to_json_text(value: Any) -> str:
    if isinstance(value, list):
        return f"[{', '.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{_to_json_text(key)}: {_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _json_to_cell(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else _to_json_text(value)


def _table(ending: str, content: bytes) -> TableColumns:
    if ending in _DELIMITERS:
        return _parse_delimited_table(content.decode(_ENCODING), _DELIMITERS[ending])
    if ending == ".parquet":
        columns = pq.read_table(pa.BufferReader(content)).to_pydict()
        return [
            (name, [None if cell is None else str(cell) for cell in cells])
            for name, cells in columns.items()
        ]
    records = _parse_json_objects(ending, content, _RawJsonNumber)
    column_names = dict.fromkeys(name for record in records for name in record)
    return [
        (name, [_json_to_cell(record.get(name)) for record in records])
        for name in column_names
    ]


def _parse_delimited_table(text: str, delimiter: str) -> TableColumns:
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, strict=True)
    rows = [row or [""] for row in reader]
    if len(rows) < 2:
        raise ValueError(NO_ROWS_ERROR)
    if any(len(row) != len(rows[0]) for row in rows):
        raise ValueError("a row has more or fewer cells than the header")
    columns: dict[str, list[str | None]] = {}
    for name, *cells in zip(*rows):
        columns.setdefault(name, [cell or None for cell in cells])
    return list(columns.items())


def _parse_sequence_file(ending: str, content: bytes) -> list[list[float]]:
    sequences = [
        record.get("sequence") for record in _parse_json_objects(ending, content, float)
    ]
    for line_idx, sequence in enumerate(sequences):
        if not (isinstance(sequence, list) and set(map(type, sequence)) <= {float}):
            raise ValueError(f"line {line_idx + 1} has no sequence of numbers")
    return sequences


def _parse_task_list(ending: str, content: bytes) -> list[str]:
    if ending != ".yaml":
        raise ValueError(f"unsupported ending {ending!r}")
    document = yaml.load(content, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    tasks = document.get("tasks") if isinstance(document, dict) else None
    if not (isinstance(tasks, list) and tasks):
        raise ValueError("no list of tasks")
    return [json.dumps(task, default=str) for task in tasks]
