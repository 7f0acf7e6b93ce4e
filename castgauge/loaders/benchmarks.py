"""Load tasks that reference their own dataset, as defined in benchmark YAML files.

Datasets that share a schema are read in a single scan and form one benchmark, regardless of which columns their tasks
select. The number of Spark jobs therefore scales with the number of schemas rather than datasets.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode,
    regexp_replace,
    struct,
)

from castgauge.operators.joins import lookup_join
from castgauge.operators.named_datasets import (
    LoadedTasks,
    dataset_id,
    load_named_datasets,
)
from castgauge.operators.ordered import with_position
from castgauge.operators.task_definitions import FIELDS, validate_definitions
from castgauge.operators.windows import Benchmark
from castgauge.sources.files import parse_task_lists, read_folder
from castgauge.sources.storage import materialize, inspect_parquet_files
from castgauge.sources.tables import SchemaError, read_parquet

log = logging.getLogger(__name__)

_DATASET_KEY = ["dataset_path", "dataset_config"]
_LISTING_THREADS = 16


class LoadedBenchmark(NamedTuple):
    """Loaded tasks grouped by dataset schema. `refused` holds the `task_id`, `status` and `reason` of rejected tasks."""

    parts: list[LoadedTasks]
    refused: DataFrame


def open_task(spark: SparkSession, **definition: Any) -> Benchmark:
    """Load a single-task benchmark from the same fields used in a benchmark file. Its `task_id` is 0."""
    return open_tasks(spark, [definition])[0]


def open_tasks(
    spark: SparkSession, definitions: Sequence[Mapping[str, Any]]
) -> list[Benchmark]:
    """Load benchmarks from task definitions given in Python. See `open_benchmark`."""
    content = yaml.safe_dump(
        {"tasks": [dict(definition) for definition in definitions]}
    )
    file_df = spark.range(1, numPartitions=1).toDF("file_id")
    return _load_or_raise(
        file_df.withColumns({"path": lit("definitions.yaml"), "content": lit(content)})
    )


def open_benchmark(spark: SparkSession, path: str) -> list[Benchmark]:
    """Load tasks from a YAML file or a folder of them, returning one benchmark per dataset schema.

    A task's dataset is the Parquet file, folder or glob `dataset_path`, or its subfolder `dataset_config`. Tasks are
    numbered in definition order. Raises on any invalid definition, missing dataset or incompatible column.
    """
    return _load_or_raise(read_folder(spark, path))


def read_definitions(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed benchmark files, with `problem` set if unreadable, and their validated entries by `position`."""
    files = materialize(parse_task_lists(files), "benchmark-files")
    entries = files.select(
        "file_id", "path", posexplode("entries").alias("position", "entry")
    )
    return files, materialize(validate_definitions(entries), "definitions")


def assign_task_ids(definitions: DataFrame) -> DataFrame:
    """Return the valid definitions with a `dataset_id` and a `task_id` assigned in path and position order."""
    valid = definitions.filter("reason IS NULL").withColumnRenamed("position", "place")
    numbered = with_position(valid, ["path", "file_id", "place"])
    keys = [
        col("position").alias("task_id"),
        dataset_id().alias("dataset_id"),
        "file_id",
    ]
    return materialize(
        numbered.select(*keys, col("place").alias("position"), *FIELDS), "tasks"
    )


def load_datasets(
    tasks: DataFrame, store: DataFrame | None = None, require_clean: bool = False
) -> LoadedBenchmark:
    """Load each task's dataset from `store` by path and config, falling back to Parquet files.

    A task is rejected as no_dataset if neither has rows for it, and as bad_dataset if a column is incompatible or,
    with `require_clean`, if any series in the dataset is malformed or irregular.
    """
    sources = []
    unmatched_tasks = tasks
    if store is not None:
        store_rows = store.withColumn("_source", struct(*_DATASET_KEY)).drop(
            *_DATASET_KEY, "series_key"
        )
        keyed_tasks = tasks.withColumn("_source", struct(*_DATASET_KEY))
        store_keys = materialize(
            store_rows.select("_source").distinct(), "hosted-datasets"
        )
        sources.append(
            (keyed_tasks.join(store_keys, "_source", "left_semi"), store_rows)
        )
        unmatched_tasks = keyed_tasks.join(store_keys, "_source", "left_anti")
    sources += _read_parquet_datasets(
        unmatched_tasks.withColumn("_source", concat_ws("/", *_DATASET_KEY))
    )

    parts = []
    no_dataset_reason = concat_ws(" ", lit("found no rows of"), *_DATASET_KEY).alias(
        "reason"
    )
    rejected = tasks.select(
        "task_id", lit("no_dataset").alias("status"), no_dataset_reason
    )
    for source_tasks, rows in sources:
        source_tasks = materialize(source_tasks, "placed-tasks")
        part, invalid_tasks = load_named_datasets(source_tasks, rows, require_clean)
        parts += [part] if part else []
        rejected = rejected.join(source_tasks, "task_id", "left_anti").unionByName(
            invalid_tasks
        )
    return LoadedBenchmark(parts, rejected)


def _read_parquet_datasets(tasks: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (tasks, rows tagged with `_source`) for each distinct schema among the referenced Parquet files.

    The distinct paths are collected to the driver because Spark needs a list of paths for any file scan.
    """
    spark = tasks.sparkSession

    def inspect_source(source: str) -> tuple[list[str], str | None]:
        with suppress(FileNotFoundError):
            return inspect_parquet_files(spark, source)
        return [], None

    def normalize_path(path_col: str) -> Column:
        return regexp_replace(path_col, ":/+", ":/").alias("_file")

    source_paths = (
        tasks.select("_source").distinct().toArrow()["_source"].sort().to_pylist()
    )
    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        for source, (files, schema) in zip(
            source_paths, pool.map(inspect_source, source_paths)
        ):
            for file in files:
                files_by_schema[schema].append({"_source": source, "_file": file})
    for entries in files_by_schema.values():
        listing = spark.createDataFrame(pa.Table.from_pylist(entries)).select(
            "_source", normalize_path("_file")
        )
        scan = read_parquet(
            spark, *sorted({unquote(entry["_file"]) for entry in entries})
        )
        scan = scan.select(
            "*",
            normalize_path("_metadata.file_path"),
            col("_metadata.row_index").alias("_row"),
        )
        rows = lookup_join(scan, listing, ["_file"], ["_row"]).drop("_file", "_row")
        yield tasks.join(
            rows.select("_source").distinct(), "_source", "left_semi"
        ), rows


def _load_or_raise(files: DataFrame) -> list[Benchmark]:
    files, definitions = read_definitions(files)
    if failure := files.filter("problem IS NOT NULL").first():
        raise ValueError(f"{failure.path}: {failure.problem}")
    if failure := definitions.filter("reason IS NOT NULL").first():
        raise ValueError(f"{failure.path}: task {failure.position}: {failure.reason}")
    if legacy := definitions.filter("size(old_names) > 0").first():
        log.warning(
            "%s uses the outdated field names %s", legacy.path, legacy.old_names
        )
    loaded = load_datasets(assign_task_ids(definitions).drop("file_id", "position"))
    if failure := loaded.refused.first():
        raise SchemaError(f"Task {failure.task_id}: {failure.reason}")
    return [part.benchmark for part in loaded.parts]
