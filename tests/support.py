"""Test helpers for building and comparing DataFrames and running each job's reference SQL."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castgauge.session import MAX_BROADCAST_ROWS, MIN_SEGMENT_ROWS
from castgauge.sources.storage import make_scratch_path
from castgauge.specification import load_sql_statements
from tests.builders import add_file

STATEMENTS = load_sql_statements(
    "castgauge.plans", "castgauge.streaming", "castgauge_examples"
)

# Force small tables through the large-data code paths, with non-default ANSI mode and time zone settings.
LARGE_DATA_CONF = {
    MAX_BROADCAST_ROWS: "3",
    MIN_SEGMENT_ROWS: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue()


def run_and_count_materialized_rows(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run the action and return its result with the number of intermediate rows it materialized."""
    root = Path(urlparse(make_scratch_path(spark, "unused")).path).parent
    existing_files = set(root.rglob("part-*.parquet"))
    result = action()
    return result, sum(
        pq.read_metadata(path).num_rows
        for path in set(root.rglob("part-*.parquet")) - existing_files
    )


def deliver_random_batches(
    data_dir: str, table_names: Sequence[str], folders: Sequence[Path]
) -> Iterator[str]:
    """Randomly split each table into one batch per folder, yielding each folder after writing its batches."""
    for batch_id, folder in enumerate(folders):
        for name in table_names:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            batch_ids = np.random.default_rng(0).integers(
                len(folders), size=table.num_rows
            )
            add_file(folder, name, table.filter(batch_ids == batch_id))
        yield str(folder)


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a list of tuples sorted by repr."""
    return sorted(
        (tuple(row.values()) for row in rows_of(frame.select(*columns or "*"))),
        key=repr,
    )


def expected_rows(job: str, data_dir: str) -> list[dict]:
    return run_statement(STATEMENTS[job], data_dir)


def run_statement(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Read through Arrow: DuckDB would otherwise infer from Parquet statistics that a column contains no NaN.
            connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table().to_pylist()


def same(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order. Columns other than floats and lists must form a unique key."""
    actual = list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    approx_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def row_key(row: dict) -> str:
        return repr(
            [value for name, value in row.items() if name not in approx_columns]
        )

    for row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not same(row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{row_key(expected_row)} differs (found, expected): {mismatches}"
