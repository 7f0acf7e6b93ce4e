"""Builders for small test input tables. All values are synthetic."""

import math
import random
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castgauge.sources.schemas import TABLES, to_ddl

START = datetime(2020, 1, 1)
NAN = math.nan
INF = math.inf

_STATIC_COLUMNS = {"region": "string", "capacity": "bigint"}
_EXTRA_COLUMNS = {
    "series": dict.fromkeys(
        ["demand", "visits", "price", "temperature"], "array<double>"
    )
    | {"holiday": "array<string>", **_STATIC_COLUMNS},
    "observations": {"price": "double", "holiday": "string", **_STATIC_COLUMNS},
}

# Edge-case values that `make_dirty_copy` injects at random, by log table and column.
_DIRTY_VALUES = {
    "observations": {
        "demand": [None, NAN, INF, -INF],
        "item_id": [None],
        "ts": [None],
        "region": [None],
    },
    "predictions": {
        "forecast": [None, [], [None], [NAN]],
        "quantiles": [None, [], [None]],
    },
    "forecast_rows": {
        "prediction": [None, NAN, INF],
        "samples": [None, [], [None, NAN, INF, 1.0]],
    },
    "summaries": {
        "test_error": [None, NAN, INF, 0.0],
        "training_time_s": [None, NAN],
        "quantile_levels": [None, "deciles"],
        "dataset_id": [None],
        "lib_version": [None, "0.6", "0.6rc1", "0.6.0.1a2", "1", "0.5.99", "v1"],
    },
    "run_reports": {
        "training_time_s": [None, NAN],
        "extra_info": [None, [], [None]],
        "window_idx": [-1],
    },
    "metric_log": {
        "metric_value": [NAN],
        "computed_by": [None],
        "dataset_split": [None],
    },
    "download_log": {"local_path": [None], "file_size_bytes": [None]},
}


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table in a data directory. Omitted fields default to null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(to_ddl(TABLES[name] | _EXTRA_COLUMNS.get(name, {})))
        )
        add_file(folder, name, pa.Table.from_pylist(list(rows), schema))
    return str(folder)


def add_file(folder: Path, name: str, table: pa.Table) -> None:
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")


def make_dirty_copy(source_dir: Path, folder: Path) -> str:
    """Copy a data directory, adding duplicate rows and updates with edge-case values to each log table."""
    rng = random.Random(7)
    for name in (*TABLES, "meter_export"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _DIRTY_VALUES:
            rows = table.to_pylist()
            id_column = table.column_names[0]
            next_id = max(row[id_column] for row in rows) + 1
            for offset, row in enumerate(rng.sample(rows, 60)):
                column, values = rng.choice(list(_DIRTY_VALUES[name].items()))
                rows.append(
                    row | {id_column: next_id + offset, column: rng.choice(values)}
                )
            rows += rng.sample(rows, 60)
            rng.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        add_file(folder, name, table)
    return str(folder)


def daily_timestamps(count: int, start: datetime = START) -> list[datetime]:
    return [start + timedelta(days=day) for day in range(count)]


def series(series_id: str, demand: Sequence[float | None], **fields) -> dict:
    length = len(demand)
    array_fields = {
        "timestamps": daily_timestamps(length),
        "demand": list(demand),
        "holiday": ["none"] * length,
    }
    covariates = {name: [1.0] * length for name in ("visits", "price", "temperature")}
    return {
        "dataset_id": 1,
        "series_id": series_id,
        **array_fields,
        **covariates,
        **fields,
    }


def task(task_id: int = 1, horizon: int = 3, **fields) -> dict:
    array_columns = [
        "extra_metrics",
        "quantile_levels",
        "known_dynamic_columns",
        "past_dynamic_columns",
        "static_columns",
    ]
    return {
        "task_id": task_id,
        "dataset_id": 1,
        "horizon": horizon,
        "num_windows": 1,
        "initial_cutoff": str(-horizon * fields.get("num_windows", 1)),
        "window_step_size": str(horizon),
        "min_context_length": 1,
        "seasonality": 1,
        "eval_metric": {"name": "MASE"},
        "target": ["demand"],
        **{name: [] for name in array_columns},
        **fields,
    }


def assign_ids(id_column: str, rows: Sequence[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def prediction(
    series_id: str, forecast: Sequence[float | None] | None, **fields
) -> dict:
    key = {
        "task_id": 1,
        "model_name": "model",
        "window_idx": 0,
        "series_id": series_id,
        "target_name": "demand",
    }
    return {**key, "forecast": forecast, **fields}


def dataset(dataset_id: int, **fields) -> dict:
    active_defaults = {
        "enrich_skip": 0,
        "dedup_action": "KEEP",
        "homepage": "https://data.example/",
        "source_name": "open",
    }
    return {
        "dataset_id": dataset_id,
        "unified_id": f"SET-{dataset_id}",
        **active_defaults,
        **fields,
    }


def raw_files(kind: str, contents: dict[str, str]) -> list[dict]:
    files = [
        {"kind": kind, "path": path, "content": content}
        for path, content in contents.items()
    ]
    return assign_ids("file_id", assign_ids("dataset_id", files))
