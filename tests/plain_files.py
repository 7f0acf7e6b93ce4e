"""Pandas reference implementations of the file jobs. Each processes one file at a time and produces rows as tuples."""

import ast
import csv
import io
import json
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import yaml

from castgauge.functions.metrics import STANDARD_METRICS
from castgauge.sources.schemas import LEGACY_FIELD_NAMES, SETUP_COLUMNS


def read(file):
    """Parse the file into an object-dtype DataFrame, or return None if it is unreadable or empty."""
    extension = file.path.lower().rsplit(".", 1)[-1]
    try:
        if extension in ("csv", "tsv"):
            lines = io.StringIO(file.content, newline="")
            header, *rows = csv.reader(
                lines, delimiter="," if extension == "csv" else "\t", strict=True
            )
            records = [
                {name: cell or None for name, cell in zip(header, row, strict=True)}
                for row in rows
            ]
        elif extension == "jsonl":
            records = [json.loads(line) for line in file.content.splitlines()]
        else:
            records = json.loads(file.content) if extension == "json" else []
    except (ValueError, csv.Error):
        return None
    return (
        pd.DataFrame(records, dtype=object).replace({np.nan: None}) if records else None
    )


def number(cell):
    try:
        return float(cell) if np.isfinite(float(cell)) else None
    except (TypeError, ValueError):
        return None


def time(cell):
    try:
        parsed = datetime.fromisoformat(cell)
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def numeric_columns(table):
    return [
        name
        for name in table
        if all(number(cell) is not None for cell in table[name].dropna())
    ]


def to_nullable_floats(values):
    return [None if pd.isna(value) else float(value) for value in values]


def layout(table):
    text_columns = [name for name in table if name not in numeric_columns(table)]
    id_columns = [
        name
        for name in ("id", "series_id", "item_id", "unique_id", "ts_id", "ID")
        if name in table
    ]
    id_columns += [
        name for name in text_columns if table[name].nunique() < len(table) / 2
    ] + [None]
    time_columns = [
        name
        for name in ("timestamp", "date", "time", "datetime", "ds", "Date", "Timestamp")
        if name in table
    ]
    time_columns += [
        name for name in text_columns if all(map(time, table[name].head(5).dropna()))
    ] + [None]
    return (
        id_columns[0],
        time_columns[0],
        [
            name
            for name in numeric_columns(table)
            if name not in (id_columns[0], time_columns[0])
        ],
    )


def detect_file_columns(file, table):
    yield (
        (False, None, None, None, None)
        if table is None
        else (True, len(table), *layout(table))
    )


def ingest_long_files(file, table):
    id_column, time_column, targets = (
        (None, None, []) if table is None else layout(table)
    )
    if time_column and all(map(time, table[time_column])):
        sorted_df = table.assign(at=table[time_column].map(time)).sort_values(
            "at", kind="stable"
        )
        for series_id, rows in (
            sorted_df.groupby(id_column) if id_column else [("series_0", sorted_df)]
        ):
            for target in targets:
                yield str(series_id), target, list(rows["at"]), to_nullable_floats(
                    rows[target]
                )


def evaluate_wide_files(file, table):
    columns = []
    time_column = (
        None
        if table is None
        else "timestamp" if "timestamp" in table else table.columns[0]
    )
    if time_column and all(map(time, table[time_column])):
        sorted_df = table.sort_values(
            time_column, key=lambda cells: cells.map(time), kind="stable"
        )
        columns = [
            np.array(to_nullable_floats(sorted_df[name].dropna()))
            for name in numeric_columns(table)
        ]
    eligible_series = [values for values in columns if len(values) > 12]
    if not eligible_series:
        yield "failed", *[None] * 7
        return
    errors = np.abs([values[-12:] - values[-13] for values in eligible_series])
    scales = [
        np.abs(np.diff(values[:-12])).sum() / max(len(values) - 13, 1)
        for values in eligible_series
    ]
    scaled_errors = [row / scale for row, scale in zip(errors, scales) if scale]
    counts = (
        sum(len(values) > 0 for values in columns),
        sum(map(len, columns)),
        len(eligible_series),
    )
    mse = (errors**2).mean()
    yield "success", *counts, (
        np.mean(scaled_errors) if scaled_errors else None
    ), errors.mean(), mse, np.sqrt(mse)


def ingest_sequence_files(file, table):
    sequences = [] if table is None else list(table.get("sequence", []))
    if all(
        isinstance(seq, list) and all(type(value) in (int, float) for value in seq)
        for seq in sequences
    ):
        for i, seq in enumerate(sequences):
            yield f"series_{i:04d}", list(
                pd.date_range("2000-01-01", periods=len(seq))
            ), to_nullable_floats(seq)


def variables(table, variable_type=None):
    """Return a time-indexed Series per variable name, or an empty dict if any selected variable is malformed."""

    def parse_list(cell):
        try:
            parsed = ast.literal_eval((cell or "").replace("null", "None"))
        except (ValueError, SyntaxError):
            return []
        return parsed if isinstance(parsed, list) else []

    series_by_name = {}
    for row in [] if table is None else table.to_dict("records"):
        if variable_type in (None, row["variable_type"]):
            timestamps = [time(cell) for cell in parse_list(row["timestamps"])]
            values = parse_list(row["values"])
            has_unique_name = (
                table["variable_name"] == row["variable_name"]
            ).sum() == 1
            if not (
                has_unique_name and all(timestamps) and len(timestamps) == len(values)
            ) or str in map(type, values):
                return {}
            series_by_name[row["variable_name"]] = pd.Series(
                values, pd.DatetimeIndex(timestamps), float
            )
    return series_by_name


def align_file_variables(file, table):
    if series_by_name := variables(table):
        wide_df = pd.DataFrame(
            {
                name: values.groupby(level=0).mean()
                for name, values in series_by_name.items()
            }
        )
        counts = [
            int((table["variable_type"] == kind).sum())
            for kind in ("target", "covariate")
        ]
        for ts, row in wide_df.iterrows():
            yield ts.to_pydatetime(), list(series_by_name), to_nullable_floats(
                row
            ), *counts


def ingest_array_files(file, table):
    series_by_name = variables(table, "target")
    timestamps = pd.DatetimeIndex(
        sorted({ts for values in series_by_name.values() for ts in values.index})
    )
    if len(timestamps) < 2:
        return
    step_s = int(timestamps.diff().to_series().mode()[0].total_seconds())
    rules = {
        60: "s",
        3600: f"{step_s // 60}min",
        86400: f"{step_s // 3600}h",
        7 * 86400: f"{step_s // 86400}D",
    }
    rules |= {32 * 86400: "W", 100 * 86400: "ME", 200 * 86400: "QE", np.inf: "YE"}
    rule = next(rule for limit, rule in rules.items() if step_s < limit)
    for name, values in series_by_name.items():
        if values.notna().any():
            resampled = (
                pd.concat([values, pd.Series(np.nan, timestamps)]).resample(rule).mean()
            )
            yield name, list(resampled.index), to_nullable_floats(resampled)


def collect_summary_files(file, table):
    if table is None or not file.path.lower().endswith((".csv", ".json")):
        return
    if any(old in table and new in table for old, new in LEGACY_FIELD_NAMES.items()):
        return
    for position, row in enumerate(
        table.rename(columns=LEGACY_FIELD_NAMES).to_dict("records")
    ):
        cells = {name: str(cell) for name, cell in row.items() if cell is not None}
        int_cells = {name: int(cell) for name, cell in cells.items() if cell.isdigit()}
        yield (
            position,
            *map(cells.get, ["model_name", "dataset_path", "dataset_config"]),
            *map(int_cells.get, ["horizon", "num_windows"]),
            *map(
                cells.get,
                [
                    "initial_cutoff",
                    "window_step_size",
                    "target",
                    "generate_univariate_targets_from",
                ],
            ),
            cells.get("static_columns"),
            [
                round(level, 4)
                for level in json.loads(cells.get("quantile_levels", "[]"))
            ],
            number(cells.get("test_error")),
            int_cells.get("num_forecasts"),
            {"true": True, "false": False}.get(
                cells.get("trained_on_this_dataset", "").lower()
            ),
            cells.get("lib_version"),
        )


def _parse_task_settings(entry):
    task = {
        name: value
        for name, value in entry.items()
        if name not in (*LEGACY_FIELD_NAMES, "lead_time")
    }
    task |= {new: entry[old] for old, new in LEGACY_FIELD_NAMES.items() if old in entry}
    assert "dataset_path" in task and set(task) <= {
        *SETUP_COLUMNS,
        "num_windows",
        "window_step_size",
        "task_name",
    }
    horizon = task.get("horizon", 1)
    num_windows = task.get("num_windows", 1)
    levels = task.get("quantile_levels", [])
    step = task.get("window_step_size", horizon)
    cutoff = task.get("initial_cutoff")
    target = task.get("target", "y")
    assert isinstance(horizon, int) and all(0 < level < 1 for level in levels)
    assert 0 not in (
        num_windows,
        step,
        task.get("min_context_length"),
        task.get("max_context_length"),
    )
    assert target and not (
        isinstance(target, list) and task.get("generate_univariate_targets_from")
    )
    if isinstance(cutoff, str):
        cutoff = pd.Timestamp(cutoff).isoformat()
    else:
        assert isinstance(step, int)
        latest_cutoff = -horizon - (num_windows - 1) * step
        cutoff = latest_cutoff if cutoff is None else cutoff
        assert not latest_cutoff < cutoff < 0
    metrics = [task.get("eval_metric", "MASE"), *task.get("extra_metrics", [])]
    names = [
        (metric if isinstance(metric, str) else metric["name"]).upper()
        for metric in metrics
    ]
    assert len(set(names) & set(STANDARD_METRICS)) == len(names) and (
        levels or not {"MQL", "WQL", "SQL"} & set(names)
    )
    return (
        task.get("dataset_config"),
        horizon,
        num_windows,
        str(cutoff),
        str(step),
        names[0],
        sorted(levels),
    )


def load_benchmark_files(file, table):
    try:
        entries = (
            (yaml.safe_load(file.content) or {}).get("tasks", [])
            if file.path.lower().endswith(".yaml")
            else []
        )
    except yaml.YAMLError:
        return
    for position, entry in enumerate(entries):
        try:
            yield position, True, *_parse_task_settings(entry)
        except AssertionError:
            yield position, False, *[None] * 7


def import_result_files(files, datasets):
    titles = datasets.set_index("dataset_id")["title"].dropna().str.lower().sort_index()
    latest_results = {}
    for file in files.sort_values("file_id").itertuples():
        table = read(file)
        for row in (
            [] if table is None else table.rename(columns=str.lower).to_dict("records")
        ):
            name = next(
                (
                    row[n]
                    for n in ("dataset", "dataset_name", "task", "task_name", "name")
                    if n in row
                ),
                None,
            )
            model = (
                next(
                    (row[n] for n in ("model", "model_name", "method") if n in row),
                    None,
                )
                or "unknown"
            )
            matches = (
                titles[:0]
                if name is None
                else titles[titles.str.contains(name.lower(), regex=False)]
            )
            for metric in STANDARD_METRICS if len(matches) else []:
                if (value := number(row.get(metric.lower()))) is not None:
                    latest_results[
                        int((matches == name.lower()).idxmax()), model, metric
                    ] = (value, file.path)
    return [(*key, *value) for key, value in latest_results.items()]
