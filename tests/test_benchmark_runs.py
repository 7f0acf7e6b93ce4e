"""End-to-end tests of benchmark files, catalog files and pretrained networks against pandas and hand-computed results."""

import itertools
from pathlib import Path

import numpy as np
import onnxruntime
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from castgauge import Benchmark, open_task
from castgauge.operators.series import filter_valid_series
from castgauge.plans import benchmarks, catalog_tasks, imports, leaderboards, readings
from tests.builders import INF, dataset, daily_timestamps, raw_files, write_tables
from tests.plain_scores import plain_scores
from tests.support import assert_same_rows, rows_of, collect_sorted_tuples

VALUE_COLUMNS = ["target", "demand", "visits"]


def reference_task_outcome(task, slot_groups):
    """Return status, scores and forecast count, given (past, actual, forecast, quantiles) tuples per window and target."""
    if not all(slot_groups):
        return "no_data", None, None, None
    if not all(
        np.isfinite([forecast, *quantiles]).all()
        for group in slot_groups
        for *_, forecast, quantiles in group
    ):
        return "rejected", None, None, None
    scores = []
    for metric in [task["eval_metric"], *task["extra_metrics"]]:
        settings = task["quantile_levels"], task["seasonality"], metric["epsilon"] or 0
        score = np.mean(
            [
                plain_scores(*zip(*group), *settings)[metric["name"].upper()]
                for group in slot_groups
            ]
        )
        scores.append(None if np.isnan(score) else float(score))
    return "ok", scores[0], scores[1:], sum(map(len, slot_groups))


def reference_task_run(task, rows):
    columns = task["generate_univariate_targets_from"] or task["target"]
    columns = VALUE_COLUMNS if columns == ["__ALL__"] else columns
    time_indexes = [pd.DatetimeIndex(row["timestamp"]) for row in rows]
    is_valid = len({row["id"] for row in rows}) == len(rows) and all(
        len(times) > 2
        and times.is_monotonic_increasing
        and times.inferred_freq
        and len(row[name] or ()) == len(times)
        for row, times in zip(rows, time_indexes)
        for name in VALUE_COLUMNS
    )
    required_columns = {
        *columns,
        *task["known_dynamic_columns"],
        *task["past_dynamic_columns"],
    }
    if (
        not rows
        or not is_valid
        or task["static_columns"]
        or not required_columns <= set(VALUE_COLUMNS)
    ):
        return "bad_dataset" if rows else "no_dataset", None, None, None

    slot_groups = []
    initial_cutoff = task["initial_cutoff"]
    step = task["window_step_size"]
    horizon = task["horizon"]
    target_groups = (
        [columns]
        if task["generate_univariate_targets_from"]
        else [[name] for name in columns]
    )
    for window, targets in itertools.product(range(task["num_windows"]), target_groups):
        slot_groups.append([])
        for (row, times), name in itertools.product(zip(rows, time_indexes), targets):
            if "T" in initial_cutoff:
                offset = pd.tseries.frequencies.to_offset(
                    time_indexes[0].inferred_freq if step.isdigit() else step
                )
                n_periods = window * (int(step) if step.isdigit() else 1)
                cutoff = (
                    times
                    <= (
                        pd.Timestamp(initial_cutoff) + n_periods * offset
                        if n_periods
                        else initial_cutoff
                    )
                ).sum()
            else:
                index = int(initial_cutoff) + window * int(step)
                cutoff = np.clip(index + len(times) * (index < 0), 0, len(times))
            if cutoff >= task["min_context_length"] and len(times) - cutoff >= horizon:
                values = np.array(row[name], float)
                past = values[:cutoff][-(task["max_context_length"] or cutoff) :]
                season = task["seasonality"] if len(past) >= task["seasonality"] else 1
                forecast = np.resize(
                    pd.Series(past).ffill().fillna(0)[-season:], horizon
                )
                quantiles = [forecast] * len(task["quantile_levels"])
                slot_groups[-1].append(
                    (past, values[cutoff : cutoff + horizon], forecast, quantiles)
                )
    return reference_task_outcome(task, slot_groups)


def test_benchmark_files_match_pandas_reference_and_populate_leaderboard(
    spark, sample_data, tmp_path, out
):
    data_dir = str(sample_data / "sf0.1")
    result_df = benchmarks.run_benchmark_files(spark, data_dir, out)
    imports.load_benchmark_files(spark, data_dir, str(tmp_path))
    series_by_dataset = {}
    for row in (
        pq.read_table(f"{data_dir}/hosted_series.parquet").sort_by("id").to_pylist()
    ):
        series_by_dataset.setdefault(
            (row["dataset_path"], row["dataset_config"]), []
        ).append(row)
    expected = [
        (task["file_id"], task["position"], task["dataset_config"])
        + reference_task_run(
            task,
            series_by_dataset.get((task["dataset_path"], task["dataset_config"]), []),
        )
        for task in pq.read_table(tmp_path / "tasks.parquet").to_pylist()
    ]
    assert_same_rows(
        rows_of(result_df), [dict(zip(result_df.columns, row)) for row in expected]
    )
    assert collect_sorted_tuples(
        leaderboards.leaderboard(spark, out), "model_name", "skill_score"
    ) == [("seasonal_naive", 0)]


def write_benchmark(folder, tasks, datasets):
    folder.mkdir()
    for name, values in datasets.items():
        pq.write_table(
            pa.table(
                {
                    "id": ["a"],
                    "timestamp": [daily_timestamps(len(values))],
                    "target": [values],
                }
            ),
            folder / name,
        )
    tasks = [
        task
        | {"dataset_path": str(folder / task["dataset_path"]), "eval_metric": "MAE"}
        for task in tasks
    ]
    (folder / "tasks.yaml").write_text(yaml.safe_dump({"tasks": tasks}))
    return str(folder / "tasks.yaml")


def test_task_failures_on_parquet_files_are_isolated(spark, tmp_path, out):
    datasets = {
        "good one.parquet": [1.0, 2, 5],
        "short.parquet": [1.0, 2],
        "infinite.parquet": [1, INF, 2],
    }
    tasks = [
        {"dataset_path": name} for name in (*datasets, "absent.parquet", "tasks.yaml")
    ]
    variants = [{"horizon": 9}, {"id_column": "target"}, {"horizon": 0}]
    variants += [{"target": "all", "generate_univariate_targets_from": "__ALL__"}]
    path = write_benchmark(
        tmp_path / "in", tasks + [tasks[0] | variant for variant in variants], datasets
    )
    result_df = benchmarks.run_benchmark_files(spark, str(tmp_path), out, folder=path)
    actual = collect_sorted_tuples(result_df, "position", "status", "test_error")
    statuses = [
        "ok",
        "bad_dataset",
        "rejected",
        "no_dataset",
        "no_dataset",
        "no_data",
        "bad_dataset",
        None,
        "ok",
    ]
    assert actual == [
        (i, status, 3 if status == "ok" else None)
        for i, status in enumerate(statuses)
        if status
    ]
    reasons = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{out}/refused_tasks.parquet"), "position", "reason"
        )
    )
    assert (reasons[1], reasons[6]) == (
        "series a: too_short",
        "id column target: wrong_kind",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/invalid_entries.parquet"), "reason"
    ) == [("horizon is below 1",)]


def test_spark_job_count_does_not_grow_with_same_schema_datasets(spark, tmp_path):
    def count_spark_jobs(n_datasets):
        datasets = {f"{i}.parquet": [0.0, 0, i] for i in range(n_datasets)}
        path = write_benchmark(
            tmp_path / str(n_datasets),
            [{"dataset_path": name} for name in datasets],
            datasets,
        )
        spark.sparkContext.setJobGroup(path, "counted")
        result_df = benchmarks.run_benchmark(spark, str(tmp_path), benchmark_path=path)
        results = collect_sorted_tuples(result_df, "task_id", "test_error")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(results) == [(i, i) for i in range(n_datasets)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))

    # Adaptive query execution causes the job count to vary slightly between runs.
    assert count_spark_jobs(25) <= count_spark_jobs(2) + 5


def test_open_task_preserves_converted_series_from_multiple_datasets(
    spark, sample_data, out
):
    converted_df = readings.convert_long_dataset(
        spark, str(sample_data / "sf0.01"), out
    )
    columns = {
        "id_column": "series_id",
        "timestamp_column": "timestamps",
        "target": "demand",
    }
    task = open_task(spark, dataset_path=f"{out}/series.parquet", **columns)
    assert (
        filter_valid_series(task.series).count()
        == converted_df.count()
        > converted_df.select("series_id").distinct().count()
    )


def test_benchmark_exported_from_raw_files_runs_unmodified(spark, tmp_path, out):
    def make_long_csv(*points):
        return "shop,when,sold.kg,Zinc\n" + "".join(
            f"{shop},2024-01-0{day},{a},{b}\n" for shop, day, a, b in points
        )

    contents = {
        "ok.csv": make_long_csv(
            *(
                ("x", day, day * day, "" if day == 2 else 3 * day)
                for day in (4, 1, 2, 3, 5)
            )
        ),
        "repeated.csv": make_long_csv(*(("x", day, 1, 1) for day in (1, 2, 2, 3))),
        "short.csv": make_long_csv(*(("x", day, 1, 1) for day in (1, 2, 3))),
        "text.csv": "when,v\n2024-01-01,many\n",
        "unlisted.csv": make_long_csv(("x", 1, 1, 1)),
    }
    files = raw_files("long", contents)
    files[1]["dataset_id"] = 1
    datasets = [
        dataset(1, temporal_resolution="Yearly", enrich_skip=1),
        dataset(3),
        dataset(4),
    ]
    data_dir = write_tables(tmp_path, raw_files=files, datasets=datasets)
    result_df = catalog_tasks.evaluate_catalog_files(spark, data_dir, out)
    targets = ["Zinc", "sold.kg"]
    assert collect_sorted_tuples(result_df) == [
        (1, "SET-1", 1, 1, targets, "ok", 2, (9 / 5 + 1) / 2, (9 + 3) / 2),
        (2, "SET-1", 1, 1, targets, "bad_dataset", None, None, None),
        (3, "SET-3", 12, 1, targets, "no_data", None, None, None),
        (4, "SET-4", 12, 1, None, "skipped", None, None, None),
    ]
    rerun_df = benchmarks.run_benchmark_files(
        spark, data_dir, folder=f"{out}/benchmark"
    )
    assert collect_sorted_tuples(
        rerun_df.selectExpr("status", "num_forecasts", "test_error", "extra_scores[0]")
    ) == collect_sorted_tuples(
        result_df.where("status != 'skipped'"), "status", "num_forecasts", "mase", "mae"
    )
    subset_df = catalog_tasks.evaluate_catalog_files(
        spark, data_dir, datasets=["SET-3", 4], horizon=2
    )
    assert collect_sorted_tuples(subset_df, "file_id", "status", "mae") == [
        (3, "ok", 0),
        (4, "skipped", None),
    ]


def reference_network_forecast(network, session, slot):
    length = network["context_length"]
    levels = np.array(network["quantile_levels"])
    context = (
        pd.Series(slot["past"][-length:], dtype=float)
        .ffill()
        .bfill()
        .fillna(0)
        .tolist()
    )
    context = context[:1] * (length - len(context)) + context
    means, quantiles = [], []
    while len(means) < slot["horizon"]:
        (mean,), (chunk_quantiles,) = session.run(
            ["mean", "quantiles"], {"context": np.float32([context[-length:]])}
        )
        means += mean.tolist()
        quantiles += chunk_quantiles.tolist()
        context += chunk_quantiles[:, levels == 0.5].ravel().tolist()
    nearest_indices = [
        np.abs(levels - level).round(9).argmin()
        for level in (0.5, *slot["quantile_levels"])
    ]
    median, *requested_quantiles = np.array(quantiles)[
        : slot["horizon"], nearest_indices
    ].T
    use_mean = slot["eval_metric"]["name"].upper() in ("MSE", "RMSE", "RMSSE")
    return means[: slot["horizon"]] if use_mean else median, requested_quantiles


def approx_float32(error):
    """Wrap a non-null error in a tolerance that allows for the networks' single-precision arithmetic."""
    return error if error is None else pytest.approx(error, rel=1e-4)


def test_pretrained_network_scores_match_per_series_inference(
    spark, sample_data, tmp_path, out
):
    data_dir = str(sample_data / "sf0.01")
    results = rows_of(benchmarks.evaluate_pretrained_networks(spark, data_dir, out))
    results_by_key = {(row["task_id"], row["network_id"]): row for row in results}
    benchmark = Benchmark.load(spark, data_dir)
    slots = rows_of(
        benchmark.slots.select(
            *benchmark.tasks.columns, "window_idx", "target_name", "past", "actual"
        )
    )
    networks = pq.read_table(f"{data_dir}/networks.parquet").to_pylist()
    tasks = rows_of(benchmark.tasks)
    assert len(results_by_key) == len(networks) * len(tasks)
    for network in networks:
        session = onnxruntime.InferenceSession(network["onnx_file"])
        slot_groups = {}
        for slot in slots:
            entry = (
                slot["past"],
                slot["actual"],
                *reference_network_forecast(network, session, slot),
            )
            slot_groups.setdefault(
                (slot["task_id"], slot["window_idx"], slot["target_name"]), []
            ).append(entry)
        for task in tasks:
            targets = set(task["target"]) & set(benchmark.targets) or {None}
            keys = itertools.product(
                [task["task_id"]], range(task["num_windows"]), targets
            )
            status, error, _, count = reference_task_outcome(
                task, [slot_groups.get(key) for key in keys]
            )
            row = results_by_key[task["task_id"], network["network_id"]]
            assert (row["status"], row["test_error"], row["num_forecasts"]) == (
                status,
                approx_float32(error),
                count,
            )
    assert collect_sorted_tuples(
        leaderboards.mean_rank(spark, out), "model_name"
    ) == sorted((n["model_name"],) for n in networks)

    Path(tmp_path, "own.onnx").write_bytes(network["onnx_file"])
    settings = {
        "context_length": network["context_length"],
        "levels": network["quantile_levels"],
        "batch_size": 7,
    }
    from_path_df = benchmarks.evaluate_pretrained_networks(
        spark, data_dir, model_path=f"{tmp_path}/own.onnx", **settings
    )
    for row in rows_of(from_path_df):
        assert row["test_error"] == approx_float32(
            results_by_key[row["task_id"], network["network_id"]]["test_error"]
        )
