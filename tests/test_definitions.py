"""Tests for task definitions and the end-to-end pipeline from a benchmark file and its datasets to a leaderboard."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql.functions import array_repeat, element_at

from castgauge import (
    Results,
    as_predictions,
    evaluate,
    load_summaries,
    open_task,
    slot_inputs,
)
from castgauge.cli import main
from castgauge.operators.task_definitions import validate_definitions
from castgauge.sources.commits import CommitFolder
from tests.builders import daily_timestamps
from tests.support import create_df, rows_of, collect_sorted_tuples

INVALID_DEFINITIONS = [
    ({"horizont": 3}, "unknown field"),
    ({"dataset_path": None}, "no dataset_path"),
    ({"horizon": True}, "horizon has the wrong type"),
    ({"horizon": 2.5}, "horizon has the wrong type"),
    ({"num_windows": None}, "num_windows has the wrong type"),
    ({"static_columns": "region"}, "static_columns has the wrong type"),
    ({"target": ["a", None]}, "target has the wrong type"),
    ({"eval_metric": {"name": "MASE", "scale": 2}}, "eval_metric has the wrong type"),
    (
        {"generate_univariate_targets_from": "a"},
        "generate_univariate_targets_from has the wrong type",
    ),
    ({"num_windows": 2, "num_rolling_windows": 0}, "num_windows is below 1"),
    ({"window_step_size": -1}, "window_step_size is below 1"),
    (
        {"initial_cutoff": "2024-01-01", "window_step_size": "0D"},
        "window_step_size is below 1",
    ),
    (
        {"initial_cutoff": "2024-01-01", "window_step_size": "2 moons"},
        "window_step_size has an unknown unit",
    ),
    (
        {"initial_cutoff": -48, "window_step_size": "1D"},
        "a calendar step needs a time cutoff",
    ),
    ({"initial_cutoff": "June"}, "initial_cutoff is not a time"),
    (
        {"horizon": 12, "num_windows": 3, "initial_cutoff": -35},
        "initial_cutoff leaves no room for all windows",
    ),
    ({"quantile_levels": [0, 0.5]}, "a level is not strictly between 0 and 1"),
    ({"eval_metric": "R2"}, "unknown metric"),
    ({"extra_metrics": [{"name": "mase", "epsilon": 1}]}, "repeated metric"),
    ({"extra_metrics": ["WQL"]}, "a quantile metric needs levels"),
    ({"target": []}, "the target list is empty"),
    (
        {"target": ["a"], "multiple_target_columns": "__ALL__"},
        "a target list can't be made univariate",
    ),
]


def checked(spark, definitions):
    entries = [
        (i, json.dumps({"dataset_path": "/data/sets/a/part.parquet"} | d))
        for i, d in enumerate(definitions)
    ]
    return sorted(
        rows_of(
            validate_definitions(create_df(spark, "at int, entry string", entries))
        ),
        key=lambda r: r["at"],
    )


def test_invalid_definitions_report_rejection_reason(spark):
    assert [
        row["reason"] for row in checked(spark, [d for d, _ in INVALID_DEFINITIONS])
    ] == [reason for _, reason in INVALID_DEFINITIONS]


def test_defaults_are_applied(spark):
    legacy_task = {
        "cutoff": "2024-06-01 06:00",
        "lead_time": 1,
        "eval_metric": {"name": "wape", "epsilon": 1e-7},
    }
    first, second = checked(
        spark, [{"horizon": 12, "num_windows": 2, "window_step_size": 4}, legacy_task]
    )
    assert (first["initial_cutoff"], first["task_name"], first["target"]) == (
        "-16",
        "sets/a",
        ["target"],
    )
    assert (second["initial_cutoff"], second["old_names"]) == (
        "2024-06-01T06:00:00",
        ["cutoff"],
    )
    assert second["eval_metric"] == {"name": "WAPE", "epsilon": 1e-7}


@pytest.fixture
def dataset_path(tmp_path):
    ramp = list(range(10))
    columns = {
        "id": [1, 2],
        "timestamp": pa.array([daily_timestamps(10)] * 2, pa.list_(pa.timestamp("ns"))),
        "target": [ramp] * 2,
    }
    pq.write_table(
        pa.table(columns | {"co2.ppm": [[2.0 * value for value in ramp]] * 2}),
        tmp_path / "ramps.parquet",
    )
    return str(tmp_path / "ramps.parquet")


def test_evaluates_manually_built_forecasts(spark, dataset_path):
    window_config = {
        "horizon": 2,
        "num_windows": 2,
        "initial_cutoff": "2020-01-05",
        "window_step_size": 3,
    }
    task = open_task(
        spark,
        dataset_path=dataset_path,
        target=["target", "co2.ppm"],
        extra_metrics=["MAE"],
        **window_config,
    )
    forecasts_df = slot_inputs(task).withColumn(
        "forecast", array_repeat(element_at("past", -1), "horizon")
    )
    assert collect_sorted_tuples(
        forecasts_df.select("window_idx", "past_length").distinct()
    ) == [(0, 5), (1, 8)]
    summaries_df = evaluate(task, as_predictions(forecasts_df, "by_hand")).summaries
    assert collect_sorted_tuples(
        summaries_df, "test_error", "extra_scores", "num_forecasts"
    ) == [(1.5, [2.25], 8)]


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"num_windows": 0}, "num_windows is below 1"),
        ({"static_columns": ["co2.ppm"]}, "wrong_kind"),
    ],
)
def test_invalid_tasks_raise(spark, dataset_path, fields, message):
    with pytest.raises(ValueError, match=message):
        open_task(spark, dataset_path=dataset_path, **fields)


def test_cli_benchmark_to_leaderboard_end_to_end(spark, dataset_path, tmp_path):
    tasks = [
        {"horizon": 2},
        {"horizon": 3, "generate_univariate_targets_from": "__ALL__"},
    ]
    benchmark_path = tmp_path / "tasks.yaml"
    benchmark_path.write_text(
        yaml.safe_dump(
            {"tasks": [task | {"dataset_path": dataset_path} for task in tasks]}
        )
    )
    for model, name in (
        ("Seasonal_Naive", "seasonal_naive"),
        ("drift", "straight line"),
    ):
        options = [
            f"--set=model={model}",
            f"--set=display_name={name}",
            f"--set=benchmark_path={benchmark_path}",
        ]
        main(
            [
                "run_benchmark",
                str(tmp_path),
                "--output",
                str(tmp_path / model),
                *options,
            ]
        )

    result_df = CommitFolder(spark, f"{tmp_path}/drift/run_benchmark_result").read()
    assert collect_sorted_tuples(
        result_df, "task_id", "test_error", "num_forecasts"
    ) == [(0, 0, 2), (1, 0, 4)]
    leaderboard_df = Results(
        load_summaries(spark, f"{tmp_path}/*/*.csv"), metric="mase"
    ).leaderboard()
    assert collect_sorted_tuples(
        leaderboard_df, "model_name", "win_rate", "n_setups"
    ) == [("seasonal_naive", 0, 2), ("straight line", 1, 2)]


def test_cli_lists_and_describes_jobs(capsys):
    main(["--plugin", "castgauge_examples.smoothing"])
    main(["leaderboard"])
    stdout = capsys.readouterr().out
    assert "plugin_smoothing_forecast: " in stdout and "per_forecasts" in stdout
    with pytest.raises(SystemExit):
        main(["no_such_job"])
