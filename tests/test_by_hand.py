"""Edge-case tests with hand-computed results for jobs that are otherwise checked against reference SQL."""

from datetime import datetime

import pytest

from castgauge.plans import evaluation, leaderboards, postprocessing, readings
from tests.builders import (
    INF,
    NAN,
    START,
    daily_timestamps,
    assign_ids,
    prediction,
    series,
    task,
    write_tables,
)
from tests.support import collect_sorted_tuples


def make_prediction_rows(**forecasts):
    rows = [
        prediction("a", [value], model_name=model, task_id=task_id)
        for model, values in forecasts.items()
        for task_id, value in enumerate(values, start=1)
    ]
    return assign_ids("prediction_id", rows)


def make_observation_rows(*points):
    rows = [
        {"dataset_id": 1, "item_id": item_id, "ts": ts, "demand": value}
        for item_id, ts, value in points
    ]
    return assign_ids("obs_id", rows)


def test_failed_submission_is_imputed_with_baseline_score(spark, tmp_path):
    # The actual is 6 and the baseline error is 4. `close` has error 1 and then fails; `far` has errors 16 and 4.
    predictions = make_prediction_rows(
        close=[5.0, NAN], far=[22.0, 10.0], seasonal_naive=[6.0, 6.0]
    )
    tasks = [task(1, 1), task(2, 1)]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=tasks,
        series=[series("a", [1, 2, 6])],
        predictions=predictions,
    )
    assert collect_sorted_tuples(
        evaluation.predictions_to_leaderboard(spark, data_dir)
    ) == [
        ("close", 0.75, pytest.approx(0.5), 1),
        ("far", 0.25, pytest.approx(-1), 0),
        ("seasonal_naive", 0.5, 0, 0),
    ]


def test_ensemble_requires_two_complete_members_and_breaks_ties_by_name(
    spark, tmp_path
):
    predictions = make_prediction_rows(
        low=[4.0, 4.0], high=[8.0, INF], broken=[None, None]
    )
    tasks = [task(1, 1), task(2, 1)]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=tasks,
        series=[series("a", [0, 2, 6])],
        predictions=predictions,
    )
    assert collect_sorted_tuples(evaluation.ensemble_evaluation(spark, data_dir)) == [
        (1, 2, 0, "high", 1)
    ]


def test_backtest_requires_history_longer_than_four_horizons(spark, tmp_path):
    tasks = [task(task_id, 1, dataset_id=task_id, seasonality=2) for task_id in (1, 2)]
    data = [
        series("a", [0, 2, 4, 6, 8, -99]),
        series("a", [0, 2, 4, 6, -99], dataset_id=2),
    ]
    data_dir = write_tables(tmp_path, eval_tasks=tasks, series=data)
    assert collect_sorted_tuples(
        evaluation.backtest_model_selection(spark, data_dir)
    ) == [
        (1, "drift", 0, True),
        (1, "naive", 2, False),
        (1, "seasonal_naive", 4, False),
        (2, "drift", None, False),
        (2, "naive", None, False),
        (2, "seasonal_naive", None, True),
    ]


def test_inference_times_and_latest_extra_info_propagate_to_leaderboard(
    spark, tmp_path, out
):
    def make_report(window, seconds, *extra, model="seasonal_naive"):
        key = {"task_id": 1, "model_name": model, "window_idx": window}
        return key | {
            "inference_time_s": seconds,
            "extra_info": [dict(zip(["name", "value"], pair)) for pair in extra],
        }

    reports = [
        make_report(0, 50.0, ("old", "x")),
        make_report(1, 2.0, ("b", "1"), ("B", "2")),
        make_report(2, 70.0),
    ]
    reports += [
        make_report(0, 3.0, ("b", "3"), (None, "4"), ("b", None)),
        make_report(0, 90.0, model="Seasonal_Naive"),
    ]
    predictions = [
        prediction("a", [0.0], model_name="seasonal_naive", window_idx=window)
        for window in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=[task(1, 1, num_windows=2)],
        series=[series("a", [1, 2, 3, 4])],
        predictions=assign_ids("prediction_id", predictions),
        run_reports=assign_ids("report_id", reports) * 2,
    )
    expected_extra_info = [{"name": "B", "value": "2"}, {"name": "b", "value": None}]
    result_df = evaluation.summarise_timed_submissions(spark, data_dir, out)
    assert collect_sorted_tuples(result_df) == [
        (1, "seasonal_naive", 3.5, 2, 2, None, 5, expected_extra_info)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/ignored_reports.parquet"), "report_id"
    ) == [(3,), (5,)]
    assert collect_sorted_tuples(
        leaderboards.leaderboard(spark, out), "median_inference_time_s"
    ) == [(5,)]


def test_regularise_observations_preserves_month_end_frequency(spark, tmp_path):
    month_ends = [
        datetime(2023, 12, 31),
        datetime(2024, 1, 31),
        datetime(2024, 2, 29),
        datetime(2024, 3, 31),
    ]
    rows = make_observation_rows(
        ("a", month_ends[0], 9.0),
        ("a", month_ends[1], NAN),
        ("a", month_ends[3], 4.0),
        ("a", month_ends[0], 1.0),
    )
    result_df = readings.regularise_observations(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert collect_sorted_tuples(result_df, "ts", "demand") == list(
        zip(month_ends, [1, None, None, 4])
    )


def test_lag_features_use_forward_filled_values(spark, tmp_path):
    rows = make_observation_rows(
        *(
            ("a", day, value)
            for day, value in zip(daily_timestamps(30), [NAN, 5, None, *range(27)])
        )
    )
    result_df = readings.build_lag_calendar_features(
        spark, write_tables(tmp_path, observations=rows)
    ).filter("running_index = 3")
    ((y, lags, lag_values, weekday),) = collect_sorted_tuples(
        result_df, "y", "lags", "lag_values", "day_of_week"
    )
    assert (y, lags[:4], lag_values[:4], weekday) == (
        0,
        [1, 2, 3, 4],
        [5, 5, 0, None],
        5,
    )


def test_long_backtest_mae_equals_season_length_on_linear_trend(spark, tmp_path):
    rows = make_observation_rows(
        *(("a", day, float(i)) for i, day in enumerate(daily_timestamps(60))),
        ("short", START, 1.0),
    )
    result_df = readings.long_backtest(spark, write_tables(tmp_path, observations=rows))
    assert set(collect_sorted_tuples(result_df, "mae", "mase")) == {(7, 1)}


def test_sample_quantiles_interpolate_between_finite_samples(spark, tmp_path):
    key = {"dataset_id": 1, "model_name": "m", "unique_id": "a_demand", "cutoff": START}
    daily_samples = [[40.0, None, 0.0, NAN, 10.0, 30.0], [], None]
    rows = assign_ids(
        "row_id",
        [
            key | {"ds": day, "samples": samples}
            for day, samples in zip(daily_timestamps(3), daily_samples)
        ],
    )
    result_df = postprocessing.sample_quantiles(
        spark, write_tables(tmp_path, forecast_rows=rows)
    )
    ((count, mean, median, deciles),) = collect_sorted_tuples(
        result_df.filter("n_samples > 0"), *result_df.columns[-4:]
    )
    assert (count, mean, median, deciles) == (
        4,
        20,
        20,
        pytest.approx([3, 6, 9, 14, 20, 26, 31, 34, 37]),
    )
