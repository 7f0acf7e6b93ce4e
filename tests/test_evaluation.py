"""Tests for metrics against a NumPy reference, and for the jobs that validate, score and summarise forecasts."""

import numpy as np
import pytest
from pyspark.sql.functions import array_max, array_min, col

import castgauge
from castgauge import METRICS, Benchmark, Metric, as_predictions, evaluate
from castgauge.functions.metrics import STANDARD_METRICS
from castgauge.operators.predictions import with_slot_keys
from castgauge.plans import evaluation, metrics
from castgauge.sources.tables import read_table
from tests.builders import (
    INF,
    NAN,
    dataset,
    assign_ids,
    prediction,
    series,
    task,
    write_tables,
)
from tests.plain_scores import plain_scores
from tests.support import create_df, rows_of, collect_sorted_tuples

LEVELS = np.array([0.1, 0.5, 0.8])
HORIZON = 3
SEASON = 2


@METRICS.register
class MedianSpreadOverPeak(Metric):
    """Test metric that verifies custom metrics can use history, quantile forecasts and median aggregation."""

    name = "spread_over_peak"
    pooling = "median"
    needs_quantiles = True

    def term(self, step):
        return (
            (array_max(step.quantiles) - array_min(step.quantiles))
            / array_max(step.past)
            * step.seasonality
        )


DATASETS = [
    [
        [3, 1, 4, 1, 5, 9, 2, 6],
        [2, NAN, 1, 8, NAN, 8, NAN, 0],
        [5, 5, 5, 5, 5, 6, 7],
        [1, 2, 3, 4],
    ],
    [[0, 0, 0, 0, 0, 0, 0]],
    [[1, 2, 4, 8, NAN, NAN, NAN]],
    [[1, INF, 2, 3, 1, 2, 3], [1, 2, 3, 5, -1, -4, 2]],
    [[1, 2, 3, 5, INF, 1, 2], [NAN, NAN, NAN, 1, 2, 3]],
]


def test_standard_metrics_match_numpy_reference(spark, tmp_path):
    rng = np.random.default_rng(3)
    tasks = []
    series_rows = []
    predictions = []
    expected = {}
    for dataset_id, values in enumerate(DATASETS):
        series_rows += [
            series(str(i), row, dataset_id=dataset_id) for i, row in enumerate(values)
        ]
        for task_id, epsilon in ((2 * dataset_id, 0.0), (2 * dataset_id + 1, 1.5)):
            primary, *extras = [
                {"name": name.lower(), "epsilon": epsilon} for name in STANDARD_METRICS
            ]
            config = {
                "seasonality": SEASON,
                "quantile_levels": LEVELS,
                "eval_metric": primary,
                "extra_metrics": extras,
            }
            tasks.append(task(task_id, HORIZON, dataset_id=dataset_id, **config))
            forecasts = rng.uniform(0, 6, (len(values), 4, HORIZON))
            for i, (point, *quantiles) in enumerate(forecasts):
                entries = [
                    {"level": level, "forecast": quantile}
                    for level, quantile in zip(LEVELS, quantiles)
                ]
                predictions.append(
                    prediction(str(i), point, task_id=task_id, quantiles=entries[::-1])
                )
            histories, actuals = zip(
                *((row[:-HORIZON], row[-HORIZON:]) for row in values)
            )
            scores = plain_scores(
                histories,
                actuals,
                forecasts[:, 0],
                forecasts[:, 1:],
                LEVELS,
                SEASON,
                epsilon,
            )
            expected[task_id] = [scores[name] for name in STANDARD_METRICS]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=tasks,
        series=series_rows,
        predictions=assign_ids("prediction_id", predictions),
    )

    summaries = rows_of(
        evaluate(
            Benchmark.load(spark, data_dir), read_table(spark, data_dir, "predictions")
        ).summaries
    )
    assert len(summaries) == len(tasks)
    for row in summaries:
        actual_scores = np.array([row["test_error"], *row["extra_scores"]], float)
        np.testing.assert_allclose(actual_scores, expected[row["task_id"]], rtol=1e-12)
    metric_rows = rows_of(
        metrics.build_task_metric_table(spark, data_dir).filter("task_id % 2 = 0")
    )
    assert len(metric_rows) == len(DATASETS)
    for row in metric_rows:
        actual_scores = np.array(
            [row[name.lower()] for name in STANDARD_METRICS], float
        )
        np.testing.assert_allclose(actual_scores, expected[row["task_id"]], rtol=1e-12)


def test_task_score_is_null_when_any_target_score_is_undefined(spark, tmp_path):
    predictions = [
        prediction("a", [0.0], target_name=name) for name in ("demand", "visits")
    ]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=[
            task(1, 1, target=["demand", "visits"], eval_metric={"name": "MAE"})
        ],
        series=[series("a", [1, 2], visits=[1, NAN])],
        predictions=assign_ids("prediction_id", predictions),
    )
    summaries_df = evaluate(
        Benchmark.load(spark, data_dir), read_table(spark, data_dir, "predictions")
    ).summaries
    assert collect_sorted_tuples(
        summaries_df, "status", "test_error", "num_forecasts"
    ) == [("ok", None, 2)]


def test_forecasts_are_matched_to_slots_by_position(spark, tmp_path):
    tasks = [
        task(task_id, 1, target=["visits", "demand"], eval_metric={"name": "MAE"})
        for task_id in (1, 2)
    ]
    series_rows = [
        series("b", [0, 3], visits=[0, 4]),
        series("a", [0, 1], visits=[0, 2]),
        series("a short one", [0]),
    ]
    benchmark = Benchmark.load(
        spark, write_tables(tmp_path, eval_tasks=tasks, series=series_rows)
    )
    rows = [
        (task_id, 0, i, [i + 1.0])
        for task_id, count in ((1, 4), (2, 5))
        for i in range(count)
    ]
    forecasts_df = create_df(
        spark,
        "task_id bigint, window_idx int, position bigint, forecast array<double>",
        rows,
    )
    summaries_df = evaluate(
        benchmark,
        as_predictions(with_slot_keys(forecasts_df, benchmark.slots), "model"),
    ).summaries
    assert collect_sorted_tuples(summaries_df, "task_id", "status", "test_error") == [
        (1, "ok", 0),
        (2, "rejected", None),
    ]


def test_duplicate_forecasts_for_slot_are_rejected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, eval_tasks=[task(1, 1), task(2, 1)], series=[series("a", [1, 2])]
    )
    benchmark = Benchmark.load(spark, data_dir)
    forecasts_df = benchmark.slots.withColumn("forecast", col("past"))
    result = evaluate(
        benchmark,
        as_predictions(forecasts_df.union(forecasts_df.filter("task_id = 2")), "model"),
    )
    assert collect_sorted_tuples(result.summaries, "task_id", "status") == [
        (1, "ok"),
        (2, "rejected"),
    ]
    assert collect_sorted_tuples(result.rejections, "task_id", "problem") == [
        (2, "repeated")
    ]


def test_invalid_input_is_quarantined_with_reasons(spark, tmp_path, out):
    median = [{"level": 0.5, "forecast": [2.0]}]
    submissions = {
        "good": prediction("a", [2.0], quantiles=median),
        "infinite": prediction(
            "a", [2.0], quantiles=[{"level": 0.5, "forecast": [INF]}]
        ),
        "long": prediction("a", [2.0, 3.0], quantiles=median),
        "stray": prediction("b", [2.0], quantiles=median),
        "twice": prediction("a", [2.0], quantiles=median * 2),
    }
    data_dir = write_tables(
        tmp_path,
        eval_tasks=[task(1, 1, quantile_levels=[0.5])],
        series=[series("a", [1, 2, 4]), series("b", [1, 2, 4], price=[1])],
        predictions=assign_ids(
            "prediction_id",
            [row | {"model_name": name} for name, row in submissions.items()],
        ),
        datasets=[dataset(1, trained_models=["good", None])],
    )
    evaluation.evaluate_predictions(spark, data_dir, out)

    rejected_df = spark.read.parquet(f"{out}/rejected_submissions.parquet")
    assert collect_sorted_tuples(
        rejected_df, "model_name", "n_faults", "series_id", "problem", "faulty_column"
    ) == [
        ("infinite", 1, "a", "not_finite", "0.5"),
        ("long", 1, "a", "wrong_length", "forecast"),
        ("stray", 2, "a", "absent", None),
        ("twice", 1, "a", "bad_levels", "quantiles"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/unsound_series.parquet")
    ) == [(1, "b", "unequal_length", 1)]
    (summary,) = rows_of(
        spark.read.parquet(f"{out}/evaluation_summaries.parquet").filter(
            "trained_on_this_dataset"
        )
    )
    assert (summary["test_error"], summary["horizon"], summary["lib_version"]) == (
        2.0,
        1,
        castgauge.__version__,
    )
    assert len(summary["dataset_fingerprint"]) == 64


def test_task_can_reference_custom_metric(spark, tmp_path):
    quantiles = [
        {"level": 0.1, "forecast": [0.0, 0.0, 0.0]},
        {"level": 0.9, "forecast": [1.0, 2.0, 90.0]},
    ]
    data_dir = write_tables(
        tmp_path,
        eval_tasks=[
            task(
                seasonality=3,
                quantile_levels=[0.1, 0.9],
                eval_metric={"name": "Spread_Over_Peak"},
            )
        ],
        series=[series("a", [1, 8, 50, 50, 50])],
        predictions=assign_ids(
            "prediction_id", [prediction("a", [1.0] * 3, quantiles=quantiles)]
        ),
    )
    summaries_df = evaluate(
        Benchmark.load(spark, data_dir), read_table(spark, data_dir, "predictions")
    ).summaries
    assert collect_sorted_tuples(summaries_df, "test_error") == [(2 / 8 * 3,)]


@pytest.mark.parametrize(
    ("name", "message"),
    [("R2", "Unknown metric 'R2'"), ("wql", "has no quantile levels")],
)
def test_invalid_metrics_raise(spark, tmp_path, name, message):
    tables = {
        "eval_tasks": [task(extra_metrics=[{"name": name}])],
        "series": [series("a", [1])],
        "predictions": [],
    }
    with pytest.raises(ValueError, match=message):
        metrics.compute_quantile_metrics(spark, write_tables(tmp_path, **tables))


def test_metric_registry_is_case_insensitive_and_rejects_duplicates():
    assert METRICS.create("mAsE", epsilon=0.5).epsilon == 0.5
    with pytest.raises(ValueError, match="already taken"):
        METRICS.register(type("Other", (MedianSpreadOverPeak,), {"name": "mae"}))
