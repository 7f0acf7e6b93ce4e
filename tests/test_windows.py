"""Test splitting series into context and forecast windows, and validating and reshaping series tables."""

import pandas as pd
import pytest

from castgauge import Benchmark, LongInput, evaluate
from castgauge.operators import series as series_ops
from castgauge.plans import metrics, readings
from castgauge.plans import series as series_jobs
from castgauge.sources.commits import CommitFolder
from castgauge.sources.tables import SchemaError, read_table
from tests.builders import NAN, daily_timestamps, assign_ids, series, task, write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    collect_sorted_tuples,
)

# (length, cutoff, horizon, min context, max context) with the expected past and future; None if the series is dropped.
SPLIT_CASES = [
    ((10, "5", 3, 1, None), (range(5), range(5, 8))),
    ((10, "-3", 2, 1, None), (range(7), range(7, 9))),
    ((10, "2", 3, 2, None), (range(2), range(2, 5))),
    ((10, "5", 5, 1, None), (range(5), range(5, 10))),
    ((10, "2020-01-05T00:00:00", 3, 5, None), (range(5), range(5, 8))),
    ((5, "2020-01-02T12:00:00", 3, 1, None), (range(2), range(2, 5))),
    ((20, "15", 3, 1, 5), (range(10, 15), range(15, 18))),
    ((10, "5", 3, 1, 100), (range(5), range(5, 8))),
    ((6, "5", 3, 1, None), None),
    ((10, "5", 2, 6, None), None),
    ((10, "-12", 2, 1, None), None),
    ((10, "2020-01-08T00:00:00", 3, 1, None), None),
    ((10, "2020-01-05T00:00:00", 3, 6, None), None),
    ((0, "-1", 1, 1, None), None),
]


def test_cutoffs_split_and_filter_series(spark, tmp_path):
    tasks = []
    data = []
    expected = {}
    for task_id, (
        (length, cutoff, horizon, min_context, max_context),
        splits,
    ) in enumerate(SPLIT_CASES):
        limits = {"min_context_length": min_context, "max_context_length": max_context}
        tasks.append(
            task(task_id, horizon, dataset_id=task_id, initial_cutoff=cutoff, **limits)
        )
        data.append(series("ramp", range(length), dataset_id=task_id))
        if splits is not None:
            expected[task_id] = [list(split) for split in splits]
    slots = Benchmark.load(
        spark, write_tables(tmp_path, eval_tasks=tasks, series=data)
    ).slots
    assert {
        task_id: splits
        for task_id, *splits in collect_sorted_tuples(
            slots, "task_id", "past", "actual"
        )
    } == expected


def test_long_input_does_not_leak_future_values(spark, tmp_path):
    column_roles = {
        "known_dynamic_columns": ["price"],
        "past_dynamic_columns": ["temperature"],
        "static_columns": ["region"],
    }
    data = [
        series("a", [1, NAN, 3], price=[4, 5, 6], temperature=[7, 8, 9], region="north")
    ]
    data_dir = write_tables(
        tmp_path, eval_tasks=[task(1, 1, **column_roles)], series=data
    )
    long_input = LongInput(Benchmark.load(spark, data_dir), "item", "time", "target")
    assert collect_sorted_tuples(
        long_input.past(), "target", "price", "temperature"
    ) == [(1, 4, 7), (None, 5, 8)]
    assert collect_sorted_tuples(
        long_input.future(), "item", "time", "price", "temperature"
    ) == [("a", daily_timestamps(3)[2], 6, None)]
    assert "target" not in long_input.future().columns
    assert collect_sorted_tuples(long_input.static(), "item", "region", "capacity") == [
        ("a", "north", None)
    ]
    with pytest.raises(SchemaError, match="price"):
        LongInput(long_input.benchmark, target_column="price")


def test_long_format_univariate_forecasts_map_back_to_targets(spark, tmp_path):
    data = [
        series("a", [1, 2, 3], visits=[4, 5, 6]),
        series("a_demand", [1, 2, 3], visits=[4, 5, 6]),
    ]
    metric_config = {
        "eval_metric": {"name": "MAE"},
        "extra_metrics": [{"name": "MQL"}],
        "quantile_levels": [0.25],
    }
    tasks = [task(1, 2, target=["demand", "visits"], **metric_config)]
    long_input = LongInput(
        Benchmark.load(spark, write_tables(tmp_path, eval_tasks=tasks, series=data))
    )
    actual_expr = "day(ds) + if(endswith(unique_id, 'visits'), 3, 0)"
    forecasts_df = long_input.future().selectExpr(
        "*", f"{actual_expr} AS prediction", f"{actual_expr} - 2 AS `0.25`"
    )
    incomplete_df = long_input.to_predictions(
        forecasts_df.where("day(ds) = 2"), "gappy"
    )
    summaries = evaluate(
        long_input.benchmark,
        long_input.to_predictions(forecasts_df, "whole").union(incomplete_df),
    ).summaries
    assert collect_sorted_tuples(summaries, "status", "test_error", "extra_scores") == [
        ("ok", 0, [1]),
        ("rejected", None, None),
    ]


def test_slicing_does_not_shuffle_series_arrays(spark, tiny_dir):
    benchmark = Benchmark(
        read_table(spark, tiny_dir, "eval_tasks"), read_table(spark, tiny_dir, "series")
    )
    plan = get_query_plan(benchmark.slots.select("task_id", "past", "actual"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<dataset_id:bigint,series_id:string>" in plan


def test_persisted_benchmark_reads_series_from_cache(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, eval_tasks=[task()], series=[series("a", range(4))]
    )
    benchmark = Benchmark.load(spark, data_dir).persist()
    assert "InMemoryTableScan" in get_query_plan(benchmark.slots)
    assert collect_sorted_tuples(benchmark.slots, "past", "actual") == [
        ([0], [1, 2, 3])
    ]
    benchmark.series.unpersist()


def test_scoring_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir):
    plan = get_query_plan(metrics.build_task_metric_table(spark, tiny_dir))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("series_id string, demand array<double>", r"\['timestamps', 'visits'\]"),
        (
            "series_id array<int>, timestamps array<timestamp>, visits array<double>",
            "must be a scalar",
        ),
        (
            "series_id string, timestamps array<int>, visits array<double>",
            "list of timestamps",
        ),
        (
            "series_id string, timestamps array<timestamp>, visits double",
            "needs a list column",
        ),
    ],
)
def test_invalid_series_schema_is_rejected(spark, schema, message):
    with pytest.raises(SchemaError, match=message):
        series_ops.validate_series_schema(
            spark.createDataFrame([], schema), required=["visits"]
        )


def test_read_table_rejects_wrong_column_type(spark, tmp_path):
    df = create_df(spark, "dataset_id string, task_type string", [("1", "x")])
    df.write.parquet(f"{tmp_path}/dataset_tasks.parquet")
    with pytest.raises(SchemaError, match="dataset_id is string, not bigint"):
        read_table(spark, str(tmp_path), "dataset_tasks")


def test_univariate_expansion_of_all_numeric_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, series=[series("a", [1, NAN])])
    expanded_df = series_jobs.univariate_expand(spark, data_dir, columns="__ALL__")
    assert dict(collect_sorted_tuples(expanded_df, "series_id", "target")) == {
        "a_demand": [1, None],
        **{f"a_{name}": [1, 1] for name in ("visits", "price", "temperature")},
    }
    with pytest.raises(SchemaError, match="already has that name"):
        series_jobs.univariate_expand(spark, data_dir, target_name="price")


def test_fingerprints_depend_only_on_content(spark, tmp_path):
    first = series("a", [1, None, 2])
    second = series("b", [3])
    variants = [
        [first, second],
        [second, first],
        [first | {"demand": [1, 2, None]}, second],
        [first | {"demand": [1, NAN, 2]}, second],
        [first | {"demand": [2, None, 1]}, second],
        [first, second | {"demand": [], "visits": [3, 1]}],
        [first, second | {"region": ""}],
        [first, second, second, second],
    ]
    rows = [
        row | {"dataset_id": dataset_id}
        for dataset_id, variant in enumerate(variants)
        for row in variant
    ]
    data_dir = write_tables(tmp_path, series=rows)
    fingerprints = collect_sorted_tuples(
        series_jobs.dataset_fingerprint(spark, data_dir)
    )
    assert fingerprints[0][1:] == fingerprints[1][1:]
    assert len({row[3] for row in fingerprints}) == len(variants) - 1
    assert fingerprints[-1][1:3] == (4, 6)
    renamed_df = read_table(spark, data_dir, "series").withColumnRenamed(
        "price", "cost"
    )
    assert (
        collect_sorted_tuples(series_ops.SeriesProfile.of(renamed_df).fingerprints())[0]
        != fingerprints[0]
    )


def test_resampling_skips_completed_resolutions(spark, tmp_path, out):
    initial_rows = rows_of(
        series_jobs.resample_datasets(
            spark, write_tables(tmp_path, series=[series("a", range(800))]), out
        )
    )
    rerun_df = series_jobs.resample_datasets(
        spark, write_tables(tmp_path, series=[series("b", range(800))]), out
    )
    assert_same_rows(rows_of(rerun_df), initial_rows)
    completed_df = CommitFolder(spark, f"{out}/derived_datasets").read()
    assert collect_sorted_tuples(completed_df, "resolution", "status") == [
        ("monthly", "success"),
        ("weekly", "success"),
    ]


def test_long_format_conversion_round_trips_and_quarantines_invalid_rows(
    spark, tmp_path, out
):
    timestamps = daily_timestamps(5)
    points = [
        ("x", timestamps[3], 4.0),
        ("x", timestamps[0], 1.0),
        ("x", timestamps[1], NAN),
        (None, timestamps[0], 9.0),
        ("y", None, 9.0),
    ]
    rows = [
        {"dataset_id": 1, "region": region, "ts": ts, "demand": value}
        for region, ts, value in points
    ]
    data_dir = write_tables(tmp_path, observations=assign_ids("obs_id", rows))
    readings.convert_long_dataset(
        spark, data_dir, out, id_column="region", static_columns=["capacity"]
    )

    long_rows = collect_sorted_tuples(
        series_jobs.series_to_long(spark, out), "series_id", "ts", "demand"
    )
    assert long_rows == [
        ("x", timestamps[0], 1),
        ("x", timestamps[1], None),
        ("x", timestamps[3], 4),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/rows_without_id_or_time.parquet"), "obs_id"
    ) == [(4,), (5,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/irregular_series.parquet"), "problem"
    ) == [("irregular",)]


def test_approx_profile_is_close_to_exact_statistics(spark, rough_dir):
    observations = pd.read_parquet(f"{rough_dir}/observations.parquet").groupby(
        "dataset_id"
    )
    profiles = rows_of(readings.approx_dataset_profile(spark, rough_dir))
    assert len(profiles) == observations.ngroups
    for profile in profiles:
        rows = observations.get_group(profile["dataset_id"])
        non_null_demand = rows["demand"].dropna()
        assert (profile["n_rows"], profile["n_missing"]) == (
            len(rows),
            len(rows) - len(non_null_demand),
        )
        assert profile["n_items"] == pytest.approx(rows["item_id"].nunique(), rel=0.06)
        assert profile["n_times"] == pytest.approx(rows["ts"].nunique(), rel=0.06)
        for percentile in (10, 50, 90):
            value = profile[f"demand_p{percentile}"]
            rank = percentile / 100 * len(non_null_demand)
            tolerance = 0.002 * len(non_null_demand) + 1
            assert (
                (non_null_demand < value).sum() - tolerance
                <= rank
                <= (non_null_demand <= value).sum() + tolerance
            )
