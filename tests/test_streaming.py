"""Streaming jobs end at the batch result, however their input is cut, ordered, stopped and replayed."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from castgauge.sources.commits import MAX_PARTS
from castgauge.streaming import readings, scores
from tests.builders import NAN, START, write_tables
from tests.support import (
    assert_same_rows,
    deliver_random_batches,
    expected_rows,
    rows_of,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("job", "logs"),
    [
        (readings.stream_weekly_means, ["observations"]),
        (readings.stream_series_context, ["observations"]),
        (scores.stream_live_scores, ["observations", "forecast_rows"]),
        (scores.stream_prediction_scores, ["predictions"]),
        (scores.stream_leaderboard, ["summaries"]),
    ],
)
def test_shuffled_deliveries_with_a_restart(
    spark, rough_dir, tmp_path, side_by_side, job, logs
):
    def check(job, logs):
        folder = tmp_path / job.__name__
        for static in ("eval_tasks.parquet", "series.parquet"):
            shutil.copytree(f"{rough_dir}/{static}", folder / static)
        arrivals = deliver_random_batches(rough_dir, logs, [folder] * 3)
        job(spark, next(arrivals), f"{folder}/out")
        *_, data_dir = arrivals
        final = job(spark, data_dir, f"{folder}/out", files_per_batch=1)
        assert_same_rows(rows_of(final), expected_rows(job.__name__, rough_dir))

    side_by_side(check)


def make_reading(obs_id, demand):
    return {
        "obs_id": obs_id,
        "dataset_id": 1,
        "item_id": "a",
        "ts": START,
        "demand": demand,
    }


def test_a_batch_that_stops_halfway_is_completed_on_restart(
    spark, tmp_path, out, monkeypatch
):
    readings.stream_weekly_means(
        spark, write_tables(tmp_path, observations=[make_reading(1, 1.0)]), out
    )
    data_dir = write_tables(tmp_path, observations=[make_reading(2, 5.0)])

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(readings, "revise", stop)
        readings.stream_weekly_means(spark, data_dir, out)
    assert collect_sorted_tuples(
        readings.stream_weekly_means(spark, data_dir, out), "n_values", "mean_demand"
    ) == [(1, 5.0)]


def test_a_batch_reads_and_rewrites_only_the_weeks_that_it_touches(
    spark, tmp_path, out
):
    def in_week(week, obs_id, demand):
        return make_reading(obs_id, demand) | {"ts": START + timedelta(weeks=week)}

    def state_files():
        return sorted(
            Path(out).glob("readings/*/by_partition=*/*.parquet"),
            key=lambda file: file.parent.name,
        )

    readings.stream_weekly_means(
        spark,
        write_tables(tmp_path, observations=[in_week(n, n, 1.0) for n in (0, 1)]),
        out,
    )
    untouched, _ = state_files()
    # Deliberately corrupted, so that any read of the first week fails.
    untouched.write_bytes(b"not to be read")
    for number in range(2, MAX_PARTS + 2):
        write_tables(tmp_path, observations=[in_week(9, number, float(number))])
    data_dir = write_tables(
        tmp_path, observations=[in_week(1, 98, 5.0), in_week(9, 99, 7.0)]
    )
    means = readings.stream_weekly_means(spark, data_dir, out, files_per_batch=1)

    assert collect_sorted_tuples(means, "mean_demand") == [(1,), (5,), (7,)]
    assert [
        file for file in state_files() if file.parent.name == untouched.parent.name
    ] == [untouched]
    assert [file.parent.name for file in state_files() if "folded" in str(file)] == [
        state_files()[-1].parent.name
    ]


def test_a_running_stream_picks_up_new_files(spark, tmp_path, out):
    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not Path(out, "stream_checkpoint", "commits", str(number)).exists():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    data_dir = write_tables(tmp_path, observations=[make_reading(1, 1.0)])
    (late,) = Path(
        write_tables(tmp_path / "late", observations=[make_reading(2, 5.0)])
    ).glob("*/*.parquet")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            readings.stream_series_context, spark, data_dir, out, every="1 second"
        )
        try:
            wait_for_batch(0)
            (tmp_path / "observations.parquet" / late.name).hardlink_to(late)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(running.result(), "context", "forecast") == [
        ([5], [5] * 7)
    ]


def test_a_correction_can_withdraw_a_score(spark, tmp_path, out):
    key = {
        "dataset_id": 1,
        "model_name": "m",
        "unique_id": "a_demand",
        "cutoff": START,
        "ds": START,
    }
    forecast = key | {"row_id": 1, "prediction": 3}
    data_dir = write_tables(
        tmp_path, observations=[make_reading(1, 4.0)], forecast_rows=[forecast]
    )
    assert collect_sorted_tuples(
        scores.stream_live_scores(spark, data_dir, out), "n_pairs", "wape"
    ) == [(1, 0.25)]
    assert scores.stream_live_scores(
        spark, write_tables(tmp_path, observations=[make_reading(2, NAN)]), out
    ).isEmpty()


def test_a_failed_baseline_rerun_takes_its_setup_off_the_board(spark, tmp_path, out):
    runs = [("seasonal_naive", 2.0), ("other", 1.0), ("seasonal_naive", NAN)]
    rows = [
        {"summary_id": at, "model_name": model, "test_error": error}
        for at, (model, error) in enumerate(runs)
    ]
    board = scores.stream_leaderboard(
        spark, write_tables(tmp_path, summaries=rows[:2]), out
    )
    assert collect_sorted_tuples(board, "model_name", "win_rate") == [
        ("other", 1),
        ("seasonal_naive", 0),
    ]
    assert scores.stream_leaderboard(
        spark, write_tables(tmp_path, summaries=rows[2:]), out
    ).isEmpty()
