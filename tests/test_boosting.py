"""Boosted trees materialize slots rather than training rows and fit the same models however a window is partitioned."""

import numpy as np

from castgauge import Benchmark, slot_inputs
from castgauge.session import MAX_BROADCAST_ROWS, MIN_SEGMENT_ROWS
from tests.builders import series, task, write_tables
from tests.support import assert_same_rows, get_query_plan, rows_of, session_settings

SERIES_LENGTH = 200
SERIES_BY_DATASET = {1: 20, 2: 1}
N_POINTS = SERIES_LENGTH * sum(SERIES_BY_DATASET.values())
# With this setting, dataset 1's window is fitted across multiple Spark tasks, while dataset 2's still uses a single task.
LARGE_WINDOW_CONF = {MIN_SEGMENT_ROWS: "400"}


def write_high_cardinality_tables(folder):
    rng = np.random.default_rng(8)
    data = []
    for dataset_id, n_series in SERIES_BY_DATASET.items():
        for series_id in range(n_series):
            categories = rng.integers(50, size=SERIES_LENGTH)
            values = rng.normal(size=SERIES_LENGTH).cumsum() + 9 * (
                categories % 17 == 0
            )
            data.append(
                series(
                    str(series_id),
                    values,
                    holiday=list(map(str, categories)),
                    dataset_id=dataset_id,
                )
            )
    tasks = [
        task(n, dataset_id=n, seasonality=4, known_dynamic_columns=["holiday"])
        for n in SERIES_BY_DATASET
    ]
    return write_tables(folder, eval_tasks=tasks, series=data)


def test_slot_inputs_avoids_shuffle_for_few_tasks_with_many_windows(spark, tmp_path):
    data = [series(name, range(40)) for name in "ab"]
    data_dir = write_tables(
        tmp_path, eval_tasks=[task(n, 2, num_windows=10) for n in (1, 2)], series=data
    )

    def collect_slot_inputs(max_broadcast_rows):
        with session_settings(spark, {MAX_BROADCAST_ROWS: str(max_broadcast_rows)}):
            inputs_df = slot_inputs(Benchmark.load(spark, data_dir))
            return rows_of(inputs_df), "SortMergeJoin" in get_query_plan(inputs_df)

    broadcast_rows, is_shuffled = collect_slot_inputs(2)
    assert len(broadcast_rows) == 2 * 10 * 2 and not is_shuffled
    shuffled_rows, is_shuffled = collect_slot_inputs(1)
    assert is_shuffled
    assert_same_rows(shuffled_rows, broadcast_rows)
