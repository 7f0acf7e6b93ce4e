"""Test that batched fitting and scoring reduce computation without changing results."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit, size, spark_partition_id, when

from castgauge import Benchmark, slot_inputs
from castgauge.forecasters import AutoMix, StatisticalEnsemble
from castgauge.forecasters.fits import arima
from castgauge.forecasters.fits.smoothing import fit_ces, fit_ets, fit_theta
from tests.builders import NAN, series, task, write_tables
from tests.support import assert_same_rows, rows_of, collect_sorted_tuples


def make_random_walks(lengths):
    rng = np.random.default_rng(9)
    return [
        50 + rng.normal(size=length).cumsum() + np.resize([0, 6, 2, -4], length)
        for length in lengths
    ]


@pytest.mark.parametrize("fit", [fit_ets, fit_theta, fit_ces, arima.fit_arima])
def test_batched_fit_matches_individual_fits_across_lengths_and_horizons(fit):
    histories = make_random_walks([300, 41, 41, 40, 10])
    with np.errstate(all="ignore"):
        batched = fit(histories, 4, 9)
        for row, history in enumerate(histories):
            individual = fit(history[None], 4, 5)
            assert batched["form"][row] == individual["form"][0]
            for name in ("forecast", "deviations"):
                np.testing.assert_allclose(
                    batched[name][row, :5], individual[name][0], rtol=1e-12
                )


def test_automix_scores_by_step_match_scores_by_slot(spark, tmp_path):
    class RecordingAutoMix(AutoMix):
        def _scores_by_step(self, validation, names):
            scores = super()._scores_by_step(validation, names)
            recorded_scores.extend(
                map(rows_of, (scores, self._scores_by_slot(validation, names)))
            )
            return scores

    recorded_scores = []
    data = [
        series(str(i), [*history, NAN, 50, 51, 52, 53])
        for i, history in enumerate(make_random_walks([30, 21, 12]))
    ]
    levels_by_metric = {
        "MASE": [],
        "wape": [0.5],
        "RMSE": [],
        "SQL": [0.1, 0.5, 0.9],
        "WQL": [0.3],
    }
    tasks = [
        task(
            task_id,
            seasonality=4,
            eval_metric={"name": name},
            quantile_levels=levels_by_metric[name],
        )
        for task_id, name in enumerate(levels_by_metric)
    ]
    benchmark = Benchmark.load(
        spark, write_tables(tmp_path, eval_tasks=tasks, series=data)
    )
    selected_df = RecordingAutoMix().choose_mixes(slot_inputs(benchmark))
    assert selected_df.filter(col("validation_error") > 0).count() == len(tasks)
    assert len(recorded_scores[0]) == 35 * len(tasks)
    assert_same_rows(*recorded_scores)


def test_prepare_colocates_rare_shapes_and_distributes_common_shapes(spark):
    keys_df = spark.range(2040).selectExpr(
        "id AS task_id", "0 AS window_idx", "'a' AS series_id", "'y' AS target_name"
    )
    past = array_repeat(lit(1.0), when(col("task_id") < 40, 30).otherwise(500))
    inputs_df = keys_df.withColumns(
        {"past": past, "seasonality": lit(4), "horizon": lit(3)}
    )
    prepared_df = StatisticalEnsemble().prepare(inputs_df)
    assignments = collect_sorted_tuples(
        prepared_df.select(size("context"), spark_partition_id())
    )
    assert len(assignments) == 2040
    assert len({partition for length, partition in assignments if length == 30}) == 1
    n_partitions = len(
        {partition for length, partition in assignments if length == 500}
    )
    assert n_partitions >= min(spark.sparkContext.defaultParallelism, 4)


@pytest.mark.parametrize("season", [1, 4])
def test_arima_pruning_limits_solves_and_matches_exhaustive_search(monkeypatch, season):
    edge_cases = [
        np.full(60, 2.0),
        np.arange(60.0),
        np.resize([1e300, -1e300], 60),
        1e9 + np.sin(np.arange(60) ** 2),
    ]
    values = np.array([*make_random_walks([60] * 100), *edge_cases])
    original_solve, n_systems = np.linalg.solve, []

    def solve_spy(systems, rhs):
        n_systems.append(np.prod(systems.shape[:-2]))
        return original_solve(systems, rhs)

    monkeypatch.setattr(np.linalg, "solve", solve_spy)
    with np.errstate(all="ignore"):
        pruned_fit = arima.fit_arima(values, season, 6)
        assert sum(n_systems) < 50 * len(values)
        monkeypatch.setattr(
            arima, "_contenders", lambda *args: np.ones(args[-1].shape, bool)
        )
        for name, expected in arima.fit_arima(values, season, 6).items():
            np.testing.assert_array_equal(pruned_fit[name], expected)


@pytest.mark.parametrize(("season", "n_visits"), [(1, 5 + 3 * 6), (4, 15 + 3 * 8)])
def test_arima_deduplicates_ma_weights_without_changing_results(
    monkeypatch, season, n_visits
):
    edge_cases = [
        np.full(60, 2.0),
        np.arange(60.0),
        np.resize([1e300, -1e300], 60),
        1e9 + np.sin(np.arange(60) ** 2),
    ]
    values = np.array(
        [
            *make_random_walks([60] * 100),
            *edge_cases,
            *np.random.default_rng(6).poisson(0.3, (50, 60)),
        ]
    )
    original_regressions = arima._all_regressions
    n_fits = []

    def regressions_spy(gram, *orders):
        n_fits.append(np.prod(gram.shape[:-2]))
        return original_regressions(gram, *orders)

    monkeypatch.setattr(arima, "_all_regressions", regressions_spy)
    with np.errstate(all="ignore"):
        deduplicated_fit = arima.fit_arima(values, season, 6)
        assert sum(n_fits) < (n_visits - 3) * len(values)
        n_fits.clear()
        monkeypatch.setattr(arima, "_is_first", lambda ma: np.ones(ma.shape[:2], bool))
        for name, expected in arima.fit_arima(values, season, 6).items():
            np.testing.assert_array_equal(deduplicated_fit[name], expected)
    assert sum(n_fits) == n_visits * len(values)
