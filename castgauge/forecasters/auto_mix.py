"""Weighted forecast ensemble with automatic per-task weight selection."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from castgauge.forecasters.base import (
    FORECASTERS,
    LocalEnsemble,
    Forecaster,
    LocalForecaster,
    point_as_quantiles,
)
from castgauge.forecasters.baselines import BaselineForecaster
from castgauge.functions import arrays
from castgauge.functions.metrics import METRICS, StepInputs
from castgauge.functions.numbers import comparable, finite, is_finite
from castgauge.functions.text import texts
from castgauge.operators import scoring
from castgauge.operators.joins import broadcast_if_small, lookup_join
from castgauge.operators.windows import SLOT_KEY
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize

DEFAULT_MEMBERS = ("auto_ets", "auto_theta", "seasonal_naive", "naive", "drift")

_SCORING_COLUMNS = ["quantile_levels", "seasonality", "abs_scale", "squared_scale"]
# Target number of a task's validation slots to score per partition.
_SLOTS_PER_PARTITION = 200


class _PassthroughEnsemble(LocalEnsemble):
    """Ensemble that returns its members' `forecasts` and `member_quantiles` without combining them."""

    def combine(self, forecasts: Column, quantiles: Column) -> dict[str, Column]:
        return {"forecasts": forecasts, "member_quantiles": quantiles}


@FORECASTERS.register
class AutoMix(LocalEnsemble):
    """Ensemble that learns member weights on each task's first window and reuses them for later windows.

    By default, members use the full history. All of them produce prediction intervals. The last horizon of each
    history in the first window is held out for validation. Every mix (weight vector) with weights in multiples of
    1/`parts` is scored in a single aggregation using the task's point or quantile metric, falling back to MAE where
    that is undefined. Tasks with too little history for a holdout use only the first member. Adds the `weights` and
    `validation_error` columns.
    """

    name = "auto_mix"

    def __init__(
        self,
        members: Sequence[str] = DEFAULT_MEMBERS,
        parts: int = 3,
        max_context: int | None = None,
    ):
        super().__init__(
            {name: _create_with_intervals(name) for name in members}, max_context
        )
        if unsupported := [
            name
            for name, member in self.members.items()
            if not isinstance(member, LocalForecaster)
        ]:
            raise ValueError(
                f"Only models that forecast each series on its own can be mixed, not {unsupported}"
            )
        combos = combinations_with_replacement(self.members, parts)
        self.mixes = [
            [combo.count(name) / parts for name in self.members] for combo in combos
        ]

    def prepare(self, inputs: DataFrame) -> DataFrame:
        best_mixes_df = materialize(self.choose_mixes(inputs), "mixes")
        return self._dealt_out(
            lookup_join(inputs, best_mixes_df, ["task_id"], ["series_id"], "left"),
            inputs,
        )

    def combine(self, forecasts: Column, quantiles: Column) -> dict[str, Column]:
        weights = self._mix_table()[zeroifnull("mix")]
        forecast = _weighted_sum(forecasts, weights)

        def fall_back_to_point(weighted: Column) -> Column:
            return when(arrays.all_finite(flatten(weighted)), weighted).otherwise(
                point_as_quantiles(forecast)
            )

        return {
            "weights": map_from_arrays(texts(self.members), weights),
            "forecast": forecast,
            "quantiles": arrays.let(
                _weighted_quantiles(quantiles, weights), fall_back_to_point
            ),
            "training_time_s": when(
                _is_validation_window(), col("training_time_s")
            ).otherwise(0.0),
        }

    def choose_mixes(self, inputs: DataFrame) -> DataFrame:
        """Return each task's best `mix` index, its `validation_error` and the mean time per validation slot."""
        horizon = col("horizon")
        holdout_df = inputs.filter(_is_validation_window()).withColumns(
            {
                "past": F.slice("past", 1, size("past") - horizon),
                "actual": arrays.tail(col("past"), horizon),
            }
        )
        forecasts_df = _PassthroughEnsemble(self.members, self.max_context).predict(
            scoring.with_scales(holdout_df)
        )

        metrics = array(
            "eval_metric", col("eval_metric").withField("name", lit("MAE"))
        ).alias("metrics")
        actual = transform("actual", finite).alias("actual")
        member_cols = ["forecasts", "member_quantiles", "inference_time_s"]
        validation_df = forecasts_df.select(
            *SLOT_KEY, *_SCORING_COLUMNS, *member_cols, "past", actual, metrics
        )
        validation_df = materialize(validation_df, "validation")
        metrics_df = validation_df.selectExpr(
            "task_id",
            "quantile_levels",
            "metrics[0] eval_metric",
            "metrics extra_metrics",
        )
        metric_names = scoring.collect_metric_names(metrics_df)

        by_step = all(METRICS.create(name).pooling == "mean" for name in metric_names)
        scores_df = (self._scores_by_step if by_step else self._scores_by_slot)(
            _repartition_by_task(validation_df), metric_names
        )
        error = get(arrays.filter_finite("scores"), 0)
        sort_key = when(
            error.isNotNull(),
            struct(~is_finite(col("scores")[0]), comparable(error), "mix"),
        )
        best_by_task = scores_df.groupBy("task_id")
        best_by_task = best_by_task.agg(
            min_by("mix", sort_key).alias("mix"),
            min_by(error, sort_key).alias("validation_error"),
        )
        timings_df = validation_df.groupBy("task_id").agg(
            avg("inference_time_s").alias("training_time_s")
        )
        return best_by_task.join(timings_df, "task_id")

    def _scores_by_slot(
        self, validation_df: DataFrame, metric_names: Sequence[str]
    ) -> DataFrame:
        weights = col("weights")
        weighted_cols = {
            "forecast": _weighted_sum(col("forecasts"), weights),
            "quantiles": _weighted_quantiles(col("member_quantiles"), weights),
        }
        candidates_df = validation_df.select(
            "*", posexplode(self._mix_table()).alias("mix", "weights")
        )
        candidates_df = candidates_df.select(
            "*",
            inline(
                array(struct(*(v.alias(name) for name, v in weighted_cols.items())))
            ),
        )
        candidates_df = candidates_df.withColumn(
            "contributions", scoring.contributions(metric_names)
        )
        return scoring.task_scores(candidates_df, ["task_id", "mix"], metric_names)

    def _scores_by_step(
        self, validation_df: DataFrame, metric_names: Sequence[str]
    ) -> DataFrame:
        """Score like `_scores_by_slot`, but skip the per-mix arrays that only median and series metrics need."""

        def build_step_struct(actual: Column, step_idx: Column) -> Column:
            def get_step_values(member_arrays: list[Column]) -> Column:
                return array(
                    *(
                        when(member_arrays[0].isNotNull(), arr[step_idx])
                        for arr in member_arrays
                    )
                )

            def get_level_quantiles(_: Column, level_idx: Column) -> Column:
                return get_step_values(
                    [col("member_quantiles")[i][level_idx] for i in member_indices]
                )

            points = get_step_values(
                [col("forecasts")[i] for i in member_indices]
            ).alias("points")
            return struct(
                actual.alias("value"),
                points,
                transform("quantile_levels", get_level_quantiles).alias("bounds"),
            )

        def combine_members(values: Column) -> Column:
            return sum(
                _apply_weight(values[i], col("weights")[i]) for i in member_indices
            )

        member_indices = range(len(self.members))
        steps_df = validation_df.withColumn(
            "coded_metrics", scoring.coded_metrics(metric_names)
        )
        steps_df = steps_df.select(
            "*", inline_outer(transform("actual", build_step_struct))
        )
        steps_df = steps_df.withColumn("losses", _quantile_losses(np.array(self.mixes)))
        steps_df = steps_df.select(
            "*", posexplode(self._mix_table()).alias("mix", "weights")
        )
        steps_df = steps_df.withColumn("point", combine_members(col("points")))
        step_inputs = StepInputs(
            actual=col("value"),
            forecast=col("point"),
            quantiles=transform("bounds", combine_members),
            quantile_loss=get("losses", "mix"),
            **{name: col(name) for name in (*_SCORING_COLUMNS, "past")},
        )
        return scoring.compute_task_scores_from_steps(
            steps_df, step_inputs, ["task_id", "mix"], metric_names
        )

    def _mix_table(self) -> Column:
        return array(*map(arrays.doubles, self.mixes))


def _create_with_intervals(name: str) -> Forecaster:
    member = FORECASTERS.create(name)
    return (
        FORECASTERS.create(name, intervals=True)
        if isinstance(member, BaselineForecaster)
        else member
    )


def _is_validation_window() -> Column:
    return (col("window_idx") == 0) & (col("past_length") > col("horizon"))


def _repartition_by_task(validation_df: DataFrame) -> DataFrame:
    """Repartition by task, salting only large tasks, so sums are partially aggregated before the next shuffle."""
    n_buckets = ceil(count("*") / _SLOTS_PER_PARTITION).alias("_shares")
    large_tasks_df = (
        validation_df.groupBy("task_id").agg(n_buckets).filter("_shares > 1")
    )
    df = validation_df.join(broadcast_if_small(large_tasks_df), "task_id", "left")
    repartitioned_df = df.repartition(
        get_parallelism(df.sparkSession),
        "task_id",
        pmod(xxhash64(*SLOT_KEY), "_shares"),
    )
    return repartitioned_df.drop("_shares")


def _quantile_losses(mixes: np.ndarray) -> Column:
    """Compute each mix's quantile loss for `value` from `bounds` (by level and member); empty without levels."""

    @arrow_udf("array<double>")
    def compute_losses(
        values: pa.Array, levels: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        counts = levels.value_lengths().to_numpy()
        actual = np.repeat(values.to_numpy(False), counts)
        level = levels.flatten().to_numpy(False)
        member_quantiles = (
            bounds.flatten().to_numpy(False).reshape(-1, mixes.shape[1]).T.copy()
        )
        step_idx = np.repeat(np.arange(len(counts)), counts)

        def compute_mean_loss(weights: np.ndarray) -> np.ndarray:
            predicted = sum(
                quantiles * weight
                for quantiles, weight in zip(member_quantiles, weights)
                if weight > 0
            )
            return (
                np.bincount(
                    step_idx,
                    2 * np.abs((actual - predicted) * ((actual <= predicted) - level)),
                    len(counts),
                )
                / counts
            )

        with np.errstate(all="ignore"):
            losses = np.transpose([compute_mean_loss(weights) for weights in mixes])[
                counts > 0
            ].ravel()
        offsets = len(mixes) * np.append(0, np.cumsum(counts > 0))
        return pa.ListArray.from_arrays(
            offsets, pa.array(losses, mask=np.isnan(losses))
        )

    return compute_losses("value", "quantile_levels", flatten("bounds"))


def _apply_weight(value: Column, weight: Column) -> Column:
    return when(weight > 0, value * weight).otherwise(0.0)


def _weighted_sum(member_arrays: Column, weights: Column) -> Column:
    def sum_per_step(members: Column) -> Column:
        return transform(
            members[0],
            lambda _, i: arrays.total(
                zip_with(members, weights, lambda v, w: _apply_weight(v[i], w))
            ),
        )

    return arrays.let(member_arrays, sum_per_step)


def _weighted_quantiles(quantiles: Column, weights: Column) -> Column:
    def sum_per_level(members: Column) -> Column:
        return transform(
            members[0],
            lambda _, i: _weighted_sum(transform(members, lambda q: q[i]), weights),
        )

    return arrays.let(quantiles, sum_per_level)
