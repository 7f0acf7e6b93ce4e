"""The forecaster interface. To add a model, subclass one of the classes here and register it with `FORECASTERS`."""

import time
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    count,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from castgauge.forecasters.batching import apply_in_batches
from castgauge.functions import arrays
from castgauge.functions.normal import normal_quantile
from castgauge.operators.joins import broadcast_if_small
from castgauge.operators.model_inputs import slot_inputs
from castgauge.operators.windows import SLOT_KEY, Benchmark
from castgauge.registry import Registry
from castgauge.session import get_parallelism
from castgauge.sources.storage import Output, counted, materialize

DEFAULT_MAX_CONTEXT = 1000
TIMING_COLUMNS = ["training_time_s", "inference_time_s"]

# Target number of data points per partition for slots with the same seasonality and context length.
_POINTS_PER_PARTITION = 30_000


class Forecaster(ABC):
    """A model that forecasts all slots of a benchmark in one Spark plan.

    `trained_on` lists a pretrained model's training datasets, by id or config name, so that its results on them
    can be flagged for leakage. Covariates are only extracted if `reads_covariates` is set.
    """

    name: ClassVar[str]
    reads_covariates: ClassVar[bool] = True
    trained_on: Collection[int | str] = ()

    def inputs(self, benchmark: Benchmark) -> DataFrame:
        """Return the data visible to the model, in the format `predict` expects. Defaults to `slot_inputs`."""
        return slot_inputs(benchmark)

    @abstractmethod
    def predict(self, inputs: DataFrame) -> DataFrame:
        """Forecast every slot in `inputs`.

        The result passes through the slot key, `horizon` and `quantile_levels`, and adds `forecast` and `quantiles`
        (one array per level). It may also include model-specific columns and per-slot `TIMING_COLUMNS`.
        """


FORECASTERS: Registry[Forecaster] = Registry("forecaster")


def finite_context(max_context: int | None = None) -> Column:
    """Return the tail of `past`, forward-filling missing and infinite values (0 if no finite value precedes them)."""
    return arrays.forward_filled_tail(col("past"), max_context, keep_infinities=False)


def point_as_quantiles(forecast: Column) -> Column:
    """Build `quantiles` for a model without prediction intervals by repeating the point forecast at every level."""
    return array_repeat(forecast, size("quantile_levels"))


class LocalForecaster(Forecaster):
    """A model that forecasts each slot independently from a `context` of at most `max_context` values.

    Set `shares_work` for vectorised models, where fitting many equal-length series costs little more than a few.
    """

    reads_covariates = False
    shares_work = False

    def __init__(self, max_context: int | None = DEFAULT_MAX_CONTEXT):
        self.max_context = max_context

    def predict(self, inputs: DataFrame) -> DataFrame:
        model_df = self.prepare(inputs).withColumn("_model", self.model())
        model_df = model_df.withColumn(
            "z_scores", transform("quantile_levels", normal_quantile)
        )
        return model_df.withColumns(self.outputs(col("_model"))).drop(
            "_model", "context", "z_scores"
        )

    def prepare(self, inputs: DataFrame) -> DataFrame:
        """Add `context` and repartition the slots evenly so that fitting a large task uses the whole cluster."""
        return self._dealt_out(inputs, inputs)

    def _dealt_out(self, inputs: DataFrame, sizing_df: DataFrame) -> DataFrame:
        """Add `context`, repartition, and sort partitions so that same-shape slots can be fitted as one matrix.

        If `shares_work` is set, same-shape slots are also co-located, and only large groups are salted. Group sizes
        are computed from `sizing_df`, which has the same slots and may be cheaper to scan.
        """
        df = inputs.withColumn("context", finite_context(self.max_context))
        n_partitions = get_parallelism(inputs.sparkSession)
        if not self.shares_work:
            repartitioned_df = df.repartition(n_partitions, *SLOT_KEY)
            return repartitioned_df.sortWithinPartitions(
                "seasonality", "horizon", size("context")
            )
        shape_cols = ["seasonality", "_length"]
        length = least(size("past"), lit(self.max_context)).alias("_length")
        n_buckets = ceil(count("*") * col("_length") / _POINTS_PER_PARTITION).alias(
            "_shares"
        )
        large_groups_df = (
            sizing_df.select("seasonality", length)
            .groupBy(*shape_cols)
            .agg(n_buckets)
            .filter("_shares > 1")
        )
        df = df.select("*", length).join(
            broadcast_if_small(materialize(large_groups_df, "crowded-shapes")),
            shape_cols,
            "left",
        )
        repartitioned_df = df.repartition(
            n_partitions, *shape_cols, pmod(xxhash64(*SLOT_KEY), "_shares")
        )
        return repartitioned_df.sortWithinPartitions(*shape_cols, "horizon").drop(
            "_length", "_shares"
        )

    @abstractmethod
    def model(self) -> Column:
        """Return the expensive part of the forecast as a column of any type, evaluated once per prepared row."""

    @abstractmethod
    def outputs(self, model: Column) -> dict[str, Column]:
        """Derive `forecast`, `quantiles` and any extra columns from the `model` column.

        Expressions may reference the prepared columns and `z_scores`, the standard normal quantile of each level.
        """


class LocalEnsemble(LocalForecaster):
    """An ensemble of local models, all fitted in a single round trip to the Python worker."""

    def __init__(
        self,
        members: Mapping[str, LocalForecaster],
        max_context: int | None = DEFAULT_MAX_CONTEXT,
    ):
        super().__init__(max_context)
        self.members = members

    @property
    def shares_work(self) -> bool:
        return any(member.shares_work for member in self.members.values())

    def model(self) -> Column:
        return struct(
            *(member.model().alias(name) for name, member in self.members.items())
        )

    def outputs(self, model: Column) -> dict[str, Column]:
        results = [member.outputs(model[name]) for name, member in self.members.items()]
        forecasts, quantiles = (
            array(*(result[name] for result in results))
            for name in ("forecast", "quantiles")
        )
        seconds = sum(
            (result.get("inference_time_s", 0.0) for result in results), lit(0.0)
        )
        return self.combine(forecasts, quantiles) | {"inference_time_s": seconds}

    @abstractmethod
    def combine(self, forecasts: Column, quantiles: Column) -> dict[str, Column]:
        """Build the output columns from arrays with one element per member."""


class SeriesForecaster(LocalForecaster):
    """A plain Python model that fits one series at a time.

    `extra_fields` is a DDL schema string for any additional fields that `forecast` returns. If the model raises on
    a series, that series gets a null forecast and an `error`, and the others are unaffected.
    """

    extra_fields: ClassVar[str] = ""

    @abstractmethod
    def fit(self, values: np.ndarray, seasonality: int) -> Any:
        """Fit the model to one series. The elapsed time is recorded as the slot's training time."""

    @abstractmethod
    def forecast(self, fitted: Any, horizon: int) -> dict[str, Any]:
        """Return `forecast` and any extra fields, given the result of `fit`."""

    def model(self) -> Column:
        return apply_in_batches(
            self._one_by_one,
            self._fields(),
            col("context"),
            col("seasonality"),
            col("horizon"),
        )

    def outputs(self, model: Column) -> dict[str, Column]:
        return {
            name: model[name]
            for name in (*StructType.fromDDL(self._fields()).names, "error")
        } | {
            "quantiles": point_as_quantiles(model["forecast"]),
            "inference_time_s": model["seconds"] - model["training_time_s"],
        }

    def _fields(self) -> str:
        return ", ".join(
            filter(
                None,
                [self.extra_fields, "forecast array<double>, training_time_s double"],
            )
        )

    def _one_by_one(
        self, values: np.ndarray, seasonality: int, horizon: int
    ) -> dict[str, list]:
        results = []
        for series in values:
            start_time = time.perf_counter()
            fitted = self.fit(series, seasonality)
            results.append(
                {"training_time_s": time.perf_counter() - start_time}
                | self.forecast(fitted, horizon)
            )
        return {field: [result[field] for result in results] for field in results[0]}


def run_forecaster(
    forecaster: Forecaster,
    benchmark: Benchmark,
    output: Output,
    table: str = "forecasts",
) -> DataFrame:
    """Forecast every slot from the model's inputs, write the forecast table and return it with `TIMING_COLUMNS`.

    If the model doesn't report inference time, the plan's wall-clock time is divided evenly across the slots instead.
    After `Benchmark.cut_once`, this excludes the time spent reading and windowing the series.
    """
    inputs = forecaster.inputs(benchmark)
    predictions_df = forecaster.predict(inputs)
    passthrough_cols = [*SLOT_KEY, "horizon", "quantile_levels"]
    output_cols = [
        name
        for name in predictions_df.columns
        if name not in (*inputs.columns, *passthrough_cols)
    ]
    observed_df, observation = counted(
        predictions_df.select(*passthrough_cols, *output_cols)
    )
    start_time = time.perf_counter()
    forecasts_df = output.write(table, observed_df)
    seconds_per_slot = (time.perf_counter() - start_time) / max(
        observation.get["rows"], 1
    )
    defaults = {"training_time_s": lit(0.0), "inference_time_s": lit(seconds_per_slot)}
    return forecasts_df.withColumns(
        {name: value for name, value in defaults.items() if name not in output_cols}
    )
