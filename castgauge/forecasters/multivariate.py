"""Plain Python models that take a whole series as input: its timestamps, all targets, covariates and static values."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castgauge.forecasters.base import Forecaster, point_as_quantiles
from castgauge.operators.model_inputs import build_series_inputs
from castgauge.operators.windows import KEPT_KEY, Benchmark
from castgauge.registry import Registry
from castgauge.session import get_parallelism

_SETTINGS_COLUMNS = [
    *KEPT_KEY,
    "horizon",
    "seasonality",
    "quantile_levels",
    "static_columns",
    "targets",
    "static",
]
_FORECAST_SCHEMA = (
    "task_id bigint, window_idx int, series_id string, target_name string, horizon int, quantile_levels array<double>, "
    "forecast array<double>, quantiles array<array<double>>, training_time_s double, inference_time_s double, "
    "error string"
)


@dataclass(frozen=True)
class SeriesWindow:
    """Model input for one series in one window. Missing numeric values are NaN, and missing strings are None.

    `past` holds the task's targets and all covariates; `future` holds only the covariates known in advance.
    """

    series_id: str
    horizon: int
    seasonality: int
    quantile_levels: list[float]
    targets: list[str]
    past_timestamps: np.ndarray
    future_timestamps: np.ndarray
    past: dict[str, np.ndarray]
    future: dict[str, np.ndarray]
    static: dict[str, Any]


class InputFormat(ABC):
    """Base class for model input formats. Register a subclass with `INPUT_FORMATS` so models can select it by name."""

    name: ClassVar[str]

    @abstractmethod
    def convert(self, window: SeriesWindow) -> Any:
        """Convert the window to this format."""


INPUT_FORMATS: Registry[InputFormat] = Registry("input format")


@INPUT_FORMATS.register
class ArrayAdapter(InputFormat):
    """Passes the `SeriesWindow` through unchanged."""

    name = "arrays"

    def convert(self, window: SeriesWindow) -> SeriesWindow:
        return window


class FrameAdapter(NamedTuple):
    """Long-format pandas DataFrames and task settings.

    Each DataFrame starts with an `id` column, followed by `timestamp` in `past` and `future`.
    """

    past: pd.DataFrame
    future: pd.DataFrame
    static: pd.DataFrame
    targets: list[str]
    seasonality: int
    quantile_levels: list[float]


@INPUT_FORMATS.register
class LongFrameAdapter(InputFormat):
    """Converts a window to a `FrameAdapter` with one column per target and covariate."""

    name = "long_frames"

    def convert(self, window: SeriesWindow) -> FrameAdapter:
        key = {"id": window.series_id}
        return FrameAdapter(
            pd.DataFrame(key | {"timestamp": window.past_timestamps} | window.past),
            pd.DataFrame(key | {"timestamp": window.future_timestamps} | window.future),
            pd.DataFrame([key | window.static]),
            window.targets,
            window.seasonality,
            window.quantile_levels,
        )


class MultivariateForecaster(Forecaster):
    """A model fitted independently to each retained series in each window, using its declared `input_format`.

    If the model raises, that series gets null forecasts and an `error` message, and other series are unaffected.
    Training and inference times are split evenly across a series' targets.
    """

    input_format: ClassVar[str] = ArrayAdapter.name

    @abstractmethod
    def fit(self, data: Any) -> Any:
        """Fit the model to one series."""

    @abstractmethod
    def forecast(self, fitted: Any, data: Any) -> Mapping[str, ArrayLike]:
        """Return the point forecast for each target, given the result of `fit`."""

    def quantiles(self, fitted: Any, data: Any) -> Mapping[str, ArrayLike]:
        """Return quantile forecasts (levels x horizon) by target. Omitted targets fall back to their point forecast."""
        return {}

    def inputs(self, benchmark: Benchmark) -> DataFrame:
        return build_series_inputs(benchmark)

    def predict(self, inputs: DataFrame) -> DataFrame:
        input_format = INPUT_FORMATS.create(self.input_format)
        schema = to_arrow_schema(StructType.fromDDL(_FORECAST_SCHEMA))

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(
                    batch.select(_SETTINGS_COLUMNS).to_pylist(),
                    batch["past"],
                    batch["future"],
                )
                records = [
                    row[0] | record
                    for row in rows
                    for record in self._slots(_window(*row), input_format)
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

        forecasts = inputs.repartition(
            get_parallelism(inputs.sparkSession), *KEPT_KEY
        ).mapInArrow(predict_batches, _FORECAST_SCHEMA)
        return forecasts.withColumn(
            "quantiles", coalesce("quantiles", point_as_quantiles(col("forecast")))
        )

    def _slots(self, window: SeriesWindow, input_format: InputFormat) -> list[dict]:
        records = [{"target_name": name} for name in window.targets]
        fit_start = fit_end = time.perf_counter()
        try:
            data = input_format.convert(window)
            fitted = self.fit(data)
            fit_end = time.perf_counter()
            forecasts = self.forecast(fitted, data)
            quantiles = self.quantiles(fitted, data)
            records = [
                record
                | _build_forecast_record(forecasts, quantiles, record["target_name"])
                for record in records
            ]
        except Exception as error:
            records = [record | {"error": repr(error)} for record in records]
        timings = {
            "training_time_s": fit_end - fit_start,
            "inference_time_s": time.perf_counter() - fit_end,
        }
        return [
            record | {name: elapsed / len(records) for name, elapsed in timings.items()}
            for record in records
        ]


def _build_forecast_record(
    forecasts: Mapping[str, ArrayLike], quantiles: Mapping[str, ArrayLike], target: str
) -> dict:
    target_quantiles = (
        [list(map(float, values)) for values in quantiles[target]]
        if target in quantiles
        else None
    )
    return {
        "forecast": list(map(float, forecasts[target])),
        "quantiles": target_quantiles,
    }


def _window(
    settings: dict, past: pa.StructScalar, future: pa.StructScalar
) -> SeriesWindow:
    def struct_to_arrays(struct: pa.StructScalar) -> dict[str, np.ndarray]:
        non_null_fields = {
            name: field.values for name, field in struct.items() if field.is_valid
        }
        return {
            name: values.to_numpy(zero_copy_only=False, writable=True)
            for name, values in non_null_fields.items()
        }

    past = struct_to_arrays(past)
    future = struct_to_arrays(future)
    return SeriesWindow(
        **{name: settings[name] for name in ("series_id", "horizon", "seasonality")},
        quantile_levels=list(settings["quantile_levels"]),
        targets=settings["targets"],
        past_timestamps=past.pop("timestamps"),
        future_timestamps=future.pop("timestamps"),
        past=past,
        future=future,
        static={
            name: value
            for name, value in settings["static"].items()
            if name in settings["static_columns"]
        },
    )
