"""Forecast evaluation on Spark: backtest windows, accuracy metrics, leaderboards and a dataset catalog."""

from castgauge.forecasters import (
    FORECASTERS,
    INPUT_FORMATS,
    Forecaster,
    MultivariateForecaster,
    SeriesForecaster,
)
from castgauge.functions.metrics import METRICS, Metric, SeriesMetric
from castgauge.loaders.benchmarks import open_benchmark, open_task, open_tasks
from castgauge.loaders.summaries import load_summaries
from castgauge.operators.comparisons import Results, error_table
from castgauge.operators.error_matrix import Bootstrap
from castgauge.operators.evaluation import evaluate
from castgauge.operators.model_inputs import (
    LongInput,
    multivariate_frames,
    slot_inputs,
    build_window_inputs,
)
from castgauge.operators.predictions import as_predictions, with_slot_keys
from castgauge.operators.summaries import as_published
from castgauge.operators.windows import Benchmark
from castgauge.session import build_session, register_pickle_by_value
from castgauge.version import VERSION

__version__ = VERSION
__all__ = [
    "FORECASTERS",
    "INPUT_FORMATS",
    "METRICS",
    "Benchmark",
    "Bootstrap",
    "Forecaster",
    "LongInput",
    "Metric",
    "MultivariateForecaster",
    "Results",
    "SeriesForecaster",
    "SeriesMetric",
    "as_predictions",
    "as_published",
    "build_session",
    "error_table",
    "evaluate",
    "load_summaries",
    "multivariate_frames",
    "open_benchmark",
    "open_task",
    "open_tasks",
    "slot_inputs",
    "with_slot_keys",
]

register_pickle_by_value(__name__)
