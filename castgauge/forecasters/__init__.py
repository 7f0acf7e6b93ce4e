"""Forecasters that run over all slots of a benchmark. Importing this package registers the built-in ones."""

from castgauge.forecasters.auto_mix import AutoMix
from castgauge.forecasters.base import (
    FORECASTERS,
    Forecaster,
    LocalForecaster,
    SeriesForecaster,
    run_forecaster,
)
from castgauge.forecasters.baselines import Drift, Naive, SeasonalNaive
from castgauge.forecasters.multivariate import (
    INPUT_FORMATS,
    InputFormat,
    MultivariateForecaster,
    SeriesWindow,
)
from castgauge.forecasters.pretrained import OnnxForecaster, PretrainedForecaster
from castgauge.forecasters.statistical import (
    AutoArima,
    AutoCes,
    AutoEts,
    AutoTheta,
    StatisticalEnsemble,
)

__all__ = [
    "FORECASTERS",
    "INPUT_FORMATS",
    "AutoArima",
    "AutoCes",
    "AutoEts",
    "AutoMix",
    "AutoTheta",
    "Drift",
    "Forecaster",
    "InputFormat",
    "LocalForecaster",
    "MultivariateForecaster",
    "Naive",
    "OnnxForecaster",
    "PretrainedForecaster",
    "SeasonalNaive",
    "SeriesForecaster",
    "SeriesWindow",
    "StatisticalEnsemble",
    "run_forecaster",
]
