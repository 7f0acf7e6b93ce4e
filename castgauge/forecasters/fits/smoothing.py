"""Exponential smoothing models. Each fit runs a coarse grid search over all series in one vectorised pass, then a finer
search around each series' best smoothing weights in a second pass.

Each fit returns the selected `form`, the `forecast` and its standard `deviations` per series. Series must be sorted
longest first. Lengths may differ if every series covers a full season and the points used for the initial level; a
series' state stops updating after its last observation.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np

from castgauge.forecasters.fits.common import (
    aicc,
    apply_by_length,
    fit_season,
    require_min_length,
    seasonal_adjustment,
    slope,
)

_LEVEL_WEIGHTS = (0.01, 0.08, 0.2, 0.4, 0.65, 0.95)
# Trend components are (name, weight as a fraction of the level weight, damping); seasonal ones are (name, weight).
_TRENDS = (("N", 0.0, 0.0), ("A", 0.0, 1.0), ("A", 0.1, 1.0), ("Ad", 0.1, 0.9))
_SEASONS = (("N", 0.0), ("A", 0.0), ("A", 0.2))

# Fraction of the linear trend that the Theta method extrapolates: 1 - 1/theta for theta 1, 2, 4 and infinity.
_TREND_FRACTIONS = (0.0, 0.5, 0.75, 1.0)

_CES_REAL = (1.01, 1.08, 1.2, 1.4, 1.65, 1.95)
_CES_IMAGINARY = (0.98, 0.995, 0.999, 1.0, 1.001, 1.005, 1.02)

_INITIAL_LEVEL_POINTS = 10

# Log-odds offsets for the fine grid search, for the level weight and the other weights respectively.
_LEVEL_SEARCH_STEPS = (0.0, -0.3, 0.3, -0.7, 0.7)
_OTHER_SEARCH_STEPS = (0.0, -0.8, 0.8)


def _refine_weights(
    weights: np.ndarray, smooth: Callable[[np.ndarray], tuple[np.ndarray, ...]]
) -> list[np.ndarray]:
    """Search around `weights` (weights x series) and return the best weights in [0, 1) with their `smooth` outputs.

    `smooth` must return the SSE first. Its arrays have trailing axes series x candidates; the returned arrays have the
    same layout with a single candidate.
    """
    offsets = np.array(
        list(product(_LEVEL_SEARCH_STEPS, *[_OTHER_SEARCH_STEPS] * (len(weights) - 1)))
    )
    odds = (weights / (1 - weights))[:, :, None] * np.exp(offsets.T[:, None])
    candidates = odds / (1 + odds)
    results = smooth(candidates)
    best = np.nan_to_num(results[0], nan=np.inf).argmin(axis=1)
    return [
        array[..., np.arange(len(best)), best, None] for array in (candidates, *results)
    ]


def _estimate_initial_level(
    values: np.ndarray, trend: np.ndarray | float
) -> np.ndarray:
    """Estimate the level one step before the first point from the mean of the first few (series x candidates)."""
    initial_values = values[:, :_INITIAL_LEVEL_POINTS]
    return (
        initial_values.mean(axis=1, keepdims=True)
        - trend * (initial_values.shape[1] + 1) / 2
    )


def _pad_series(series: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the series as a matrix right-padded with zeros, and a column vector of their lengths."""
    lengths = np.array([len(row) for row in series])[:, None]
    values = np.zeros((len(series), lengths.max()))
    values[np.arange(values.shape[1]) < lengths] = np.concatenate(series)
    return values, lengths


def _iter_time_steps(
    values: np.ndarray, lengths: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple]:
    """Yield each time index, a column of values for the series still active, and views of their rows in `arrays`."""
    start = 0
    for stop in np.unique(lengths):
        n_active = np.count_nonzero(lengths >= stop)
        active_rows = [array[:n_active] for array in arrays]
        for time in range(start, stop):
            yield time, values[:n_active, time, None], *active_rows
        start = stop


def _forecast_stddevs(
    sse: np.ndarray, lengths: np.ndarray, psi_weights: np.ndarray
) -> np.ndarray:
    """Return forecast standard deviations from the psi weights: an error's effect on the next `horizon` steps."""
    propagated_variance = np.cumsum(psi_weights**2, axis=1) - psi_weights**2
    return np.sqrt(sse / (lengths - 1) * (1 + propagated_variance))


def fit_ets(series: Sequence[np.ndarray], season: int, horizon: int) -> dict:
    """Fit additive-error exponential smoothing (Hyndman et al., 2008)."""
    values, lengths = _pad_series(series)
    n_series = len(values)
    season = season if lengths.min() >= season else 1
    grid = list(
        product(_LEVEL_WEIGHTS, _TRENDS, _SEASONS if season > 1 else _SEASONS[:1])
    )
    *weights, damping, seasonal = np.array(
        [(a, t[1], s[1], t[2], s[0] != "N") for a, t, s in grid]
    ).T

    def initialise(values: np.ndarray) -> tuple[np.ndarray, ...]:
        require_min_length(values)
        profile, n_seasonal_terms, _ = fit_season(values, season)
        adjusted = values - profile[:, np.arange(values.shape[1]) % season]
        return (
            profile,
            n_seasonal_terms,
            slope(adjusted)[:, None],
            adjusted[:, :_INITIAL_LEVEL_POINTS],
        )

    profile, n_seasonal_terms, slopes, initial_values = apply_by_length(
        series, initialise
    )

    def to_smoothing_params(
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return weights[0], weights[0] * weights[1], (1 - weights[0]) * weights[2]

    def smooth(
        weights: np.ndarray, damping: np.ndarray, seasonal: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        zeros = np.zeros((n_series, weights[0].shape[-1]))
        seasonal_states = np.ascontiguousarray(profile.T)[:, :, None] * (
            seasonal + zeros
        )
        trend = slopes * (damping > 0) + zeros
        state = zeros.copy(), _estimate_initial_level(initial_values, trend), trend
        params = (param + zeros for param in (*to_smoothing_params(weights), damping))
        for time, value, sse, level, trend, alpha, beta, gamma, phi in _iter_time_steps(
            values, lengths, *state, *params
        ):
            effect = seasonal_states[time % season, : len(value)]
            trend *= phi
            level += trend
            error = value - level
            error -= effect
            sse += error * error
            level += alpha * error
            trend += beta * error
            effect += gamma * error
        return *state, seasonal_states

    n_weights = np.count_nonzero(weights, axis=0)
    n_parameters = (
        1
        + n_weights
        + (damping > 0)
        + (damping % 1 > 0)
        + seasonal * n_seasonal_terms[:, None]
    )
    best = aicc(smooth(weights, damping, seasonal)[0], lengths, n_parameters).argmin(
        axis=1
    )
    damping, seasonal = damping[best, None], seasonal[best, None]
    smooth_selected = partial(smooth, damping=damping, seasonal=seasonal)
    weights, sse, level, trend, seasonal_states = _refine_weights(
        np.array(weights)[:, best], smooth_selected
    )

    alpha, beta, gamma = to_smoothing_params(weights)
    steps = np.arange(1, horizon + 1)
    damped_steps = np.cumsum(damping**steps, axis=1)
    return {
        "form": [f"ETS(A,{grid[index][1][0]},{grid[index][2][0]})" for index in best],
        "forecast": level
        + trend * damped_steps
        + seasonal_states[
            (lengths + steps - 1) % season, np.arange(n_series)[:, None], 0
        ],
        "deviations": _forecast_stddevs(
            sse, lengths, alpha + beta * damped_steps + gamma * (steps % season == 0)
        ),
    }


def _seasonality_types(factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return np.select(
        [(factor != 1).any(axis=1), shift.any(axis=1)],
        ["multiplicative", "additive"],
        "none",
    )


def _deseasonalise(
    series: Sequence[np.ndarray], season: int, horizon: int
) -> list[np.ndarray]:
    """Return each series' length, adjusted values and their slope, future factor and shift, and seasonality type."""
    max_length = max(map(len, series))

    def adjust(values: np.ndarray) -> tuple[np.ndarray, ...]:
        require_min_length(values)
        n_series, length = values.shape
        factor, shift = seasonal_adjustment(values, season, horizon)
        adjusted = (values - shift[:, :length]) / factor[:, :length]
        padded = np.hstack([adjusted, np.zeros((n_series, max_length - length))])
        future_seasonality = (
            factor[:, length:],
            shift[:, length:],
            _seasonality_types(factor, shift),
        )
        return (
            np.full((n_series, 1), length),
            padded,
            slope(adjusted)[:, None],
            *future_seasonality,
        )

    return apply_by_length(series, adjust)


def fit_theta(series: Sequence[np.ndarray], season: int, horizon: int) -> dict:
    """Fit the optimised Theta method as simple exponential smoothing with drift (Hyndman and Billah, 2003)."""
    lengths, adjusted, slopes, factor, shift, season_types = _deseasonalise(
        series, season, horizon
    )
    alpha, trend_fraction = np.array(list(product(_LEVEL_WEIGHTS, _TREND_FRACTIONS))).T

    def smooth(alphas: np.ndarray, drifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = np.zeros((len(adjusted), alphas.shape[-1]))
        state = zeros.copy(), _estimate_initial_level(adjusted, drifts) + zeros
        for _, value, sse, level, alpha, drift in _iter_time_steps(
            adjusted, lengths, *state, alphas + zeros, drifts + zeros
        ):
            level += drift
            error = value - level
            sse += error * error
            level += alpha * error
        return state

    best = aicc(
        smooth(alpha, slopes * trend_fraction)[0], lengths, 2 + trend_fraction
    ).argmin(axis=1)
    drift = slopes * trend_fraction[best, None]
    (alpha,), sse, level = _refine_weights(
        alpha[None, best], lambda candidates: smooth(candidates[0], drift)
    )
    adjusted_forecast = level + drift * np.arange(1, horizon + 1)
    psi_weights = np.repeat(alpha, horizon, axis=1)
    thetas = 1 / (1 - trend_fraction[best])
    return {
        "form": [
            f"Theta({theta:g}, season={season_type})"
            for theta, season_type in zip(thetas, season_types)
        ],
        "forecast": adjusted_forecast * factor + shift,
        "deviations": _forecast_stddevs(sse, lengths, psi_weights) * factor,
    }


def fit_ces(series: Sequence[np.ndarray], season: int, horizon: int) -> dict:
    """Fit complex exponential smoothing (Svetunkov, Kourentzes and Ord, 2022)."""
    lengths, adjusted, _, factor, shift, season_types = _deseasonalise(
        series, season, horizon
    )
    real, imaginary = np.array(list(product(_CES_REAL, _CES_IMAGINARY))).T

    def update_state(
        error: np.ndarray | float,
        level: np.ndarray,
        potential: np.ndarray,
        *coefs: np.ndarray,
    ) -> None:
        level_correction = coefs[0] * potential
        potential *= coefs[1]
        potential += level
        potential += coefs[2] * error
        level -= level_correction
        level += coefs[3] * error

    def smooth(
        real: np.ndarray, imaginary: np.ndarray, forecast_steps: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        levels = _estimate_initial_level(adjusted, np.zeros_like(real))
        sse = np.zeros_like(levels)
        coefs = (
            coef + sse
            for coef in (1 - imaginary, 1 - real, real + imaginary, real - imaginary)
        )
        state = levels, levels / real, *coefs
        for _, value, active_sse, level, *rest in _iter_time_steps(
            adjusted, lengths, sse, *state
        ):
            error = value - level
            active_sse += error * error
            update_state(error, level, *rest)
        forecasts = []
        for _ in range(forecast_steps):
            forecasts.append(levels.copy())
            update_state(0.0, *state)
        return sse, np.array(forecasts)

    best = aicc(smooth(real, imaginary)[0], lengths, 2 + (imaginary != 1)).argmin(
        axis=1
    )
    imaginary = imaginary[best, None]
    (real_offset,), sse, forecasts = _refine_weights(
        real[None, best] - 1,
        lambda candidates: smooth(1 + candidates[0], imaginary, horizon),
    )
    real = 1 + real_offset
    psi_weights = np.repeat(real - imaginary, horizon, axis=1)
    forms = zip(real[:, 0], imaginary[:, 0], season_types)
    return {
        "form": [
            f"CES({a:.3g}+{b:g}i, season={season_type})" for a, b, season_type in forms
        ],
        "forecast": np.hstack(forecasts) * factor + shift,
        "deviations": _forecast_stddevs(sse, lengths, psi_weights) * factor,
    }
