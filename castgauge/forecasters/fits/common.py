"""Shared helpers for the statistical fits. `values` is always a matrix with one series per row."""

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

MIN_LENGTH = 4

_MAX_KNOTS = 20
_MULTIPLICATIVE_MIN_RATIO = 0.2


def require_min_length(values: np.ndarray) -> None:
    """Raise ValueError if the series are too short to fit."""
    if values.shape[1] < MIN_LENGTH:
        raise ValueError(f"A fit needs at least {MIN_LENGTH} values")


def apply_by_length(
    series: Sequence[np.ndarray], func: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Stack consecutive equal-length series into matrices, apply `func` to each, and concatenate the results."""
    results = [func(np.array(list(group))) for _, group in groupby(series, len)]
    return [np.concatenate(parts) for parts in zip(*results)]


def aicc(
    sse: np.ndarray, n_points: np.ndarray | int, n_parameters: np.ndarray | int
) -> np.ndarray:
    """Return the small-sample corrected AIC for Gaussian errors, or infinity for a failed or overparameterised fit."""
    dof = n_points - n_parameters - 1
    penalty = np.where(
        dof > 0, 2 * n_parameters * n_points / np.maximum(dof, 1), np.inf
    )
    return np.where(
        np.isfinite(sse),
        n_points * np.log(sse / n_points + np.finfo(float).tiny) + penalty,
        np.inf,
    )


def slope(values: np.ndarray) -> np.ndarray:
    """Return the least-squares slope of each series."""
    time = np.arange(values.shape[1]) - (values.shape[1] - 1) / 2
    return (values * time).sum(axis=1) / (time**2).sum()


class SeasonalFit(NamedTuple):
    """Per-series seasonal fit: the effect at each seasonal position, parameter count, and explained variance ratio."""

    profile: np.ndarray
    n_parameters: np.ndarray
    strength: np.ndarray


def fit_season(values: np.ndarray, season: int) -> SeasonalFit:
    """Fit additive seasonality as a sum of Fourier terms, jointly with a piecewise linear trend.

    The number of harmonics, possibly zero, is selected per series by AICc. Smooth seasonality needs few parameters, so
    even a long period can be estimated from a single cycle.
    """
    n_series, length = values.shape
    time = np.arange(length)
    knots = np.linspace(0, length - 1, np.clip(length // (2 * season), 2, _MAX_KNOTS))
    n_terms = min(season - 1, length - len(knots) - 2)
    if length < season or n_terms < 1:
        return SeasonalFit(
            np.zeros((n_series, season)),
            np.zeros(n_series, dtype=int),
            np.zeros(n_series),
        )
    angles = (
        2 * np.pi / season * np.outer(np.arange(season), np.arange(1, season // 2 + 1))
    )
    fourier_terms = np.stack([np.cos(angles), np.sin(angles)], axis=2).reshape(
        season, -1
    )[:, :n_terms]
    trend_basis = np.maximum(0, 1 - np.abs(time[:, None] - knots) / knots[1])
    q, r = np.linalg.qr(np.hstack([trend_basis, fourier_terms[time % season]]))

    # Q is orthonormal, so each additional Fourier term reduces the SSE by the square of its coefficient.
    centred = values - values[:, :1]
    trend_coefs, fourier_coefs = np.split(
        (centred[:, None] @ q)[:, 0], [len(knots)], axis=1
    )
    trend_sse = (centred**2).sum(axis=1, keepdims=True) - (trend_coefs**2).sum(
        axis=1, keepdims=True
    )
    sse = np.maximum(
        np.hstack([trend_sse, trend_sse - np.cumsum(fourier_coefs**2, axis=1)]), 0
    )
    term_counts = np.union1d(np.arange(0, n_terms, 2), [n_terms])
    n_selected = term_counts[
        aicc(sse[:, term_counts], length, len(knots) + term_counts).argmin(axis=1)
    ]

    to_profile = np.linalg.solve(r[-n_terms:, -n_terms:].T, fourier_terms.T)
    selected_coefs = fourier_coefs * (np.arange(n_terms) < n_selected[:, None])
    return SeasonalFit(
        (selected_coefs[:, None] @ to_profile)[:, 0],
        n_selected,
        1 - sse[np.arange(n_series), n_selected] / sse[:, 0],
    )


def seasonal_adjustment(
    values: np.ndarray, season: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonal factor and shift for each past and future point: value = adjusted * factor + shift.

    The adjustment is multiplicative for series that stay well above zero and additive otherwise. Non-seasonal series
    are not adjusted.
    """
    is_multiplicative = (
        values.min(axis=1) > _MULTIPLICATIVE_MIN_RATIO * values.max(axis=1)
    )[:, None] & (values[:, :1] > 0)
    profile = fit_season(
        np.where(is_multiplicative, np.log(values), values), season
    ).profile
    effect = profile[:, np.arange(values.shape[1] + horizon) % season]
    return np.where(is_multiplicative, np.exp(effect), 1.0), np.where(
        is_multiplicative, 0.0, effect
    )
