"""Seasonal ARIMA with automatic order selection.

Differencing follows Hyndman and Khandakar (2008): seasonal strength determines the seasonal difference, and the KPSS
test the non-seasonal one. Models are fitted by conditional least squares. With fixed moving-average (MA) weights this
is a linear regression, so all candidates for all series are solved together and compared by AICc. A low-order grid
search is followed by a per-series local search with decreasing step sizes, which accepts higher orders if they lower
the AICc.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from castgauge.forecasters.fits.common import (
    MIN_LENGTH,
    aicc,
    apply_by_length,
    fit_season,
    require_min_length,
)

_SEASONAL_STRENGTH_THRESHOLD = 0.64
_KPSS_5_PERCENT = 0.463
_MA_WEIGHTS = (0.0, -0.9, -0.6, -0.3, 0.4)
_SEASONAL_MA_WEIGHTS = (0.0, -0.8, -0.45)
_REFINEMENT_STEPS = (0.2, 0.1, 0.04)
_MAX_MA_WEIGHT = 0.98
_MA_DIGITS = 6
_N_CODES = 2 * 10**_MA_DIGITS
_GRID_AR_ORDER = 2
_MAX_AR_ORDER = 5
_MAX_AR_NORM = 0.99
_RIDGE = 1e-9
# Conservative rounding tolerances for a candidate's SSE (relative to the sums of squares) and its AR weights' L1 norm.
_ERROR_TOLERANCE = 1e-8
_AR_NORM_TOLERANCE = 1e-3
_POINTS_PER_SEARCH = 24_000
_MAX_SERIES_PER_SEARCH = 256
# Build regressors in batches small enough to fit in the CPU cache.
_POINTS_PER_PRODUCT = 10_000


def fit_arima(series: Sequence[np.ndarray], season: int, horizon: int) -> dict:
    """Fit each series and return its selected model `form`, `forecast` and forecast standard `deviations`."""
    form, forecast, stddevs = apply_by_length(
        series, lambda values: _fit_equal_length(values, season, horizon)
    )
    return {"form": form, "forecast": forecast, "deviations": stddevs}


def _fit_equal_length(
    values: np.ndarray, season: int, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    require_min_length(values)
    season = season if values.shape[1] > season + MIN_LENGTH else 1
    is_seasonal = fit_season(values, season).strength > _SEASONAL_STRENGTH_THRESHOLD
    needs_diff = np.where(
        is_seasonal,
        _is_nonstationary(values[:, season:] - values[:, :-season]),
        _is_nonstationary(values),
    )
    form = np.empty(len(values), dtype=object)
    forecast, stddevs = np.empty((2, len(values), horizon))
    batch_size = min(_POINTS_PER_SEARCH // values.shape[1] + 1, _MAX_SERIES_PER_SEARCH)
    for d, seasonal_d in set(zip(needs_diff.tolist(), is_seasonal.tolist())):
        group_rows = np.flatnonzero((needs_diff == d) & (is_seasonal == seasonal_d))
        for rows in np.split(
            group_rows, range(batch_size, len(group_rows), batch_size)
        ):
            result = _fit_differenced(values[rows], d, seasonal_d, season, horizon)
            form[rows], forecast[rows], stddevs[rows] = result
    return form, forecast, stddevs


def _is_nonstationary(values: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test rejects level stationarity for each series."""
    length = values.shape[1]
    centred = values - values.mean(axis=1, keepdims=True)
    n_lags = int(3 * np.sqrt(length) / 13)
    long_run_ss = (centred**2).sum(axis=1)
    for lag in range(1, n_lags + 1):
        long_run_ss += (
            2
            * (1 - lag / (n_lags + 1))
            * (centred[:, lag:] * centred[:, :-lag]).sum(axis=1)
        )
    return (np.cumsum(centred, axis=1) ** 2).sum(
        axis=1
    ) > _KPSS_5_PERCENT * length * long_run_ss


def _shift(values: np.ndarray, lag: int) -> np.ndarray:
    """Lag the values by `lag` steps along the last axis, padding the start with zeros."""
    lagged = np.zeros_like(values)
    lagged[..., lag:] = values[..., :-lag]
    return lagged


def _solve_recurrence(
    values: np.ndarray, weight: np.ndarray | float, lag: int
) -> np.ndarray:
    """Solve x[t] = values[t] + weight * x[t - lag] along the last axis by recursive doubling."""
    values = values * np.ones_like(weight)
    while lag < values.shape[-1]:
        values[..., lag:] += weight * values[..., :-lag]
        weight = weight * weight
        lag = 2 * lag
    return values


class _ArmaModel(NamedTuple):
    """Fitted AR weights, constant, MA weights, residuals and AICc for each series.

    The MA polynomial is a product of three factors with one weight each: two at lag 1 and one at the seasonal lag.
    """

    ar: np.ndarray
    constant: np.ndarray
    ma: np.ndarray
    residuals: np.ndarray
    criterion: np.ndarray


def _regressor_masks(n_lags: int, max_order: int, with_constant: bool) -> np.ndarray:
    """Return a 0/1 mask per candidate over the non-seasonal AR lags, the seasonal lag (if any) and the constant."""
    nonseasonal = [
        [1] * order + [0] * (max_order - order) for order in range(max_order + 1)
    ]
    seasonal = [[0], [1]] if n_lags > max_order else [[]]
    constant = [[0], [1]] if with_constant else [[0]]
    return np.array(
        [sum(parts, []) for parts in product(nonseasonal, seasonal, constant)],
        dtype=float,
    )


def _ar_lags(max_order: int, season: int, length: int) -> list[int]:
    return [*range(1, max_order + 1), *([season] if 1 < season < length else [])]


def _search_arma(
    series: np.ndarray, season: int, max_order: int, with_constant: bool
) -> _ArmaModel:
    n_series = len(series)
    grid = np.array(
        list(product(_MA_WEIGHTS, [0.0], _SEASONAL_MA_WEIGHTS if season > 1 else [0.0]))
    )
    series_idx, ma_idx = np.divmod(np.arange(n_series * len(grid)), len(grid))
    model = _select_best_arma(
        series,
        season,
        series_idx,
        grid[ma_idx],
        min(max_order, _GRID_AR_ORDER),
        with_constant,
    )
    axes = np.eye(3)[: 3 if season > 1 else 2]
    directions = np.vstack([np.zeros(3), axes, -axes])
    visited = np.empty((n_series, 0, 3))
    for step in _REFINEMENT_STEPS:
        neighbours = (
            (model.ma[:, None] + step * directions)
            .clip(-_MAX_MA_WEIGHT, _MAX_MA_WEIGHT)
            .round(_MA_DIGITS)
        )
        # Also try dropping the non-seasonal MA terms, since additional AR lags may fit better in their place.
        candidates = np.concatenate([neighbours, model.ma[:, None] * [0, 0, 1]], axis=1)
        # Skip weights already evaluated at every AR order; they can't improve on the current best model.
        visited = np.concatenate([visited, candidates], axis=1)
        series_idx, ma_idx = np.nonzero(_is_first(visited)[:, -candidates.shape[1] :])
        refined = _select_best_arma(
            series,
            season,
            series_idx,
            candidates[series_idx, ma_idx],
            max_order,
            with_constant,
        )
        if step == _REFINEMENT_STEPS[0]:
            model = refined
        else:
            improved = refined.criterion < model.criterion
            for current_field, refined_field in zip(model, refined):
                current_field[improved] = refined_field[improved]
    return model


def _encode_ma_weights(weights: np.ndarray) -> np.ndarray:
    """Encode each MA weight as an integer in [0, `_N_CODES`)."""
    return np.rint((weights + 1) * 10**_MA_DIGITS).astype(np.int64)


def _is_first(ma: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each MA candidate per series, ignoring the position of a single lag-1 factor."""
    ma1, ma2, seasonal_ma = _encode_ma_weights(
        np.where(ma[..., :1] == 0, ma[..., [1, 0, 2]], ma)
    ).transpose(2, 0, 1)
    keys = (ma1 * _N_CODES + ma2) * _N_CODES + seasonal_ma
    return (keys[:, :, None] == keys[:, None]).argmax(axis=2) == np.arange(
        keys.shape[1]
    )


def _invert_ma(
    rows: np.ndarray, row_idx: np.ndarray, ma: np.ndarray, season: int
) -> np.ndarray:
    """Apply each candidate's inverse MA filter to its row.

    Works like `_solve_recurrence`, but uses a time-major layout to keep slices contiguous. Each factor is inverted
    once for all candidates that share the same row and the same factors so far.
    """
    length = rows.shape[1]
    source_idx = row_idx.copy()
    for weights, lag in zip(ma.T, (1, 1, season)):
        nonzero_idx = np.flatnonzero(weights)
        if not len(nonzero_idx):
            continue
        keys = source_idx[nonzero_idx] * _N_CODES + _encode_ma_weights(
            weights[nonzero_idx]
        )
        _, unique_idx, inverse_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        values = rows[source_idx[nonzero_idx[unique_idx]]].T.copy()
        weight = -weights[nonzero_idx[unique_idx]]
        terms = np.empty_like(values)
        while lag < length:
            values[lag:] += np.multiply(weight, values[:-lag], out=terms[lag:])
            weight *= weight
            lag = 2 * lag
        source_idx[nonzero_idx] = len(rows) + inverse_idx
        rows = np.concatenate(
            [rows, values.T], out=np.empty((len(rows) + len(unique_idx), length))
        )
    return rows[source_idx]


def _build_regressors(
    target: np.ndarray, constant: np.ndarray, mean: np.ndarray, ar_lags: list[int]
) -> np.ndarray:
    """Stack each candidate's lags, constant and target, in that order. Presample values are filled with `mean`."""
    n_candidates, length = target.shape
    level = constant * mean[:, None]
    centred = (target - level).ravel()
    rows = np.empty((len(ar_lags) + 2, n_candidates, length))
    for row, lag in zip(rows, ar_lags):
        # Shift all candidates as one flat array, then overwrite the values that crossed a candidate boundary.
        np.add(centred[:-lag], level.ravel()[lag:], out=row.ravel()[lag:])
        row[:, :lag] = level[:, :lag]
    rows[-2], rows[-1] = constant, target
    return rows.swapaxes(0, 1)


def _all_regressions(
    gram: np.ndarray, max_order: int, with_constant: bool
) -> np.ndarray:
    """Solve the regression for every regressor mask. The result's axes are (weights then SSE, mask, MA candidate).

    Each mask extends another by one regressor, so a single Gauss-Jordan elimination solves them all. The weights
    of regressors excluded by a mask are undefined.
    """
    n_regressors = gram.shape[-1] - 1
    optional_regressors = range(n_regressors - 1, max_order - 1, -1)
    tableau = gram.transpose(1, 2, 0).copy()
    diagonal = np.diag_indices(n_regressors)
    tableau[diagonal] += _RIDGE * tableau[diagonal] + (tableau[diagonal] == 0)
    tableau = tableau[[*optional_regressors, *range(max_order), n_regressors]]

    def eliminate(regressor: int) -> np.ndarray:
        multipliers = tableau[1:, regressor] / tableau[0, regressor]
        reduced = tableau[1:] - tableau[0] * multipliers[:, None]
        reduced[:, regressor] = multipliers
        return reduced

    for regressor in optional_regressors:
        can_include = with_constant or regressor < n_regressors - 1
        tableau = (
            np.concatenate([tableau[1:], eliminate(regressor)], axis=-1)
            if can_include
            else tableau[1:]
        )
    solutions = [tableau[-1]]
    for regressor in range(max_order):
        tableau = eliminate(regressor)
        solutions.append(tableau[-1])
    return np.hstack(solutions).reshape(n_regressors + 1, -1, len(gram))


def _contenders(
    gram: np.ndarray,
    series_idx: np.ndarray,
    solutions: np.ndarray,
    masks: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Flag the candidates that could minimise SSE * `penalty` for their series, allowing for rounding error."""
    ar_norm = np.einsum("wcm,cw->cm", np.abs(solutions[:-2]), masks[:, :-1])
    tolerance = _ERROR_TOLERANCE * (gram[:, 0, 0] + gram[:, -1, -1])
    is_reliable = np.isfinite(ar_norm + solutions[-1]) & (
        tolerance > np.finfo(float).tiny
    )
    upper_bound = np.where(
        is_reliable & (ar_norm < _MAX_AR_NORM - _AR_NORM_TOLERANCE),
        (solutions[-1] + tolerance) * penalty,
        np.inf,
    )
    lower_bound = np.where(
        ar_norm < _MAX_AR_NORM + _AR_NORM_TOLERANCE,
        (solutions[-1] - tolerance) * penalty,
        np.inf,
    )
    threshold = np.minimum.reduceat(
        upper_bound.min(axis=0),
        np.searchsorted(series_idx, np.arange(series_idx[-1] + 1)),
    )
    return ~(is_reliable & (lower_bound > threshold[series_idx]))


def _select_best_arma(
    series: np.ndarray,
    season: int,
    series_idx: np.ndarray,
    ma: np.ndarray,
    max_order: int,
    with_constant: bool,
) -> _ArmaModel:
    """Select the model with the lowest AICc for each series.

    `ma` holds each candidate's MA weights and `series_idx` its series. `series_idx` must be sorted and cover
    every series.
    """
    n_series, length = series.shape
    ar_lags = _ar_lags(max_order, season, length)
    masks = _regressor_masks(len(ar_lags), max_order, with_constant)

    # Applying the inverse MA filter to both the regressors and the series reduces the fit to ordinary least squares.
    # Presample values are filled with the series mean if the model has a constant, and with 0 otherwise.
    rows = np.vstack([series, np.ones(length)])
    row_idx = np.append(series_idx, np.full_like(series_idx, n_series))
    target, constant = _invert_ma(rows, row_idx, np.vstack([ma, ma]), season).reshape(
        2, -1, length
    )
    mean = (series.mean(axis=1) * with_constant)[series_idx]
    gram = np.empty((len(ma), len(ar_lags) + 2, len(ar_lags) + 2))
    batch_size = _POINTS_PER_PRODUCT // length + 1
    for start in range(0, len(ma), batch_size):
        batch = slice(start, start + batch_size)
        filtered = _build_regressors(
            target[batch], constant[batch], mean[batch], ar_lags
        )
        np.matmul(filtered, filtered.swapaxes(1, 2), out=gram[batch])

    # Elimination without pivoting is fast but less accurate, so use it only to prune clearly worse candidates.
    n_parameters = (
        1 + (ma != 0).sum(axis=1) + masks.sum(axis=1, keepdims=True).astype(int)
    )
    penalty = np.exp(
        aicc(np.float64(length), length, np.arange(n_parameters.max() + 1)) / length
    )[n_parameters]
    solutions = _all_regressions(gram, max_order, with_constant)
    candidate_idx, mask_idx = np.nonzero(
        _contenders(gram, series_idx, solutions, masks, penalty).T
    )
    gram = gram[candidate_idx]
    included = masks[mask_idx]

    # Solve the normal equations. An excluded regressor keeps only a 1 on the diagonal, which forces its weight to 0.
    system = gram[:, :-1, :-1] * included[:, None] * included[:, :, None]
    system += np.eye(included.shape[1]) * (_RIDGE * system + (system == 0))
    moments = gram[:, :-1, -1] * included
    weights = np.linalg.solve(system, moments[..., None])[..., 0]

    sse = np.maximum(gram[:, -1, -1] - (weights * moments).sum(axis=-1), 0)
    may_be_unstable = np.abs(weights[:, :-1]).sum(axis=-1) > _MAX_AR_NORM
    criterion = aicc(
        np.where(may_be_unstable, np.inf, sse),
        length,
        n_parameters[mask_idx, candidate_idx],
    )
    best_idx = np.lexsort((criterion, series_idx[candidate_idx]))[
        np.searchsorted(series_idx[candidate_idx], np.arange(n_series))
    ]

    weights = weights[best_idx]
    best_candidate = candidate_idx[best_idx]
    filtered = _build_regressors(
        target[best_candidate], constant[best_candidate], mean[best_candidate], ar_lags
    )
    residuals = filtered[:, -1] - (weights[:, :, None] * filtered[:, :-1]).sum(axis=1)
    return _ArmaModel(
        weights[:, :-1],
        weights[:, -1:],
        ma[best_candidate],
        residuals,
        criterion[best_idx],
    )


def _forecast_with_impulse_response(
    model: _ArmaModel, series: np.ndarray, season: int, ar_lags: list[int], horizon: int
) -> np.ndarray:
    """Return the forecast and the impulse response to a unit shock at the first forecast step."""
    n_series, length = series.shape
    paths, shocks = np.zeros((2, 2, n_series, length + horizon))
    paths[0, :, :length] = series
    shocks[0, :, :length] = model.residuals
    shocks[1, :, length] = 1.0
    for factor, lag in enumerate((1, 1, season)):
        shocks += model.ma[:, factor, None] * _shift(shocks, lag)
    shocks[0] += model.constant
    for t in range(length, length + horizon):
        paths[..., t] = shocks[..., t] + (
            model.ar * paths[..., t - np.array(ar_lags)]
        ).sum(axis=-1)
    return paths[..., length:]


def _fit_differenced(
    values: np.ndarray, d: bool, seasonal_d: bool, season: int, horizon: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit series that share the same differencing orders, then invert the differencing on the forecast."""
    difference_lags = [season] * seasonal_d + [1] * d
    stages = [values]
    for lag in difference_lags:
        stages.append(stages[-1][:, lag:] - stages[-1][:, :-lag])
    series = stages.pop()
    max_order = min(_MAX_AR_ORDER, max(_GRID_AR_ORDER, series.shape[1] // 8))
    ar_lags = _ar_lags(max_order, season, series.shape[1])
    model = _search_arma(
        series, season, max_order, with_constant=len(difference_lags) < 2
    )

    forecast, response = _forecast_with_impulse_response(
        model, series, season, ar_lags, horizon
    )
    for lag, stage in zip(reversed(difference_lags), reversed(stages)):
        forecast = _solve_recurrence(np.hstack([stage[:, -lag:], forecast]), 1.0, lag)[
            :, lag:
        ]
        response = _solve_recurrence(response, 1.0, lag)
    stddevs = np.sqrt(
        (model.residuals**2).mean(axis=1, keepdims=True)
        * np.cumsum(response**2, axis=1)
    )

    def format_order(ar: list[bool], ma: list[bool]) -> str:
        nonseasonal = f"ARIMA({sum(ar[:max_order])},{d:d},{sum(ma[:2])})"
        return (
            nonseasonal
            if season == 1
            else f"{nonseasonal}({sum(ar[max_order:])},{seasonal_d:d},{ma[2]:d})[{season}]"
        )

    return (
        list(map(format_order, (model.ar != 0).tolist(), (model.ma != 0).tolist())),
        forecast,
        stddevs,
    )
