"""NumPy reference implementation of the forecast metrics."""

import numpy as np


@np.errstate(all="ignore")
def plain_scores(pasts, actuals, forecasts, quantiles, levels, season, epsilon):
    """Compute all twelve metrics for one window and target directly from their definitions."""

    def mean(terms, is_valid=lambda terms: ~np.isnan(terms)):
        return terms[is_valid(terms)].sum() / np.float64(is_valid(terms).sum())

    y = np.array(actuals, float)
    quantiles = np.reshape(quantiles, (len(y), len(levels), y.shape[1]))
    seasonal_diffs = [
        past[season:] - past[:-season]
        for past in (np.array(past, float) for past in pasts)
    ]
    abs_scale, sq_scale = (
        np.maximum([[mean(np.abs(diff) ** power)] for diff in seasonal_diffs], epsilon)
        for power in (1, 2)
    )
    error = np.abs(y - forecasts)
    mean_abs_actual = np.maximum(mean(np.abs(y)), epsilon)
    pinball = np.abs(
        (y[:, None] - quantiles)
        * ((y[:, None] <= quantiles) - np.array(levels)[:, None])
    )
    quantile_loss = 2 * pinball.sum(axis=1) / len(levels)
    return {
        "MAE": mean(error),
        "MSE": mean(error**2),
        "RMSE": np.sqrt(mean(error**2)),
        "WAPE": mean(error) / mean_abs_actual,
        "MASE": mean(error / abs_scale, np.isfinite),
        "RMSSE": np.sqrt(mean(error**2 / sq_scale, np.isfinite)),
        "MAPE": mean(error / np.abs(y), np.isfinite),
        "SMAPE": mean(2 * error / (np.abs(y) + np.abs(forecasts)), np.isfinite),
        "RMSLE": np.sqrt(mean((np.log1p(y) - np.log1p(forecasts)) ** 2)),
        "MQL": mean(quantile_loss),
        "WQL": mean(quantile_loss) / mean_abs_actual,
        "SQL": mean(quantile_loss / abs_scale, np.isfinite),
    }
