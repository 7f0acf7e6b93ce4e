"""Holdout sanity check for newly loaded datasets: score a seasonal naive forecast of the last horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, size, when

from castgauge.functions import arrays, baselines
from castgauge.functions.metrics import MAE, MASE, MSE, RMSE
from castgauge.functions.names import column
from castgauge.operators.scoring import compute_pooled_scores, with_scales

HOLDOUT_METRICS = {"mase": MASE(), "mae": MAE(), "mse": MSE(), "rmse": RMSE()}
HOLDOUT_RESULT_COLUMNS = ("n_series", *HOLDOUT_METRICS)


def compute_holdout_scores(
    series_df: DataFrame, target_column: str, key_column: str
) -> DataFrame:
    """Compute `HOLDOUT_RESULT_COLUMNS` per key from series with `horizon` and `seasonality` columns.

    For each series longer than the horizon, the last `horizon` values are held out and forecast by repeating the last
    season of finite values before them. Keys with no such series are omitted.
    """
    values = column(target_column).cast("array<double>")
    horizon = col("horizon")
    split_df = series_df.filter(size(values) > horizon).select(
        key_column,
        "horizon",
        "seasonality",
        F.slice(values, 1, size(values) - horizon).alias("past"),
        arrays.nan_to_null(arrays.tail(values, horizon)).alias("actual"),
    )
    cleaned_df = with_scales(split_df).withColumn(
        "finite_past", arrays.filter_finite("past")
    )
    forecast = baselines.seasonal_naive(col("finite_past"), col("seasonality"), horizon)
    return compute_pooled_scores(
        cleaned_df.withColumn("forecast", forecast), [key_column], HOLDOUT_METRICS
    )


def with_outcome(
    scores_df: DataFrame,
    error: Column,
    result_columns: Sequence[str] = HOLDOUT_RESULT_COLUMNS,
) -> DataFrame:
    """Add `status` and `error_message`. Rows with an `error` or no scores fail and get null `result_columns`."""
    message = coalesce(
        error, when(isnull("n_series"), "no series is longer than the horizon")
    )
    status_columns = {
        "error_message": message,
        "status": when(message.isNull(), "success").otherwise("failed"),
    }
    return scores_df.withColumns(
        status_columns
        | {name: when(message.isNull(), col(name)) for name in result_columns}
    )
