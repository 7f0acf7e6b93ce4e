"""Post-processing jobs that reshape, combine or correct model forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, explode, lit

from castgauge.functions import arrays
from castgauge.functions.metrics import METRICS
from castgauge.functions.numbers import defined
from castgauge.operators import postprocessing
from castgauge.operators.postprocessing import DECILES, FLAT_KEY
from castgauge.operators.predictions import (
    PREDICTION_KEY,
    get_latest_predictions,
    get_valid_predictions,
)
from castgauge.operators.windows import DEFAULT_TARGETS, Benchmark
from castgauge.sources.storage import Output, materialize
from castgauge.sources.tables import read_table


def median_ensemble(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Compute the median of all models' valid forecasts, for the point forecast and each quantile."""
    latest = get_latest_predictions(read_table(spark, data_dir, "predictions"))
    return postprocessing.median_ensemble(
        get_valid_predictions(latest, Benchmark.load(spark, data_dir, targets).slots)
    )


def clamp_nonnegative(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Clamp negative values in valid forecasts to zero for series with a non-negative history."""
    slots = Benchmark.load(spark, data_dir, targets).slots
    slots = slots.withColumn("nonnegative", postprocessing.is_nonnegative(col("past")))
    valid_df = get_valid_predictions(
        get_latest_predictions(read_table(spark, data_dir, "predictions")), slots
    )
    clamped = postprocessing.clamp_nonnegative(valid_df)
    return clamped.select(
        *PREDICTION_KEY, "nonnegative", "n_clamped", "forecast", "quantiles"
    )


def nearest_quantile_levels(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return each prediction's nearest available quantile for each requested percentile, without interpolation."""
    latest = get_latest_predictions(read_table(spark, data_dir, "predictions"))
    nearest_quantiles = (
        latest.filter(
            exists("quantiles.level", lambda level: defined(level).isNotNull())
        )
        .withColumn("requested_percent", explode(lit(list(percents))))
        .withColumn(
            "entry",
            postprocessing.nearest_entry(
                col("quantiles"), col("requested_percent") / 100
            ),
        )
    )
    forecast = arrays.nan_to_null("entry.forecast").alias("forecast")
    return nearest_quantiles.select(
        "prediction_id", "requested_percent", "entry.level", forecast
    )


def sample_quantiles(
    spark: SparkSession, data_dir: str, *, metric: str | None = None
) -> DataFrame:
    """Compute the mean, median and deciles of forecast samples, ignoring non-finite values.

    If `metric` is set, also add a `prediction` column: the mean for squared-error metrics, otherwise the median.
    """
    latest = postprocessing.get_latest_forecast_rows(
        read_table(spark, data_dir, "forecast_rows")
    )
    summary = postprocessing.summarise_samples(
        latest.filter("samples IS NOT NULL"), DECILES
    ).selectExpr(
        *FLAT_KEY, "n_samples", "sample_mean", "sample_median", "quantiles AS deciles"
    )
    if metric is None:
        return summary
    prediction_column = (
        "sample_mean" if METRICS.create(metric).prefers_mean else "sample_median"
    )
    return summary.withColumn("prediction", col(prediction_column))


def combine_flat_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = 6,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Aggregate flat univariate forecast rows into one row per item, with an array of `horizon` values per target.

    Writes `faulty_flat_forecasts`: IDs that match no target, and forecasts whose length differs from `horizon`.
    """
    rows = read_table(spark, data_dir, "forecast_rows").select(
        "row_id", *FLAT_KEY, "prediction"
    )
    steps = postprocessing.split_unique_id(
        postprocessing.get_latest_forecast_rows(rows), targets
    )
    lengths = materialize(postprocessing.count_forecast_steps(steps), "lengths")
    invalid_forecasts = postprocessing.find_invalid_flat_forecasts(lengths, horizon)
    Output(spark, output_dir, "combine_flat_forecasts").report(
        "faulty_flat_forecasts", invalid_forecasts
    )
    return postprocessing.nest_flat_forecasts(steps, lengths, targets, horizon)
