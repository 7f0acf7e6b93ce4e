"""Jobs that score valid submitted forecasts per task, model, window and target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgauge.functions.metrics import (
    MAE,
    MAPE,
    MASE,
    METRICS,
    MQL,
    MSE,
    RMSE,
    RMSLE,
    RMSSE,
    SMAPE,
    SQL,
    STANDARD_METRICS,
    WAPE,
    WQL,
    Metric,
)
from castgauge.operators import scoring
from castgauge.operators.predictions import (
    ENTRY_KEY,
    get_latest_predictions,
    get_valid_predictions,
)
from castgauge.operators.windows import DEFAULT_TARGETS, SLOT_KEY, Benchmark
from castgauge.sources.tables import read_table


def score_windows(
    benchmark: Benchmark, predictions: DataFrame, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Score the `n_series` valid predictions of each task, model, window and target, with one column per metric."""
    valid_df = get_valid_predictions(
        get_latest_predictions(predictions), scoring.with_scales(benchmark.slots)
    )
    return scoring.compute_pooled_scores(valid_df, scoring.SCORE_KEY, metrics)


def build_task_metric_table(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Compute all twelve standard metrics per task and model, to show whether rankings depend on the metric.

    Scores are computed from the `n_forecasts` valid predictions and averaged over windows and targets that have any.
    """
    metrics = {name.lower(): METRICS.create(name) for name in STANDARD_METRICS}
    benchmark = Benchmark.load(spark, data_dir, targets)
    predictions = read_table(spark, data_dir, "predictions")
    mean_exprs = [scoring.strict_mean(name).alias(name) for name in metrics]
    grouped_scores = score_windows(benchmark, predictions, metrics).groupBy(*ENTRY_KEY)
    return grouped_scores.agg(F.sum("n_series").alias("n_forecasts"), *mean_exprs)


def compute_seasonal_error(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Compute each slot's in-sample seasonal error, used to scale MASE, RMSSE and scaled quantile loss."""
    slots = scoring.with_scales(Benchmark.load(spark, data_dir, targets).slots)
    return slots.selectExpr(
        *SLOT_KEY, "n_diffs", "abs_scale AS abs_error", "squared_scale AS squared_error"
    )


def compute_point_metrics(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Score point forecasts by MAE, MSE, RMSE and WAPE, plus WAPE with its denominator floored at 1."""
    metrics = {
        "mae": MAE(),
        "mse": MSE(),
        "rmse": RMSE(),
        "wape": WAPE(),
        "wape_floored": WAPE(epsilon=1.0),
    }
    return score_windows(
        Benchmark.load(spark, data_dir, targets),
        read_table(spark, data_dir, "predictions"),
        metrics,
    )


def compute_scaled_metrics(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Score point forecasts by MASE and RMSSE, plus MASE with its scale floored at 1 to include constant series."""
    metrics = {"mase": MASE(), "rmsse": RMSSE(), "mase_floored": MASE(epsilon=1.0)}
    return score_windows(
        Benchmark.load(spark, data_dir, targets),
        read_table(spark, data_dir, "predictions"),
        metrics,
    )


def compute_relative_metrics(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Score point forecasts by MAPE, SMAPE and RMSLE."""
    metrics = {"mape": MAPE(), "smape": SMAPE(), "rmsle": RMSLE()}
    return score_windows(
        Benchmark.load(spark, data_dir, targets),
        read_table(spark, data_dir, "predictions"),
        metrics,
    )


def compute_quantile_metrics(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Compute mean, weighted and scaled quantile loss for tasks that define quantile levels.

    Raises an error if a task requests a quantile metric but defines no levels.
    """
    benchmark = Benchmark.load(spark, data_dir, targets)
    scoring.collect_metric_names(benchmark.tasks)
    metrics = {"mql": MQL(), "wql": WQL(epsilon=1.0), "scaled_ql": SQL()}
    quantile_benchmark = benchmark.only("size(quantile_levels) > 0")
    return score_windows(
        quantile_benchmark, read_table(spark, data_dir, "predictions"), metrics
    )
