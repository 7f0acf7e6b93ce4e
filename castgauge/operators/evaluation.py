"""Validate and score predictions, producing one evaluation summary per task and model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)

from castgauge.functions.metrics import MASE
from castgauge.operators import scoring
from castgauge.operators.predictions import (
    ENTRY_KEY,
    NO_SLOT,
    PREDICTION_KEY,
    faulty_column,
    reconcile_predictions,
    get_latest_predictions,
)
from castgauge.operators.series import SeriesProfile
from castgauge.operators.windows import STEP_PATTERN, Benchmark
from castgauge.session import run_concurrently
from castgauge.sources.storage import materialize
from castgauge.version import VERSION


@dataclass(frozen=True)
class Evaluation:
    """The result of scoring submissions.

    `summaries` has one row per task and model: the task's definition, `status`, `test_error`, `extra_scores`,
    `num_forecasts`, `dataset_fingerprint` and `lib_version`. The status is no_data if any window has no slots,
    rejected if any prediction is missing, unexpected, duplicated or malformed, and ok otherwise. Only ok rows have
    scores.

    `rejections` has one row per task and model that failed validation, with the error count and the first error.
    `unsound_series` lists the invalid series that were excluded, with the reason.
    """

    summaries: DataFrame
    rejections: DataFrame
    unsound_series: DataFrame


def evaluate(
    benchmark: Benchmark,
    predictions: DataFrame,
    entries: DataFrame | None = None,
    profile: SeriesProfile | None = None,
) -> Evaluation:
    """Validate a prediction log and score it with each task's metrics.

    `entries` holds the (task, model) pairs to report on and defaults to those with at least one prediction. Pass a
    precomputed `profile` to avoid an extra scan of the series.
    """
    metric_names = scoring.collect_metric_names(benchmark.tasks)
    entries = predictions.select(*ENTRY_KEY).distinct() if entries is None else entries
    validated, profile = run_concurrently(
        predictions.sparkSession,
        lambda: _validate_forecasts(benchmark, predictions, entries, metric_names),
        lambda: profile
        or SeriesProfile.of(benchmark.series, check_frequency=False).stored(),
    )
    scores = scoring.task_scores(
        validated.filter("problem IS NULL"), ENTRY_KEY, metric_names
    )
    fingerprints = profile.fingerprints().selectExpr(
        "dataset_id", "fingerprint AS dataset_fingerprint"
    )
    entry_results = (
        benchmark.tasks.join(fingerprints, "dataset_id", "left")
        .join(entries, "task_id")
        .join(_aggregate_completeness(validated), ENTRY_KEY, "left")
        .join(scores, ENTRY_KEY, "left")
    )
    task_columns = benchmark.tasks.drop(STEP_PATTERN).columns
    return Evaluation(
        _build_summaries(entry_results, task_columns),
        _get_first_faults(validated),
        profile.problems(),
    )


def _validate_forecasts(
    benchmark: Benchmark,
    predictions: DataFrame,
    entries: DataFrame,
    metric_names: list[str],
) -> DataFrame:
    """Return every expected or submitted forecast with its `problem`, or its metric `contributions` if valid."""
    slots = scoring.with_scales(benchmark.slots).withColumn(
        "metrics", scoring.task_metrics()
    )
    validated = reconcile_predictions(
        get_latest_predictions(predictions), slots, entries, benchmark.task_series
    ).select(
        *PREDICTION_KEY,
        "problem",
        faulty_column().alias("faulty_column"),
        when(isnull("problem"), scoring.contributions(metric_names)).alias(
            "contributions"
        ),
    )
    return materialize(validated, "checked")


def _aggregate_completeness(validated: DataFrame) -> DataFrame:
    has_slot = ~col("problem").eqNullSafe(NO_SLOT)
    per_window = validated.groupBy(*ENTRY_KEY, "window_idx").agg(
        count_if(has_slot).alias("n_slots"), count("problem").alias("n_faults")
    )
    return per_window.groupBy(*ENTRY_KEY).agg(
        count_if(col("n_slots") > 0).alias("n_windows"),
        F.sum("n_slots").alias("n_slots"),
        F.sum("n_faults").alias("n_faults"),
    )


def _build_summaries(entry_results: DataFrame, task_columns: list[str]) -> DataFrame:
    has_missing_windows = ~col("n_windows").eqNullSafe(col("num_windows"))
    status = (
        when(has_missing_windows, "no_data")
        .when(col("n_faults") > 0, "rejected")
        .otherwise("ok")
    )
    return entry_results.select(
        *task_columns,
        "model_name",
        status.alias("status"),
        when(status == "ok", get("scores", 0)).alias("test_error"),
        when(status == "ok", F.slice("scores", 2, size("extra_metrics"))).alias(
            "extra_scores"
        ),
        when(status == "ok", col("n_slots")).alias("num_forecasts"),
        "dataset_fingerprint",
        lit(VERSION).alias("lib_version"),
    )


def _get_first_faults(validated: DataFrame) -> DataFrame:
    first_error = F.min(
        struct("window_idx", "series_id", "target_name", "problem", "faulty_column")
    )
    errors = validated.filter("problem IS NOT NULL").groupBy(*ENTRY_KEY)
    return errors.agg(count("*").alias("n_faults"), first_error.alias("first")).select(
        *ENTRY_KEY, "n_faults", "first.*"
    )


def compute_task_mase(scored: DataFrame) -> DataFrame:
    """Compute `mase` per task and model, along with `n_slots`, the number of slots it covers."""
    pooled = scoring.compute_pooled_scores(scored, scoring.SCORE_KEY, {"mase": MASE()})
    return pooled.groupBy(*ENTRY_KEY).agg(
        scoring.strict_mean("mase").alias("mase"), F.sum("n_series").alias("n_slots")
    )


def find_complete_tasks(slots: DataFrame) -> DataFrame:
    """Return the tasks that have slots in every window, with their slot count `n_slots`."""
    per_window = slots.groupBy("task_id", "num_windows", "window_idx").count()
    per_task = per_window.groupBy("task_id", "num_windows").agg(
        F.sum("count").alias("n_slots"), count("*").alias("n_windows")
    )
    return per_task.filter("n_windows = num_windows").select("task_id", "n_slots")
