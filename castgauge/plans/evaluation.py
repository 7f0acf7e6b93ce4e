"""Task-level evaluation jobs for submitted forecasts, ensembles and backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    upper,
    when,
    zip_with,
)

from castgauge.forecasters import SeasonalNaive
from castgauge.forecasters.base import TIMING_COLUMNS
from castgauge.functions import arrays, baselines
from castgauge.functions.numbers import comparable
from castgauge.functions.text import texts
from castgauge.loaders.summaries import as_summary_table
from castgauge.operators import ranking
from castgauge.operators.evaluation import (
    find_complete_tasks,
    evaluate,
    compute_task_mase,
)
from castgauge.operators.joins import lookup_join
from castgauge.operators.postprocessing import median_ensemble
from castgauge.operators.predictions import (
    ENTRY_KEY,
    PREDICTION_KEY,
    reconcile_predictions,
    get_latest_predictions,
    get_valid_predictions,
)
from castgauge.operators.run_reports import match_reports, with_reports
from castgauge.operators.scoring import with_scales
from castgauge.operators.summaries import BASELINE
from castgauge.operators.windows import (
    BACKTEST_FOLDS,
    DEFAULT_TARGETS,
    SLOT_KEY,
    Benchmark,
    allows_backtest,
    has_enough_series_to_tune,
)
from castgauge.session import run_concurrently
from castgauge.sources.storage import Output, materialize
from castgauge.sources.tables import read_table, table_path

_GROUND_TRUTH_COLUMNS = [
    *SLOT_KEY,
    "num_windows",
    "horizon",
    "quantile_levels",
    "actual",
    "abs_scale",
]


def evaluate_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Validate submitted forecasts and score them on each task's held-out data.

    Returns one row per task and submitting model. Writes `evaluation_summaries` (with the task's definition, dataset
    fingerprint and library version), `rejected_submissions` and `unsound_series`.
    """
    benchmark = Benchmark.load(spark, data_dir, targets)
    output = Output(spark, output_dir, "evaluate_predictions")
    trained_models = read_table(spark, data_dir, "datasets").select(
        "dataset_id", "trained_models"
    )
    evaluation = evaluate(benchmark, read_table(spark, data_dir, "predictions"))
    was_trained = array_contains("trained_models", col("model_name")).eqNullSafe(True)
    flagged = evaluation.summaries.join(trained_models, "dataset_id", "left")
    flagged = flagged.withColumn("trained_on_this_dataset", was_trained).drop(
        "trained_models"
    )
    summaries, *_ = run_concurrently(
        spark,
        lambda: output.write("evaluation_summaries", flagged),
        lambda: output.report("unsound_series", evaluation.unsound_series),
        lambda: output.report("rejected_submissions", evaluation.rejections),
    )
    return summaries.select(
        *ENTRY_KEY,
        "status",
        upper("eval_metric.name").alias("eval_metric"),
        "test_error",
        "extra_scores",
        "num_forecasts",
        "trained_on_this_dataset",
    )


def validate_predictions(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Return the first validation error for each prediction that is missing, malformed or matches no slot."""
    predictions = read_table(spark, data_dir, "predictions")
    benchmark = Benchmark.load(spark, data_dir, targets)
    entries = predictions.select(*ENTRY_KEY).distinct()
    reconciled = reconcile_predictions(
        get_latest_predictions(predictions),
        benchmark.slots,
        entries,
        benchmark.task_series,
    )
    return reconciled.filter("problem IS NOT NULL").select(*PREDICTION_KEY, "problem")


def summarise_timed_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Score submitted forecasts and join the runtimes and metadata from their run reports.

    Returns one row per successfully scored task and model. Writes these as `summaries`, so the output directory can
    be used as a leaderboard's `data_dir`. Also writes per-model `median_times` and `ignored_reports`.
    """
    output = Output(spark, output_dir, "summarise_timed_submissions")
    evaluation = evaluate(
        Benchmark.load(spark, data_dir, targets),
        read_table(spark, data_dir, "predictions"),
    )
    scored = materialize(evaluation.summaries.filter("status = 'ok'"), "scored")
    reports = materialize(
        match_reports(read_table(spark, data_dir, "run_reports"), scored), "reports"
    )
    summaries = materialize(
        with_reports(scored, reports.filter("reason IS NULL")), "timed"
    )
    run_concurrently(
        spark,
        lambda: output.write(
            "summaries", as_summary_table(summaries, table_path(data_dir, "series"))
        ),
        lambda: output.write("median_times", ranking.median_times(summaries)),
        lambda: output.report("ignored_reports", reports.filter("reason IS NOT NULL")),
    )
    return summaries.select(
        *ENTRY_KEY,
        "test_error",
        "num_forecasts",
        "n_reports",
        *TIMING_COLUMNS,
        "extra_info",
    )


def predictions_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Build a leaderboard from raw submissions: score each model and the baseline by MASE, then rank by win rate.

    A model fails a task if it lacks a valid prediction for any slot. Failures are imputed with the baseline's score.
    Writes the underlying `task_scores`.
    """
    predictions = read_table(spark, data_dir, "predictions").filter(
        col("model_name") != BASELINE
    )
    slots = with_scales(Benchmark.load(spark, data_dir, targets).slots)
    baseline = materialize(
        SeasonalNaive().predict(slots).select(*_GROUND_TRUTH_COLUMNS, "forecast"),
        "baseline",
    )
    forecasts = get_valid_predictions(
        get_latest_predictions(predictions), baseline.drop("forecast")
    ).unionByName(
        baseline.withColumn("model_name", lit(BASELINE)), allowMissingColumns=True
    )
    scores = compute_task_mase(forecasts).join(
        find_complete_tasks(baseline), ["task_id", "n_slots"]
    )
    scores = Output(spark, output_dir, "predictions_to_leaderboard").write(
        "task_scores", scores
    )

    rules = ranking.ComparisonRules(metric="mase")
    relative_scores = rules.relative(
        rules.results(scores.withColumn("setup_key", col("task_id")))
    )
    totals = ranking.aggregate_model_totals(
        relative_scores.withColumn("relative_error", comparable("relative_error"))
    )
    models = (
        predictions.select("model_name")
        .distinct()
        .union(spark.range(1, numPartitions=1).select(lit(BASELINE)))
    )
    leaderboard_df = ranking.with_leaderboard_metrics(
        models.join(totals, "model_name", "left")
    )
    return ranking.sort_by_win_rate(
        leaderboard_df.select("model_name", "win_rate", "skill_score", "num_failures")
    )


def ensemble_evaluation(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Compare the MASE of the median ensemble with that of the best individual model on each task.

    Ensemble members are the models with a valid prediction for every slot. Tasks with fewer than two are excluded.
    """
    ground_truth = materialize(
        with_scales(Benchmark.load(spark, data_dir, targets).slots).select(
            *_GROUND_TRUTH_COLUMNS
        ),
        "truth",
    )
    valid_df = get_valid_predictions(
        get_latest_predictions(read_table(spark, data_dir, "predictions")), ground_truth
    )
    valid_df = materialize(
        valid_df.select(*PREDICTION_KEY, "actual", "abs_scale", "forecast"), "usable"
    )
    members = materialize(
        compute_task_mase(valid_df).join(
            find_complete_tasks(ground_truth), ["task_id", "n_slots"]
        ),
        "members",
    )

    member_forecasts = lookup_join(
        valid_df, members.select(*ENTRY_KEY), ENTRY_KEY, ["series_id"]
    )
    ensemble = median_ensemble(
        member_forecasts, carry=["actual", "abs_scale"]
    ).withColumn("model_name", lit("ensemble"))
    mase = col("mase")
    best_model = F.min(
        when(mase.isNotNull(), struct(comparable(mase), "model_name", mase))
    )
    task_stats = members.groupBy("task_id").agg(
        count("*").cast("int").alias("n_members"), best_model.alias("best")
    )
    comparison = task_stats.filter("n_members >= 2").join(
        compute_task_mase(ensemble), "task_id"
    )
    return comparison.selectExpr(
        "task_id",
        "n_members",
        "mase AS ensemble_mase",
        "best.model_name AS best_model",
        "best.mase AS best_mase",
    )


def backtest_model_selection(
    spark: SparkSession, data_dir: str, *, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Select a baseline for each task using a rolling backtest on the first window's history.

    Returns one row per task and candidate with its mean absolute `error`. If too few series are long enough, the
    errors are null and the first candidate is marked as `chosen`.
    """
    history = col("history")
    horizon = col("horizon")
    candidates = {
        "seasonal_naive": baselines.seasonal_naive(
            history, col("seasonality"), horizon
        ),
        "naive": baselines.naive(history, horizon),
        "drift": baselines.drift(history, horizon),
    }

    def absolute_errors(forecast: Column) -> Column:
        return arrays.filter_finite(
            zip_with("held_out", forecast, lambda actual, pred: F.abs(actual - pred))
        )

    cutoff = col("past_length") - col("fold") * horizon
    fold_ids = when(
        allows_backtest(col("past_length")), sequence(lit(1), lit(BACKTEST_FOLDS))
    )
    folds = (
        Benchmark.load(spark, data_dir, targets)
        .slots.filter("window_idx = 0")
        .withColumn("filled", arrays.forward_fill(col("past")))
        .withColumn("fold", explode_outer(fold_ids))
        .withColumns(
            {
                "history": F.slice("filled", 1, cutoff),
                "held_out": F.slice("filled", cutoff + 1, horizon),
            }
        )
        .withColumns(
            {name: absolute_errors(forecast) for name, forecast in candidates.items()}
        )
    )
    n_eligible = count_if(col("fold") == 1)
    can_tune = has_enough_series_to_tune(
        n_eligible, n_eligible + count_if(isnull("fold"))
    )
    errors = [
        when(can_tune, try_divide(F.sum(arrays.total(name)), F.sum(array_size(name))))
        for name in candidates
    ]
    tasks = folds.groupBy("task_id").agg(array(*errors).alias("errors"))

    rounded_errors = transform("errors", comparable)
    best_idx = coalesce(
        array_position(rounded_errors, array_min(rounded_errors)) - 1, lit(0)
    )
    return tasks.select(
        "task_id",
        best_idx.alias("winner"),
        posexplode("errors").alias("place", "error"),
    ).select(
        "task_id",
        texts(candidates)[col("place")].alias("candidate"),
        "error",
        expr("place = winner AS chosen"),
    )
