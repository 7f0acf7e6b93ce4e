"""Jobs that compare models using the published `summaries`. `rules` accepts the fields of `ranking.ComparisonRules`."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, try_divide, when

from castgauge.functions.numbers import defined
from castgauge.operators import ranking
from castgauge.operators.comparisons import Results, error_table, find_missing_results
from castgauge.operators.error_matrix import Bootstrap, Statistic
from castgauge.operators.summaries import is_rankable, standing_summaries
from castgauge.session import run_concurrently
from castgauge.sources.storage import Output
from castgauge.sources.tables import read_table

log = logging.getLogger(__name__)

_SCORE_COLUMNS = ["win_rate", "skill_score"]


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_resamples: int | None = None,
    seed: int = 123,
    per_forecasts: int | None = None,
    **rules: Any,
) -> DataFrame:
    """Rank all models by win rate and skill score against the baseline, with runtimes and failure counts.

    `n_resamples` adds bootstrap confidence intervals, and `per_forecasts` normalises runtimes to that many forecasts.
    Writes `questionable_summaries` and logs a warning for each problem type: superseded rows, setups without a
    baseline result, and outdated or unparseable versions.
    """
    results = Results(read_table(spark, data_dir, "summaries"), **rules)
    problems = results.problems()
    bootstrap = None if n_resamples is None else Bootstrap(n_resamples, seed=seed)

    def report_problems() -> None:
        report = Output(spark, output_dir, "leaderboard").write(
            "questionable_summaries", problems
        )
        for problem, count in report.groupBy("problem").count().collect():
            log.warning("%d summaries have the problem %s", count, problem)

    leaderboard_df, _ = run_concurrently(
        spark, lambda: results.leaderboard(bootstrap, per_forecasts), report_problems
    )
    return leaderboard_df.drop("n_setups")


def leaderboard_complete_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "wql",
    excluded_models: Sequence[str] | None = ("Alder_Large", "isle_walk"),
    **rules: Any,
) -> DataFrame:
    """Rank models on the setups that all of them completed, using weighted quantile loss by default."""
    summaries = read_table(spark, data_dir, "summaries")
    leaderboard_df = Results(
        summaries,
        metric=metric,
        missing="drop",
        excluded_models=excluded_models,
        **rules,
    ).leaderboard()
    return leaderboard_df.select(
        "model_name",
        "n_setups",
        "num_failures",
        *_SCORE_COLUMNS,
        "median_inference_time_s",
    )


def leaderboard_without_leakage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stand_in: str = "brook_net",
    **rules: Any,
) -> DataFrame:
    """Rank models after replacing their results on datasets they were trained on with those of the `stand_in` model.

    Logs a warning if `stand_in` has no results or was itself trained on any of the datasets. Writes `leaderboard`.
    """
    comparison = ranking.ComparisonRules(leakage_stand_in=stand_in, **rules)
    relative_scores = comparison.relative(
        comparison.results(standing_summaries(read_table(spark, data_dir, "summaries")))
    )
    leaderboard_df = ranking.with_leaderboard_metrics(
        ranking.aggregate_model_totals(
            relative_scores, n_replaced=count_if("trained_on_this_dataset")
        )
    )
    leaderboard_df = leaderboard_df.select(
        "model_name", *_SCORE_COLUMNS, "n_replaced", "num_failures"
    )
    leaderboard_df = Output(spark, output_dir, "leaderboard_without_leakage").write(
        "leaderboard", leaderboard_df
    )

    stand_in_row = leaderboard_df.filter(col("model_name") == stand_in).first()
    if stand_in_row is None:
        log.warning(
            "The stand-in %s has no results, so every replaced result counts as a failure",
            stand_in,
        )
    elif stand_in_row.n_replaced:
        log.warning(
            "The stand-in %s was itself trained on the data of %d setups",
            stand_in,
            stand_in_row.n_replaced,
        )
    return ranking.sort_by_win_rate(leaderboard_df)


def leaderboard_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = 1000,
    level: float = 0.95,
    seed: int = 123,
    statistics: Sequence[Statistic] | None = None,
    **rules: Any,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's win rate and skill score, or for custom `statistics`."""
    results = Results(read_table(spark, data_dir, "summaries"), **rules)
    return results.intervals(Bootstrap(n_resamples, level, seed), statistics)


def pairwise_comparison(spark: SparkSession, data_dir: str, **rules: Any) -> DataFrame:
    """Compare every ordered pair of models by win rate and skill score, with models sorted by mean rank."""
    return Results(read_table(spark, data_dir, "summaries"), **rules).head_to_head()


def pairwise_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = 1000,
    level: float = 0.95,
    seed: int = 123,
    **rules: Any,
) -> DataFrame:
    """Compute bootstrap confidence intervals for pairwise win rates and skill scores to assess significance."""
    return Results(read_table(spark, data_dir, "summaries"), **rules).head_to_head(
        Bootstrap(n_resamples, level, seed)
    )


def pivot_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "test_error",
    row_columns: Sequence[str] = ("dataset_path", "dataset_config", "horizon"),
    models: Sequence[str] | None = (
        "seasonal_naive",
        "alder_large",
        "alder_small",
        "brook_net",
    ),
    baseline: str | None = None,
) -> DataFrame:
    """Pivot errors to one row per setup and one column per model in `models` (all models if None).

    `row_columns` lists the setup columns to include. If `baseline` is set, errors are divided by that model's error.
    """
    return error_table(
        read_table(spark, data_dir, "summaries"), metric, row_columns, models, baseline
    )


def relative_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **rules: Any
) -> DataFrame:
    """Return each model's latest error relative to the baseline in the same setup, both unclipped and clipped.

    Setups without a rankable baseline error are excluded and reported in `setups_without_baseline`.
    """
    results = Results(read_table(spark, data_dir, "summaries"), **rules)
    baseline_error = F.max(
        when(
            col("model_name") == results.comparison.baseline,
            defined(results.comparison.metric),
        )
    )
    setups = results.latest.groupBy("setup_id").agg(
        baseline_error.alias("baseline_error"), F.count("*").alias("n_models")
    )
    unrankable_setups = setups.filter(~is_rankable(col("baseline_error")))
    Output(spark, output_dir, "relative_errors").report(
        "setups_without_baseline", unrankable_setups
    )
    return results.relative.select(
        "setup_id",
        "model_name",
        try_divide("error", "baseline_error").alias("relative_error"),
        col("relative_error").alias("clipped_error"),
    )


def runtime_per_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_forecasts: int = 100,
) -> DataFrame:
    """Compute each model's median runtime, normalised to `per_forecasts` forecasts so large setups don't dominate.

    Setups with missing or conflicting forecast counts are excluded and reported in `setups_without_forecast_count`.
    """
    latest = Results(read_table(spark, data_dir, "summaries")).latest
    has_count = (col("agreed_forecasts") > 0).eqNullSafe(True)
    excluded = (
        latest.filter(~has_count)
        .groupBy("setup_id")
        .agg(collect_set("num_forecasts").alias("counts"))
    )
    median_times, _ = run_concurrently(
        spark,
        lambda: ranking.median_times(latest, per_forecasts),
        lambda: Output(spark, output_dir, "runtime_per_forecasts").report(
            "setups_without_forecast_count", excluded
        ),
    )
    setup_counts = (
        latest.filter(has_count)
        .groupBy("model_name")
        .agg(F.count("*").alias("n_setups"))
    )
    return setup_counts.join(median_times, "model_name", "left")


def mean_rank(
    spark: SparkSession, data_dir: str, *, metric: str = "test_error"
) -> DataFrame:
    """Order models by their mean rank over all setups in which they have a result."""
    latest = standing_summaries(read_table(spark, data_dir, "summaries"))
    return ranking.compute_mean_ranks(latest, metric).orderBy("mean_rank", "model_name")


def missing_results(
    spark: SparkSession, data_dir: str, *, metric: str = "test_error"
) -> DataFrame:
    """List the (setup, model) pairs whose missing or failed results would block a strict leaderboard."""
    return find_missing_results(
        read_table(spark, data_dir, "summaries"),
        metric,
        ["dataset_path", "dataset_config"],
    )


def audit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summaries that would distort a ranking: superseded, outdated, missing a baseline or with count conflicts."""
    return Results(read_table(spark, data_dir, "summaries")).problems()
