"""Build leaderboards, head-to-head tables and error tables from evaluation summaries."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    when,
)

from castgauge.functions import arrays
from castgauge.functions.numbers import comparable, defined, divide, integer_divide
from castgauge.operators import ranking
from castgauge.operators import summaries as summary_ops
from castgauge.operators.error_matrix import (
    Bootstrap,
    ErrorMatrix,
    Rule,
    Statistic,
    model_statistics,
    numbered_models,
    pair_statistics,
)
from castgauge.operators.joins import lookup_join
from castgauge.sources.schemas import SETUP_COLUMNS
from castgauge.sources.storage import materialize

_RUN_DETAILS = [
    "training_time_s",
    "inference_time_s",
    "num_forecasts",
    "trained_on_this_dataset",
    "lib_version",
]


class Results:
    """Model comparisons over the latest summaries. `rules` are passed to `ranking.ComparisonRules`.

    The latest summaries are materialized once, without their setup columns, and reused by every output table.
    """

    def __init__(self, summaries: DataFrame, **rules: Any):
        self.summaries = summaries
        self.comparison = ranking.ComparisonRules(**rules)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest summary for each model and setup, with the setup's `agreed_forecasts`."""
        required_columns = [
            "setup_key",
            "setup_id",
            "summary_id",
            "model_name",
            self.comparison.metric,
            *_RUN_DETAILS,
        ]
        forecast_count = summary_ops.consistent_forecast_count().alias(
            "agreed_forecasts"
        )
        latest = summary_ops.standing_summaries(self.summaries).select(
            *dict.fromkeys(required_columns), forecast_count
        )
        return materialize(latest, "standing-summaries")

    @cached_property
    def relative(self) -> DataFrame:
        """The selected models' results in ranked setups, with their clipped `relative_error`."""
        return self.comparison.relative(self.comparison.results(self.latest))

    def problems(self) -> DataFrame:
        """Return one row per summary and problem that would invalidate a ranking."""
        rules = self.comparison
        return summary_ops.find_summary_problems(
            self.summaries, self.latest, rules.metric, rules.baseline
        )

    def leaderboard(
        self, bootstrap: Bootstrap | None = None, per_forecasts: int | None = None
    ) -> DataFrame:
        """Rank models by descending win rate, with skill score, median times, training overlap and failure count.

        `bootstrap` adds confidence intervals. `per_forecasts` normalizes times to that many forecasts and renames the
        time columns to match.
        """
        overlap = avg(
            when(col("counted"), col("trained_on_this_dataset").cast("double"))
        )
        times = ranking.median_times(self.relative.filter("counted"), per_forecasts)
        leaderboard = ranking.with_leaderboard_metrics(
            ranking.aggregate_model_totals(
                self.relative, training_corpus_overlap=overlap
            )
        )
        score_columns = ["model_name", "win_rate", "skill_score"]
        if bootstrap is not None:
            intervals = self.intervals(bootstrap)
            leaderboard = leaderboard.join(
                intervals.drop(*score_columns[1:]), "model_name", "left"
            )
            score_columns = intervals.columns
        output_columns = [
            *score_columns,
            *times.columns[1:],
            "training_corpus_overlap",
            "num_failures",
            "n_setups",
        ]
        return ranking.sort_by_win_rate(
            leaderboard.join(times, "model_name", "left").select(*output_columns)
        )

    def intervals(
        self, bootstrap: Bootstrap, statistics: Sequence[Statistic] | None = None
    ) -> DataFrame:
        """Estimate `statistics` of each model's relative errors, with confidence intervals.

        The default statistics are win rate and skill score.
        """
        matrix = ErrorMatrix.of(self.relative, "relative_error", lit(1.0))
        estimates = matrix.estimate(statistics or model_statistics(), bootstrap)
        return matrix.named(estimates, col("cell"), "model_name").drop("cell")

    def rule_intervals(self, rule: Rule, bootstrap: Bootstrap) -> DataFrame:
        """Apply a custom rule to all models' relative errors and return per-model metrics with confidence intervals."""
        return ErrorMatrix.of(self.relative, "relative_error", lit(1.0)).apply_rule(
            rule, bootstrap
        )

    def head_to_head(self, bootstrap: Bootstrap | None = None) -> DataFrame:
        """Return the win rate and skill score of every ordered model pair, sorted by the models' mean ranks."""
        rules = self.comparison
        matrix = ErrorMatrix.of(
            rules.with_counted(rules.results(self.latest)),
            "error",
            col("baseline_error"),
        )
        estimates = matrix.estimate(
            pair_statistics(rules.min_relative_error, rules.max_relative_error),
            bootstrap,
        )
        pairs = matrix.named(estimates, col("cell") % matrix.n_models, "model_2")
        pairs = matrix.named(
            pairs, integer_divide(col("cell"), matrix.n_models), "model_1"
        ).drop("cell")
        # A model's mean rank is 0.5 plus the sum of its loss rates against all models, including itself.
        ranks = {
            "_rank_1": comparable(
                F.sum(1 - col("win_rate")).over(Window.partitionBy("model_1"))
            ),
            "_rank_2": comparable(
                F.sum("win_rate").over(Window.partitionBy("model_2"))
            ),
        }
        return (
            pairs.withColumns(ranks)
            .orderBy("_rank_1", "model_1", "_rank_2", "model_2")
            .drop(*ranks)
        )


def error_table(
    summaries: DataFrame,
    metric: str = "test_error",
    row_columns: Sequence[str] = tuple(SETUP_COLUMNS),
    models: Sequence[str] | None = None,
    baseline: str | None = None,
) -> DataFrame:
    """Pivot errors into one row per setup, with its `row_columns` and one column per model.

    If `baseline` is set, errors are divided by that model's error. `models` defaults to all models, in which case
    their count must not exceed `spark.sql.pivotMaxValues`.
    """
    if unknown := [name for name in row_columns if name not in SETUP_COLUMNS]:
        raise ValueError(f"{unknown} are not setup columns")
    if models is None:
        max_models = int(summaries.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        models = sorted(
            row[0]
            for row in summaries.select("model_name").distinct().take(max_models + 1)
        )
        if len(models) > max_models:
            raise ValueError(
                "There are more models than spark.sql.pivotMaxValues; choose some of them, or raise that"
            )
    model = col("model_name")
    error = defined(col(metric).cast("double"))
    if baseline is not None:
        error = divide(error, summary_ops.value_of_model(baseline, error))
    selected = (
        summary_ops.standing_summaries(summaries)
        .withColumn("_error", error)
        .filter(model.isin(list(models)))
    )
    error_columns = [
        F.max(when(model == name, col("_error"))).alias(name) for name in models
    ]
    setup_columns = [F.min(name).alias(name) for name in row_columns]
    return (
        selected.groupBy("setup_key", "setup_id")
        .agg(*setup_columns, *error_columns)
        .drop("setup_key")
    )


def find_missing_results(
    summaries: DataFrame, metric: str, setup_columns: Sequence[str]
) -> DataFrame:
    """Return the (setup, model) pairs that have no result, with a `reason` of absent or failed.

    Only each setup's missing models are exploded, which avoids a cross join of setups and models.
    """
    latest = summary_ops.standing_summaries(summaries).select(
        "setup_id", "model_name", metric, *setup_columns
    )
    models = numbered_models(summaries)
    by_setup = lookup_join(latest, models, ["model_name"], ["setup_id"]).groupBy(
        "setup_id", *setup_columns
    )
    missing_models = create_map(
        lit("absent"),
        array_except(arrays.indices(lit(models.count())), collect_list("model")),
        lit("failed"),
        collect_list(when(defined(metric).isNull(), col("model"))),
    )
    by_reason = by_setup.agg(missing_models.alias("lacking")).select(
        "setup_id", *setup_columns, explode("lacking")
    )
    pairs = by_reason.select(
        "setup_id",
        *setup_columns,
        col("key").alias("reason"),
        explode("value").alias("model"),
    )
    return lookup_join(pairs, models, ["model"], ["setup_id"]).select(
        "setup_id", "model_name", *setup_columns, "reason"
    )
