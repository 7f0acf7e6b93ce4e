"""Rank models across setups by win rate, skill score, mean rank and runtime."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    posexplode,
    signum,
    try_divide,
    when,
)

from castgauge.functions.numbers import clip, defined, ln
from castgauge.operators.ordered import exact_median
from castgauge.operators.summaries import (
    BASELINE,
    is_rankable,
    setup_window,
    value_of_model,
)

MISSING_STRATEGIES = ("error", "drop", "impute")
MODEL_TOTAL_COLUMNS = [
    "n_rows",
    "n_results",
    "n_counted",
    "margin",
    "beats_one",
    "log_error",
]
TIME_COLUMNS = [
    "median_training_time_s",
    "median_inference_time_s",
    "median_e2e_time_s",
]


@dataclass(frozen=True)
class ComparisonRules:
    """Configuration for comparing models.

    metric: the summary column that holds the error.
    baseline: the reference model for relative errors. Only setups where its error is finite and positive are ranked.
        Optional for pairwise comparisons unless missing results are imputed.
    missing: how to handle a model with no result in a setup: raise ("error"), exclude the setup for all models
        ("drop"), or fill in the baseline's error ("impute").
    min_relative_error, max_relative_error: clipping bounds that stop an outlier setup from dominating a skill score.
    leakage_stand_in: a fallback model whose result replaces that of any model trained on the setup's dataset.
    """

    metric: str = "test_error"
    baseline: str | None = BASELINE
    missing: str = "impute"
    min_relative_error: float | None = 0.01
    max_relative_error: float | None = 100.0
    included_models: Sequence[str] | None = None
    excluded_models: Sequence[str] | None = None
    leakage_stand_in: str | None = None

    def __post_init__(self) -> None:
        if self.missing not in MISSING_STRATEGIES:
            raise ValueError(
                f"Unknown missing strategy {self.missing!r}; choose from {MISSING_STRATEGIES}"
            )
        if self.included_models is not None and self.excluded_models is not None:
            raise ValueError("Give included_models or excluded_models, not both")
        if self.baseline is None and self.missing == "impute":
            raise ValueError("Imputing missing results needs a baseline")
        for model in filter(None, (self.baseline, self.leakage_stand_in)):
            not_included = (
                self.included_models is not None and model not in self.included_models
            )
            if not_included or model in (self.excluded_models or ()):
                raise ValueError(
                    f"The model filter leaves out {model!r}, which the comparison needs"
                )

    def clipped(self, relative_error: Column) -> Column:
        """Clip a relative error to the configured bounds."""
        return clip(relative_error, self.min_relative_error, self.max_relative_error)

    def results(self, summaries: DataFrame) -> DataFrame:
        """Filter the latest summaries to the selected models and rankable setups; add `error` and `baseline_error`."""
        model = col("model_name")
        if self.included_models is not None:
            summaries = summaries.filter(model.isin(list(self.included_models)))
        if self.excluded_models is not None:
            summaries = summaries.filter(~model.isin(list(self.excluded_models)))
        raw = error = defined(col(self.metric).cast("double"))
        if self.leakage_stand_in is not None:
            error = when(
                col("trained_on_this_dataset"),
                value_of_model(self.leakage_stand_in, raw),
            ).otherwise(raw)
        if self.baseline is None:
            return summaries.withColumns(
                {"error": error, "baseline_error": lit(None).cast("double")}
            )
        results = summaries.withColumns(
            {"error": error, "baseline_error": value_of_model(self.baseline, raw)}
        )
        has_valid_baseline = is_rankable(col("baseline_error"))
        self._refuse_if_strict(
            results.filter(~has_valid_baseline),
            f"The baseline {self.baseline!r} lacks usable results",
        )
        return results.filter(has_valid_baseline)

    def with_counted(self, results: DataFrame) -> DataFrame:
        """Apply the missing-result strategy and add `counted`, true for setups included in the comparison."""
        if self.missing == "impute":
            return results.withColumn("counted", lit(True))
        n_models = results.select("model_name").distinct().count()
        flagged = results.withColumn(
            "counted", count("error").over(setup_window()) == n_models
        )
        self._refuse_if_strict(
            flagged.filter("NOT counted"), "Some models lack results"
        )
        return flagged

    def relative(self, results: DataFrame) -> DataFrame:
        """Add `counted` and the clipped `relative_error`, which is null for failed runs."""
        if self.baseline is None:
            raise ValueError("Relative errors need a baseline")
        ratio = try_divide("error", "baseline_error")
        return self.with_counted(results).withColumn(
            "relative_error", self.clipped(ratio)
        )

    def _refuse_if_strict(self, invalid_df: DataFrame, message: str) -> None:
        if self.missing == "error" and (
            example := invalid_df.select("setup_id").first()
        ):
            raise ValueError(
                f"{message}, for example in the setup of summary {example.setup_id}"
            )


def aggregate_model_totals(
    relative_errors: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate `MODEL_TOTAL_COLUMNS` per model (and `by`) from rows with `setup_key`, `relative_error` and `counted`.

    Wins are derived from ranks within each setup, avoiding a pairwise self-join. A model with no row in a setup is
    treated as having relative error 1, without generating a row: its outcome depends only on how many rows are below
    or above 1, which `with_leaderboard_metrics` accounts for. Totals are therefore additive across disjoint sets of
    setups, regardless of which models each set contains.
    """
    error = coalesce("relative_error", lit(1.0))
    error_window = setup_window().orderBy(error)
    n_present = count("*").over(setup_window())
    baseline_outcome = signum(1 - error).cast("bigint")
    wins = n_present - count("*").over(error_window)
    losses = F.rank().over(error_window) - 1
    margin = (
        wins
        - losses
        - n_present * baseline_outcome
        + F.sum(baseline_outcome).over(setup_window())
    )
    terms = {"margin": margin, "beats_one": baseline_outcome, "log_error": ln(error)}
    return (
        relative_errors.withColumns(terms)
        .groupBy(*by, "model_name")
        .agg(
            count("*").alias("n_rows"),
            count("relative_error").alias("n_results"),
            count_if("counted").alias("n_counted"),
            *(F.sum(when(col("counted"), col(name))).alias(name) for name in terms),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def with_leaderboard_metrics(model_totals: DataFrame) -> DataFrame:
    """Add `n_setups`, `num_failures`, `win_rate` and `skill_score`, given one row of totals per model.

    The win rate is the fraction of pairwise comparisons won within setups, with a tie counting as half a win.
    The skill score is 1 minus the geometric mean relative error. The baseline must have a row in every setup.
    """
    # An unpartitioned window is safe here: it has one row per model, regardless of the number of setups.
    global_window = Window.partitionBy()
    n_models = count("*").over(global_window)
    n_setups = F.max("n_counted").over(global_window)
    net_wins = (
        col("margin")
        + n_models * col("beats_one")
        - F.sum("beats_one").over(global_window)
    )
    return model_totals.fillna(0, MODEL_TOTAL_COLUMNS).withColumns(
        {
            "n_setups": n_setups,
            "num_failures": F.max("n_rows").over(global_window) - col("n_results"),
            "win_rate": 0.5 + try_divide(net_wins, 2 * n_setups * (n_models - 1)),
            "skill_score": defined(1 - exp(try_divide("log_error", n_setups))),
        }
    )


def sort_by_win_rate(leaderboard: DataFrame) -> DataFrame:
    """Sort a leaderboard by descending win rate, then by model name."""
    return leaderboard.orderBy(desc("win_rate"), "model_name")


def median_times(df: DataFrame, per_forecasts: int | None = None) -> DataFrame:
    """Compute the exact median runtimes in `TIME_COLUMNS` for each model.

    If `per_forecasts` is set, each runtime is first normalised from its setup's `agreed_forecasts` to that many
    forecasts, and the column names get a `_per<N>` suffix. Setups without a positive count are then excluded.
    """
    training = col("training_time_s")
    inference = col("inference_time_s")
    times = df.select(
        "*",
        posexplode(array(training, inference, training + inference)).alias(
            "kind", "time"
        ),
    )
    seconds = col("time")
    names = TIME_COLUMNS
    if per_forecasts is not None:
        seconds = when(
            col("agreed_forecasts") > 0,
            seconds / col("agreed_forecasts") * per_forecasts,
        )
        names = [f"{name}_per{per_forecasts}" for name in names]
    medians = exact_median(times, ["model_name", "kind"], seconds, "median")
    columns = [
        F.max(when(col("kind") == i, col("median"))).alias(name)
        for i, name in enumerate(names)
    ]
    return medians.groupBy("model_name").agg(*columns)


def compute_mean_ranks(summaries: DataFrame, metric: str) -> DataFrame:
    """Compute each model's mean rank over the setups where it has a result; ties get their average rank."""
    error_window = setup_window().orderBy(metric)
    rank = (F.rank().over(error_window) + count("*").over(error_window)) / 2
    ranked = summaries.filter(defined(metric).isNotNull()).withColumn("rank", rank)
    return ranked.groupBy("model_name").agg(
        count("*").alias("n_setups"), avg("rank").alias("mean_rank")
    )
