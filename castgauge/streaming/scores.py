"""Streaming jobs that score forecasts and rank models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from castgauge.functions import arrays, calendar
from castgauge.functions.metrics import finite_ratio
from castgauge.functions.numbers import finite
from castgauge.functions.text import first_match
from castgauge.operators import ranking
from castgauge.operators.postprocessing import split_unique_id
from castgauge.operators.predictions import (
    NO_SLOT,
    PREDICTION_KEY,
    match_predictions,
    get_latest_predictions,
)
from castgauge.operators.scoring import SCORE_KEY, with_scales
from castgauge.operators.summaries import BASELINE, with_setup_key
from castgauge.operators.timelines import HAS_KEY, READING_KEY
from castgauge.operators.windows import DEFAULT_TARGETS, SLOT_KEY, WINDOW_KEY, Benchmark
from castgauge.session import run_concurrently
from castgauge.sources.commits import SEQUENCE, CommitFolder, MergeRules
from castgauge.sources.partitioned import PartitionedTable, hash_bucket
from castgauge.sources.storage import Output
from castgauge.sources.tables import stream_table
from castgauge.streaming.batches import DEFAULT_BUCKETS, revise, run_stream, week_number

# Live scores are stored as partial sums per bucket, so a correction recomputes one bucket instead of the whole dataset.
_BUCKET_KEY = ["week_end", "dataset_id", "item_bucket"]
_ITEM_BUCKETS = 64
_LIVE_KEY = ["dataset_id", "model_name", "target_name"]
_LIVE_SUM_COLUMNS = ["n_pairs", "abs_errors", "squared_errors", "abs_actuals"]

_SETUP_CELLS = 65_536

_WINDOW_TARGET_KEY = [*WINDOW_KEY, "target_name"]
_VALIDATED_RULES = MergeRules(
    PREDICTION_KEY, latest=["problem", "errors", "n_errors", "scaled", "n_scaled"]
)
_INVALID_RULES = MergeRules(["prediction_id", *PREDICTION_KEY], latest=["problem"])
_WINDOW_SCORE_RULES = MergeRules(
    SCORE_KEY, latest=["n_scored", "n_rejected", "n_open", "mae", "mase"]
)


def stream_live_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `live_scores`, joining flat forecasts to readings regardless of arrival order.

    Both streams are upserted into one table of latest values, where readings are the rows with a null model name.
    """
    output = Output(spark, output_dir, "stream_live_scores")
    forecast_key = ["model_name", "target_name"]
    value_rules = MergeRules(
        [*_BUCKET_KEY, "item_id", "ts", *forecast_key, "cutoff"],
        ["prediction", *DEFAULT_TARGETS],
    )
    sum_rules = MergeRules([*_BUCKET_KEY, *forecast_key], _LIVE_SUM_COLUMNS)
    score_rules = MergeRules(_LIVE_KEY, ["n_pairs", "mae", "mse", "wape"])
    dataset_partition = hash_bucket(buckets, "dataset_id")
    values_table = PartitionedTable(
        spark, output.path("values"), value_rules, week_number()
    )
    sums_table = PartitionedTable(
        spark, output.path("cell_sums"), sum_rules, dataset_partition
    )
    scores_table = PartitionedTable(
        spark, output.path("live_scores"), score_rules, dataset_partition
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = revise(
            sums_table,
            _aggregate_by_bucket(
                values_table.read_groups(values_table.merge(batch_df), _BUCKET_KEY)
            ),
            batch_id,
        )
        totals_df = (
            sums_table.read_groups(changed_df, _LIVE_KEY)
            .groupBy(*_LIVE_KEY)
            .agg(*(F.sum(c).alias(c) for c in _LIVE_SUM_COLUMNS))
        )
        metric_columns = {
            "mae": try_divide("abs_errors", "n_pairs"),
            "mse": try_divide("squared_errors", "n_pairs"),
            "wape": try_divide("abs_errors", "abs_actuals"),
        }
        revise(scores_table, totals_df.withColumns(metric_columns), batch_id)

    run_stream(
        _stream_forecasts_and_readings(spark, data_dir, files_per_batch),
        process_batch,
        output,
        every,
    )
    return scores_table.read().filter("n_pairs > 0")


def _stream_forecasts_and_readings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    forecasts_df = split_unique_id(
        stream_table(spark, data_dir, "forecast_rows", files_per_batch), DEFAULT_TARGETS
    )
    forecasts_df = forecasts_df.withColumnsRenamed(
        {"row_id": SEQUENCE, "ds": "ts"}
    ).drop("unique_id", "samples")
    readings_df = stream_table(
        spark, data_dir, "observations", files_per_batch
    ).withColumnRenamed("obs_id", SEQUENCE)
    bucket_columns = {
        "week_end": calendar.week_end(col("ts")),
        "item_bucket": pmod(F.hash("item_id"), lit(_ITEM_BUCKETS)),
    }
    return (
        forecasts_df.unionByName(readings_df, allowMissingColumns=True)
        .filter(HAS_KEY)
        .withColumns(bucket_columns)
    )


def _aggregate_by_bucket(values_df: DataFrame) -> DataFrame:
    """Join forecasts to readings and sum the errors per bucket, model and target.

    Unmatched forecasts are kept so that `n_pairs` resets to zero when a bucket's last pair is retracted.
    """
    forecasts_df = values_df.filter("model_name IS NOT NULL").drop(*DEFAULT_TARGETS)
    readings_df = values_df.filter("model_name IS NULL").select(
        *READING_KEY, *DEFAULT_TARGETS
    )
    actual_by_target = {
        name: finite(col(name).cast("double")) for name in DEFAULT_TARGETS
    }
    actual = first_match(actual_by_target, lambda name: col("target_name") == name)
    error = actual - finite(col("prediction"))
    grouped = forecasts_df.join(readings_df, READING_KEY, "left").groupBy(
        *_BUCKET_KEY, "model_name", "target_name"
    )
    return grouped.agg(
        count(error).alias("n_pairs"),
        F.sum(F.abs(error)).alias("abs_errors"),
        F.sum(error * error).alias("squared_errors"),
        F.sum(when(error.isNotNull(), F.abs(actual))).alias("abs_actuals"),
    )


def stream_prediction_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = DEFAULT_TARGETS,
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `window_scores` as submissions arrive, with counts of scored, rejected and open slots.

    The ground truth is extracted from the series once, on the first run. Each submission is reduced to partial sums on
    arrival, and invalid submissions are written to `faulty_predictions` with their rejection reason.
    """
    output = Output(spark, output_dir, "stream_prediction_scores")

    def make_task_partitioned_table(name: str, rules: MergeRules) -> PartitionedTable:
        return PartitionedTable(
            spark, output.path(name), rules, hash_bucket(buckets, "task_id")
        )

    truth_table = make_task_partitioned_table(
        "truth",
        MergeRules(SLOT_KEY, ["horizon", "quantile_levels", "actual", "abs_scale"]),
    )
    slot_counts_table = make_task_partitioned_table(
        "slot_counts", MergeRules(_WINDOW_TARGET_KEY, ["n_slots"])
    )
    validated_table = make_task_partitioned_table("checked", _VALIDATED_RULES)
    invalid_table = make_task_partitioned_table("faulty_predictions", _INVALID_RULES)
    scores_table = make_task_partitioned_table("window_scores", _WINDOW_SCORE_RULES)
    if not slot_counts_table.live_paths():
        truth_df = revise(
            truth_table, with_scales(Benchmark.load(spark, data_dir, targets).slots), 0
        )
        revise(
            slot_counts_table,
            truth_df.groupBy(*_WINDOW_TARGET_KEY).agg(count("*").alias("n_slots")),
            0,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_truth_df = truth_table.read_groups(batch_df, ["task_id", "series_id"])
        changed_df = validated_table.merge(
            _compute_error_sums(
                match_predictions(get_latest_predictions(batch_df), batch_truth_df)
            )
        )
        current_df = validated_table.read_groups(changed_df, SCORE_KEY)
        grouped = current_df.filter(~col("problem").eqNullSafe(NO_SLOT)).groupBy(
            *SCORE_KEY
        )
        totals_df = grouped.agg(
            count_if(isnull("problem")).alias("n_scored"),
            count("problem").alias("n_rejected"),
            try_divide(F.sum("errors"), F.sum("n_errors")).alias("mae"),
            try_divide(F.sum("scaled"), F.sum("n_scaled")).alias("mase"),
        )
        totals_df = totals_df.join(
            slot_counts_table.read_groups(changed_df, _WINDOW_TARGET_KEY),
            _WINDOW_TARGET_KEY,
        )
        totals_df = totals_df.withColumn(
            "n_open", expr("n_slots - n_scored - n_rejected")
        )
        rejected_df = changed_df.filter("problem IS NOT NULL").withColumn(
            "prediction_id", col(SEQUENCE)
        )
        run_concurrently(
            spark,
            lambda: revise(scores_table, totals_df, batch_id),
            lambda: invalid_table.merge(rejected_df),
        )

    run_stream(
        stream_table(spark, data_dir, "predictions", files_per_batch),
        process_batch,
        output,
        every,
    )
    return scores_table.read()


def _compute_error_sums(matched_df: DataFrame) -> DataFrame:
    abs_errors = when(
        isnull("problem"),
        array_compact(zip_with("actual", "forecast", lambda y, f: F.abs(y - f))),
    )
    scaled_errors = array_compact(
        transform("_errors", lambda error: finite_ratio(error, col("abs_scale")))
    )
    errors_df = matched_df.withColumn("_errors", abs_errors).withColumn(
        "_scaled", scaled_errors
    )
    return errors_df.withColumns(
        {
            SEQUENCE: col("prediction_id"),
            "errors": arrays.total("_errors"),
            "n_errors": array_size("_errors"),
            "scaled": arrays.total("_scaled"),
            "n_scaled": array_size("_scaled"),
        }
    )


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "test_error",
    baseline: str = BASELINE,
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish a full `leaderboard` snapshot after each micro-batch of summaries and reruns.

    Setups are hashed into cells with additive partial aggregates, so a batch re-ranks only the affected cells. A
    late-arriving model is treated as equal to the baseline on all other setups, so no other cell needs updating.
    """
    output = Output(spark, output_dir, "stream_leaderboard")
    comparison = ranking.ComparisonRules(metric, baseline)
    cell_partition = hash_bucket(buckets, "cell")
    latest_rules = MergeRules(["cell", "setup_key", "model_name"], [metric])
    latest_table = PartitionedTable(
        spark, output.path("standing"), latest_rules, cell_partition
    )
    cell_totals_table = PartitionedTable(
        spark,
        output.path("cell_tallies"),
        MergeRules(["cell"], ["tallies"]),
        cell_partition,
    )
    leaderboard_log = CommitFolder(spark, output.path("leaderboard"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = with_setup_key(batch_df).withColumn(
            "cell", pmod(F.hash("setup_key"), lit(_SETUP_CELLS))
        )
        changed_df = latest_table.merge(
            keyed_df.withColumn(SEQUENCE, col("summary_id"))
        )
        relative_df = comparison.relative(
            comparison.results(latest_table.read_groups(changed_df, ["cell"]))
        )
        totals_array = collect_list(
            struct("model_name", *ranking.MODEL_TOTAL_COLUMNS)
        ).alias("tallies")
        cell_totals_df = (
            ranking.aggregate_model_totals(relative_df, by=["cell"])
            .groupBy("cell")
            .agg(totals_array)
        )
        # The left join clears the totals of cells that no longer have a ranked setup.
        revise(
            cell_totals_table,
            changed_df.select("cell").distinct().join(cell_totals_df, "cell", "left"),
            batch_id,
        )

        by_model = (
            cell_totals_table.read().select(inline("tallies")).groupBy("model_name")
        )
        leaderboard_df = ranking.with_leaderboard_metrics(
            by_model.agg(
                *(F.sum(name).alias(name) for name in ranking.MODEL_TOTAL_COLUMNS)
            )
        )
        leaderboard_log.replace(
            leaderboard_df.select("model_name", "n_results", "win_rate", "skill_score")
        )

    run_stream(
        stream_table(spark, data_dir, "summaries", files_per_batch),
        process_batch,
        output,
        every,
    )
    return ranking.sort_by_win_rate(leaderboard_log.read())
