"""Streaming jobs that consume the `observations` log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    sort_array,
    struct,
)

from castgauge.functions import arrays, baselines, calendar
from castgauge.functions.numbers import defined
from castgauge.operators.logs import standing
from castgauge.operators.timelines import HAS_KEY, ITEM_KEY, READING_KEY
from castgauge.sources.commits import SEQUENCE, MergeRules
from castgauge.sources.partitioned import PartitionedTable, hash_bucket
from castgauge.sources.storage import Output
from castgauge.sources.tables import stream_table
from castgauge.streaming.batches import DEFAULT_BUCKETS, revise, run_stream, week_number

_WEEK_KEY = ["week_end", *ITEM_KEY]


def _values(
    spark: SparkSession, data_dir: str, target: str, files_per_batch: int | None
) -> DataFrame:
    observations_df = stream_table(
        spark, data_dir, "observations", files_per_batch
    ).filter(HAS_KEY)
    return observations_df.select(
        *READING_KEY, "obs_id", defined(col(target).cast("double")).alias("value")
    )


def stream_weekly_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "demand",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the `weekly_means` table, recomputing a week whenever a late row or correction arrives."""
    output = Output(spark, output_dir, "stream_weekly_means")
    mean_col = f"mean_{target}"
    reading_rules = MergeRules([*_WEEK_KEY, "ts"], latest=["value"])
    weekly_rules = MergeRules(_WEEK_KEY, latest=["n_values", mean_col])
    readings = PartitionedTable(
        spark, output.path("readings"), reading_rules, week_number()
    )
    weekly_means = PartitionedTable(
        spark, output.path("weekly_means"), weekly_rules, week_number()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumns(
            {"week_end": calendar.week_end(col("ts")), SEQUENCE: col("obs_id")}
        )
        grouped = readings.read_groups(readings.merge(updates_df), _WEEK_KEY).groupBy(
            *_WEEK_KEY
        )
        revise(
            weekly_means,
            grouped.agg(
                count("value").alias("n_values"), defined(avg("value")).alias(mean_col)
            ),
            batch_id,
        )

    run_stream(
        _values(spark, data_dir, target, files_per_batch), process_batch, output, every
    )
    # A week whose values were all retracted stays in the table as a tombstone (count 0) to replace its earlier mean.
    return (
        weekly_means.read()
        .filter("n_values > 0")
        .select(*ITEM_KEY, "week_end", "n_values", mean_col)
    )


def stream_series_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "demand",
    max_context: int = 1000,
    horizon: int = 7,
    seasonality: int = 7,
    buckets: int = DEFAULT_BUCKETS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the `contexts` table with each item's latest values and their seasonal naive forecast.

    A timestamp evicted from the context window can never re-enter it, so the stored contexts are the only state needed.
    """
    output = Output(spark, output_dir, "stream_series_context")
    output_cols = ["last_ts", "context", "forecast"]
    rules = MergeRules(ITEM_KEY, latest=[*output_cols, "times", "obs_ids"])
    contexts = PartitionedTable(
        spark, output.path("contexts"), rules, hash_bucket(buckets, *ITEM_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if contexts.exists():
            stored_points = inline(arrays_zip("times", "obs_ids", "context")).alias(
                "ts", "obs_id", "value"
            )
            batch_df = batch_df.unionByName(
                contexts.read_groups(batch_df, ITEM_KEY).select(
                    *ITEM_KEY, stored_points
                )
            )
        # Spark applies this limit to each input partition before the shuffle, so a hot key doesn't cause skew.
        row_num = row_number().over(Window.partitionBy(*ITEM_KEY).orderBy(desc("ts")))
        latest_df = (
            standing(batch_df, READING_KEY, "obs_id")
            .withColumn("age", row_num)
            .filter(col("age") <= max_context)
        )
        points = sort_array(collect_list(struct("ts", "obs_id", "value"))).alias(
            "points"
        )
        column_exprs = {
            "last_ts": array_max("points.ts"),
            "context": col("points.value"),
            "forecast": baselines.seasonal_naive(col("finite"), seasonality, horizon),
            "times": col("points.ts"),
            "obs_ids": col("points.obs_id"),
        }
        items_df = (
            latest_df.groupBy(*ITEM_KEY)
            .agg(points)
            .withColumn("finite", arrays.filter_finite("points.value"))
        )
        revise(contexts, items_df.withColumns(column_exprs), batch_id)

    run_stream(
        _values(spark, data_dir, target, files_per_batch), process_batch, output, every
    )
    return contexts.read().select(*ITEM_KEY, *output_cols)
