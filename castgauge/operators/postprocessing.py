"""Post-process raw model output into the forecast format that a task requires."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    isnull,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from castgauge.functions import arrays
from castgauge.functions.numbers import clip_lower, comparable, defined, or_zero
from castgauge.functions.text import first_match
from castgauge.operators.joins import lookup_join
from castgauge.operators.logs import standing
from castgauge.operators.windows import SLOT_KEY

FLAT_KEY = ["dataset_id", "model_name", "unique_id", "cutoff", "ds"]
NESTED_KEY = ["dataset_id", "model_name", "item_id", "cutoff"]
DECILES = tuple(tenths / 10 for tenths in range(1, 10))


def get_latest_forecast_rows(forecast_rows: DataFrame) -> DataFrame:
    """Return the latest flat forecast row for each model, series, cutoff and forecast timestamp."""
    return standing(forecast_rows, FLAT_KEY, "row_id")


def median_quantiles(members: Column) -> Column:
    """Compute the median per quantile level and step, given one array of quantile forecasts per ensemble member."""
    return arrays.let(
        members,
        lambda ensemble: transform(
            ensemble[0],
            lambda _, i: arrays.stepwise_median(
                transform(ensemble, lambda member: member[i])
            ),
        ),
    )


def median_ensemble(valid_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute each slot's median `forecast` and, if present, median `quantiles` across models.

    `carry` lists the slot columns to pass through. Each group has one row per model, so group size does not grow with
    task size.
    """
    medians = {"forecast": arrays.stepwise_median, "quantiles": median_quantiles}
    return valid_df.groupBy(*SLOT_KEY).agg(
        count("*").cast("int").alias("n_models"),
        *(
            median(collect_list(name)).alias(name)
            for name, median in medians.items()
            if name in valid_df.columns
        ),
        *(first(name).alias(name) for name in carry),
    )


def is_nonnegative(history: Column) -> Column:
    """Return whether the history has no negative values, ignoring nulls."""
    return coalesce(array_min(history) >= 0, lit(True))


def clamp_array(values: Column, condition: Column) -> Column:
    """Clamp negative array elements to 0 where `condition` is true."""
    return when(
        condition, transform(values, lambda value: clip_lower(value, lit(0.0)))
    ).otherwise(values)


def clamp_nonnegative(forecasts: DataFrame) -> DataFrame:
    """Clamp negative `forecast` and `quantiles` values to 0 where `nonnegative` is true; count them in `n_clamped`."""
    should_clamp = col("nonnegative")
    negatives = F.filter(
        concat("forecast", flatten("quantiles")), lambda value: value < 0
    )
    return forecasts.withColumns(
        {
            "n_clamped": when(should_clamp, size(negatives)).otherwise(0),
            "forecast": clamp_array(col("forecast"), should_clamp),
            "quantiles": transform(
                "quantiles", lambda values: clamp_array(values, should_clamp)
            ),
        }
    )


def nearest_entry(entries: Column, level: Column) -> Column:
    """Return the struct(level, forecast) closest to `level`, or null if there is none.

    Ties are broken by lowest level, then by array index.
    """

    def sort_key(entry: Column, index: Column) -> Column:
        distance = comparable(F.abs(entry["level"] - level))
        return when(
            defined(entry["level"]).isNotNull(),
            struct(distance, entry["level"], index.alias("place")),
        )

    return entries[array_min(transform(entries, sort_key))["place"]]


def summarise_samples(df: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Add the count, mean, median and `quantiles` of the finite draws in `samples`."""
    draws = col("_draws")
    quantiles = transform(
        arrays.doubles(levels), lambda level: arrays.sorted_quantile(draws, level)
    )
    summary = {
        "n_samples": size(draws),
        "sample_mean": try_divide(arrays.total(draws), size(draws)),
        "sample_median": arrays.sorted_quantile(draws, 0.5),
        "quantiles": when(size(draws) > 0, quantiles),
    }
    return (
        df.withColumn("_draws", sort_array(arrays.filter_finite("samples")))
        .withColumns(summary)
        .drop("_draws")
    )


def split_unique_id(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Parse `unique_id` (<item>_<target>) into `item_id` and `target_name`; both are null for an unknown suffix."""
    longest_first = sorted(targets, key=len, reverse=True)
    target = first_match(
        {name: name for name in longest_first},
        lambda name: col("unique_id").endswith(f"_{name}"),
    )
    item_id = left("unique_id", length("unique_id") - length("target_name") - 1)
    return df.withColumn("target_name", target).withColumn("item_id", item_id)


def count_forecast_steps(steps: DataFrame) -> DataFrame:
    """Count the rows of each flat forecast as `n_steps`. Expects deduplicated rows parsed by `split_unique_id`."""
    return steps.groupBy(*NESTED_KEY, "target_name", "unique_id").agg(
        count("*").alias("n_steps")
    )


def find_invalid_flat_forecasts(step_counts: DataFrame, horizon: int) -> DataFrame:
    """Return the flat forecasts with an unknown target suffix or a step count other than `horizon`."""
    problem = when(isnull("target_name"), "unknown_ending").when(
        col("n_steps") != horizon, "wrong_length"
    )
    return step_counts.withColumn("problem", problem).filter("problem IS NOT NULL")


def nest_flat_forecasts(
    steps: DataFrame, step_counts: DataFrame, targets: Sequence[str], horizon: int
) -> DataFrame:
    """Pivot to one row per model, item and cutoff, with a time-ordered prediction array per target.

    Missing predictions are filled with 0. An array is null unless the forecast has exactly `horizon` steps. Longer
    forecasts are excluded from `collect_list`, which keeps the memory used per group bounded.
    """
    forecast_key = [*NESTED_KEY, "target_name"]
    oversized = step_counts.filter(col("n_steps") > horizon).select(
        *forecast_key, lit(True).alias("overlong")
    )
    flagged = lookup_join(
        steps.filter("target_name IS NOT NULL"), oversized, forecast_key, ["ds"], "left"
    )

    def collect_predictions(target: str) -> Column:
        should_collect = (col("target_name") == target) & isnull("overlong")
        step = when(should_collect, struct("ds", or_zero("prediction").alias("value")))
        return when(
            count(step) == horizon, sort_array(collect_list(step))["value"]
        ).alias(target)

    return flagged.groupBy(*NESTED_KEY).agg(*map(collect_predictions, targets))
