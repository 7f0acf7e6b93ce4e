"""Validate submitted predictions against their forecast slots.

Predictions are joined to slots by key. A prediction is *valid* if it is the latest for its key, matches a slot, and has
a point forecast and exactly one entry per quantile level of the task, each containing `horizon` finite values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    array_size,
    arrays_zip,
    col,
    count,
    exists,
    flatten,
    forall,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from castgauge.functions.arrays import all_finite, compute_once, let
from castgauge.functions.text import first_matching_name
from castgauge.operators.joins import lookup_join
from castgauge.operators.logs import standing
from castgauge.operators.ordered import with_position
from castgauge.operators.windows import SLOT_KEY, WINDOW_KEY
from castgauge.sources.storage import materialize

ENTRY_KEY = ["task_id", "model_name"]
PREDICTION_KEY = [*ENTRY_KEY, "window_idx", "series_id", "target_name"]

NO_SLOT = "no_slot"
REPEATED = "repeated"


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each task, model and slot, by `prediction_id`.

    Without that column there is no ordering to deduplicate by, so all rows are kept and duplicate keys are flagged.
    """
    columns = [*PREDICTION_KEY, "forecast", "quantiles"]
    if "prediction_id" in predictions.columns:
        return standing(
            predictions.select("prediction_id", *columns),
            PREDICTION_KEY,
            "prediction_id",
        )
    return predictions.select(
        *columns,
        (count("*").over(Window.partitionBy(*PREDICTION_KEY)) > 1).alias(REPEATED)
    )


def as_predictions(forecasts: DataFrame, model_name: str | Column) -> DataFrame:
    """Convert forecaster output to the prediction schema. The optional `quantiles` input has one array per level."""
    if "quantiles" not in forecasts.columns:
        forecasts = forecasts.withColumn(
            "quantiles", lit(None).cast("array<array<double>>")
        )
    entries = arrays_zip(
        col("quantile_levels").alias("level"), col("quantiles").alias("forecast")
    )
    columns = {"model_name": lit(model_name), "quantiles": entries}
    return forecasts.withColumns(columns).select(
        *PREDICTION_KEY, "forecast", "quantiles"
    )


def with_slot_keys(forecasts: DataFrame, slots: DataFrame) -> DataFrame:
    """Add `series_id`, `target_name` and `quantile_levels` to forecasts identified only by window and `position`.

    `position` is a slot's 0-based index in its window, ordered by series id and then target name. Out-of-range
    positions get null keys and are later reported as having no slot.
    """
    slot_keys = materialize(slots.select(*SLOT_KEY, "quantile_levels"), "slot-keys")
    indexed_slots = with_position(
        slot_keys, ["series_id", "target_name"], keys=WINDOW_KEY
    )
    return forecasts.join(indexed_slots, [*WINDOW_KEY, "position"], "left")


def find_malformed_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecaster output rows that cannot be scored, with the reason in `problem`."""
    has_wrong_level_count = ~array_size("quantiles").eqNullSafe(size("quantile_levels"))
    problem = first_matching_name(
        {"bad_levels": has_wrong_level_count, **_array_checks()}
    )
    return forecasts.withColumn("problem", problem).filter("problem IS NOT NULL")


def _has_wrong_length(values: Column) -> Column:
    return ~array_size(values).eqNullSafe(col("horizon"))


def _array_checks() -> dict[str, Column]:
    arrays = array_prepend("quantiles", col("forecast"))
    return {
        "wrong_length": exists(arrays, _has_wrong_length),
        "not_finite": ~all_finite(flatten(arrays)),
    }


def _align_quantiles() -> Column:
    """Return the submitted `quantiles` as one array per task level; null unless each level has exactly one entry."""
    levels = col("quantile_levels")
    submitted_levels = col("quantiles.level")
    is_aligned = (submitted_levels == levels) & (
        size(array_distinct(levels)) == size(levels)
    )
    entries_by_level = transform(
        levels,
        lambda level: F.filter("quantiles", lambda entry: entry["level"] == level),
    )

    def extract_if_unique(groups: Column) -> Column:
        return when(
            forall(groups, lambda matches: array_size(matches) == 1),
            flatten(groups)["forecast"],
        )

    return when(is_aligned, col("quantiles.forecast")).otherwise(
        let(entries_by_level, extract_if_unique)
    )


def _with_problem(joined: DataFrame, prechecks: dict[str, Column]) -> DataFrame:
    """Align `quantiles` to the task's levels and record the first failed validation check in `problem`."""
    duplicate_check = {REPEATED: col(REPEATED)} if REPEATED in joined.columns else {}
    checks = {
        **prechecks,
        **duplicate_check,
        "bad_levels": isnull("quantiles"),
        **_array_checks(),
    }
    return joined.withColumn("quantiles", compute_once(_align_quantiles())).withColumn(
        "problem", first_matching_name(checks)
    )


def _join_slots(latest: DataFrame, slots: DataFrame, how: str) -> DataFrame:
    # Force a sort-merge join: both sides hold highly compressible arrays, so on-disk size could trigger a broadcast.
    return latest.join(slots.hint("merge"), SLOT_KEY, how)


def match_predictions(latest: DataFrame, slots: DataFrame) -> DataFrame:
    """Left-join the latest predictions to their slots and add `problem`: the first failed check, or null if valid."""
    return _with_problem(
        _join_slots(latest, slots, "left"), {NO_SLOT: isnull("horizon")}
    )


def get_valid_predictions(latest: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the valid predictions joined to their slots; `quantiles` holds one array per task level, in order."""
    return (
        _with_problem(_join_slots(latest, slots, "inner"), {})
        .filter("problem IS NULL")
        .drop("problem")
    )


def reconcile_predictions(
    latest: DataFrame, slots: DataFrame, entries: DataFrame, task_series: DataFrame
) -> DataFrame:
    """Validate predictions like `match_predictions`, adding a row for each slot with a missing prediction.

    `entries` holds the (task, model) pairs expected to forecast every slot. `task_series` is the benchmark's DataFrame
    of that name; it avoids slicing the series twice when `entries` is too large to broadcast.
    """
    expected = lookup_join(
        slots, entries, ["task_id"], ["series_id"], keys_from=task_series
    )
    joined = expected.join(
        latest.withColumn("_submitted", lit(True)), PREDICTION_KEY, "full"
    )
    return _with_problem(
        joined, {NO_SLOT: isnull("horizon"), "absent": isnull("_submitted")}
    ).drop("_submitted")


def faulty_column() -> Column:
    """Identify the invalid part of a matched prediction: "forecast", "quantiles" or a level; null if none applies."""
    names = array_prepend(col("quantile_levels").cast("array<string>"), "forecast")
    arrays = array_prepend("quantiles", col("forecast"))
    invalid_names = zip_with(
        names, arrays, lambda name, v: when(_has_wrong_length(v) | ~all_finite(v), name)
    )
    problem = col("problem")
    first_invalid = get(array_compact(invalid_names), 0)
    return when(problem == "bad_levels", "quantiles").when(
        ~problem.isin(NO_SLOT, "absent"), first_invalid
    )
