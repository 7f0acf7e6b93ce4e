"""Grouping, deduplication and validation of published evaluation summaries.

Summaries share a *setup* if all setup columns match under null-safe equality. After deduplication, a setup has one row
per model, so the window partitions by setup here and in `ranking` stay small regardless of the number of reruns.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    max_by,
    regexp_extract,
    split,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from castgauge.functions import arrays
from castgauge.functions.metrics import STANDARD_METRICS
from castgauge.functions.numbers import is_finite
from castgauge.functions.text import matching_names, to_levels
from castgauge.operators.scoring import task_metrics
from castgauge.sources.schemas import SETUP_COLUMNS

BASELINE = "seasonal_naive"

# Summaries from before this version defined tasks differently and can't be compared with later ones.
MIN_COMPARABLE_VERSION = (0, 6, 0)

# Capture groups: the release numbers and the optional pre-release suffix.
_VERSION_PATTERN = r"\A(\d+(?:\.\d+)*+)((?:a|b|rc)\d+)?\z"


def setup_window() -> WindowSpec:
    """Return a window partitioned by setup, for use on deduplicated summaries."""
    return Window.partitionBy("setup_key")


def with_setup_key(summaries: DataFrame) -> DataFrame:
    """Add `setup_key`, a 128-bit hash of the setup columns, to avoid shuffling all of them.

    Quantile levels are parsed so that formatting doesn't affect the key; strings that aren't lists are hashed as is.
    """
    levels = coalesce(
        to_levels(col("quantile_levels")).cast("string"), "quantile_levels"
    )
    fields = [
        col("_levels" if name == "quantile_levels" else name) for name in SETUP_COLUMNS
    ]
    # Spark's hash ignores nulls, so include a null flag for each field.
    hash_inputs = [*map(isnull, fields), *fields]
    key = concat_ws(
        "-", F.hex(xxhash64(*hash_inputs)), F.hex(xxhash64(*reversed(hash_inputs)))
    )
    return (
        summaries.withColumn("_levels", levels)
        .withColumn("setup_key", key)
        .drop("_levels")
    )


def standing_summaries(summaries: DataFrame) -> DataFrame:
    """Keep the latest summary per setup and model, adding `setup_key` and `setup_id` (the setup's lowest summary_id)."""
    other_columns = [
        name for name in summaries.columns if name not in ("summary_id", "model_name")
    ]
    latest = (
        with_setup_key(summaries)
        .groupBy("setup_key", "model_name")
        .agg(
            F.max("summary_id").alias("summary_id"),
            F.min("summary_id").alias("setup_id"),
            *(max_by(name, "summary_id").alias(name) for name in other_columns),
        )
    )
    return latest.withColumn("setup_id", F.min("setup_id").over(setup_window()))


def value_of_model(model: str, value: Column | str) -> Column:
    """Return `value` for `model` in each row's setup, or null if the model is absent. Expects deduplicated summaries."""
    return max_by(value, when(col("model_name") == model, 0)).over(setup_window())


def is_rankable(baseline_error: Column) -> Column:
    """Check whether a setup can be ranked: relative errors require a finite, positive baseline error."""
    return is_finite(baseline_error) & (baseline_error > 0)


def consistent_forecast_count() -> Column:
    """Return the setup's `num_forecasts` if it has exactly one distinct non-null value, otherwise null.

    Expects deduplicated summaries.
    """
    min_count = F.min("num_forecasts").over(setup_window())
    max_count = F.max("num_forecasts").over(setup_window())
    return when(min_count == max_count, min_count)


def _is_outdated_version(version: Column) -> Column:
    def is_below_min_version(release: Column) -> Column:
        min_release = lit(list(MIN_COMPARABLE_VERSION))
        diffs = zip_with(
            release,
            min_release,
            lambda part, min_part: zeroifnull(part) - zeroifnull(min_part),
        )
        first_diff = get(F.filter(diffs, lambda diff: diff != 0), 0)
        return coalesce(
            first_diff < 0, regexp_extract(version, _VERSION_PATTERN, 2) != ""
        )

    release = split(regexp_extract(version, _VERSION_PATTERN, 1), r"\.").try_cast(
        "array<double>"
    )
    return version.rlike(_VERSION_PATTERN) & arrays.let(release, is_below_min_version)


def find_summary_problems(
    summaries: DataFrame,
    latest: DataFrame,
    metric: str = "test_error",
    baseline: str = BASELINE,
) -> DataFrame:
    """Return one row per summary and problem that would invalidate a ranking.

    `latest` holds the deduplicated summaries from `standing_summaries`.
    """
    version = col("lib_version")
    checks = {
        "bad_version": version.isNull() | ~version.rlike(_VERSION_PATTERN),
        "old_version": _is_outdated_version(version),
        "no_baseline": ~is_rankable(value_of_model(baseline, metric)),
        "count_conflict": consistent_forecast_count().isNull(),
    }
    flagged = latest.withColumn("problems", matching_names(checks))
    superseded = (
        summaries.select("summary_id", "model_name")
        .distinct()
        .join(latest, "summary_id", "left_anti")
    )
    return flagged.select(
        "summary_id", explode("problems").alias("problem"), "model_name"
    ).unionByName(superseded.withColumn("problem", lit("superseded")))


def as_published(summaries: DataFrame, dataset_path: str = "series") -> DataFrame:
    """Flatten this library's summaries into the CSV-compatible format used to publish results.

    Each standard metric gets its own column, and arrays and structs are serialized as JSON. If there is no dataset path
    column, it is set to `dataset_path` and the dataset id is used as the config.
    """
    scores = array_prepend("extra_scores", col("test_error"))
    names = transform(task_metrics(), lambda metric: upper(metric["name"]))
    exprs = {
        name.lower(): get(scores, array_position(names, name).cast("int") - 1)
        for name in STANDARD_METRICS
    }
    exprs |= {
        f.name: to_json(f.name)
        for f in summaries.schema
        if isinstance(f.dataType, ArrayType | StructType)
    }
    exprs["eval_metric"] = when(isnull("eval_metric.epsilon"), names[0]).otherwise(
        exprs["eval_metric"]
    )
    if "dataset_path" not in summaries.columns:
        exprs |= {
            "dataset_path": lit(dataset_path),
            "dataset_config": col("dataset_id").cast("string"),
        }
    return summaries.withColumns(exprs)
