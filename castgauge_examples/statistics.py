"""Example custom ranking statistics beyond simple means. The library computes their bootstrap confidence intervals."""

import math
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from castgauge.operators.comparisons import Results
from castgauge.operators.error_matrix import Bootstrap
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import cumulative_window
from castgauge.sources.storage import materialize
from castgauge.sources.tables import read_table

_GROUP_KEYS = ["resample", "model"]
_QUARTILES = (0.25, 0.5, 0.75)
# Offsets of the bucket boundaries around each quartile, in standard deviations of its rank across resamples.
_DEVIATIONS = np.linspace(-4, 4, 21)


def central_errors(draws: DataFrame) -> DataFrame:
    """Compute the exact `median` and interquartile mean (`trimmed`) of the errors per resample and model.

    Two aggregation passes avoid sorting the draws. The first aggregates by error bucket. Order only matters in the few
    buckets where a statistic's rank range starts or ends, so the second aggregates those by distinct error value.
    """
    full_sample_df = materialize(draws.filter("resample = -1"), "all-errors")
    cuts_df = materialize(_cuts(full_sample_df), "error-cuts")
    weight = col("weight")
    cumulative_weight = col("through")
    total_weight = col("total")
    trim_counts = {
        "median": floor((total_weight - 1) / 2),
        "trimmed": floor(total_weight / 4),
    }

    def retained_weight(trim_count: Column) -> Column:
        return least(cumulative_weight, total_weight - trim_count) - greatest(
            cumulative_weight - weight, trim_count
        )

    def trimmed_mean(trim_count: Column) -> Column:
        count = when(retained_weight(trim_count) > 0, retained_weight(trim_count))
        return F.sum(when(count > 0, coalesce(count * col("error"), "amount"))) / F.sum(
            count
        )

    sum_exprs = F.sum(weight).alias("weight"), F.sum(weight * col("error")).alias(
        "amount"
    )
    bucketed_df = _with_bucket(
        lookup_join(draws, cuts_df, ["model"], ["setup_id"], keys_from=full_sample_df)
    )
    bucket_sums_df = _with_cumulative_weights(
        bucketed_df.groupBy(*_GROUP_KEYS, "bucket").agg(*sum_exprs), "bucket"
    )
    is_median_edge, is_trimmed_edge = (
        retained_weight(trim_count).between(1, weight - 1)
        for trim_count in trim_counts.values()
    )
    bucket_sums_df = materialize(
        bucket_sums_df.withColumn("in_part", is_median_edge | is_trimmed_edge),
        "error-buckets",
    )

    edge_buckets_df = bucket_sums_df.groupBy(*_GROUP_KEYS).agg(
        collect_list(when(col("in_part"), col("bucket"))).alias("wanted")
    )
    buckets_by_resample = sort_array(collect_list(struct("resample", "wanted")))[
        "wanted"
    ].alias("wanted")
    edge_buckets_df = materialize(
        edge_buckets_df.groupBy("model")
        .agg(buckets_by_resample)
        .join(cuts_df, "model"),
        "wanted-buckets",
    )
    error = col("error")
    edge_bucket_ids = (
        get(col("wanted")[(col("resample") + 1).cast("int")], index)
        for index in range(2 * len(trim_counts))
    )
    in_edge_bucket = reduce(
        or_,
        (
            (get("cuts", bucket) <= error) & (error < get("cuts", bucket + 1))
            for bucket in edge_bucket_ids
        ),
    )
    edge_errors_df = lookup_join(
        draws, edge_buckets_df, ["model"], ["setup_id"], keys_from=full_sample_df
    ).filter(in_edge_bucket)
    edge_errors_df = materialize(
        edge_errors_df.groupBy(*_GROUP_KEYS, "error").agg(sum_exprs[0]), "single-errors"
    )
    edge_errors_df = _with_bucket(
        lookup_join(edge_errors_df, cuts_df, ["model"], ["resample"])
    )

    histogram_df = edge_errors_df.unionByName(
        bucket_sums_df.filter("NOT in_part"), allowMissingColumns=True
    )
    stat_exprs = (
        trimmed_mean(trim_count).alias(name) for name, trim_count in trim_counts.items()
    )
    stats_df = (
        _with_cumulative_weights(histogram_df, "bucket", "error")
        .groupBy(*_GROUP_KEYS)
        .agg(*stat_exprs)
    )
    return lookup_join(stats_df, cuts_df.drop("cuts"), ["model"], ["resample"]).select(
        "resample", "model_name", *trim_counts
    )


def _cuts(full_sample_df: DataFrame) -> DataFrame:
    """Compute each model's bucket boundaries. They cluster around the quartiles and don't affect the results."""
    sqrt_n = math.sqrt(max(full_sample_df.select("setup_id").distinct().count(), 1))
    quantile_levels = np.sort(
        np.add.outer(_QUARTILES, _DEVIATIONS / (2 * sqrt_n)).clip(0, 1), axis=None
    )
    quantiles = percentile_approx(
        "error", quantile_levels.tolist(), math.ceil(100 * sqrt_n)
    )
    # Spark orders NaN above all numbers, so it serves as the upper bound of the last bucket.
    boundaries = concat(lit([-math.inf]), quantiles, lit([math.nan]))
    return full_sample_df.groupBy("model", "model_name").agg(boundaries.alias("cuts"))


def _with_bucket(df: DataFrame) -> DataFrame:
    """Add `bucket`: the index of the last boundary in `cuts` that is at most `error`, found by binary search."""
    df = df.withColumn("bucket", lit(0))
    for bit in reversed(range((len(_QUARTILES) * len(_DEVIATIONS)).bit_length())):
        candidate = col("bucket") + (1 << bit)
        is_lower_bound = get("cuts", candidate) <= col("error")
        df = df.withColumn(
            "bucket", when(is_lower_bound, candidate).otherwise(col("bucket"))
        )
    return df


def _with_cumulative_weights(df: DataFrame, *order_by: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEYS)
    weight_sum = F.sum("weight")
    return df.withColumns(
        {
            "through": weight_sum.over(cumulative_window(window.orderBy(*order_by))),
            "total": weight_sum.over(window),
        }
    )


def bootstrap_custom_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = 1000,
    level: float = 0.95,
    seed: int = 123
) -> DataFrame:
    """Compute bootstrap intervals for the median and interquartile mean of each model's baseline-relative errors."""
    results = Results(read_table(spark, data_dir, "summaries"))
    intervals_df = results.rule_intervals(
        central_errors, Bootstrap(n_resamples, level, seed)
    )
    return intervals_df.withColumnsRenamed(
        {"median": "median_error", "trimmed": "trimmed_error"}
    )
