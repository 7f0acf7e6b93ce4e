"""Scoring forecasts against held-out values.

The input of this module is a *scored frame*: one row per forecast, with the lists `actual` and `forecast` and whatever
else the metrics use (`with_scales` adds the scales). Terms are pooled by a partial aggregation, so only a few sums per
group are shuffled, however many series a task has.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_prepend,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from castgauge.functions import arrays
from castgauge.functions.metrics import (
    METRICS,
    Metric,
    SeriesInputs,
    SeriesMetric,
    StepInputs,
)
from castgauge.functions.numbers import defined, finite, or_zero
from castgauge.functions.text import texts
from castgauge.operators.ordered import exact_median
from castgauge.sources.storage import materialize

SCORE_KEY = ["task_id", "model_name", "window_idx", "target_name"]

_WEIGHTED_VALUE_TYPE = "struct<figure: double, weight: double>"


def with_scales(rows: DataFrame) -> DataFrame:
    """Add the in-sample seasonal error of `past`: `n_diffs`, `abs_scale` and `squared_scale`.

    Values are compared by position, `seasonality` apart. Undefined differences are skipped; infinite ones stay.
    """
    differences = arrays.lagged_differences(
        col("past"),
        col("seasonality"),
        then=lambda difference: coalesce(F.abs(difference), lit(math.nan)),
    )
    count = size("_differences")
    scales = {
        "n_diffs": count.cast("bigint"),
        "abs_scale": try_divide(arrays.total("_differences"), count),
        "squared_scale": try_divide(
            arrays.total("_differences", lambda value: value * value), count
        ),
    }
    known = array_remove(differences, math.nan)
    return (
        rows.withColumn("_differences", known).withColumns(scales).drop("_differences")
    )


def _series_columns() -> SeriesInputs:
    return SeriesInputs(*(col(field.name) for field in fields(SeriesInputs)))


def _explode_steps(scored: DataFrame) -> tuple[DataFrame, StepInputs]:
    step = _series_columns().step(col("_actual"), col("_step"))
    if "quantiles" in scored.columns:
        # Found before the rows are exploded, which leaves the steps free of lambdas and so in generated code.
        losses = transform(
            "actual",
            lambda actual, at: _series_columns().step(actual, at).quantile_loss,
        )
        scored = scored.withColumn("_losses", losses)
        step = replace(step, quantile_loss=col("_losses")[col("_step")])
    return (
        scored.select("*", posexplode_outer("actual").alias("_step", "_actual")),
        step,
    )


def _weighted_value(metric: SeriesMetric) -> Column:
    figure = finite(metric.figure(_series_columns())).alias("figure")
    return struct(
        figure, metric.weight(_series_columns()).cast("double").alias("weight")
    )


def _aggregate_metric(
    metric: SeriesMetric, rows: DataFrame, keys: Sequence[str], figures: str, name: str
) -> DataFrame:
    usable = rows.select(*keys, f"{figures}.*").filter("figure IS NOT NULL")
    return metric.combine(usable, keys).select(
        *keys, col("score").cast("double").alias(name)
    )


def compute_pooled_scores(
    scored: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """One row per group with `n_series` and one column per metric, pooled over all its series and steps."""
    by_series = {
        name: metric for name, metric in metrics.items() if metric.pooling == "series"
    }
    medians = [name for name, metric in metrics.items() if metric.pooling == "median"]
    steps, step = _explode_steps(
        scored.withColumns(
            {name: _weighted_value(metric) for name, metric in by_series.items()}
        )
    )
    terms = [
        defined(metric.term(step)).alias(name)
        for name, metric in metrics.items()
        if name not in by_series
    ]
    steps = steps.select(
        *keys, "_step", F.abs(step.actual).alias("_size"), *terms, *by_series
    )
    if medians or by_series:
        steps = materialize(steps, "terms")
    means = [
        avg(name).alias(name)
        for name in ("_size", *metrics)
        if name not in (*medians, *by_series)
    ]
    pooled = steps.groupBy(*keys).agg(
        count_if(col("_step") == 0).alias("n_series"), *means
    )
    for name in medians:
        pooled = pooled.join(
            exact_median(steps, keys, col(name), name), list(keys), "left"
        )
    for name, metric in by_series.items():
        pooled = pooled.join(
            _aggregate_metric(metric, steps.filter("_step = 0"), keys, name, name),
            list(keys),
            "left",
        )
    scores = [
        defined(metric.finish(col(name), col("_size"))).alias(name)
        for name, metric in metrics.items()
    ]
    return pooled.select(*keys, "n_series", *scores)


def strict_mean(score: Column | str) -> Column:
    """Aggregate: the mean of the scores, undefined if any of them is.

    Every window of a task has the same targets, so one mean over both equals the mean over targets, then windows.
    """
    return defined(avg(coalesce(score, lit(math.nan))))


def task_metrics() -> Column:
    """A task's metrics as one list: its `eval_metric`, then its `extra_metrics`."""
    return array_prepend("extra_metrics", col("eval_metric"))


def collect_metric_names(tasks: DataFrame) -> list[str]:
    """The upper-case names of the tasks' metrics. Refuses unknown ones and quantile metrics without levels."""
    named = tasks.select(
        "task_id", "quantile_levels", explode(task_metrics()["name"]).alias("name")
    ).dropna()
    without_levels = F.min(when(size("quantile_levels") == 0, col("task_id")))
    # More distinct names than there are metrics must include an unknown one, so no more need to be fetched.
    found = (
        named.groupBy(upper("name")).agg(without_levels).take(len(METRICS.names()) + 1)
    )
    for name, task_id in found:
        if METRICS.create(name).needs_quantiles and task_id is not None:
            raise ValueError(
                f"Task {task_id} uses the quantile metric {name} but has no quantile levels"
            )
    return sorted(name for name, _ in found)


def _dispatch_by_metric(
    names: Sequence[str],
    code: Column,
    epsilon: Column,
    value: Callable[[Metric], Column],
) -> Column:
    """A value of the metric at the place `code` among the names, counted from 1."""
    options = [
        value(METRICS.create(name, epsilon=epsilon))
        for name in names or METRICS.names()[:1]
    ]
    return coalesce(
        *(when(code == place, option) for place, option in enumerate(options, start=1))
    )


def _metric_code(names: Sequence[str], request: Column) -> Column:
    return array_position(texts(names), upper(request["name"]))


def contributions(names: Sequence[str]) -> Column:
    """In a scored frame with a list of `metrics`: all that the forecast adds to each of them, to replace its lists.

    That is a sum and a count for most metrics, a figure and a weight for a series metric, and the single terms only for
    a median. `names` are the metrics that may occur, as `metrics_in_use` gives them.
    """

    def entry(code: Column, epsilon: Column, place: Column) -> Column:
        def term(step: StepInputs) -> Column:
            return _dispatch_by_metric(
                names, code, epsilon, lambda metric: metric.term(step)
            )

        def figure(metric: Metric) -> Column:
            return (
                _weighted_value(metric)
                if metric.pooling == "series"
                else lit(None).cast(_WEIGHTED_VALUE_TYPE)
            )

        def fields_from(terms: Column) -> Column:
            pooling = get(
                texts(METRICS.create(name).pooling for name in names),
                code.cast("int") - 1,
            )
            found = {
                "_place": place,
                "_metric": code,
                "_epsilon": epsilon,
                "_total": when(pooling == "mean", arrays.total(terms)),
                "_count": size(terms),
                "_terms": when(pooling == "median", terms),
                "_figure": _dispatch_by_metric(names, code, epsilon, figure),
            }
            return struct(*(value.alias(name) for name, value in found.items()))

        return arrays.let(_series_columns().terms(term), fields_from)

    def of_request(request: Column, place: Column) -> Column:
        return arrays.let(
            _metric_code(names, request),
            lambda bound: entry(bound, or_zero(request["epsilon"]), place),
        )

    sizes = array_compact("actual")
    return struct(
        transform("metrics", of_request).alias("parts"),
        arrays.total(sizes, F.abs).alias("size_total"),
        size(sizes).alias("size_count"),
    )


def task_scores(
    reduced: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """From forecasts with their `contributions`, one row per group with `scores`, one for each of its task's metrics.

    Each is pooled per window and target, then averaged.
    """
    parts = reduced.select(
        *keys, "window_idx", "target_name", "contributions.*"
    ).select("*", inline_outer("parts"))
    return _aggregate_partial_scores(parts, keys, names)


def coded_metrics(names: Sequence[str]) -> Column:
    """The list of `metrics` in the form that `task_scores_of_steps` takes."""

    def coded(request: Column, place: Column) -> Column:
        epsilon = or_zero(request["epsilon"]).alias("_epsilon")
        return struct(
            place.alias("_place"),
            _metric_code(names, request).alias("_metric"),
            epsilon,
        )

    return transform("metrics", coded)


def compute_task_scores_from_steps(
    steps: DataFrame, step: StepInputs, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """`task_scores` for metrics that are pooled by mean, from one row per step with its `coded_metrics`.

    This needs no lambdas and so runs as generated code, which pays where a series has many forecasts.
    """
    term = defined(
        _dispatch_by_metric(
            names, col("_metric"), col("_epsilon"), lambda metric: metric.term(step)
        )
    )
    parts = steps.select("*", inline_outer("coded_metrics"))
    parts = parts.withColumns({"_total": term, "size_total": F.abs(step.actual)})
    counts = {
        "_count": isnotnull("_total").cast("int"),
        "size_count": isnotnull("size_total").cast("int"),
    }
    return _aggregate_partial_scores(parts.withColumns(counts), keys, names)


def _aggregate_partial_scores(
    parts: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    pool = [*keys, "window_idx", "target_name", "_place"]
    pooled = parts.groupBy(*pool, "_metric", "_epsilon").agg(
        try_divide(F.sum("_total"), F.sum("_count")).alias("_pooled"),
        try_divide(F.sum("size_total"), F.sum("size_count")).alias("_size"),
    )
    for code, metric in enumerate(map(METRICS.create, names), start=1):
        own = parts.filter(col("_metric") == code)
        if metric.pooling == "median":
            found = exact_median(
                own.withColumn("_term", explode("_terms")), pool, col("_term"), "_found"
            )
        elif metric.pooling == "series":
            found = _aggregate_metric(metric, own, pool, "_figure", "_found")
        else:
            continue
        pooled = (
            pooled.join(found, pool, "left")
            .withColumn("_pooled", coalesce("_pooled", "_found"))
            .drop("_found")
        )
    score = _dispatch_by_metric(
        names,
        col("_metric"),
        col("_epsilon"),
        lambda metric: metric.finish(col("_pooled"), col("_size")),
    )
    averaged = (
        pooled.repartition(*keys)
        .groupBy(*keys, "_place")
        .agg(strict_mean(score).alias("score"))
    )
    in_order = sort_array(collect_list(struct("_place", "score")))["score"]
    return averaged.groupBy(*keys).agg(in_order.alias("scores"))
