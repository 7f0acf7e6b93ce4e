"""Long-format data: one row per item and timestamp, for series of any length.

A *reading* is the latest row for an item and timestamp. These functions take the `OrderedGroups` returned by
`build_item_timelines`, so a heavily skewed item is processed in segments rather than by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from castgauge.functions import baselines, calendar
from castgauge.functions.names import column
from castgauge.functions.numbers import defined, is_finite, integer_divide
from castgauge.operators.joins import lookup_join
from castgauge.operators.logs import standing
from castgauge.operators.ordered import (
    OrderedGroups,
    split_skewed_groups,
    cumulative_window,
)
from castgauge.session import get_parallelism
from castgauge.sources.storage import materialize

ITEM_KEY = ["dataset_id", "item_id"]
READING_KEY = [*ITEM_KEY, "ts"]
HAS_KEY = "item_id IS NOT NULL AND ts IS NOT NULL"

# A dataset whose modal step is in this range of days is treated as monthly and uses a calendar-month grid.
_MONTH_DAYS = (28, 31)
_GRID_CHUNK_SIZE = 10_000


def build_item_timelines(observations: DataFrame) -> OrderedGroups:
    """Deduplicate an observation log into readings, grouped by item and ordered by timestamp."""
    non_skewed, skewed = split_skewed_groups(
        observations.filter(HAS_KEY), ITEM_KEY, "ts"
    )
    # Repartition non-skewed items by key so that deduplication and downstream windows share a single shuffle.
    non_skewed = standing(non_skewed.repartition(*ITEM_KEY), READING_KEY, "obs_id")
    if skewed is not None:
        skewed = materialize(standing(skewed, READING_KEY, "obs_id"), "oversized-items")
    return OrderedGroups(non_skewed, skewed, ITEM_KEY, "ts")


def forward_fill_target(
    timelines: OrderedGroups, target: str, lookback: int = 0
) -> OrderedGroups:
    """Add `known` (the target with NaN as null), `carried` (`known` forward-filled) and `y` (`carried`, or 0 if null).

    Downstream windows can look back `lookback` readings, and also see any earlier positive or negative infinity.
    """
    known = col("known")
    value_class = when(is_finite(known), 0.0).otherwise(known)
    timelines = timelines.with_columns(
        known=defined(column(target).cast("double"))
    ).with_history(lookback + 1, value_class)
    filled = timelines.with_windowed(
        lambda window: {
            "carried": last(known, ignorenulls=True).over(cumulative_window(window))
        }
    )
    return filled.with_columns(y=coalesce("carried", lit(0.0)))


def impute(timelines: OrderedGroups, target: str) -> DataFrame:
    """Return the readings with a `was_missing` flag and two forward-filled versions of the target.

    Leading nulls become 0 in `<target>_zero` and the first non-null value (0 if none) in `<target>_backfilled`.
    """
    first_known = min_by("known", when(isnotnull("known"), col("ts")))
    filled = (
        forward_fill_target(timelines, target)
        .with_totals(first_known=first_known)
        .to_frame()
    )
    return filled.withColumns(
        {
            "was_missing": isnull("known"),
            f"{target}_zero": col("y"),
            f"{target}_backfilled": coalesce("carried", "first_known", lit(0.0)),
        }
    )


def to_series(
    timelines: OrderedGroups, dynamic: Sequence[str], static: Sequence[str]
) -> DataFrame:
    """Collect the readings into a series table with one row per item.

    Numeric dynamic columns are cast to double. Static values are taken from the earliest reading.
    """
    schema = timelines.whole.schema

    def normalize_column(name: str) -> Column:
        is_numeric = isinstance(schema[name].dataType, NumericType)
        return (
            defined(column(name).cast("double")) if is_numeric else column(name)
        ).alias(name)

    points = col("points")
    return timelines.to_lists(
        struct("ts", *map(normalize_column, dynamic), *map(column, static)), "points"
    ).select(
        "dataset_id",
        col("item_id").alias("series_id"),
        points["ts"].alias("timestamps"),
        *(points[name].alias(name) for name in dynamic),
        *(points[0][name].alias(name) for name in static),
    )


def with_previous_time(timelines: OrderedGroups) -> OrderedGroups:
    """Add `previous_ts`, the timestamp of the item's previous reading."""
    return timelines.with_history(1).with_windowed(
        lambda window: {"previous_ts": lag("ts").over(window)}
    )


def compute_modal_steps(readings: DataFrame) -> DataFrame:
    """Return each dataset's most frequent `step` from `previous_ts` to `ts`, choosing the smallest on ties.

    `n_modal` counts the occurrences of that step, and `n_gaps` counts all intervals between consecutive readings.
    """
    counts = (
        readings.filter("previous_ts IS NOT NULL")
        .groupBy("dataset_id", expr("ts - previous_ts AS step"))
        .count()
    )
    return counts.groupBy("dataset_id").agg(
        F.min(struct(-col("count"), "step"))["step"].alias("step"),
        F.max("count").alias("n_modal"),
        F.sum("count").alias("n_gaps"),
    )


def regularise(timelines: OrderedGroups, target: str) -> DataFrame:
    """Return the readings plus an `added` row with a null target for each missing timestamp in the item's grid.

    The grid starts at the item's first reading and advances by the dataset's modal step. Missing timestamps are
    generated between consecutive readings, which avoids building the full grid and joining it back.
    """
    spans = with_previous_time(timelines.with_totals(first_ts=F.min("ts"))).to_frame()
    spans = materialize(
        spans.select(*READING_KEY, "previous_ts", "first_ts", column(target)), "spans"
    )
    with_steps = lookup_join(
        spans,
        materialize(compute_modal_steps(spans), "steps"),
        ["dataset_id"],
        ["item_id", "ts"],
    )

    readings = spans.select(
        *READING_KEY, defined(column(target)).alias(target), lit(False).alias("added")
    )
    missing_rows = _generate_missing_timestamps(with_steps).withColumn(
        "added", lit(True)
    )
    return readings.unionByName(missing_rows, allowMissingColumns=True)


def _generate_missing_timestamps(spans: DataFrame) -> DataFrame:
    """Generate the timestamps strictly between `previous_ts` and `ts` on the grid defined by `first_ts` and `step`."""
    first_ts = col("first_ts")
    step = col("step")
    is_monthly = step.between(
        *(calendar.seconds_to_interval(days * calendar.DAY) for days in _MONTH_DAYS)
    )

    def to_grid_index(timestamp: Column) -> Column:
        """Return the grid index of the timestamp's month if monthly, else of the last step at or before it."""
        months = calendar.month_number(timestamp) - calendar.month_number(first_ts)
        return when(is_monthly, months).otherwise(
            integer_divide(timestamp - first_ts, step)
        )

    bounds = {
        "from_index": to_grid_index(col("previous_ts"))
        + when(is_monthly, 0).otherwise(1),
        "to_index": to_grid_index(col("ts") - expr("INTERVAL 1 MICROSECOND")),
    }
    gaps = spans.withColumns(bounds).filter("from_index <= to_index")

    # Split long gaps into chunks and repartition, so that no single task has to generate an entire gap.
    start = col("start")
    chunks = gaps.withColumn("start", explode(sequence(*bounds, lit(_GRID_CHUNK_SIZE))))
    chunks = chunks.repartition(get_parallelism(spans.sparkSession), *ITEM_KEY, "start")
    points = chunks.withColumn(
        "index",
        explode(sequence(start, least("to_index", start + _GRID_CHUNK_SIZE - 1))),
    )
    ts = when(is_monthly, calendar.add_months(first_ts, col("index"))).otherwise(
        first_ts + step * col("index")
    )
    return (
        points.withColumn("time", ts)
        .filter("previous_ts < time AND time < ts")
        .selectExpr(*ITEM_KEY, "time AS ts")
    )


def seasonal_backtest(
    timelines: OrderedGroups,
    target: str,
    horizon: int,
    seasonality: int,
    num_windows: int,
) -> DataFrame:
    """Return seasonal naive forecasts, actuals and error scales for consecutive windows at the end of each item.

    Only an item's most recent readings are collected; earlier history contributes only to the error scale, the mean
    absolute seasonal difference.
    """
    holdout_sizes = [
        (num_windows - window_idx) * horizon for window_idx in range(num_windows)
    ]
    readings = (
        forward_fill_target(timelines, target, seasonality)
        .with_windowed(
            lambda window: {"season_ago": lag("known", seasonality).over(window)}
        )
        .with_position("position")
        .with_totals(length=count("*"))
        .to_frame()
    )
    offset_from_end = col("length") - col("position")
    abs_seasonal_diff = defined(F.abs(col("known") - col("season_ago")))
    recent_reading = when(
        offset_from_end <= holdout_sizes[0] + seasonality, struct("ts", "known", "y")
    )
    items = readings.groupBy(*ITEM_KEY).agg(
        sort_array(collect_list(recent_reading)).alias("recent"),
        array(
            *(
                avg(when(offset_from_end > size, abs_seasonal_diff))
                for size in holdout_sizes
            )
        ).alias("scales"),
    )
    cutoff = F.size("recent") - lit(holdout_sizes)[col("window_idx")]
    windows = items.select(
        "*", posexplode("scales").alias("window_idx", "abs_scale")
    ).filter(cutoff > 0)
    return windows.select(
        *ITEM_KEY,
        "window_idx",
        "abs_scale",
        F.slice("recent.known", cutoff + 1, horizon).alias("actual"),
        baselines.seasonal_naive(
            F.slice("recent.y", 1, cutoff), seasonality, horizon
        ).alias("forecast"),
    )
