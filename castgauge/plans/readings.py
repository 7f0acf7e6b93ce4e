"""Jobs that convert, impute, profile, featurise and backtest the long-format `observations` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from castgauge.functions import calendar, frequency
from castgauge.functions.metrics import MAE, MASE, WAPE
from castgauge.functions.names import column
from castgauge.functions.numbers import defined
from castgauge.functions.text import first_matching_name, texts
from castgauge.operators import features, timelines
from castgauge.operators.detection import detect_layout, assign_row_keys, long_to_series
from castgauge.operators.ordered import OrderedGroups
from castgauge.operators.scoring import compute_pooled_scores
from castgauge.operators.series import SeriesProfile, validate_series_schema
from castgauge.operators.timelines import HAS_KEY, READING_KEY
from castgauge.session import run_concurrently
from castgauge.sources.files import read_by_extension
from castgauge.sources.storage import Output
from castgauge.sources.tables import (
    read_parquet,
    read_table,
    require_columns,
    table_path,
)

DEFAULT_LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 21, 28)

_PERCENTILES = (10, 50, 90)
_PERCENTILE_ACCURACY = 1000


def _load_timelines(spark: SparkSession, data_dir: str, *columns: str) -> OrderedGroups:
    observations = read_table(spark, data_dir, "observations")
    require_columns(observations, columns, "Table observations")
    return timelines.build_item_timelines(
        observations.select("obs_id", *READING_KEY, *map(column, columns))
    )


def convert_long_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    id_column: str = "item_id",
    time_column: str = "ts",
    static_columns: Sequence[str] = ("region", "capacity"),
    ignored_columns: Sequence[str] = ("arrived_at",),
) -> DataFrame:
    """Convert long-format observations to a series table with one row per item and dynamic columns as arrays.

    Writes the result as `series`, so the output directory can be used as a data directory. Also reports
    `rows_without_id_or_time` and the `irregular_series` that fail validation.
    """
    output = Output(spark, output_dir, "convert_long_dataset")
    observations = read_parquet(spark, table_path(data_dir, "observations"))
    required_columns = ["obs_id", "dataset_id", id_column, time_column, *static_columns]
    require_columns(observations, required_columns, "Table observations")
    dynamic_columns = [
        c
        for c in observations.columns
        if c not in (*required_columns, *ignored_columns, *READING_KEY)
    ]
    keyed = observations.withColumns(
        {
            "item_id": column(id_column).cast("string"),
            "ts": column(time_column).try_cast("timestamp_ntz"),
        }
    )

    def write_series() -> DataFrame:
        converted = timelines.to_series(
            timelines.build_item_timelines(keyed), dynamic_columns, static_columns
        )
        written = output.write("series", validate_series_schema(converted))
        output.report("irregular_series", SeriesProfile.of(written).problems())
        return written

    invalid_rows = keyed.filter(~expr(HAS_KEY))
    series, _ = run_concurrently(
        spark,
        write_series,
        lambda: output.report("rows_without_id_or_time", invalid_rows),
    )
    return series


def convert_long_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_name: str = "meter_export.parquet",
    order_column: str | None = "line_id",
    dataset_id: int = 0,
    id_column: str | None = None,
    time_column: str | None = None,
    targets: Sequence[str] | None = None,
    static_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert a long-format CSV, TSV, JSON or Parquet table of any size to series, detecting unspecified columns.

    Reads `file_name` from `data_dir`. Rows are ordered by `order_column` if it exists, otherwise by file order.
    Returns one row per series and target. Writes `series` (one row per series), `detected_columns`,
    `rows_without_id_or_time` and `irregular_series`, where duplicate timestamps are reported as unordered.
    """
    output = Output(spark, output_dir, "convert_long_table")
    path = f"{data_dir}/{file_name}"
    df = read_by_extension(spark, path)
    order_column = order_column if order_column in df.columns else None
    layout = detect_layout(
        df, id_column, time_column, static_columns, targets, order_column
    )
    # Read ids as strings to preserve leading zeros: 007 must not become 7.
    fields = [
        StructField(f.name, StringType()) if f.name == layout.id_column else f
        for f in df.schema
    ]
    df = read_by_extension(spark, path, StructType(fields))

    def write_series() -> DataFrame:
        written = output.write(
            "series", long_to_series(df, layout, dataset_id, order_column)
        )
        output.report("irregular_series", SeriesProfile.of(written).problems())
        return written

    reason = first_matching_name(
        {"no id": isnull("series_id"), "no time": isnull("ts")}
    )
    invalid_rows = (
        assign_row_keys(df, layout, order_column)
        .select(reason.alias("reason"), "row")
        .dropna(subset="reason")
    )
    detected_columns = spark.range(1, numPartitions=1).select(
        lit(layout.id_column).cast("string").alias("id_column"),
        lit(layout.time_column).alias("time_column"),
        texts(layout.targets).alias("targets"),
    )
    series, *_ = run_concurrently(
        spark,
        write_series,
        lambda: output.report("rows_without_id_or_time", invalid_rows),
        lambda: output.write("detected_columns", detected_columns),
    )
    by_target = series.unpivot(
        ["series_id", "timestamps"],
        list(map(column, layout.targets)),
        "_name",
        "_values",
    )
    return by_target.selectExpr(
        "series_id", "_name AS target_name", "timestamps", "_values AS target"
    )


def infer_modal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's resampling frequency (e.g. 15min or W) from its most common time step, tolerating gaps."""
    steps = timelines.compute_modal_steps(
        timelines.with_previous_time(_load_timelines(spark, data_dir)).to_frame()
    )
    seconds = calendar.interval_to_seconds(col("step"))
    unit = frequency.resampling_unit(seconds)
    multiple = nullif(frequency.resampling_count(seconds, unit), lit(1))
    return steps.select(
        "dataset_id",
        seconds.cast("double").alias("step_seconds"),
        "n_modal",
        "n_gaps",
        concat_ws("", multiple, unit).alias("frequency"),
    )


def regularise_observations(
    spark: SparkSession, data_dir: str, *, target: str = "demand"
) -> DataFrame:
    """Reindex observations onto a regular time grid, inserting null rows for missing timestamps."""
    return timelines.regularise(_load_timelines(spark, data_dir, target), target)


def impute_series(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "demand",
    text_columns: Sequence[str] = ("holiday",),
    missing_text: str = features.MISSING_TEXT,
) -> DataFrame:
    """Impute missing values for modelling: forward-fill, then zero-fill or backfill any leading gap."""
    return timelines.impute(
        _load_timelines(spark, data_dir, target, *text_columns), target
    ).select(
        *READING_KEY,
        "was_missing",
        column(f"{target}_zero"),
        column(f"{target}_backfilled"),
        *(
            coalesce(column(name), lit(missing_text)).alias(name)
            for name in text_columns
        ),
    )


def build_lag_calendar_features(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "demand",
    seasonality: int = 7,
    lags: Sequence[int] = DEFAULT_LAGS,
    known_covariates: Sequence[str] = ("price",),
    static_columns: Sequence[str] = ("region",),
) -> DataFrame:
    """Build the training table for regression forecasters: lags, calendar fields, known covariates, static values."""
    item_timelines = _load_timelines(
        spark, data_dir, target, *known_covariates, *static_columns
    )
    return features.build_training_table(
        item_timelines, target, seasonality, lags, known_covariates, static_columns
    )


def smoothing_features(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "demand",
    seasonality: int = 7,
    weight: float = 0.9,
) -> DataFrame:
    """Add a seasonal rolling mean and an exponentially weighted mean of each item's earlier values."""
    return features.build_smoothing_features(
        _load_timelines(spark, data_dir, target), target, seasonality, weight
    )


def difference_standardise(
    spark: SparkSession, data_dir: str, *, target: str = "demand", seasonality: int = 7
) -> DataFrame:
    """Build targets for a global model by differencing each item at lag 1 and the seasonal lag and standardising it."""
    if seasonality < 2:
        raise ValueError("A seasonal difference needs a seasonality of at least 2")
    renames = {
        "first": "diff_1",
        "seasonal": f"diff_{seasonality}",
        "both": f"diff_1_{seasonality}",
    }
    return features.build_difference_features(
        _load_timelines(spark, data_dir, target), target, seasonality
    ).withColumnsRenamed(renames)


def long_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = "demand",
    horizon: int = 7,
    seasonality: int = 7,
    num_windows: int = 2,
) -> DataFrame:
    """Backtest the seasonal naive forecast per dataset in long format, for series too long to fit in one row."""
    scored = timelines.seasonal_backtest(
        _load_timelines(spark, data_dir, target),
        target,
        horizon,
        seasonality,
        num_windows,
    )
    return compute_pooled_scores(
        scored,
        ["dataset_id", "window_idx"],
        {"mae": MAE(), "wape": WAPE(), "mase": MASE()},
    )


def approx_dataset_profile(
    spark: SparkSession, data_dir: str, *, target: str = "demand"
) -> DataFrame:
    """Profile each dataset's raw rows in one pass, using sketches for distinct items, timestamps and percentiles.

    Distinct counts have a standard error of about 2%, and percentiles are within 0.1% by rank.
    """

    def approx_count_distinct(name: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(when(isnotnull(name), xxhash64(name)))
        )

    by_dataset = read_table(spark, data_dir, "observations").groupBy("dataset_id")
    value = defined(column(target))
    profile = by_dataset.agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_missing"),
        approx_count_distinct("item_id").alias("n_items"),
        approx_count_distinct("ts").alias("n_times"),
        percentile_approx(
            value, [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
        ).alias("spread"),
    )
    percentiles = {
        f"{target}_p{percent}": col("spread")[index]
        for index, percent in enumerate(_PERCENTILES)
    }
    return profile.withColumns(percentiles).drop("spread")
