"""Jobs that validate, profile and reshape the series table."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, count, lit, size

from castgauge.functions import arrays, calendar, frequency
from castgauge.operators import series as series_ops
from castgauge.operators.series import SERIES_KEY, SeriesProfile, read_series
from castgauge.operators.windows import DEFAULT_TARGETS
from castgauge.session import run_concurrently
from castgauge.sources.commits import CommitFolder
from castgauge.sources.storage import Output


class Resolution(NamedTuple):
    """A downsampling resolution: its period labelling function and forecast horizon."""

    label_of: Callable[[Column], Column]
    horizon: int


RESOLUTIONS = {
    "weekly": Resolution(calendar.week_end, 52),
    "monthly": Resolution(calendar.month_end, 12),
}


def validate_series(
    spark: SparkSession, data_dir: str, *, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return every series that violates the dataset format, with the failed rule and the number of affected rows."""
    return SeriesProfile.of(read_series(spark, data_dir, required_columns)).problems()


def infer_series_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each valid series' frequency, and the step length, seasonal period and class that models derive from it."""
    defaults = frequency.model_defaults(col("unit"), col("multiple"))
    inferred = series_ops.infer_series_frequencies(
        read_series(spark, data_dir)
    ).withColumns(defaults)
    return inferred.select(*SERIES_KEY, "unit", "multiple", *defaults, "sets_dataset")


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint per dataset, so that results can be traced to their exact input data."""
    return SeriesProfile.of(
        read_series(spark, data_dir), check_frequency=False
    ).fingerprints()


def series_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid series into long format, with one row per timestamp."""
    return series_ops.to_long(
        series_ops.filter_valid_series(read_series(spark, data_dir))
    )


def univariate_expand(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] | str = DEFAULT_TARGETS,
    target_name: str = "target"
) -> DataFrame:
    """Split each valid series into one univariate series per selected column; "__ALL__" selects all numeric columns."""
    return series_ops.expand_univariate(
        series_ops.filter_valid_series(read_series(spark, data_dir)),
        columns,
        target_name,
    )


def resample_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "demand"
) -> DataFrame:
    """Downsample daily and sub-daily series to datasets of weekly and monthly means.

    A resampled series is kept if it spans at least two horizons. Writes one table per resolution, skipping any that
    an earlier run committed to the same directory, and lists the completed datasets in `derived_datasets`.
    """
    output = Output(spark, output_dir, "resample_datasets")
    min_step = array_min(arrays.lagged_differences(col("timestamps"), 1))
    valid_series = series_ops.filter_valid_series(
        read_series(spark, data_dir, [target])
    )

    def resample(name: str, resolution: Resolution) -> DataFrame:
        table = CommitFolder(spark, output.path(name))
        if not table.exists():
            has_min_length = size("timestamps") >= 2 * resolution.horizon
            eligible = valid_series.filter(
                has_min_length
                & (min_step <= calendar.seconds_to_interval(calendar.DAY))
            )
            table.replace(
                series_ops.resample(eligible, target, resolution.label_of).filter(
                    has_min_length
                )
            )
        return table.read().select(
            *SERIES_KEY, lit(name).alias("resolution"), "timestamps", "target"
        )

    tables = run_concurrently(
        spark,
        *(
            partial(resample, name, resolution)
            for name, resolution in RESOLUTIONS.items()
        )
    )
    resampled = reduce(DataFrame.unionByName, tables)
    series_counts = resampled.groupBy("dataset_id", "resolution").agg(
        count("*").alias("n_series")
    )
    CommitFolder(spark, output.path("derived_datasets")).replace(
        series_counts.withColumn("status", lit("success"))
    )
    return resampled
