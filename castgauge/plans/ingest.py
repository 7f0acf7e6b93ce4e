"""Jobs that ingest downloaded files as time series datasets.

Each job reads from `folder` if given, or from the `raw_files` of its kind, and never modifies the source files. Under
`output_dir` it writes `<kind>/series`, with one Parquet directory per dataset (per file for wide files) that a task can
reference as its dataset, and a commit log `<kind>/files` with each file's status and any error message. This log is
written last, and later runs skip the files recorded in it.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, size, when

from castgauge.operators import array_files, file_series
from castgauge.operators.file_series import FILE_KEY
from castgauge.operators.holdout import (
    HOLDOUT_RESULT_COLUMNS,
    HOLDOUT_METRICS,
    compute_holdout_scores,
    with_outcome,
)
from castgauge.operators.summaries import BASELINE
from castgauge.sources import files as file_source
from castgauge.sources.catalog_store import CatalogStore
from castgauge.sources.commits import CommitFolder
from castgauge.sources.storage import Output, materialize

log = logging.getLogger(__name__)

_SERIES_COLUMNS = ["file_id", "series_id", "timestamps", "target"]


class _Ingest:
    """Pipeline steps shared by the ingest jobs."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        kind: str,
        folder_per: str = "dataset_id",
    ):
        output = Output(spark, output_dir, f"ingest_{kind}")
        self.spark = spark
        self.kind = kind
        self.store = CatalogStore(spark, output.folder)
        self.ledger = CommitFolder(spark, output.path(f"{kind}/files"))
        self.series = CommitFolder(
            spark, output.path(f"{kind}/series"), folder_per, staged=True
        )

    def pending(self, data_dir: str, folder: str | None) -> DataFrame:
        """Return the files that no previous run has finished processing."""
        return self.ledger.unseen(
            file_source.load_files(self.spark, data_dir, self.kind, folder), "file_id"
        )

    def convert(
        self, files: DataFrame, to_series: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Convert the files to series, append those not yet stored, and return the materialized files."""
        files = materialize(files, f"{self.kind}-files")
        self.series.append_unseen(to_series(files), "file_id")
        return files

    def score(self, files: DataFrame) -> DataFrame:
        """Score the baseline on each file's stored series, upsert the metrics and runs, and return the outcomes."""
        files = files.select(*FILE_KEY, "path", "problem", "horizon", "seasonality")
        series = self.series.read().select("file_id", "target").join(files, "file_id")
        sizes = series.groupBy("file_id").agg(
            count("*").alias("n_stored"), F.sum(size("target")).alias("n_points")
        )
        file_stats = sizes.join(
            compute_holdout_scores(series, "target", "file_id"), "file_id", "left"
        )
        outcomes = with_outcome(
            files.join(file_stats, "file_id", "left"),
            col("problem"),
            ["n_stored", "n_points", *HOLDOUT_RESULT_COLUMNS],
        )
        outcomes = materialize(outcomes.drop("problem"), "outcomes")
        scored_files = outcomes.filter("status = 'success'").withColumnRenamed(
            "path", "dataset_path"
        )
        self.store.record_scores(scored_files, BASELINE)
        return outcomes

    def finish(self, outcomes: DataFrame) -> None:
        """Mark the files as processed in the commit log and warn if any failed."""
        observation = Observation()
        self.ledger.append(
            outcomes.observe(observation, count("error_message").alias("files"))
        )
        if n_failed := observation.get["files"]:
            log.warning("%d files failed, see %s", n_failed, self.ledger.path)


def _with_settings(files: DataFrame, horizon: int, seasonality: int) -> DataFrame:
    return files.withColumns({"horizon": lit(horizon), "seasonality": lit(seasonality)})


def detect_file_columns(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Report whether each long-format file is readable, along with its detected ID, timestamp and target columns."""
    parsed = file_source.parse_tables(
        file_source.load_files(spark, data_dir, "long", folder)
    )
    return file_series.detect_long_layout(parsed).select(
        "file_id",
        isnull("problem").alias("readable"),
        file_source.row_count().cast("bigint").alias("n_rows"),
        "id_column",
        "timestamp_column",
        "target_columns",
    )


def ingest_long_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Ingest long-format CSV, TSV, JSON and JSON Lines files as one series per ID and numeric column."""
    ingest = _Ingest(spark, output_dir, "long")
    files = file_series.long_files(
        file_source.parse_tables(ingest.pending(data_dir, folder))
    )
    files = ingest.convert(files, file_series.long_series)
    status = when(isnull("problem"), "success").otherwise("failed")
    ingest.finish(
        files.select(
            *FILE_KEY,
            "path",
            col("problem").alias("error_message"),
            status.alias("status"),
        )
    )
    return ingest.series.read().select(
        "file_id", "series_id", "target_name", "timestamps", "target"
    )


def ingest_array_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Ingest files with array columns, resample their targets to each file's frequency, and score a baseline."""
    ingest = _Ingest(spark, output_dir, "arrays")
    files = array_files.prepare_target_files(
        file_source.parse_tables(ingest.pending(data_dir, folder))
    )
    ingest.finish(ingest.score(ingest.convert(files, array_files.regular_series)))
    return ingest.series.read().select(*_SERIES_COLUMNS)


def ingest_sequence_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    horizon: int = 12,
    seasonality: int = 1,
) -> DataFrame:
    """Ingest JSON Lines numeric sequences as series with synthetic IDs and daily timestamps, and score a baseline."""
    ingest = _Ingest(spark, output_dir, "sequences")
    files = _with_settings(
        file_source.parse_sequences(ingest.pending(data_dir, folder)),
        horizon,
        seasonality,
    )
    ingest.finish(ingest.score(ingest.convert(files, file_series.sequence_series)))
    return ingest.series.read().select(*_SERIES_COLUMNS)


def evaluate_wide_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    horizon: int = 12,
    seasonality: int = 1,
) -> DataFrame:
    """Ingest wide-format files (one column per series), score a baseline, and return one result row per file."""
    ingest = _Ingest(spark, output_dir, "wide", folder_per="file_id")
    files = file_series.detect_wide_layout(
        file_source.parse_tables(ingest.pending(data_dir, folder))
    )
    ingest.finish(
        ingest.score(
            ingest.convert(
                _with_settings(files, horizon, seasonality), file_series.wide_series
            )
        )
    )
    return ingest.ledger.read().selectExpr(
        "file_id",
        "status",
        "n_stored AS n_series",
        "n_points",
        "n_series AS n_scored",
        *HOLDOUT_METRICS,
    )


def align_file_variables(
    spark: SparkSession,
    data_dir: str,
    *,
    variable_type: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Align each array file's variables by timestamp in a wide table, optionally filtered to targets or covariates."""
    if variable_type not in (None, array_files.TARGET, array_files.COVARIATE):
        raise ValueError(f"Unknown variable type {variable_type!r}")
    parsed = file_source.parse_tables(
        file_source.load_files(spark, data_dir, "arrays", folder)
    )
    return array_files.align_variables(
        array_files.summarise_file_variables(parsed, variable_type)
    )
