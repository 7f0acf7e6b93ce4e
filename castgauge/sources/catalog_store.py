"""The catalog's metadata tables: metrics, model runs, downloads and storage usage.

Updates are ordered by struct(log_id, tick). A log row has its own id and a null tick. A job's update uses the table's
highest log id with a tick, so it sorts after all existing updates and before any later log rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    create_map,
    explode,
    isnotnull,
    lit,
    localtimestamp,
    struct,
    when,
    zeroifnull,
)

from castgauge.functions.metrics import STANDARD_METRICS
from castgauge.functions.numbers import defined, is_finite
from castgauge.session import run_concurrently
from castgauge.sources.commits import SEQUENCE, CommitFolder, MergeRules, UpsertTable
from castgauge.sources.schemas import TABLES
from castgauge.version import VERSION

METRIC_KEY = [
    "dataset_id",
    "model_name",
    "metric_name",
    "prediction_length",
    "context_window",
    "dataset_split",
]
METRIC_RULES = MergeRules(
    key=METRIC_KEY,
    latest=["metric_value", "computed_by", "created_at"],
    latest_non_null=["source_file", "notes"],
)
RUN_RULES = MergeRules(
    key=["dataset_id", "model_name"],
    latest=[
        "training_time_s",
        "inference_time_s",
        "num_forecasts",
        "lib_version",
        "ran_at",
    ],
    earliest=["trained_on_this"],
)
DOWNLOAD_DETAILS = [
    "download_url",
    "url_type",
    "local_path",
    "file_size_bytes",
    "error_message",
]
DOWNLOAD_RULES = MergeRules(
    key=["dataset_id"],
    latest=["status"],
    latest_non_null=[
        "last_status",
        *DOWNLOAD_DETAILS,
        "logged_at",
        "storage_path",
        "stored_bytes",
        "has_loader",
    ],
)


def _make_sequence(
    log_id: Column | int | None, tick: Column | int | None = None
) -> Column:
    return struct(
        lit(log_id).cast("bigint").alias("log_id"),
        lit(tick).cast("bigint").alias("tick"),
    )


def next_sequence(table: UpsertTable) -> Column:
    """Return a sequence value that orders a job's updates after all existing records in the table."""
    log_id, tick = table.last_sequence() or (None, None)
    return _make_sequence(log_id, (tick or 0) + 1)


def _utc_now() -> Column:
    return convert_timezone(None, lit("UTC"), localtimestamp())


def _add_missing_columns(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in schema.items()
            if name not in df.columns
        }
    )


def _build_download_updates(statuses: DataFrame, sequence: Column) -> DataFrame:
    succeeded = col("status") == "success"
    return _add_missing_columns(
        statuses, {**TABLES["download_log"], "has_loader": "boolean"}
    ).withColumns(
        {
            SEQUENCE: sequence,
            "last_status": col("status"),
            "storage_path": when(succeeded, col("local_path")),
            "stored_bytes": when(succeeded, col("file_size_bytes")),
        }
    )


def merge_download_records(download_log: DataFrame) -> DataFrame:
    """Merge a download log into one record per dataset without using the store, for read-only jobs."""
    return DOWNLOAD_RULES.apply(_build_download_updates(download_log, col("log_id")))


def _build_metric_updates(summaries: DataFrame) -> DataFrame:
    """Unpivot each summary into one update per standard metric with a finite value."""
    metric_names = [
        name for name in STANDARD_METRICS if name.lower() in summaries.columns
    ]
    metric_map = create_map(
        *(expr for name in metric_names for expr in (lit(name), col(name.lower())))
    )
    updates = summaries.select(
        "*", explode(metric_map).alias("metric_name", "metric_value")
    )
    return updates.filter(
        isnotnull("dataset_id") & is_finite("metric_value")
    ).withColumns(
        {
            "prediction_length": col("horizon").try_cast("int"),
            "dataset_split": lit("test"),
            "source_file": col("dataset_path"),
            "computed_by": lit("evaluator"),
            "created_at": col("ran_at"),
        }
    )


def _build_run_updates(summaries: DataFrame, sequence: Column) -> DataFrame:
    return _add_missing_columns(
        summaries.filter("dataset_id IS NOT NULL"), TABLES["summaries"]
    ).withColumns(
        {
            SEQUENCE: sequence,
            "training_time_s": defined("training_time_s"),
            "inference_time_s": defined("inference_time_s"),
            "trained_on_this": coalesce("trained_on_this_dataset", lit(False)),
        }
    )


class CatalogStore:
    """The catalog's metadata tables under one directory. Every method is safe to retry after an interruption."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.metrics = UpsertTable(spark, f"{folder}/metrics", METRIC_RULES)
        self.model_runs = UpsertTable(spark, f"{folder}/model_runs", RUN_RULES)
        self.downloads = UpsertTable(spark, f"{folder}/downloads", DOWNLOAD_RULES)
        self.usage = CommitFolder(spark, f"{folder}/storage_usage")

    def apply_metric_log(self, batch: DataFrame) -> None:
        """Upsert a batch of metric log rows."""
        self._merge_metrics(
            batch.withColumn("metric_value", defined("metric_value")),
            _make_sequence(col("write_id")),
        )

    def write_metrics(self, updates: DataFrame) -> DataFrame:
        """Upsert and return a job's metric values, at most one per key. Omitted columns default to null."""
        return self._merge_metrics(
            updates.withColumn("created_at", _utc_now()), next_sequence(self.metrics)
        )

    def record_runs(self, summaries: DataFrame) -> None:
        """Upsert a model run for each summary with a non-null `dataset_id`."""
        self.model_runs.merge(
            _build_run_updates(summaries, _make_sequence(col("summary_id")))
        )

    def publish(self, summaries: DataFrame) -> None:
        """Upsert the summaries' finite metrics, ordered by `summary_id` after logged updates, and record their runs."""
        log_id, _ = self.metrics.last_sequence() or (None, None)
        run_concurrently(
            self.spark,
            lambda: self._merge_metrics(
                _build_metric_updates(summaries),
                _make_sequence(log_id, col("summary_id")),
            ),
            lambda: self.record_runs(summaries),
        )

    def record_scores(self, scores: DataFrame, model_name: str) -> None:
        """Upsert the finite metrics and run records of a newly scored model.

        `scores` must have `dataset_id`, `dataset_path`, `horizon`, `n_series` and metric columns. Rows with the same
        key are deduplicated, keeping the one whose `dataset_path` sorts last.
        """

        def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
            last_row = F.max(struct("dataset_path", struct("*").alias("row"))).alias(
                "last"
            )
            return df.groupBy(*keys).agg(last_row).select("last.row.*")

        summaries = scores.withColumns(
            {
                "model_name": lit(model_name),
                "num_forecasts": col("n_series"),
                "lib_version": lit(VERSION),
                "ran_at": _utc_now(),
            }
        )
        metrics = deduplicate(
            _build_metric_updates(summaries),
            "dataset_id",
            "metric_name",
            "prediction_length",
        )
        runs = deduplicate(summaries, "dataset_id")
        run_concurrently(
            self.spark,
            lambda: self.write_metrics(metrics),
            lambda: self.model_runs.merge(
                _build_run_updates(runs, next_sequence(self.model_runs))
            ),
        )

    def apply_download_log(self, batch: DataFrame) -> None:
        """Upsert a batch of download log rows."""
        self.downloads.merge(
            _build_download_updates(batch, _make_sequence(col("log_id")))
        )

    def record_statuses(self, statuses: DataFrame) -> None:
        """Upsert a job's status updates, one per dataset. Omitted columns keep their current values."""
        self.downloads.merge(
            _build_download_updates(
                statuses.withColumn("logged_at", _utc_now()),
                next_sequence(self.downloads),
            )
        )

    def reset_failed(self) -> None:
        """Reset failed downloads to pending. Each reset is sequenced right after its failure, so later updates win."""
        failure_seq = col(SEQUENCE)
        failed = self.downloads.records().filter("status = 'failed'")
        resets = failed.select("dataset_id", SEQUENCE, lit("pending").alias("status"))
        updates = _build_download_updates(
            resets,
            _make_sequence(failure_seq["log_id"], zeroifnull(failure_seq["tick"]) + 1),
        )
        self.downloads.merge(
            updates.withColumn("last_status", lit(None).cast("string"))
        )

    def update_usage(self) -> None:
        """Store the total `used_bytes`, recomputed from the download records to avoid double counting."""
        self.usage.replace(
            self.downloads.read().agg(
                zeroifnull(F.sum("stored_bytes")).alias("used_bytes")
            )
        )

    def _merge_metrics(self, updates: DataFrame, sequence: Column) -> DataFrame:
        return self.metrics.merge(
            _add_missing_columns(updates, TABLES["metric_log"]).withColumn(
                SEQUENCE, sequence
            )
        )
