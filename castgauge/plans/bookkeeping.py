"""Jobs that incrementally update the catalog store at `output_dir`.

Each job reads the log in `data_dir` as one batch and upserts it into the store. Batches may overlap, be replayed or
arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castgauge.functions.numbers import defined
from castgauge.operators.catalog import matches_dataset
from castgauge.operators.joins import lookup_join
from castgauge.operators.logs import standing
from castgauge.sources.catalog_store import DOWNLOAD_DETAILS, METRIC_KEY, CatalogStore
from castgauge.sources.storage import Output
from castgauge.sources.tables import read_table

_METRIC_FIELDS = [*METRIC_KEY, "metric_value", "source_file", "computed_by", "notes"]


def upsert_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the metric log into the metric store. Updates that omit the source or notes keep the existing values."""
    store = CatalogStore(spark, Output(spark, output_dir, "upsert_metrics").folder)
    store.apply_metric_log(read_table(spark, data_dir, "metric_log"))
    return store.metrics.read().select(*_METRIC_FIELDS, "created_at")


def publish_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the metric log, then upsert the summaries as metric rows and model runs. Return all metrics."""
    store = CatalogStore(spark, Output(spark, output_dir, "publish_summaries").folder)
    store.apply_metric_log(read_table(spark, data_dir, "metric_log"))
    store.publish(read_table(spark, data_dir, "summaries"))
    return store.metrics.read().select(*_METRIC_FIELDS)


def upsert_model_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one run per dataset and model, keeping the latest timings and the first recorded training flag."""
    store = CatalogStore(spark, Output(spark, output_dir, "upsert_model_runs").folder)
    store.record_runs(read_table(spark, data_dir, "summaries"))
    return store.model_runs.read()


def merge_download_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge partial status updates into one record per dataset, and reset failed downloads to pending.

    The store also tracks each dataset's storage path from its latest successful download, and the total bytes used.
    """
    store = CatalogStore(
        spark, Output(spark, output_dir, "merge_download_status").folder
    )
    store.apply_download_log(read_table(spark, data_dir, "download_log"))
    store.reset_failed()
    store.update_usage()
    return store.downloads.read().select(
        "dataset_id", "last_status", "status", *DOWNLOAD_DETAILS, "logged_at"
    )


def lookup_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: int | str | None = None,
    model_pattern: str | None = "alder%",
    metric_name: str | None = "MASE",
) -> DataFrame:
    """Look up the latest metric values, joined with each dataset's catalog metadata.

    `dataset` is an id or a unified id, and `model_pattern` is a case-insensitive LIKE pattern. Pass None to disable a
    filter. If `metric_name` is None, the result also includes that column.
    """
    metadata_cols = ["unified_id", "title", "source_name", "temporal_resolution"]
    metric_log = read_table(spark, data_dir, "metric_log")
    datasets = read_table(spark, data_dir, "datasets")
    if model_pattern is not None:
        metric_log = metric_log.filter(col("model_name").ilike(model_pattern))
    if metric_name is not None:
        metric_log = metric_log.filter(col("metric_name") == metric_name)
    latest = standing(metric_log, METRIC_KEY, "write_id")
    enriched = lookup_join(
        latest,
        datasets.select("dataset_id", *metadata_cols),
        ["dataset_id"],
        METRIC_KEY,
        "left",
        metric_log,
    )
    if dataset is not None:
        enriched = enriched.filter(matches_dataset(dataset))
    key_cols = [
        name for name in METRIC_KEY if name != "metric_name" or metric_name is None
    ]
    return enriched.select(
        *key_cols, defined("metric_value").alias("metric_value"), *metadata_cols
    )
