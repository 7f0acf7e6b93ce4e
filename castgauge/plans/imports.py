"""Jobs that import definitions and results from `folder` if given, or from the `raw_files` of the matching kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from castgauge.functions.text import to_levels
from castgauge.loaders.benchmarks import read_definitions
from castgauge.operators import result_files
from castgauge.operators.ordered import with_position
from castgauge.session import run_concurrently
from castgauge.sources.catalog_store import CatalogStore
from castgauge.sources.commits import CommitFolder
from castgauge.sources.files import load_files, parse_tables, skipped_files
from castgauge.sources.storage import Output, materialize
from castgauge.sources.tables import read_table

_WINDOW_SETTINGS = ["horizon", "num_windows", "initial_cutoff", "window_step_size"]


def load_benchmark_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Read benchmark definitions from YAML, rename deprecated fields, apply defaults and validate each task.

    Returns one row per entry with its main settings or its validation error. Writes the valid entries with all
    fields as `tasks`, and reports `unreadable_files` and `outdated_field_names`.
    """
    output = Output(spark, output_dir, "load_benchmark_files")
    files, tasks = read_definitions(load_files(spark, data_dir, "benchmark", folder))
    is_valid = isnull("reason")
    deprecated_fields = tasks.select(
        "file_id", "position", explode("old_names").alias("old_name")
    )
    run_concurrently(
        spark,
        lambda: output.write(
            "tasks", tasks.filter(is_valid).drop("reason", "old_names")
        ),
        lambda: output.report("unreadable_files", skipped_files(files)),
        lambda: output.report("outdated_field_names", deprecated_fields),
    )
    return tasks.select(
        "file_id",
        "position",
        is_valid.alias("valid"),
        "reason",
        "dataset_config",
        *_WINDOW_SETTINGS,
        col("eval_metric.name").alias("eval_metric"),
        "quantile_levels",
    )


def collect_summary_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Merge CSV and JSON summary files with different schema versions into one typed table and return its main columns.

    Writes the table as `summaries`, numbered by file and row, so the output directory can be used as a leaderboard's
    `data_dir`. Also writes `skipped_files` and the `absent_columns` of the loaded files.
    """
    output = Output(spark, output_dir, "collect_summary_files")
    files = result_files.summary_files(
        parse_tables(load_files(spark, data_dir, "summaries", folder))
    )
    files = materialize(files, "summary-files")
    missing_columns = files.filter("problem IS NULL AND size(absent) > 0").select(
        "file_id", "path", "absent"
    )

    def write_summaries() -> DataFrame:
        rows = with_position(result_files.parse_summary_rows(files), ["file_id", "row"])
        return output.write(
            "summaries", rows.withColumnRenamed("position", "summary_id")
        )

    summaries, *_ = run_concurrently(
        spark,
        write_summaries,
        lambda: output.report("skipped_files", skipped_files(files)),
        lambda: output.report("absent_columns", missing_columns),
    )
    return summaries.select(
        "file_id",
        col("row").alias("position"),
        "model_name",
        "dataset_path",
        "dataset_config",
        *_WINDOW_SETTINGS,
        "target",
        "generate_univariate_targets_from",
        "static_columns",
        to_levels(col("quantile_levels")).alias("quantile_levels"),
        "test_error",
        "num_forecasts",
        "trained_on_this_dataset",
        "lib_version",
    )


def import_result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Extract metrics from third-party result tables, match each row to a catalog dataset by title, and upsert them.

    Metrics are written to the catalog store at `output_dir`; re-importing does not create duplicates. Reports
    `skipped_result_files` and `unmatched_names`.
    """
    output = Output(spark, output_dir, "import_result_files")
    datasets = read_table(spark, data_dir, "datasets")
    files = result_files.result_files(
        parse_tables(load_files(spark, data_dir, "results", folder))
    )
    files = materialize(files, "result-files")
    reported_metrics = result_files.attach_datasets(
        result_files.extract_reported_metrics(files), datasets
    )
    deduplicated_metrics = result_files.deduplicate_metrics(reported_metrics)
    upserts = deduplicated_metrics.withColumns(
        {"dataset_split": lit("test"), "computed_by": lit("extracted")}
    )
    unmatched_names = (
        reported_metrics.filter("dataset_id IS NULL").select("name").distinct()
    )
    stored_metrics, *_ = run_concurrently(
        spark,
        lambda: CatalogStore(spark, output.folder).write_metrics(upserts),
        lambda: CommitFolder(spark, output.path("skipped_result_files")).report(
            skipped_files(files)
        ),
        lambda: CommitFolder(spark, output.path("unmatched_names")).report(
            unmatched_names
        ),
    )
    return stored_metrics.select(*deduplicated_metrics.columns)
