"""Jobs that query and clean the dataset catalog, and plan downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    lower,
    size,
    upper,
    when,
    zeroifnull,
)

from castgauge.functions import arrays, frequency, urls
from castgauge.functions.urls import Hosts
from castgauge.operators import budget, catalog
from castgauge.operators.catalog import read_catalog
from castgauge.operators.ordered import with_position
from castgauge.operators.task_definitions import TASKS_PER_FILE, to_yaml_documents
from castgauge.session import run_concurrently
from castgauge.sources.catalog_store import (
    CatalogStore,
    merge_download_records,
    next_sequence,
)
from castgauge.sources.commits import SEQUENCE, CommitFolder, MergeRules, UpsertTable
from castgauge.sources.storage import Output, materialize, write_documents
from castgauge.sources.tables import read_table

PRIORITY_COLUMNS = ["tier", "dataset_id"]
DEFAULT_HOSTS = Hosts()
DEFAULT_BUDGET_BYTES = 200 * 1024**3

# Hub configs that hold training corpora rather than evaluation data.
BLOCKED_CONFIGS = ("corpus_mix", "corpus_synth")

_DECISION_RULES = MergeRules(
    key=["dataset_id"], latest=["dedup_action", "canonical_id", "reason"]
)


def list_eligible_datasets(
    spark: SparkSession, data_dir: str, *, tier: int | None = None
) -> DataFrame:
    """List active datasets awaiting download, ranked by tier and then id, and optionally filtered to one tier."""
    pending = read_catalog(spark, data_dir).filter(
        catalog.is_awaiting_download() & catalog.in_tier(tier)
    )
    output_cols = ["tier", "status", "unified_id", "title", "source_name"]
    ranked = with_position(
        materialize(pending.select("dataset_id", *output_cols), "waiting"),
        PRIORITY_COLUMNS,
    )
    return ranked.select("dataset_id", "position", *output_cols)


def plan_downloads(
    spark: SparkSession, data_dir: str, *, hosts: Hosts = DEFAULT_HOSTS
) -> DataFrame:
    """Resolve the download URL and file name of each pending dataset, in priority order."""
    url_info = urls.select_download_url(col("homepage"), col("paper_url"), hosts)
    pending = read_catalog(spark, data_dir).filter(catalog.is_awaiting_download())
    ordered = pending.select(
        *PRIORITY_COLUMNS, "homepage", "paper_url", "content_disposition"
    ).orderBy(*PRIORITY_COLUMNS)
    file_name = urls.file_name(col("address.download_url"), col("content_disposition"))
    return ordered.withColumn("address", url_info).select(
        "dataset_id", "address.*", file_name.alias("file_name")
    )


def download_budget_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_bytes: int = DEFAULT_BUDGET_BYTES,
    used_bytes: int = 0,
) -> DataFrame:
    """Admit pending datasets in priority order, skipping any that exceed the remaining storage budget."""
    pending = read_catalog(spark, data_dir).filter(catalog.is_awaiting_download())
    queue = pending.select(
        *PRIORITY_COLUMNS, zeroifnull("content_length").alias("size_bytes")
    )
    decisions = budget.admit_within_budget(
        queue, PRIORITY_COLUMNS, budget_bytes, used_bytes
    )
    return decisions.select(
        "dataset_id", "tier", "size_bytes", "decision", "used_bytes"
    )


def download_queue_report(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_bytes: int = DEFAULT_BUDGET_BYTES,
    used_bytes: int = 0,
) -> DataFrame:
    """Report per tier the count and size of pending datasets, and of those admitted within the storage budget."""
    is_admitted = col("decision") == "admitted"
    decisions = download_budget_admission(
        spark, data_dir, budget_bytes=budget_bytes, used_bytes=used_bytes
    )
    return decisions.groupBy("tier").agg(
        count("*").alias("n_waiting"),
        F.sum(col("size_bytes").cast("double")).alias("waiting_bytes"),
        count_if(is_admitted).alias("n_admitted"),
        F.sum(when(is_admitted, col("size_bytes")).otherwise(0)).alias(
            "admitted_bytes"
        ),
    )


def hub_task_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hosts: Hosts = DEFAULT_HOSTS,
    blocked_configs: Sequence[str] = BLOCKED_CONFIGS,
) -> DataFrame:
    """Parse the repository and config from each pending hub dataset's URL, and derive its task settings.

    Manual overrides take precedence over settings inferred from the config suffix. Blocked datasets are recorded as
    skipped in the download table of the catalog store at `output_dir`.
    """
    store = CatalogStore(spark, Output(spark, output_dir, "hub_task_parameters").folder)
    store.apply_download_log(read_table(spark, data_dir, "download_log"))
    segments = col("segments")
    config = col("config")
    hub_datasets = (
        read_catalog(spark, data_dir, store.downloads.read())
        .withColumn("segments", urls.hub_segments(col("homepage"), hosts))
        .filter(catalog.is_awaiting_download() & (size(segments) >= 2))
        .withColumn("config", when(size(segments) > 2, arrays.last(segments)))
    )
    settings = frequency.task_settings(
        frequency.SETTINGS_BY_CONFIG_SUFFIX, upper(config).endswith
    )
    tasks = catalog.with_overrides(hub_datasets, "target", settings).select(
        "dataset_id",
        array_join(F.slice(segments, 1, 2), "/").alias("repo"),
        config,
        config.isin(list(blocked_configs)).eqNullSafe(True).alias("blocked"),
        "target_name",
        "horizon",
        "seasonality",
        "max_series",
    )
    tasks = materialize(tasks, "hub-tasks")
    blocked = tasks.filter("blocked")
    store.record_statuses(
        blocked.selectExpr(
            "dataset_id", "'skipped' AS status", "'blocked config' AS error_message"
        )
    )
    return tasks


def build_catalog_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tier: int | None = None,
    source_name: str | None = None,
    dataset_ids: Sequence[int] | None = None,
    max_tasks: int | None = None,
) -> DataFrame:
    """Build a benchmark from the downloaded datasets, with horizon and seasonality inferred from their resolution.

    Optionally filters by tier, source name substring or dataset ids, and limits the result to the first `max_tasks`.
    Exports the tasks as YAML files under `benchmark`, and reports skipped datasets in `datasets_without_local_file`.
    """
    output = Output(spark, output_dir, "build_catalog_benchmark")
    datasets = read_catalog(spark, data_dir).filter(
        col("active") & (col("status") == "success") & catalog.in_tier(tier)
    )
    if source_name is not None:
        datasets = datasets.filter(lower("source_name").contains(source_name.lower()))
    if dataset_ids is not None:
        datasets = datasets.filter(col("dataset_id").isin(list(dataset_ids)))
    datasets = materialize(
        datasets.select(
            *PRIORITY_COLUMNS, "unified_id", "local_path", "temporal_resolution"
        ),
        "downloaded",
    )

    ranked = with_position(datasets.filter("local_path IS NOT NULL"), PRIORITY_COLUMNS)
    if max_tasks is not None:
        ranked = ranked.filter(col("position") < max_tasks)
    settings = frequency.settings_for_resolution(col("temporal_resolution"))
    tasks = ranked.withColumn("settings", settings).selectExpr(
        "dataset_id",
        "position",
        "unified_id AS task_name",
        "tier",
        "local_path",
        "settings.*",
        "'MASE' AS eval_metric",
    )
    documents = to_yaml_documents(
        tasks.withColumnRenamed("local_path", "dataset_path"), TASKS_PER_FILE
    )
    run_concurrently(
        spark,
        lambda: write_documents(documents, output.path("benchmark"), ".yaml"),
        lambda: output.report(
            "datasets_without_local_file", datasets.filter("local_path IS NULL")
        ),
    )
    return tasks


def catalog_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dataset counts and stored bytes by tier and download status."""
    grouped = read_catalog(spark, data_dir).groupBy("tier", "status")
    return grouped.agg(
        count("*").alias("n_datasets"),
        count_if("active").alias("n_active"),
        zeroifnull(F.sum("file_size_bytes")).alias("total_bytes"),
        count_if(col("dataloader_created") == 1).alias("n_with_loader"),
    )


def list_downloaded_datasets(
    spark: SparkSession, data_dir: str, *, dataset: int | str | None = None
) -> DataFrame:
    """List successful downloads with their source, resolution, local path and size.

    If `dataset` (an id or a unified id) is given, returns only that dataset, regardless of its status.
    """
    condition = (
        col("status") == "success"
        if dataset is None
        else catalog.matches_dataset(dataset)
    )
    metadata_cols = [
        "unified_id",
        "title",
        "source_name",
        "temporal_resolution",
        "tier",
    ]
    matched = (
        read_catalog(spark, data_dir)
        .filter(condition)
        .withColumn("has_loader", expr("dataloader_created <=> 1"))
    )
    return matched.select(
        "dataset_id",
        *metadata_cols,
        "status",
        "local_path",
        "file_size_bytes",
        "has_loader",
    )


def catalog_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List datasets that need manual action: failed downloads with their error, and successful ones without a loader."""
    downloads = merge_download_records(read_table(spark, data_dir, "download_log"))
    lacks_loader = (col("status") == "success") & (col("dataloader_created") == 0)
    action = when(col("status") == "failed", "fix_download").when(
        lacks_loader, "write_loader"
    )
    worklist = (
        read_table(spark, data_dir, "datasets")
        .join(downloads, "dataset_id")
        .filter(action.isNotNull())
    )
    return worklist.select(
        "dataset_id",
        action.alias("need"),
        "unified_id",
        "title",
        "local_path",
        "error_message",
    )


def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and null values of each metadata field, grouped by deduplication decision."""
    grouped = read_table(spark, data_dir, "datasets").groupBy("dedup_action")
    counts = grouped.agg(
        count("*").alias("size"),
        *(count(name).alias(name) for name in catalog.DESCRIPTIVE_FIELDS),
    )
    unpivoted = counts.unpivot(
        ["dedup_action", "size"], catalog.DESCRIPTIVE_FIELDS, "column_name", "n_filled"
    )
    return unpivoted.selectExpr(
        "dedup_action", "column_name", "n_filled", "size - n_filled AS n_null"
    )


def refresh_catalog_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hosts: Hosts = DEFAULT_HOSTS,
) -> DataFrame:
    """Backfill missing publishers, organizations, years and DOIs from known publications, DOI prefixes and URLs.

    Writes the full updated catalog to `datasets`, and the rules applied to each row to `filled_rows`.
    """
    output = Output(spark, output_dir, "refresh_catalog_metadata")
    datasets = read_table(spark, data_dir, "datasets")
    publications = read_table(spark, data_dir, "publications")
    enriched = materialize(
        catalog.fill_metadata(datasets, publications, hosts), "filled"
    )
    run_concurrently(
        spark,
        lambda: output.write("datasets", enriched.drop("filled_by")),
        lambda: output.write(
            "filled_rows",
            enriched.select("dataset_id", explode("filled_by").alias("rule")),
        ),
    )
    return enriched.select(
        "dataset_id",
        *catalog.DESCRIPTIVE_FIELDS,
        (size("filled_by") > 0).alias("changed"),
    )


def resolve_duplicate_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark mirrored catalog entries as duplicates and map each to its canonical dataset.

    Upserts the decisions into `dedup_decisions`, and reports `unmatched_mirrors`, whose decisions are left unchanged.
    """
    output = Output(spark, output_dir, "resolve_duplicate_datasets")
    table = UpsertTable(spark, output.path("dedup_decisions"), _DECISION_RULES)
    updates = catalog.resolve_mirrors(read_table(spark, data_dir, "datasets"))
    decisions = table.merge(updates.withColumn(SEQUENCE, next_sequence(table))).select(
        *_DECISION_RULES.columns
    )
    CommitFolder(spark, output.path("unmatched_mirrors")).report(
        decisions.filter("canonical_id IS NULL")
    )
    return decisions
