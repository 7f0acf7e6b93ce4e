"""Jobs that score a fast baseline on each catalog dataset and record the outcome.

Both jobs keep their state in the catalog store at `output_dir`. A dataset's status is written last, so an interrupted
job is safe to rerun: completed datasets are skipped, and all other writes are upserts.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from castgauge.functions import frequency
from castgauge.functions.names import column
from castgauge.functions.text import first_match
from castgauge.operators import catalog
from castgauge.operators import series as series_ops
from castgauge.operators.catalog import read_catalog
from castgauge.operators.holdout import (
    HOLDOUT_RESULT_COLUMNS,
    compute_holdout_scores,
    with_outcome,
)
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import with_position
from castgauge.operators.series import read_series
from castgauge.operators.summaries import BASELINE
from castgauge.operators.windows import DEFAULT_TARGETS
from castgauge.session import run_concurrently
from castgauge.sources.catalog_store import CatalogStore, next_sequence
from castgauge.sources.commits import SEQUENCE, CommitFolder, MergeRules, UpsertTable
from castgauge.sources.storage import Output, materialize
from castgauge.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_SETTING_COLUMNS = ["horizon", "seasonality"]
_OUTCOME_RULES = MergeRules(
    key=["dataset_id"], latest=[*_SETTING_COLUMNS, "status", *HOLDOUT_RESULT_COLUMNS]
)


def sweep_remaining_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "demand",
    tier: int | None = None,
) -> DataFrame:
    """Score the baseline on every active, unfinished dataset that has series, including previously failed ones.

    Horizon and seasonality are inferred from keywords in the dataset's homepage or title. A dataset fails, without
    affecting the others, if any of its series is invalid or none is long enough. Its series are copied unchanged to a
    per-dataset directory under `series_copies`, whose path and size are recorded. Returns the outcomes of this sweep
    and all earlier sweeps with the same output directory.
    """
    output = Output(spark, output_dir, "sweep_remaining_datasets")
    store = CatalogStore(spark, output.folder)
    copies = CommitFolder(spark, output.path("series_copies"), folder_per="dataset_id")
    store.apply_download_log(read_table(spark, data_dir, "download_log"))
    store.reset_failed()

    search_text = lower(concat_ws(" ", "homepage", "title"))
    settings = frequency.task_settings(
        frequency.SETTINGS_BY_TITLE_WORD, search_text.contains
    )
    pending = read_catalog(spark, data_dir, store.downloads.read()).filter(
        catalog.is_awaiting_download() & catalog.in_tier(tier)
    )
    pending = materialize(
        pending.withColumn("settings", settings).select("dataset_id", "settings.*"),
        "waiting",
    )
    series = lookup_join(
        read_series(spark, data_dir, [target]), pending, ["dataset_id"], ["series_id"]
    )

    outcomes, _ = run_concurrently(
        spark,
        lambda: materialize(
            _compute_sweep_outcomes(pending, series, target), "outcomes"
        ),
        lambda: copies.append_unseen(series.drop(*_SETTING_COLUMNS), "dataset_id"),
    )
    results = UpsertTable(spark, output.path("sweep_results"), _OUTCOME_RULES)
    results.merge(outcomes.withColumn(SEQUENCE, next_sequence(results)))
    _record_outcomes(
        store,
        output,
        outcomes.join(_summarise_dataset_copies(copies), "dataset_id", "left"),
        col("local_path"),
    )
    return results.read()


def _summarise_dataset_copies(copies: CommitFolder) -> DataFrame:
    """Return each copied dataset's directory and total file size in bytes."""
    files = (
        copies.read()
        .select("dataset_id", "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    directory = url_decode(
        replace(regexp_replace(F.max("file_path"), "/[^/]*$", ""), lit("+"), lit("%2B"))
    )
    return files.groupBy("dataset_id").agg(
        directory.alias("local_path"), F.sum("file_size").alias("file_size_bytes")
    )


def _compute_sweep_outcomes(
    pending: DataFrame, series: DataFrame, target: str
) -> DataFrame:
    profile = series_ops.SeriesProfile.of(series, check_frequency=False).stored()
    first_error = F.min(
        format_string("series %s is unsound: %s", "series_id", "problem")
    ).alias("flaw")
    datasets = (
        pending.join(profile.rows.select("dataset_id").distinct(), "dataset_id")
        .join(
            profile.problems().groupBy("dataset_id").agg(first_error),
            "dataset_id",
            "left",
        )
        .join(
            compute_holdout_scores(series, target, "dataset_id"), "dataset_id", "left"
        )
    )
    return with_outcome(datasets, col("flaw"))


def retry_failed_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Rescore the baseline on failed datasets that have manual overrides, excluding invalid series.

    An override may set the target (by default the first of `targets`), the horizon, the seasonality and a limit on the
    number of series. The limit selects the first series by id for scoring and does not affect the stored data.
    """
    output = Output(spark, output_dir, "retry_failed_datasets")
    store = CatalogStore(spark, output.folder)
    store.apply_download_log(read_table(spark, data_dir, "download_log"))

    failed = store.downloads.read().filter("status = 'failed'").select("dataset_id")
    retryable = (
        read_table(spark, data_dir, "datasets")
        .filter("overrides IS NOT NULL")
        .join(failed, "dataset_id")
    )
    tasks = catalog.with_overrides(retryable, targets[0], frequency.default_settings())
    tasks = materialize(
        tasks.select("dataset_id", "target_name", *_SETTING_COLUMNS, "max_series"),
        "retries",
    )

    series = read_series(spark, data_dir, targets)
    target_name = col("target_name")
    values = first_match(
        {t: column(t).cast("array<double>") for t in targets},
        lambda target: target_name == target,
    )
    valid_series = series_ops.join_valid_series(
        series_ops.filter_well_formed(series), series, tasks
    )
    valid_series = materialize(
        valid_series.select(*tasks.columns, "series_id", values.alias("values")),
        "retried-series",
    )
    ranked = with_position(valid_series, ["series_id"], keys=["dataset_id"])
    scores = compute_holdout_scores(
        ranked.filter("max_series IS NULL OR position < max_series"),
        "values",
        "dataset_id",
    )

    datasets = tasks.join(series.select("dataset_id").distinct(), "dataset_id").join(
        scores, "dataset_id", "left"
    )
    target_error = when(
        ~target_name.isin(list(targets)), concat(lit("unknown target "), target_name)
    )
    outcomes = materialize(with_outcome(datasets, target_error), "outcomes")
    _record_outcomes(store, output, outcomes, lit(table_path(data_dir, "series")))
    return outcomes.select(
        "dataset_id",
        "target_name",
        *_SETTING_COLUMNS,
        "status",
        *HOLDOUT_RESULT_COLUMNS,
    )


def _record_outcomes(
    store: CatalogStore, output: Output, outcomes: DataFrame, dataset_path: Column
) -> None:
    """Upsert metrics and runs before statuses, then update storage usage and report the remaining failures."""
    spark = output.spark
    succeeded = col("status") == "success"
    store.record_scores(
        outcomes.filter(succeeded).withColumn("dataset_path", dataset_path), BASELINE
    )
    store.record_statuses(outcomes.withColumn("has_loader", when(succeeded, True)))

    failures = (
        store.downloads.read()
        .filter("status = 'failed'")
        .select("dataset_id", "error_message")
    )
    totals, *_ = run_concurrently(
        spark,
        outcomes.agg(count_if(succeeded), count_if(~succeeded)).first,
        store.update_usage,
        lambda: CommitFolder(spark, output.path("remaining_failures")).report(failures),
    )
    log.info("%d datasets succeeded and %d failed in this run", *totals)
