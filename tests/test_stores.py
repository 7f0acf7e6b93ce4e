"""Test upsert tables and the jobs that maintain them, including batching, replays and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from castgauge.plans import bookkeeping, catalog, imports, sweeps
from castgauge.sources import commits
from castgauge.sources.catalog_store import CatalogStore
from castgauge.sources.commits import CommitFolder, MergeRules, UpsertTable
from castgauge.sources.storage import Output, materialize, get_scratch_root
from castgauge.sources.tables import read_table
from tests.builders import START, dataset, assign_ids, series, write_tables
from tests.support import (
    assert_same_rows,
    deliver_random_batches,
    expected_rows,
    create_df,
    rows_of,
    collect_sorted_tuples,
)

RULES = MergeRules(
    key=["key"], latest=["value"], latest_non_null=["note"], earliest=["flag"]
)
UPDATE_ROWS = [
    (1, None, 1, "old", None),
    (2, None, 2, None, True),
    (3, None, None, None, False),
    (4, "k", 4, "", True),
]
EXPECTED_MERGED_ROWS = [("k", 4, "", True), (None, None, "old", None)]


def make_updates_df(spark, rows):
    return create_df(
        spark, "sequence int, key string, value int, note string, flag boolean", rows
    )


def test_merges_are_order_independent_and_preserved_by_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PARTS", 2)
    table = UpsertTable(spark, out, RULES)
    for i in (2, 3, 1, 0, 1):
        table.merge(make_updates_df(spark, [UPDATE_ROWS[i]]))
    assert (
        collect_sorted_tuples(UpsertTable(spark, out, RULES).read())
        == EXPECTED_MERGED_ROWS
    )
    assert len(table.folder.live_paths()) == 2


def test_failed_merge_leaves_table_unchanged(spark, out):
    table = UpsertTable(spark, out, RULES)
    table.merge(make_updates_df(spark, UPDATE_ROWS[:3]))
    with pytest.raises(PySparkException):
        table.merge(
            make_updates_df(spark, UPDATE_ROWS[3:])
            .repartition(2)
            .withColumn("note", raise_error("stop").cast("string"))
        )
    table.merge(make_updates_df(spark, [(9, None, 9, "half written", True)]))
    Path(table.folder.live_paths()[-1].removeprefix("file:"), "_SUCCESS").unlink()

    assert collect_sorted_tuples(table.read()) == EXPECTED_MERGED_ROWS[1:]
    table.merge(make_updates_df(spark, UPDATE_ROWS[3:]))
    assert collect_sorted_tuples(table.read()) == EXPECTED_MERGED_ROWS


def test_outputs_are_never_overwritten(spark, out):
    Output(spark, out, "test").write("table", spark.range(1))
    with pytest.raises(PySparkException, match="already exists"):
        Output(spark, out, "test").write("table", spark.range(2))


def test_materialize_writes_to_scratch_root(spark):
    assert (
        get_scratch_root(spark).removeprefix("file:")
        in materialize(spark.range(1), "test").inputFiles()[0]
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (bookkeeping.upsert_metrics, "metric_log"),
        (bookkeeping.upsert_model_runs, "summaries"),
        (bookkeeping.merge_download_status, "download_log"),
    ],
)
def test_upserts_handle_out_of_order_and_replayed_batches(
    spark, rough_dir, tmp_path, out, job, log
):
    batch_dirs = [tmp_path / "first", tmp_path / "second"]
    first, second = deliver_random_batches(rough_dir, [log], batch_dirs)
    for batch in (first, second, first):
        result_df = job(spark, batch, out)
    assert_same_rows(rows_of(result_df), expected_rows(job.__name__, rough_dir))


def test_publish_summaries_is_idempotent(spark, tiny_dir, out):
    bookkeeping.publish_summaries(spark, tiny_dir, out)
    rerun_df = bookkeeping.publish_summaries(spark, tiny_dir, out)
    assert_same_rows(rows_of(rerun_df), expected_rows("publish_summaries", tiny_dir))
    assert_same_rows(
        rows_of(CatalogStore(spark, out).model_runs.read()),
        expected_rows("upsert_model_runs", tiny_dir),
    )


def download_log(*entries):
    fields = ["dataset_id", "status", "local_path", "file_size_bytes"]
    return assign_ids(
        "log_id", [dict(zip(fields, entry), logged_at=START) for entry in entries]
    )


def test_storage_path_and_usage_reflect_latest_successful_download(
    spark, tmp_path, out
):
    attempts = [
        (1, "success", "/a", 10),
        (1, "success", "/b", 30),
        (1, "failed", "/c", 99),
    ]
    log = download_log(*attempts, (2, "success", "/d", 5))
    bookkeeping.merge_download_status(
        spark, write_tables(tmp_path, download_log=log + log), out
    )
    store = CatalogStore(spark, out)
    assert collect_sorted_tuples(store.downloads.read(), "status", "storage_path") == [
        ("pending", "/b"),
        ("success", "/d"),
    ]
    assert collect_sorted_tuples(store.usage.read()) == [(35,)]


def test_interrupted_sweep_resumes_and_retry_recovers_failed_datasets(
    spark, tmp_path, out, monkeypatch
):
    data = [
        series("a", range(20), dataset_id=1),
        series("short", range(5), dataset_id=2),
    ]
    datasets = [dataset(1), dataset(2, overrides={"horizon": 2})]
    log = download_log((1, "failed"))
    data_dir = write_tables(
        tmp_path, series=data, datasets=datasets, dataset_tasks=[], download_log=log
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogStore, "record_statuses", raise_interrupted)
        sweeps.sweep_remaining_datasets(spark, data_dir, out)
    outcomes = sweeps.sweep_remaining_datasets(spark, data_dir, out)

    store = CatalogStore(spark, out)
    failures = CommitFolder(spark, f"{out}/remaining_failures")
    assert collect_sorted_tuples(outcomes, "dataset_id", "status", "mae") == [
        (1, "success", 6.5),
        (2, "failed", None),
    ]
    copies = CommitFolder(spark, f"{out}/series_copies").read()
    assert_same_rows(rows_of(copies), rows_of(read_table(spark, data_dir, "series")))
    assert (store.metrics.read().count(), store.model_runs.read().count()) == (4, 1)
    assert collect_sorted_tuples(failures.read()) == [
        (2, "no series is longer than the horizon")
    ]
    dataset_dirs = [
        Path(path.removeprefix("file:"))
        for (path,) in collect_sorted_tuples(store.downloads.read(), "local_path")
    ]
    assert [
        collect_sorted_tuples(spark.read.parquet(str(dataset_dir)), "series_id")
        for dataset_dir in dataset_dirs
    ] == [[("a",)], [("short",)]]
    assert collect_sorted_tuples(store.usage.read()) == [
        (sum(file.stat().st_size for file in dataset_dirs[0].glob("*.parquet")),)
    ]

    assert collect_sorted_tuples(
        sweeps.retry_failed_datasets(spark, data_dir, out), "dataset_id", "mae"
    ) == [(2, 1.5)]
    assert (
        collect_sorted_tuples(store.downloads.read(), "status", "has_loader")
        == [("success", True)] * 2
    )
    assert failures.read().isEmpty()


def test_blocked_hub_datasets_are_recorded_as_skipped(spark, tmp_path, out):
    homepages = [
        "https://hub.example/datasets/lab/sets/tree/main/corpus_mix/",
        "https://hub.example/datasets/lab/sets",
    ]
    datasets = [
        dataset(dataset_id, homepage=url) for dataset_id, url in enumerate(homepages)
    ]
    data_dir = write_tables(
        tmp_path, datasets=datasets, dataset_tasks=[], download_log=[]
    )
    catalog.hub_task_parameters(spark, data_dir, out)
    assert collect_sorted_tuples(
        CatalogStore(spark, out).downloads.read(), "dataset_id", "status"
    ) == [(0, "skipped")]


def test_benchmark_export_round_trips(spark, tmp_path, out):
    datasets = [
        dataset(1, temporal_resolution="Hourly"),
        dataset(2),
        dataset(3, source_name="x"),
    ]
    datasets += [dataset(4), dataset(5)]
    log = download_log(
        (1, "success", '/data/"a": #1'),
        (2, "success"),
        *((n, "success", "/b") for n in (3, 4, 5)),
    )
    data_dir = write_tables(
        tmp_path, datasets=datasets, dataset_tasks=[], download_log=log
    )
    catalog.build_catalog_benchmark(
        spark, data_dir, out, source_name="OPEN", max_tasks=2
    )

    imports.load_benchmark_files(
        spark, data_dir, f"{out}/loaded", folder=f"{out}/benchmark"
    )
    loaded_tasks = collect_sorted_tuples(
        spark.read.parquet(f"{out}/loaded/tasks.parquet"),
        "task_name",
        "dataset_path",
        "horizon",
    )
    assert loaded_tasks == [("SET-1", '/data/"a": #1', 24), ("SET-4", "/b", 12)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/datasets_without_local_file.parquet"), "dataset_id"
    ) == [(2,)]


def test_metadata_refresh_reports_applied_rules_and_preserves_other_columns(
    spark, tmp_path, out
):
    datasets = [
        dataset(1, paper_url="http://Preprints.example/PDF/12.345v2", publisher=""),
        dataset(2, doi="doi:10.1/x"),
        dataset(3, paper_url="https://doi.example/10.1/y "),
    ]
    references = [
        {"kind": "paper", "code": "12.345", "pub_year": 2001},
        {"kind": "doi_prefix", "code": "10.1/"},
    ]
    publications = assign_ids(
        "ref_id", [entry | {"publisher": "Press"} for entry in references]
    )
    catalog.refresh_catalog_metadata(
        spark, write_tables(tmp_path, datasets=datasets, publications=publications), out
    )
    assert collect_sorted_tuples(
        read_table(spark, out, "datasets"), "unified_id", "publisher", "pub_year", "doi"
    ) == [
        ("SET-1", "", 2001, None),
        ("SET-2", "Press", None, "doi:10.1/x"),
        ("SET-3", None, None, "10.1/y"),
    ]
    filled_rows = collect_sorted_tuples(
        spark.read.parquet(f"{out}/filled_rows.parquet")
    )
    assert filled_rows == [(1, "paper"), (2, "doi_prefix"), (3, "doi_link")]


def test_lookups_by_id_and_unified_id_agree(spark, tiny_dir):
    ((unified_id,),) = collect_sorted_tuples(
        catalog.list_downloaded_datasets(spark, tiny_dir, dataset=1), "unified_id"
    )
    no_filters = {"model_pattern": None, "metric_name": None}
    by_id = rows_of(
        bookkeeping.lookup_metrics(spark, tiny_dir, dataset=1, **no_filters)
    )
    assert len({row["metric_name"] for row in by_id}) > 1
    assert_same_rows(
        rows_of(
            bookkeeping.lookup_metrics(
                spark, tiny_dir, dataset=unified_id, **no_filters
            )
        ),
        by_id,
    )
