"""The jobs that read text files, against pandas on the sample files and on awkward ones."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from castgauge.operators import array_files, file_series
from castgauge.operators.detection import Layout, detect_layout
from castgauge.plans import imports, ingest, leaderboards, readings
from castgauge.sources.catalog_store import CatalogStore
from castgauge.sources.commits import CommitFolder
from castgauge.sources.files import load_files, parse_tables
from tests import plain_files
from tests.builders import dataset, daily_timestamps, raw_files, write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    session_settings,
    collect_sorted_tuples,
)


def make_array_csv(*variables):
    table = pd.DataFrame(
        variables, columns=["variable_name", "variable_type", "timestamps", "values"]
    )
    return table.to_csv(index=False)


def spaced(frequency):
    times = [
        time.isoformat()
        for time in pd.date_range("2023-11-29 07:11:20", periods=6, freq=frequency)
    ]
    return make_array_csv(
        ("a", "target", times[:3] + times[4:] + times[:1], [1, 2, None, 4, 5, 7]),
        ("b", "target", times[1:2], [3]),
    )


TWO_DAYS = ["2024-01-01", "2024-01-02"]

# Made up for the test: files that are cut off, misnamed, inconsistent or otherwise deliberately awkward.
EDGE_CASE_FILES = {
    "long": {
        "no_id.csv": "when,v\n2024-01-02,2\n2024-01-01T01:00:00+01:00,1\n2024-01-02,\n",
        "null_id.TSV": "id\tdate\tv\tempty\r\n\t2024-01-01\t1\t\r\n007\t2024-01-01\t2\t\r\n",
        "late_key.jsonl": '{"ds": "2024-01-01", "ID": 5}\n{"ID": 5, "ds": "2024-01-02", "v": "1e3", "b": "x"}',
        "bad_time.csv": "date,v\n2024-01-01,1\n2024-13-01,2\n",
        "no_target.csv": "date,v\n2024-01-01,n/a\n",
        "open_quote.csv": 'date,v\n2024-01-01,"1\n',
        "header_only.csv": "date,v\n",
        "no_rows.json": "[]",
    },
    "wide": {
        "flat.csv": "day,a\n"
        + "".join(f"2024-01-{day:02d},5\n" for day in range(1, 20)),
        "ties.csv": "a,timestamp,b\n"
        + "".join(f"{n * n},2024-01-0{9 - n // 4},\n" for n in range(20)),
        "no_time.csv": "day,a\n" + "monday,1\n" * 20,
    },
    "sequences": {
        "twins.jsonl": '{"sequence": [1, 2.5]}\n{"sequence": []}\n{"sequence": [1, 2.5]}',
        "quoted.jsonl": '{"sequence": ["1"]}\n',
        "boolean.jsonl": '{"sequence": [true]}\n',
    },
    "arrays": {
        **{
            f"{step}.csv": spaced(step)
            for step in ("20s", "450s", "5h", "60h", "9D", "45D", "120D", "400D")
        },
        "twins.csv": make_array_csv(*[("a", "target", TWO_DAYS, [1, 2])] * 2),
        "text.csv": make_array_csv(("a", "target", TWO_DAYS, [1, "two"])),
        "one_time.csv": make_array_csv(
            ("a", "target", ["2024-01-01"], [1]), ("b", "other", "none", "")
        ),
        "bad_covariate.csv": make_array_csv(
            ("a", "target", TWO_DAYS, [1, 2]), ("b", "covariate", [], [1])
        ),
    },
    "summaries": {
        "typed.json": '[{"horizon": "soon", "quantile_levels": [0.12345678], "trained_on_this_dataset": "TRUE"}]',
        "other_format.tsv": "model_name\thorizon\na\t1\n",
    },
}


@pytest.fixture(scope="module")
def files_dir(spark, sample_data, tmp_path_factory):
    rows = pq.read_table(sample_data / "sf0.1" / "raw_files.parquet").to_pylist()
    extra = [
        file
        for kind, contents in EDGE_CASE_FILES.items()
        for file in raw_files(kind, contents)
    ]
    rows += [file | {"file_id": -number} for number, file in enumerate(extra, start=1)]
    datasets = pq.read_table(sample_data / "sf0.1" / "datasets.parquet").to_pylist()
    return write_tables(
        tmp_path_factory.mktemp("files"), raw_files=rows, datasets=datasets
    )


def read_raw_files(data_dir, kind):
    return pd.read_parquet(
        f"{data_dir}/raw_files.parquet", filters=[("kind", "==", kind)]
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (ingest.detect_file_columns, "long"),
        (ingest.ingest_long_files, "long"),
        (ingest.evaluate_wide_files, "wide"),
        (ingest.ingest_sequence_files, "sequences"),
        (ingest.align_file_variables, "arrays"),
        (ingest.ingest_array_files, "arrays"),
        (imports.collect_summary_files, "summaries"),
        (imports.load_benchmark_files, "benchmark"),
    ],
)
def test_file_job_matches_plain_pandas(spark, files_dir, side_by_side, job, kind):
    def check(job, kind):
        found = job(spark, files_dir).drop("reason")
        plain = getattr(plain_files, job.__name__)
        expected = [
            dict(zip(found.columns, (file.file_id, *row), strict=True))
            for file in read_raw_files(files_dir, kind).itertuples()
            for row in plain(file, plain_files.read(file))
        ]
        assert_same_rows(rows_of(found), expected)

    side_by_side(check)


def test_imported_results_match_plain_pandas(spark, files_dir):
    found = imports.import_result_files(spark, files_dir)
    datasets = pd.read_parquet(f"{files_dir}/datasets.parquet")
    expected = plain_files.import_result_files(
        read_raw_files(files_dir, "results"), datasets
    )
    assert_same_rows(
        rows_of(found), [dict(zip(found.columns, row)) for row in expected]
    )


def test_importing_again_adds_no_rows_and_strays_are_listed(spark, tmp_path, out):
    contents = {
        "a.csv": "Task,MAE,r2\nferry,1,5\nFERRY,2,5\ntram,3,5\n",
        "b.csv": "x,mae\nferry,9\n",
    }
    files = raw_files("results", contents)
    data_dir = write_tables(
        tmp_path, raw_files=files, datasets=[dataset(1, title="Ferry Traffic")]
    )
    for _ in range(2):
        imports.import_result_files(spark, data_dir, out)
    stored = collect_sorted_tuples(
        CatalogStore(spark, out).metrics.read(),
        "model_name",
        "metric_value",
        "computed_by",
    )
    assert stored == [("unknown", 2, "extracted")]
    assert collect_sorted_tuples(
        CommitFolder(spark, f"{out}/unmatched_names").read()
    ) == [("tram",)]
    assert collect_sorted_tuples(
        CommitFolder(spark, f"{out}/skipped_result_files").read(), "path"
    ) == [("b.csv",)]


def test_results_in_a_folder_may_be_parquet_and_undecodable_files_are_skipped(
    spark, tmp_path, out
):
    folder = tmp_path / "results"
    folder.mkdir()
    pd.DataFrame(
        {"dataset": ["ferry"], "MASE": [0.75], "WQL": [float("nan")]}
    ).to_parquet(folder / "a.parquet")
    for name in ("latin.csv", "fake.parquet"):
        (folder / name).write_bytes("dataset,mae\ncafé,1\n".encode("latin-1"))
    data_dir = write_tables(tmp_path, datasets=[dataset(1, title="Ferry Traffic")])
    imported = imports.import_result_files(spark, data_dir, out, folder=str(folder))
    assert collect_sorted_tuples(imported, "metric_name", "metric_value") == [
        ("MASE", 0.75)
    ]
    assert CommitFolder(spark, f"{out}/skipped_result_files").read().count() == 2


def test_a_restart_on_a_folder_converts_only_the_new_files(spark, tmp_path, out):
    def run(**contents):
        for name, content in contents.items():
            (tmp_path / "in" / name).mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name / "data.jsonl").write_text(content)
        options = {"folder": str(tmp_path / "in"), "horizon": 1}
        return collect_sorted_tuples(
            ingest.ingest_sequence_files(spark, str(tmp_path), out, **options), "target"
        )

    assert run(first='{"sequence": [1, 2, 4]}', broken="{") == [([1, 2, 4],)]
    assert run(first='{"sequence": [0]}', second='{"sequence": [5, 9]}') == [
        ([1, 2, 4],),
        ([5, 9],),
    ]

    ledger = CommitFolder(spark, f"{out}/sequences/files").read()
    assert collect_sorted_tuples(ledger, "status", "mae") == [
        ("failed", None),
        ("success", 2),
        ("success", 4),
    ]
    errors = CatalogStore(spark, out).metrics.read().where("metric_name = 'MAE'")
    assert collect_sorted_tuples(errors, "metric_value") == [(2,), (4,)]
    assert len(list(Path(out).glob("sequences/series/*/by_dataset_id=*"))) == 2


def test_dataset_folders_are_written_in_full_but_neither_listed_nor_read_back(
    spark, tmp_path, out
):
    files = raw_files(
        "long", {f"{n}.csv": f"date,v\n2024-01-01,{n}\n" for n in range(5)}
    )
    context = spark.sparkContext
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4"}
    ):
        listings = (
            context._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
        )
        before = listings.getCount()
        series = ingest.ingest_long_files(
            spark, write_tables(tmp_path, raw_files=files), out
        )
        assert listings.getCount() == before
    assert not [path for path in series.inputFiles() if "by_dataset_id" in path]
    folders = sorted(Path(out).glob("long/series/*/by_dataset_id=*"))
    stored = [
        collect_sorted_tuples(spark.read.parquet(str(folder)), *series.columns)
        for folder in folders
    ]
    assert len(stored) == 5 and stored == [
        [row] for row in collect_sorted_tuples(series)
    ]


def test_long_files_keep_null_keys_and_repeats_across_empty_and_stopped_runs(
    spark, tmp_path, out, monkeypatch
):
    def run(*files):
        rows = [
            dict(
                zip(["file_id", "dataset_id", "content"], file),
                kind="long",
                path="a.csv",
            )
            for file in files
        ]
        series = ingest.ingest_long_files(
            spark, write_tables(tmp_path, raw_files=rows), out
        )
        return collect_sorted_tuples(series, "file_id", "target")

    def stop(*_):
        raise InterruptedError

    # Made up for the test: an empty file, and one with a missing value and a row without an id.
    content = "id,date,v\na,2024-01-02,\na,2024-01-01,1\n,2024-01-01,9\n"
    assert run() == run((1, 1, "")) == []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest._Ingest, "finish", stop)
        run((2, None, content))
    found = run((3, 1, content), (3, 1, content), (None, 2, content))
    assert found == [(2, [1, None]), (3, [1, 1, None, None]), (None, [1, None])]
    assert found == collect_sorted_tuples(
        CommitFolder(spark, f"{out}/long/series").read(), "file_id", "target"
    )


def test_collected_summaries_feed_a_leaderboard(spark, tmp_path, out):
    contents = {
        "old.csv": "model_name,cutoff,test_error\nseasonal_naive,-8,2\nother,-8,9\n",
        "rerun.json": '[{"model_name": "other", "initial_cutoff": -8, "test_error": 1}]',
    }
    imports.collect_summary_files(
        spark, write_tables(tmp_path, raw_files=raw_files("summaries", contents)), out
    )
    assert collect_sorted_tuples(leaderboards.mean_rank(spark, out)) == [
        ("other", 1, 1),
        ("seasonal_naive", 1, 2),
    ]
    assert (
        spark.read.parquet(f"{out}/absent_columns.parquet")
        .where("array_contains(absent, 'horizon')")
        .count()
        == 2
    )


@pytest.mark.parametrize("ending", ["csv", "tsv", "json", "jsonl", "parquet"])
def test_one_large_table_converts_alike_from_every_format(spark, tmp_path, out, ending):
    times = [day.isoformat() for day in daily_timestamps(3)]
    table = pd.DataFrame(
        {
            "station": list("aaabb"),
            "seen": times[::-1] + times[:2],
            "co2.ppm": [3, 2, 1, None, 5],
        }
    )
    writers = {
        "csv": lambda path: table.to_csv(path, index=False),
        "tsv": lambda path: table.to_csv(path, index=False, sep="\t"),
        "json": lambda path: table.to_json(path, orient="records"),
        "jsonl": lambda path: table.to_json(path, orient="records", lines=True),
        "parquet": table.to_parquet,
    }
    writers[ending](tmp_path / f"table.{ending}")
    readings.convert_long_table(spark, str(tmp_path), out, file_name=f"table.{ending}")
    series = spark.read.parquet(f"{out}/series.parquet")
    assert collect_sorted_tuples(series) == [
        (0, "a", daily_timestamps(3), [1, 2, 3]),
        (0, "b", daily_timestamps(2), [None, 5]),
    ]


def test_both_routes_keep_repeated_times_in_file_order(spark, tmp_path, out):
    lines = [("007", 2, 9), ("007", 1, 1), ("", 1, 0), ("007", 2, 3), ("007", 2, 9)]
    content = "id,date,v\n" + "".join(
        f"{name},2024-01-0{day},{value}\n" for name, day, value in lines
    )
    data_dir = write_tables(
        tmp_path, raw_files=raw_files("long", {"table.csv": content})
    )
    (tmp_path / "table.csv").write_text(content)
    large = readings.convert_long_table(spark, data_dir, out, file_name="table.csv")
    assert collect_sorted_tuples(large) == collect_sorted_tuples(
        ingest.ingest_long_files(spark, data_dir).drop("file_id")
    )
    assert collect_sorted_tuples(large, "series_id", "target") == [
        ("007", [1, 9, 3, 9])
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/rows_without_id_or_time.parquet"), "reason"
    ) == [("no id",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/irregular_series.parquet"), "problem"
    ) == [("unordered",)]


def test_files_of_one_dataset_with_different_horizons_both_reach_the_store(
    spark, tmp_path, out
):
    def file_by(step):
        times = [
            time.isoformat()
            for time in pd.date_range("2024-01-01", periods=40, freq=step)
        ]
        return make_array_csv(("a", "target", times, list(range(40))))

    files = [
        file | {"dataset_id": 5}
        for file in raw_files("arrays", {f"{step}.csv": file_by(step) for step in "hD"})
    ]
    ingest.ingest_array_files(spark, write_tables(tmp_path, raw_files=files), out)
    errors = CatalogStore(spark, out).metrics.read().where("metric_name = 'MAE'")
    # The daily ramp is missed by one week and then by two; the hourly one is shorter than its season.
    assert collect_sorted_tuples(errors, "prediction_length", "metric_value") == [
        (14, 10.5),
        (24, 12.5),
    ]


def test_only_the_lists_of_targets_are_read_for_resampling(spark, tmp_path):
    content = make_array_csv(
        ("a", "target", TWO_DAYS, [1, 2]), ("b", "covariate", TWO_DAYS, [3, 4])
    )
    data_dir = write_tables(tmp_path, raw_files=raw_files("arrays", {"a.csv": content}))
    parsed = parse_tables(load_files(spark, data_dir, "arrays"))
    assert "variable_type = target) THEN" in get_query_plan(
        array_files.prepare_target_files(parsed)
    )
    assert collect_sorted_tuples(
        array_files.with_variables(parsed, "target"), "variables.values"
    ) == [([[1, 2], None],)]
    assert collect_sorted_tuples(
        array_files.with_variables(parsed), "variables.values"
    ) == [([[1, 2], [3, 4]],)]


def test_array_files_keep_null_keys_and_repeats_and_any_variable_can_take_a_name(
    spark, tmp_path, out
):
    # Made up for the test: a repeated file id, missing names and types, a covariate named like a target, no content.
    target = ("a", "target", TWO_DAYS, [1, 2])
    files = [
        (
            1,
            None,
            make_array_csv(
                target, (None, "covariate", None, None), ("b", None, TWO_DAYS, [5, 6])
            ),
        ),
        (1, None, make_array_csv(("a", "target", TWO_DAYS, [3, None]))),
        (2, 1, make_array_csv(target, ("a", "covariate", TWO_DAYS, [3, 4]))),
        (3, 1, make_array_csv(("a", "covariate", TWO_DAYS, [3, 4]))),
        (4, 1, ""),
        (None, 1, make_array_csv(target)),
    ]
    rows = [
        dict(
            zip(["file_id", "dataset_id", "content"], file), kind="arrays", path="a.csv"
        )
        for file in files
    ]
    series = ingest.ingest_array_files(
        spark, write_tables(tmp_path, raw_files=rows), out
    )
    assert collect_sorted_tuples(series, "file_id", "series_id", "target") == [
        (1, "a", [2, 2]),
        (None, "a", [1, 2]),
    ]
    skipped = CommitFolder(spark, f"{out}/arrays/files").read().where("file_id > 1")
    reasons = [
        (2, "a target is malformed"),
        (3, "fewer than two times"),
        (4, "unreadable: no data row"),
    ]
    assert collect_sorted_tuples(skipped, "file_id", "error_message") == reasons


def test_the_time_column_of_a_wide_file_is_looked_for_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_files=raw_files("wide", {"a.csv": "a,timestamp,b\n1,2024-01-01,2\n"}),
    )
    files = file_series.detect_wide_layout(
        parse_tables(load_files(spark, data_dir, "wide"))
    )
    assert get_query_plan(files).count("array_intersect(") == 1
    assert collect_sorted_tuples(files, "targets.name") == [(["a", "b"],)]


def test_wide_files_keep_null_keys_and_repeats_across_a_stopped_run(
    spark, tmp_path, out, monkeypatch
):
    def run(*files):
        rows = [
            dict(
                zip(["file_id", "dataset_id", "content"], file),
                kind="wide",
                path="a.csv",
            )
            for file in files
        ]
        results = ingest.evaluate_wide_files(
            spark, write_tables(tmp_path, raw_files=rows), out, horizon=1
        )
        return collect_sorted_tuples(
            results, "file_id", "status", "n_series", "n_points", "mae"
        )

    def stop(*_):
        raise InterruptedError

    # Made up for the test: unsorted rows with a missing value and an empty column, and a file without content.
    content = "day,a,empty\n2024-01-03,4,\n2024-01-01,1,\n2024-01-02,,\n"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest._Ingest, "score", stop)
        run((1, None, content))
    assert run((2, 1, content), (2, 1, content), (3, 1, ""), (None, 1, content)) == [
        (1, "success", 1, 2, 3),
        *[(2, "success", 4, 8, 3)] * 2,
        (3, "failed", None, None, None),
        (None, "failed", None, None, None),
    ]


def test_known_names_go_before_content(spark):
    rows = [("x", 1, None, "2024-01-01", 1)] * 3
    table = create_df(
        spark, "kind string, ID int, seen date, ds string, v double", rows
    )
    assert detect_layout(table) == Layout("ID", "ds", ["v"])
