"""Jobs that run forecasters over whole benchmarks and score them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, lit

from castgauge.forecasters import (
    FORECASTERS,
    Forecaster,
    OnnxForecaster,
    run_forecaster,
)
from castgauge.forecasters.base import TIMING_COLUMNS
from castgauge.forecasters.pretrained import iter_stored_networks
from castgauge.functions.text import texts
from castgauge.loaders.benchmarks import (
    assign_task_ids,
    open_benchmark,
    load_datasets,
    read_definitions,
)
from castgauge.loaders.summaries import as_summary_table
from castgauge.operators.evaluation import Evaluation, evaluate
from castgauge.operators.predictions import ENTRY_KEY, as_predictions
from castgauge.operators.series import SeriesProfile
from castgauge.operators.summaries import BASELINE, as_published
from castgauge.operators.windows import DEFAULT_TARGETS, Benchmark
from castgauge.session import run_concurrently
from castgauge.sources.files import load_files, skipped_files
from castgauge.sources.schemas import to_ddl
from castgauge.sources.storage import Output, list_paths
from castgauge.sources.tables import read_parquet, read_table, table_path

_SCORE_TYPES = {
    "test_error": "double",
    "extra_scores": "array<double>",
    "num_forecasts": "bigint",
}


def run_and_score(
    forecaster: Forecaster,
    benchmark: Benchmark,
    output: Output,
    model_name: str,
    table: str = "forecasts",
    profile: SeriesProfile | None = None,
) -> Evaluation:
    """Forecast and score every task. Summaries include timings and whether the model was trained on the dataset."""
    if benchmark.stored_cut is None:
        benchmark = benchmark.cut_once(forecaster.reads_covariates)
    forecasts = run_forecaster(forecaster, benchmark, output, table)
    tasks = benchmark.tasks
    entries = tasks.select("task_id", lit(model_name).alias("model_name"))
    evaluation = evaluate(
        benchmark, as_predictions(forecasts, model_name), entries, profile
    )

    dataset_names = [
        col(name).cast("string")
        for name in ("dataset_id", "dataset_config")
        if name in tasks.columns
    ]
    trained_on_dataset = arrays_overlap(
        array(*dataset_names), texts(map(str, forecaster.trained_on))
    ).eqNullSafe(True)
    timings = forecasts.groupBy("task_id").agg(
        *(F.sum(name).alias(name) for name in TIMING_COLUMNS)
    )
    summaries = evaluation.summaries.join(timings, "task_id", "left").fillna(
        0.0, TIMING_COLUMNS
    )
    return replace(
        evaluation,
        summaries=summaries.withColumn("trained_on_this_dataset", trained_on_dataset),
    )


def _forecast_table_name(index: int) -> str:
    return f"forecasts_{index}" if index else "forecasts"


def _write_runs(runs: Sequence[Evaluation], output: Output) -> DataFrame:
    """Union and write the summaries and reports of all runs, and return the summaries."""

    def union_runs(attr: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (getattr(run, attr) for run in runs))

    return run_concurrently(
        output.spark,
        lambda: output.write("evaluation_summaries", union_runs("summaries")),
        lambda: output.report("rejected_forecasts", union_runs("rejections")),
        lambda: output.report(
            "unsound_series", union_runs("unsound_series").distinct()
        ),
    )[0]


def run_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = BASELINE,
    settings: Mapping[str, Any] | None = None,
    display_name: str | None = None,
    benchmark_path: str | None = None,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Run a registered forecaster over every task and window of a benchmark, and score it.

    Loads the benchmark from `eval_tasks` and `series` in `data_dir`, or from the YAML at `benchmark_path`. Returns one
    row per task. Writes `forecasts`, any `rejected_forecasts` and `unsound_series`, and the summaries both as
    `evaluation_summaries` and as the CSV directory `<display name>.csv`.
    """
    forecaster = FORECASTERS.create(model, **(settings or {}))
    output = Output(spark, output_dir, "run_benchmark")
    model_name = display_name or forecaster.name
    parts = (
        open_benchmark(spark, benchmark_path)
        if benchmark_path
        else [Benchmark.load(spark, data_dir, targets)]
    )
    runs = [
        run_and_score(forecaster, part, output, model_name, _forecast_table_name(i))
        for i, part in enumerate(parts)
    ]
    summaries = _write_runs(runs, output)
    published = as_published(summaries, table_path(data_dir, "series"))
    published.write.csv(output.path(f"{model_name}.csv"), header=True, escape='"')
    return summaries.select(*ENTRY_KEY, "status", *_SCORE_TYPES, "inference_time_s")


def run_benchmark_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    store_path: str | None = None,
    model: str = BASELINE,
    settings: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run YAML benchmarks end to end: parse the tasks, load and validate their datasets, then forecast and score.

    Reads the benchmark files from `raw_files`, or from `folder` if given. Each dataset is looked up first in the table
    at `store_path` (default: `hosted_series` in `data_dir`, if present), falling back to Parquet files. Returns one
    row per valid entry. An entry that can't run reports the reason in its status and doesn't stop the others.

    Writes `forecasts`, `evaluation_summaries` and the leaderboard `summaries`, and reports `unreadable_files`,
    `invalid_entries`, `refused_tasks` and `rejected_forecasts` with reasons.
    """
    forecaster = FORECASTERS.create(model, **(settings or {}))
    output = Output(spark, output_dir, "run_benchmark_files")
    files, definitions = read_definitions(
        load_files(spark, data_dir, "benchmark", folder)
    )
    tasks = assign_task_ids(definitions)
    store_paths = (
        [store_path]
        if store_path
        else list_paths(spark, table_path(data_dir, "hosted_series"))
    )
    loaded = load_datasets(
        tasks,
        read_parquet(spark, *store_paths) if store_paths else None,
        require_clean=True,
    )

    def score_tasks() -> DataFrame:
        runs = [
            run_and_score(
                forecaster,
                part.benchmark,
                output,
                forecaster.name,
                _forecast_table_name(i),
                part.inspection,
            )
            for i, part in enumerate(loaded.parts)
        ]
        if not runs:
            return spark.createDataFrame(
                [], to_ddl({"task_id": "bigint", "status": "string"} | _SCORE_TYPES)
            )
        summaries = _write_runs(runs, output)
        output.write("summaries", as_summary_table(summaries))
        return summaries.select("task_id", "status", *_SCORE_TYPES)

    invalid = definitions.filter("reason IS NOT NULL").select(
        "file_id", "path", "position", "reason"
    )
    scored, rejected, *_ = run_concurrently(
        spark,
        score_tasks,
        lambda: output.report("refused_tasks", tasks.join(loaded.refused, "task_id")),
        lambda: output.report("unreadable_files", skipped_files(files)),
        lambda: output.report("invalid_entries", invalid),
    )
    results = scored.unionByName(
        rejected.select("task_id", "status"), allowMissingColumns=True
    )
    return tasks.join(results, "task_id").select(
        "file_id", "position", "dataset_config", "status", *_SCORE_TYPES
    )


def evaluate_pretrained_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    batch_size: int = 512,
    targets: Sequence[str] = DEFAULT_TARGETS,
    **settings: Any,
) -> DataFrame:
    """Forecast and score every task with each pretrained network, without fine-tuning.

    Loads networks from the `networks` table, or a single network with id 0 from `model_path`. `settings` are passed
    to `PretrainedForecaster` and must include `context_length` when loading from a file. Returns one row per task and
    network. Writes each network's `forecasts_of_<id>`, `evaluation_summaries`, the leaderboard `summaries`, and
    any `rejected_forecasts` and `unsound_series`.
    """
    output = Output(spark, output_dir, "evaluate_pretrained_networks")
    if model_path is None:
        networks = iter_stored_networks(
            read_table(spark, data_dir, "networks"), batch_size=batch_size, **settings
        )
    else:
        model_name = model_path.rpartition("/")[2].removesuffix(".onnx")
        networks = [
            (
                0,
                model_name,
                OnnxForecaster(model_path, batch_size=batch_size, **settings),
            )
        ]
    unsliced = Benchmark.load(spark, data_dir, targets)
    benchmark, profile = run_concurrently(
        spark,
        lambda: unsliced.cut_once(with_covariates=False),
        SeriesProfile.of(unsliced.series, check_frequency=False).stored,
    )
    runs = []
    for network_id, model_name, forecaster in networks:
        run = run_and_score(
            forecaster,
            benchmark,
            output,
            model_name,
            f"forecasts_of_{network_id}",
            profile,
        )
        runs.append(
            replace(
                run,
                summaries=run.summaries.withColumn(
                    "network_id", lit(network_id).cast("bigint")
                ),
            )
        )
    if not runs:
        raise ValueError("The table networks has no rows")
    summaries = _write_runs(runs, output)
    output.write(
        "summaries", as_summary_table(summaries, table_path(data_dir, "series"))
    )
    return summaries.select(
        "task_id",
        "network_id",
        "status",
        "test_error",
        "num_forecasts",
        "inference_time_s",
    )
