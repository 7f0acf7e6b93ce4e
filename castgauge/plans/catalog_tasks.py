"""Build runnable benchmark tasks from the catalog's downloaded long-format files."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, isnull, lit, size, when

from castgauge.forecasters import SeasonalNaive
from castgauge.functions import arrays, frequency
from castgauge.functions.metrics import MAE, MASE
from castgauge.operators import file_series, scoring
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import with_position
from castgauge.operators.series import SeriesProfile
from castgauge.operators.task_definitions import TASKS_PER_FILE, to_yaml_documents
from castgauge.session import run_concurrently, get_parallelism
from castgauge.sources.files import load_files, parse_tables
from castgauge.sources.storage import Output, materialize, write_documents
from castgauge.sources.tables import read_table
from castgauge.sources.task_files import new_file, require_empty_folder

_METRICS = {"mase": MASE(), "mae": MAE()}
_SETTING_COLUMNS = ["horizon", "seasonality"]
_ID_COLUMN = "id"
_TIMESTAMP_COLUMN = "timestamp"


def evaluate_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[int | str] | None = None,
    horizon: int | None = None,
    seasonality: int | None = None,
) -> DataFrame:
    """Build a task with resolved columns from each long-format catalog file, export the benchmark and score a baseline.

    `datasets` filters entries by id or unified id. Horizon and seasonality are inferred from each entry's resolution
    unless provided. Returns one row per file. Writes each file's series to `series/<file_id>.parquet` with one column
    per target, exports the corresponding tasks as YAML under `benchmark`, and reports `unscored_files` with reasons.
    """
    output = Output(spark, output_dir, "evaluate_catalog_files")
    entries = _entries(
        read_table(spark, data_dir, "datasets"),
        datasets,
        horizon=horizon,
        seasonality=seasonality,
    )
    raw_files = lookup_join(
        load_files(spark, data_dir, "long"), entries, ["dataset_id"], ["file_id"]
    )
    files = materialize(
        file_series.long_files(
            parse_tables(raw_files), keep=["task_name", *_SETTING_COLUMNS]
        ),
        "long-files",
    )
    series = materialize(
        file_series.long_series(files).join(
            files.select("file_id", *_SETTING_COLUMNS), "file_id"
        ),
        "series",
    )

    series_by_file = series.selectExpr(
        "file_id AS dataset_id", "series_id", "timestamps", "target"
    )
    first_error = F.min(
        concat(lit("series "), "series_id", lit(": "), get("problems", 0))
    ).alias("flaw")
    validation_errors = (
        SeriesProfile.of(series_by_file)
        .rows.groupBy(col("dataset_id").alias("file_id"))
        .agg(first_error)
    )
    file_summaries = (
        files.select("file_id", "path", "problem", "task_name", *_SETTING_COLUMNS)
        .join(
            _write_series_cache(
                series, require_empty_folder(spark, output.path("series"))
            ),
            "file_id",
            "left",
        )
        .join(validation_errors, "file_id", "left")
        .join(_compute_baseline_scores(series), "file_id", "left")
    )
    results = materialize(_with_status(file_summaries), "outcomes")

    column_roles = {
        "target": col("targets"),
        "id_column": lit(_ID_COLUMN),
        "timestamp_column": lit(_TIMESTAMP_COLUMN),
    }
    tasks = with_position(results.filter("targets IS NOT NULL"), ["file_id"])
    tasks = tasks.withColumns(
        column_roles | {"eval_metric": lit(MASE.name), "extra_metrics": lit([MAE.name])}
    )
    unscored = results.filter("status != 'ok'").select(
        "file_id", "path", "status", "reason"
    )
    run_concurrently(
        spark,
        lambda: write_documents(
            to_yaml_documents(tasks, TASKS_PER_FILE), output.path("benchmark"), ".yaml"
        ),
        lambda: output.report("unscored_files", unscored),
    )
    return results.select(
        "file_id",
        "task_name",
        *_SETTING_COLUMNS,
        "targets",
        "status",
        "num_forecasts",
        *_METRICS,
    )


def _entries(
    catalog: DataFrame, datasets: Sequence[int | str] | None, **overrides: int | None
) -> DataFrame:
    if any(value is not None and value < 1 for value in overrides.values()):
        raise ValueError("Horizon and seasonality must be 1 or more")
    if datasets is not None:
        ids = list(map(str, datasets))
        catalog = catalog.filter(
            col("dataset_id").cast("string").isin(ids) | col("unified_id").isin(ids)
        )
    inferred = frequency.settings_for_resolution(col("temporal_resolution"))
    settings = [
        coalesce(lit(overrides[name]), inferred[name]).alias(name)
        for name in _SETTING_COLUMNS
    ]
    return catalog.select("dataset_id", col("unified_id").alias("task_name"), *settings)


def _write_series_cache(series: DataFrame, cache_dir: str) -> DataFrame:
    """Return each file's `targets` and `dataset_path`. Evaluating the result writes the series to that path.

    Each file has its own schema, which a single Spark writer can't produce. A file's series fit in one Spark task,
    since its raw text did.
    """

    def write_file(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("target_name", "ascending"), ("series_id", "ascending")]
        )
        targets = table["target_name"].unique().to_pylist()
        n_series = len(table) // len(targets)
        target_cols = {
            name: table["target"].slice(i * n_series, n_series)
            for i, name in enumerate(targets)
        }
        file_name = f"{table['file_id'][0]}.parquet"
        key_cols = {
            _ID_COLUMN: table["series_id"][:n_series],
            _TIMESTAMP_COLUMN: table["timestamps"][:n_series],
        }
        with new_file(cache_dir, file_name) as stream:
            pq.write_table(pa.table(key_cols | target_cols), stream)
        return pa.table(
            {
                "file_id": table["file_id"][:1],
                "targets": [targets],
                "dataset_path": [f"{cache_dir}/{file_name}"],
            }
        )

    grouped = series.repartition(
        get_parallelism(series.sparkSession), "file_id"
    ).groupBy("file_id")
    return grouped.applyInArrow(
        write_file, "file_id bigint, targets array<string>, dataset_path string"
    )


def _compute_baseline_scores(series: DataFrame) -> DataFrame:
    """Compute seasonal naive scores per file, holding out the last `horizon` points of each series longer than that."""
    values = col("target")
    horizon = col("horizon")
    slots = series.filter(size(values) > horizon).withColumns(
        {
            "past": F.slice(values, 1, size(values) - horizon),
            "actual": arrays.tail(values, horizon),
            "quantile_levels": arrays.doubles([]),
        }
    )
    forecasts = SeasonalNaive().predict(scoring.with_scales(slots))
    pooled_scores = scoring.compute_pooled_scores(
        forecasts, ["file_id", "target_name"], _METRICS
    )
    means = [scoring.strict_mean(name).alias(name) for name in _METRICS]
    return pooled_scores.groupBy("file_id").agg(
        F.sum("n_series").alias("num_forecasts"), *means
    )


def _with_status(file_summaries: DataFrame) -> DataFrame:
    reasons = {
        "skipped": when(
            isnull("targets"), coalesce("problem", lit("no row has an id"))
        ),
        "bad_dataset": col("flaw"),
        "no_data": when(
            isnull("num_forecasts"), "no series is longer than the horizon"
        ),
    }
    status = coalesce(
        *(when(reason.isNotNull(), name) for name, reason in reasons.items()), lit("ok")
    )
    score_cols = {
        name: when(status == "ok", col(name)) for name in ("num_forecasts", *_METRICS)
    }
    return file_summaries.withColumns(
        {"status": status, "reason": coalesce(*reasons.values())} | score_cols
    )
