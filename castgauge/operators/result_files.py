"""Extract results from parsed files: this library's summary files and third-party metric tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    upper,
)

from castgauge.functions import arrays, text
from castgauge.functions.metrics import STANDARD_METRICS
from castgauge.operators.file_series import (
    FILE_KEY,
    first_existing_column,
    with_problem,
)
from castgauge.operators.logs import standing
from castgauge.operators.matching import match_titles
from castgauge.sources.files import get_column_cells, row_count
from castgauge.sources.schemas import LEGACY_FIELD_NAMES, SETUP_COLUMNS, SUMMARY_COLUMNS
from castgauge.sources.storage import materialize

# Lower-case candidate names for the dataset and model columns of a results table, in order of preference.
DATASET_NAMES = ("dataset", "dataset_name", "task", "task_name", "name")
MODEL_NAMES = ("model", "model_name", "method")
UNKNOWN_MODEL = "unknown"

# Columns expected in every summary file because the leaderboard uses them.
EXPECTED_COLUMNS = (
    *SETUP_COLUMNS,
    "model_name",
    "test_error",
    "training_time_s",
    "inference_time_s",
    "num_forecasts",
    "trained_on_this_dataset",
    "lib_version",
)

_COLUMN_RENAMES = LEGACY_FIELD_NAMES | {name: name.lower() for name in STANDARD_METRICS}
_PARSERS = {
    "string": lambda cell: cell,
    "bigint": text.to_whole_number,
    "double": text.to_double,
    "boolean": text.to_boolean,
    "timestamp_ntz": text.to_time,
}

# String parsers for each summary column and standard metric column.
SUMMARY_PARSERS = {
    name: _PARSERS[data_type] for name, data_type in SUMMARY_COLUMNS.items()
}
SUMMARY_PARSERS |= {name.lower(): text.to_double for name in STANDARD_METRICS}


def _rename_columns(rename: Callable[[Column], Column]) -> Column:
    return transform(
        "columns", lambda column: column.withField("name", rename(column["name"]))
    )


def summary_files(parsed: DataFrame) -> DataFrame:
    """Validate summary files, normalise the names in `columns`, and list missing expected columns in `absent`."""
    names = col("columns.name")
    conflicts = [
        array_contains(names, old) & array_contains(names, new)
        for old, new in LEGACY_FIELD_NAMES.items()
    ]
    checks = {
        "summaries must be CSV or JSON": ~col("path").rlike(r"(?i)\.(csv|json)\z"),
        "a column has both its old and its new name": greatest(*conflicts),
    }
    renamed = _rename_columns(
        lambda name: coalesce(text.lookup(_COLUMN_RENAMES, name), name)
    )
    files = with_problem(parsed, checks).withColumn("columns", renamed)
    return files.withColumn("absent", array_except(text.texts(EXPECTED_COLUMNS), names))


def parse_summary_rows(files: DataFrame) -> DataFrame:
    """Explode valid summary files into one typed record per file and `row`; missing or unparseable cells are null."""
    typed_columns = [
        transform(get_column_cells(name), parse).alias(name)
        for name, parse in SUMMARY_PARSERS.items()
    ]
    column_arrays = files.filter("problem IS NULL").select(
        "file_id", row_count().alias("_rows"), *typed_columns
    )
    exploded = column_arrays.withColumn("row", explode(arrays.indices(col("_rows"))))
    return exploded.select(
        "file_id",
        "row",
        *(get(name, col("row")).alias(name) for name in SUMMARY_PARSERS),
    )


def result_files(parsed: DataFrame) -> DataFrame:
    """Extract each results file's dataset column (`names`), model column (`models`) and metric columns (`metrics`)."""
    metric_names = [name.lower() for name in STANDARD_METRICS]
    files = parsed.withColumn("columns", _rename_columns(lower)).select(
        *FILE_KEY,
        "path",
        "problem",
        get_column_cells(first_existing_column(DATASET_NAMES)).alias("names"),
        get_column_cells(first_existing_column(MODEL_NAMES)).alias("models"),
        F.filter("columns", lambda column: column["name"].isin(metric_names)).alias(
            "metrics"
        ),
    )
    return with_problem(files, {"no column names the dataset": isnull("names")})


def extract_reported_metrics(files: DataFrame) -> DataFrame:
    """Return the last numeric value, by file and then row, for each lower-case dataset `name`, model and metric."""
    row_index = col("row")
    metric_columns = files.filter("problem IS NULL").select(
        "*", posexplode("metrics").alias("place", "metric")
    )
    cells = metric_columns.select(
        "*", posexplode("metric.cells").alias("row", "cell")
    ).select(
        struct("file_id", row_index, "place").alias("written_at"),
        lower(col("names")[row_index]).alias("name"),
        coalesce(col("models")[row_index], lit(UNKNOWN_MODEL)).alias("model_name"),
        upper("metric.name").alias("metric_name"),
        text.to_number(col("cell")).alias("metric_value"),
        col("path").alias("source_file"),
    )
    return standing(
        cells.dropna(subset=["name", "metric_value"]),
        ["name", "model_name", "metric_name"],
        "written_at",
    )


def attach_datasets(metrics: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add `dataset_id` by matching each reported name to a dataset title; null if unmatched."""
    metrics = materialize(metrics, "reported")
    return metrics.join(
        materialize(match_titles(metrics, datasets), "title-matches"), "name", "left"
    )


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Keep the latest value per matched dataset, model and metric, since several names can resolve to one dataset."""
    key = ["dataset_id", "model_name", "metric_name"]
    matched = metrics.filter("dataset_id IS NOT NULL")
    return standing(matched, key, "written_at").select(
        *key, "metric_value", "source_file"
    )
