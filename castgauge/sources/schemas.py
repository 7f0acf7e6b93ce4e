"""Required schemas for the input tables. See the README for column descriptions."""

# Columns that identify a task setup in an evaluation summary. The window count and step size are excluded.
SETUP_COLUMNS = {
    "dataset_path": "string",
    "dataset_config": "string",
    "horizon": "bigint",
    "initial_cutoff": "string",
    "min_context_length": "bigint",
    "max_context_length": "bigint",
    "seasonality": "bigint",
    "eval_metric": "string",
    "extra_metrics": "string",
    "quantile_levels": "string",
    "id_column": "string",
    "timestamp_column": "string",
    "target": "string",
    "generate_univariate_targets_from": "string",
    "known_dynamic_columns": "string",
    "past_dynamic_columns": "string",
    "static_columns": "string",
}

# All columns that a summary file may contain for a run.
SUMMARY_COLUMNS = {
    "model_name": "string",
    **SETUP_COLUMNS,
    "num_windows": "bigint",
    "window_step_size": "string",
    "dataset_id": "bigint",
    "test_error": "double",
    "mase": "double",
    "mae": "double",
    "rmse": "double",
    "wql": "double",
    "training_time_s": "double",
    "inference_time_s": "double",
    "num_forecasts": "bigint",
    "trained_on_this_dataset": "boolean",
    "lib_version": "string",
    "ran_at": "timestamp_ntz",
}

# Maps field names in older benchmark and summary files to their current names.
LEGACY_FIELD_NAMES = {
    "cutoff": "initial_cutoff",
    "num_rolling_windows": "num_windows",
    "rolling_step_size": "window_step_size",
    "target_column": "target",
    "multiple_target_columns": "generate_univariate_targets_from",
}

METRIC_TYPE = "struct<name:string,epsilon:double>"

TABLES = {
    # In a series table, extra array columns are targets or covariates, and extra scalar columns are static values.
    "series": {
        "dataset_id": "bigint",
        "series_id": "string",
        "timestamps": "array<timestamp_ntz>",
    },
    "eval_tasks": {
        "task_id": "bigint",
        "dataset_id": "bigint",
        "horizon": "int",
        "num_windows": "int",
        "initial_cutoff": "string",
        "window_step_size": "string",
        "min_context_length": "int",
        "max_context_length": "int",
        "seasonality": "int",
        "eval_metric": METRIC_TYPE,
        "extra_metrics": f"array<{METRIC_TYPE}>",
        "quantile_levels": "array<double>",
        "target": "array<string>",
        "known_dynamic_columns": "array<string>",
        "past_dynamic_columns": "array<string>",
        "static_columns": "array<string>",
    },
    "predictions": {
        "prediction_id": "bigint",
        "task_id": "bigint",
        "model_name": "string",
        "window_idx": "int",
        "series_id": "string",
        "target_name": "string",
        "forecast": "array<double>",
        "quantiles": "array<struct<level:double,forecast:array<double>>>",
    },
    "observations": {
        "obs_id": "bigint",
        "dataset_id": "bigint",
        "item_id": "string",
        "ts": "timestamp_ntz",
        "demand": "double",
        "visits": "bigint",
    },
    "forecast_rows": {
        "row_id": "bigint",
        "dataset_id": "bigint",
        "model_name": "string",
        "unique_id": "string",
        "cutoff": "timestamp_ntz",
        "ds": "timestamp_ntz",
        "prediction": "double",
        "samples": "array<double>",
    },
    "summaries": {"summary_id": "bigint", **SUMMARY_COLUMNS},
    "datasets": {
        "dataset_id": "bigint",
        "unified_id": "string",
        "title": "string",
        "homepage": "string",
        "paper_url": "string",
        "source_name": "string",
        "dataset_origin": "string",
        "enrich_skip": "int",
        "dedup_action": "string",
        "temporal_resolution": "string",
        "publisher": "string",
        "organization": "string",
        "pub_year": "int",
        "doi": "string",
        "dataloader_created": "int",
        "content_length": "bigint",
        "content_disposition": "string",
        "overrides": "struct<target:string,horizon:int,seasonality:int,max_series:int>",
        "trained_models": "array<string>",
    },
    "dataset_tasks": {"dataset_id": "bigint", "task_type": "string"},
    "download_log": {
        "log_id": "bigint",
        "dataset_id": "bigint",
        "status": "string",
        "download_url": "string",
        "url_type": "string",
        "local_path": "string",
        "file_size_bytes": "bigint",
        "error_message": "string",
        "logged_at": "timestamp_ntz",
    },
    "metric_log": {
        "write_id": "bigint",
        "dataset_id": "bigint",
        "model_name": "string",
        "metric_name": "string",
        "prediction_length": "int",
        "context_window": "int",
        "dataset_split": "string",
        "metric_value": "double",
        "source_file": "string",
        "computed_by": "string",
        "notes": "string",
        "created_at": "timestamp_ntz",
    },
    "publications": {
        "ref_id": "bigint",
        "kind": "string",
        "code": "string",
        "publisher": "string",
        "organization": "string",
        "pub_year": "int",
    },
    "run_reports": {
        "report_id": "bigint",
        "task_id": "bigint",
        "model_name": "string",
        "window_idx": "int",
        "training_time_s": "double",
        "inference_time_s": "double",
        "extra_info": "array<struct<name:string,value:string>>",
    },
    # Any extra columns other than `series_key` come from the hosted datasets.
    "hosted_series": {"dataset_path": "string", "dataset_config": "string"},
    "networks": {
        "network_id": "bigint",
        "model_name": "string",
        "context_length": "int",
        "quantile_levels": "array<double>",
        "onnx_file": "binary",
    },
    "raw_files": {
        "file_id": "bigint",
        "dataset_id": "bigint",
        "kind": "string",
        "path": "string",
        "content": "string",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
