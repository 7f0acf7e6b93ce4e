"""Parse and validate user-written task definitions, and apply their defaults."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    floor,
    forall,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_keys,
    parse_json,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    upper,
    when,
)

from castgauge.functions import arrays, calendar
from castgauge.functions.metrics import METRICS, quantile_metric_names
from castgauge.functions.text import (
    first_matching_name,
    format_iso_timestamp,
    texts,
    to_time,
)
from castgauge.operators.scoring import task_metrics
from castgauge.operators.series import ALL_NUMERIC
from castgauge.sources.schemas import METRIC_TYPE, LEGACY_FIELD_NAMES

IGNORED_FIELDS = ("lead_time",)
TASKS_PER_FILE = 10_000

# Order-insensitive array fields. They are sorted so that equivalent tasks produce the same setup.
_UNORDERED_FIELDS = (
    "quantile_levels",
    "target",
    "known_dynamic_columns",
    "past_dynamic_columns",
    "static_columns",
)
_RAW_PREFIX = "_written_"
_NUMERIC_TYPE_PATTERN = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"

Parser = Callable[[Column], Column]


def _has_type(value: Column, type_pattern: str) -> Column:
    return schema_of_variant(value).rlike(rf"\A({type_pattern})\z")


def _scalar_parser(type_pattern: str, dtype: str) -> Parser:
    return lambda value: when(_has_type(value, type_pattern), value.try_cast(dtype))


_count = _scalar_parser("BIGINT", "int")
_parse_number = _scalar_parser(_NUMERIC_TYPE_PATTERN, "double")
_parse_string = _scalar_parser("STRING", "string")
_parse_int_or_string = _scalar_parser("BIGINT|STRING", "string")


def _array_parser(parse_item: Parser) -> Parser:
    def parse_array(value: Column) -> Column:
        elements = transform(
            _scalar_parser("(?s)ARRAY<.*", "array<variant>")(value),
            lambda item: parse_item(item),
        )
        return arrays.let(
            elements, lambda parsed: when(forall(parsed, isnotnull), parsed)
        )

    return parse_array


def _metric(value: Column) -> Column:
    from_string = struct(_parse_string(value), lit(None)).cast(METRIC_TYPE)
    from_object = _scalar_parser(
        f"OBJECT<(epsilon: ({_NUMERIC_TYPE_PATTERN}|VOID), )?name: STRING>", METRIC_TYPE
    )(value)
    return arrays.let(
        coalesce(from_object, from_string),
        lambda metric: when(
            metric["name"].isNotNull(), metric.withField("name", upper(metric["name"]))
        ),
    )


def _parse_names(value: Column) -> Column:
    return when(_has_type(value, "STRING"), array(value.cast("string"))).otherwise(
        _array_parser(_parse_string)(value)
    )


def _parse_names_or_all(value: Column) -> Column:
    return when(_parse_string(value) == ALL_NUMERIC, texts([ALL_NUMERIC])).otherwise(
        _array_parser(_parse_string)(value)
    )


@dataclass(frozen=True)
class _FieldSpec:
    """Parser and default value for a task field.

    `read` converts a variant to a typed value, or null on a type mismatch. Fields without a default are nullable.
    """

    read: Parser
    default: Any = None


FIELDS = {
    "dataset_path": _FieldSpec(_parse_string),
    "dataset_config": _FieldSpec(_parse_string),
    "horizon": _FieldSpec(_count, 1),
    "num_windows": _FieldSpec(_count, 1),
    "initial_cutoff": _FieldSpec(_parse_int_or_string),
    "window_step_size": _FieldSpec(_parse_int_or_string),
    "min_context_length": _FieldSpec(_count, 1),
    "max_context_length": _FieldSpec(_count),
    "seasonality": _FieldSpec(_count, 1),
    "eval_metric": _FieldSpec(_metric, "MASE"),
    "extra_metrics": _FieldSpec(_array_parser(_metric), []),
    "quantile_levels": _FieldSpec(_array_parser(_parse_number), []),
    "id_column": _FieldSpec(_parse_string, "id"),
    "timestamp_column": _FieldSpec(_parse_string, "timestamp"),
    "target": _FieldSpec(_parse_names, "target"),
    "generate_univariate_targets_from": _FieldSpec(_parse_names_or_all),
    "known_dynamic_columns": _FieldSpec(_array_parser(_parse_string), []),
    "past_dynamic_columns": _FieldSpec(_array_parser(_parse_string), []),
    "static_columns": _FieldSpec(_array_parser(_parse_string), []),
    "task_name": _FieldSpec(_parse_string),
}


def _resolve_field(name: str) -> Column:
    """Return the field as a variant, trying its legacy names first, then its current name, then its default."""
    aliases = [*(old for old, new in LEGACY_FIELD_NAMES.items() if new == name), name]
    default = parse_json(lit(json.dumps(FIELDS[name].default)))
    return coalesce(
        *(try_element_at("_fields", lit(alias)) for alias in aliases), default
    )


def _raw_field(name: str) -> Column:
    return col(_RAW_PREFIX + name)


def _latest_cutoff() -> Column:
    """Return the cutoff, as a negative offset, at which the last window ends exactly at the end of the series."""
    return (
        -col("horizon").cast("bigint")
        - (col("num_windows").cast("bigint") - 1) * _step_in_points()
    )


def _step_in_points() -> Column:
    return when(isnull("window_step_size"), col("horizon")).otherwise(
        _count(_raw_field("window_step_size"))
    )


def _type_checks() -> dict[str, Column]:
    allowed_fields = texts([*FIELDS, *LEGACY_FIELD_NAMES, *IGNORED_FIELDS])
    checks = {
        "the entry is not a mapping": isnull("_fields"),
        "unknown field": size(array_except(map_keys("_fields"), allowed_fields)) > 0,
    }
    for name, spec in FIELDS.items():
        is_allowed_null = (
            is_variant_null(_raw_field(name)) if spec.default is None else lit(False)
        )
        checks[f"{name} has the wrong type"] = isnull(name) & ~is_allowed_null
    return checks


def _window_checks() -> dict[str, Column]:
    cutoff = _raw_field("initial_cutoff")
    calendar_step = _parse_string(_raw_field("window_step_size"))
    positive_int_fields = (
        "horizon",
        "num_windows",
        "seasonality",
        "min_context_length",
        "max_context_length",
    )
    return {
        **{f"{name} is below 1": col(name) < 1 for name in positive_int_fields},
        "window_step_size is below 1": coalesce(
            _step_in_points(), calendar.step_count(calendar_step)
        )
        < 1,
        "window_step_size has an unknown unit": ~calendar.step_unit(calendar_step).isin(
            *calendar.STEP_UNITS
        ),
        "a calendar step needs a time cutoff": calendar_step.isNotNull()
        & _parse_string(cutoff).isNull(),
        "initial_cutoff is not a time": _parse_string(cutoff).isNotNull()
        & isnull("_cutoff_time"),
        "initial_cutoff leaves no room for all windows": (_count(cutoff) < 0)
        & (_count(cutoff) > _latest_cutoff()),
    }


def _scoring_checks() -> dict[str, Column]:
    metrics = task_metrics()["name"]
    has_no_levels = size("quantile_levels") == 0
    is_multivariate = _parse_string(_raw_field("target")).isNull()
    return {
        "a level is not strictly between 0 and 1": exists(
            "quantile_levels", lambda q: (q <= 0) | (q >= 1)
        ),
        "unknown metric": size(
            array_except(metrics, texts(name.upper() for name in METRICS.names()))
        )
        > 0,
        "repeated metric": size(array_distinct(metrics)) < size(metrics),
        "a quantile metric needs levels": has_no_levels
        & arrays_overlap(metrics, texts(quantile_metric_names())),
        "the target list is empty": size("target") == 0,
        "a target list can't be made univariate": is_multivariate
        & isnotnull("generate_univariate_targets_from"),
    }


def validate_definitions(entries: DataFrame) -> DataFrame:
    """Validate the JSON task definition in `entry` and replace it with one column per setting, applying defaults.

    For invalid definitions, `reason` holds the first validation error and all settings are null. `old_names` lists the
    legacy field names a definition uses.
    """
    fields = try_parse_json("entry").try_cast("map<string, variant>")
    parsed = (
        entries.withColumn("_fields", arrays.compute_once(fields))
        .withColumns({_RAW_PREFIX + name: _resolve_field(name) for name in FIELDS})
        .withColumns(
            {name: spec.read(_raw_field(name)) for name, spec in FIELDS.items()}
        )
        .withColumn("_cutoff_time", to_time(col("initial_cutoff")))
    )
    checks = {
        **_type_checks(),
        "no dataset_path": isnull("dataset_path"),
        **_window_checks(),
        **_scoring_checks(),
    }

    parent_dirs = regexp_extract("dataset_path", r"((?:[^/]+/)?[^/]+)/[^/]*\z", 1)
    cutoff = coalesce(
        format_iso_timestamp(col("_cutoff_time")),
        "initial_cutoff",
        _latest_cutoff().cast("string"),
    )
    settings = {name: col(name) for name in FIELDS} | {
        "initial_cutoff": cutoff,
        "window_step_size": coalesce("window_step_size", col("horizon").cast("string")),
        **{name: sort_array(name) for name in _UNORDERED_FIELDS},
        "task_name": coalesce("task_name", "dataset_config", parent_dirs),
    }
    return parsed.withColumn("reason", first_matching_name(checks)).select(
        *(name for name in entries.columns if name != "entry"),
        "reason",
        array_intersect(map_keys("_fields"), texts(LEGACY_FIELD_NAMES)).alias(
            "old_names"
        ),
        *(
            when(isnull("reason"), value).alias(name)
            for name, value in settings.items()
        ),
    )


def to_yaml_documents(tasks: DataFrame, tasks_per_document: int) -> DataFrame:
    """Serialize tasks as YAML benchmark documents, ordered by position.

    `tasks` has a zero-based `position` and any subset of `FIELDS`. Each task is one line of JSON, which is valid YAML.
    """
    line = concat(
        lit("- "), to_json(struct(*(name for name in FIELDS if name in tasks.columns)))
    )
    lines = sort_array(collect_list(struct("position", line.alias("line"))))["line"]
    documents = tasks.groupBy(
        floor(col("position") / tasks_per_document).alias("number")
    )
    return (
        documents.agg(concat_ws("\n", lit("tasks:"), lines).alias("text"))
        .orderBy("number")
        .select("text")
    )
