"""Build model inputs for each evaluation window in the formats that forecasting libraries expect.

To prevent data leakage, these DataFrames never contain future values of targets or past-only covariates.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from castgauge.functions import arrays
from castgauge.functions.names import column
from castgauge.functions.text import texts
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import with_position
from castgauge.operators.predictions import as_predictions
from castgauge.operators.series import numeric_columns
from castgauge.operators.windows import (
    KEPT_KEY,
    SLOT_KEY,
    WINDOW_KEY,
    Benchmark,
    is_covariate,
    is_known_covariate,
    is_target,
)
from castgauge.sources.storage import materialize
from castgauge.sources.tables import SchemaError

KNOWN_PREFIX = "known_"
PAST_ONLY_PREFIX = "past_only_"
STATIC_PREFIX = "static_"
MISSING_CODE = -1
MAX_INLINE_VOCABULARY_SIZE = 64

_VOCABULARY_KEY = [*WINDOW_KEY, "feature"]


def _visible_past(benchmark: Benchmark, name: str) -> Column:
    used_as_target = is_target(name) if name in benchmark.targets else lit(False)
    used_as_covariate = (
        is_covariate(name) if name in benchmark.covariate_columns else lit(False)
    )
    return when(used_as_target | used_as_covariate, benchmark.past(name))


def _past_and_future(benchmark: Benchmark, name: str) -> Column:
    return concat(benchmark.past(name), benchmark.future(name))


def build_window_inputs(benchmark: Benchmark) -> DataFrame:
    """Build `past_*` and `future_*` arrays per window and retained series. Columns the task does not use are null."""
    covariates = benchmark.covariate_columns
    return benchmark.kept.select(
        *KEPT_KEY,
        benchmark.past("timestamps").alias("past_timestamps"),
        benchmark.future("timestamps").alias("future_timestamps"),
        *(
            _visible_past(benchmark, n).alias(f"past_{n}")
            for n in dict.fromkeys([*benchmark.targets, *covariates])
        ),
        *(
            when(is_known_covariate(name), benchmark.future(name)).alias(
                f"future_{name}"
            )
            for name in covariates
        ),
        *(benchmark.static(name).alias(name) for name in benchmark.static_columns),
    )


def slot_inputs(benchmark: Benchmark) -> DataFrame:
    """Build the univariate input for a `Forecaster`, with one row per slot (window, series and target).

    Each row has the task settings, the target's `past`, the timestamps, and one prefixed column per covariate and
    role: `known_*` covers past and future, `past_only_*` covers the past, and `static_*` is a scalar.
    """
    covariates = benchmark.covariate_columns
    return benchmark.slots.select(
        *SLOT_KEY,
        "horizon",
        "seasonality",
        "quantile_levels",
        "eval_metric",
        "past",
        "past_length",
        benchmark.past("timestamps").alias("past_timestamps"),
        benchmark.future("timestamps").alias("future_timestamps"),
        *(
            when(is_known_covariate(n), _past_and_future(benchmark, n)).alias(
                KNOWN_PREFIX + n
            )
            for n in covariates
        ),
        *(
            when(is_covariate(n) & ~is_known_covariate(n), benchmark.past(n)).alias(
                PAST_ONLY_PREFIX + n
            )
            for n in covariates
        ),
        *(
            benchmark.static(name).alias(STATIC_PREFIX + name)
            for name in benchmark.static_columns
        ),
    )


def build_series_inputs(benchmark: Benchmark) -> DataFrame:
    """Build the multivariate input, with one row per window and retained series that has at least one target.

    The `past`, `future` and `static` structs have one field per column, which is null unless the task exposes it to
    models. `targets` lists the columns to forecast.
    """
    covariates = benchmark.covariate_columns
    past_fields = (
        _visible_past(benchmark, name).alias(name)
        for name in dict.fromkeys([*benchmark.targets, *covariates])
    )
    future_fields = (
        when(is_known_covariate(name), benchmark.future(name)).alias(name)
        for name in covariates
    )
    static_fields = (
        benchmark.static(name).alias(name) for name in benchmark.static_columns
    )
    return benchmark.kept.select(
        *KEPT_KEY,
        "horizon",
        "seasonality",
        "quantile_levels",
        "static_columns",
        sort_array(array_intersect("target", texts(benchmark.targets))).alias(
            "targets"
        ),
        struct(benchmark.past("timestamps").alias("timestamps"), *past_fields).alias(
            "past"
        ),
        struct(
            benchmark.future("timestamps").alias("timestamps"), *future_fields
        ).alias("future"),
        struct("series_id", *static_fields).alias("static"),
    ).filter("size(targets) > 0")


def multivariate_frames(benchmark: Benchmark) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten `build_series_inputs` into past, future and static DataFrames with a column per target and covariate."""
    inputs_df = build_series_inputs(benchmark)

    def explode_points(struct_name: str) -> DataFrame:
        field_names = inputs_df.schema[struct_name].dataType.names[1:]
        exploded_df = inputs_df.select(
            "*", posexplode(f"{struct_name}.timestamps").alias("_at", "timestamp")
        )
        return exploded_df.select(
            *KEPT_KEY,
            "timestamp",
            *(col(struct_name)[name][col("_at")].alias(name) for name in field_names),
        )

    return (
        explode_points("past"),
        explode_points("future"),
        inputs_df.select(*WINDOW_KEY, "static.*"),
    )


@dataclass(frozen=True)
class LongInput:
    """Univariate long-format input for each window, with one row per slot and timestamp.

    `max_context` caps the number of past points per slot, for models with a limited context length.
    """

    benchmark: Benchmark
    id_column: str = "unique_id"
    time_column: str = "ds"
    target_column: str = "y"
    max_context: int | None = None

    def __post_init__(self) -> None:
        reserved_names = {
            *SLOT_KEY,
            *self.benchmark.covariate_columns,
            *self.benchmark.static_columns,
        }
        if conflicts := reserved_names & {
            self.id_column,
            self.time_column,
            self.target_column,
        }:
            raise SchemaError(
                f"Other columns already have the names {sorted(conflicts)}"
            )

    def points(self) -> DataFrame:
        """Return past and future rows, flagged by `is_future`, with the static values on every row."""
        benchmark = self.benchmark
        covariates = self.benchmark.covariate_columns
        static_columns = self.benchmark.static_columns

        def truncate_context(past: Column) -> Column:
            return (
                past
                if self.max_context is None
                else arrays.tail(past, self.max_context)
            )

        def get_covariate_values(name: str) -> Column:
            past = truncate_context(benchmark.past(name))
            return when(
                is_known_covariate(name), concat(past, benchmark.future(name))
            ).when(is_covariate(name), past)

        arrays_df = benchmark.slots.select(
            *self._key(),
            concat(
                truncate_context(benchmark.past("timestamps")),
                benchmark.future("timestamps"),
            ).alias("_times"),
            truncate_context(col("past")).alias("_past"),
            *(get_covariate_values(name).alias(name) for name in covariates),
            *(benchmark.static(name).alias(name) for name in static_columns),
        )
        index = col("_at")
        return arrays_df.select(
            "*", posexplode_outer("_times").alias("_at", "_time")
        ).select(
            *WINDOW_KEY,
            column(self.id_column),
            col("_time").alias(self.time_column),
            (index >= size("_past")).alias("is_future"),
            get("_past", index).alias(self.target_column),
            *(get(column(name), index).alias(name) for name in covariates),
            *map(column, static_columns),
        )

    def past(self) -> DataFrame:
        """Return the training rows, with the target and covariates."""
        return (
            self.points()
            .filter("NOT is_future")
            .drop("is_future", *self.benchmark.static_columns)
        )

    def future(self) -> DataFrame:
        """Return the rows to forecast, with timestamps and known covariates."""
        return (
            self.points()
            .filter("is_future")
            .drop("is_future", self.target_column, *self.benchmark.static_columns)
        )

    def static(self) -> DataFrame:
        """Return one row of static values per slot."""
        values = [
            self.benchmark.static(name).alias(name)
            for name in self.benchmark.static_columns
        ]
        return self.benchmark.slots.select(*self._key(), *values)

    def to_predictions(
        self,
        model_output_df: DataFrame,
        model_name: str,
        point_column: str = "prediction",
    ) -> DataFrame:
        """Convert a model's output for `future()` into the prediction format that `evaluate` expects.

        `model_output_df` has the window, ID and time columns, the point forecast, and one column named after each
        quantile level, such as "0.1". Rows are joined on key and timestamp, so their order doesn't matter and other
        timestamps are ignored. A missing or duplicate step produces a forecast of the wrong length.
        """
        quantile_columns = [
            name for name in model_output_df.columns if re.fullmatch(r"0\.\d+", name)
        ]
        timestamp = explode(self.benchmark.future("timestamps")).alias(self.time_column)
        expected_df = self.benchmark.slots.select(
            *self._key(), "series_id", "target_name", timestamp
        )
        values = (
            column(name).cast("double").alias(name)
            for name in (point_column, *quantile_columns)
        )
        steps = sort_array(collect_list(struct(column(self.time_column), *values)))
        matched_df = expected_df.join(
            model_output_df.drop("series_id", "target_name"),
            [*WINDOW_KEY, self.id_column, self.time_column],
        )
        forecasts_df = matched_df.groupBy(*SLOT_KEY).agg(
            steps[point_column].alias("forecast"),
            arrays.doubles(map(float, quantile_columns)).alias("quantile_levels"),
            array(*(steps[name] for name in quantile_columns))
            .cast("array<array<double>>")
            .alias("quantiles"),
        )
        return as_predictions(forecasts_df, model_name)

    def _key(self) -> list[Column | str]:
        suffixed_id = concat_ws("_", "series_id", "target_name")
        return [
            *WINDOW_KEY,
            when(size("target") > 1, suffixed_id)
            .otherwise(col("series_id"))
            .alias(self.id_column),
        ]


def build_feature_arrays(benchmark: Benchmark, include_text: bool = True) -> DataFrame:
    """Build one float array per window, retained series and covariate. Only known covariates include future values.

    Strings are ordinal-encoded per window, with the same codes for past and future values.
    """
    numeric_covariates = [
        name
        for name in benchmark.covariate_columns
        if name in numeric_columns(benchmark.series)
    ]
    categorical_covariates = [
        name for name in benchmark.covariate_columns if name not in numeric_covariates
    ]
    features_df = _explode_covariates(benchmark, numeric_covariates, "float")
    if include_text and categorical_covariates:
        features_df = features_df.unionByName(
            _encode_texts(
                _explode_covariates(benchmark, categorical_covariates, "string")
            )
        )
    return features_df


def _explode_covariates(
    benchmark: Benchmark, names: list[str], element_type: str
) -> DataFrame:
    def build_entry(name: str) -> Column:
        is_known = is_known_covariate(name)
        values = when(is_known, _past_and_future(benchmark, name)).otherwise(
            benchmark.past(name)
        )
        fields = struct(
            lit(name),
            when(is_known, "known").otherwise("past"),
            values.cast(f"array<{element_type}>"),
        )
        return when(is_covariate(name), fields)

    entry_type = (
        f"struct<feature: string, role: string, feature_values: array<{element_type}>>"
    )
    entries = array(*map(build_entry, names)).cast(f"array<{entry_type}>")
    return benchmark.kept.select(*KEPT_KEY, inline(array_compact(entries)))


def _encode_texts(features_df: DataFrame) -> DataFrame:
    """Replace each string with its index in the sorted vocabulary of its window and feature, at any cardinality."""
    categories_df = features_df.select(
        *_VOCABULARY_KEY, explode(array_distinct("feature_values")).alias("text")
    )
    vocabulary_df = materialize(categories_df.dropna().distinct(), "vocabulary")
    if (
        vocabulary_df.groupBy(*_VOCABULARY_KEY)
        .count()
        .filter(col("count") > MAX_INLINE_VOCABULARY_SIZE)
        .isEmpty()
    ):
        return _encode_within_rows(features_df, vocabulary_df)
    return _encode_by_join(features_df, vocabulary_df)


def _encode_within_rows(features_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Encode low-cardinality features by joining the vocabulary to each row, which avoids exploding the arrays."""
    vocabulary_arrays_df = vocabulary_df.groupBy(*_VOCABULARY_KEY).agg(
        sort_array(collect_list("text")).alias("texts")
    )

    def encode(text: Column) -> Column:
        return coalesce(array_position("texts", text) - 1, lit(MISSING_CODE)).cast(
            "float"
        )

    joined_df = lookup_join(
        features_df, vocabulary_arrays_df, _VOCABULARY_KEY, ["series_id"], "left"
    )
    return joined_df.withColumn(
        "feature_values", transform("feature_values", encode)
    ).drop("texts")


def _encode_by_join(features_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Encode high-cardinality features by ranking the vocabulary in segments and joining it to the exploded values."""
    group_keys = [*KEPT_KEY, "feature", "role"]
    codes_df = with_position(vocabulary_df, ["text"], keys=_VOCABULARY_KEY)
    exploded_df = features_df.select(
        *group_keys, posexplode("feature_values").alias("at", "text")
    )
    encoded_df = lookup_join(
        exploded_df, codes_df, [*_VOCABULARY_KEY, "text"], ["series_id"], "left"
    )
    code = coalesce("position", lit(MISSING_CODE)).cast("float").alias("code")
    return encoded_df.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("at", code)))["code"].alias("feature_values")
    )
