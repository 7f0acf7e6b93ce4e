"""Apply NumPy functions to batches of series through an Arrow UDF."""

import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

BatchFunction = Callable[[np.ndarray, int, int], Mapping[str, Sequence]]

MIN_MIXED_BATCH_LENGTH = 10

_POINTS_PER_CALL = 100_000
_MAX_SERIES_PER_CALL = 512


def apply_in_batches(
    function: BatchFunction,
    fields: str,
    context: Column,
    season: Column,
    horizon: Column,
    mixed: bool = False,
) -> Column:
    """Apply `function(values, season, horizon)` in batches, returning a struct of `fields`, `seconds` and `error`.

    The function receives a matrix of equal-length series, one per row, and returns one value per series for each
    field. If a batch raises, its series are retried individually, and only those that fail again get null fields.

    Setting `mixed` allows variable-length batches, which need far fewer calls. The function then receives a sequence
    of series, longest first, and their maximum horizon; each returned array is truncated to its series' horizon.
    Series shorter than one season or `MIN_MIXED_BATCH_LENGTH` are still batched by exact length.
    """
    result_type = StructType.fromDDL(f"{fields}, seconds double, error string")
    arrow_type = to_arrow_type(result_type)
    array_fields = (
        [field.name for field in result_type if isinstance(field.dataType, ArrayType)]
        if mixed
        else []
    )

    def run_batches(
        contexts: pa.Array, seasons: pa.Array, horizons: pa.Array
    ) -> pa.Array:
        series = contexts.to_numpy(zero_copy_only=False)
        steps = horizons.to_pylist()
        lengths = list(map(len, series))
        rows_by_shape = defaultdict(list)
        for row, (length, period, n_steps) in enumerate(
            zip(lengths, seasons.to_pylist(), steps)
        ):
            shape = (
                min(length, max(period or 0, MIN_MIXED_BATCH_LENGTH))
                if mixed
                else (length, n_steps)
            )
            rows_by_shape[period, shape].append(row)
        results = np.empty(len(series), dtype=object)
        for (period, _), rows in rows_by_shape.items():
            rows.sort(key=lengths.__getitem__, reverse=True)
            while rows:
                batch_size = min(
                    _POINTS_PER_CALL // lengths[rows[0]] + 1, _MAX_SERIES_PER_CALL
                )
                batch, rows = rows[:batch_size], rows[batch_size:]
                values = series[batch] if mixed else np.stack(series[batch])
                for row, result in zip(
                    batch,
                    _try_run_batch(
                        function, values, period, max(steps[row] for row in batch)
                    ),
                ):
                    results[row] = result | {
                        name: result[name][: steps[row]]
                        for name in array_fields
                        if name in result
                    }
        return pa.array(results.tolist(), arrow_type)

    return arrow_udf(run_batches, result_type).asNondeterministic()(
        context, season, horizon
    )


def _try_run_batch(
    function: BatchFunction, values: np.ndarray, season: int, horizon: int
) -> list[dict]:
    start_time = time.perf_counter()
    try:
        with np.errstate(all="ignore"):
            outputs = function(values.copy(), season, horizon)
    except Exception as error:
        if len(values) > 1:
            retry_batches = np.split(values, len(values))
            return [
                result
                for batch in retry_batches
                for result in _try_run_batch(function, batch, season, horizon)
            ]
        outputs = {"error": [repr(error)]}
    seconds_per_series = (time.perf_counter() - start_time) / len(values)
    return [
        dict(zip(outputs, row_values), seconds=seconds_per_series)
        for row_values in zip(*outputs.values())
    ]
