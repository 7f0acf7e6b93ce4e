"""Utilities for processing Arrow batches in bounded memory and caching models on workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

SLICE_BYTES = 1 << 20
# Fixed overhead added to each row's size, so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from broadcast arguments. The caller must limit their size."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments: Any):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return the instance. It is cached across tasks in the broadcast value and released along with it."""
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def _row_sizes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _run_slices(labels: np.ndarray) -> list[slice]:
    boundaries = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split the rows into contiguous slices of at most `max_bytes`, not counting the last row of each slice."""
    sizes = _row_sizes(texts)
    return _run_slices((np.cumsum(sizes) - sizes) // max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge and split batches so that each holds about `max_bytes` in `column`, preserving row order."""
    pending = []
    total_bytes = 0
    for batch in batches:
        sizes = _row_sizes(batch[column])
        end_offsets = total_bytes + np.cumsum(sizes)
        for row_slice in _run_slices((end_offsets - sizes) // max_bytes):
            pending.append(batch[row_slice])
            if end_offsets[row_slice.stop - 1] // max_bytes > total_bytes // max_bytes:
                yield pa.concat_batches(pending)
                pending = []
            total_bytes = end_offsets[row_slice.stop - 1]
    if pending:
        yield pa.concat_batches(pending)


def readable(text: Column | str) -> Column:
    """Sanitise a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a sanitised text column in an Arrow UDF. It must return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return process_batch(readable(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=np.int64
    )
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with the raw bytes of each segment, without copying the values."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
