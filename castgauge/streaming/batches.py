"""Shared micro-batch utilities for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, unix_date

from castgauge.sources.commits import SEQUENCE
from castgauge.sources.partitioned import PartitionedTable
from castgauge.sources.storage import Output

DEFAULT_BUCKETS = 32


def run_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: Output,
    every: str | None,
) -> None:
    """Call `handler` on each micro-batch. Stop after the available data, unless `every` sets a trigger interval."""
    writer = df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", output.path("stream_checkpoint")
    )
    query = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def revise(table: PartitionedTable, updates_df: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a micro-batch's recomputed rows, replacing rows with the same keys from earlier batches."""
    return table.merge(updates_df.withColumn(SEQUENCE, lit(batch_id).cast("bigint")))


def week_number() -> Column:
    """Return the number of whole weeks from the Unix epoch to `week_end`, for use as a partition key."""
    return floor(unix_date(col("week_end").cast("date")) / 7)
