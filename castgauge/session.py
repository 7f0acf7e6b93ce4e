"""SparkSession helpers and library-specific configuration."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_ROWS = "spark.castgauge.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.castgauge.maxBroadcastBytes"
MIN_SEGMENT_ROWS = "spark.castgauge.minSegmentRows"

_LIBRARY_DEFAULTS = {
    MAX_BROADCAST_ROWS: 200_000,
    MAX_BROADCAST_BYTES: 64 << 20,
    MIN_SEGMENT_ROWS: 50_000,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates more classes than the default codegen cache holds. Disabling per-session class loaders, which
    # only multi-user applications need, also means that each class is compiled once per JVM.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Cap the file listing tasks for tables partitioned by dataset or week, instead of running one per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Datasets written by pandas contain nanosecond timestamps, which Spark cannot read by default.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for. Any other session works too."""
    builder = SparkSession.builder.appName("castgauge").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Read a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_LIBRARY_DEFAULTS[name])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for expensive stages.

    This is the core count in local mode. A cluster may scale up, so it uses at least the shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether a file scan has so few input splits that more than half the cores would be idle."""
    return (
        2 * scan.rdd.getNumPartitions()
        < scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores, for expensive work on a scan that `has_few_splits`."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(package: str) -> None:
    """Pickle a package's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[package])
