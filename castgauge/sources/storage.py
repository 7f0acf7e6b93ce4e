"""Storage utilities for intermediate results and job outputs.

Intermediate results are written to the shared directory configured in `spark.checkpoint.dir`, so they survive executor
loss. Caller-supplied paths are never overwritten or deleted.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from castgauge.session import is_local, get_parallelism
from castgauge.sources.tables import table_path

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="castgauge-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/castgauge-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, resolving the file system from the pattern."""
    file_system, glob = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def inspect_parquet_files(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the files at a Parquet path or glob and the first file's schema string, without running a Spark job."""
    try:
        files = sorted(
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .inputFiles()
        )
        if not files:
            raise FileNotFoundError(f"{path} holds no files")
        reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
        footer = reader.readFooter(
            spark.sparkContext._jsc.hadoopConfiguration(),
            _resolve_filesystem(spark, unquote(files[0]))[1],
        )
    except (PySparkException, Py4JJavaError) as error:
        raise FileNotFoundError(
            f"{path} names no Parquet files that can be read"
        ) from error
    return files, footer.getFileMetaData().getSchema().toString().partition("{")[2]


def _rebalance_by(frame: DataFrame, partition_col: str) -> DataFrame:
    # Rebalancing coalesces small partitions. In local mode per-file overhead dominates, so write from all cores.
    if is_local(frame.sparkSession):
        return frame.repartition(get_parallelism(frame.sparkSession), partition_col)
    return frame.hint("rebalance", col(partition_col))


def write_parquet(
    frame: DataFrame, path: str, partition_col: str | None = None, staged: bool = False
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory with a `_SUCCESS` marker, and return a scan of it.

    With `partition_col`, each value of that column gets a subdirectory. The files retain the column, so each
    subdirectory can also be read as a standalone table. Rows are shuffled by that column first; on a cluster, skewed
    partitions are split across tasks.

    Listing and opening many small subdirectories costs far more than reading their rows. With `staged`, the DataFrame
    is therefore materialized first, and the returned scan reads that compact copy.
    """
    if staged:
        frame = materialize(frame, "staged")
    writer = frame.write
    if partition_col is not None:
        rebalanced_df = _rebalance_by(frame, partition_col).withColumn(
            f"by_{partition_col}", col(partition_col)
        )
        writer = rebalanced_df.write.partitionBy(f"by_{partition_col}")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )
    return (
        frame
        if staged
        else frame.sparkSession.read.schema(frame.schema).parquet(
            path, recursiveFileLookup=True
        )
    )


def write_documents(documents_df: DataFrame, path: str, extension: str) -> None:
    """Write a single-column DataFrame to a new directory as one text file per row, with the given extension."""
    spark = documents_df.sparkSession
    documents_df.write.option("maxRecordsPerFile", 1).text(path)
    for part_file in list_paths(spark, f"{path}/part-*.txt"):
        file_system, source = _resolve_filesystem(spark, part_file)
        if not file_system.rename(
            source,
            _resolve_filesystem(spark, part_file.removesuffix(".txt") + extension)[1],
        ):
            raise OSError(f"Could not give {part_file} the ending {extension}")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for reuse by multiple downstream steps.

    The scratch directory created here is deleted when the Spark application exits.
    """
    path = make_scratch_path(frame.sparkSession, label)
    materialized_df = write_parquet(frame, path)
    file_system, scratch_dir = _resolve_filesystem(frame.sparkSession, path)
    file_system.deleteOnExit(scratch_dir)
    return materialized_df


def counted(frame: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached row count `Observation`, populated by the first action at no extra cost."""
    observation = Observation()
    return frame.observe(observation, count(lit(1)).alias("rows")), observation


@contextmanager
def warning_of_rows(frame: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the DataFrame to be written to `path`, then log a warning if it had any rows."""
    observed_df, observation = counted(frame)
    yield observed_df
    if num_rows := observation.get["rows"]:
        log.warning("%d rows need attention, see %s", num_rows, path)


class Output:
    """The output directory for a job's tables. Defaults to a new scratch directory.

    It uses the same layout as a data directory, so one job's output can be the next job's input.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = folder or make_scratch_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of `name` within the output directory."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, frame: DataFrame, partition_col: str | None = None
    ) -> DataFrame:
        """Write a table and return a scan of it. Fail rather than overwrite if the table already exists."""
        return write_parquet(frame, table_path(self.folder, name), partition_col)

    def report(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a table of rows that need attention, and log a warning if there are any."""
        with warning_of_rows(frame, table_path(self.folder, name)) as observed_df:
            return self.write(name, observed_df)
