"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from castgauge.session import repartition_evenly
from castgauge.sources.storage import stored_bytes
from castgauge.sources.tables import require_columns, table_path

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
}
# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its required columns. Repartition text tables too small for one split per core."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[name], f"Table {name}")
    is_small = (
        stored_bytes(spark, path)
        < _MIN_SPLIT_BYTES * spark.sparkContext.defaultParallelism
    )
    return repartition_evenly(df) if is_small and name in ("documents", "pages") else df
