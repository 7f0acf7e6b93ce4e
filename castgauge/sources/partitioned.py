"""Upsert tables for streaming state. Read and write costs scale with the affected partitions, not the table size."""

import posixpath
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from castgauge.operators.joins import broadcast_if_small
from castgauge.sources.commits import MAX_PARTS, MergeRules
from castgauge.sources.storage import list_paths, write_parquet

_PARTITION = "partition"
_COMPACTED = "folded"
_DELTA = "part"
_EMPTY = "empty"


def hash_bucket(num_buckets: int, *key_cols: str) -> Column:
    """Hash the key columns to a bucket number in the range [0, num_buckets)."""
    return pmod(xxhash64(*key_cols), lit(num_buckets))


class PartitionedTable:
    """A persisted table with one row per key, partitioned by `partition`, an integer expression derived from the key.

    As in `CommitFolder`, each commit is a numbered directory that becomes visible once complete, and only one writer is
    supported at a time. A commit has one subdirectory per affected partition. A partition that reaches `MAX_PARTS`
    subdirectories is compacted into one, without reading or rewriting other partitions. Use at most a few thousand
    partitions, since their paths are held in memory. `partition` is not required to read the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MergeRules,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.rules = rules
        self.partition = partition
        self._pieces: dict[int, list[str]] = defaultdict(list)
        self._schema: StructType | None = None
        commit_paths = list_paths(spark, f"{path}/[0-9]*")
        self._next = (
            int(posixpath.basename(commit_paths[-1]).partition("-")[0]) + 1
            if commit_paths
            else 0
        )
        for commit_path in map(
            posixpath.dirname, list_paths(spark, f"{path}/[0-9]*/_SUCCESS")
        ):
            self._register(commit_path)
            if commit_path.endswith(_EMPTY):
                self._schema = spark.read.parquet(commit_path).schema

    def exists(self) -> bool:
        """Return whether a merge has initialized the table, even if that merge didn't finish."""
        return self._schema is not None

    def live_paths(self) -> list[str]:
        """Return the subdirectories in the current table snapshot. All others are superseded or uncommitted."""
        return sorted(path for paths in self._pieces.values() for path in paths)

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert a batch, creating the table if needed, and return a scan of the batch's records merged by key."""
        records_df = self.rules.fold(self.rules.as_records(updates_df))
        if self._schema is None:
            self._schema = write_parquet(
                self.spark.createDataFrame([], records_df.schema),
                self._new_path(_EMPTY),
            ).schema
        delta_paths = self._commit(records_df, _DELTA)
        if to_compact := [
            partition
            for partition in delta_paths
            if len(self._pieces[partition]) >= MAX_PARTS
        ]:
            self._commit(
                self.rules.fold(self._scan(self._paths_of(to_compact))), _COMPACTED
            )
        return self._scan(delta_paths.values())

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(list(self._pieces), None)

    def read_groups(self, batch_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the current rows that match the batch on `key_cols`. These columns must determine `partition`."""
        keys_df = batch_df.select(*key_cols).distinct()
        return self._current(
            [row[0] for row in keys_df.select(self.partition).distinct().collect()],
            keys_df,
        )

    def _current(self, partitions: list[int], keys_df: DataFrame | None) -> DataFrame:
        records_df = self._scan(self._paths_of(partitions))
        if keys_df is not None:
            records_df = records_df.join(
                broadcast_if_small(keys_df), keys_df.columns, "left_semi"
            )
        is_compacted = all(
            len(self._pieces.get(partition, ())) <= 1 for partition in partitions
        )
        return (records_df if is_compacted else self.rules.fold(records_df)).select(
            *self.rules.columns
        )

    def _paths_of(self, partitions: Iterable[int]) -> list[str]:
        return [
            path for partition in partitions for path in self._pieces.get(partition, ())
        ]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _new_path(self, commit_type: str) -> str:
        self._next += 1
        return f"{self.path}/{self._next - 1:010d}-{commit_type}"

    def _commit(self, records_df: DataFrame, commit_type: str) -> dict[int, str]:
        path = self._new_path(commit_type)
        write_parquet(
            records_df.withColumn(_PARTITION, self.partition), path, _PARTITION
        )
        return self._register(path)

    def _register(self, commit_path: str) -> dict[int, str]:
        """Register the subdirectories of a completed commit and return them keyed by partition."""
        paths = {
            int(path.rpartition("=")[2]): path
            for path in list_paths(self.spark, f"{commit_path}/by_{_PARTITION}=*")
        }
        for partition, path in paths.items():
            self._pieces[partition] = (
                [path]
                if commit_path.endswith(_COMPACTED)
                else [*self._pieces[partition], path]
            )
        return paths
