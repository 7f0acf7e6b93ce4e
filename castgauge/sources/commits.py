"""Crash-safe tables that jobs write to incrementally.

Each table is a directory of numbered Parquet directories, one per commit. A commit becomes visible once its `_SUCCESS`
marker exists, so it is atomic for readers. This requires no renames or deletes, so it also works on object stores.
Each table supports only one writer at a time.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, when
from pyspark.sql.types import StructType

from castgauge.sources.storage import list_paths, warning_of_rows, write_parquet

SEQUENCE = "sequence"
MAX_PARTS = 16

_SNAPSHOT = "whole"
_DELTA = "part"


class CommitFolder:
    """A table consisting of its latest snapshot and the deltas appended since.

    See `write_parquet` for `folder_per` and `staged`. Commits staged by this instance are read from the compact copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder_per: str | None = None,
        staged: bool = False,
    ):
        self.spark = spark
        self.folder_per = folder_per
        self.staged = staged
        self.path = path
        self._schema: StructType | None = None
        self._staged_writes: dict[str, DataFrame] = {}

    def live_paths(self) -> list[str]:
        """Return the active commit directories. All others are superseded or incomplete and can be deleted."""
        committed = [
            posixpath.dirname(marker)
            for marker in list_paths(self.spark, f"{self.path}/[0-9]*/_SUCCESS")
        ]
        snapshot_index = max(
            (index for index, path in enumerate(committed) if path.endswith(_SNAPSHOT)),
            default=0,
        )
        return committed[snapshot_index:]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.live_paths())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later commits don't affect the returned DataFrame."""
        commits = {posixpath.basename(path): path for path in self.live_paths()}
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}")
        scans = [scan for name, scan in self._staged_writes.items() if name in commits]
        if paths := [
            path for name, path in commits.items() if name not in self._staged_writes
        ]:
            reader = (
                self.spark.read
                if self._schema is None
                else self.spark.read.schema(self._schema)
            )
            scans.append(reader.parquet(*paths, recursiveFileLookup=True))
        return reduce(DataFrame.unionByName, scans)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows to the table and return a scan of them."""
        return self._commit(df, _DELTA)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table with a new snapshot and return a scan of it."""
        return self._commit(df, _SNAPSHOT)

    def report(self, df: DataFrame) -> DataFrame:
        """Replace the table with rows that need attention, logging a warning if there are any."""
        with warning_of_rows(df, self.path) as observed:
            return self.replace(observed)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        stored_keys = self.spark.read.schema(df.select(key).schema).parquet(
            *self.live_paths(), recursiveFileLookup=True
        )
        return (
            df.join(stored_keys.distinct(), key, "left_anti") if self.exists() else df
        )

    def append_unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Append only rows with new keys, so that retrying an interrupted run creates no duplicates."""
        return self.append(self.unseen(df, key))

    def _commit(self, df: DataFrame, kind: str) -> DataFrame:
        existing_paths = list_paths(self.spark, f"{self.path}/[0-9]*")
        version = (
            int(posixpath.basename(existing_paths[-1]).partition("-")[0]) + 1
            if existing_paths
            else 0
        )
        name = f"{version:010d}-{kind}"
        self._schema = df.schema
        scan = write_parquet(df, f"{self.path}/{name}", self.folder_per, self.staged)
        if self.staged:
            self._staged_writes[name] = scan
        return scan


@dataclass(frozen=True)
class MergeRules:
    """Rules for merging updates to the same key, ordered by their `sequence` column. Key comparison is null-safe.

    Each field tracks the sequence of the update that set it. Merging is therefore associative, commutative and
    idempotent: arrival order, batching and replays don't affect the result.
    """

    key: Sequence[str]
    latest: Sequence[str] = ()
    latest_non_null: Sequence[str] = ()
    earliest: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The columns exposed to readers."""
        return [*self.key, *self.latest, *self.latest_non_null, *self.earliest]

    def as_records(self, updates: DataFrame) -> DataFrame:
        """Convert each update to a standalone record with per-field sequence columns."""
        sequence = col(SEQUENCE)
        return updates.select(
            *self.columns,
            sequence,
            *(
                when(isnotnull(name), sequence).alias(_sequence_column_name(name))
                for name in self.latest_non_null
            ),
            *(sequence.alias(_sequence_column_name(name)) for name in self.earliest),
        )

    def fold(self, records: DataFrame) -> DataFrame:
        """Merge records into one per key. The aggregates combine map-side, so hot keys cause no skew."""
        aggregates: list[Column] = [F.max(SEQUENCE).alias(SEQUENCE)]
        aggregates += [max_by(name, SEQUENCE).alias(name) for name in self.latest]
        for names, value_agg, seq_agg in (
            (self.latest_non_null, max_by, F.max),
            (self.earliest, min_by, F.min),
        ):
            for name in names:
                seq_column = _sequence_column_name(name)
                aggregates += [
                    value_agg(name, seq_column).alias(name),
                    seq_agg(seq_column).alias(seq_column),
                ]
        return records.groupBy(*self.key).agg(*aggregates)

    def apply(self, updates: DataFrame) -> DataFrame:
        """Return the result of applying `updates` to an empty table."""
        return self.fold(self.as_records(updates)).select(*self.columns)


def _sequence_column_name(name: str) -> str:
    return f"{name}_{SEQUENCE}"


class UpsertTable:
    """A merge-on-read table with one row per key.

    A merge writes only its own deduplicated batch as a delta, so its cost depends only on the batch size. Once there
    are `MAX_PARTS` active commits, the next merge first compacts them into a snapshot. Files are sorted by the first
    key column, so filters on it can skip most files using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str, rules: MergeRules):
        self.folder = CommitFolder(spark, path)
        self.rules = rules

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return self.folder.exists()

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert a batch, creating the table if needed, and return a scan of the batch's merged records."""
        if len(self.folder.live_paths()) >= MAX_PARTS:
            self.folder.replace(self._folded(self.folder.read()))
        return self.folder.append(self._folded(self.rules.as_records(updates)))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.records().select(*self.rules.columns)

    def records(self) -> DataFrame:
        """Return the current rows, including the `sequence` of each row's latest update."""
        records = self.folder.read()
        return (
            self.rules.fold(records) if len(self.folder.live_paths()) > 1 else records
        )

    def last_sequence(self) -> Any:
        """Return the sequence of the latest update, or None if the table is missing or empty."""
        return (
            self.folder.read().agg(F.max(SEQUENCE)).first()[0]
            if self.exists()
            else None
        )

    def _folded(self, records: DataFrame) -> DataFrame:
        return self.rules.fold(records).sortWithinPartitions(self.rules.key[0])
