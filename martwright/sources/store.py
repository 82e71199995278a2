"""Warehouse tables stored as Parquet folders, with a versioned manifest of the current ones.

Overwriting a folder in place leaves readers with a partial table if the job fails. Every write
therefore goes to a new folder and is committed only when the next manifest version references it::

    <root>/<table>/<write id>/[partition=<n>/]part-*.parquet
    <root>/_pointer/00000007.json

Reading a table scans its current folders. Files are never deleted, so a DataFrame remains a valid
snapshot after later writes. Only one application may write to a store at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.key_filter import split_by_bloom_filter
from martwright.operators.rows import union_all
from martwright.runtime import (
    new_temp_path,
    attach_observation,
    estimate_partition_count,
)
from martwright.sources.files import FileSystemClient
from martwright.sources.tables import LazyTables, MissingTable, Tables

ProgressMarker = int | str | None

# Merges rewrite partitioned tables repeatedly, which justifies stronger compression.
_REWRITTEN_CODEC = "zstd"

# Limits the query plan size of a rewrite. Above this limit, each scan reads more files.
_MAX_SCANS = 128


def range_partitioning(column: str, width: int, num_partitions: int) -> str:
    """Return SQL assigning ranges of ``width`` ids to partitions round-robin, for data locality."""
    return f"pmod(coalesce({column}, 0) div {width}, {num_partitions})"


def hash_partitioning(column: str, num_partitions: int) -> str:
    """Return a hash partitioning SQL expression, for keys with no useful ordering."""
    return f"pmod(xxhash64({column}), {num_partitions})"


class TableVersion(NamedTuple):
    """Metadata of a table or a single write. ``rows`` is the row count of the latest write."""

    schema: str = ""
    folders: Sequence[str] = ()
    partitioning: str | None = None
    rows: int = 0
    mark: ProgressMarker = None


VersionUpdate = Callable[[dict[str, TableVersion]], None]


class Store:
    """The tables under one root folder, named like ``"star/fact_sales"``.

    A write may carry a *mark* that says how far its input has been consumed, such as a batch time
    or a micro-batch number. It is published together with the rows, which lets a restarted job
    skip exactly what is done.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark, str(root))
        self.root = self.files.root
        self._switching = threading.RLock()
        self._number, self._pointer = 0, {}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the shared temporary folder."""
        return cls(spark, new_temp_path(spark, purpose))

    def exists(self, name: str) -> bool:
        """Return whether the table is in the manifest."""
        return name in self._tables()

    def mark(self, name: str) -> ProgressMarker:
        """Return the table's latest progress marker since it was last replaced, or None."""
        return self._tables().get(name, TableVersion()).mark

    def folders(self, name: str) -> list[str]:
        """Return the table's current data folders, excluding superseded ones."""
        return [f"{self.root}/{folder}" for folder in self._version(name).folders]

    def layer(self, layer: str) -> Tables:
        """Return the tables of one layer, keyed by unqualified name."""
        return LazyTables(lambda name: self.read(f"{layer}/{name}"))

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of ``near`` map to."""
        return self.written(self._near(name, near)[0])

    def written(self, version: TableVersion) -> DataFrame:
        """Read the rows in a version's folders."""
        paths = [f"{self.root}/{folder}" for folder in version.folders]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def replace(
        self,
        name: str,
        df: DataFrame,
        mark: ProgressMarker = None,
        partitioning: str | None = None,
    ) -> TableVersion:
        """Overwrite the table with ``df``, which should already be clustered by any partitioning."""
        new_version = self._write(name, df, partitioning)._replace(mark=mark)
        self.publish(lambda tables: tables.update({name: new_version}))
        return new_version

    def append(
        self, name: str, df: DataFrame, mark: ProgressMarker = None
    ) -> TableVersion:
        """Append rows, creating the table if it does not exist."""
        partitioning = self._tables().get(name, TableVersion()).partitioning
        return self._swap(name, (), self._write(name, df, partitioning), mark)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        near: DataFrame | None = None,
        mark: ProgressMarker = None,
        key: Sequence[str] = (),
    ) -> TableVersion:
        """Rewrite the partitions affected by ``near``, or all of them, by applying ``transform``.

        With default arguments, this compacts the folders of many appends into one. Pass ``key`` if
        ``transform`` only modifies rows whose key is in ``near``: the remaining rows of those
        partitions are then copied unchanged, without a shuffle.
        """
        old_version, affected_partitions = self._near(name, near)
        df, unchanged_df = self.written(old_version), None
        if key and affected_partitions:
            df, unchanged_df = split_by_bloom_filter(
                _scan_in_small_splits(df), near, key
            )
        df = transform(df)
        if len(affected_partitions) > 1:
            df = cluster_by_partition(df, old_version.partitioning)
        if unchanged_df is not None:
            df = df.unionByName(unchanged_df)
        return self._swap(
            name,
            old_version.folders,
            self._write(name, df, old_version.partitioning),
            mark,
        )

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], mark: ProgressMarker = None
    ) -> TableVersion:
        """Upsert ``df``, replacing all existing rows that have a matching non-null key.

        All rows with the same key must be in one partition. ``df`` is evaluated several times, so
        it should be cheap to compute.
        """
        if not self.exists(name):
            return self.replace(name, df, mark)

        def merge(target_df: DataFrame) -> DataFrame:
            return (
                target_df.join(df, list(key), "left_anti")
                .unionByName(df)
                .select(*target_df.columns)
            )

        return self.rewrite(name, merge, df, mark, key)

    def split(
        self,
        df: DataFrame,
        is_rejected: Column,
        accepted_target: tuple[str, Sequence[str]],
        rejected_target: tuple[str, Sequence[str]],
        partitioning: str = "0",
    ) -> tuple[TableVersion, TableVersion]:
        """Overwrite a table and its quarantine in one pass. Each target is ``(name, columns)``."""
        flagged_df, observation = attach_observation(
            df.withColumn("rejected", is_rejected), bad=F.count_if("rejected")
        )
        split_partitioning = f"2 * ({partitioning}) + int(rejected)"
        combined = self._write(
            accepted_target[0], flagged_df, split_partitioning, codec=None
        )

        def build_version(
            rejected_flag: int, row_count: int, columns: Sequence[str]
        ) -> TableVersion:
            folders = [
                folder
                for folder in combined.folders
                if _parse_partition_id(folder) % 2 == rejected_flag
            ]
            schema = df.select(*columns).schema.toDDL()
            return TableVersion(
                schema, folders, f"2 * ({partitioning}) + {rejected_flag}", row_count
            )

        accepted = build_version(
            0, combined.rows - observation.get["bad"], accepted_target[1]
        )
        rejected = build_version(1, observation.get["bad"], rejected_target[1])
        self.publish(
            lambda tables: tables.update(
                {accepted_target[0]: accepted, rejected_target[0]: rejected}
            )
        )
        return accepted, rejected

    def advance(self, name: str, mark: ProgressMarker) -> None:
        """Update the progress marker without changing any rows."""
        self._swap(name, (), TableVersion(), mark)

    def forget(self, *prefixes: str) -> None:
        """Remove tables with any of these name prefixes from the manifest, keeping their files."""

        def drop_tables(tables: dict[str, TableVersion]) -> None:
            for name in [name for name in tables if name.startswith(prefixes)]:
                del tables[name]

        self.publish(drop_tables)

    @contextmanager
    def together(self) -> Iterator[Store]:
        """Open a transaction whose changes are committed atomically if the block succeeds."""
        transaction = _TransactionStore(self)
        yield transaction
        if transaction.changes:
            self.publish(*transaction.changes)

    def publish(self, *changes: VersionUpdate) -> None:
        """Commit changes by writing the next manifest version and renaming it into place."""
        with self._switching:
            tables = dict(self._tables())
            for change in changes:
                change(tables)
            temp_path = f"{self.root}/_pointer/{uuid.uuid4().hex}.draft"
            self.files.write_text(
                temp_path, json.dumps({n: v._asdict() for n, v in tables.items()})
            )
            self.files.move(temp_path, self._pointer_path(self._number + 1))
            self._number, self._pointer = self._number + 1, tables

    def _tables(self) -> dict[str, TableVersion]:
        """Return the latest manifest.

        Uses exponential search from the last known version to avoid a directory listing.
        """
        with self._switching:
            version_number, step = self._number, 1
            while step:
                found = self.files.exists(self._pointer_path(version_number + step))
                version_number, step = (
                    (version_number + step, step * 2)
                    if found
                    else (version_number, step // 2)
                )
            if version_number > self._number:
                entries = json.loads(
                    self.files.read_text(self._pointer_path(version_number))
                )
                self._number, self._pointer = version_number, {
                    n: TableVersion(**v) for n, v in entries.items()
                }
            return self._pointer

    def _pointer_path(self, version_number: int) -> str:
        return f"{self.root}/_pointer/{version_number:08d}.json"

    def _version(self, name: str) -> TableVersion:
        version = self._tables().get(name)
        if version is None:
            raise MissingTable(f"{self.root}/{name}")
        return version

    def _near(self, name: str, near: DataFrame | None) -> tuple[TableVersion, set[int]]:
        """Return the table version pruned to the partitions ``near`` maps to, and their ids."""
        version = self._version(name)
        if not version.partitioning:
            return version, set()
        if near is None:
            return version, set(map(_parse_partition_id, version.folders))
        partition_ids = set(
            near.agg(F.collect_set(F.expr(version.partitioning))).first()[0]
        )
        folders = [
            folder
            for folder in version.folders
            if _parse_partition_id(folder) in partition_ids
        ]
        return version._replace(folders=folders), partition_ids

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioning: str | None,
        codec: str | None = _REWRITTEN_CODEC,
    ) -> TableVersion:
        folder = f"{name}/{uuid.uuid4().hex}"
        partition = F.expr(partitioning or "0")
        observed_df, observation = attach_observation(
            df, rows=F.count("*"), partitions=F.collect_set(partition)
        )
        if partitioning:
            writer = observed_df.withColumn("partition", partition).write.partitionBy(
                "partition"
            )
            writer.parquet(f"{self.root}/{folder}", compression=codec)
            folders = [
                f"{folder}/partition={value}"
                for value in sorted(observation.get["partitions"])
            ]
        else:
            observed_df.write.parquet(f"{self.root}/{folder}")
            folders = [folder]
        return TableVersion(
            df.schema.toDDL(), folders, partitioning, observation.get["rows"]
        )

    def _swap(
        self,
        name: str,
        removed_folders: Sequence[str],
        new_version: TableVersion,
        mark: ProgressMarker,
    ) -> TableVersion:
        def swap_folders(tables: dict[str, TableVersion]) -> None:
            old_version = tables.get(name, new_version._replace(folders=()))
            removed = set(removed_folders)
            folders = [
                *(folder for folder in old_version.folders if folder not in removed),
                *new_version.folders,
            ]
            latest_mark = old_version.mark if mark is None else mark
            tables[name] = old_version._replace(
                folders=folders, rows=new_version.rows, mark=latest_mark
            )

        self.publish(swap_folders)
        return new_version


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _scan_in_small_splits(df: DataFrame) -> DataFrame:
    """Rescan the input files with a task count suited to their row count, without a shuffle.

    A partitioned write sorts all rows in a task, and Spark sizes tasks by compressed bytes, which
    can mean millions of rows. Each scan is spread over all cores, so more scans give smaller tasks.
    """
    spark = df.sparkSession
    files = sorted(map(unquote, df.inputFiles()))
    cores = spark.sparkContext.defaultParallelism
    if len(files) <= cores:
        return df
    files_per_scan = ceil(
        len(files) / min(ceil(estimate_partition_count(df) / cores), _MAX_SCANS)
    )
    groups = (
        files[start : start + files_per_scan]
        for start in range(0, len(files), files_per_scan)
    )
    return union_all(spark.read.schema(df.schema).parquet(*group) for group in groups)


class _TransactionStore(Store):
    """A store that buffers its changes until commit and can read its own uncommitted writes."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._pointer = store._tables()
        self.changes: list[VersionUpdate] = []

    def publish(self, *changes: VersionUpdate) -> None:
        with self._switching:
            tables = dict(self._pointer)
            for change in changes:
                change(tables)
            self._pointer = tables
            self.changes += changes

    def _tables(self) -> dict[str, TableVersion]:
        return self._pointer


def cluster_by_partition(df: DataFrame, partitioning: str) -> DataFrame:
    """Rebalance rows by partition to limit the output file count. Spark splits large partitions."""
    rebalanced_df = df.withColumn("partition", F.expr(partitioning)).hint(
        "rebalance", "partition"
    )
    return rebalanced_df.drop("partition")
