"""Incrementally maintained tables with idempotent writes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.filters import collect_months, filter_by_months
from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.frames import union_all
from tallyhouse.primitives.joins import get_new_distinct_rows
from tallyhouse.schema import MONTH_PARTITION
from tallyhouse.sources.tables import cluster_by_date, write_once


class VersionedTable:
    """A table stored as numbered full snapshots, where the highest version is current.

    The version number tracks input progress as a batch ID or transaction key. Data and progress
    are therefore committed atomically, and readers never see a partially written table.
    """

    def __init__(self, folder: HadoopPath):
        self._folder = folder

    def version(self) -> int | None:
        """Return the current version, or None before the first write."""
        return max(
            (int(child.name.removeprefix("v")) for child in self._folder.children()),
            default=None,
        )

    def read(self) -> DataFrame:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder}")
        return self._folder.spark.read.parquet((self._folder / f"v{version}").path)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        return write_once(df, self._folder / f"v{version}")

    def merge(
        self, df: DataFrame, version: int, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``df`` with the current snapshot, apply ``combine``, and write the result as ``version``."""
        if self.version() is not None:
            df = df.unionByName(self.read().select(*df.columns))
        return self.write(combine(df), version)


class BatchTable:
    """An append-only Parquet table with one ``batch=N`` directory per micro-batch. Pass a schema to skip inference."""

    def __init__(self, folder: HadoopPath, schema: StructType | None = None):
        self._folder, self._schema = folder, schema

    def batch_ids(self) -> list[int]:
        return sorted(
            int(child.name.removeprefix("batch=")) for child in self._folder.children()
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        return write_once(df, self._folder / f"batch={batch_id}")

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no batches to read in {self._folder}")
        reader = (
            self._folder.spark.read.schema(self._schema)
            if self._schema
            else self._folder.spark.read
        )
        return reader.parquet(
            *[(self._folder / f"batch={batch_id}").path for batch_id in batch_ids]
        )


class DeduplicatedTable:
    """A table of streamed transactions, deduplicated no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` would shuffle all copies of a row to one task and keep every row in the
    state store. Instead, rows are stored by batch. Every ``fan_in`` batches are also compacted into a run
    partitioned by month, every ``fan_in`` runs into a larger run, and so on. Each batch therefore scans a
    logarithmic number of runs, pruned to its own months. The first column narrows the lookup further.
    """

    def __init__(self, folder: HadoopPath, schema: StructType, fan_in: int = 4):
        self._batches = BatchTable(folder, schema)
        self._runs = folder / "_runs"
        self._schema, self._fan_in = schema, fan_in

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the distinct rows not seen in earlier batches, unless this batch exists, and return its stored rows."""
        if not batch_id:
            return self._batches.append(df.distinct(), batch_id)
        months = collect_months(df)
        existing_df = union_all(
            filter_by_months(run, months).select(*df.columns)
            for run in self.parts(batch_id)
        )
        return self._batches.append(
            get_new_distinct_rows(df, existing_df, self._schema.names[0]), batch_id
        )

    def parts(self, before: int) -> list[DataFrame]:
        """Return the batches from 0 to ``before`` (exclusive), compacted into as few runs as possible."""
        runs, run_size = [], 1
        while before:
            if before % (run_size * self._fan_in):
                before -= run_size
                runs.append(self._run(before, run_size))
            else:
                run_size *= self._fan_in
        return runs

    def read(self) -> DataFrame:
        return self._batches.read()

    def _run(self, start_id: int, run_size: int) -> DataFrame:
        if run_size == 1:
            return self._batches.read([start_id])
        run_dir = self._runs / f"{start_id}-{start_id + run_size - 1}"
        child_size = run_size // self._fan_in
        if run_dir.exists():
            return run_dir.spark.read.schema(self._schema).parquet(run_dir.path)
        runs = [
            self._run(i, child_size).drop(MONTH_PARTITION)
            for i in range(start_id, start_id + run_size, child_size)
        ]
        return write_once(cluster_by_date(union_all(runs)), run_dir)


class MergedTable:
    """A merge-on-read table with one row per key (e.g. customer). Each micro-batch writes only the keys it updates.

    ``combine`` reduces each key's rows to one and must be insensitive to row order and duplicates.
    It is applied on read, and its result is snapshotted every ``snapshot_interval`` batches, so a
    read never has to merge more than that many batches.
    """

    _SEED = -1

    def __init__(
        self,
        folder: HadoopPath,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_interval: int = 16,
    ):
        self._snapshots = VersionedTable(folder / "snapshots")
        self._updates = BatchTable(folder / "updates")
        self._combine = combine
        self._snapshot_every = snapshot_interval

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot before the first batch. Later calls have no effect."""
        if self._snapshots.version() is None:
            self._snapshots.write(df, self._SEED)

    def has(self, batch_id: int) -> bool:
        return batch_id in self._updates.batch_ids()

    def update(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        if batch_id and batch_id % self._snapshot_every == 0:
            self._snapshots.write(
                self._combine(union_all(self.parts(before=batch_id))), batch_id - 1
            )
        return self._updates.append(df, batch_id)

    def parts(self, before: float = math.inf) -> list[DataFrame]:
        """Return the snapshot and later updates, unmerged. Pass the latest batch ID as ``before`` to exclude it."""
        version = self._snapshots.version()
        delta_ids = [
            i
            for i in self._updates.batch_ids()
            if (version is None or version < i) and i < before
        ]
        return ([] if version is None else [self._snapshots.read()]) + (
            [self._updates.read(delta_ids)] if delta_ids else []
        )

    def read(self) -> DataFrame:
        dfs = self.parts()
        if not dfs:
            raise FileNotFoundError("no batch has been stored yet")
        return self._combine(union_all(dfs))
