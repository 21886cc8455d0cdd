"""Atomic changes to a directory of plain Parquet tables.

A change is first staged under ``_changes/staged``, where it can be validated, then committed by a
single rename to ``_changes/committed``. Its files are then moved into the tables in staging order.
Any writer that finds a committed change completes the remaining moves, so a failure at any point
neither loses nor duplicates rows. Replaced tables are archived under ``_changes/published``.

Requires a single writer at a time and a file system with atomic renames.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.schema import MONTH_PARTITION
from tallyhouse.sources.tables import (
    SCHEMA_FILE,
    is_unpartitioned,
    write_empty_file,
    write_once,
)

_STAGED = "_changes/staged"
_COMMITTED = "_changes/committed"
_PUBLISHED = "_changes/published"
_PARALLEL_MOVES = 16


class _StagedStep(NamedTuple):
    """Step metadata parsed from a staging directory name."""

    number: int
    action: str
    entry: str


class StagedChange:
    """A set of staged appends and overwrites for the tables in ``root``.

    Reusing a ``name`` resumes an interrupted change, keeping the steps it had already staged.
    """

    def __init__(self, root: HadoopPath, name: str | None = None):
        self._root = root
        self._folder = root / _STAGED / (name or uuid.uuid4().hex)
        self._is_unnamed = name is None
        self._steps = {
            _parse_step(step_dir).entry: step_dir
            for step_dir in self._folder.children()
        }
        last_number = max(
            (_parse_step(step_dir).number for step_dir in self._steps.values()),
            default=0,
        )
        self._step_numbers = itertools.count(last_number + 1)

    def has(self, entry: str) -> bool:
        return entry in self._steps

    def staged(self, entry: str) -> DataFrame:
        return self._root.spark.read.parquet(self._steps[entry].path)

    def append(self, entry: str, df: DataFrame) -> DataFrame:
        """Stage an append using the table's partition layout. The result is readable until the commit.

        Empty input creates an empty table if none exists, and leaves an existing table's files untouched.
        """
        table_path = self._root / entry
        staged_df = self._stage(
            "append",
            entry,
            df.drop(MONTH_PARTITION) if is_unpartitioned(table_path) else df,
        )
        if table_path.exists() and staged_df.isEmpty():
            self._steps.pop(entry).remove()
            return staged_df.limit(0)
        return staged_df

    def replace(self, entry: str, df: DataFrame) -> DataFrame:
        """Stage a full table overwrite. The result is readable until the commit."""
        return self._stage("replace", entry, df)

    def replace_months(
        self, entry: str, df: DataFrame, months: Sequence[date]
    ) -> DataFrame:
        """Stage an overwrite of the given month partitions. Months with no rows in ``df`` are emptied."""
        staged_df = self._stage("restate", entry, df)
        for month in months:
            partition_dir = self._steps[entry] / f"{MONTH_PARTITION}={month}"
            if not partition_dir.exists():
                write_empty_file(df.schema, partition_dir / "part-empty.parquet")
        return staged_df

    def commit(self, name: str | None = None) -> None:
        """Commit and publish the change. Pass a ``name`` so later runs can detect it with ``was_committed``."""
        if self._steps:
            self._folder.move_to(self._root / _COMMITTED / (name or self._folder.name))
            publish_committed_changes(self._root)

    def abandon(self) -> None:
        """Delete an unnamed change's uncommitted files. Named changes are kept so they can be resumed."""
        if self._is_unnamed:
            self._folder.remove()

    def _stage(self, action: str, entry: str, df: DataFrame) -> DataFrame:
        if self.has(entry):
            raise ValueError(f"{entry} is already part of this change")
        step_dir = self._folder / f"{next(self._step_numbers):03d}-{action}-{entry}"
        staged_df = write_once(df, step_dir)
        if MONTH_PARTITION in df.columns:
            write_empty_file(df.schema, step_dir / SCHEMA_FILE)
        self._steps[entry] = step_dir
        return staged_df


def publish_committed_changes(root: HadoopPath) -> None:
    """Publish all committed changes, resuming any that are partially published."""
    for change_dir in list_pending_changes(root):
        for step_dir in change_dir.children():
            _, action, entry = _parse_step(step_dir)
            table_path = root / entry
            if action == "replace":
                _set_aside(table_path, change_dir / "_replaced" / entry)
            elif action == "restate":
                for partition_dir in step_dir.children():
                    _set_aside(
                        table_path / partition_dir.name,
                        change_dir / "_restated" / entry / partition_dir.name,
                    )
            elif table_path.is_file():
                table_path.move_to(step_dir / "part-original.parquet")
            _move_files(step_dir, table_path)
        change_dir.move_to(root / _PUBLISHED / change_dir.name)


def list_pending_changes(root: HadoopPath) -> list[HadoopPath]:
    """List the changes that are committed but not yet fully published."""
    return (root / _COMMITTED).children()


def was_committed(root: HadoopPath, name: str) -> bool:
    return any((root / stage / name).exists() for stage in (_COMMITTED, _PUBLISHED))


def list_published_changes(root: HadoopPath) -> list[HadoopPath]:
    """List the directories of fully published changes."""
    return (root / _PUBLISHED).children()


def was_replaced(root: HadoopPath, entry: str) -> bool:
    """Return whether any change has fully overwritten the table."""
    change_dirs = list_published_changes(root) + list_pending_changes(root)
    return any(
        (change_dir / "_replaced" / entry).exists() for change_dir in change_dirs
    )


def _parse_step(step_dir: HadoopPath) -> _StagedStep:
    number, action, entry = step_dir.name.split("-", 2)
    return _StagedStep(int(number), action, entry)


def _set_aside(source: HadoopPath, archive_path: HadoopPath) -> None:
    if source.exists():
        source.move_to(archive_path)
    else:
        archive_path.create()


def _move_files(source: HadoopPath, target: HadoopPath) -> None:
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        futures = [
            pool.submit(src.move_to, dst)
            for src, dst in _plan_merge_moves(source, target)
        ]
    for future in futures:
        future.result()


def _plan_merge_moves(
    source: HadoopPath, target: HadoopPath
) -> Iterator[tuple[HadoopPath, HadoopPath]]:
    """Yield the renames that merge two directories. Spark file names are unique, so only directories can collide."""
    if target.exists():
        for child in source.children():
            yield from _plan_merge_moves(child, target / child.name)
    else:
        yield source, target
