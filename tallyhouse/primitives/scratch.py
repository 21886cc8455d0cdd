"""Scratch storage that is shared by all executors and survives executor loss.

It is located in the directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.primitives.folders import HadoopPath


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch directory. Local sessions fall back to a temporary one, deleted on exit."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage for reuse or to truncate lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    """Return a unique path under the scratch directory."""
    return HadoopPath(spark, get_scratch_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[HadoopPath]:
    """Yield a unique scratch path and delete it when the ``with`` block exits."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    The files are deleted when the ``with`` block exits. In loops, prefer this to a checkpoint,
    which retains a size estimate that compounds with every join.
    """
    with temporary_folder(spark, purpose) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            path = (folder / uuid.uuid4().hex).path
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
