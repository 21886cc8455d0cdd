"""Fault injection helpers that simulate a job crash at a chosen point or the loss of executor shuffle output."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyhouse.primitives.folders import HadoopPath


@contextmanager
def stopped_before(is_the_point: Callable[[str], bool]) -> Iterator[None]:
    """Fail the first rename whose target path satisfies `is_the_point`, and assert that the block raises."""
    original_move_to = HadoopPath.move_to

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if is_the_point(target.path):
            raise InterruptedError("stopped by the test")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopPath, "move_to", move_or_fail)
        yield


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float = 0.7, times: int = 20
) -> Iterator[None]:
    """Periodically unregister all shuffle output, forcing Spark to rerun completed tasks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_thread = threading.Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
