"""Shared source readers, checkpointing and exactly-once output for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_date, width_bucket
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.primitives.folders import HadoopPath
from tallyhouse.primitives.scratch import temporary_folder
from tallyhouse.schema import Table

_INBOX = "inbox"


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoint, state and tables in one directory.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. Writes are
    keyed by batch ID, which makes them idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopPath(spark, path)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger interval such as ``"5 minutes"``."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.store)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest micro-batch."""


def read_deliveries(
    spark: SparkSession, table: Table, input_path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path`` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_path)


def read_feeds(
    spark: SparkSession, input_paths: Mapping[Table, str], files_per_batch: int = 1000
) -> DataFrame:
    """Union several feeds into one stream with a struct column per feed. Each row populates exactly one column."""
    streams = [
        read_deliveries(spark, table, input_path, files_per_batch).select(
            struct("*").alias(table.name)
        )
        for table, input_path in input_paths.items()
    ]
    return reduce(
        lambda acc, stream: acc.unionByName(stream, allowMissingColumns=True), streams
    )


def select_feed_rows(batch: DataFrame, table: Table) -> DataFrame:
    """Extract one feed's rows from a ``read_feeds`` micro-batch."""
    return batch.filter(col(table.name).isNotNull()).select(f"{table.name}.*")


def replay(
    job: StreamJob,
    df: DataFrame,
    table: Table,
    arrival_col: str,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay a static DataFrame as a stream through a new job and return the job's result.

    Rows arrive in ``num_deliveries`` chunks, ordered by ``arrival_col`` with nulls last. The
    job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as folder:
        for _ in _simulate_deliveries(df, table, arrival_col, num_deliveries, folder):
            job.start(
                read_deliveries(spark, table, (folder / _INBOX).path)
            ).awaitTermination()
    return job.result()


def replay_feeds(
    job: StreamJob,
    feeds: Mapping[Table, DataFrame],
    arrival_col: str,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay several feeds through a job that consumes them as one stream. See ``replay``."""
    spark = job.folder.spark
    with temporary_folder(spark, "replay") as folder:
        input_paths = {table: (folder / table.name / _INBOX).path for table in feeds}
        simulators = [
            _simulate_deliveries(
                df, table, arrival_col, num_deliveries, folder / table.name
            )
            for table, df in feeds.items()
        ]
        for _ in zip_longest(*simulators):
            job.start(read_feeds(spark, input_paths)).awaitTermination()
    return job.result()


def _simulate_deliveries(
    df: DataFrame,
    table: Table,
    arrival_col: str,
    num_deliveries: int,
    folder: HadoopPath,
) -> Iterator[None]:
    """Partition the rows by arrival order and move one partition into the input directory per iteration."""
    sort_key = (
        unix_date(arrival_col)
        if dict(df.dtypes)[arrival_col] == "date"
        else col(arrival_col)
    )
    min_value, max_value = df.agg(F.min(sort_key), F.max(sort_key)).first()
    bucket = least(
        width_bucket(sort_key, lit(min_value), lit(max_value), num_deliveries),
        lit(num_deliveries),
    )
    staging_dir = folder / "waiting"
    df.select(*table.columns, bucket.alias("part")).write.partitionBy("part").parquet(
        staging_dir.path
    )
    if not staging_dir.children():
        df.select(*table.columns).write.parquet((staging_dir / "part=1").path)
    for partition_dir in sorted(
        staging_dir.children(), key=lambda child: int(child.name.removeprefix("part="))
    ):
        partition_dir.move_to(folder / _INBOX / partition_dir.name)
        yield
