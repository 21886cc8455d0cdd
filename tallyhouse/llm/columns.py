"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import iter_chunks

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of columns of any type, as a struct of two longs."""
    return struct(
        *[xxhash64(lit(half), *columns).alias(f"half{half}") for half in (0, 1)]
    )


def apply_in_chunks(
    kernel_factory: Callable[[], Kernel],
    column: Column,
    return_type: DataType | str,
    chunk_size: int = 1 << 20,
) -> Column:
    """Apply a kernel to a column of texts or lists in small chunks to limit its memory use.

    ``kernel_factory`` is called once per task. Spark and Python both hold several copies of each Arrow
    batch, so this also sets a small batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for chunk in iter_chunks(batches, chunk_size):
            kernel = kernel or kernel_factory()
            yield kernel(chunk)

    return arrow_udf(apply, return_type)(column)


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unnest_columns(df: DataFrame, **output_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``output_columns``, overwriting columns of the same name."""
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
