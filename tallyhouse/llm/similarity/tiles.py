"""Group the build and probe sides of each bucket into tiles of bounded size, even for skewed buckets."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint


def assign_tiles(build_df: DataFrame, probe_df: DataFrame, capacity: int) -> DataFrame:
    """Union both sides and replicate each row to every ``tile`` that needs it. ``is_resident`` marks build rows.

    Both inputs need ``bucket``, ``node`` and ``weight`` columns, and are read more than once. Each side of
    a bucket is hashed into blocks with a total weight of about ``capacity``, and each pair of blocks is a
    tile. Every probe row is therefore paired with every build row of its bucket in exactly one tile.
    """
    is_build_side = col("is_resident")
    members = build_df.withColumn("is_resident", lit(True)).unionByName(
        probe_df.withColumn("is_resident", lit(False)), allowMissingColumns=True
    )

    def count_blocks(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, col("weight"))) / capacity)

    grids_df = members.groupBy("bucket").agg(
        count_blocks(is_build_side).alias("rows"),
        count_blocks(~is_build_side).alias("columns"),
    )
    joined_df = lookup_join(members, checkpoint(grids_df.dropna()), "bucket", "inner")
    num_rows = col("rows")
    num_columns = col("columns")
    num_replicas = when(is_build_side, num_columns).otherwise(num_rows)
    replicated_df = joined_df.withColumn(
        "facing", explode(sequence(lit(0), num_replicas - 1))
    )
    row = when(is_build_side, pmod(xxhash64("node"), num_rows)).otherwise(col("facing"))
    column = when(is_build_side, col("facing")).otherwise(
        pmod(xxhash64("node"), num_columns)
    )
    return replicated_df.withColumn("tile", row * num_columns + column).drop(
        "rows", "columns", "facing", "weight"
    )


def in_each_tile(
    members: DataFrame, meet: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``meet`` to the build and probe rows of each tile, skipping tiles where either side is empty."""

    def process_tile(tile: pa.Table) -> pa.Table:
        build_rows = tile.filter(tile["is_resident"])
        probe_rows = tile.filter(pc.invert(tile["is_resident"]))
        return (
            meet(build_rows, probe_rows)
            if len(build_rows) and len(probe_rows)
            else pa.table({})
        )

    return members.groupBy("bucket", "tile").applyInArrow(process_tile, schema)
