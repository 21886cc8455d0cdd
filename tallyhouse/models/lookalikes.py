"""Lookalike modelling: find the most similar borrowers for each customer without a loan."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tallyhouse.functions import money
from tallyhouse.functions.columns import deviation
from tallyhouse.models import geometry
from tallyhouse.primitives.scratch import checkpoint

# Pickle the geometry module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(geometry)

FEATURE_COLUMNS = ["age", "credit_score", "annual_income", "current_balance"]

# Number of borrowers sampled per cell to build the k-d tree.
_SAMPLE_PER_CELL = 24


def find_lookalike_borrowers(
    dim_customer: DataFrame,
    k: int = 5,
    borrowers_per_cell: int = 512,
    seekers_per_search: int = 20_000,
    sample_size: int = 1_600_000,
) -> DataFrame:
    """Find each non-borrower's exact ``k`` nearest borrowers by age, credit score, income and balance.

    Features are scaled by their standard deviation, and customers with a missing feature are excluded.
    A k-d tree partitions the feature space into cells with similar borrower counts. Each non-borrower is
    a query point whose own cell is searched first. The k-th match there sets a radius, and only cells
    within that radius are searched next, so cost scales with the number of customers rather than pairs.

    The top-level tree, which distributes work across tasks, is built from a sample of at most about
    ``sample_size`` borrowers. Each task further partitions oversized cells as needed.
    """
    # Scale to whole hundredths so subtraction is exact and tied distances compare equal.
    customers = dim_customer.dropna(
        subset=["has_active_loan", *FEATURE_COLUMNS]
    ).select(
        "customer_id",
        "has_active_loan",
        *[money.to_cents(name).cast("double").alias(name) for name in FEATURE_COLUMNS],
    )
    # Among borrowers with identical features, only the k lowest IDs can ever be a match.
    duplicate_rank = row_number().over(
        Window.partitionBy(*FEATURE_COLUMNS).orderBy("customer_id")
    )
    borrowers = checkpoint(
        customers.where("has_active_loan")
        .withColumn("place", duplicate_rank)
        .where(col("place") <= k)
        .select(col("customer_id").alias("borrower_id"), *FEATURE_COLUMNS)
    )
    tree = _build_kd_tree(
        borrowers,
        _compute_feature_weights(customers),
        k,
        borrowers_per_cell,
        sample_size,
    )
    borrowers = _assign_cells(borrowers, tree)
    find_nearest = partial(
        geometry.nearest, weights=tree.weights, count=k, per_cell=2 * borrowers_per_cell
    )

    queries = customers.where(~col("has_active_loan")).select(
        "customer_id", *FEATURE_COLUMNS, lit(math.inf).alias("radius")
    )
    same_cell_matches = checkpoint(
        _search_cells(
            _assign_cells(queries, tree), borrowers, find_nearest, seekers_per_search
        )
    )
    bounded_queries = same_cell_matches.where(col("place") == 0).select(
        *queries.columns, "cell"
    )
    nearby_matches = _search_cells(
        _expand_to_nearby_cells(bounded_queries, tree),
        borrowers,
        find_nearest,
        seekers_per_search,
    )

    match_no = row_number().over(
        Window.partitionBy("customer_id").orderBy("distance", "borrower_id")
    )
    return (
        same_cell_matches.unionByName(nearby_matches)
        .select("customer_id", match_no.alias("match_no"), "borrower_id", "distance")
        .where(col("match_no") <= k)
    )


def _compute_feature_weights(customers: DataFrame) -> np.ndarray:
    """Return the inverse standard deviation of each feature, or 0 for a constant feature."""
    return np.array(
        [
            1 / stddev if stddev else 0.0
            for stddev in customers.agg(*map(deviation, FEATURE_COLUMNS)).first()
        ]
    )


def _build_kd_tree(
    borrowers: DataFrame,
    weights: np.ndarray,
    k: int,
    borrowers_per_cell: int,
    sample_size: int,
) -> geometry.KDTree:
    """Build a k-d tree from a bounded sample of borrowers. Sampling affects cell balance, but not the results."""
    count = borrowers.count()
    depth = min(
        count // borrowers_per_cell, sample_size // (2 * _SAMPLE_PER_CELL)
    ).bit_length()
    fraction = min(1.0, _SAMPLE_PER_CELL * ((1 << depth) - 1) / max(count, 1))
    sample = (
        borrowers.select(*FEATURE_COLUMNS)
        .sample(fraction, seed=0)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    return geometry.KDTree(sample, weights, depth, k)


def _assign_cells(customers: DataFrame, tree: geometry.KDTree) -> DataFrame:
    def add_cell_column(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=tree.home_cells(batch[FEATURE_COLUMNS].to_numpy()))

    return customers.mapInPandas(
        add_cell_column, f"{customers.schema.toDDL()}, cell int"
    )


def _expand_to_nearby_cells(queries: DataFrame, tree: geometry.KDTree) -> DataFrame:
    """Expand each query point to one row per cell within its radius, excluding its own cell."""

    def expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, cells = tree.cells_within(
                batch[FEATURE_COLUMNS].to_numpy(), batch["radius"].to_numpy()
            )
            is_other_cell = cells != batch["cell"].to_numpy()[rows]
            yield batch.iloc[rows[is_other_cell]].assign(cell=cells[is_other_cell])

    return queries.mapInPandas(expand_batches, queries.schema)


def _search_cells(
    queries: DataFrame,
    borrowers: DataFrame,
    find_nearest: Callable,
    seekers_per_search: int,
) -> DataFrame:
    """Find each query point's nearest borrowers in its ``cell`` and within its ``radius``.

    The output ``radius`` is the distance to the farthest of its nearest neighbours in that cell. To handle
    skew, query points in large cells are salted into shards, and the cell's borrowers are replicated to each.
    """
    queries = checkpoint(queries)

    def add_shard_count(customers: DataFrame) -> DataFrame:
        shard_counts = queries.groupBy("cell").agg(
            ceil(F.count("*") / seekers_per_search).alias("shards")
        )
        return customers.join(broadcast(shard_counts), "cell")

    salted_queries = add_shard_count(queries).withColumn(
        "shard", pmod(xxhash64("customer_id"), "shards")
    )
    replicated_borrowers = add_shard_count(borrowers).withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    query_columns = queries.columns

    def search_cell(
        cell_queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        if candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values("borrower_id")
        indices, distances = find_nearest(
            cell_queries[FEATURE_COLUMNS].to_numpy(),
            candidates[FEATURE_COLUMNS].to_numpy(),
        )
        rows, ranks = np.nonzero(distances <= cell_queries[["radius"]].to_numpy())
        return (
            cell_queries[query_columns]
            .iloc[rows]
            .assign(
                radius=distances[rows, -1],
                place=ranks,
                borrower_id=candidates["borrower_id"].to_numpy()[indices[rows, ranks]],
                distance=distances[rows, ranks],
            )
        )

    return (
        salted_queries.groupBy("cell", "shard")
        .cogroup(replicated_borrowers.groupBy("cell", "shard"))
        .applyInPandas(
            search_cell,
            f"{queries.schema.toDDL()}, place bigint, borrower_id bigint, distance double",
        )
    )
