"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint, temporary_tables

# Maximum Arrow batches buffered per task: two million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another by a (``low``, ``high``) edge.

    Each iteration contracts the graph by mapping every node to the lowest-ranked node among itself
    and its neighbours. Iterations alternate between two rankings. The first ranks by node ID after
    each task has compressed the paths in its own partition, which resolves stars and small graphs
    immediately. The second ranks by a reseeded hash, so any graph is expected to shrink by a constant
    factor and the longest path takes a logarithmic number of iterations (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with temporary_tables(edges.sparkSession, "components") as materialize:
        mappings = []
        edges = _normalize_edges(edges)
        while not (mappings and edges.isEmpty()):
            rank_by_id = len(mappings) % 2 == 0
            if rank_by_id:
                edges = materialize(_contract_local_components(edges))
            mappings.append(
                materialize(
                    _min_hash_neighbours(
                        edges, seed=None if rank_by_id else len(mappings)
                    )
                )
            )
            edges = materialize(
                _normalize_edges(_relabel_nodes(edges, mappings[-1], "low", "high"))
            )

        # Compose the mappings in reverse order because the later ones are smaller.
        labels = mappings.pop()
        while mappings:
            labels = materialize(_relabel_nodes(mappings.pop(), labels, "component"))
        return checkpoint(labels)


def _min_hash_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank(column: str) -> Column:
        return col(column) if seed is None else xxhash64(column, lit(seed))

    symmetric_edges = edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    )
    min_neighbour = when(
        F.min(rank("neighbour")) < rank("node"), min_by("neighbour", rank("neighbour"))
    )
    return symmetric_edges.groupBy("node").agg(
        min_neighbour.otherwise(col("node")).alias("component")
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its component label, leaving unlabelled nodes unchanged."""
    result = df
    for column in columns:
        mapping = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        labelled = lookup_join(
            result, mapping.where(col(column) != col("_label")), column, like=df
        )
        result = labelled.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return result


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("low") != col("high"))
    return non_loop_edges.select(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    ).distinct()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the smallest node reachable in its task's buffer, preserving components."""

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            nodes, endpoints = np.unique(
                pd.concat(chunk).to_numpy().ravel(), return_inverse=True
            )
            endpoints = endpoints.reshape(-1, 2)
            root = np.arange(len(nodes))
            while (endpoints[:, 0] != endpoints[:, 1]).any():
                np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"low": nodes[root[is_leaf]], "high": nodes[is_leaf]})

    return edges.mapInPandas(compress_paths, edges.schema)
