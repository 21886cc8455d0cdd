"""Near-duplicate detection for embeddings, using E8 lattice LSH and cosine similarity verification.

Identical vectors are deduplicated first. The candidate join uses only cell ids and never materialises
pairs. Each vector is a resident (build side) of one bucket, keyed by the smallest node id in any cell it
probes, and a visitor (probe side) of every bucket with a member in those cells. Each pair is therefore
verified once, however many hash tables it collides in, as part of a matrix product within a tile.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import list_array
from tallyhouse.llm.columns import fingerprint, apply_in_chunks
from tallyhouse.llm.similarity.classes import with_component_ids
from tallyhouse.llm.similarity.lattice import LatticeTables, build_lattice_tables
from tallyhouse.llm.similarity.tiles import in_each_tile, assign_tiles
from tallyhouse.llm.similarity.vectors import (
    as_matrix,
    is_finite_nonzero,
    normalise_rows,
)
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint

_VECTORS_PER_CHUNK = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    cosine: float = 0.98,
    recall: float = 0.999,
    probes: int = 8,
    tile_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows match only if their double-precision cosine similarity is at least ``cosine`` and, when
    ``within`` is set, they have the same value in that column. Identical vectors are always found, pairs at
    the threshold are found with probability ``recall``, and more similar pairs with higher probability.
    ``component_id`` is the smallest id in the connected component; ``kept`` is true if that is the row's id.

    A row has no matches if its ``within`` value is null, or its vector is null, zero, or has a null
    or non-finite element. Shorter vectors are zero-padded. Duplicate rows match each other.
    Null ids are ignored when choosing ``component_id``.
    """
    group = lit(0) if within is None else col(within)
    rows = embeddings.select(
        col(key).alias("id"), group.alias("group"), col(vector).alias("vector")
    )
    is_valid = col("group").isNotNull() & is_finite_nonzero(col("vector"))
    rows = rows.withColumn(
        "fingerprint", when(is_valid, fingerprint("group", "vector"))
    )
    distinct_vectors = checkpoint(
        rows.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "group", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    group_stats = distinct_vectors.groupBy("group").agg(
        count("*").alias("rows"), F.max(size("vector")).alias("dimension")
    )
    max_group_size, dimension = group_stats.agg(
        F.max("rows"), F.max("dimension")
    ).first()
    tables = build_lattice_tables(
        dimension or 1, max_group_size or 0, cosine, recall, probes, seed
    )

    tiles = _candidate_tiles(distinct_vectors, tables, tile_vectors)
    verify = partial(_verify_candidates, cosine, dimension)
    matches = checkpoint(
        in_each_tile(tiles, verify, "node long, links long, partner long")
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = distinct_vectors.drop("group", "vector").join(
        match_counts, "node", "left"
    )
    nodes = with_component_ids(
        nodes_with_counts,
        matches.select(col("partner").alias("low"), col("node").alias("high")),
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(rows.select("id", "fingerprint"), nodes, "fingerprint").select(
        col("id").alias(key),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _probed_cells(distinct_vectors: DataFrame, tables: LatticeTables) -> DataFrame:
    """Return one row per ``node`` and ``cell`` it probes within its group; ``is_own`` marks the cells it hashes to."""
    dimension = len(tables.directions)

    def hash_to_cells(vectors: pa.Array) -> pa.Array:
        cells = tables.cells(normalise_rows(as_matrix(vectors, dimension)))
        return list_array(cells.ravel(), np.arange(len(cells) + 1) * cells[0].size)

    cells = apply_in_chunks(
        lambda: hash_to_cells,
        col("vector"),
        "array<long>",
        _VECTORS_PER_CHUNK * dimension,
    )
    hashed = checkpoint(distinct_vectors.select("node", "group", cells.alias("cells")))
    return hashed.select(
        "node", "group", posexplode("cells").alias("place", "cell")
    ).select(
        "node",
        xxhash64("group", "cell").alias("cell"),
        (col("place") % (1 + tables.probes) == 0).alias("is_own"),
    )


def _candidate_tiles(
    distinct_vectors: DataFrame, tables: LatticeTables, tile_vectors: int
) -> DataFrame:
    """Build tiles that compare each vector with the bucket of every lower-id node in a cell it probes."""
    probed = _probed_cells(distinct_vectors, tables)
    min_node = F.min("node").alias("earliest")
    own_cells = probed.filter("is_own")
    is_after_min_node = col("node") > col("earliest")
    occupied_cells = checkpoint(own_cells.groupBy("cell").agg(min_node))
    collisions = checkpoint(
        lookup_join(probed.drop("is_own"), occupied_cells, "cell", "inner").filter(
            is_after_min_node
        )
    )

    bucket_assignments = collisions.groupBy("node").agg(F.min("earliest").alias("team"))
    build_side = lookup_join(
        own_cells, collisions.select("cell").distinct(), "cell", "inner"
    ).join(bucket_assignments, "node", "left")
    build_side = checkpoint(
        build_side.select("cell", "node", coalesce("team", "node").alias("bucket"))
    )
    probe_side = lookup_join(
        collisions.drop("earliest"),
        build_side.groupBy("cell", "bucket").agg(min_node),
        "cell",
        "inner",
    )
    residents, visitors = (
        checkpoint(side.select("bucket", "node", lit(1).alias("weight")).distinct())
        for side in (build_side, probe_side.filter(is_after_min_node))
    )
    return assign_tiles(residents, visitors, tile_vectors).join(
        distinct_vectors.select("node", "vector", "copies"), "node"
    )


def _verify_candidates(
    cosine: float, dimension: int, residents: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return each matched node's count of matching rows in this tile, and one node in the same component.

    A pair is counted only when the resident has the smaller node id.
    """
    build_nodes = residents["node"].to_numpy()
    probe_nodes = visitors["node"].to_numpy()
    build_vectors, probe_vectors = (
        normalise_rows(as_matrix(side["vector"], dimension))
        for side in (residents, visitors)
    )
    adjacency = (build_vectors @ probe_vectors.T >= cosine) & (
        build_nodes[:, None] < probe_nodes
    )
    nodes = np.concatenate([build_nodes, probe_nodes])
    match_counts = np.concatenate(
        [
            adjacency @ visitors["copies"].to_numpy(),
            residents["copies"].to_numpy() @ adjacency,
        ]
    )
    component_labels = _min_connected_nodes(adjacency, build_nodes, probe_nodes)
    return pa.table(
        {"node": nodes, "links": match_counts, "partner": component_labels}
    ).filter(match_counts > 0)


def _min_connected_nodes(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> np.ndarray:
    """Find the smallest reachable node id for each node of a bipartite graph, using label propagation."""
    sentinel = max(row_labels.max(), col_labels.max())
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        previous_labels = row_labels
        row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if (row_labels == previous_labels).all():
            return np.concatenate([row_labels, col_labels])
