"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The forest is fitted on a bounded sample, and every row is assigned to one leaf per tree. Each query
selects leaves using a priority queue shared by all trees. Spark groups the query with the rows in those
leaves, and these candidates are ranked exactly, in double precision and on the original vectors.

Rows with a null id are dropped, as are vectors that are null, zero, or have a null or non-finite
component. Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the best score.
Other columns are ignored, and an empty table yields no neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    hypot,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from tallyhouse.llm.columns import apply_in_chunks
from tallyhouse.llm.similarity.forest import Forest, fit_forest
from tallyhouse.llm.similarity.tiles import in_each_tile, assign_tiles
from tallyhouse.llm.similarity.vectors import as_matrix, is_finite_nonzero
from tallyhouse.primitives.scratch import checkpoint

_VECTORS_PER_CHUNK = 1024
_MAX_SCORES_PER_BATCH = 1 << 20
_HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class ForestIndex:
    """A fitted forest, plus one row per distinct ``vector`` with a unique ``node``, its ``ids`` and its ``leaves``."""

    forest: Forest
    points: DataFrame
    k: int
    key: str
    vector: str


def build_index(
    embeddings: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    trees: int = 8,
    sample_size: int = 32_768,
    seed: int = 0,
) -> ForestIndex:
    """Index all rows for top-``k`` search, fitting the forest on at most ``sample_size`` vectors.

    The depth gives each tree about sqrt(n) leaves, capped so that the sample has ``k + 1`` vectors per leaf.
    Duplicate vectors are indexed once, with their ``k + 1`` smallest ids: ties go to the smaller id, so
    the remaining duplicates can never appear in a result.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = checkpoint(
        _filter_valid_vectors(embeddings, key, vector)
        .withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .groupBy("vector")
        .agg(collect_list("id").alias("ids"))
    )
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    count, dimension, max_norm = points.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    sample = (
        points.select("vector")
        .orderBy(xxhash64("vector", lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    depth = int(np.log2(max(min(np.sqrt(count), len(sample) / (k + 1)), 1)))
    forest = fit_forest(
        as_matrix(sample["vector"], dimension or 1), max_norm or 1.0, trees, depth, seed
    )

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaves = forest.leaves_of(as_matrix(vectors, forest.dimension))
        return list_array(leaves.ravel(), np.arange(len(vectors) + 1) * trees)

    leaves = apply_in_chunks(
        lambda: assign_leaves,
        col("vector"),
        "array<long>",
        _VECTORS_PER_CHUNK * forest.dimension,
    )
    indexed_df = points.withColumns(
        {"node": monotonically_increasing_id(), "leaves": leaves}
    )
    return ForestIndex(forest, checkpoint(indexed_df), k, key, vector)


def nearest_neighbours(
    index: ForestIndex, queries: DataFrame, leaves: int, tile_vectors: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` neighbours from its first ``leaves`` leaves, excluding rows with its own id.

    Queries must have the indexed table's id and vector columns. The result is (``query_id``, ``rank``, id,
    ``score``), with ties going to the smaller id. A query gets fewer than ``k`` rows only if the table
    has no more. Each tile holds about ``tile_vectors`` rows and as many queries, even for skewed leaves.
    """
    forest, k = index.forest, index.k

    def select_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = [
            forest.leaves_to_search(query, leaves, k + 1)
            for query in as_matrix(vectors, forest.dimension)
        ]
        return pa.array(leaf_ids, pa.list_(pa.int64()))

    leaf_ids = apply_in_chunks(
        lambda: select_leaves,
        col("vector"),
        "array<long>",
        _VECTORS_PER_CHUNK * forest.dimension,
    )
    routed_df = checkpoint(
        _prepare_queries(index, queries).withColumn("leaves", leaf_ids)
    )
    build_df, probe_df = (
        df.withColumn("bucket", explode("leaves")).drop("leaves")
        for df in (index.points, routed_df)
    )
    tiles = assign_tiles(
        build_df.withColumn("weight", size("ids")),
        probe_df.withColumn("weight", lit(1)),
        tile_vectors,
    )
    return _rank_hits(
        index,
        in_each_tile(tiles, partial(_search_top_k, k, forest.dimension), _HITS_SCHEMA),
    )


def leaves_for_recall(
    index: ForestIndex, queries: DataFrame, recall: float = 0.95, sample_size: int = 256
) -> int:
    """Estimate how many leaves each query must search to reach the target average ``recall``.

    The ground truth is a brute-force search of all rows for at most ``sample_size`` queries.
    """
    forest, k = index.forest, index.k
    sample = (
        _prepare_queries(index, queries)
        .orderBy(xxhash64("node", "vector"))
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return 1

    brute_force = partial(_brute_force_search, k, forest.dimension, sample)
    exact_hits = _rank_hits(
        index,
        index.points.select("ids", "vector").mapInArrow(brute_force, _HITS_SCHEMA),
    )
    joined_df = index.points.select(explode("ids").alias(index.key), "leaves").join(
        broadcast(exact_hits), index.key
    )
    neighbours = (
        joined_df.groupBy("query_id", index.key)
        .agg(F.min("leaves").alias("leaves"))
        .toArrow()
    )
    query_ids = neighbours["query_id"].to_numpy()
    leaf_ids = flatten_lists(neighbours["leaves"])[0].reshape(-1, len(forest.cuts))

    required_leaves = [1]
    for query_id, query in zip(
        sample["node"].to_numpy(), as_matrix(sample["vector"], forest.dimension)
    ):
        leaf_ranks = np.argsort(list(forest.best_first(query))) + 1
        required_leaves.extend(leaf_ranks[leaf_ids[query_ids == query_id]].min(axis=1))
    return int(np.quantile(required_leaves, recall, method="higher"))


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    return vectors_df.filter(
        col("id").isNotNull() & is_finite_nonzero(col("vector"))
    ).distinct()


def _prepare_queries(index: ForestIndex, queries: DataFrame) -> DataFrame:
    """Truncate queries to the index dimension and return the distinct valid ones as (``node``, ``vector``)."""
    truncated_df = queries.withColumn(
        index.vector, F.slice(index.vector, 1, index.forest.dimension)
    )
    return _filter_valid_vectors(
        truncated_df, index.key, index.vector
    ).withColumnRenamed("id", "node")


def _search_top_k(
    k: int, dimension: int, points: pa.Table | pa.RecordBatch, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` ids among ``points``, with their exact scores."""
    ids, offsets = flatten_lists(points["ids"])
    id_order = np.argsort(ids)
    matrix = as_matrix(points["vector"], dimension)
    hits = []
    ids = ids[id_order]
    point_indices = parent_indices(offsets)[id_order]
    run_starts = np.flatnonzero(run_start_mask(ids))
    for batch in queries.to_batches(_MAX_SCORES_PER_BATCH // len(ids) + 1):
        scores = (as_matrix(batch["vector"], dimension) @ matrix.T).take(
            point_indices, axis=1
        )
        if len(run_starts) < len(ids):
            scores = np.maximum.reduceat(scores, run_starts, axis=1)
        hits.append(_select_top_k(k, batch["node"].to_numpy(), ids[run_starts], scores))
    return pa.concat_tables(hits)


def _select_top_k(
    k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Select each query's top ``k`` hits, excluding self-matches. ``scores`` has one column per id, ascending."""
    is_not_self = query_ids[:, None] != ids
    scores[~is_not_self] = -np.inf
    kth = max(len(ids) - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
    is_top_k = (scores >= cutoff) & is_not_self
    for row in np.flatnonzero(is_top_k.sum(axis=1) > k):
        is_top_k[
            row, np.flatnonzero(scores[row] == cutoff[row])[k - is_top_k[row].sum() :]
        ] = False
    rows, columns = np.nonzero(is_top_k)
    return _build_hits_table(
        query_ids,
        ids[columns],
        scores[rows, columns],
        lengths_to_offsets(is_top_k.sum(axis=1)),
    )


def _brute_force_search(
    k: int, dimension: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits across all points in a partition."""
    top_hits = []
    for batch in batches:
        top_hits = [
            _merge_top_k(k, [*top_hits, _search_top_k(k, dimension, batch, queries)])
        ]
    for hits in top_hits:
        yield from hits.to_batches()


def _rank_hits(index: ForestIndex, hits: DataFrame) -> DataFrame:
    """Merge and rank each query's hit lists. The merge is streamed, so memory does not grow with their number."""
    k = index.k

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merge_top_k(k, [*pending, pa.table(batch)])
            pending = [merged[-1:]]
            yield from merged[:-1].to_batches()
        for last_row in pending:
            yield from last_row.to_batches()

    top_k_df = (
        hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_batches, _HITS_SCHEMA)
    )
    return top_k_df.select("*", posexplode("ids").alias("place", "id")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("id").alias(index.key),
        col("scores")[col("place")].alias("score"),
    )


def _merge_top_k(k: int, hit_tables: list[pa.Table]) -> pa.Table:
    """Merge hit tables into one row per query with its top ``k`` distinct ids, sorted by ``query_id``."""
    hits = pa.concat_tables(hit_tables).sort_by("query_id")
    query_ids, (ids, offsets) = hits["query_id"].to_numpy(), flatten_lists(hits["ids"])
    scores = flatten_lists(hits["scores"])[0]
    run_starts, top_indices = np.flatnonzero(run_start_mask(query_ids)), []
    for start, end in pairwise([*offsets[run_starts], len(ids)]):
        order = start + np.lexsort((ids[start:end], -scores[start:end]))
        top_indices.append(
            order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        )
    top_offsets, top_indices = lengths_to_offsets(
        [len(indices) for indices in top_indices]
    ), np.concatenate(top_indices)
    return _build_hits_table(
        query_ids[run_starts], ids[top_indices], scores[top_indices], top_offsets
    )


def _build_hits_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "query_id": query_ids,
            "ids": list_array(ids, offsets),
            "scores": list_array(scores, offsets),
        }
    )
