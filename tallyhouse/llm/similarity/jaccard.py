"""Exact Jaccard similarity self-join of a corpus, based on word shingles.

Text is split into words on ASCII whitespace, with A to Z lowercased, and represented by its set of
distinct ``width``-word shingles. A text with fewer words is a single shingle. A null text, or one
without words, has an empty set and matches nothing, not even its exact duplicates.

Identical texts are deduplicated first. Candidates come from prefix filtering: with shingles sorted by
ascending frequency, two similar sets must share a prefix shingle. The prefix join never materialises
pairs of sets. Each set belongs to one block (``team``), and the join only finds the blocks it must probe.
Pairs are generated, filtered and verified within tiles of bounded size, each pair in exactly one tile.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    every,
    first,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import nest_columns, text_or_empty, unnest_columns
from tallyhouse.llm.similarity.classes import with_component_ids
from tallyhouse.llm.similarity.prefix_filter import (
    JaccardThreshold,
    all_links,
    spanning_links,
)
from tallyhouse.llm.similarity.shingles import build_ordered_sets, text_key
from tallyhouse.llm.similarity.tiles import in_each_tile, assign_tiles
from tallyhouse.primitives.components import connected_components
from tallyhouse.primitives.joins import anti_join_stored, lookup_join
from tallyhouse.primitives.scratch import checkpoint

TILE_TOKENS = 500_000
# Fixed overhead added to each set's token count, to limit the number of tiny sets in a tile.
_WEIGHT_OF_A_SET = 100


def jaccard_components(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows that share an id are treated as separate documents. Null ids are ignored when choosing
    ``component_id``, so it is null if every id in the component is null. Other columns are ignored, and
    empty input gives an empty result.
    """
    threshold = JaccardThreshold.of(similarity)
    memberships, sets = _build_memberships_and_sets(
        documents, key, text, width, threshold
    )
    edges = _find_component_edges(sets, threshold, tile_tokens)
    nodes = with_component_ids(_nodes_with_min_ids(memberships, sets), edges)
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("id"))
    return lookup_join(memberships, nodes, "text_key").select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def jaccard_pairs(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    tile_tokens: int = TILE_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each row to its text's representative.

    A text is represented by its smallest id. Pairs are (``left_id``, ``right_id``, ``similarity``), and
    the mapping is (id, ``representative_id``). A cluster of n near duplicates produces about n^2 / 2 pairs;
    ``jaccard_components`` avoids this quadratic cost.
    """
    threshold = JaccardThreshold.of(similarity)
    memberships, sets = _build_memberships_and_sets(
        documents, key, text, width, threshold
    )
    nodes = checkpoint(_nodes_with_min_ids(memberships, sets))
    tiles = _candidate_tiles(
        _with_singleton_preclusters(sets.filter(F.size("tokens") > 0)),
        threshold,
        tile_tokens,
    )
    edges = checkpoint(
        in_each_tile(
            tiles,
            partial(all_links, threshold),
            "low long, high long, similarity double",
        )
    )
    edges_with_ids = edges
    for endpoint in ("low", "high"):
        id_lookup = nodes.select(
            col("node").alias(endpoint), col("first_id").alias(f"{endpoint}_id")
        )
        edges_with_ids = lookup_join(edges_with_ids, id_lookup, endpoint, like=edges)
    id_columns = least("low_id", "high_id").alias("left_id"), greatest(
        "low_id", "high_id"
    ).alias("right_id")
    with_representatives = lookup_join(memberships, nodes, "text_key")
    return (
        edges_with_ids.select(*id_columns, "similarity"),
        with_representatives.select(
            col("id").alias(key), col("first_id").alias("representative_id")
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Keep the document with the smallest integer id in each connected component, preserving all columns.

    Among duplicate rows, or connected rows that tie for that id, only one is kept. Null ids sort last.
    """
    threshold = JaccardThreshold.of(similarity)
    memberships, sets = _build_memberships_and_sets(
        documents, key, text, width, threshold
    )
    edges = _find_component_edges(sets, threshold, TILE_TOKENS)

    def build_composite_key(doc_id: Column, digest: Column) -> Column:
        return struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("number"),
            digest.alias("digest"),
        )

    memberships = memberships.withColumn(
        "id", build_composite_key(col("id"), col("text_key"))
    )
    nodes = with_component_ids(_nodes_with_min_ids(memberships, sets), edges)
    should_keep = (col("size") == 0) | (col("id") == col("component_id"))
    keep_flags = checkpoint(
        lookup_join(memberships, nodes, "text_key").select(
            "id", "id.number", should_keep.alias("stays")
        )
    )

    # Rows with a unique id can be filtered by id alone, which usually avoids shuffling the text.
    is_ambiguous = (count("*") > 1) | col("number").isNull()
    flags_by_id = keep_flags.groupBy("number").agg(
        is_ambiguous.alias("ambiguous"), every("stays").alias("stays")
    )
    excluded_ids = checkpoint(flags_by_id.filter(col("ambiguous") | ~col("stays")))
    unambiguous_rows = anti_join_stored(
        nest_columns(documents, number=col(key)).dropna(subset="number"),
        excluded_ids,
        "number",
    )
    ambiguous_ids = excluded_ids.filter("ambiguous").select(
        col("number").alias("shared_id")
    )
    if ambiguous_ids.isEmpty():
        return unnest_columns(unambiguous_rows)
    keys_to_keep = (
        keep_flags.filter("stays")
        .distinct()
        .join(ambiguous_ids, col("number").eqNullSafe(col("shared_id")))
    )
    keyed_rows = nest_columns(
        documents, id=build_composite_key(col(key), text_key(text_or_empty(text)))
    )
    resolved_rows = (
        lookup_join(keyed_rows, keys_to_keep.select("id"), "id", "inner")
        .groupBy("id")
        .agg(first("row").alias("row"))
    )
    return unnest_columns(unambiguous_rows).unionByName(unnest_columns(resolved_rows))


def _build_memberships_and_sets(
    documents: DataFrame, key: str, text: str, width: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the (``id``, ``text_key``) of each row, and the ordered shingle set of each distinct text."""
    texts = documents.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    memberships = checkpoint(
        texts.select(
            "id",
            text_key(col("text")).alias("text_key"),
            octet_length("text").alias("bytes"),
        )
    )
    total_bytes = memberships.agg(F.sum("bytes")).first()[0] or 0
    return memberships.drop("bytes"), checkpoint(
        build_ordered_sets(texts.select("text"), total_bytes, width, threshold)
    )


def _nodes_with_min_ids(memberships: DataFrame, sets: DataFrame) -> DataFrame:
    min_ids = memberships.groupBy("text_key").agg(F.min("id").alias("first_id"))
    return sets.select("text_key", "node", "size").join(min_ids, "text_key")


def _find_component_edges(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Return edges that produce the same connected components as the full similarity graph."""
    sets = sets.filter(F.size("tokens") > 0)
    block_weights = (
        sets.groupBy("team").agg(F.sum(_set_weight()).alias("weight")).dropna()
    )
    oversized_blocks = checkpoint(
        block_weights.filter(col("weight") > tile_tokens).select("team")
    )
    if oversized_blocks.isEmpty():
        return _find_spanning_edges(
            _with_singleton_preclusters(sets), threshold, tile_tokens
        )
    sets = checkpoint(_with_preclusters(sets, oversized_blocks, threshold, tile_tokens))
    precluster_edges = sets.filter("follows").select(
        col("clan").alias("low"), col("node").alias("high")
    )
    return _find_spanning_edges(sets, threshold, tile_tokens).unionByName(
        precluster_edges
    )


def _find_spanning_edges(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    tiles = _candidate_tiles(sets, threshold, tile_tokens)
    return in_each_tile(
        tiles, partial(spanning_links, threshold), "low long, high long"
    )


def _with_preclusters(
    sets: DataFrame,
    oversized_blocks: DataFrame,
    threshold: JaccardThreshold,
    tile_tokens: int,
) -> DataFrame:
    """Add each set's precluster id (``clan``) and whether it matches its block's leader (``follows``).

    A block's tile count is quadratic in its size, so sets in an oversized block are first compared with its
    leader, the set with the fewest rare tokens. Sets that match the same or connected leaders form one
    precluster, identified by a node they are known to be connected to. Comparisons within it are skipped.
    """
    n_rarer_tokens = (
        col("size") - F.size("tokens") + array_position("tokens", col("team"))
    )
    leader = min_by(struct("node", "size", "tokens"), struct(n_rarer_tokens, "node"))
    leaders = checkpoint(
        lookup_join(sets, oversized_blocks, "team", "inner")
        .groupBy("team")
        .agg(leader.alias("leader"))
    )
    leader_edges = _find_spanning_edges(
        _with_singleton_preclusters(leaders.select("team", "leader.*")),
        threshold,
        tile_tokens,
    )
    leader_components = leaders.join(
        connected_components(leader_edges), col("leader.node") == col("node"), "left"
    )
    leaders = checkpoint(
        leader_components.select(
            "team", "leader", coalesce("component", "leader.node").alias("alliance")
        )
    )

    overlap = F.size(array_intersect("tokens", "leader.tokens"))
    return (
        lookup_join(sets, leaders, "team")
        .withColumn(
            "follows",
            overlap >= threshold.least_overlap(col("size"), col("leader.size")),
        )
        .fillna(False, "follows")
        .withColumn(
            "clan", when(col("follows"), col("alliance")).otherwise(col("node"))
        )
        .drop("leader", "alliance")
    )


def _with_singleton_preclusters(sets: DataFrame) -> DataFrame:
    return sets.withColumns({"clan": col("node"), "follows": lit(False)})


def _candidate_tiles(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Build tiles with each set on the build side of its own block and the probe side of every candidate block.

    Sets that match their block's leader get a separate bucket, which their own precluster does not probe.
    """
    size = col("size")
    sets = sets.withColumns(
        {"home": xxhash64("team", "follows"), "weight": _set_weight()}
    )

    def build_postings(prefix_length: Column) -> DataFrame:
        shared_prefix = F.slice(
            "tokens",
            1,
            greatest(prefix_length - size + F.size("tokens"), lit(0)).cast("int"),
        )
        entries = sets.select(
            "*", F.size("tokens").alias("shared"), shared_prefix.alias("prefix")
        ).drop("tokens")
        entries = entries.select("*", posexplode("prefix").alias("place", "token"))
        return entries.withColumn("ahead", col("shared") - col("place"))

    inverted_index = (
        build_postings(threshold.indexed_prefix(size))
        .groupBy(
            "token",
            col("home").alias("bucket"),
            when(col("follows"), col("clan")).alias("owner"),
        )
        .agg(
            F.min("size").alias("least_size"),
            F.max("size").alias("most_size"),
            F.min("node").alias("least_node"),
            F.max("ahead").alias("most_ahead"),
        )
    )
    min_candidate_size = greatest("least_size", threshold.least_size(size))
    is_candidate = (
        ((col("least_size") < size) | (col("least_node") < col("node")))
        & (min_candidate_size <= least("most_size", "size"))
        & (
            least("ahead", "most_ahead")
            >= threshold.least_overlap(size, min_candidate_size)
        )
        & ~col("owner").eqNullSafe(col("clan"))
    )
    prefix_matches = lookup_join(
        build_postings(threshold.probing_prefix(size)),
        checkpoint(inverted_index),
        "token",
        "inner",
    )
    probe_side = checkpoint(
        prefix_matches.filter(is_candidate)
        .select("bucket", "node", "weight")
        .distinct()
    )
    build_side = sets.filter(col("team").isNotNull()).select(
        col("home").alias("bucket"), "node", "weight"
    )
    return assign_tiles(build_side, probe_side, tile_tokens).join(
        sets.select("node", "size", "tokens", "clan"), "node"
    )


def _set_weight() -> Column:
    return F.size("tokens") + _WEIGHT_OF_A_SET
