"""Test lattice deduplication and the random projection forest against brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.similarity.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.similarity.forest import fit_forest
from tallyhouse.llm.similarity.lattice import (
    build_lattice_tables,
    nearest_points,
    e8_minimal_vectors,
)
from tallyhouse.llm.similarity.neighbours import (
    build_index,
    leaves_for_recall,
    nearest_neighbours,
)
from tallyhouse.llm.similarity.vectors import normalise_rows
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.helpers import find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [float("-inf"), 1.0],
]


def make_embeddings_df(spark, vectors: np.ndarray):
    return make_df(
        spark,
        SCHEMA,
        [
            (vec_id, vector, vec_id % 2)
            for vec_id, vector in enumerate(vectors.tolist())
        ],
    )


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    top_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, start=1)
    ]


def test_decoding_finds_the_nearest_lattice_point():
    positions = np.random.default_rng(0).uniform(0, 1, (200, 8))
    lattice = np.array(
        [*product((-1, 0, 1, 2), repeat=8), *product((-0.5, 0.5, 1.5), repeat=8)]
    )
    lattice = lattice[lattice.sum(axis=1) % 2 == 0]
    expected = lattice[
        (np.square(lattice).sum(axis=1) - 2 * positions @ lattice.T).argmin(axis=1)
    ]
    assert (nearest_points(positions) == expected).all() and (
        nearest_points(positions - 6) == expected - 6
    ).all()
    assert len(e8_minimal_vectors()) == 240


@pytest.mark.parametrize("rows", [10**3, 10**10])
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_vectors(rows):
    base, unrelated = (
        normalise_rows(sample)
        for sample in np.random.default_rng(0).normal(size=(2, 2000, 64))
    )
    orthogonal = normalise_rows(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    tables = build_lattice_tables(64, rows, cosine=0.98, recall=0.999, probes=8, seed=0)

    def collision_rate(queries: np.ndarray, probes: slice = slice(None)) -> float:
        return (
            (tables.cells(base)[:, :, :1] == tables.cells(queries)[:, :, probes])
            .any(axis=(1, 2))
            .mean()
        )

    near_duplicates = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    assert collision_rate(near_duplicates) > 0.995 and collision_rate(unrelated) < 0.005
    assert (
        collision_rate(near_duplicates, slice(1))
        < collision_rate(near_duplicates) - 0.02
    )


@pytest.mark.parametrize("tile_vectors", [1024, 16])
def test_duplicate_counts_and_components_match_brute_force(
    spark, as_if_large, tile_vectors
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 32))[np.minimum(rng.integers(90, size=600), 59)]
    vectors = (
        vectors + rng.normal(size=(600, 32)) * rng.choice([0, 0.1, 0.15], (600, 1))
    ).astype(np.float32)
    unit_vectors = normalise_rows(vectors.astype(float))
    ids = np.arange(600)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (ids[:, None] % 2 == ids % 2)
    component_ids = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )

    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, vectors),
        within="label",
        recall=1 - 1e-7,
        tile_vectors=tile_vectors,
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
            for i in ids
        ],
    )


def test_invalid_rows_are_unmatched_and_duplicate_rows_match_each_other(spark):
    unmatched = [
        (10 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ] + [(8, [3.0], None), (9, [3.0], None)]
    duplicates = [
        (2, [3.0], 1),
        (2, [3.0], 1),
        (None, [1e-30, 0.0], 1),
        (1, [1e30, 1e28], 1),
    ]
    df = make_df(spark, SCHEMA, unmatched + duplicates).withColumns(
        {name: lit("x") for name in ("id", "node", "group")}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched] + [
        (vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in duplicates
    ]
    assert_same_rows(
        collect_rows(find_embedding_duplicates(df, within="label")), expected
    )


def test_best_first_yields_each_leaf_once_starting_with_query_leaves():
    points = normalise_rows(np.random.default_rng(0).normal(size=(512, 16)))
    forest = fit_forest(points, 1.0, trees=3, depth=4, seed=0)
    leaf_order = list(forest.best_first(points[0]))
    assert sorted(leaf_order) == list(range(48)) and leaf_order[:3] == list(
        forest.leaves_of(points)[0]
    )
    assert set(forest.sample_sizes) == {32}


@pytest.mark.parametrize("shape", ["structureless", "clustered", "uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    vectors = normalise_rows(rng.normal(size=(4000, 32)))
    if shape == "clustered":
        vectors = normalise_rows(vectors[rng.integers(40, size=4000)] + 0.3 * vectors)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    vectors = vectors.astype(np.float32)
    df = make_embeddings_df(spark, vectors)
    index = build_index(df, k=10, sample_size=2000)
    queries_df = df.filter("vec_id % 10 = 0")
    num_leaves = leaves_for_recall(index, queries_df, sample_size=100)
    actual = nearest_neighbours(index, queries_df, num_leaves).collect()

    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 10)
        for _, _, vec_id, _ in find_exact_neighbours(vectors, query_id, 10)
    }
    assert (
        len(actual) == len(expected_pairs)
        and np.mean([(row.query_id, row.vec_id) in expected_pairs for row in actual])
        > 0.9
    )
    expected_scores = [
        vectors[row.query_id].astype(float) @ vectors[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)
    assert shape != "clustered" or num_leaves <= 8


def test_breaks_ties_by_smallest_id_with_many_duplicates(spark, as_if_large, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    vectors = np.random.default_rng(3).integers(1, 4, (300, 5)).astype(np.float32)
    vectors[::3] = 3
    df = make_embeddings_df(spark, vectors)
    index = build_index(df.union(df), k=7, trees=2)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), leaves=1000, tile_vectors=8
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            row
            for query_id in range(0, 300, 20)
            for row in find_exact_neighbours(vectors, query_id, 7)
        ],
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_embedding_rows = [
        (1, [1.0, 0.0], 0),
        (2, [-2.0], 0),
        (3, [1.0, 1.0], 0),
        (3, [4.0, 0.0], 0),
        (None, [9.0, 9.0], 0),
    ]
    df = make_df(
        spark,
        SCHEMA,
        valid_embedding_rows
        + [(10 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS)],
    )
    index = build_index(df.withColumn("id", lit("x")), k=20)
    result_df = nearest_neighbours(index, df, leaves_for_recall(index, df))
    expected = [
        (1, 1, 3, 4.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, -2.0),
    ]
    assert sorted(collect_rows(result_df)) == expected
