"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm.similarity import jaccard
from tallyhouse.llm.similarity.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tallyhouse.llm.similarity.tiles import assign_tiles
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
)
from tests.mishaps import losing_shuffle_output


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(
    texts: list, width: int, threshold: float
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    scores = {
        (id_a, id_b): Fraction(len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def expected_components(texts: list, width: int, threshold: float) -> list[tuple]:
    component_ids = find_connected_components(
        range(len(texts)), find_similar_pairs(texts, width, threshold)
    )
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicates(seed: int, count: int = 400) -> list:
    """Generate edited, truncated and extended copies above and below any threshold, many sharing a footer."""
    rng = random.Random(seed)
    footer = generate_text(rng, 12).split()
    word_lists = [
        generate_text(rng, rng.choice([1, 3, 8, 30, 90, 150])).split()
        + footer * (i % 2)
        for i in range(24)
    ]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 3)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        word_lists.append(words)
    texts = [rng.choice([" ", " ", "\n", " \t"]).join(words) for words in word_lists]
    return [
        *[rng.choice([text, text.upper()]) for text in texts],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É" * 700,
    ]


@pytest.mark.parametrize(("width", "similarity"), [(4, 0.85), (1, 0.5), (3, 1.0)])
def test_every_similar_pair_is_found_once(spark, width, similarity):
    texts = generate_near_duplicates(width)
    canonical_ids = [
        [other or "" for other in texts].index(text or "") for text in texts
    ]
    pairs_df, members_df = jaccard_pairs(
        documents(spark, texts), width=width, similarity=similarity, tile_tokens=1500
    )
    expected = find_similar_pairs(texts, width, similarity)
    assert_same_rows(collect_rows(members_df), list(enumerate(canonical_ids)))
    assert_same_rows(
        collect_rows(pairs_df),
        [
            (*pair, float(score))
            for pair, score in expected.items()
            if {*pair} <= {*canonical_ids}
        ],
    )


@pytest.mark.parametrize("tile_tokens", [jaccard.TILE_TOKENS, 600])
def test_components_match_brute_force_with_and_without_oversized_groups(
    spark, tile_tokens
):
    texts = generate_near_duplicates(7)
    result_df = jaccard_components(documents(spark, texts), tile_tokens=tile_tokens)
    assert_same_rows(collect_rows(result_df), expected_components(texts, 5, 0.8))


def test_components_are_correct_after_shuffle_output_loss(spark, as_if_large):
    texts = generate_near_duplicates(8, 150)
    with losing_shuffle_output(spark, times=8):
        actual = collect_rows(
            jaccard_components(
                documents(spark, texts).repartition(5), width=4, similarity=0.85
            )
        )
    assert_same_rows(actual, expected_components(texts, 4, 0.85))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("aabb", (20, 17, 20, 16))
    ]
    result_df = jaccard_components(documents(spark, texts), width=1, similarity=0.85)
    assert sorted(collect_rows(result_df)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_in_each_tile = jaccard.in_each_tile

    def spy_in_each_tile(members_df, *args):
        row_counts.append(members_df.count())
        return original_in_each_tile(members_df, *args)

    monkeypatch.setattr(jaccard, "in_each_tile", spy_in_each_tile)
    base_text = generate_text(random.Random(0), 200)
    result_df = jaccard_components(
        documents(spark, [f"{base_text} {i}" for i in range(2000)]), tile_tokens=3000
    )
    assert (
        collect_rows(result_df.select("component_id").distinct()) == [(0,)]
        and sum(row_counts) < 2000
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "if(id < 500, 0, id DIV 2) AS bucket", "id AS node", "1 AS weight"
    )
    members_df = assign_tiles(df, df.filter("node % 2 = 0"), 50)
    pairs_df = members_df.filter("is_resident").join(
        members_df.filter("NOT is_resident"), ["bucket", "tile"]
    )
    assert pairs_df.count() == 500 * 250 + 50 * 2
    assert (
        members_df.groupBy("bucket", "tile").count().agg(F.max("count")).first()[0]
        < 150
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rng = random.Random(0)
    text_a, text_b, text_c, text_d = (generate_text(rng, 100) for _ in range(4))
    retained_rows = [
        (5, text_a),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    duplicate_rows = [
        (5, text_a),
        (None, text_a),
        (6, f"{text_a} more"),
        (11, text_c),
        (None, text_d),
        (9, ""),
        (10, text_a),
    ]
    df = make_df(spark, "doc_id bigint, text string", retained_rows + duplicate_rows)
    df = df.withColumns(
        {name: lit(1) for name in ("id", "row", "number", "text_key", "component_id")}
    )

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")), retained_rows
    )
    component_ids = [5, 7, 7, None, 8, 9, 10, 5, 5, 5, 7, None, 9, 5]
    expected = [
        (doc_id, component_id)
        for (doc_id, _), component_id in zip(
            retained_rows + duplicate_rows, component_ids
        )
    ]
    assert_same_rows(collect_rows(jaccard_components(df).drop("n_shingles")), expected)
