import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm.tokens.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.tokens.patterns import (
    best_fit_decreasing,
    pack_lengths,
    reduce_by_dominance,
)
from tallyhouse.llm.tokens.pieces import tokenize_into_pieces
from tallyhouse.llm.tokens.words import make_encoder_factory
from tests.builders import make_df
from tests.comparison import max_partition_size, collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text

CAPACITY = 30


def histogram(lengths: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_bin_patterns(patterns) -> list[list[int]]:
    return sorted(
        sorted(pattern.content.elements())
        for pattern in patterns
        for _ in range(pattern.bins)
    )


@cache
def fewest_bins(lengths: tuple[int, ...]) -> int:
    if not lengths:
        return 0
    first, *rest = lengths
    subsets = {
        subset for size in range(len(lengths)) for subset in combinations(rest, size)
    }
    feasible_subsets = [subset for subset in subsets if first + sum(subset) <= CAPACITY]
    return 1 + min(
        fewest_bins(tuple(sorted((Counter(rest) - Counter(subset)).elements())))
        for subset in feasible_subsets
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(4, 22), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram(lengths))
    remaining_lengths = np.repeat(
        np.arange(len(remaining_counts)), remaining_counts
    ).tolist()
    assert sorted(
        sum(expand_bin_patterns(fixed_patterns), remaining_lengths)
    ) == sorted(lengths)
    assert all(sum(items) <= CAPACITY for items in expand_bin_patterns(fixed_patterns))
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        tuple(remaining_lengths)
    ) == fewest_bins(tuple(sorted(lengths)))


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_patterns_match_item_by_item_best_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    bins = expand_bin_patterns(best_fit_decreasing(histogram(lengths)))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        lengths
    )


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([99, 94, 6, *[5] * 30], [[6, 94], [99]]),
        ([60, 38, 20, 17, *[15] * 9], [[38, 60]]),
        ([55, 30, 15] * 2, [[15, 30, 55]] * 2),
        ([10] * 30, []),
    ],
)
def test_only_dominant_single_items_pairs_and_triples_are_fixed(lengths, expected):
    assert (
        expand_bin_patterns(reduce_by_dominance(histogram(lengths, 100))[0]) == expected
    )


def test_packing_scales_to_a_trillion_items():
    counts = np.append(
        0,
        np.random.default_rng(0).integers(10**9, size=2048) // np.arange(1, 2049) * 200,
    )
    num_bins = sum(pattern.bins for pattern in pack_lengths(counts))
    assert 1 <= num_bins * 2048 / (counts @ np.arange(2049)) < 1.001


def test_batch_bpe_encoder_matches_tokenizers_library(tokenizer_dir):
    rng = random.Random(0)
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    texts = [
        " ".join(
            f"{char} a{char} {char}{char}. 1{char}E" for char in map(chr, range(0x600))
        )
    ]
    texts += [
        "".join(rng.choices("aaeehrsttTÉßΣя 07..!-'", k=rng.randint(0, 200)))
        for _ in range(3000)
    ]
    texts += ["".join(rng.choices("приветaé", k=length)) for length in range(25, 70)]
    ids, offsets = make_encoder_factory(tokenizer_json)()(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_document_tokens_in_order(spark, tokenizer_dir, name):
    rng, capacity = random.Random(0), 64
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ \u0301it's<|endoftext|>\x1c A",
        "a " * 63,
        "a " * 64,
    ]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(100)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts), str(tokenizer_dir / name), capacity, 0
        ),
        capacity,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == capacity and sorted(sequences) == list(
        range(len(sequences))
    )

    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == row.piece * capacity
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    tokenizer.encode_special_tokens = True
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed))


def test_tokenizer_udf_is_evaluated_once(spark, tokenizer_dir, capsys):
    tokenize_into_pieces(
        documents(spark, ["a"]), str(tokenizer_dir / "word_bpe_49k.json"), 8, 0
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_duplicate_and_invalid_pieces_and_column_name_collisions(spark):
    rows = [
        (1, 0, 5, "a"),
        (1, 0, 5, "a"),
        (None, None, 10, "b"),
        (2, 0, None, "c"),
        (3, 0, 11, "c"),
        (4, 0, 0, "c"),
    ]
    pieces_df = make_df(spark, "doc_id bigint, piece int, length int, row string", rows)
    pieces_df = pieces_df.withColumns(
        {name: lit("mine") for name in ("turn", "offset", "_slot", "a.b")}
    )
    packed_df = pack_pieces(pieces_df, 10).orderBy("row", "offset")
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert collect_rows(packed_df.select("row", "offset")) == [
        ("a", 0),
        ("a", 5),
        ("b", 0),
        *[("c", None)] * 3,
    ]
    assert packed_df.select("sequence_id").distinct().count() == 3
    assert pack_pieces(pieces_df.limit(0), 10).count() == 0


def test_equal_length_pieces_do_not_cause_partition_skew(spark, as_if_large):
    pieces_df = spark.range(6000, numPartitions=12).selectExpr(
        "7 AS doc_id", "0 AS piece", "3 AS length"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.select("sequence_id", "offset").distinct().count() == 6000
    assert (
        packed_df.agg(F.max("sequence_id")).first()[0] == 1999
        and max_partition_size(packed_df) <= 2000
    )
