"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.tokens.bpe import bpe_decode, bpe_encode
from tallyhouse.llm.tokens.cache import SliceCache
from tallyhouse.llm.tokens.merges import Vocabulary, read_ranks
from tallyhouse.llm.tokens.pretokens import Pretokenizer
from tests.builders import column, make_df
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.text("''  \n\t\x1c\u00a0strevmldS7½.!é𠮷\u0301", max_size=14), max_size=5
    )
)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    slices, offsets = pretokenizer.slices(pa.array(texts, pa.string()))
    actual = [
        slices[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(max_examples=60, deadline=None)
@given(slices=st.lists(st.text("aaelst é日", min_size=1, max_size=90), max_size=12))
def test_encoding_matches_tiktoken_for_short_and_long_slices(
    vocabulary, library, slices
):
    ids = vocabulary.encode(pa.array([text.encode() for text in slices], pa.binary()))
    assert ids.to_pylist() == [library._encode_single_piece(text) for text in slices]


def test_cache_avoids_reencoding_and_stays_correct_when_full():
    cache_misses = []

    def encode_as_lengths(slices: pa.Array) -> pa.Array:
        cache_misses.extend(slices.to_pylist())
        return pa.array(
            [[len(data)] for data in slices.to_pylist()], pa.list_(pa.int32())
        )

    cache = SliceCache(encode_as_lengths, max_bytes=40)
    for slices in ([b"a", b"bb", b"a"], [b"c" * 50, b"bb"], [b"c" * 50, b"a"]):
        assert list(cache.ids_of(pa.array(slices))[0]) == [len(data) for data in slices]
    assert cache_misses == [b"a", b"bb", b"c" * 50, b"c" * 50]


def test_ids_offsets_and_round_trip_for_edge_cases_and_unicode_range(
    spark, vocabulary, library
):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  2 o'clock \n",
        "'s".join(characters),
    ]
    texts += [generate_text(random.Random(0), 400_000), "x"]
    encoded = (
        documents(spark, texts)
        .select(bpe_encode(vocabulary).alias("tokens"))
        .select("tokens.*")
    )
    for text, (ids, offsets, decoded) in zip(
        texts, encoded.select("*", bpe_decode(vocabulary)).collect(), strict=True
    ):
        assert ids == library.encode_ordinary(text or "")
        assert (
            offsets
            == list(accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ]
        )
        assert decoded == (text or "").encode()


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # The malformed UTF-8 input is synthetic test data.
    ids = bpe_encode(vocabulary, lit(b"a\xffb").cast("string"))["ids"]
    assert (
        spark.range(1).select(bpe_decode(vocabulary, ids)).first()[0]
        == "a\ufffdb".encode()
    )


def test_unknown_ids_decode_to_null(spark, vocabulary, ranks):
    valid_id = ranks[b"a"]
    id_lists = [
        None,
        [],
        [valid_id],
        [valid_id, None],
        [-1],
        [10**6, valid_id],
        [valid_id, valid_id],
    ]
    df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    decoded = df.select(bpe_decode(vocabulary).alias("data"))
    assert column(decoded, "data") == [None, b"", b"a", None, None, None, b"aa"]
