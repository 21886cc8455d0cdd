"""Build word shingle sets for a corpus, sorted in one global order with the rarest shingles first.

Document frequencies are computed in bulk over all distinct texts, which are hash-partitioned into chunks
of a few megabytes. Each chunk sends every hash range one packed array of its shingles in that range, and
receives one byte per shingle: its frequency level, a log-scaled document frequency.
A shingle that appears in every text therefore costs only one entry per chunk, which avoids hot keys.

Shingles are compared by 55-bit hashes, but counted by range and 32 hash bits. A collision in counting can
overestimate a shingle's frequency, which affects the order but not the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)
from tallyhouse.llm.similarity.prefix_filter import JaccardThreshold
from tallyhouse.primitives.frames import shuffle_partitions

_CHUNK_BYTES = 6 << 20
_HASH_BITS = 55
_LEVELS_PER_DOUBLING = 6


def text_key(text: Column) -> Column:
    """Return the SHA-256 ``text_key`` that identifies a text in the output of ``build_ordered_sets``."""
    return unhex(sha2(text, 256))


def build_ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per distinct ``text``: ``text_key``, a unique ``node``, set ``size``, ``tokens`` and ``team``.

    ``tokens`` holds the shingles shared with another text, as integers sorted from rare to frequent.
    Unshared shingles precede them in the global order. If those fill the whole prefix, the set cannot
    meet the threshold with any other, and its tokens are omitted. ``team`` is a blocking key that
    near-duplicates tend to share: one of the most frequent tokens in the indexed prefix.
    """
    num_chunks = max(
        total_bytes // _CHUNK_BYTES + 1, shuffle_partitions(texts.sparkSession)
    )
    chunked_df = (
        texts.mapInArrow(_deduplicate_in_partition, "text string")
        .withColumn("chunk", pmod(xxhash64("text"), lit(num_chunks)))
        .repartition("chunk")
        .distinct()
    )
    requests_df = chunked_df.groupBy("chunk").applyInArrow(
        lambda chunk: _build_frequency_requests(width, num_chunks, chunk),
        "range long, chunk long, keys binary, counts binary",
    )
    levels_df = requests_df.groupBy("range").applyInArrow(
        _compute_frequency_levels, "range long, chunk long, levels binary"
    )
    return (
        chunked_df.groupBy("chunk")
        .cogroup(levels_df.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, levels: _order_shingles_by_frequency(
                width, num_chunks, threshold, chunk, levels
            ),
            "text_key binary, node long, size long, tokens array<long>, team long",
        )
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, and their offsets. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    counts = np.diff(words.offsets)
    counts = np.maximum(counts - width + 1, counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = mix64(
            hashes
            + words.hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][counts > 0]] = True
    return hashes[is_run_start], lengths_to_offsets(is_run_start)[offsets]


def _deduplicate_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce the shuffle by deduplicating each batch and dropping texts that were repeated in the previous one."""
    repeated_texts = pa.array([], pa.string())
    for batch in batches:
        texts, counts = batch["text"].value_counts().flatten()
        yield pa.record_batch(
            {"text": texts.filter(pc.invert(pc.is_in(texts, repeated_texts)))}
        )
        repeated_texts = texts.filter(counts.to_numpy() > 1)


def _counting_keys(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Build 64-bit keys with the hash range in the high half and 32 bits of the hash in the low half."""
    return (hashes >> 32) % num_ranges << 32 | hashes & 0xFFFFFFFF


def _build_frequency_requests(width: int, num_ranges: int, chunk: pa.Table) -> pa.Table:
    keys = np.sort(
        _counting_keys(
            shingle_sets(chunk["text"].combine_chunks(), width)[0], num_ranges
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    range_offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
    return pa.table(
        {
            "range": (keys[range_offsets[:-1]] >> 32).astype(np.int64),
            "chunk": pa.repeat(chunk["chunk"][0], len(range_offsets) - 1),
            "keys": binary_array(keys.astype(np.uint32), range_offsets * 4),
            "counts": binary_array(counts.astype(np.uint32), range_offsets * 4),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return the frequency level of each requested key, in request order. Level 0 means it occurs in one text."""
    keys, offsets = flatten_bytes(questions["keys"].combine_chunks())
    counts = flatten_bytes(questions["counts"].combine_chunks())[0].view(np.uint32)
    key_indices = np.unique(keys.view(np.uint32), return_inverse=True)[1]
    levels = np.minimum(
        np.ceil(np.log2(np.bincount(key_indices, counts)) * _LEVELS_PER_DOUBLING), 255
    ).astype(np.uint8)
    return questions.select(["range", "chunk"]).append_column(
        "levels", binary_array(levels[key_indices], offsets // 4)
    )


def _order_shingles_by_frequency(
    width: int,
    num_ranges: int,
    threshold: JaccardThreshold,
    chunk: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    texts = chunk["text"].combine_chunks().sort()
    hashes, offsets = shingle_sets(texts, width)
    key_indices = np.unique(_counting_keys(hashes, num_ranges), return_inverse=True)[1]
    levels = flatten_bytes(responses.sort_by("range")["levels"].combine_chunks())[0][
        key_indices
    ]
    tokens = (
        levels.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    ).view(np.int64)

    sizes = np.diff(offsets)
    unshared_counts = np.diff(lengths_to_offsets(levels == 0)[offsets])
    token_counts = np.where(
        unshared_counts < threshold.probing_prefix(sizes), sizes - unshared_counts, 0
    )
    indexed_ends = offsets[:-1] + threshold.indexed_prefix(sizes)
    blocking_keys = np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(token_counts):
        set_tokens = tokens[offsets[i] : offsets[i + 1]]
        set_tokens.sort()
        blocking_keys[i] = set_tokens[
            np.searchsorted(
                set_tokens, tokens[indexed_ends[i] - 1] >> _HASH_BITS << _HASH_BITS
            )
        ]
    return pa.table(
        {
            "text_key": [hashlib.sha256(text.as_buffer()).digest() for text in texts],
            "node": (chunk["chunk"][0].as_py() << 32) + np.arange(len(texts)),
            "size": sizes,
            "tokens": list_array(
                tokens[concat_ranges(offsets[1:] - token_counts, token_counts)],
                lengths_to_offsets(token_counts),
            ),
            "team": pa.array(blocking_keys, mask=blocking_keys >> _HASH_BITS == 0),
        }
    )
