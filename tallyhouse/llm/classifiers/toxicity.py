"""A linear classifier on character n-grams whose features are scaled by naive Bayes log-count ratios.

The scaling weakens regularisation for n-grams that naive Bayes finds predictive, and shrinks the
contribution of the rest towards zero (Wang and Manning, "Baselines and bigrams", 2012). Character n-grams
also match inflected and misspelt forms of a word that never appear in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, greatest, lit, log

from tallyhouse.functions.columns import sum_of
from tallyhouse.llm.arrays import (
    binary_array,
    iter_chunks,
    flatten_bytes,
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)
from tallyhouse.llm.classifiers.sample import sample_labelled_documents
from tallyhouse.llm.columns import apply_in_chunks, text_or_empty

_SHORTEST, _LONGEST = 3, 8
# Critical value of the G-test for independence between an n-gram and the label, at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_COUNTING_BLOCKS = 64
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected n-grams, their log-count ratios and their fitted weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    max_features: int = 1 << 14,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a toxicity classifier on a labelled sample capped by ``max_documents`` and ``max_bytes``.

    The sample stays on the executors. The features are the ``max_features`` n-grams most strongly associated
    with the label, and ``penalty`` is the L2 regularisation strength relative to the summed log loss.
    If either class is missing from the sample, the model predicts the smoothed positive rate for every text.
    """
    sample_df = sample_labelled_documents(
        documents, labels, key, text, label, max_documents, max_bytes
    )
    num_toxic, num_clean = sample_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    buckets, ratios = np.zeros(0, np.int32), np.zeros(0)
    if num_toxic and num_clean:
        buckets, ratios = _log_count_ratios(
            sample_df, num_toxic, num_clean, max_features
        )
    if not len(buckets):
        return ToxicityModel(
            buckets, ratios, ratios, float(np.log((num_toxic + 1) / (num_clean + 1)))
        )

    features = apply_in_chunks(
        lambda: partial(_vectorize, _build_feature_index(buckets), ratios),
        col("text"),
        VectorUDT(),
        _CHUNK_BYTES,
    )
    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        regParam=penalty / (num_toxic + num_clean),
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    fitted_model = regression.fit(sample_df.select(features.alias("features"), "label"))
    return ToxicityModel(
        buckets, ratios, fitted_model.coefficients.toArray(), fitted_model.intercept
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the text is toxic, without truncating long texts.

    The score depends on no other row or column, so duplicate texts get the same score. A null or empty
    text has no n-grams and is scored from the intercept alone.
    """
    text_col = text_or_empty(text)
    return apply_in_chunks(
        lambda: partial(_predict_scores, _build_feature_index(model.buckets), model),
        text_col,
        "double",
        _CHUNK_BYTES,
    )


def _log_count_ratios(
    sample_df: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most significant buckets by likelihood-ratio test and return them with their log-count ratios."""
    grouped_blocks = sample_df.mapInArrow(
        _count_ngrams_by_block, "block long, counts binary"
    ).groupBy("block")
    counts_df = grouped_blocks.applyInArrow(
        _merge_block_counts, "bucket long, clean long, toxic long"
    )
    toxic_doc_freq = col("toxic")
    clean_doc_freq = col("clean")
    num_texts = num_toxic + num_clean

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum_of(
            count * log(greatest(count, lit(1)) / trials)
            for count in (successes, trials - successes)
        )

    pooled_log_likelihood = log_likelihood(toxic_doc_freq + clean_doc_freq, num_texts)
    log_likelihood_ratio = (
        log_likelihood(toxic_doc_freq, num_toxic)
        + log_likelihood(clean_doc_freq, num_clean)
        - pooled_log_likelihood
    )
    # Add the same smoothing term to both class rates so that rare n-grams are not biased towards the toxic class.
    log_count_ratio = log(
        (toxic_doc_freq / num_toxic + 2 / num_texts)
        / (clean_doc_freq / num_clean + 2 / num_texts)
    )
    top_features = (
        counts_df.select(
            "bucket",
            log_count_ratio.alias("ratio"),
            (2 * log_likelihood_ratio).alias("strength"),
        )
        .filter(col("strength") > _SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("strength"), "bucket")
        .limit(max_features)
        .collect()
    )
    return np.array([row.bucket for row in top_features], np.int32), np.array(
        [row.ratio for row in top_features]
    )


def _count_ngrams_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's clean and toxic document frequencies per hash bucket, packed in blocks of buckets."""
    counts = np.zeros(2 * _BUCKETS, np.int32)
    all_buckets = np.arange(_BUCKETS, dtype=np.int32)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                [batch["text"].filter(pc.equal(batch["label"], label))], _CHUNK_BYTES
            ):
                np.add.at(
                    counts,
                    2 * _extract_features(all_buckets, texts)[1] + label,
                    np.int32(1),
                )
    for block_id, block in enumerate(np.split(counts, _COUNTING_BLOCKS)):
        yield pa.record_batch(
            {"block": [block_id], "counts": binary_array(block, [0, block.nbytes])}
        )


def _merge_block_counts(block: pa.Table) -> pa.Table:
    """Sum one block's counts across all partitions, dropping empty buckets."""
    packed_counts, _ = flatten_bytes(block["counts"].combine_chunks())
    clean_counts, toxic_counts = (
        packed_counts.view(np.int32).reshape(len(block), -1, 2).sum(axis=0).T
    )
    buckets = block["block"][0].as_py() * len(clean_counts) + np.arange(
        len(clean_counts)
    )
    return pa.table(
        {"bucket": buckets, "clean": clean_counts, "toxic": toxic_counts}
    ).filter(clean_counts + toxic_counts > 0)


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array from hash bucket to feature index, with -1 for unselected buckets."""
    feature_index = np.full(_BUCKETS, -1, np.min_scalar_type(-len(buckets) - 1))
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(
    numbering: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two arrays.

    ``numbering`` maps hash buckets to feature indices. Texts are lowercased and padded with a space at each end.
    """
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    code_points = np.maximum(code_points, 0x20)
    rolling_hashes = code_points * np.uint32(0x9E3779B1)
    pairs = []
    for ngram_size in range(2, _LONGEST + 1):
        rolling_hashes = (
            (rolling_hashes ^ (rolling_hashes >> 15))[:-1]
            + code_points[ngram_size - 1 :]
        ) * np.uint32(0x9E3779B1)
        if ngram_size >= _SHORTEST:
            feature_indices = numbering.take(rolling_hashes >> (32 - _BUCKET_BITS))
            positions = np.flatnonzero(feature_indices >= 0)
            text_indices = np.repeat(
                np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
            )
            pairs.append(
                (text_indices * _BUCKETS + feature_indices[positions])[
                    positions + ngram_size <= offsets[1:][text_indices]
                ]
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _vectorize(numbering: np.ndarray, ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode each text's scaled features as a sparse MLlib vector."""
    text_indices, feature_indices = _extract_features(numbering, texts)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), len(ratios), np.int32),
        "indices": list_array(feature_indices.astype(np.int32), offsets),
        "values": list_array(ratios[feature_indices], offsets),
    }
    return pa.record_batch(fields).to_struct_array()


def _predict_scores(
    numbering: np.ndarray, model: ToxicityModel, texts: pa.Array
) -> pa.Array:
    text_indices, feature_indices = _extract_features(numbering, texts)
    margins = model.intercept + np.bincount(
        text_indices, (model.ratios * model.weights)[feature_indices], len(texts)
    )
    return pa.array(np.exp(-np.logaddexp(0, -margins)))
