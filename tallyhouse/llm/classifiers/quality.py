"""A quality classifier that models each document as a bag of passages.

Labels are at the document level. The model learns which passages to attend to, so a low-quality
section can lower the score of a long document where mean pooling would dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.classifiers.attention import (
    Activations,
    Weights,
    forward,
    init_weights,
    train,
)
from tallyhouse.llm.classifiers.passages import NUM_FEATURES, extract_passage_features
from tallyhouse.llm.classifiers.sample import sample_labelled_documents
from tallyhouse.llm.columns import apply_in_chunks, text_or_empty

# Documents per mini-batch, and the passage count at which a mini-batch stops adding documents.
_BAGS_PER_STEP, _PASSAGES_PER_STEP = 32, 512
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Features are uint8; dividing by this brings them to roughly unit scale.
_FEATURE_SCALE = 64
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model: passage length, training feature means and network weights."""

    passage_bytes: int
    centre: np.ndarray
    weights: Weights

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / _FEATURE_SCALE


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    passage_bytes: int = 512,
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on a labelled sample capped at ``max_documents`` texts and ``max_bytes``.

    Passage features are extracted on the executors and collected in place of the texts, at about half
    the sample's size. With no labelled texts, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, key, text, label, max_documents, max_bytes
    )
    bag_col = apply_in_chunks(
        lambda: partial(_encode_bags, passage_bytes),
        col("text"),
        "binary",
        _CHUNK_BYTES,
    )
    bags = (
        sample.select(bag_col.alias("bag"), "label")
        .toArrow()
        .sort_by([("bag", "ascending"), ("label", "ascending")])
    )
    rng = np.random.default_rng(seed)
    model = QualityModel(
        passage_bytes, np.zeros(NUM_FEATURES), init_weights(NUM_FEATURES, rng)
    )
    if not len(bags):
        return model

    data, byte_offsets = flatten_bytes(bags["bag"].combine_chunks())
    features = data.reshape(-1, NUM_FEATURES)
    offsets = byte_offsets // NUM_FEATURES
    bag_labels = bags["label"].to_numpy()
    model, bag_sizes = replace(model, centre=features.mean(axis=0)), np.diff(offsets)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for sampled_idx in rng.integers(len(bag_labels), size=(steps, _BAGS_PER_STEP)):
            batch_idx = sampled_idx[
                lengths_to_offsets(bag_sizes[sampled_idx])[:-1] < _PASSAGES_PER_STEP
            ]
            yield model.inputs(
                features[concat_ranges(offsets[batch_idx], bag_sizes[batch_idx])]
            ), lengths_to_offsets(bag_sizes[batch_idx]), bag_labels[batch_idx]

    learning_rates = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False)
    return replace(
        model,
        weights=train(model.weights, iter_batches(), learning_rates, _WEIGHT_DECAY),
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the text is high quality, using all of its passages.

    The score is independent of other rows and columns, so duplicate texts get the same score. A null
    or empty text is scored as one empty passage.
    """

    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(_run_inference(model, texts)[0].score)

    return apply_in_chunks(
        lambda: predict_scores, text_or_empty(text), "double", _CHUNK_BYTES
    )


def passage_attention(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the attention weight of each equal-sized passage, in text order. The weights sum to 1."""

    def compute_attention(texts: pa.Array) -> pa.Array:
        activations, offsets = _run_inference(model, texts)
        return list_array(activations.attention, offsets)

    return apply_in_chunks(
        lambda: compute_attention, text_or_empty(text), "array<double>", _CHUNK_BYTES
    )


def _run_inference(
    model: QualityModel, texts: pa.Array
) -> tuple[Activations, np.ndarray]:
    features, offsets = extract_passage_features(texts, model.passage_bytes)
    return forward(model.weights, model.inputs(features), offsets), offsets


def _encode_bags(passage_bytes: int, texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts, passage_bytes)
    return binary_array(features, offsets * NUM_FEATURES)
