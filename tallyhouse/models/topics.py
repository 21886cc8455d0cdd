"""NumPy topic model for persona discovery, fitted to term co-occurrence within customers.

A term is a (category, channel) pair. If customers' topic mixtures follow a Dirichlet distribution,
the topics determine the co-occurrence frequencies
(Anandkumar et al., "A spectral algorithm for latent Dirichlet allocation", 2012).

The second term of each pair is hashed into one of ``GROUPS`` buckets. The topics remain
distinguishable, and the matrix size stays linear in the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

GROUPS = 128

# The Dirichlet concentration. At 0 every customer would have a single topic.
_MIXING = 1.0
_CUSTOMERS_AT_ONCE = 256
_RESTARTS = 6
_FIT_STEPS = 1000
_REFINING_STEPS = 100
_MIX_STEPS = 40
_TINY = 1e-12


def iter_count_matrices(
    term_ids: Iterable[np.ndarray], term_counts: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct term IDs and the customer-by-term count matrix for each batch of customers."""
    for batch in batched(zip(term_ids, term_counts), _CUSTOMERS_AT_ONCE):
        batch_terms, batch_counts = zip(*batch)
        unique_terms, columns = np.unique(
            np.concatenate(batch_terms).astype(int), return_inverse=True
        )
        rows = np.repeat(np.arange(len(batch)), [len(terms) for terms in batch_terms])
        counts = np.zeros((len(batch), len(unique_terms)))
        counts[rows, columns] = np.concatenate(batch_counts)
        yield unique_terms, counts


def compute_co_occurrence(term_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the term-by-bucket co-occurrence matrix over pairs of distinct debits from the same customer.

    Customers are weighted by the square root of their debit count so a pooled account does not get its own topic.
    """
    totals = counts.sum(axis=1, keepdims=True)
    weighted = counts * np.sqrt(totals) / np.maximum(totals * (totals - 1), 1)
    bucket_mask = _hash_to_bucket(term_ids)[:, None] == np.arange(GROUPS)
    return np.maximum(
        weighted.T @ (counts @ bucket_mask)
        - weighted.sum(axis=0)[:, None] * bucket_mask,
        0,
    )


def fit(co_occurrence: np.ndarray, n_topics: int, seed: int) -> np.ndarray:
    """Fit a topic-by-term weight matrix by expectation-maximisation, with the largest topic first.

    The best of several random restarts on the bucketed matrix initializes the fit over all terms.
    """
    rng = np.random.default_rng(seed)
    co_occurrence = co_occurrence[:, : len(co_occurrence)]
    bucketed = _sum_by_bucket(co_occurrence.T)
    inits = (
        rng.random((_RESTARTS, n_topics, len(bucketed))) * bucketed.sum(axis=0) + _TINY
    )
    _, weights = max(
        (_run_em_steps(init, bucketed, _FIT_STEPS) for init in inits),
        key=lambda result: result[0],
    )
    init = (weights / weights.sum(axis=0))[
        :, _hash_to_bucket(np.arange(len(co_occurrence)))
    ] * co_occurrence.sum(axis=1) + _TINY
    _, weights = _run_em_steps(init, co_occurrence, _REFINING_STEPS)
    return weights[np.argsort(-weights.sum(axis=1))]


def infer_topic_mixtures(
    term_ids: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Infer each customer's topic mixture.

    A pseudo-count of one average debit prevents overconfident estimates for short histories.
    """
    term_probs = _normalize_rows(weights)[:, term_ids]
    prior = weights.sum(axis=1) / weights.sum()
    mixtures = np.tile(prior, (len(counts), 1))
    for _ in range(_MIX_STEPS):
        mixtures = _normalize_rows(
            mixtures * ((counts / (mixtures @ term_probs)) @ term_probs.T) + prior
        )
    return mixtures


def top_features_per_topic(weights: np.ndarray, count: int) -> np.ndarray:
    """Return the terms that contribute most to each topic's KL divergence from the overall term distribution."""
    term_probs = _normalize_rows(weights)
    overall_probs = weights.sum(axis=0) / weights.sum()
    return np.argsort(-term_probs * np.log(term_probs / overall_probs), axis=1)[
        :, :count
    ]


def _run_em_steps(
    weights: np.ndarray, co_occurrence: np.ndarray, steps: int
) -> tuple[float, np.ndarray]:
    """Run ``steps`` EM iterations and return the log-likelihood and updated weights."""
    for _ in range(steps):
        term_probs = _normalize_rows(weights)
        prior = weights.sum(axis=1) / weights.sum()
        topic_bucket_probs = (
            (np.diag(prior) + _MIXING * np.outer(prior, prior))
            / (1 + _MIXING)
            @ _sum_by_bucket(term_probs)
        )
        expected = term_probs.T @ topic_bucket_probs
        weights = (
            term_probs * (topic_bucket_probs @ (co_occurrence / expected).T) + _TINY
        )
    return (co_occurrence * np.log(expected)).sum(), weights


def _hash_to_bucket(term_ids: np.ndarray) -> np.ndarray:
    """Map term IDs to buckets. The first ``GROUPS`` IDs map to themselves; each later block gets a hashed offset."""
    return (term_ids + ((term_ids // GROUPS) ** 2 * 0x9E3779B1 >> 16)) % GROUPS


def _sum_by_bucket(matrix: np.ndarray) -> np.ndarray:
    """Sum the per-term columns into one column per hash bucket."""
    buckets = _hash_to_bucket(np.arange(matrix.shape[1]))
    return np.array([np.bincount(buckets, row) for row in matrix])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
