"""Filter URLs by host reputation, estimated from labelled pages with empirical Bayes.

Each public suffix, registered domain and host has a bad-page rate drawn from a beta distribution
centred on its parent's rate. The prior strength is estimated from the data at each level. Evidence is
aggregated up the hierarchy and priors are propagated down, so a host with few or no labels shrinks
towards its parent's rate, while a host with many is dominated by its own data. After one aggregation
over the pages, all work is per host.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from tallyhouse.llm.columns import nest_columns, unnest_columns
from tallyhouse.llm.web.urls import (
    PUBLIC_SUFFIXES,
    Rule,
    match_rule,
    domain_and_suffix,
    url_host,
    url_path,
)
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint

_LEVELS = ("host", "domain", "suffix", "web")
# Minimum, default and maximum prior strength, in pages. The default applies when there are no siblings to compare.
_WEAKEST = 1.0
_UNTESTED = 10.0
_STRONGEST = 1000.0


def compute_host_reputation(
    pages: DataFrame,
    label: str = "bad",
    url: str = "url",
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return one row per host, with its posterior ``bad_rate`` and the lower bound ``bad_rate_low``.

    The ``label`` column is true for bad pages, false for good ones and null if unlabelled. Every row
    is counted, including duplicates. URLs that are null or have no host are grouped under the empty host.
    """
    domain, suffix = domain_and_suffix(col("host"), suffixes)
    by_host = pages.select(
        url_host(url).alias("host"), col(label).alias("is_bad")
    ).groupBy("host")
    nodes = by_host.agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    nodes = checkpoint(
        nodes.withColumns({"domain": domain, "suffix": suffix, "web": lit(0)})
    )

    child_levels = []
    for level_index, parent_col in enumerate(_LEVELS[1:], start=1):
        strength = _estimate_prior_strength(nodes, parent_col)
        # Pages under one child are correlated, so discount to an effective sample size that stays bounded as it grows.
        discount = (strength + 1) / (strength + col("labelled"))
        nodes = nodes.withColumns(
            {"told": col("labelled") * discount, "told_bad": col("bad") * discount}
        )
        child_levels.append((nodes, parent_col, strength))
        evidence = F.sum("told").alias("labelled"), F.sum("told_bad").alias("bad")
        nodes = checkpoint(nodes.groupBy(*_LEVELS[level_index:]).agg(*evidence))

    posterior = nodes.withColumns(
        {"alpha": col("bad") + 0.5, "total": col("labelled") + 1}
    )
    for nodes, parent_col, strength in reversed(child_levels):
        posterior = checkpoint(
            _with_posterior(
                nodes,
                posterior.select(parent_col, "alpha", "total"),
                parent_col,
                strength,
            )
        )
    alpha, total = col("alpha"), col("total")
    return posterior.select(
        *_LEVELS[:-1],
        col("labelled").alias("labelled_pages"),
        col("bad").alias("bad_pages"),
        (alpha / total).alias("bad_rate"),
        beta_lower_bound(alpha + 0.5, total - alpha + 0.5, confidence).alias(
            "bad_rate_low"
        ),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    url: str = "url",
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate`` and ``bad_rate_low`` to each page.

    The longest matching rule sets the verdict. If no rule matches, a page is blocked when its host's
    ``bad_rate_low`` exceeds ``max_bad_rate``, and hosts missing from ``reputation`` are allowed.
    A null URL has an empty host and path. All rows, including duplicates, and all other columns are preserved.
    """
    nested_df = nest_columns(pages, host=url_host(url), path=url_path(url))
    scored_df = lookup_join(
        nested_df, reputation.select("host", "bad_rate", "bad_rate_low"), "host"
    )
    rule = match_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return unnest_columns(
        scored_df,
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_low=col("bad_rate_low"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution with shape parameters of at least 0.5.

    Relies on the cube root of a gamma variable being approximately normal (Paulson, 1942).
    """
    z = NormalDist().inv_cdf(confidence)
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt(
        greatest(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b, lit(0.0))
    )
    root = greatest((1 - a) ** 2 - z * z * a, lit(0.0)) / (
        (1 - a) * (1 - b) + z * spread
    )
    return alpha * root**3 / (alpha * root**3 + beta)


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial precision from the overdispersion among sibling nodes (Kleinman, 1973)."""
    num_pages = col("labelled").cast("double")
    num_bad = col("bad").cast("double")
    rate = F.sum(num_bad) / F.sum(num_pages)
    dof = count("*") - 1
    variance = rate * (1 - rate)
    parent_stats = (
        nodes.filter(num_pages > 0)
        .groupBy(parent_col)
        .agg(
            (
                F.sum(num_bad * num_bad / num_pages)
                - F.sum(num_bad) * rate
                - variance * dof
            ).alias("excess"),
            (
                variance
                * (
                    F.sum(num_pages)
                    - F.sum(num_pages * num_pages) / F.sum(num_pages)
                    - dof
                )
            ).alias("scale"),
        )
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1:
        return _UNTESTED
    return (
        _STRONGEST
        if excess <= 0
        else min(max(scale / excess - 1, _WEAKEST), _STRONGEST)
    )


def _with_posterior(
    nodes: DataFrame, parents: DataFrame, parent_col: str, strength: float
) -> DataFrame:
    """Add each node's beta posterior parameters, ``alpha`` and ``total``.

    A node's prior is its parent's posterior minus the node's own contribution, which avoids double
    counting pages. The more uncertain the parent's rate, the further the prior's weight falls below ``strength``.
    """
    leave_one_out_total = col("total") - col("told")
    mean = (col("alpha") - col("told_bad")) / leave_one_out_total
    weight = strength * leave_one_out_total / (strength + leave_one_out_total + 1)
    updates = {"alpha": mean * weight + col("bad"), "total": weight + col("labelled")}
    return lookup_join(nodes, parents, parent_col).withColumns(updates)
