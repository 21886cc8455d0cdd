"""Synthetic texts and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "\0",
    "é" * 700,
    "𠮷 ǅ İ ß\u00a0\u2028 e\u0301",
    "a" * 70_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
