"""Sample labelled documents for classifier training."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.primitives.scratch import checkpoint

_FOLDS = 5
# Also caps the size of a single text at one partition's share of the sample's byte budget.
_SAMPLE_PARTITIONS = 16


def is_held_out(key: Column | str) -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null id are never held out."""
    key = col(key) if isinstance(key, str) else key
    return (crc32(key.cast("string")) % _FOLDS).eqNullSafe(0)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct, untruncated (``text``, ``label``) pairs by hash, up to ``max_documents`` and ``max_bytes``.

    Null ids and labels other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    Ids are sampled first, so only the sampled texts are shuffled.
    """
    texts = documents.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    parsed_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("int").alias("label")
    )
    sampled_labels = (
        parsed_labels.filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts.select("key").distinct(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(max_documents)
    )
    sample = checkpoint(
        texts.join(broadcast(sampled_labels), "key")
        .select("text", "label")
        .filter(octet_length("text") <= max_bytes // _SAMPLE_PARTITIONS)
        .distinct()
    )
    sort_key = xxhash64("text", "label")
    sizes = (
        sample.select(sort_key.alias("turn"), octet_length("text"))
        .orderBy("turn")
        .limit(max_documents)
        .collect()
    )
    num_within_budget = sum(
        total <= max_bytes for total in accumulate(size for _, size in sizes)
    )
    return sample.filter(
        sort_key <= sizes[num_within_budget - 1].turn
        if num_within_budget
        else lit(False)
    ).coalesce(_SAMPLE_PARTITIONS)
