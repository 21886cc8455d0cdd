"""Prepare training sequences from raw documents: filter by toxicity and quality, deduplicate, then pack.

Each stage is a function of (spark, docs, sf_dir). ``docs`` is the output of the previous stage, and
``sf_dir`` is the corpus directory, whose labelled documents are used to train the two classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import plans
from tallyhouse.llm.similarity.jaccard import drop_near_duplicates
from tallyhouse.primitives.scratch import new_scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the character n-gram classifier flags as toxic. Null text is scored as empty."""
    return docs.filter(
        plans.fit_toxicity_scorer(spark, sf_dir) < plans.TOXICITY_THRESHOLD
    )


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the passage attention classifier rates as high quality. Null text is scored as empty."""
    return docs.filter(
        plans.fit_quality_scorer(spark, sf_dir) >= plans.QUALITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Documents with no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its training sequence. Null or empty text yields only the end token."""
    return plans.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output in shared scratch storage."""
    scratch_dir = new_scratch_folder(spark, "corpus")
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs
