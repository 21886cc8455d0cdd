"""Predefined queries over a directory with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each query takes (spark, data_dir) and applies one operator to a whole table. Tokenizer files are read
from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    length,
    octet_length,
    regexp_extract,
    sha2,
    struct,
)

from tallyhouse.llm.classifiers.quality import fit_quality, quality_score
from tallyhouse.llm.classifiers.sample import is_held_out
from tallyhouse.llm.classifiers.toxicity import fit_toxicity, toxicity_score
from tallyhouse.llm.similarity import embedding_dedup, jaccard, neighbours
from tallyhouse.llm.tokens.bpe import bpe_decode, bpe_encode
from tallyhouse.llm.tokens.merges import Vocabulary, read_ranks
from tallyhouse.llm.tokens.packing import pack_pieces
from tallyhouse.llm.tokens.pieces import tokenize_into_pieces
from tallyhouse.llm.web.archive import archive_pages, read_archived_pages
from tallyhouse.llm.web.extraction import extract_main_text
from tallyhouse.llm.web.reputation import compute_host_reputation, classify_urls
from tallyhouse.llm.web.urls import Rule, url_path
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import new_scratch_folder

# High-quality text is scarce, so a document is classified as low quality only when the model is fairly confident.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    return _score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        fit_quality_scorer(spark, data_dir),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    return _score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_scorer(spark, data_dir),
        TOXICITY_THRESHOLD,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document piece."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary(
        read_ranks(_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    )
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", bpe_encode(vocabulary)["ids"].alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe_decode(vocabulary), 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct four-word shingle count and near-duplicate cluster (Jaccard >= 0.85)."""
    return jaccard.jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster among vectors with the same label (cosine >= 0.98)."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_embedding_duplicates(
        embeddings, within="label", cosine=0.98
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 by inner product, for each vector whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, k=20)
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(
        index, queries, neighbours.leaves_for_recall(index, queries)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each page's payload size, digest, record type and revisit target."""

    def summarise_payload(payload: Column) -> Column:
        size = octet_length(payload).cast("long")
        return struct(
            size.alias("payload_bytes"), sha2(payload, 256).alias("payload_digest")
        )

    archive_dir = new_scratch_folder(spark, "archives").absolute().path
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir, summarise_payload).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    A page inherits the labels of the document whose id ends its URL path, and is bad if low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = regexp_extract(url_path("url"), r"/(\d+)(/|\.\w+)?\z", 1).try_cast("long")
    reputation = compute_host_reputation(
        lookup_join(pages.withColumn("doc_id", doc_id), doc_labels, "doc_id")
    )
    return classify_urls(pages, reputation, URL_RULES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def fit_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Fit a quality model on the training split and return an expression that scores the ``text`` column."""
    return quality_score(fit_quality(*_read_training_tables(spark, data_dir)))


def fit_toxicity_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Fit a toxicity model on the training split and return an expression that scores the ``text`` column."""
    return toxicity_score(fit_toxicity(*_read_training_tables(spark, data_dir)))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in its document and packed sequence, with a checksum instead of its token ids."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        documents.select("doc_id", "text"),
        tokenizer_file,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return read_corpus_table(spark, data_dir, "documents"), labels


def _score_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
