"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from tallyhouse.llm.web.warc_source import read_warc, write_warc
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.scratch import checkpoint

# Standard WARC profile URI for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    **options: int,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row. ``date`` defaults to the current time.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages with identical payloads
    of at least ``min_revisit_bytes``, the first by id and then URL is written as a ``response`` and the
    rest as ``revisit`` records that refer to it. Null ids sort last, the header for a null id or URL is
    omitted, and duplicate rows produce duplicate records. Other columns are ignored, and an empty
    DataFrame produces an empty folder. ``options`` are passed to ``write_warc``.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    page_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        payloads.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    is_revisit = col("original").isNotNull() & (col("original") != page_key)
    records = lookup_join(payloads, checkpoint(originals), "digest").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_key).alias("record_id"),
        lit(f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        col("url").alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _IDENTICAL_PAYLOAD).alias("profile"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_target_uri"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEAD), octet_length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, folder, **options)


def read_archived_pages(
    spark: SparkSession,
    folder: str,
    content_fn: Callable[[Column], Column] = lambda payload: payload,
    **options: int,
) -> DataFrame:
    """Return one row per response or revisit: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content_fn`` derives ``content`` from the full payload right after it is read, so a small result
    keeps payloads out of the join. A revisit gets the ``content`` of its response and that response's
    page id in ``refers_to``; both are null if the response is not in the folder. ``options`` are passed
    to ``read_warc``.
    """

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = (
            f"record_type string, page_id bigint, target_uri string, {extra_fields}"
        )
        df = read_warc(
            spark, folder, schema, col("record_type") == record_type, **options
        )
        return df.withColumnRenamed("target_uri", "url")

    responses = read_records("response", "record_id string, payload binary")
    responses = checkpoint(
        responses.withColumn("content", content_fn(col("payload"))).drop("payload")
    )
    revisits = checkpoint(
        read_records("revisit", "refers_to string").withColumnRenamed(
            "refers_to", "record_id"
        )
    )
    referenced_responses = lookup_join(
        responses, revisits.select("record_id").distinct(), "record_id", "inner"
    )
    originals = referenced_responses.groupBy("record_id").agg(
        F.min("page_id").alias("refers_to"), first("content").alias("content")
    )
    pages = lookup_join(revisits, checkpoint(originals), "record_id").unionByName(
        responses, allowMissingColumns=True
    )
    return pages.select("page_id", "url", "record_type", "refers_to", "content")


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID from the page key and payload digest, so it is deterministic across task retries."""
    hex_digest = sha2(concat(to_json(page_key), col("digest")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
