import gzip

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.datasource import EqualTo, IsNotNull
from pyspark.sql.types import StructType

from tallyhouse.llm.web.archive import archive_pages, read_archived_pages
from tallyhouse.llm.web.warc_format import gzip_member, serialize_record
from tallyhouse.llm.web.warc_source import SCHEMA, WarcReader, read_warc, write_warc
from tests.builders import column, make_df
from tests.comparison import assert_same_rows, collect_rows

PAGES = "page_id bigint, url string, html string"
# Synthetic test records. One payload is itself a WARC record, and one header is folded across lines.
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nnote: three\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    serialize_record(
        {"WARC-Type": "resource", "Page-ID": "x"},
        serialize_record({"WARC-Type": "response"}, b"nested"),
    ),
    *[
        serialize_record(
            {
                "WARC-Type": record_type,
                "WARC-Target-URI": uri,
                "Page-ID": str(page_id),
                "Content-Type": "application/http",
            },
            b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 40 * page_id,
        )
        for page_id, (record_type, uri) in enumerate(
            [("response", "http://a.test/"), ("request", "http://b.test/x")] * 2
        )
    ],
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "gzip per record": b"".join(map(gzip.compress, RECORDS)),
    "gzip with skip lengths": b"".join(gzip_member(record, 3) for record in RECORDS),
    "gzip as a whole": gzip.compress(b"".join(RECORDS)),
}


@pytest.mark.parametrize("compression_level", [0, 3])
def test_archive_round_trips_pages_and_deduplicates_payloads(
    spark, as_if_large, tmp_path, compression_level
):
    shared_html = "é" * 50
    small_html = "x" * 99
    edge_case_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0𠮷" * 30_000
    expected = [
        (3, "http://a.test/3", "response", None, shared_html),
        (3, "http://a.test/3", "response", None, shared_html),
        (None, "http://a.test/é x", "revisit", 3, shared_html),
        *[(page_id, None, "revisit", 3, shared_html) for page_id in range(100, 400)],
        (5, "", "response", None, small_html),
        (6, "", "response", None, small_html),
        (-7, "http://a.test/7", "response", None, edge_case_html),
        (8, "http://a.test/8", "response", None, None),
    ]
    pages_df = make_df(
        spark, PAGES, [(page_id, url, html) for page_id, url, _, _, html in expected]
    ).withColumn("digest", lit(1))
    archive_pages(
        pages_df, str(tmp_path), file_bytes=20_000, compression_level=compression_level
    )

    actual = collect_rows(
        read_archived_pages(spark, str(tmp_path), partition_bytes=50_000)
    )
    assert_same_rows(actual, [(*row, (html or "").encode()) for *row, html in expected])
    file_contents = [
        (gzip.decompress if compression_level else bytes)(file.read_bytes())
        for file in tmp_path.iterdir()
    ]
    assert (
        len(file_contents) > 4
        and b"".join(file_contents).count(shared_html.encode()) == 2
    )


def test_url_cannot_inject_header(spark, tmp_path):
    # The malicious URL is synthetic test data.
    archive_pages(
        make_df(spark, PAGES, [(1, "http://a.test/\r\nWARC-Type: revisit", "x")]),
        str(tmp_path),
    )
    result_df = read_warc(spark, str(tmp_path)).select("record_type", "target_uri")
    assert collect_rows(result_df) == [
        ("response", "http://a.test/%0D%0AWARC-Type: revisit")
    ]


def read_rows_locally(path, *filters, schema: str = SCHEMA) -> list[dict]:
    reader = WarcReader(str(path), StructType.fromDDL(schema), 1 << 20)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [
        row for batch in batches for row in batch.to_pylist(maps_as_pydicts="strict")
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_all_layouts_yield_same_records_for_full_and_filtered_reads(
    spark, tmp_path, layout
):
    (tmp_path / "a.warc").write_bytes(LAYOUTS[layout])
    rows = read_rows_locally(tmp_path)
    assert [row["record_type"] for row in rows] == [
        "warcinfo",
        "resource",
        *["response", "request"] * 2,
    ]
    assert (
        rows[0]["headers"]["note"] == "one two, three" and rows[0]["payload"] == b"hi"
    )
    assert (
        rows[-1]["http_head"] == "HTTP/1.1 200 OK"
        and rows[-1]["payload"] == bytes(range(256)) * 120
    )
    assert (
        read_rows_locally(tmp_path / "a.warc", EqualTo(("record_type",), "request"))
        == rows[3::2]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("schema", [SCHEMA, "record_type string"])
def test_truncated_file_raises_error(spark, tmp_path, layout, schema):
    (tmp_path / "cut.warc").write_bytes(LAYOUTS[layout][:-30])
    with pytest.raises(ValueError, match="cut.warc"):
        read_rows_locally(tmp_path, schema=schema)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the last record's checksum, which is only detected if that record is decompressed.
    data = LAYOUTS["gzip with skip lengths"]
    (tmp_path / "a.warc.gz").write_bytes(data[:-8] + bytes(4) + data[-4:])
    assert (
        read_warc(spark, str(tmp_path), where="record_type = 'response'")
        .filter("content_length > 0")
        .count()
        == 2
    )
    assert read_warc(spark, str(tmp_path), "record_type string").count() == 6
    with pytest.raises(ValueError, match="incorrect data check"):
        read_rows_locally(tmp_path, IsNotNull(("record_type",)))


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    schema = "record_type string, target_uri string, page_id bigint, payload binary"
    records_df = read_warc(spark, str(tmp_path), schema)
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition in [
        "record_type IN ('request', 'resource') AND page_id >= 2",
        "page_id NOT IN (0, 3)",
        "NOT target_uri <=> 'http://a.test/'",
        "target_uri LIKE 'http://b%' AND target_uri LIKE '%x' AND target_uri NOT LIKE '%a.t%' AND page_id < 3",
        "page_id IS NULL AND length(payload) > 2",
        "page_id = 1 OR record_type = 'warcinfo'",
        "true",
    ]:
        for filtered_df in (
            read_warc(spark, str(tmp_path), schema, condition),
            records_df.filter(condition),
        ):
            assert_same_rows(
                collect_rows(filtered_df), collect_rows(in_memory_df.filter(condition))
            )
    union_df = (
        records_df.filter("page_id = 1")
        .union(records_df.filter("page_id = 2"))
        .union(records_df)
    )
    assert sorted(column(union_df.dropna(), "page_id")) == [0, 1, 1, 2, 2, 3]


def test_packs_files_into_partitions_and_skips_hidden_files(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, size in {
        "a": 250,
        "b": 60,
        "deep/c": 40,
        "d": 30,
        "e": 0,
        "_unfinished": 10,
        ".a.crc": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType.fromDDL(SCHEMA), 100).partitions()
    assert [[path[-1] for path in partition.value] for partition in partitions] == [
        ["a"],
        ["b", "c"],
        ["d", "e"],
    ]


def test_copying_records_preserves_headers_and_payloads(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    write_warc(read_warc(spark, str(tmp_path / "a.warc")), f"file:{tmp_path}/the copy")
    original, copy = (
        read_rows_locally(tmp_path / name) for name in ("a.warc", "the copy")
    )
    assert [(row["headers"], row["payload"]) for row in copy] == [
        (row["headers"], row["payload"]) for row in original
    ]
