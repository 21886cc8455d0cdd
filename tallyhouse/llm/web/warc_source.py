"""The ``warc`` data source, which exposes web archives as a table with one row per record.

The schema determines what is read. ``payload`` and ``http_head`` come from the content block, ``file`` and
``offset`` locate the record, and ``headers`` is a map of all its headers. Any other string or bigint
column maps to a header by name: ``page_id`` to ``Page-ID``, and ``ip_address`` to ``WARC-IP-Address``.

Filters on header columns are pushed down and evaluated before the block is read. If the schema has no
block columns, blocks are never decoded.
"""

from __future__ import annotations

import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.llm.web.warc_format import (
    CorruptArchiveError,
    gzip_member,
    read_records,
    serialize_record,
    split_block,
)

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, payload_digest string, "
    "content_type string, content_length bigint, headers map<string, string>, http_head string, payload binary, "
    "file string, offset bigint"
)

# Maps column names to standard WARC header names.
_STANDARD_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "concurrent_to": "WARC-Concurrent-To",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "identified_payload_type": "WARC-Identified-Payload-Type",
    "truncated": "WARC-Truncated",
    "filename": "WARC-Filename",
}
_BLOCK_COLUMNS = ("http_head", "payload")
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, "headers", "file", "offset")

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_NULL_SAFE_FILTERS = (source.IsNull, source.IsNotNull, source.EqualNullSafe)

_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
# Default target size for output files and input partitions.
_DEFAULT_SPLIT_BYTES = 128 << 20
_GZIP_LEVEL = 3


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    partition_bytes: int = _DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Read records matching ``where`` from a WARC file or directory tree. A corrupt file fails the read.

    Only ``where`` is pushed down. Spark 4.1 keeps one set of pushed filters per ``load``, so filters can
    leak between queries on the same DataFrame. Pushdown of downstream filters is therefore blocked.
    """
    options = {
        "partition_bytes": partition_bytes,
        "least_partitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        _register_data_source(spark)
        .read.format("warc")
        .schema(schema)
        .load(path, **options)
    )
    # Pushdown barrier: Spark never pushes a filter past a non-deterministic one, even if it is always true.
    return records.where(where).where(monotonically_increasing_id() >= 0)


def write_warc(
    records: DataFrame,
    folder: str,
    file_bytes: int = _DEFAULT_SPLIT_BYTES,
    compression_level: int = _GZIP_LEVEL,
) -> None:
    """Append WARC files of about ``file_bytes`` each to ``folder``.

    Compression level 0 writes uncompressed files. Null header columns are omitted.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").save(
        folder, file_bytes=file_bytes, compression_level=compression_level
    )


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema,
            **self._numbers("partition_bytes", "least_partitions"),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode 'append'"
            )
        return WarcWriter(
            self.options["path"], **self._numbers("file_bytes", "compression_level")
        )

    def _numbers(self, *names: str) -> dict[str, int]:
        return {name: int(self.options[name]) for name in names if name in self.options}


class WarcReader(source.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int = _DEFAULT_SPLIT_BYTES,
        least_partitions: int = 1,
    ):
        self._path = _qualify_path(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._least_partitions = least_partitions
        self._headers = {
            field.name: _header_reader(field)
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._filters = [
            condition for condition in filters if self._can_test(condition)
        ]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack files into partitions, largest first, lowering the target size if cores would otherwise be idle.

        Files are not splittable because a payload can contain bytes that look like the start of a record.
        """
        file_system, root = fs.FileSystem.from_uri(self._path)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                info
                for info in entries
                if info.is_file and not _is_hidden(info.path.removeprefix(root))
            ]
        groups = []
        remaining_bytes = -1
        bytes_per_core = sum(info.size for info in files) // self._least_partitions
        for info in sorted(files, key=lambda info: (-info.size, info.path)):
            if info.size > remaining_bytes:
                groups.append([])
                remaining_bytes = min(self._partition_bytes, bytes_per_core)
            groups[-1].append(info.path)
            remaining_bytes -= info.size
        return [source.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows_of(self, path: str) -> Iterator[dict]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        try:
            with io.BufferedReader(
                fs.FileSystem.from_uri(self._path)[0].open_input_file(path), 1 << 20
            ) as file:
                for offset, headers, read_block in read_records(file):
                    row = {
                        name: get_value(headers)
                        for name, get_value in self._headers.items()
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_block:
                            row["http_head"], row["payload"] = split_block(
                                headers, read_block()
                            )
                        yield row | {"headers": headers, "file": path, "offset": offset}
        except (CorruptArchiveError, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error

    def _can_test(self, condition: source.Filter) -> bool:
        if isinstance(condition, source.Not):
            return self._can_test(condition.child)
        return (
            isinstance(condition, (*_COMPARISONS, *_NULL_SAFE_FILTERS))
            and condition.attribute[0] in self._headers
        )


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Stage task output as hidden files, then rename the files of successful attempts on commit."""

    def __init__(
        self,
        folder: str,
        file_bytes: int = _DEFAULT_SPLIT_BYTES,
        compression_level: int = _GZIP_LEVEL,
    ):
        self._folder = _qualify_path(folder)
        self._file_bytes = file_bytes
        self._level = compression_level

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, root = fs.FileSystem.from_uri(self._folder)
        file_system.create_dir(root)
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        records, names = map(self._encoded, rows), []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with file_system.open_output_stream(
                f"{root}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, root = fs.FileSystem.from_uri(self._folder)
        file_system.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{root}/_{name}", f"{root}/{name}")

    def _encoded(self, row: dict) -> bytes:
        header_columns = {
            name: value
            for name, value in row.items()
            if name not in (*_NON_HEADER_COLUMNS, "content_length")
        }
        headers = {
            _header_name(name): str(value)
            for name, value in header_columns.items()
            if value is not None
        }
        reserved = (
            {"content-length", *(_header_name(name).lower() for name in header_columns)}
            if "headers" in row
            else ()
        )
        headers |= {
            name: value
            for name, value in row.get("headers") or []
            if name.lower() not in reserved
        }
        head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        record = serialize_record(headers, head + (row.get("payload") or b""))
        return gzip_member(record, self._level) if self._level else record


def _header_name(column: str) -> str:
    words = ("ID" if word == "id" else word.title() for word in column.split("_"))
    return _STANDARD_HEADERS.get(column) or "-".join(words)


def _header_reader(field: StructField) -> Callable[[dict[str, str]], str | int | None]:
    """Return a function that extracts a column from record headers. Missing headers and invalid bigints become null."""
    name = _header_name(field.name).lower()
    if field.dataType == StringType():
        return lambda headers: headers.get(name)
    if field.dataType != LongType():
        raise ValueError(f"the header column {field.name} must be a string or a bigint")

    def parse_bigint(headers: dict[str, str]) -> int | None:
        text = headers.get(name, "")
        is_integer = len(text) <= 20 and text.removeprefix("-").isdecimal()
        return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None

    return parse_bigint


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, source.Not):
        result = _evaluate_filter(condition.child, row)
        return None if result is None else not result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_SAFE_FILTERS):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


def _qualify_path(path: str) -> str:
    """Return an absolute path or URI that resolves the same way in every process.

    The ``file:`` scheme is stripped because Spark adds it to local paths without URL-encoding them.
    """
    path = path.removeprefix("file://").removeprefix("file:")
    return path if ":/" in path else os.path.abspath(path)


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))
