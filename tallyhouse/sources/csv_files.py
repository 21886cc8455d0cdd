"""Read and write customer and transaction CSV files with headers.

Columns are matched by header name, regardless of order or case, and cast to their declared types.
Each row also has these data quality columns:

- ``invalid_text``: for each typed column, the raw value that failed to parse, or null;
- ``invalid_fields``: the number of values that failed to parse (missing values are not invalid);
- ``malformed_line``: the raw record if its field count differs from the header's, or null.

A path can be a file, a directory or a glob pattern. Each file is parsed using its own header, and
repeated header rows are skipped. See the ``csv_records`` module for how records are delimited.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, size, struct, when

from tallyhouse.functions.columns import sum_of
from tallyhouse.functions.parsing import parse_column, null_if_missing
from tallyhouse.primitives.folders import list_text_files
from tallyhouse.primitives.frames import union_all
from tallyhouse.primitives.ranking import assign_surrogate_keys
from tallyhouse.schema import CUSTOMER_FILE, LINE_NO, TEXT, TRANSACTION_FILE, Field
from tallyhouse.sources.csv_records import read_csv_records, split_fields

Paths = str | Sequence[str]

# About 100 MB of transactions.
ROWS_PER_FILE = 2_000_000

_MALFORMED = "malformed_line"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_customers_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read typed customer rows with ``line_no`` first, generating it from row order unless every file has it."""
    raw_dfs = [
        (path_index, raw_df)
        for path_index, path in enumerate(_to_path_list(paths))
        for raw_df in _read_raw_fields(spark, path, CUSTOMER_FILE.columns)
    ]
    if all(LINE_NO.name in df.columns for _, df in raw_dfs):
        return _cast_fields(
            union_all(df for _, df in raw_dfs), (LINE_NO, *CUSTOMER_FILE.fields)
        )
    positioned_df = union_all(
        _with_line_position(df, path_index).drop(LINE_NO.name)
        for path_index, df in raw_dfs
    )
    typed_df = _cast_fields(positioned_df, CUSTOMER_FILE.fields, "_place")
    return assign_surrogate_keys(typed_df, LINE_NO.name, ["_place"]).drop("_place")


def read_transactions_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read typed transactions without deduplicating them."""
    raw_dfs = [
        df
        for path in _to_path_list(paths)
        for df in _read_raw_fields(spark, path, TRANSACTION_FILE.columns)
    ]
    return _cast_fields(
        union_all(df.drop(LINE_NO.name) for df in raw_dfs), TRANSACTION_FILE.fields
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV files with headers, preserving text exactly and limiting file size to allow parallel reads."""
    lossless_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        **lossless_options, header=True, maxRecordsPerFile=rows_per_file
    ).csv(path)


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read_raw_fields(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per header with the raw required columns, ``line_no`` if present, and record position.

    Headers are inspected first because Spark would otherwise apply one file's header to all files.
    """
    files = [
        file for file in list_text_files(spark, path) if file.first_line is not None
    ]
    if not files:
        raise ValueError(f"{path} holds no file with a header")
    patterns_by_header = defaultdict(list)
    for file in files:
        patterns_by_header[file.first_line.removeprefix(_BYTE_ORDER_MARK)].append(
            file.pattern
        )

    for header, patterns in patterns_by_header.items():
        header_cols = [name.strip().lower() for name in next(csv.reader([header]))]
        invalid = [name for name in required_cols if header_cols.count(name) != 1]
        if invalid:
            raise ValueError(
                f"the header of {patterns[0]} must name each of these columns once: {', '.join(invalid)}"
            )
        selected_cols, record = (*required_cols, LINE_NO.name), col("record")
        projection = [
            get("fields", i).alias(name)
            for i, name in enumerate(header_cols)
            if name in selected_cols
        ]
        df = read_csv_records(
            spark, [path] if len(patterns_by_header) == 1 else patterns
        ).filter(record != header)
        malformed = when(size("fields") != len(header_cols), record)
        yield df.withColumn("fields", split_fields(record)).select(
            *projection, malformed.alias(_MALFORMED), "place"
        )


def _with_line_position(raw_df: DataFrame, path_index: int) -> DataFrame:
    """Add a sort key that preserves source order across all input paths."""
    return raw_df.withColumn(
        "_place", struct(lit(path_index).alias("path_no"), "place")
    )


def _cast_fields(
    raw_df: DataFrame, fields: Sequence[Field], *passthrough_cols: str
) -> DataFrame:
    cast_cols = [field.name for field in fields if field.data_type != TEXT]
    parsed_df = raw_df.select(
        *[
            parse_column(field.name, field.data_type).alias(field.name)
            for field in fields
        ],
        *[col(name).alias(f"_{name}") for name in cast_cols],
        _MALFORMED,
        *passthrough_cols,
    )
    invalid_values = {
        name: when(col(name).isNull(), null_if_missing(f"_{name}"))
        for name in cast_cols
    }
    return parsed_df.select(
        *[field.name for field in fields],
        sum_of(
            value.isNotNull().cast("int") for value in invalid_values.values()
        ).alias("invalid_fields"),
        struct(*[value.alias(name) for name, value in invalid_values.items()]).alias(
            "invalid_text"
        ),
        _MALFORMED,
        *passthrough_cols,
    )
