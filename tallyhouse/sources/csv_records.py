"""Split CSV files into records and fields.

Regardless of file size, a record ends at an LF, CRLF or CR outside a quoted field. A quote opens a
quoted field only at the start of the field, and embedded quotes are escaped by doubling (RFC 4180).
Backslashes are literal characters. Blank records are skipped.

Files are always split across tasks at line feeds. Whether a line ends inside quotes depends only on its
content and its initial quote state. These state transitions are composed first over the lines of a block
and then over the blocks of a file, so no task needs a whole file to reassemble its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.primitives.scratch import checkpoint

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'
_STRICT_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!")[^,\r]*+)'
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD}[,\r])*+"{_QUOTED_TEXT}\z'
_PROPERLY_QUOTED = rf"\A{_STRICT_FIELD}(?:[,\r]{_STRICT_FIELD})*+\z"
_RECORD_UNTIL_CR = f"{_FIELD}(?:,{_FIELD})*+"


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each raw ``record``, including headers, with a ``place`` sort key that preserves source order.

    An unclosed quote, or a multiline quote closed mid-field, would consume the records that
    follow it. Reading such a file raises an error identifying the file and record.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )
    if lines_df.filter(_has_unclosed_quote(col("text"))).count():
        lines_df = _merge_multiline_records(checkpoint(lines_df))

    text = rtrim("text", lit("\r"))
    parts = when(
        text.contains("\r"), regexp_extract_all(text, lit(_RECORD_UNTIL_CR), 0)
    ).otherwise(array(text))
    return (
        lines_df.select("*", posexplode_outer(parts).alias("part", "record"))
        .filter(trim("record", lit(" \t")) != "")
        .select("record", struct("file", "block", "line", "part").alias("place"))
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Unlike ``from_csv``, this is stateless and reserves no characters."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the continuation lines of quoted fields into the first line of their record."""
    text = col("text")
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    stays_open = ~text.contains('"') | _has_unclosed_quote(concat(lit('"'), text))
    lines_df = _compose_quote_transitions(
        lines_df.withColumns(
            {"from_closed": _has_unclosed_quote(text), "from_open": stays_open}
        ),
        block_window,
    )

    end_states = [
        max_by(name, "line").alias(name) for name in ("from_closed", "from_open")
    ]
    blocks_df = _compose_quote_transitions(
        lines_df.groupBy("file", "block").agg(*end_states), file_window
    )
    blocks_df = blocks_df.select(
        "file",
        "block",
        lag("from_closed", default=False).over(file_window).alias("block_open"),
    )

    def concat_lines(*order_cols: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(*order_cols, "text")))["text"], "\n"
        ).alias("text")

    fragments_df = checkpoint(
        lines_df.join(blocks_df, ["file", "block"])
        .withColumn(
            "ends_open",
            when(col("block_open"), col("from_open")).otherwise(col("from_closed")),
        )
        .withColumn(
            "starts_open", coalesce(lag("ends_open").over(block_window), "block_open")
        )
        .withColumn("piece", count_if(~col("starts_open")).over(block_window))
        .groupBy("file", "block", "piece")
        .agg(
            F.min("line").alias("line"),
            concat_lines("line"),
            max_by("ends_open", "line").alias("ends_open"),
        )
    )
    # Only a block's first and last fragments can belong to a record that spans blocks.
    spans_blocks = (col("piece") == 0) | col("ends_open")
    cross_block_df = (
        fragments_df.filter(spans_blocks)
        .withColumn(
            "record_no",
            count_if(col("piece") > 0).over(file_window.orderBy("block", "line")),
        )
        .groupBy("file", "record_no")
        .agg(
            F.min("block").alias("block"),
            min_by("line", "block").alias("line"),
            concat_lines("block", "line"),
        )
    )
    records_df = fragments_df.filter(~spans_blocks).unionByName(
        cross_block_df, allowMissingColumns=True
    )
    is_valid = (col("record_no").isNull() & ~text.contains("\n")) | text.rlike(
        _PROPERLY_QUOTED
    )
    error_message = format_string(
        "%s has a quote that is not properly closed, in: %.200s", "file", text
    )
    return records_df.filter(assert_true(is_valid, error_message).isNull()).select(
        "file", "block", "line", "text"
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace ``from_closed`` and ``from_open`` with the cumulative transition up to and including each row.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The current
    state is therefore the last reset value with all subsequent toggles applied.
    """
    from_closed = col("from_closed")
    from_open = col("from_open")
    flipped = col("flipped")
    last_reset = last(
        when(from_closed == from_open, from_closed != flipped), ignorenulls=True
    ).over(window)
    return (
        transitions_df.withColumn(
            "flipped", count_if(from_closed & ~from_open).over(window) % 2 == 1
        )
        .withColumn("settled", last_reset)
        .withColumn("from_closed", coalesce("settled", lit(False)) != flipped)
        .withColumn("from_open", coalesce("settled", lit(True)) != flipped)
    )
