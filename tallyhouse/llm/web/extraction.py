"""Extract the main text of web pages by diffing each page against those with the nearest URLs on its host.

Pages with adjacent paths on a site tend to share a template. Their lines are aligned by longest
common subsequence and the shared lines are removed. Only line hashes are sorted and aligned.

Diffing misses boilerplate that varies between pages, and would remove a paragraph that two articles
happen to share. By default, explicit markup therefore takes precedence over the diff.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    lead,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    nest_columns,
    fingerprint,
    apply_in_chunks,
    text_or_empty,
    unnest_columns,
)
from tallyhouse.llm.web.alignment import lcs_indices
from tallyhouse.llm.web.html_lines import Zone, page_lines
from tallyhouse.llm.web.urls import url_host, url_path
from tallyhouse.primitives.joins import lookup_join
from tallyhouse.primitives.ranking import assign_surrogate_keys
from tallyhouse.primitives.scratch import checkpoint, new_scratch_folder

_PAGES_PER_BLOCK = 64


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    window_radius: int = 2,
    trust_markup: bool = True,
) -> DataFrame:
    """Replace the HTML column with ``text``: the blocks left after boilerplate removal, joined by newlines.

    A page's neighbours are the ``window_radius`` pages before and after it on the same host, ordered
    by path. A line is removed if more than half of them share it. Pages with identical lines are
    deduplicated for the comparison, so copies and duplicate rows never remove each other's text. Pages
    with the same path are compared only if there are no other neighbours. Diffing removes nothing from
    a page that has no host or is the only page on its host.

    With ``trust_markup``, marked boilerplate such as menus, adverts and comments is always removed, as
    is everything outside the marked main content. The paragraphs, headings, lists and tables of an
    ``article`` element are always kept. Null HTML yields empty text. All rows and all other columns
    are preserved.
    """
    lines = apply_in_chunks(
        lambda: partial(_parse_pages, trust_markup),
        text_or_empty(html),
        "texts array<string>, sure array<int>",
    )
    parsed_df = nest_columns(
        pages, host=url_host(url), path=url_path(url), lines=lines
    ).select(
        col("row").dropFields(html).alias("row"),
        "host",
        "path",
        "lines.*",
        _hash_lines("lines.texts").alias("hashes"),
    )
    # Materialize to Parquet so that pages are parsed once and the alignment step can prune the text column.
    scratch_path = new_scratch_folder(pages.sparkSession, "page-lines").path
    parsed_df.write.parquet(scratch_path, compression="zstd")
    parsed_df = pages.sparkSession.read.schema(parsed_df.schema).parquet(scratch_path)
    parsed_df = parsed_df.withColumn("content", fingerprint("host", "hashes", "sure"))

    shared_df = checkpoint(
        _find_shared_lines(
            parsed_df.filter(col("host") != "").filter(size("hashes") > 0),
            window_radius,
        )
    )
    main_lines = F.filter("texts", lambda _, i: ~get("is_shared", i).eqNullSafe(True))
    return unnest_columns(
        lookup_join(parsed_df, shared_df, "content"), text=array_join(main_lines, "\n")
    )


def _hash_lines(lines_col: str) -> Column:
    return transform(lines_col, lambda line: xxhash64(line))


def _find_shared_lines(pages: DataFrame, window_radius: int) -> DataFrame:
    """Return per-line ``is_shared`` flags for each ``content`` fingerprint that has lines to remove.

    Pages are ranked with one distributed sort, then windowed in small blocks that overlap by
    ``window_radius``. This avoids skew from large hosts while each page still sees its true neighbours.
    """
    distinct_df = pages.groupBy("content", "host", "hashes", "sure").agg(
        F.min("path").alias("path")
    )
    ranked_df = assign_surrogate_keys(distinct_df, "place", ["host", "path", "content"])

    def get_block_id(offset: int) -> Column:
        return floor((col("place") + offset) / _PAGES_PER_BLOCK)

    window = Window.partitionBy("block", "host").orderBy("place")
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbours = array_compact(
        array(
            *[lead(struct("path", "hashes"), offset).over(window) for offset in offsets]
        )
    )
    other_path_neighbours = F.filter("nearby", lambda page: page["path"] != col("path"))
    neighbour_hashes = when(
        size(other_path_neighbours) > 0, other_path_neighbours
    ).otherwise(col("nearby"))["hashes"]
    is_shared = arrow_udf(_flag_shared_lines, "array<boolean>").asNondeterministic()(
        "hashes", "sure", neighbour_hashes
    )
    return (
        ranked_df.withColumn(
            "block",
            explode(
                sequence(get_block_id(-window_radius), get_block_id(window_radius))
            ),
        )
        .withColumn("nearby", neighbours)
        .filter(col("block") == get_block_id(0))
        .select("content", is_shared.alias("is_shared"))
        .filter(col("is_shared").isNotNull())
    )


def _flag_shared_lines(pages: pa.Array, sure: pa.Array, partners: pa.Array) -> pa.Array:
    """Flag the lines that each page shares with a majority of its neighbours (``partners``).

    The protected line indices in ``sure`` are never flagged. A page with no flagged lines yields null.
    """

    def flag_page(
        hashes: list[int], protected: list[int], neighbours: list[list[int]]
    ) -> list[bool] | None:
        match_counts = Counter(
            i for neighbour in neighbours for i in lcs_indices(hashes, neighbour)
        )
        shared_indices = {
            i for i, count in match_counts.items() if 2 * count > len(neighbours)
        }.difference(protected)
        return (
            [i in shared_indices for i in range(len(hashes))]
            if shared_indices
            else None
        )

    rows = zip(pages, sure, partners)
    return pa.array(
        [flag_page(*[value.as_py() for value in row]) for row in rows],
        pa.list_(pa.bool_()),
    )


def _parse_pages(trust_markup: bool, pages: pa.Array) -> pa.Array:
    """Return each page's candidate lines and the indices of those that markup protects from removal."""
    texts, protected = [], []
    for lines in map(page_lines, pages.to_pylist()):
        lines = [
            (text, zone)
            for text, zone in lines
            if zone != Zone.FURNITURE or not trust_markup
        ]
        texts.append([text for text, _ in lines])
        protected.append(
            [
                i
                for i, (_, zone) in enumerate(lines)
                if trust_markup and zone == Zone.PROSE
            ]
        )
    columns = pa.array(texts, pa.list_(pa.string())), pa.array(
        protected, pa.list_(pa.int32())
    )
    return pa.StructArray.from_arrays(columns, ["texts", "sure"])
