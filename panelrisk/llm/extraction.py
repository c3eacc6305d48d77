"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a single page is unreliable: a long sidebar can outscore a short article. Since a site uses
few layouts, each page votes for its best container, identified by a generalised path of tags and
classes. Votes are counted per host, and text is then extracted from the top-voted paths. Votes are
aggregated map-side before the shuffle, so a host's pages are never gathered into a single task.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from panelrisk.llm.frames import (
    with_lookup_column,
    unique_column_name,
    with_struct_fields,
)
from panelrisk.llm.outline import PageOutline
from panelrisk.llm.texts import map_texts
from panelrisk.operators.ordering import top_rows_per_group
from panelrisk.storage import materialize

MIN_VOTES = 2
MIN_SHARE = 0.2
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)(?:[^/?#@]*@)?([^/?#:\s]+)"
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
)


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by descending votes, then alphabetically.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host has
    at most ``1 / min_share`` paths. Pages without a host or without text do not vote.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    page_paths = pages.select(
        _parse_host().alias("host"),
        map_texts("html", _find_best_paths, "string").alias("path"),
    )
    vote_counts = materialize(
        page_paths.dropna().groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    order_by = [desc("votes"), "path"]
    return (
        top_rows_per_group(
            vote_counts, ["host"], order_by, ceil(1 / min_share), "place"
        )
        .filter(col("votes") >= min_votes)
        .join(host_totals, "host")
        .filter(col("votes") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(expr("sort_array(collect_list(struct(-votes, path))).path AS paths"))
    )


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add ``text``, ``n_chars``, ``content_path`` and ``by_consensus`` from ``url`` and ``html``.

    The text excludes boilerplate: menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, whitespace is collapsed within
    each block, and blocks are separated by a blank line.

    Each page uses the first of its host's paths in ``winners`` that yields text, falling back to
    its own best container. ``winners`` defaults to ``find_consensus_paths(pages)``, where duplicate
    rows each count as a vote. HTML that is null or has no text gives empty text and a null path.
    """
    paths_col = unique_column_name(pages, "paths")
    pages_with_paths = with_lookup_column(
        pages,
        _parse_host(),
        find_consensus_paths(pages) if winners is None else winners,
        paths_col,
    )
    return_type = "text string, content_path string, by_consensus boolean"
    extracted = with_struct_fields(
        pages_with_paths, map_texts("html", _extract_batch, return_type, paths_col)
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop(
        paths_col
    )


def _parse_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [PageOutline(html).best_path() for html in pages.to_pylist()], pa.string()
    )


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_extract_page, pages.to_pylist(), winners.to_pylist())),
        _EXTRACTION_TYPE,
    )


def _extract_page(
    html: str | None, winners: list[str] | None
) -> tuple[str, str | None, bool]:
    outline = PageOutline(html)
    for path in winners or ():
        if text := outline.text_at(path):
            return text, path, True
    path = outline.best_path()
    return outline.text_at(path) if path else "", path, False
