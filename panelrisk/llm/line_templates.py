"""Boilerplate line removal using templates mined with a fixed-depth parse tree.

As in the Drain log parser (He et al., 2017), each line is routed to a *leaf* by its token count and
then by its leading tokens. Within a leaf, tokens shared by many lines are constants and the rest
are variable fields: ``Posted by <*> on <*> at <#>``. Drain learns templates incrementally. Here
they are derived from counts over all lines, so the result does not depend on row order or
partitioning, and no leaf is ever collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_bytes,
    parent_indices,
    salt_hashes,
)
from panelrisk.llm.edits import remove_byte_ranges, doc_key
from panelrisk.llm.frames import skew_join_summary, with_lookup_column, text_key
from panelrisk.llm.texts import TextBatch, map_texts, to_valid_utf8
from panelrisk.storage import materialize

NUMBER, FIELD = "<#>", "<*>"
_TOKENS_EXPR = r"regexp_extract_all(line, '[^\\x20\\x09-\\x0D]+', 0)"
_LEAVES_SCHEMA = "array<struct<start: int, stop: int, leaf: bigint>>"
_DISTINCT_TEXTS_EXPR = "count(DISTINCT doc.text_hash)"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising lines into templates and deciding which templates recur.

    Tokens are separated by ASCII whitespace, and any token containing a digit counts as a number. A
    template must occur in ``min_texts`` distinct texts, so duplicate documents do not make it
    boilerplate. At least ``similarity`` percent of a line's tokens must be constants, including
    ``min_words`` words. If only the numbers vary, it is enough that half the tokens are words. Any
    other line is its own template.
    """

    leading_tokens: int = 2
    min_texts: int = 5
    similarity: int = 70
    min_words: int = 4

    def leaves(self, texts: pa.Array) -> pa.ListArray:
        """Return the byte range (including the newline) and leaf hash of each non-blank line."""
        batch = TextBatch(texts)
        lines, tokens = batch.lines(), batch.words()
        token_offsets = np.searchsorted(tokens.starts, lines.starts)
        token_counts = np.diff(token_offsets, append=len(tokens.starts))
        digit_positions = np.flatnonzero(batch.data - np.uint8(ord("0")) < 10)
        node_hashes = token_counts.astype(np.uint64)
        for depth in range(self.leading_tokens):
            active_lines = np.flatnonzero(token_counts > depth)
            starts, ends = (
                positions[token_offsets[active_lines] + depth]
                for positions in (tokens.starts, tokens.ends)
            )
            is_word = np.searchsorted(digit_positions, starts) == np.searchsorted(
                digit_positions, ends
            )
            node_hashes[active_lines] = salt_hashes(
                node_hashes[active_lines],
                hash_bytes(batch.data, starts, ends) * is_word,
            )
        non_blank = np.flatnonzero(token_counts)
        text_starts = batch.bounds[parent_indices(lines.bounds)]
        line_structs = to_struct_array(
            start=(lines.starts - text_starts)[non_blank].astype(np.int32),
            stop=(lines.ends + 1 - text_starts)[non_blank].astype(np.int32),
            leaf=node_hashes[non_blank].view(np.int64),
        )
        return to_list_array(np.searchsorted(non_blank, lines.bounds), line_structs)


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove the lines of ``text`` whose template recurs across documents.

    Adds ``n_dropped_lines``, and ``removed_spans`` as byte ranges of the original text. With
    ``keep_first``, a template's lines are kept in the rows with its smallest ``doc_id`` (nulls
    last), so that a widely copied article is not lost entirely. Null texts and blank lines are
    preserved, and a text with all its lines removed becomes empty.
    """
    lines, _ = _parse_lines(docs, tree)
    lines_to_drop = skew_join_summary(
        lines, _filter_recurring(lines, tree), "template_key"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter("NOT doc.doc_id <=> first_id")
    return remove_byte_ranges(
        docs, lines_to_drop.select("doc", "start", "stop"), "n_dropped_lines"
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """List each ``template`` that ``drop_recurring_lines`` drops, with ``n_texts`` and ``first_id``."""
    lines, templates = _parse_lines(docs, tree)
    recurring_templates = _filter_recurring(lines, tree).join(templates, "template_key")
    return recurring_templates.select("template", "n_texts", "first_id")


def _filter_recurring(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    template_counts = lines.groupBy("template_key").agg(
        *columns(n_texts=_DISTINCT_TEXTS_EXPR, first_id="min(doc.doc_id)")
    )
    return template_counts.filter(col("n_texts") >= tree.min_texts)


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> tuple[DataFrame, DataFrame]:
    """Return the lines of frequent leaves with their template keys, and a key-to-template lookup."""
    lines = docs.select(
        doc_key().alias("doc"),
        to_valid_utf8("text").cast("binary").alias("data"),
        map_texts("text", tree.leaves, _LEAVES_SCHEMA).alias("leaves"),
    ).selectExpr("doc", "data", "inline(leaves)")
    lines = with_sql_columns(
        lines, line="string(substring(data, start + 1, stop - start - 1))"
    ).drop("data")
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(*columns(texts=_DISTINCT_TEXTS_EXPR))
        .filter(col("texts") >= tree.min_texts)
    )
    lines = materialize(
        with_lookup_column(lines, col("leaf"), frequent_leaves, "texts")
        .filter("texts IS NOT NULL")
        .select("doc", "start", "stop", "leaf", "line")
    )
    variants = lines.groupBy("leaf", "line").agg(*columns(texts=_DISTINCT_TEXTS_EXPR))
    variants = materialize(
        variants.withColumn("variant", monotonically_increasing_id())
    )
    templates = _infer_templates(variants, tree).withColumn(
        "template_key", text_key("template")
    )
    line_key = text_key("line").alias("line_key")
    keyed_lines = skew_join_summary(
        lines.select("doc", "start", "stop", line_key),
        templates.select(line_key, "template_key"),
        "line_key",
    )
    template_lookup = templates.select("template_key", "template").distinct()
    return materialize(keyed_lines.drop("line_key")), template_lookup


def _mask_numeric_token(token_expr: str) -> str:
    return f"if({token_expr} RLIKE '[0-9]', '{NUMBER}', {token_expr})"


def _infer_templates(variants: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the ``template`` of each distinct ``line``."""
    tokens = variants.selectExpr(
        "variant", "leaf", "texts", f"posexplode({_TOKENS_EXPR}) AS (at, token)"
    )
    tokens = with_sql_columns(
        tokens, cell=f"xxhash64(leaf, at, {_mask_numeric_token('token')})"
    )
    token_support = tokens.groupBy("cell").agg(F.sum("texts").alias("support"))
    frequent_tokens = (
        skew_join_summary(
            tokens, token_support.filter(col("support") >= tree.min_texts), "cell"
        )
        .groupBy("variant")
        .agg(*columns(cells="sort_array(collect_list(struct(at, support)))"))
    )
    lines = with_sql_columns(
        variants.join(frequent_tokens, "variant", "left"), tokens=_TOKENS_EXPR
    )
    # A line's cluster size is the support of the rarest token it needs to meet the similarity
    # threshold. Its constants are the tokens whose support exceeds half that size.
    min_constants_expr = f"int(ceil(size(tokens) * {tree.similarity} / 100))"
    constants_expr = f"""transform(
        array(try_element_at(sort_array(cells.support, false), {min_constants_expr})),
        cluster -> transform(
            filter(cells, c -> 2 * c.support > cluster),
            c -> struct(c.at AS at, {_mask_numeric_token("tokens[c.at]")} AS token)
        )
    )[0]"""
    word_count_expr = f"size(array_remove(fixed.token, '{NUMBER}'))"
    can_generalize_expr = f"""{word_count_expr} >= {tree.min_words}
        OR size(fixed) = size(tokens) AND 2 * {word_count_expr} >= size(tokens)"""
    gap_size_expr = "c.at - coalesce(get(fixed, i - 1).at, -1) - 1"
    template_expr = f"""
        array_join(transform(fixed, (c, i) -> repeat('{FIELD} ', {gap_size_expr}) || c.token), ' ')
        || repeat(' {FIELD}', size(tokens) - 1 - array_max(fixed.at))
    """
    return with_sql_columns(lines, fixed=constants_expr).select(
        "line",
        *columns(
            template=f"if({can_generalize_expr}, {template_expr}, array_join(tokens, ' '))"
        ),
    )
