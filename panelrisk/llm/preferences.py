"""Format chosen/rejected conversation pairs for preference training.

A conversation is an array of ``struct<role, text>``. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    equal_null,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelrisk.llm.frames import with_lookup_column, unique_column_name
from panelrisk.operators.ordering import with_row_number

MAX_TURNS = 512
_MASK_SCHEMA = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role to train on. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as code point ranges in the output of ``render``.

        Each range covers the text and end-of-turn marker of a ``trained_role`` turn.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            next_offset = acc["at"] + length(self._turn(turn))
            span = struct(
                (acc["at"] + length(self._head(turn))).alias("start"),
                (next_offset - len(self.between_turns)).alias("stop"),
            )
            spans = when(
                turn["role"] == self.trained_role, array_append(acc["spans"], span)
            )
            return struct(
                next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
            )

        initial = struct(lit(0).alias("at"), array().cast(_MASK_SCHEMA).alias("spans"))
        return aggregate(turns, initial, add_turn, lambda acc: acc["spans"])

    def _head(self, turn: Column) -> Column:
        role = coalesce(turn["role"], lit(self.missing_role))
        return concat(lit(self.before_role), role, lit(self.after_role))

    def _turn(self, turn: Column) -> Column:
        suffix = lit(self.end_of_turn + self.between_turns)
        return concat_ws("", self._head(turn), turn["text"], suffix)


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the ``chosen`` and ``rejected`` conversations after their longest common turn prefix.

    Adds ``n_prompt_turns`` and ``prompt`` (the shared prefix, rendered once), ``<side>_completion``
    and ``<side>_mask`` (each side's rendered remaining turns and their loss mask), and ``usable``
    (true if both loss masks are non-empty). Pairs that are identical, or where one side is a prefix
    of the other, are kept but marked unusable. Null conversations and null texts are treated as
    empty, and a null role is rendered as the template's ``missing_role``.
    """
    return (
        pairs.withColumn("n_prompt_turns", _common_prefix_length())
        .withColumns(_split_at(col("n_prompt_turns"), template))
        .withColumn("usable", _both_have_loss_masks())
    )


def format_chunked_pairs(
    chunks: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    is_long_col: str | None = None,
) -> DataFrame:
    """Like ``format_pairs``, for pairs chunked into one row per ``conv_id`` and ``part``.

    Both sides must be chunked at the same turn boundaries, as ``collect_turns`` does; a side with
    no turns left is null or empty. Each ``conv_id`` has one divergence point. Its rows hold possibly
    empty fragments that form the prompt and completions when concatenated in ``part`` order. Mask
    offsets are relative to their own fragment. ``n_prompt_turns``, ``usable`` and the added
    ``n_parts`` describe the whole pair. ``is_long_col`` optionally names a column that is true for
    every row of a multi-chunk pair, which lets all other rows skip the aggregation.
    """
    summary_col = unique_column_name(chunks, "whole")
    divergences = _find_divergence_points(
        chunks.filter(col(is_long_col)) if is_long_col else chunks, template
    )
    summary = col(summary_col)
    chunk_prompt_turns = col("n_prompt_turns")
    prefix_length = when(col("part") > summary["fork_part"], 0).otherwise(
        _common_prefix_length()
    )
    return (
        with_lookup_column(chunks, struct("conv_id"), divergences, summary_col)
        .withColumn("n_prompt_turns", prefix_length)
        .withColumns(_split_at(chunk_prompt_turns, template))
        .withColumn(
            "n_prompt_turns", coalesce(summary["n_prompt_turns"], chunk_prompt_turns)
        )
        .withColumn("usable", coalesce(summary["usable"], _both_have_loss_masks()))
        .withColumn("n_parts", coalesce(summary["n_parts"], lit(1)))
        .drop(summary_col)
    )


def _find_divergence_points(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Find the first differing turn of each conversation, or its end if both sides are identical."""

    def make_position(index: Column) -> Column:
        return struct("part", index.alias("at"))

    def position_if_trained(turn: Column, index: Column) -> Column:
        return when(turn["role"] == template.trained_role, make_position(index))

    sides = _get_pair_columns().values()
    prefix_length = _common_prefix_length()
    size = greatest(*map(F.size, sides))
    divergence = coalesce(
        F.min(when(prefix_length < size, make_position(prefix_length))),
        F.max(make_position(size)),
    )
    chosen_usable, rejected_usable = (
        F.max(array_max(transform(turns, position_if_trained))) >= divergence
        for turns in sides
    )
    summary = struct(
        divergence["part"].alias("fork_part"),
        (divergence["part"].cast("bigint") * F.max(size) + divergence["at"]).alias(
            "n_prompt_turns"
        ),
        (chosen_usable & rejected_usable).eqNullSafe(True).alias("usable"),
        count("*").alias("n_parts"),
    )
    return chunks.groupBy(struct("conv_id")).agg(summary)


def _get_pair_columns() -> dict[str, Column]:
    return {side: coalesce(side, array()) for side in ("chosen", "rejected")}


def _common_prefix_length() -> Column:
    def turns_equal(left: Column, right: Column) -> Column:
        texts = (coalesce(turn["text"], lit("")) for turn in (left, right))
        return left["role"].eqNullSafe(right["role"]) & equal_null(*texts)

    sides = _get_pair_columns().values()
    matches = array_append(zip_with(*sides, turns_equal), False)
    return least(array_position(matches, False) - 1, *map(F.size, sides)).cast("int")


def _split_at(prefix_length: Column, template: ChatTemplate) -> dict[str, Column]:
    sides = _get_pair_columns()
    new_cols = {"prompt": template.render(F.slice(sides["chosen"], 1, prefix_length))}
    for side, turns in sides.items():
        completion = F.slice(turns, prefix_length + 1, F.size(turns))
        new_cols |= {
            f"{side}_completion": template.render(completion),
            f"{side}_mask": template.mask(completion),
        }
    return new_cols


def _both_have_loss_masks() -> Column:
    return (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)


def collect_turns(
    turns: DataFrame, max_turns: int = MAX_TURNS, is_long_col: str | None = None
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)`` rows.

    A conversation longer than ``max_turns`` is sorted across tasks and split into consecutive
    chunks, with ``part`` numbered from 0. Chunks are not standalone conversations, so format them
    with ``format_chunked_pairs``. ``is_long_col`` optionally names a flag column to add, which is
    true for conversations with more than ``max_turns`` input rows.

    Duplicate rows are dropped. Null turn numbers sort last, and ties on the turn number are broken
    by a hash. Rows with a null ``conv_id`` form a single conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    conv_key = struct("conv_id")
    size_col = unique_column_name(turns, "size")
    long_counts = turns.groupBy(conv_key).count().filter(col("count") > max_turns)
    sort_key = struct(isnull("turn"), "turn", xxhash64("role", "text"))
    joined = with_lookup_column(turns, conv_key, long_counts, size_col).withColumn(
        "order", sort_key
    )
    long_df = with_row_number(
        joined.filter(col(size_col).isNotNull()).distinct(), ["conv_id"], ["order"], "n"
    )
    short_df = joined.filter(col(size_col).isNull()).withColumns(
        {"n": lit(1), "long": lit(False)}
    )
    combined = short_df.union(long_df.withColumn("long", lit(True)))
    sorted_turns = sort_array(
        collect_set(struct("order", struct("role", "text").alias("said")))
    )
    chunk_index = expr(f"(n - 1) DIV {max_turns}").alias("part")
    chunks = combined.groupBy("conv_id", chunk_index, "long").agg(
        sorted_turns["said"].alias("turns")
    )
    return (
        chunks.withColumnRenamed("long", is_long_col)
        if is_long_col
        else chunks.drop("long")
    )
