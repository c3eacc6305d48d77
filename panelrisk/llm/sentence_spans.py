"""C4-style passage deduplication using sliding spans of sentences.

Every span of a few consecutive sentences is hashed. The hashes are aggregated over the corpus to
find each span's first document, then joined back to remove the sentences covered by any later
occurrence. Duplicate detection shuffles only hashes and offsets.

A passage that starts and ends mid-sentence may contain no such span, so all fixed-width word
*windows* are compared too. A window's *anchor* is its minimizer, the minimum hash of its shorter
word n-grams. Consecutive windows with the same anchor are shuffled as a single *segment* (see
``_WordWindows.stretches``). Identical windows have identical anchors, so individual windows are
compared only when different segments share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelrisk.functions.sql import columns
from panelrisk.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    hash_sequences,
    hash_windows,
    parent_indices,
    salt_hashes,
    mark_duplicates,
)
from panelrisk.llm.edits import remove_byte_ranges, doc_key
from panelrisk.llm.frames import (
    as_table,
    skew_join_summary,
    with_lookup_column,
    release_shuffles,
)
from panelrisk.llm.texts import Spans, TextBatch, map_texts
from panelrisk.storage import materialize

_IS_TERMINATOR_BYTE = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_BYTE = np.isin(np.arange(256), list(b"\"')]"))
_SPANS_SCHEMA = (
    "array<struct<hash: bigint, check: int, start: int, stop: int, again: boolean>>"
)
_ANCHORED_SPANS_SCHEMA = (
    "array<struct<hash: bigint, anchor: bigint, start: int, stop: int, again: boolean>>"
)
_DUPLICATE_CONDITION = "again OR NOT doc.doc_id <=> first_id"


@dataclass(frozen=True)
class SpanRule:
    """Defines spans of ``sentences`` consecutive sentences, starting and ending at every sentence.

    A span is extended to at least ``min_words`` words to avoid matching common phrases, and ends
    early once it reaches ``enough_words`` so that duplicates with long sentences are not missed.
    Words are split on ASCII whitespace and compared exactly. A sentence ends at the end of a line,
    or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing quote or bracket.

    Any ``passage_words`` consecutive words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 0 < min_words <= enough_words"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs a word")

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's spans with a 96-bit hash, byte range and within-text duplicate flag."""
        batch = TextBatch(texts)
        words = batch.words()
        sentence_bounds = _find_sentence_boundaries(batch, words)
        text_bounds = np.searchsorted(sentence_bounds, words.bounds)
        starts, stops = self._runs(sentence_bounds, text_bounds)
        sentence_hashes = hash_sequences(
            batch.hashes(words), sentence_bounds[:-1], np.diff(sentence_bounds)
        )
        span_hashes = hash_sequences(sentence_hashes, starts, stops - starts)
        text_idx = parent_indices(text_bounds)[starts]
        offsets = np.append(words.starts, len(batch.data))[sentence_bounds]
        end_offsets = np.minimum(offsets[stops], batch.bounds[text_idx + 1])
        records = to_struct_array(
            hash=span_hashes.view(np.int64),
            check=hash_sequences(~sentence_hashes, starts, stops - starts).astype(
                np.int32
            ),
            start=(offsets[starts] - batch.bounds[text_idx]).astype(np.int32),
            stop=(end_offsets - batch.bounds[text_idx]).astype(np.int32),
            again=mark_duplicates(salt_hashes(span_hashes, text_idx)),
        )
        return to_list_array(np.searchsorted(starts, text_bounds), records)

    def _runs(
        self, sentence_bounds: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop sentence indices of every span, sorted by start."""
        text_idx = parent_indices(text_bounds)
        start = np.arange(len(text_idx))
        stop = start + 1
        min_words = self.min_words
        cutoff = self.enough_words
        stop_limits = [
            np.searchsorted(sentence_bounds, sentence_bounds[start] + n)
            for n in (min_words, cutoff)
        ]
        forward_stops = np.minimum(
            np.maximum(stop_limits[0], start + self.sentences), stop_limits[1]
        )
        start_limits = [
            np.searchsorted(sentence_bounds, sentence_bounds[stop] - n + 1) - 1
            for n in (min_words, cutoff)
        ]
        backward_starts = np.maximum(
            np.minimum(start_limits[0], stop - self.sentences), start_limits[1]
        )
        keep_forward = forward_stops <= text_bounds[text_idx + 1]
        keep_backward = (backward_starts >= text_bounds[text_idx]) & (
            forward_stops[backward_starts] != stop
        )
        span_starts = np.concatenate(
            (start[keep_forward], backward_starts[keep_backward])
        )
        order = np.argsort(span_starts, kind="stable")
        return (
            span_starts[order],
            np.concatenate((forward_stops[keep_forward], stop[keep_backward]))[order],
        )


def _find_sentence_boundaries(batch: TextBatch, words: Spans) -> np.ndarray:
    """Return the word offset of each sentence, followed by the total word count."""
    last = batch.data[words.ends - 1]
    second_last = batch.data[words.ends - 2]
    is_boundary = np.append(
        True,
        _IS_TERMINATOR_BYTE[last]
        | (_IS_CLOSING_BYTE[last] & _IS_TERMINATOR_BYTE[second_last]),
    )
    is_boundary[np.searchsorted(words.starts, batch.lines().ends)] = True
    return np.flatnonzero(is_boundary)


class _WordWindows:
    """All sliding windows of ``width`` words in a batch of texts."""

    def __init__(self, texts: pa.Array, width: int):
        self.batch, self.width = TextBatch(texts), width
        self.words = self.batch.words()
        self.firsts, counts = self.words.windows(width)
        self.bounds = sizes_to_offsets(counts)
        self.text = parent_indices(self.bounds)
        word_hashes = self.batch.hashes(self.words)
        anchor_width = -(-width // 4)
        self.hashes = hash_windows(word_hashes, width)[self.firsts]
        anchors = _sliding_min(
            hash_windows(word_hashes, anchor_width), width - anchor_width + 1
        )
        self.anchors = anchors[self.firsts]
        self.again = mark_duplicates(salt_hashes(self.hashes, self.text))

    def stretches(self) -> pa.ListArray:
        """Merge each text's consecutive windows with the same anchor and duplicate flag into segments."""
        is_boundary = np.ones(len(self.text) + 1, bool)
        changes = [
            values[1:] != values[:-1]
            for values in (self.text, self.anchors, self.again)
        ]
        is_boundary[1:-1] = np.any(changes, axis=0)
        boundaries = np.flatnonzero(is_boundary)
        return self._listed(boundaries[:-1], np.diff(boundaries))

    def anchored_at(self, anchors: pa.ListArray) -> pa.ListArray:
        """Return each text's distinct windows whose anchor is in that text's ``anchors``."""
        flat_anchors = pc.list_flatten(anchors).to_numpy().view(np.uint64)
        lookup_keys = salt_hashes(
            flat_anchors,
            parent_indices(sizes_to_offsets(pc.list_value_length(anchors).to_numpy())),
        )
        window_idx = np.flatnonzero(
            np.isin(salt_hashes(self.anchors, self.text), lookup_keys) & ~self.again
        )
        return self._listed(window_idx, np.ones_like(window_idx))

    def _listed(self, window_idx: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        starts = self.firsts[window_idx]
        text_idx = self.text[window_idx]
        bounds = self.batch.bounds
        offsets = np.append(self.words.starts, len(self.batch.data))
        end_offsets = np.minimum(
            offsets[starts + sizes - 1 + self.width], bounds[text_idx + 1]
        )
        records = to_struct_array(
            hash=hash_sequences(self.hashes, window_idx, sizes).view(np.int64),
            anchor=self.anchors[window_idx].view(np.int64),
            start=(offsets[starts] - bounds[text_idx]).astype(np.int32),
            stop=(end_offsets - bounds[text_idx]).astype(np.int32),
            again=self.again[window_idx],
        )
        return to_list_array(np.searchsorted(window_idx, self.bounds), records)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of ``values[i:i + width]`` for every complete window."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every word in a duplicate span from ``text``, along with its trailing whitespace.

    Adds ``n_repeated_spans`` (the number of ranges found, which may overlap) and ``removed_spans``
    (merged byte ranges in the original text). A span is a duplicate if it occurs earlier in the same
    text or in a row with a smaller ``doc_id``; null ids sort last. Rows that tie for the smallest
    id, such as duplicate rows, all keep the span. Null texts and texts too short to contain a span
    are unchanged.
    """
    duplicate_passages = materialize(_find_duplicate_passages(docs, rule.passage_words))
    release_shuffles(docs.sparkSession)
    duplicate_spans = _find_duplicate_spans(
        _extract_ranges(docs, rule.spans, _SPANS_SCHEMA), "hash", "check"
    )
    return remove_byte_ranges(
        docs, duplicate_spans.union(duplicate_passages), "n_repeated_spans"
    )


def _extract_ranges(
    docs: DataFrame, extract_fn: Callable[..., pa.Array], schema: str, *extra_cols: str
) -> DataFrame:
    ranges = map_texts("text", extract_fn, schema, *extra_cols)
    return docs.select(doc_key().alias("doc"), ranges.alias("own")).selectExpr(
        "doc", "inline(own)"
    )


def _find_duplicate_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the byte ranges of spans that match an earlier span on ``keys``."""
    duplicate_keys = (
        spans.groupBy(*keys)
        .agg(*columns(first_id="min(doc.doc_id)", uses="count(*)"))
        .filter("uses > 1")
    )
    return (
        skew_join_summary(spans, duplicate_keys, *keys)
        .filter(_DUPLICATE_CONDITION)
        .select("doc", "start", "stop")
    )


def _find_duplicate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Return byte ranges covering exactly the ``width``-word windows that duplicate an earlier one."""
    segments = _extract_ranges(
        docs,
        lambda texts: _WordWindows(texts, width).stretches(),
        _ANCHORED_SPANS_SCHEMA,
    )
    segments = as_table(segments, "stretches")
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = materialize(skew_join_summary(segments, shared_anchors, "anchor"))
    distinct_segments = materialize(
        candidates.groupBy("hash", "anchor").agg(*columns(first_id="min(doc.doc_id)"))
    )
    candidates = candidates.join(distinct_segments, ["hash", "anchor"])
    ambiguous_anchors = (
        distinct_segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    unresolved = skew_join_summary(
        candidates.filter(f"NOT ({_DUPLICATE_CONDITION})"), ambiguous_anchors, "anchor"
    )
    anchors_by_doc = unresolved.groupBy("doc").agg(
        *columns(anchors="collect_set(anchor)")
    )
    windows = _extract_ranges(
        with_lookup_column(
            docs.select("doc_id", "text"), doc_key(), anchors_by_doc, "own"
        ).filter("own IS NOT NULL"),
        lambda texts, anchors: _WordWindows(texts, width).anchored_at(anchors),
        _ANCHORED_SPANS_SCHEMA,
        "own",
    )
    duplicate_segments = candidates.filter(_DUPLICATE_CONDITION).select(
        "doc", "start", "stop"
    )
    return duplicate_segments.union(_find_duplicate_spans(windows, "hash", "anchor"))
