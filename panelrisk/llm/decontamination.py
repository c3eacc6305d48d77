"""Detect verbatim or paraphrased benchmark items in training documents.

Each corpus passage is compared with the benchmark passages by cosine similarity over all their
terms, in a latent space fitted to both (``latent.py``). Exact n-gram matches are also looked up by
hash. Candidates are verified by word-level longest common subsequence (LCS), with a lower threshold
if the item's answer appears nearby. Matching scans the documents but never shuffles them. The
benchmark is processed in blocks of bounded size, each of which takes three scans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, inline, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelrisk.functions.sql import columns, with_sql_columns
from panelrisk.llm.arrays import hash_windows, parent_indices, concat_ranges
from panelrisk.llm.frames import with_lookup_column, unique_column_name, text_key
from panelrisk.llm.latent import (
    TILE_WORDS,
    LatentSpace,
    Tiles,
    fit_latent_space,
    compute_idf,
    hash_normalized_words,
    to_term_ids,
)
from panelrisk.llm.sums import coalesce_text_partitions
from panelrisk.llm.texts import map_texts, to_valid_utf8
from panelrisk.storage import materialize

MAX_BENCHMARK_BYTES = 32 << 20
PASSAGES_PER_BLOCK = 320
PASSAGE_WORDS = 2 * TILE_WORDS

_EXTRA_RANK = 64
_SUFFIX_WORDS = 5
_ANSWER_SEARCH_WINDOW = 200
_CANDIDATE_BATCH_SIZE = 1 << 14
_MATCH_SCHEMA = "item_id bigint, cosine double, overlap double, has_answer boolean"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a document passage to a benchmark passage.

    A passage is a candidate if its cosine similarity exceeds either ``min_cosine`` or
    ``answered_overlap`` times the similarity a verbatim copy would have there, which is lower for
    short items. It is a leak if the fraction ``overlap`` of the benchmark passage appears in order
    within a window ``stretch`` times its length, or ``answered_overlap`` if the answer is present.
    At least ``min_words`` words must match, or all words of a shorter item. An exact match of
    ``run_words`` consecutive words is a leak regardless of similarity and overlap.
    """

    min_cosine: float = 0.1
    overlap: float = 0.6
    answered_overlap: float = 0.4
    stretch: float = 1.5
    min_words: int = 10
    run_words: int = 13

    def words_needed(self, size: int) -> tuple[int, ...]:
        """Return the minimum LCS lengths for a passage, without and with the answer present."""
        fractions = (self.overlap, self.answered_overlap)
        return tuple(
            min(max(ceil(fraction * size), self.min_words), size)
            for fraction in fractions
        )


@dataclass(frozen=True)
class ItemPassage:
    """A window of hashed words from a benchmark item, with the item's word count and answer."""

    item_id: int | None
    words: np.ndarray
    item_words: int
    answer: bytes

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks: dict[int, int] = {}
        for pos, word in enumerate(self.words.tolist()):
            position_masks[word] = position_masks.get(word, 0) | 1 << pos
        return position_masks

    def confirm(
        self, doc_words: np.ndarray, start: int, rule: ContaminationRule
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the passage at ``start`` is a leak, else None."""
        size = len(self.words)
        window_size = ceil(rule.stretch * len(self.words))
        min_lcs, min_lcs_with_answer = rule.words_needed(size)
        search_start = max(start - size, 0)
        search_stop = start + PASSAGE_WORDS + size
        masks = [
            self._places.get(word, 0)
            for word in doc_words[search_start:search_stop].tolist()
        ]
        if (upper_bound := lcs_length(masks, size)) < min(
            min_lcs, min_lcs_with_answer, rule.run_words
        ):
            return None
        best_lcs = 0
        for pos in np.flatnonzero(masks).tolist():
            if (
                best_lcs := max(
                    best_lcs, lcs_length(masks[pos : pos + window_size], size)
                )
            ) == upper_bound:
                break
        answer_window = doc_words[
            search_start : search_stop + self.item_words + _ANSWER_SEARCH_WINDOW
        ]
        has_answer = self.answer in answer_window.tobytes()
        is_leak = best_lcs >= (
            min_lcs_with_answer if has_answer else min_lcs
        ) or _has_contiguous_match(masks, rule.run_words)
        return (best_lcs / size, has_answer) if is_leak else None


def lcs_length(masks: Sequence[int], size: int) -> int:
    """Return the LCS length of a text and a pattern, using a bit-parallel algorithm (Hyyrö, 2004).

    ``masks`` holds, for each word of the text, a bitmask of its positions in the pattern.
    ``size`` is the pattern length in words.
    """
    unmatched = all_ones = (1 << size) - 1
    for mask in filter(None, masks):
        hits = unmatched & mask
        unmatched = (unmatched + hits | unmatched - hits) & all_ones
    return size - unmatched.bit_count()


def _has_contiguous_match(masks: Sequence[int], length: int) -> bool:
    """Return whether the text and the pattern share ``length`` consecutive words."""
    for _ in range(length - 1):
        masks = [mask & next_mask >> 1 for mask, next_mask in pairwise(masks)]
    return any(masks)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    rule: ContaminationRule = ContaminationRule(),
    block_passages: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` by matching ``text`` against a benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``leaks`` holds the maximum ``cosine``
    and ``overlap`` and a ``has_answer`` flag for each matched item. If an item has no answer, its
    last words are used instead. Case and punctuation are ignored. Texts and items that are null or
    contain no words never match. Items with the same id, including null, are reported as one.
    Raises ``ValueError`` if the benchmark exceeds ``MAX_BENCHMARK_BYTES``.
    """
    match_dfs = [
        docs.limit(0).select(
            text_key(), inline(lit(None).cast(_struct_array_type(_MATCH_SCHEMA)))
        )
    ]
    if passages := list(_iter_item_passages(benchmark, answer_column)):
        corpus = coalesce_text_partitions(docs)
        idf = compute_idf(corpus)
        blocks = batched(
            (p for p in passages if idf[to_term_ids(p.words)].any()), block_passages
        )
        match_dfs += [
            materialize(_find_block_matches(docs, corpus, block, idf, rule))
            for block in blocks
        ]
    agg_exprs = columns(
        cosine="max(cosine)", overlap="max(overlap)", has_answer="max(has_answer)"
    )
    leaks = (
        reduce(DataFrame.union, match_dfs)
        .toDF("key", "item_id", "cosine", "overlap", "has_answer")
        .groupBy("key", "item_id")
        .agg(*agg_exprs)
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, cosine, overlap, has_answer)))"
            )
        )
    )
    leaks_col = unique_column_name(docs, "leaks")
    flagged = with_lookup_column(docs, text_key(), leaks, leaks_col)
    return with_sql_columns(
        flagged,
        contaminated=f"{leaks_col} IS NOT NULL",
        leaks=f"coalesce({leaks_col}, array())",
    ).drop(leaks_col)


def _struct_array_type(fields: str) -> str:
    return f"array<struct<{fields}>>"


def _iter_item_passages(
    benchmark: DataFrame, answer_column: str | None
) -> Iterator[ItemPassage]:
    """Yield overlapping passages of each item, with the last aligned to the end of the item."""
    answer = to_valid_utf8(answer_column) if answer_column else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"), to_valid_utf8("text"), answer
    )
    items = items.toDF("item_id", "text", "answer").distinct()
    size_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 8)
    ).first()[0]
    if (size_bytes or 0) > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has more than {MAX_BENCHMARK_BYTES:,} bytes")
    if not size_bytes:
        return
    table = items.toArrow().sort_by([(name, "ascending") for name in items.columns])
    texts, answers = (
        np.split(words, offsets[1:-1])
        for offsets, words in (
            hash_normalized_words(table[n].combine_chunks()) for n in ("text", "answer")
        )
    )
    for item_id, words, answer_words in zip(
        table["item_id"].to_pylist(), texts, answers
    ):
        answer_bytes = (
            answer_words if len(answer_words) else words[-_SUFFIX_WORDS:]
        ).tobytes()
        last_start = max(len(words) - PASSAGE_WORDS, 0)
        for start in (
            [*range(0, last_start, TILE_WORDS), last_start] if len(words) else []
        ):
            yield ItemPassage(
                item_id, words[start : start + PASSAGE_WORDS], len(words), answer_bytes
            )


def _find_block_matches(
    docs: DataFrame,
    corpus: DataFrame,
    passages: Sequence[ItemPassage],
    idf: np.ndarray,
    rule: ContaminationRule,
) -> DataFrame:
    """Return the verified matches for one benchmark block, keyed by text hash.

    ``corpus`` holds the texts of ``docs``, partitioned for the sums that fit the latent space.
    """
    passage_terms = [to_term_ids(passage.words) for passage in passages]
    terms = np.unique(np.concatenate(passage_terms))
    vectors = (
        np.array([np.isin(terms, term_ids) for term_ids in passage_terms]) * idf[terms]
    )
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= norms[:, None]
    space = fit_latent_space(corpus, idf, terms, vectors, len(passages) + _EXTRA_RANK)
    # Rescale queries to offset the projection loss, so an exact copy keeps its true similarity.
    latent = vectors @ space.basis
    latent /= np.square(latent).sum(axis=1, keepdims=True)
    index = _PassageIndex(space, latent, norms, passages, rule)
    return_type = to_arrow_type(DataType.fromDDL(_struct_array_type(_MATCH_SCHEMA)))
    matches = map_texts(
        "text",
        lambda texts: pa.array(index.matches(texts), return_type),
        _struct_array_type(_MATCH_SCHEMA),
    )
    matched = docs.select(text_key().alias("key"), matches.alias("matches"))
    return matched.select("key", inline("matches"))


@dataclass(frozen=True)
class _PassageIndex:
    """A block of benchmark passages, with their latent unit vectors and their TF-IDF norms."""

    space: LatentSpace
    queries: np.ndarray
    norms: np.ndarray
    passages: Sequence[ItemPassage]
    rule: ContaminationRule

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        tiles = Tiles(texts)
        words = np.split(tiles.words, tiles.word_bounds[1:-1])
        tile_to_doc = parent_indices(tiles.bounds)
        matches_by_doc = [[] for _ in words]
        for tile, query, cosine in self._candidates(tiles):
            doc_index = tile_to_doc[tile]
            passage = self.passages[query]
            start = int(tile - tiles.bounds[doc_index]) * TILE_WORDS
            if leak := passage.confirm(words[doc_index], start, self.rule):
                matches_by_doc[doc_index].append(
                    (passage.item_id, round(min(cosine, 1.0), 3), *leak)
                )
        return matches_by_doc

    def _candidates(self, tiles: Tiles) -> Iterator[tuple[int, int, float]]:
        start_tiles, latent, norms = self.space.passages(tiles)
        dot_products = latent @ self.queries.T
        is_candidate = dot_products > self.rule.min_cosine * norms[:, None]
        is_candidate |= dot_products > self.rule.answered_overlap * self.norms
        ngram_tiles, ngram_queries = self._quotations(tiles)
        is_candidate[
            np.searchsorted(start_tiles, ngram_tiles, "right") - 1, ngram_queries
        ] = True
        queries, rows = np.divmod(np.flatnonzero(is_candidate.T), len(start_tiles))
        passes_prefilter = self._share_enough(tiles, start_tiles[rows], queries)
        rows = rows[passes_prefilter]
        queries = queries[passes_prefilter]
        cosines = dot_products[rows, queries] / norms[rows]
        return zip(start_tiles[rows].tolist(), queries.tolist(), cosines.tolist())

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all n-grams of length ``run_words``, and the passage index of each."""
        ngrams = [
            np.unique(hash_windows(p.words, self.rule.run_words)) for p in self.passages
        ]
        hashes = np.concatenate(ngrams)
        order = np.argsort(hashes)
        return (
            hashes[order],
            np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))[order],
        )

    def _quotations(self, tiles: Tiles) -> tuple[np.ndarray, np.ndarray]:
        """Return the start tile and benchmark passage index of each exact n-gram match."""
        benchmark_ngrams, passage_indices = self._runs
        doc_ngrams = hash_windows(tiles.words, self.rule.run_words)
        positions = np.flatnonzero(
            np.isin(
                to_term_ids(doc_ngrams), to_term_ids(benchmark_ngrams), kind="table"
            )
        )
        lo, hi = (
            np.searchsorted(benchmark_ngrams, doc_ngrams[positions], side)
            for side in ("left", "right")
        )
        positions = np.repeat(positions, hi - lo)
        doc_indices = np.searchsorted(tiles.word_bounds, positions, "right") - 1
        start_tiles = (
            tiles.bounds[doc_indices]
            + (positions - tiles.word_bounds[doc_indices]) // TILE_WORDS
        )
        return start_tiles, passage_indices[concat_ranges(lo, hi - lo)]

    @cached_property
    def _masks(self) -> np.ndarray:
        """Position bitmasks indexed by passage and term column, with an extra all-zero column."""
        masks = np.zeros((len(self.passages), len(self.space.basis) + 1), np.uint64)
        for passage_masks, passage in zip(masks, self.passages):
            bits = np.uint64(1) << np.arange(len(passage.words), dtype=np.uint64)
            np.bitwise_or.at(
                passage_masks, self.space.columns[to_term_ids(passage.words)], bits
            )
        return masks

    def _share_enough(
        self, tiles: Tiles, start_tiles: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates that pass a vectorized form of ``confirm``'s first LCS check.

        There are no false negatives: it compares terms instead of words, over a window that is at
        least as wide.
        """
        min_lcs = np.array(
            [min(self.rule.words_needed(len(p.words))) for p in self.passages]
        )
        doc_indices = parent_indices(tiles.bounds)[start_tiles]
        starts = (
            tiles.word_bounds[doc_indices]
            + (start_tiles - tiles.bounds[doc_indices]) * TILE_WORDS
        )
        padding = (PASSAGE_WORDS, 2 * PASSAGE_WORDS)
        term_columns = np.pad(
            self.space.columns[to_term_ids(tiles.words)], padding, constant_values=-1
        )
        lcs_lengths = np.zeros(len(queries), np.int64)
        for batch_start in range(0, len(queries), _CANDIDATE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CANDIDATE_BATCH_SIZE)
            offsets = queries[batch] * self._masks.shape[1]
            unmatched = ~np.zeros(len(offsets), np.uint64)
            for step in range(sum(padding)):
                hits = unmatched & self._masks.take(
                    offsets + term_columns[step:].take(starts[batch])
                )
                unmatched = unmatched + hits | unmatched - hits
            lcs_lengths[batch] = np.bitwise_count(~unmatched)
        return lcs_lengths >= np.minimum(min_lcs, self.rule.run_words)[queries]
