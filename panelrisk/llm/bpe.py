"""Byte-level BPE encoding and decoding, without a shuffle.

Each text is split into pre-tokens by a regex. Pre-tokens that exactly match a vocabulary entry are
looked up in batches with a minimal perfect hash. The rest are merged from individual bytes, using
a linked list of symbols and a min-heap of merge ranks.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from panelrisk.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash_bytes,
    concat_ranges,
    release_memory,
)
from panelrisk.llm.perfect_hash import PerfectHash
from panelrisk.llm.texts import get_bytes_and_offsets, map_texts, to_valid_utf8

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each task's two-generation merge cache: entries per generation, bytes per pre-token.
_MEMO_ENTRIES, _MEMO_PIECE_BYTES = 1 << 18, 32
_DECODE_BATCH_ROWS = 256


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        keys = _hash_pieces(pa.array(list(ranks), pa.binary()))
        self._index = PerfectHash(keys)
        self._slot_ids = np.empty(len(ranks), np.int32)
        self._slot_ids[self._index.slots(keys)] = list(ranks.values())
        self._ranks = dict(ranks)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def whole_ids(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the token id of each piece, or -1 if it is not in the vocabulary."""
        ids = self._slot_ids[self._index.slots(_hash_pieces(pieces))]
        found = pc.equal(self.tokens.take(ids), pieces).to_numpy(zero_copy_only=False)
        return np.where(found, ids, -1)

    def merged_ids(self, piece: bytes) -> list[int]:
        """Apply BPE merges, lowest rank first and leftmost on ties, in O(n log n) for n bytes."""
        get_rank, size = self._ranks.get, len(piece)
        # Each symbol is indexed by its start offset, and has links to its neighbours and the rank
        # of merging with the next. Heap entries pack rank and offset into one int and may be stale.
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)]
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        pair_ranks.append(None)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = stop = next_pos[right]
            pair_ranks[left] = pair_ranks[right] = None
            if stop < size:
                prev_pos[stop] = left
                pair_ranks[left] = rank = get_rank(piece[left : next_pos[stop]])
                if rank is not None:
                    heappush(heap, rank * size + left)
            if left:
                left = prev_pos[left]
                pair_ranks[left] = rank = get_rank(piece[left:stop])
                if rank is not None:
                    heappush(heap, rank * size + left)
        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(piece[pos : (pos := next_pos[pos])]))
        return ids


def _hash_pieces(pieces: pa.BinaryArray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(pieces)
    return hash_bytes(data, offsets[:-1], offsets[1:])


class _Encoder:
    """Batch text encoder that tokenizes each distinct pre-token once per batch."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self.memo: dict[bytes, bytes] = {}
        self.older_memo: dict[bytes, bytes] = {}
        if self.pattern.groups:
            raise ValueError("write the groups of a split pattern as (?:...)")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = [
            self.pattern.findall(text or "", concurrent=False)
            for text in texts.to_pylist()
        ]
        pieces = pa.array(pre_tokens, pa.list_(pa.string()))
        dict_encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        flat_ids, starts, sizes = self._distinct_ids(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        offsets = sizes_to_offsets(sizes[indices])[pieces.offsets.to_numpy()]
        return to_list_array(
            offsets, flat_ids[concat_ranges(starts[indices], sizes[indices])]
        )

    def _distinct_ids(
        self, pieces: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the start and size of each piece's slice."""
        exact_ids = self.vocabulary.whole_ids(pieces)
        misses = np.flatnonzero(exact_ids < 0)
        if len(self.memo) > _MEMO_ENTRIES:
            self.memo, self.older_memo = {}, self.memo
        get_cached = self.memo.get
        unmatched_pieces = pieces.take(misses).to_numpy(zero_copy_only=False)
        merged = [get_cached(piece) or self._merge(piece) for piece in unmatched_pieces]
        starts = np.arange(len(pieces))
        sizes = np.ones(len(pieces), np.int64)
        sizes[misses] = (
            np.fromiter(map(len, merged), np.int64, len(merged)) // exact_ids.itemsize
        )
        starts[misses] = len(pieces) + sizes_to_offsets(sizes[misses])[:-1]
        return (
            np.concatenate((exact_ids, np.frombuffer(b"".join(merged), np.int32))),
            starts,
            sizes,
        )

    def _merge(self, piece: bytes) -> bytes:
        packed_ids = self.older_memo.get(piece)
        if packed_ids is None:
            packed_ids = array("i", self.vocabulary.merged_ids(piece)).tobytes()
        if len(piece) <= _MEMO_PIECE_BYTES:
            self.memo[piece] = packed_ids
        return packed_ids


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids`` and ``n_tokens``.

    Special token strings are encoded as ordinary text. Null or empty text gives an empty array.
    Letter and number classes follow the Unicode version of the ``regex`` package.
    """
    ids = map_texts("text", _Encoder(vocabulary, pattern), "array<int>")
    encoded = docs.withColumn("token_ids", ids)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, as binary since a slice of ids may split a character.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    return df.withColumn("decoded", _decode_token_ids(vocabulary))


def check_round_trip(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``round_trips``: whether ``token_ids`` decode to ``text``. Null text is treated as empty.

    It is false if the ids are null or from another vocabulary, or the split pattern skipped text.
    """
    original = coalesce(to_valid_utf8("text"), lit("")).cast("binary")
    return encoded.withColumn(
        "round_trips", _decode_token_ids(vocabulary).eqNullSafe(original)
    )


def _decode_token_ids(vocabulary: Vocabulary) -> Column:
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(offsets, token_bytes), b""),
            None,
        )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield decode_batch(batch.slice(start, _DECODE_BATCH_ROWS))
        release_memory()

    return arrow_udf(decode_batches, "binary")("token_ids")
