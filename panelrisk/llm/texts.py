"""Text columns as NumPy byte buffers, for vectorized processing without per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from panelrisk.llm.arrays import (
    sizes_to_offsets,
    hash_bytes,
    concat_ranges,
    release_memory,
)

SLICE_BYTES = 1 << 20
LINE_FEED = 0x0A
_ROW_BYTES = 64


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a batch. Spans ``bounds[i]`` to ``bounds[i+1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and counts of each text's sliding windows of ``width`` spans."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


class TextBatch:
    """Texts in one buffer, each terminated by a line feed so no word or line spans two texts.

    Nulls are treated as empty strings.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.bounds = get_bytes_and_offsets(terminated)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)

    def words(self, mask: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` (non-whitespace by default)."""
        mask = ~self.is_space() if mask is None else mask
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return line spans, excluding the line feeds. Every text has at least one line."""
        ends = np.flatnonzero(self.data == LINE_FEED)
        return self.spans(np.concatenate(([0], ends + 1))[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_bytes(self.data, spans.starts, spans.ends)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = strings.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[strings.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch into chunks of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    slice_ids = sizes_to_offsets(sizes)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_valid_utf8(text_col: str) -> Column:
    """Convert the column to valid UTF-8, which Arrow requires."""
    return make_valid_utf8(col(text_col).cast("string"))


def map_texts(
    text_col: str, map_fn: Callable[..., pa.Array], return_type: str, *extra_cols: str
) -> Column:
    """Apply ``map_fn`` to slices of ``text_col`` and ``extra_cols`` in an Arrow UDF.

    No other column leaves the JVM.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if extra_cols else (batch,)
            for part in iter_slices(arrays[0]):
                yield map_fn(*(array[part] for array in arrays))
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return arrow_udf(map_slices, return_type).asNondeterministic()(
        to_valid_utf8(text_col), *extra_cols
    )
