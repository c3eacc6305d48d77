"""TF-IDF passage vectors and their latent space, fitted by a distributed randomised SVD.

Texts are split into *tiles* of a fixed number of words; a *passage* is two consecutive tiles. Words
are hashed to a fixed number of terms, so the data tasks exchange does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelrisk.llm.arrays import sizes_to_offsets, concat_ranges
from panelrisk.llm.sums import sum_over_tasks
from panelrisk.llm.texts import TextBatch

TILE_WORDS = 24
TERM_BITS = 18
_OVERSAMPLING = 10

# Rows are summed in batches of this size so that they stay in the CPU cache.
_GATHER_BATCH_ROWS = 512


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text word offsets and the word hashes, ignoring case and punctuation."""
    batch = TextBatch(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
    data = batch.data
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Exclude non-ASCII spaces and punctuation: U+0080-U+00BF, U+2000-U+203F, U+3000-U+303F.
    is_word_byte[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_positions = np.flatnonzero(data & 0xFE == 0xE2)
    is_word_byte[
        lead_positions[data[lead_positions + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    words = batch.words(is_word_byte)
    return words.bounds, batch.hashes(words)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (64 - TERM_BITS)).view(np.int64)


class Tiles:
    """The distinct terms in each tile of a batch. Every text has at least two tiles."""

    def __init__(self, texts: pa.Array):
        self.word_bounds, self.words = hash_normalized_words(texts)
        word_counts = np.diff(self.word_bounds)
        self.bounds = sizes_to_offsets(np.maximum(-(-word_counts // TILE_WORDS), 2))
        tile_ids = (
            concat_ranges(self.bounds[:-1] * TILE_WORDS, word_counts) // TILE_WORDS
        )
        packed_keys = np.sort(tile_ids << TERM_BITS | to_term_ids(self.words))
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self.tiles = packed_keys >> TERM_BITS
        self.terms = packed_keys & ((1 << TERM_BITS) - 1)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def squared_norms(self, idf: np.ndarray) -> np.ndarray:
        return np.bincount(self.tiles, idf[self.terms] ** 2, len(self))

    def within(self, term_to_column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile and column indices of the entries whose term maps to a column."""
        columns = term_to_column[self.terms]
        valid_indices = np.flatnonzero(columns >= 0)
        return self.tiles[valid_indices], columns[valid_indices]


@dataclass(frozen=True)
class LatentSpace:
    """A TF-IDF projection. ``columns`` maps each term to its row of ``basis``, or -1 if unused."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    def passages(self, tiles: Tiles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's first tile, latent vector, and full TF-IDF vector norm."""
        rows, columns = tiles.within(self.columns)
        weighted_basis = self.basis * self.idf[self.columns >= 0, None]
        tile_vectors = _sum_rows(
            weighted_basis, columns, np.bincount(rows, minlength=len(tiles))
        )
        first_tiles = concat_ranges(tiles.bounds[:-1], np.diff(tiles.bounds) - 1)
        squared_norms = tiles.squared_norms(self.idf)
        norms = np.sqrt(
            squared_norms[first_tiles] + squared_norms[first_tiles + 1]
        ).astype(np.float32)
        return first_tiles, (tile_vectors[:-1] + tile_vectors[1:])[first_tiles], norms


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF, treating every tile of the ``text`` column as a document.

    Terms that never occur cannot match anything, so they get a weight of zero.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((1 << TERM_BITS) + 1)
        for batch in batches:
            tiles = Tiles(batch["text"])
            np.add.at(counts, tiles.terms, 1.0)
            counts[-1] += len(tiles)
        return counts

    counts = sum_over_tasks(docs.select("text"), count_terms, (1 << TERM_BITS) + 1)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1
    return np.where(counts[:-1] > 0, idf, 0).astype(np.float32)


def fit_latent_space(
    docs: DataFrame,
    idf: np.ndarray,
    terms: np.ndarray,
    queries: np.ndarray,
    rank: int,
    power_iterations: int = 1,
) -> LatentSpace:
    """Fit the top right singular vectors of the unit-norm corpus tiles stacked on ``queries``.

    Columns are restricted to the sorted ``terms``, and the queries have the same total weight as
    the corpus. Neither the matrix nor its Gram matrix is materialised: each iteration is one scan
    that multiplies the current sketch by every batch of rows and then by its transpose (Halko,
    Martinsson and Tropp, 2011, algorithms 4.4 and 5.5).
    """
    term_to_column = np.full(len(idf), -1, np.int32)
    term_to_column[terms] = np.arange(len(terms))
    sketch_width = min(rank + _OVERSAMPLING, len(terms))
    product = np.random.default_rng(0).standard_normal((len(terms), sketch_width))
    for _ in range(power_iterations + 1):
        sketch = np.linalg.qr(product).Q
        product = _gram_product(docs, idf, term_to_column, sketch.astype(np.float32))
        product += queries.T @ (queries @ sketch) / len(queries)
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    nystrom_factor = product @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    basis = np.linalg.svd(nystrom_factor, full_matrices=False).U[:, :rank]
    return LatentSpace(idf, term_to_column, np.ascontiguousarray(basis, np.float32))


def _gram_product(
    docs: DataFrame, idf: np.ndarray, term_to_column: np.ndarray, sketch: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ sketch``, where A is the corpus matrix scaled to unit Frobenius norm."""
    column_idf = idf[term_to_column >= 0]
    weighted_sketch = sketch * column_idf[:, None]

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(weighted_sketch)
        sum_of_squares = 0.0
        for batch in batches:
            tiles = Tiles(batch["text"])
            rows, columns = tiles.within(term_to_column)
            squared_norms = tiles.squared_norms(idf).astype(np.float32)
            projected = _sum_rows(
                weighted_sketch, columns, np.bincount(rows, minlength=len(tiles))
            )
            projected /= np.where(squared_norms > 0, squared_norms, 1)[:, None]
            column_order = np.argsort(
                columns.astype(np.min_scalar_type(len(product))), kind="stable"
            )
            product += _sum_rows(
                projected,
                rows[column_order],
                np.bincount(columns, minlength=len(product)),
            )
            sum_of_squares += float(
                (column_idf[columns] ** 2 / squared_norms[rows]).sum()
            )
        return np.append(product * column_idf[:, None], sum_of_squares)

    total = sum_over_tasks(docs.select("text"), multiply_partition, sketch.size + 1)
    return total[:-1].reshape(sketch.shape) / (total[-1] or 1)


def _sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Split ``row_indices`` into segments of the given ``sizes`` and sum each one's matrix rows."""
    offsets = sizes_to_offsets(sizes)
    sums = np.zeros((len(sizes), matrix.shape[1]), np.float32)
    for size in np.unique(sizes[sizes > 0]).tolist():
        segments = np.flatnonzero(sizes == size)
        segment_rows = row_indices[offsets[segments] + np.arange(size)[:, None]]
        step = max(_GATHER_BATCH_ROWS // size, 1)
        for start in range(0, len(segments), step):
            sums[segments[start : start + step]] = matrix.take(
                segment_rows[:, start : start + step], axis=0
            ).sum(axis=0)
    return sums
