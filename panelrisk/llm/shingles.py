"""Word shingle sets and exact Jaccard comparison within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.arrays import (
    sizes_to_offsets,
    hash_sequences,
    hash_windows,
    parent_indices,
    concat_ranges,
)
from panelrisk.llm.texts import TextBatch

_COMPARED_WORDS = 1 << 18


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``words`` consecutive words, identified by a 64-bit hash. Words are split on ASCII
    whitespace, with A-Z lowercased. A shorter text yields one shingle, or none if it has no words.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and a flat array of each text's sorted, deduplicated shingle hashes."""
        batch = TextBatch(pc.ascii_lower(texts))
        words = batch.words()
        hashes = batch.hashes(words)
        window_starts, counts = words.windows(self.words)
        is_short = (counts == 0) & (words.counts > 0)
        short_hashes = hash_sequences(
            hashes, words.bounds[:-1][is_short], words.counts[is_short]
        )
        shingles = hash_windows(hashes, self.words)[window_starts]
        shingles = np.insert(
            shingles, sizes_to_offsets(counts)[:-1][is_short], short_hashes
        ).view(np.int64)
        offsets = sizes_to_offsets(counts + is_short)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return np.searchsorted(unique_indices, offsets), shingles[unique_indices]

    def prefix_size(self, size: str) -> str:
        """Return SQL for the prefix length guaranteed to share a shingle with any matching set."""
        return f"({size} - ({size} * {self.percent} - 1) DIV 100)"

    def _suffix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        return (sizes * self.percent - 1) // 100

    def _enough(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (sizes + other_sizes - overlap)

    def link_tile(self, members: pa.Table) -> pa.Table:
        """Compare shingle sets pairwise, either across two blocks or within one block.

        Pairs stay local to the task. Return one row per matched set, with the smallest set id in
        its connected component within the tile and the number of documents it is linked to.
        """
        members = members.sort_by("set_id")
        ids, sides, groups, sizes, prefix_sizes, copies = (
            members[name].to_numpy()
            for name in ("set_id", "side", "group", "size", "prefix_size", "copies")
        )
        shingles = pc.list_flatten(members["shared"]).to_numpy()
        lengths = pc.list_value_length(members["shared"]).to_numpy()
        _, first_rows, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        prefixes = shingles[
            concat_ranges(
                sizes_to_offsets(lengths)[first_rows], prefix_sizes[first_rows]
            )
        ]
        candidate_groups = self._promising_groups(
            prefixes, prefix_sizes[first_rows], sizes[first_rows]
        )
        is_candidate = np.triu(candidate_groups[group_indices][:, group_indices], 1)
        if sides.any():
            is_candidate &= sides[:, None] != sides
        left, right = np.nonzero(is_candidate)
        is_match = self._enough(
            _intersection_sizes(shingles, lengths, left, right),
            sizes[left],
            sizes[right],
        )
        src = np.concatenate((left[is_match], right[is_match]))
        dst = np.concatenate((right[is_match], left[is_match]))
        link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        component_ids = ids[_label_components(src, dst, len(ids))]
        return pa.table(
            {"set_id": ids, "reached": component_ids, "links": link_counts}
        ).filter(link_counts > 0)

    def _promising_groups(
        self, prefixes: np.ndarray, prefix_sizes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate group pairs that pass the size and prefix filters."""
        min_sizes = np.minimum(sizes[:, None], sizes)
        left, right = np.nonzero(
            np.triu(self._enough(min_sizes, sizes[:, None], sizes))
        )
        # Any remaining overlap must be in the suffix of the set whose prefix ends first.
        suffix_sizes = self._suffix_sizes(np.maximum(sizes[left], sizes[right]))
        max_overlap = (
            _intersection_sizes(prefixes, prefix_sizes, left, right) + suffix_sizes
        )
        is_candidate = np.zeros(min_sizes.shape, bool)
        is_candidate[left, right] = self._enough(max_overlap, sizes[left], sizes[right])
        return is_candidate | is_candidate.T


def _intersection_sizes(
    sets: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitmaps of the elements found in multiple sets."""
    _, element_ids, counts = np.unique(sets, return_inverse=True, return_counts=True)
    is_shared = counts[element_ids] > 1
    bit = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    bitmaps = np.zeros((len(sizes), bit.max(initial=0) // 64 + 1), np.uint64)
    indices = (parent_indices(sizes_to_offsets(sizes))[is_shared], bit // 64)
    np.bitwise_or.at(bitmaps, indices, np.uint64(1) << (bit % 64).astype(np.uint64))
    overlap = np.empty(len(left), np.int64)
    chunk_size = _COMPARED_WORDS // bitmaps.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlap[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return np.where(left == right, sizes[left], overlap)


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
