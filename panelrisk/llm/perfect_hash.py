"""Minimal perfect hashing using "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

import numpy as np

from panelrisk.llm.arrays import salt_hashes


class PerfectHash:
    """Map n distinct 64-bit keys to slots 0..n-1 without collisions.

    Keys are hashed into n buckets. A multi-key bucket stores a salt that maps its keys to free
    slots; a singleton bucket stores its slot directly, encoded as a negative number. Unknown keys
    map to an arbitrary slot in the same range.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        self.size = len(keys)
        self.salts = np.zeros(self.size, np.int32)
        buckets = self._reduced(keys)
        is_singleton = np.bincount(buckets)[buckets] == 1
        occupied = np.zeros(self.size, bool)
        pending, salt = np.flatnonzero(~is_singleton), 0
        while len(pending):
            salt += 1
            slots = self._reduced(salt_hashes(keys[pending], salt))
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            assigned = ~np.isin(buckets[pending], buckets[pending[collisions]])
            occupied[slots[assigned]] = True
            self.salts[buckets[pending[assigned]]] = salt
            pending = pending[~assigned]
        self.salts[buckets[is_singleton]] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        salts = self.salts[self._reduced(keys)]
        return np.where(salts < 0, ~salts, self._reduced(salt_hashes(keys, salts)))

    def _reduced(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self.size)).astype(np.int64)
