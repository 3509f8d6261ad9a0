"""A static binary fuse filter over 64-bit keys (Graf and Lemire, 2022).

Each key maps to one cell in each of three consecutive segments, and the three cells XOR to the key's 8-bit fingerprint.
There are no false negatives, and the false positive rate is 1 in 256. Large filters use about nine bits per key.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


class FuseFilter(NamedTuple):
    """An immutable binary fuse filter. Keys cannot be added after construction."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from `keys`. Duplicates and key order do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Use the segment length and size factor that the paper recommends for 3-wise filters.
        segment_length = 1 << int(math.log(size, 3.33) + 2.25)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            # Construction rarely fails. Adding a segment after every fourth seed ensures that the retries terminate.
            num_segments = max(math.ceil(capacity / segment_length), 3) + seed // 4
            cells = np.zeros(num_segments * segment_length, np.uint8)
            slots, fingerprints = cls(seed, segment_length, cells.tobytes())._place(
                keys
            )
            layers = _peel(slots, len(cells))
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                for key_indices, assigned_slots in reversed(layers):
                    cells[assigned_slots] = fingerprints[
                        key_indices
                    ] ^ np.bitwise_xor.reduce(cells[slots[:, key_indices]])
                return cls(seed, segment_length, cells.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        slots, fingerprints = self._place(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[slots])
            == fingerprints
        )

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(self.seed))
        base = hashes % (len(self.cells) - 2 * length)
        rehashed = mix64(hashes)
        slots = [
            base,
            (base + length) ^ ((rehashed >> 8) % length),
            (base + 2 * length) ^ ((rehashed >> 36) % length),
        ]
        return np.array(slots, np.int64), rehashed.astype(np.uint8)


def _peel(slots: np.ndarray, cell_count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that map to a degree-1 cell, returning (key indices, cell indices) for each layer."""
    degrees = np.bincount(slots.ravel(), minlength=cell_count)
    # Once a cell has degree 1, the sum of its key indices is the index of its remaining key.
    index_sums = np.zeros(cell_count, np.int64)
    np.add.at(index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_indices, first_positions = np.unique(
            index_sums[singletons], return_index=True
        )
        layers.append((key_indices, singletons[first_positions]))
        peeled_slots = slots[:, key_indices].ravel()
        np.subtract.at(degrees, peeled_slots, 1)
        np.subtract.at(index_sums, peeled_slots, np.tile(key_indices, 3))
        singletons = peeled_slots[degrees[peeled_slots] == 1]
    return layers
