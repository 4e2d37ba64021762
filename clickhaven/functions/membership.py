"""Approximate membership: Bloom filters that grow, and that can be saved and resumed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def bloom_parameters(capacity: int, fpp: float) -> tuple[int, int]:
    """Bits and hash count of a Bloom filter for ``capacity`` entries at ``fpp``."""
    bits = int(np.ceil(-capacity * np.log(fpp) / (np.log(2) ** 2)))
    hashes = max(1, int(round(bits / capacity * np.log(2))))
    return bits, hashes


class GrowingFilter:
    """Passes each entry once; at most about ``fpp`` of the new ones are wrongly taken as seen.

    When a filter is full, another of twice the size and half the error rate joins it, and all
    are asked.  ``layers`` and ``room`` (what the last layer can still take) are the whole state.
    """

    def __init__(self, first_size: int, fpp: float, layers: Sequence[bytes] = (), room: int = 0):
        self.first_size, self.fpp, self.room = first_size, fpp, room
        self.layers = [np.frombuffer(layer, np.uint8).copy() for layer in layers]

    def _parameters(self, layer: int) -> tuple[int, int]:
        return bloom_parameters(self.first_size << layer, self.fpp / 2 ** (layer + 1))

    def _places(self, layer: int, h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits, hashes = self._parameters(layer)
        idx = np.stack([(h1 + np.uint64(i) * h2) % np.uint64(bits) for i in range(hashes)])
        return (idx // np.uint64(8)).astype(np.int64), (idx % np.uint64(8)).astype(np.uint8)

    def pass_new(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Which entries are new, by place; the two hashes of each entry are longs, and no entry comes twice."""
        h1, h2 = h1.view(np.uint64), h2.view(np.uint64) | np.uint64(1)
        seen = np.zeros(len(h1), dtype=bool)
        for k, layer in enumerate(self.layers):
            byte, bit = self._places(k, h1, h2)
            seen |= np.all((layer[byte] >> bit) & 1, axis=0)
        fresh = np.flatnonzero(~seen)
        at = 0
        while at < len(fresh):
            if not self.room:
                self.room = self.first_size << len(self.layers)
                self.layers.append(np.zeros((self._parameters(len(self.layers))[0] + 7) // 8, dtype=np.uint8))
            part = fresh[at:at + self.room]
            byte, bit = self._places(len(self.layers) - 1, h1[part], h2[part])
            np.bitwise_or.at(self.layers[-1], byte.ravel(), (np.uint8(1) << bit).ravel())
            at, self.room = at + len(part), self.room - len(part)
        return fresh
