"""Static binary-fuse filters (Graf and Lemire, 2022): about nine bits a key, no false negatives.

A filter is built once from all keys and never changes.  A key owns three neighbouring slots,
and its fingerprint is the XOR of their bytes.  Slots are filled in the reverse of the order in
which keys can be peeled off, a whole layer of keys at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tastemap.llm.words import mix

ATTEMPTS = 100


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    segments: int
    slots: bytes

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that the filter was not built from (wrongly true for 1 in 256)."""
        if not self.slots:
            return np.zeros(len(keys), dtype=bool)
        slots = np.frombuffer(self.slots, dtype=np.uint8)
        at, print_ = _places(keys, self.seed, self.segment, self.segments)
        return slots[at[0]] ^ slots[at[1]] ^ slots[at[2]] == print_


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    hashed = mix(keys ^ mix(np.full(1, seed + 1, dtype=np.uint64)))
    first = ((hashed >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ (hashed >> np.uint64(12) & inside)
    third = (first + np.uint64(2 * segment)) ^ (hashed & inside)
    return np.stack([first, second, third]).astype(np.int64), (mix(hashed) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter of the distinct 64-bit ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 1, 1, b"")
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) + 16
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(ATTEMPTS):
        at, prints = _places(keys, seed, segment, segments)
        size = segment * (segments + 2)
        load = np.bincount(at.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)  # the sum of the numbers of a slot's keys
        np.add.at(owner, at.ravel(), np.tile(np.arange(n), 3))
        layers, ready, left = [], np.flatnonzero(load == 1), n
        while len(ready):
            peeled, where = np.unique(owner[ready], return_index=True)
            layers.append((peeled, ready[where]))
            left -= len(peeled)
            touched = at[:, peeled].ravel()
            np.subtract.at(load, touched, 1)
            np.subtract.at(owner, touched, np.tile(peeled, 3))
            touched = np.unique(touched)
            ready = touched[load[touched] == 1]
        if not left:
            slots = np.zeros(size, dtype=np.uint8)
            for peeled, slot in reversed(layers):
                a, b, c = at[:, peeled]
                slots[slot] = slots[a] ^ slots[b] ^ slots[c] ^ prints[peeled]
            return FuseFilter(seed, segment, segments, slots.tobytes())
    raise ValueError(f"no filter for {n} keys in {ATTEMPTS} attempts")
