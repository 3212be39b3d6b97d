"""A minimal perfect hash of token pairs: every known pair gets a place of its own, without gaps.

Pairs are split into parts.  In each part a pair takes the bit that its hash names in a
first row of bits; pairs that meet there try again in a second, smaller row, and so on.  A
pair's place is the number of bits set before its own.
"""

from __future__ import annotations

import numpy as np

#: Bits of a row for each pair that still needs one.
SPREAD = 2


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    """The keys with their bits mixed, differently for each level."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_part(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Sizes of the rows of bits for distinct keys, and the bits."""
    sizes, rows = [], []
    while len(keys):
        size = -(-SPREAD * len(keys) // 64) * 64
        at = (_hashed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        rows.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~alone[at]]
    return sizes, b"".join(rows)


class PairIndex:
    """Places of the keys of several parts, counted through all parts in their order."""

    def __init__(self, parts: list[tuple[list[int], bytes]]) -> None:
        self.sizes = np.zeros((len(parts), max((len(sizes) for sizes, _ in parts), default=0)), np.int64)
        for part, (sizes, _) in enumerate(parts):
            self.sizes[part, :len(sizes)] = sizes
        self.starts = np.cumsum(self.sizes).reshape(self.sizes.shape) - self.sizes
        self.bits = np.frombuffer(b"".join(bits for _, bits in parts), "<u8")
        self.before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def places(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """The place of every key; a key that the index was not built with may get any place, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[parts[left], level] > 0]
            own = parts[left]
            at = self.starts[own, level] + (_hashed(keys[left], level) % self.sizes[own, level].astype(np.uint64)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        return found
