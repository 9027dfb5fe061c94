"""Wavelet matrix: a sequence of ids as bit planes with rank and select.

Level 0 holds the highest bit of every id in order. Each further level holds the
next bit, after the ids were parted by the bit before: zeros first, ones behind,
each part in its old order. Ones before every 512th bit are stored per level, so
one id, the count of an id or its places are found without decoding the rest.
The bits are those of an id's rank among the distinct ids, which saves levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 512


@dataclass
class WaveletMatrix:
    length: int
    planes: np.ndarray   # uint8, one row of packed bits per level, whole blocks
    ranks: np.ndarray    # uint32, per level the ones before each block
    zeros: np.ndarray    # int64, per level the number of zero bits
    alphabet: np.ndarray  # uint32, the distinct ids in ascending order

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        length = len(ids)
        alphabet = np.flatnonzero(np.bincount(ids)) if length else np.zeros(1, np.int64)
        levels = max(1, (len(alphabet) - 1).bit_length())
        numbers = np.zeros(alphabet[-1] + 1, np.uint16 if levels <= 16 else np.uint32)
        numbers[alphabet] = np.arange(len(alphabet))
        values = numbers[ids]
        blocks = -(-length // BLOCK)
        planes = np.zeros((levels, blocks * BLOCK // 8), np.uint8)
        zeros = np.zeros(levels, np.int64)
        for level in range(levels):
            ones = (values & values.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            low, high = values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]
            zeros[level] = len(low)
            values = np.concatenate((low, high))
        per_block = np.bitwise_count(planes.reshape(levels, blocks, BLOCK // 8)).sum(axis=2, dtype=np.uint32)
        ranks = np.cumsum(per_block, axis=1, dtype=np.uint32) - per_block
        return cls(length, planes, ranks, zeros, alphabet.astype(np.uint32))

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes, zeros: list[int],
                   alphabet: list[int]) -> WaveletMatrix:
        levels = len(zeros)
        return cls(length, np.frombuffer(planes, np.uint8).reshape(levels, -1),
                   np.frombuffer(ranks, "<u4").reshape(levels, -1), np.array(zeros, np.int64),
                   np.array(alphabet, np.uint32))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length).view(bool)

    def _block_bits(self, level: int, blocks: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[blocks], axis=1)

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Rank: ones among the first ``place`` bits of a level, for each place."""
        blocks = np.minimum(places // BLOCK, self.ranks.shape[1] - 1)
        inside = np.arange(BLOCK) < (places - blocks * BLOCK)[:, None]
        return self.ranks[level, blocks].astype(np.int64) + (self._block_bits(level, blocks) * inside).sum(
            axis=1, dtype=np.int64)

    def _place_of(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Select: the place of the ``number``-th (from 0) bit of this value."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        blocks = np.searchsorted(before, numbers, side="right") - 1
        seen = np.cumsum(self._block_bits(level, blocks) == bit, axis=1, dtype=np.int64)
        return blocks * BLOCK + (seen > (numbers - before[blocks])[:, None]).argmax(axis=1)

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        at, ids = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = (self.planes[level][at >> 3].astype(np.int64) >> (7 - (at & 7))) & 1
            rank = self._ones_before(level, at)
            at, ids = np.where(ones, zeros + rank, at - rank), 2 * ids + ones
        return self.alphabet[ids]

    def _number(self, token: int) -> int | None:
        """The id's rank in the alphabet; none if it doesn't occur."""
        at = int(np.searchsorted(self.alphabet, token))
        return at if self.length and at < len(self.alphabet) and self.alphabet[at] == token else None

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """The id's rows behind the last level, for places ``start`` to ``end``."""
        ends = np.array([start, end])
        for level, zeros in enumerate(self.zeros):
            rank = self._ones_before(level, ends)
            ends = zeros + rank if number >> (len(self.zeros) - 1 - level) & 1 else ends - rank
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the id occurs from place ``start`` to before ``end``."""
        number = self._number(token)
        if number is None:
            return 0
        first, last = self._range(number, start, self.length if end is None else end)
        return last - first

    def occurrences(self, token: int, piece: int = 4096) -> np.ndarray:
        """All places of the id, ascending; ``piece`` of them are traced at a time."""
        number, found = self._number(token), [np.empty(0, np.int64)]
        first, last = (0, 0) if number is None else self._range(number, 0, self.length)
        for start in range(first, last, piece):
            at = np.arange(start, min(start + piece, last))
            for level in reversed(range(len(self.zeros))):
                bit = number >> (len(self.zeros) - 1 - level) & 1
                at = self._place_of(level, bit, at - self.zeros[level] if bit else at)
            found.append(at)
        return np.concatenate(found)

    def decode(self) -> np.ndarray:
        """All ids in order, undoing one level after another."""
        levels = len(self.zeros)
        values = np.zeros(self.length, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            ones, before = self._bits(level), np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[:self.zeros[level]]
            before[np.flatnonzero(ones)] = values[self.zeros[level]:] | values.dtype.type(1 << (levels - 1 - level))
            values = before
        return self.alphabet[values]
