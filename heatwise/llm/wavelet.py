"""Wavelet matrix that stores one shard of token ids.

Plane 0 stores the most significant bit of every id. Each subsequent plane stores the next bit, after a stable
partition of the ids that puts those with a 0 in the previous plane first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 64
BLOCK_BITS = 8 * BLOCK_BYTES
RANK_DTYPE = np.dtype("<u4")
# Number of positions mapped through the planes per batch. Each one needs a copy of one block.
POSITION_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in blocks, with the number of ones before each block. The last block is never full."""

    length: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @staticmethod
    def of(bits: np.ndarray) -> "BitPlane":
        blocks = np.packbits(
            np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        ).reshape(-1, BLOCK_BYTES)
        popcounts = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1)
        return BitPlane(
            len(bits), blocks, (np.cumsum(popcounts) - popcounts).astype(RANK_DTYPE)
        )

    @property
    def zeros(self) -> int:
        return (
            self.length
            - int(self.ones_before[-1])
            - int(np.bitwise_count(self.blocks[-1]).sum())
        )

    def all_bits(self) -> np.ndarray:
        return np.unpackbits(self.blocks, count=self.length).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.ravel()[positions // 8] >> (7 - positions % 8) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        shifts = 8 - np.clip(bit_offsets[:, None] - 8 * np.arange(BLOCK_BYTES), 0, 8)
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] >> shifts
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.blocks)) - self.ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self.blocks[unique_blocks]) == bit)
        first_match = np.searchsorted(matches, inverse * BLOCK_BITS)
        return (
            block * BLOCK_BITS
            + matches[first_match + ranks - block_ranks[block]] % BLOCK_BITS
        )

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def up(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions in the next plane back to this one. Inverse of :meth:`down`."""
        return self.select(bit, positions - bit * self.zeros)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids that supports access, count and locate queries without decoding."""

    planes: list[BitPlane]

    @staticmethod
    def of(ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = (
                np.concatenate([ids.compress(~bits), ids.compress(bits)])
                if shift
                else ids
            )
        return WaveletMatrix(planes)

    @staticmethod
    def from_bytes(
        length: int, plane_bytes: bytes, rank_bytes: bytes
    ) -> "WaveletMatrix":
        n_blocks = length // BLOCK_BITS + 1
        blocks = np.frombuffer(plane_bytes, np.uint8).reshape(-1, n_blocks, BLOCK_BYTES)
        ones_before = np.frombuffer(rank_bytes, RANK_DTYPE).reshape(-1, n_blocks)
        return WaveletMatrix(
            [BitPlane(length, *plane) for plane in zip(blocks, ones_before)]
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the planes and their rank directories."""
        return b"".join(plane.blocks for plane in self.planes), b"".join(
            plane.ones_before for plane in self.planes
        )

    def decode(self) -> np.ndarray:
        """Decode all token ids by reversing the stable partitions, starting from the last plane."""
        ids = (
            self.planes[-1]
            .all_bits()
            .astype(np.min_scalar_type(2 ** len(self.planes) - 1))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits = plane.all_bits()
            restored = np.empty_like(ids)
            restored[np.flatnonzero(~bits)] = ids[: plane.zeros]
            restored[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = 2 * ids + bits
            positions = plane.down(positions, bits)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token id."""
        return len(self._final_range(token_id))

    def occurrences(self, token_id: int) -> Iterator[np.ndarray]:
        """Yield the positions of a token id in ascending order, in batches of at most ``POSITION_BATCH_SIZE``."""
        final_range = self._final_range(token_id)
        for start in final_range[::POSITION_BATCH_SIZE]:
            positions = np.arange(
                start, min(start + POSITION_BATCH_SIZE, final_range.stop)
            )
            for shift, plane in enumerate(reversed(self.planes)):
                positions = plane.up(positions, token_id >> shift & 1)
            yield positions

    def _final_range(self, token_id: int) -> range:
        """Return the range that a token id occupies after the last plane, where equal ids are contiguous."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.down(bounds, token_id >> shift & 1)
        return range(*bounds.tolist())
