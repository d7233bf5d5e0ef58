"""Build word shingle sets as sorted hash arrays and compare tiles of sets by Jaccard similarity."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash

BITMAP_BITS_PER_SHINGLE = 4
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles after ASCII lowercasing.

    A text with at least one but fewer than ``width`` words forms a single shingle. Each shingle is encoded as its
    inverted length in the top byte followed by a 56-bit hash. Long shingles, which unrelated texts are least
    likely to share, therefore sort first.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    lengths = word_lengths[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ hashes >> 31) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
        lengths = lengths + word_lengths[offset : offset + n_shingles]
    shingles = np.sort(~np.minimum(lengths, 255) << 56 | hashes >> 8)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, where every shingle toggles the bit it hashes to.

    Shared shingles cancel when two bitmaps are XORed, so the popcount is a lower bound on the size of the
    symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    n_bits = 64 * (BITMAP_BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    toggle_counts = (
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
        for shingles in sets
    )
    return np.stack(
        [np.packbits((counts & 1).astype(bool)) for counts in toggle_counts]
    ).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    tiles: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each pair of sets with a Jaccard similarity of at least ``threshold``.

    Given one tile, compare pairs within it; given two, compare only cross-tile pairs. Pairs with equal labels
    are skipped, and the caller may merge labels during iteration. A bitmap filter gives an upper bound on each
    overlap, so exact intersections are computed only for pairs that could meet the threshold.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    left_indices = np.flatnonzero(tiles == tiles.min())
    right_indices = np.flatnonzero(tiles != tiles.min())
    for position, i in enumerate(left_indices):
        candidates = (
            right_indices if len(right_indices) else left_indices[position + 1 :]
        )
        candidates = candidates[labels[candidates] != labels[i]]
        if not len(candidates):
            continue
        size_sums = sizes[i] + sizes[candidates]
        min_overlaps = -(
            -size_sums
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (
            np.minimum(
                (size_sums - distances) // 2, np.minimum(sizes[i], sizes[candidates])
            )
            >= min_overlaps
        )
        for j, min_overlap in zip(candidates[may_match], min_overlaps[may_match]):
            if (
                labels[j] != labels[i]
                and (overlap := intersection_size(sets[i], sets[j])) >= min_overlap
            ):
                yield i, j, overlap
