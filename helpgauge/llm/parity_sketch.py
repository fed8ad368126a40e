"""Shingle sets and their parity sketches, for use on executors.

A parity sketch XORs each shingle into the bucket selected by its hash. Shared shingles cancel out
when two sketches are compared, and every other shingle changes at most one bucket. The Hamming
distance between two sketches is therefore a lower bound on their sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from helpgauge.llm.words import mix64, split_words, window_hashes

SMALLEST_BAND = 16
BITS_PER_SHINGLE = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `width` words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    for hashes in np.split(words.hashes(), np.cumsum(words.per_text()))[:-1]:
        shingles = np.sort(window_hashes(hashes, max(min(width, len(hashes)), 1)))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity in percent, with bounds derived in exact integer arithmetic."""

    percent: int

    def max_difference(self, combined_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two similar sets of this combined size."""
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (upper bound, maximum match size) per size band of a set and its larger matches."""
        max_match_size = size * 100 // self.percent
        upper_bound = max(1 << (size - 1).bit_length(), SMALLEST_BAND)
        while upper_bound < max_match_size:
            yield upper_bound, upper_bound
            upper_bound *= 2
        yield upper_bound, max_match_size


def generate_pigeonhole_keys(
    shingles: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the band, the spare key count `n_spare` and the join keys for each size band of a set.

    All sketches in a band have the same number of 64-bit blocks. Similar sets differ in at most d
    blocks, so if each emits its d + n_spare + 1 most populated blocks as keys, they share more than
    `n_spare` keys. Each can therefore safely prune its `n_spare` most frequent keys in the corpus.
    """
    if not len(shingles):
        return
    for band, max_match_size in threshold.bands(len(shingles)):
        max_band_difference = threshold.max_difference(2 * band)
        n_spare = max_band_difference // 5 + 1
        n_blocks = max_band_difference * 3 // 2 + n_spare + 5
        block_indices = (shingles % n_blocks).astype(np.intp)
        blocks = mix64(np.arange(n_blocks, dtype=np.uint64) + (band << 32))
        np.bitwise_xor.at(blocks, block_indices, shingles)
        occupancy_order = np.argsort(
            -np.bincount(block_indices, minlength=n_blocks), kind="stable"
        )
        n_keys = threshold.max_difference(len(shingles) + max_match_size) + n_spare + 1
        yield band, n_spare, blocks[occupancy_order[:n_keys]].view(np.int64)


def merge_linked_labels(
    shingle_sets: Sequence[np.ndarray], labels: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Merge the labels of similar sets, keeping the smallest label in each component.

    Two sets are compared exactly only if their labels still differ and their bit sketches are close
    enough, so a cluster of near-duplicates costs about one exact comparison per set.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_bits = 64 * (BITS_PER_SHINGLE * int(sizes.max()) // 64 + 1)
    sketches = np.stack(
        [_build_bit_sketch(shingles, n_bits) for shingles in shingle_sets]
    )
    labels = labels.copy()
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        max_differences = threshold.max_difference(sizes[i] + sizes)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[distances <= max_differences[candidates]]:
            if labels[j] == labels[i]:
                continue
            if (
                len(np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True))
                <= max_differences[j]
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels


def _build_bit_sketch(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    bucket_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(bucket_counts % 2 == 1).view(np.uint64)
