"""Split batches of texts into flat arrays of words or lines, for use on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded segments in text order. `ids` match if and only if the segments do."""

    ids: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's segment count, or the sum of its segments' `weights` if given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start indices of sliding windows that lie within a single text."""
        end_text_ids = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment, deterministic across tasks."""
        unique_segments = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_segments), np.uint64)[
            self.ids
        ]


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _encode_non_blank_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into lines, dropping blank ones."""
    return _encode_non_blank_segments(pc.split_pattern(texts, "\n"))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _encode_non_blank_segments(lists: pa.ListArray) -> TextSegments:
    segments = lists.flatten()
    is_non_blank = pc.and_not(
        pc.not_equal(pc.binary_length(segments), 0), pc.ascii_is_space(segments)
    )
    encoded = segments.filter(is_non_blank).dictionary_encode()
    text_ids = pc.list_parent_indices(lists).filter(is_non_blank)
    return TextSegments(
        encoded.indices.to_numpy(), text_ids.to_numpy(), encoded.dictionary, len(lists)
    )
