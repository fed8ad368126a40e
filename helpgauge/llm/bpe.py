"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.rows import with_struct_fields
from helpgauge.llm.words import to_list_array
from helpgauge.llm.workers import apply_arrow_udf, per_text

# GPT-2-style pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limits of the per-worker token id cache: number of entries, and pre-token length in characters.
MEMO_ENTRIES = 2**20
MAX_CACHED_LENGTH = 48

ID_BYTES = 4

_NO_MERGE_RANK = 2**62
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _TOKEN_IDS_TYPE), ("decoded", pa.binary())])


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (a base64 token and its rank per line) and its split pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, name: str, folder: str | os.PathLike | None = None) -> Vocabulary:
        """Read a rank file from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or overwrite the `token_ids` column. Requires no shuffle.

    Each row's full text is encoded independently, so document ids and duplicate rows have no
    effect. A null or empty text has no tokens. Special token strings are treated as ordinary text.
    Among pairs of equal rank, the leftmost is merged first.
    """
    ids = per_text(docs.sparkSession, partial(_encode, vocabulary), _TOKEN_IDS_TYPE)
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`; null if the list or any id is null or unknown."""
    ids = F.col("token_ids").cast("array<long>")
    decoded = apply_arrow_udf(
        df.sparkSession, partial(_decode, vocabulary), pa.binary(), ids
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `encode` and `decode` in a single Python UDF, for verifying a lossless round trip."""
    result = per_text(
        docs.sparkSession, partial(_round_trip, vocabulary), _ROUND_TRIP_TYPE
    )
    return with_struct_fields(docs, result)


class MinSegmentTree:
    """A segment tree that tracks the minimum of its leaves."""

    def __init__(self, leaves: list[int]) -> None:
        self._first_leaf = len(leaves)
        self._nodes = nodes = leaves * 2
        for node in range(len(leaves) - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def least(self) -> int:
        return self._nodes[1]

    def update(self, leaf: int, value: int) -> None:
        nodes, node = self._nodes, self._first_leaf + leaf
        while node and nodes[node] != value:
            nodes[node] = value
            if (sibling := nodes[node ^ 1]) < value:
                value = sibling
            node >>= 1


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no merge applies, in O(n log n) for n bytes.

    Each part is identified by its start offset. Its leaf in the tree holds the rank of merging it
    with the next part, combined with that offset so the root is the leftmost lowest-ranked pair.
    """
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def pair_key(start: int) -> int:
        right_start = next_start[start]
        rank = (
            ranks.get(piece[start : next_start[right_start]])
            if right_start < size
            else None
        )
        return _NO_MERGE_RANK if rank is None else rank * size + start

    tree = MinSegmentTree([pair_key(start) for start in range(size)])
    while (key := tree.least()) != _NO_MERGE_RANK:
        start = key % size
        right_start = next_start[start]
        next_start[start] = next_start[right_start]
        prev_start[next_start[start]] = start
        tree.update(right_start, _NO_MERGE_RANK)
        tree.update(start, pair_key(start))
        if start:
            tree.update(prev_start[start], pair_key(prev_start[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class TokenIdCache(dict[str, bytes]):
    """Maps any pre-token to its ids, packed as 32-bit integers. Only short pre-tokens are cached.

    A full cache evicts its newest half, since frequent pre-tokens tend to be inserted first.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks

    def __missing__(self, pre_token: str) -> bytes:
        piece, ranks = pre_token.encode(), self._ranks
        ids = [ranks[piece]] if piece in ranks else merge_bytes(piece, ranks)
        packed = array("i", ids).tobytes()
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        if len(pre_token) <= MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed


class Codec:
    """A vocabulary's compiled split pattern and lookup tables, for use within one process."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        entries = (line.split() for line in vocabulary.rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.splitter = regex.compile(vocabulary.pattern)
        self.packed_ids = TokenIdCache(ranks)
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )


@lru_cache(maxsize=2)
def codec_of(vocabulary: Vocabulary) -> Codec:
    """Return the cached codec shared by all tasks on a worker."""
    return Codec(vocabulary)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    codec = codec_of(vocabulary)
    split = codec.splitter.findall
    get_ids = codec.packed_ids.__getitem__
    packed = [
        b"".join(map(get_ids, split(text, concurrent=False)))
        for text in texts.to_pylist()
    ]
    ids = np.frombuffer(b"".join(packed), np.int32)
    return to_list_array(ids, [len(buffer) // ID_BYTES for buffer in packed])


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    tokens = codec_of(vocabulary).tokens
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    pieces = to_list_array(
        tokens.take(valid_ids), pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(pieces, b""), None)


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = _encode(vocabulary, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode(vocabulary, ids)], type=_ROUND_TRIP_TYPE
    )
