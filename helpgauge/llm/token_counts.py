"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree of character and token counts, with several pre-tokens per
leaf. An edit locates the affected leaves by character offset, re-tokenizes only until a pre-token
boundary realigns with the end of a leaf, and updates the sums in those leaves' ancestors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.bpe import ID_BYTES, Codec, Vocabulary, codec_of
from helpgauge.llm.rows import text_or_empty, with_struct_fields
from helpgauge.llm.workers import apply_arrow_udf, per_text

PRE_TOKENS_PER_LEAF = 16

# The split pattern looks at most this many characters past a pre-token and has no lookbehind.
LOOKAHEAD = 2

_TOKEN_COUNT_TYPE = pa.struct([("n_tokens", pa.int64()), ("token_tree", pa.binary())])
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), *_TOKEN_COUNT_TYPE, ("reencoded_chars", pa.int64())]
)
_CHARS, _TOKENS = 0, 1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, and the `token_tree` to store with the text for `apply_edits`.

    Each row's full text is counted independently, regardless of IDs or duplicate rows. Null or
    empty text has no tokens. Existing output columns are overwritten. No shuffle is required.
    """
    return with_struct_fields(
        docs,
        per_text(
            docs.sparkSession,
            partial(_count_tokens_batch, vocabulary),
            _TOKEN_COUNT_TYPE,
        ),
    )


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply text edits, update `n_tokens` and `token_tree`, and add `reencoded_chars`.

    Args:
        docs: Rows from `count_tokens` or an earlier call, with `edits`: an array of `start`, `end`
            and `replacement`. Offsets are code points in the unedited text. Edits are applied by
            `start`, with ties in input order. Offsets are clamped to the text bounds and the end of
            the previous edit. A null replacement deletes the range; an edit with a null offset is
            ignored. Rows without edits are unchanged, and their text is never sent to Python.
        vocabulary: The vocabulary used to build the trees.
    """
    has_edits = F.size("edits") > 0
    text = F.when(has_edits, F.make_valid_utf8(text_or_empty()))
    inputs = text, F.when(has_edits, F.col("token_tree")), F.col("edits")
    edit_result = apply_arrow_udf(
        docs.sparkSession,
        partial(_apply_edits_batch, vocabulary),
        _EDIT_RESULT_TYPE,
        *inputs,
    )
    zero_reencoded = F.lit(0).cast("long").alias("reencoded_chars")
    return with_struct_fields(
        docs,
        F.coalesce(
            edit_result, F.struct("text", *_TOKEN_COUNT_TYPE.names, zero_reencoded)
        ),
    )


class TokenTree:
    """Segment tree of (character, token) counts in heap order: root at index 1, leaves last."""

    def __init__(self, leaves: np.ndarray) -> None:
        self._build(leaves)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        tree = cls.__new__(cls)
        tree._nodes = np.frombuffer(data, "<i4").reshape(-1, 2).copy()
        return tree

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def n_tokens(self) -> int:
        return int(self._nodes[1, _TOKENS])

    @property
    def leaves(self) -> np.ndarray:
        return self._nodes[len(self._nodes) // 2 :]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, start, n_leaves = 1, 0, len(self.leaves)
        while node < n_leaves:
            node *= 2
            left_chars, right_chars = self._nodes[node : node + 2, _CHARS].tolist()
            if position >= start + left_chars and right_chars:
                node, start = node + 1, start + left_chars
        return node - n_leaves, start

    def replace(self, first_leaf: int, last_leaf: int, counts: np.ndarray) -> None:
        """Replace leaves `first_leaf` through `last_leaf` using new per-pre-token `counts`.

        The pre-tokens are distributed over those leaves if they fit; otherwise the tree is rebuilt.
        """
        n_leaves = last_leaf - first_leaf + 1
        if len(counts) > 2 * PRE_TOKENS_PER_LEAF * n_leaves:
            leaves = np.concatenate(
                [
                    self.leaves[:first_leaf],
                    _build_leaves(counts),
                    self.leaves[last_leaf + 1 :],
                ]
            )
            self._build(leaves[leaves[:, _CHARS] > 0])
            return
        for node, chunk in enumerate(
            np.array_split(counts, n_leaves), len(self.leaves) + first_leaf
        ):
            path_to_root = node >> np.arange(node.bit_length())
            self._nodes[path_to_root] += chunk.sum(axis=0) - self._nodes[node]

    def _build(self, leaves: np.ndarray) -> None:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        self._nodes = nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            children = nodes[width : 2 * width]
            nodes[width // 2 : width] = children[::2] + children[1::2]
            width //= 2


def build_tree(codec: Codec, text: str) -> TokenTree:
    return TokenTree(
        _build_leaves(_measure(codec, codec.splitter.findall(text, concurrent=False)))
    )


def edit_text(
    codec: Codec, tree: TokenTree, text: str, edits: list[dict]
) -> tuple[str, int]:
    """Apply edits, updating `tree` in place. Return the new text and re-encoded character count."""
    text, changes = _splice(text, edits)
    changes.reverse()
    reencoded_chars = 0
    while changes:
        first_leaf, start = tree.locate(max(changes[-1][0] - LOOKAHEAD, 0))
        last_leaf, pre_tokens = _split_until_aligned(
            codec, tree, text, first_leaf, start, changes
        )
        tree.replace(first_leaf, last_leaf, _measure(codec, pre_tokens))
        reencoded_chars += sum(map(len, pre_tokens))
    return text, reencoded_chars


def _splice(text: str, edits: list[dict]) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the edited text and each edit's (start, end, length delta) in that text."""
    valid_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    parts, changes, prev_end, shift = [], [], 0, 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], prev_end), len(text))
        end = min(max(edit["end"], start), len(text))
        replacement = edit["replacement"] or ""
        length_delta = len(replacement) - (end - start)
        parts += text[prev_end:start], replacement
        changes.append((start + shift, end + shift + length_delta, length_delta))
        prev_end, shift = end, shift + length_delta
    return "".join([*parts, text[prev_end:]]), changes


def _split_until_aligned(
    codec: Codec,
    tree: TokenTree,
    text: str,
    leaf: int,
    start: int,
    changes: list[tuple],
) -> tuple[int, list[str]]:
    """Pre-tokenize the new text from a leaf's start until a boundary matches an existing leaf end.

    Pops each processed change from the end of `changes`. Returns the index of the last leaf
    covered and the pre-tokens.
    """
    leaf_lengths = tree.leaves[:, _CHARS]
    leaf_end = start + int(leaf_lengths[leaf])
    change_end = len(text)
    pre_tokens = []
    for match in codec.splitter.finditer(text, start):
        pre_tokens.append(match[0])
        while changes and changes[-1][0] < match.end() + LOOKAHEAD:
            _, change_end, length_delta = changes.pop()
            leaf_end += length_delta
        if change_end <= match.end() < len(text):
            while leaf_end < match.end():
                leaf += 1
                leaf_end += int(leaf_lengths[leaf])
            if leaf_end == match.end():
                return leaf, pre_tokens
    changes.clear()
    return max(leaf, tree.locate(np.iinfo(np.int32).max)[0]), pre_tokens


def _measure(codec: Codec, pre_tokens: list[str]) -> np.ndarray:
    char_counts = np.fromiter(map(len, pre_tokens), np.int32)
    packed_sizes = np.fromiter(
        map(len, map(codec.packed_ids.__getitem__, pre_tokens)), np.int32
    )
    return np.column_stack([char_counts, packed_sizes // ID_BYTES])


def _build_leaves(counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, np.arange(0, len(counts), PRE_TOKENS_PER_LEAF))


def _count_tokens_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    trees = map(partial(build_tree, codec_of(vocabulary)), texts.to_pylist())
    return pa.array(
        [(tree.n_tokens, tree.to_bytes()) for tree in trees], _TOKEN_COUNT_TYPE
    )


def _apply_edits_batch(vocabulary: Vocabulary, *columns: pa.Array) -> pa.Array:
    codec = codec_of(vocabulary)

    def edit_row(
        text: str | None, tree_bytes: bytes | None, edits: list[dict]
    ) -> tuple | None:
        if text is None:
            return None
        tree = (
            TokenTree.from_bytes(tree_bytes) if tree_bytes else build_tree(codec, text)
        )
        text, reencoded_chars = edit_text(codec, tree, text, edits)
        return text, tree.n_tokens, tree.to_bytes(), reencoded_chars

    return pa.array(
        map(edit_row, *(column.to_pylist() for column in columns)), _EDIT_RESULT_TYPE
    )
