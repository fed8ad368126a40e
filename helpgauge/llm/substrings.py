"""Substring deduplication using seed-and-extend.

1. Winnowing selects an anchor for each window: its minimum-hash n-gram of half the window length.
   Identical windows select identical anchors, so no duplicate is missed.
2. Anchors that occur in multiple documents are seeds. Each occurrence is paired only with the
   first, so a passage in a million documents produces a million pairs.
3. Each pair is extended word by word in both directions, up to the bounds of the windows that
   selected the anchor. Matches at least one window long are duplicates.
4. A window that differs from the first occurrence may still match another. These windows become
   full-length seeds, which resolves them exactly.
5. Overlapping duplicates are merged into maximal spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.rows import (
    DOCUMENT_KEYS,
    select_versioned_text,
    join_document_results,
)
from helpgauge.llm.spans import (
    total_span_length,
    let,
    merge_spans,
    array_or_empty,
    span,
    remove_word_spans,
    extract_words,
)
from helpgauge.llm.words import to_list_array, split_words, window_hashes
from helpgauge.llm.workers import per_text
from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace, materialize

# `before` and `after` count the words on each side of an anchor in the windows that selected it.
_ANCHOR_TYPE = pa.struct(
    [
        ("anchor", pa.int64()),
        ("at", pa.int32()),
        ("before", pa.int32()),
        ("after", pa.int32()),
    ]
)
_WINNOW_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("anchors", pa.list_(_ANCHOR_TYPE))]
)


def dedup_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    A word is removed if it is part of `min_words` consecutive words that also occur in such a
    document. Words are split on ASCII whitespace and compared exactly. Matching uses the original
    texts, before any removal. A passage repeated only under one id is kept, so duplicate rows and
    rows with the same id are not deduplicated against each other. Rows with a null id are excluded
    from matching and left unchanged. A null text has no words and stays null.

    Returns:
        `docs` with `n_words`, `n_removed`, `removed_spans` (maximal duplicate spans, as word
        offsets) and `kept_text`, replacing any columns of the same name.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    seed_words = (min_words + 1) // 2
    texts = select_versioned_text(docs)
    winnow_result = per_text(
        docs.sparkSession, partial(_winnow, min_words, seed_words), _WINNOW_RESULT_TYPE
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        winnowed = scratch.store(
            texts.select(*DOCUMENT_KEYS, F.inline(F.array(winnow_result)))
        )
        anchors = winnowed.filter(F.isnotnull("doc_id")).select(
            *DOCUMENT_KEYS, F.inline("anchors")
        )
        shared_anchors = scratch.store(_find_shared_keys(anchors, ["anchor"]))
        docs_with_seeds = texts.join(
            scratch.store(_group_seeds_by_document(anchors, shared_anchors)),
            list(DOCUMENT_KEYS),
        )
        seeds = scratch.store(_add_seed_context(docs_with_seeds, seed_words))
        pairs = join_counted(
            seeds, _get_first_occurrences(seeds), ["anchor"], counts=shared_anchors
        )
        extended = scratch.store(_extend_seed_matches(pairs, min_words, seed_words))
        scratch.release(seeds, shared_anchors)

        unmatched_windows = extended.select(
            *DOCUMENT_KEYS, "anchor", F.inline("open_windows")
        )
        duplicate_spans = (
            extended.select(*DOCUMENT_KEYS, "repeat")
            .unionByName(_find_repeated_windows(unmatched_windows, min_words, scratch))
            .groupBy(*DOCUMENT_KEYS)
            .agg(merge_spans(F.collect_set("repeat")).alias("spans"))
            .filter(F.size("spans") > 0)
        )
        word_counts = winnowed.select(*DOCUMENT_KEYS, "n_words").distinct()
        results = materialize(
            word_counts.join(duplicate_spans, list(DOCUMENT_KEYS), "left")
        )
    return join_document_results(
        docs,
        results,
        lambda result: {
            "n_words": result["n_words"],
            "n_removed": total_span_length(result["spans"]),
            "removed_spans": array_or_empty(result["spans"]),
            "kept_text": remove_word_spans(F.col("text"), result["spans"]),
        },
    )


def _winnow(min_words: int, seed_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    hashes = window_hashes(words.hashes(), seed_words)
    starts = words.window_starts(min_words)
    min_hash_positions = (
        starts + _sliding_argmin(hashes, min_words - seed_words + 1)[starts]
    )
    positions, first_windows, n_windows = np.unique(
        min_hash_positions, return_index=True, return_counts=True
    )
    text_indices = words.owners[positions]
    n_words = words.per_text()
    n_before = positions - starts[first_windows]
    n_after = min_words - seed_words - n_before + n_windows - 1
    offsets = np.cumsum(n_words) - n_words
    position_fields = (
        field.astype(np.int32)
        for field in (positions - offsets[text_indices], n_before, n_after)
    )
    anchors = pa.StructArray.from_arrays(
        [hashes[positions].view(np.int64), *position_fields], type=_ANCHOR_TYPE
    )
    anchors_by_text = to_list_array(
        anchors, np.bincount(text_indices, minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [n_words, anchors_by_text], type=_WINNOW_RESULT_TYPE
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window of `width` values."""
    minima = values[: max(len(values) - width + 1, 0)].copy()
    offsets = np.zeros(len(minima), np.int32)
    for offset in range(1, width):
        candidates = values[offset : offset + len(minima)]
        offsets[candidates < minima] = offset
        np.minimum(minima, candidates, out=minima)
    return offsets


def _find_shared_keys(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that occur under multiple ids, with the smallest id as `source_id`."""
    min_id = F.min("doc_id").alias("source_id")
    max_id = F.max("doc_id").alias("last_id")
    key_stats = occurrences.groupBy(*keys).agg(
        min_id, max_id, F.count("*").alias("n_rows")
    )
    return key_stats.filter(F.col("source_id") < F.col("last_id")).drop("last_id")


def _group_seeds_by_document(
    anchors: DataFrame, shared_anchors: DataFrame
) -> DataFrame:
    is_later = (F.col("doc_id") > F.col("source_id")).alias("later")
    return (
        join_counted(anchors, shared_anchors, ["anchor"])
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.collect_set(F.struct("at", "anchor", "before", "after", is_later)).alias(
                "seeds"
            )
        )
    )


def _add_seed_context(docs_with_seeds: DataFrame, seed_words: int) -> DataFrame:
    """Return one row per seed with `left` and `right` context, so pairs need no full text."""
    left = F.slice("words", F.col("at") - F.col("before") + 1, F.col("before"))
    right = F.slice("words", F.col("at") + seed_words + 1, F.col("after"))
    return (
        docs_with_seeds.withColumn("words", extract_words(F.col("text")))
        .select(*DOCUMENT_KEYS, "words", F.inline(F.sort_array("seeds")))
        .withColumns(
            {"left": F.array_join(left, " "), "right": F.array_join(right, " ")}
        )
        .drop("words")
    )


def _get_first_occurrences(seeds: DataFrame) -> DataFrame:
    first_context = F.min(F.struct("at", "left", "right")).dropFields("at")
    return (
        seeds.filter(~F.col("later"))
        .groupBy("anchor")
        .agg(first_context.alias("source"))
    )


def _extend_seed_matches(
    pairs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Extend each seed match in both directions against the anchor's first occurrence.

    `repeat` is the duplicate span, if any. `open_windows` lists the windows left unmatched.
    """
    context_length = min_words - seed_words
    position = F.col("at")
    n_before = F.col("before")
    n_after = F.col("after")
    left_extension = F.col("leftwards")
    right_extension = F.col("rightwards")

    def split_outward_from_seed(context_column: str) -> Column:
        words = F.split(context_column, " ")
        return F.reverse(words) if context_column.endswith("left") else words

    def count_matching_words(side: str, max_length: Column) -> Column:
        matches = F.zip_with(
            split_outward_from_seed(side),
            split_outward_from_seed(f"source.{side}"),
            F.equal_null,
        )
        prefix_length = F.array_position(matches, False).cast("int") - 1
        return F.when(F.col(side) == F.col(f"source.{side}"), max_length).otherwise(
            prefix_length
        )

    def get_unmatched_windows(context: Column) -> Column:
        def build_window(seed_offset: Column) -> Column:
            context_hash = F.xxhash64(
                seed_offset,
                F.slice(context, n_before - seed_offset + 1, context_length),
            )
            return F.struct(
                (position - seed_offset).alias("start"), context_hash.alias("rest")
            )

        seed_offsets = F.sequence(context_length - n_after, n_before)
        unmatched = F.filter(
            seed_offsets,
            lambda offset: (offset > left_extension)
            | (context_length - offset > right_extension),
        )
        return F.transform(unmatched, build_window)

    is_duplicate = F.col("later") & (left_extension + right_extension >= context_length)
    has_unmatched_windows = (left_extension < n_before) | (right_extension < n_after)
    context = extract_words(F.concat_ws(" ", "left", "right"))
    return pairs.withColumns(
        {
            "leftwards": count_matching_words("left", n_before),
            "rightwards": count_matching_words("right", n_after),
        }
    ).select(
        *DOCUMENT_KEYS,
        "anchor",
        F.when(
            is_duplicate,
            span(position - left_extension, position + seed_words + right_extension),
        ).alias("repeat"),
        F.when(has_unmatched_windows, let(context, get_unmatched_windows)).alias(
            "open_windows"
        ),
    )


def _find_repeated_windows(
    windows: DataFrame, min_words: int, scratch: ScratchSpace
) -> DataFrame:
    join_keys = ["anchor", "rest"]
    return (
        join_counted(
            windows, scratch.store(_find_shared_keys(windows, join_keys)), join_keys
        )
        .filter(F.col("doc_id") > F.col("source_id"))
        .select(
            *DOCUMENT_KEYS,
            span(F.col("start"), F.col("start") + min_words).alias("repeat"),
        )
    )
