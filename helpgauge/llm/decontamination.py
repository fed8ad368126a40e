"""Benchmark decontamination with a broadcast hash set of the benchmark's n-grams.

Every sliding window of a training text is hashed and looked up map-side. Hash matches are then
verified word by word, and only verified matches are shuffled, aggregated per document.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import evaluate_once
from helpgauge.llm.rows import (
    DOCUMENT_KEYS,
    restore_original_rows,
    pack_original_rows,
    text_or_empty,
    select_versioned_text,
    join_document_results,
)
from helpgauge.llm.spans import (
    total_span_length,
    merge_spans,
    array_or_empty,
    span,
    remove_word_spans,
    extract_words,
)
from helpgauge.sources.folders import ScratchSpace, materialize

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Hash table overhead of an n-gram, excluding its characters: per row, and per word or item id.
_ROW_BYTES = 96
_ELEMENT_BYTES = 16


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Find and remove the passages that documents share with benchmark items.

    Texts are compared by word after ASCII lowercasing. Any `window` consecutive words of an item
    form an n-gram; a shorter item is a single n-gram, and an item without words has none.
    Overlapping matches are merged. Each row is checked independently on its full text, so null ids
    and duplicate rows need no special handling. A null text has no words and stays null. An item
    with a null id still matches, but is not listed. An empty benchmark matches nothing.

    Args:
        docs: DataFrame with `doc_id` and `text`.
        benchmark: DataFrame with `item_id` and `text`.
        window: The number of words per n-gram.
        max_broadcast_bytes: The n-grams are broadcast in batches of about this estimated size,
            with one pass over the documents per batch.

    Returns:
        `docs` with `n_words`, `n_hit` (matched word count), `hit_spans` (word offsets), `item_ids`
        (sorted), `contaminated` and `clean_text`, which replace any columns of the same name.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        ngrams = scratch.store(_build_benchmark_ngrams(benchmark, window))
        total_bytes, widths = ngrams.agg(
            F.sum(_estimate_ngram_bytes()), F.collect_set(F.size("gram"))
        ).first()
        n_batches = max(math.ceil((total_bytes or 0) / max_broadcast_bytes), 1)
        windows = _build_training_windows(docs, sorted(widths) or [window])
        batch_matches = [
            scratch.store(
                _find_ngram_matches(
                    windows,
                    ngrams.filter(F.pmod("gram_hash", F.lit(n_batches)) == batch),
                )
            )
            for batch in range(n_batches)
        ]
        matches = materialize(
            reduce(DataFrame.unionByName, batch_matches)
            .groupBy(*DOCUMENT_KEYS)
            .agg(
                merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
                _collect_item_ids(),
            )
        )
    n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{SEPARATORS}]+")).cast("long")
    return join_document_results(
        docs.withColumn("n_words", n_words),
        matches,
        lambda result: {
            "n_hit": total_span_length(result["spans"]),
            "hit_spans": array_or_empty(result["spans"]),
            "item_ids": array_or_empty(result["items"]),
            "contaminated": result.isNotNull(),
            "clean_text": remove_word_spans(F.col("text"), result["spans"], SEPARATORS),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `decontaminate` does not flag as contaminated."""
    annotated_docs = decontaminate(pack_original_rows(docs), benchmark, window)
    return restore_original_rows(annotated_docs.filter(~F.col("contaminated")))


def _extract_normalised_words() -> Column:
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return evaluate_once(extract_words(lowercase_text, SEPARATORS)).alias("words")


def _explode_window_starts(texts: DataFrame) -> DataFrame:
    """Return one row per `start` offset at which a window of size `width` fits in `words`."""
    max_start = F.size("words") - F.col("width")
    return texts.filter(max_start >= 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start))
    )


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = (
        benchmark.select("item_id", _extract_normalised_words())
        .withColumn("width", F.least(F.size("words"), F.lit(window)))
        .filter(F.col("width") > 0)
    )
    return (
        _explode_window_starts(items)
        .groupBy(_window_words().alias("gram"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _estimate_ngram_bytes() -> Column:
    string_bytes = F.octet_length(
        F.concat_ws("", "gram", F.col("items").cast("array<string>"))
    )
    n_elements = F.size("gram").cast("long") + F.size("items")
    return _ROW_BYTES + _ELEMENT_BYTES * n_elements + string_bytes


def _build_training_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    texts = select_versioned_text(docs).select(
        *DOCUMENT_KEYS, _extract_normalised_words()
    )
    return _explode_window_starts(texts.withColumn("width", F.explode(F.lit(widths))))


def _find_ngram_matches(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    # A plain equality would become part of the join key and be evaluated for every window.
    words_match = F.array_contains(F.array("gram"), _window_words())
    hashes_match = F.xxhash64(_window_words()) == F.col("gram_hash")
    match_span = span(F.col("start"), F.col("start") + F.col("width"))
    return (
        windows.join(F.broadcast(ngrams), hashes_match & words_match)
        .groupBy(*DOCUMENT_KEYS)
        .agg(merge_spans(F.collect_set(match_span)).alias("spans"), _collect_item_ids())
    )


def _collect_item_ids() -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
        "items"
    )
