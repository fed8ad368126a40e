"""Line deduplication with a suffix array over sequences of line ids.

A unique line cannot be part of a repeated run, so only contiguous segments of duplicate lines are
indexed. Each longest common prefix (LCP) interval whose suffixes share enough lines holds all
occurrences of a repeated run; the first occurrence is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.llm.rows import (
    DOCUMENT_KEYS,
    fingerprint,
    text_or_empty,
    select_versioned_text,
    join_document_results,
)
from helpgauge.llm.spans import (
    WHITESPACE,
    total_span_length,
    let,
    merge_spans,
    array_or_empty,
    span,
    remove_spans,
)
from helpgauge.llm.suffix_array import build_suffix_array, find_lcp_intervals
from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace, materialize

_SEGMENT_KEYS = (*DOCUMENT_KEYS, "stretch")


def dedup_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every run of `min_lines` or more lines that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by line position. A line that only repeats in
    different contexts, such as a heading, is kept unless `min_lines` is 1. Lines are split on line
    feeds and compared exactly. Blank lines are not counted and do not break a run; those inside a
    removed span are removed with it. Matching uses the full, unmodified input texts.

    Duplicate rows count as one document and get the same result. Different texts with the same id
    are ordered by hash. Rows with a null id are not compared and keep their text. A null text has
    no lines and stays null.

    Returns:
        `docs` with `n_lines`, `n_removed`, `removed_runs` (spans of non-blank lines) and
        `kept_text`, which replace any columns of the same name.
    """
    runs = (
        find_repeated_runs(docs, min_lines)
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            merge_spans(F.collect_list(span(F.col("start"), F.col("end")))).alias(
                "spans"
            )
        )
    )
    return join_document_results(
        docs.withColumn("n_lines", F.size(_non_blank_lines()).cast("long")),
        runs,
        lambda result: {
            "n_removed": total_span_length(result["spans"]),
            "removed_runs": array_or_empty(result["spans"]),
            "kept_text": _remove_runs(F.col("text"), result["spans"]),
        },
    )


def find_repeated_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Find all but the first occurrence of each repeated run, as defined by `dedup_lines`.

    Returns:
        One row per line at which a duplicate starts: `doc_id`, `version`, `start`, `end` (of the
        prefix common to all occurrences), the first occurrence's `source_id` and `source_start`,
        and `n_copies`.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    location = F.struct(*DOCUMENT_KEYS, "position")
    with ScratchSpace(docs.sparkSession) as scratch:
        segments = scratch.store(
            _group_adjacent_lines(_find_duplicate_lines(docs, scratch), min_lines)
        )
        suffixes, entries = build_suffix_array(segments, _SEGMENT_KEYS, scratch)
        lcp_intervals = find_lcp_intervals(entries, min_lines).drop("n_rows")
        occurrences = scratch.store(
            join_counted(suffixes, lcp_intervals, ["rank"], counts=entries)
        )
        runs = scratch.store(
            occurrences.groupBy("interval").agg(
                F.min("depth").alias("n_lines"),
                F.min(location).alias("source"),
                F.count("*").alias("n_rows"),
            )
        )
        return materialize(
            join_counted(occurrences, runs, ["interval"])
            .filter(location > F.col("source"))
            .select(
                *DOCUMENT_KEYS,
                F.col("position").alias("start"),
                (F.col("position") + F.col("n_lines")).alias("end"),
                F.col("source.doc_id").alias("source_id"),
                F.col("source.position").alias("source_start"),
                F.col("n_rows").alias("n_copies"),
            )
        )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE}]")


def _non_blank_lines() -> Column:
    return F.filter(F.split(text_or_empty(), "\n"), _is_non_blank)


def _find_duplicate_lines(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the positions of lines that occur more than once, with the line id as `rank`."""
    lines = scratch.store(
        select_versioned_text(docs)
        .filter(F.isnotnull("doc_id"))
        .select(
            *DOCUMENT_KEYS, F.posexplode(_non_blank_lines()).alias("position", "line")
        )
        .withColumn("line", fingerprint("line"))
    )
    line_ids = scratch.store(
        lines.groupBy("line")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .withColumn("rank", F.monotonically_increasing_id() + 1)
    )
    return join_counted(lines, line_ids, ["line"]).select(
        *DOCUMENT_KEYS, "position", "rank"
    )


def _group_adjacent_lines(lines: DataFrame, min_lines: int) -> DataFrame:
    """Group adjacent lines into segments (gaps and islands), keeping those of `min_lines` or more."""
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEYS).orderBy("position")
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    return (
        lines.repartition(*DOCUMENT_KEYS)
        .distinct()
        .withColumn("stretch", segment_id)
        .withColumns(
            {
                "length": F.max("position").over(segment_window)
                - F.col("position")
                + 1,
                "n_lines": F.count("*").over(segment_window),
            }
        )
        .filter(F.col("n_lines") >= min_lines)
        .drop("n_lines")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def remove_lines(lines: Column) -> Column:
        def to_original_spans(line_indices: Column) -> Column:
            return F.transform(
                runs,
                lambda run: span(
                    line_indices[run["start"]], line_indices[run["end"] - 1] + 1
                ),
            )

        non_blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
        )
        return F.array_join(
            remove_spans(lines, let(non_blank_indices, to_original_spans)), "\n"
        )

    return F.when(runs.isNull(), text).otherwise(let(F.split(text, "\n"), remove_lines))
