"""Column expressions for arrays of spans. All are subquadratic in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def extract_words(text: Column, separators: str = WHITESPACE) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        array_or_empty(spans), zero, lambda acc, s: acc + s["end"] - s["start"]
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous
    end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_index = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by `spans`, which must be sorted and disjoint."""

    def concat_gaps(values: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(values))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(values, start + 1, end - start),
            )
        )

    return let(items, concat_gaps)


def remove_word_spans(
    text: Column, spans: Column, separators: str = WHITESPACE
) -> Column:
    """Remove the words in `spans` and their trailing separators. A null `spans` removes nothing."""
    leading_separators = F.regexp_extract(text, f"^[{separators}]*", 0)
    segments = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    remaining_text = F.concat(
        leading_separators, F.array_join(remove_spans(segments, spans), "")
    )
    return F.when(spans.isNull(), text).otherwise(remaining_text)
