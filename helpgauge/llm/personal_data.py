"""Detection and redaction of personal data (PII) by anchor expansion.

One Aho-Corasick pass over a text finds at-signs, URL schemes, digits and keywords such as "IBAN".
The parsers in `identifiers` run only at these anchors, so ordinary prose costs a single scan.
"""

from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.identifiers import IDENTIFIER_KINDS
from helpgauge.llm.rows import with_struct_fields
from helpgauge.llm.workers import per_text

Span = tuple[str, int, int]

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_DETECTION_RESULT_TYPE = pa.struct(
    [("personal_spans", pa.list_(_SPAN_TYPE)), ("redacted_text", pa.string())]
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_spans` and `redacted_text`, replacing any columns of the same name.

    Each span has a `kind`, and `start` and `end` offsets in code points. Spans are sorted by kind,
    in `IDENTIFIER_KINDS` order, then by start. Within a kind, the leftmost candidate takes
    precedence, and one that fails validation (Luhn, number range, digit count) is dropped without
    retrying its substrings. Spans of different kinds may overlap; in the redacted text they merge
    into one placeholder such as `[EMAIL]`, named after the earliest span (the longest on ties).

    Each row's full text is scanned independently, so ids and duplicate rows do not matter. A null
    text has no spans and stays null. No shuffle is required.
    """
    detection_result = per_text(
        docs.sparkSession, _detect_and_redact, _DETECTION_RESULT_TYPE
    )
    return with_struct_fields(docs, detection_result).withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def find_spans(text: str, lowercase_text: str) -> list[Span]:
    """Return the PII spans in `text`. `lowercase_text` is the same text after ASCII lowercasing."""
    min_starts = [0] * len(IDENTIFIER_KINDS)
    matches = []
    for last_pos, (kind_index, length) in _build_anchor_automaton().iter(
        lowercase_text
    ):
        start = last_pos + 1 - length
        if start < min_starts[kind_index]:
            continue
        if candidate := IDENTIFIER_KINDS[kind_index].parse(
            text, start, last_pos + 1, min_starts[kind_index]
        ):
            min_starts[kind_index] = candidate.end
            if candidate.valid:
                matches.append((kind_index, candidate.start, candidate.end))
    return [
        (IDENTIFIER_KINDS[kind_index].name, start, end)
        for kind_index, start, end in sorted(matches)
    ]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind_index, kind in enumerate(IDENTIFIER_KINDS):
        for anchor in kind.anchors:
            automaton.add_word(anchor, (kind_index, len(anchor)))
    automaton.make_automaton()
    return automaton


def _iter_redacted_segments(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            yield f"{text[offset:start]}[{kind.upper()}]"
        offset = max(offset, end)
    yield text[offset:]


def _detect_and_redact(texts: pa.Array) -> pa.Array:
    def redact_text(text: str, lowercase_text: str) -> tuple[list[Span], str | None]:
        spans = find_spans(text, lowercase_text)
        return spans, "".join(_iter_redacted_segments(text, spans)) if spans else None

    return pa.array(
        map(redact_text, texts.to_pylist(), pc.ascii_lower(texts).to_pylist()),
        _DETECTION_RESULT_TYPE,
    )
