"""Chat formatting for logs that store a new snapshot of a conversation each time it grows.

A rolling hash over the turns identifies every prefix of every conversation. A conversation whose
full hash matches a proper prefix of another is an earlier snapshot, and is dropped with an
anti-join. Only the remaining conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import int_divide
from helpgauge.llm.scans import SUM, XOR, with_exclusive_scan
from helpgauge.llm.spans import let, span
from helpgauge.sources.folders import ScratchSpace, materialize

UNKNOWN_ROLE = "unknown"

_HASH_HALVES = ("high", "low")
_PREFIX_KEYS = ("n_turns", *_HASH_HALVES)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as `opening`, role, newline, text, `closing`, newline.

    Both markers are replaced with U+FFFD inside roles and texts, so no message can inject a turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one.

    Conversations are compared by the roles and texts of their turns, not by turn number. Among
    duplicates, the smallest id is kept. Turns are ordered by number (nulls first), role and text.
    Duplicate rows count once, a null role becomes `unknown`, and a null text becomes empty. Rows
    with a null conversation id and extra columns are ignored. Empty input gives empty output.

    Args:
        turns: DataFrame with `conv_id`, `turn`, `role` and `text`.
        template: The chat format.
        turns_per_part: The range of turn numbers covered by one output row. Longer conversations
            are split across rows, so that no task has to hold an entire conversation.

    Returns:
        `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, the part's `text`, and
        `trained_spans`: code point spans of the trained role's messages, including closing markers.
    """
    parts = _chunk_turns(turns, turns_per_part)
    with ScratchSpace(turns.sparkSession) as scratch:
        maximal_conversations = materialize(
            _find_maximal_conversations(_compute_prefix_hashes(parts, scratch))
        )
    formatted_turns = F.transform(
        "turns", lambda turn: _format_turn_parts(turn, template)
    )
    return (
        parts.join(maximal_conversations, "conv_id")
        .withColumn("pieces", formatted_turns)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            F.array_join(F.transform("pieces", _render_turn), "").alias("text"),
            _compute_training_spans(F.col("pieces")).alias("trained_spans"),
        )
    )


def _chunk_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn_number = F.col("turn").cast("long")
    turn = F.struct(
        turn_number.alias("number"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = int_divide(F.greatest(turn_number, F.lit(0)), turns_per_part)
    return (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )


def _compute_prefix_hashes(parts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per turn, with the count and 128-bit hash of the preceding turns.

    A prefix hash is the XOR of its turns' hashes, each keyed by position. It therefore carries
    across parts, regardless of where the turn numbers put the part boundaries.
    """
    digests = F.transform(
        "turns", lambda t: F.sha2(F.to_json(F.array(t["role"], t["text"])), 256)
    )
    turns = scratch.store(
        parts.select("conv_id", "part", F.posexplode(digests).alias("i", "said"))
    )
    scan_options = {"group": ["conv_id"], "block": "part", "order": ["i"]}
    indexed_turns = scratch.store(
        with_exclusive_scan(turns, SUM, {"n_turns": F.lit(1)}, **scan_options)
    )
    return scratch.store(
        with_exclusive_scan(indexed_turns, XOR, _hash_turn(), **scan_options)
    )


def _hash_turn() -> dict[str, Column]:
    return {half: F.xxhash64(F.lit(half), "n_turns", "said") for half in _HASH_HALVES}


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    full_hash_aggs = (
        F.bit_xor(turn_hash).alias(half) for half, turn_hash in _hash_turn().items()
    )
    return (
        prefixes.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), *full_hash_aggs)
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes.select(*_PREFIX_KEYS).distinct(), list(_PREFIX_KEYS), "anti")
        .drop(*_HASH_HALVES)
    )


def _format_turn_parts(turn: Column, template: ChatTemplate) -> Column:
    def sanitize(value: Column) -> Column:
        for marker in (template.opening, template.closing):
            value = F.replace(value, F.lit(marker), F.lit("\N{REPLACEMENT CHARACTER}"))
        return value

    return F.struct(
        F.concat(F.lit(template.opening), sanitize(turn["role"]), F.lit("\n")).alias(
            "head"
        ),
        F.concat(sanitize(turn["text"]), F.lit(template.closing)).alias("body"),
        (turn["role"] == template.trained_role).alias("trained"),
    )


def _render_turn(piece: Column) -> Column:
    return F.concat(piece["head"], piece["body"], F.lit("\n"))


def _compute_training_spans(formatted_turns: Column) -> Column:
    def append_offset(offsets: Column, piece: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(_render_turn(piece))
        )

    def build_spans(offsets: Column) -> Column:
        def build_body_span(piece: Column, i: Column) -> Column:
            start = offsets[i] + F.length(piece["head"])
            return F.when(
                piece["trained"], span(start, start + F.length(piece["body"]))
            )

        return F.array_compact(F.transform(formatted_turns, build_body_span))

    return let(
        F.aggregate(formatted_turns, F.array(F.lit(0)), append_offset), build_spans
    )
