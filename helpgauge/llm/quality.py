"""Quality filters with per-stratum cutoffs, calibrated to bound the false rejection rate."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.risk_control import select_cutoff_levels
from helpgauge.llm.rows import with_struct_fields
from helpgauge.llm.words import TextSegments, split_lines, split_words
from helpgauge.llm.workers import per_text, ship_package
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.sizing import fits_broadcast
from helpgauge.sources.folders import ScratchSpace, materialize

# Thresholds for the base rule, which applies regardless of calibration.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_POOLED_STRATUM = "pooled"
_CALIBRATION_SCHEMA = (
    "tested_as string, cutoffs array<double>, "
    "n_clean long, clean_rejected long, n_junk long, junk_rejected long"
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `count` / `unit` ratio is above a cutoff, or below it if `floor`.

    `ladder` lists the candidate cutoffs from least to most strict.
    """

    count: str
    unit: str
    ladder: tuple[float, ...]
    floor: bool = False

    def passes(self, cutoff: Column) -> Column:
        ratio = F.try_divide(self.count, self.unit)
        return F.coalesce(
            ratio >= cutoff if self.floor else ratio <= cutoff, F.lit(True)
        )


QUALITY_RULES = (
    QualityRule("n_symbols", "n_words", (1.0, 0.5, 0.2, 0.1, 0.05, 0.02)),
    QualityRule("n_dup_lines", "n_lines", (0.8, 0.65, 0.5, 0.4, 0.3, 0.2)),
    QualityRule("n_repeat_words", "n_words", (0.48, 0.45, 0.4, 0.35, 0.3, 0.2)),
    QualityRule("word_chars", "n_words", (40.0, 20.0, 15.0, 12.0, 10.0, 8.0)),
    QualityRule("word_chars", "n_words", (1.2, 1.5, 2.0, 2.5, 3.0, 3.5), floor=True),
)


@dataclass(frozen=True)
class CalibrationPolicy:
    """Calibration settings and the statistical guarantee to meet.

    If the labelled documents are a random sample, then with probability `confidence` no stratum's
    false rejection rate exceeds `max_false_rejection` on clean documents that pass the base rule.

    Attributes:
        stratum: The column to stratify by. Each value, including null, gets its own cutoffs.
        min_clean: Strata with fewer clean labels are pooled, and the guarantee applies to the pool.
            0 disables pooling; a stratum with too few labels to certify uses only the base rule.
        rules: The rules to calibrate. All must have the same number of candidate cutoffs.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    min_clean: int = 150
    rules: Sequence[QualityRule] = QUALITY_RULES


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Calibrate cutoffs on the labelled documents and apply them to all documents.

    Each row is evaluated on its own text and stratum, so null ids and duplicate rows need no
    special handling. Null or empty text fails the base rule, text is never truncated, and a value
    equal to a cutoff passes. A stratum without labels uses only the base rule.

    Returns:
        `docs` with the `add_quality_metrics` columns and `kept`, replacing any of the same name.
    """
    return apply_cutoffs(
        add_quality_metrics(docs), calibrate_cutoffs(docs, labels, policy), policy
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, and `base_failed` for short or repetitive texts.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines`
    (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words in
    a trigram that occurs more than once).
    """
    metrics_type = pa.struct([(name, pa.int64()) for name in METRIC_COLUMNS])
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    metrics = with_struct_fields(
        docs, per_text(docs.sparkSession, _compute_metrics, metrics_type)
    )
    return metrics.withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Select cutoffs for each stratum, with a Bonferroni correction across strata.

    Args:
        docs: `doc_id`, `text` and the stratum column. Metrics are computed map-side, so no text
            is shuffled.
        labels: `doc_id` and `quality`: 1 for clean, 0 for junk. Nulls are ignored, duplicate rows
            count once, and a document with both labels is treated as clean.
        policy: The calibration settings.

    Returns:
        One row per labelled `stratum` (its value as a JSON list), with `tested_as` (the stratum or
        `pooled`), `cutoffs` (one per rule, null if disabled), and the holdout counts `n_clean`,
        `clean_rejected`, `n_junk` and `junk_rejected`.
    """
    ship_package(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        histogram = scratch.store(
            _build_holdout_histogram(docs, labels, policy, scratch)
        )
        tested_as = F.when(
            F.sum("n_clean") >= policy.min_clean, F.col("stratum")
        ).otherwise(_POOLED_STRATUM)
        strata = scratch.store(
            histogram.groupBy("stratum").agg(tested_as.alias("tested_as"))
        )
        alpha = (1 - policy.confidence) / max(
            strata.select("tested_as").distinct().count(), 1
        )

        def calibrate_group(holdout: pd.DataFrame) -> pd.DataFrame:
            return _choose_cutoffs(holdout, policy, alpha)

        cutoffs = (
            histogram.join(strata, "stratum")
            .groupBy("tested_as", "rungs")
            .agg(F.sum("n_clean").alias("n_clean"), F.sum("n_junk").alias("n_junk"))
            .groupBy("tested_as")
            .applyInPandas(calibrate_group, _CALIBRATION_SCHEMA)
        )
        return materialize(strata.join(cutoffs, "tested_as"))


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    policy: CalibrationPolicy = CalibrationPolicy(),
) -> DataFrame:
    """Add the `kept` flag to `metrics`, using the output of `calibrate_cutoffs` for `policy`."""
    packed = metrics.select(
        F.struct("*").alias("row"), _stratum_key(policy), "base_failed", *METRIC_COLUMNS
    )
    passes_rules = ~F.col("base_failed")
    for index, rule in enumerate(policy.rules):
        passes_rules &= rule.passes(F.col("cutoffs")[index])
    with_cutoffs = join_lookup(
        packed, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
    )
    return with_cutoffs.select(
        F.col("row").withField("kept", passes_rules).alias("row")
    ).select("row.*")


def _stratum_key(policy: CalibrationPolicy) -> Column:
    return F.to_json(F.array(F.col(policy.stratum).cast("string"))).alias("stratum")


def _build_holdout_histogram(
    docs: DataFrame, labels: DataFrame, policy: CalibrationPolicy, scratch: ScratchSpace
) -> DataFrame:
    """Count clean and junk documents by stratum and the strictest cutoff level passed per rule.

    If the labels are small enough to broadcast, documents are filtered before computing metrics.
    Otherwise metrics are computed for all documents, and only their levels are joined to labels.
    """
    doc_labels = scratch.store(
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("clean"))
    )
    levels = [
        sum(rule.passes(F.lit(cutoff)).cast("int") for cutoff in rule.ladder)
        for rule in policy.rules
    ]
    texts = docs.select("doc_id", "text", _stratum_key(policy)).where(
        F.isnotnull("doc_id")
    )
    if fits_broadcast(doc_labels):
        texts = texts.join(F.broadcast(doc_labels), "doc_id", "semi")
    doc_levels = scratch.store(
        add_quality_metrics(texts)
        .where(~F.col("base_failed"))
        .select("doc_id", "stratum", F.array(*levels).alias("rungs"))
        .distinct()
    )
    return (
        join_lookup(doc_levels, doc_labels, ["doc_id"])
        .groupBy("stratum", "rungs")
        .agg(
            F.count_if("clean").alias("n_clean"),
            F.count_if(~F.col("clean")).alias("n_junk"),
        )
    )


def _choose_cutoffs(
    histogram: pd.DataFrame, policy: CalibrationPolicy, alpha: float
) -> pd.DataFrame:
    shape = [len(rule.ladder) + 1 for rule in policy.rules]
    clean_counts = np.zeros(shape, np.int64)
    junk_counts = np.zeros(shape, np.int64)
    indices = tuple(np.stack(histogram["rungs"]).T)
    clean_counts[indices], junk_counts[indices] = (
        histogram["n_clean"],
        histogram["n_junk"],
    )
    selection = select_cutoff_levels(
        clean_counts, junk_counts, policy.max_false_rejection, alpha
    )
    candidates = ((None, *rule.ladder) for rule in policy.rules)
    result = {
        "tested_as": histogram["tested_as"][0],
        "cutoffs": [
            cutoffs[level]
            for cutoffs, level in zip(candidates, selection.rungs, strict=True)
        ],
        "n_clean": clean_counts.sum(),
        "clean_rejected": selection.clean_rejected,
        "n_junk": junk_counts.sum(),
        "junk_rejected": selection.junk_rejected,
    }
    return pd.DataFrame([result])


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    line_ids = pd.Series(lines.owners * len(lines.vocabulary) + lines.ids)
    metrics = {
        "n_words": words.per_text(),
        "word_chars": words.per_text(word_lengths[words.ids]),
        "n_symbols": words.per_text(symbol_counts[words.ids]),
        "n_dup_lines": lines.per_text(line_ids.duplicated().to_numpy()),
        "n_repeat_words": words.per_text(_repeated_window_mask(words)),
        "n_lines": lines.per_text(),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _repeated_window_mask(words: TextSegments) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids, _ = pd.factorize(
            window_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
