"""Queries that run each corpus operator on a data directory, reducing long texts to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge.llm.bpe import Vocabulary, encode_and_decode
from helpgauge.llm.chat import format_conversations
from helpgauge.llm.decontamination import decontaminate
from helpgauge.llm.jaccard import find_jaccard_components
from helpgauge.llm.line_runs import dedup_lines
from helpgauge.llm.personal_data import find_personal_data
from helpgauge.llm.quality import evaluate_quality
from helpgauge.llm.rows import select_versioned_text, join_document_results
from helpgauge.llm.sharding import assign_shards
from helpgauge.llm.spans import merge_spans, array_or_empty, extract_words
from helpgauge.llm.substrings import dedup_substrings
from helpgauge.llm.tables import read_table
from helpgauge.llm.token_counts import apply_edits, count_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 24
REDACTION = "[REDACTED]"

# PII types that are detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, formatted for training."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's cutoffs."""
    evaluated = evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a digest of their ids."""
    overlap = decontaminate(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        _digest(item_ids).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because size-based scheduling does not
    guarantee stable assignments when a shard is added.
    """
    return assign_shards(_read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    remaining_text = F.concat_ws(" ", extract_words(F.col("kept_text")))
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def tokens_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document token counts before and after PII redaction, and the re-encoding cost."""
    vocabulary = Vocabulary.read(RANK_FILE)
    edits = F.transform(
        merge_spans(F.col("personal_spans")),
        lambda span: span.withField("replacement", F.lit(REDACTION)),
    )
    docs = _read_documents(spark, data_dir)
    pii_docs = find_personal_data(docs).filter(F.size("personal_spans") > 0)
    docs_with_edits = join_document_results(
        count_tokens(docs, vocabulary).withColumn("n_before", F.col("n_tokens")),
        select_versioned_text(pii_docs, edits.alias("edits")).distinct(),
        lambda result: {
            "text": result["text"],
            "edits": array_or_empty(result["edits"]),
        },
    )
    return apply_edits(docs_with_edits, vocabulary).select(
        "doc_id",
        F.col("n_before").alias("n_tokens"),
        _array_size(F.col("edits")).alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        _digest(format_spans(filter_spans(*BASE_KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("personal_spans")), ",").alias("spans"),
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document, and report the ranges."""
    return dedup_lines(_read_documents(spark, data_dir), min_lines=1).select(
        "doc_id", "n_lines", "n_removed", "removed_runs", "kept_text"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), Vocabulary.read(RANK_FILE)
    ).select(
        "doc_id",
        _array_size(F.col("token_ids")).alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 over five-word shingles."""
    components = find_jaccard_components(_read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
