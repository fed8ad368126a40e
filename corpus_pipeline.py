"""Turn raw documents into token ids: filter, deduplicate, decontaminate and encode.

Every stage takes a session, the output of the previous stage, and the data directory. All but the
last preserve the input columns, whatever their names, and empty input gives empty output. Each
stage processes full texts and treats duplicate rows identically unless documented otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpgauge.llm.bpe import Vocabulary, encode_and_decode
from helpgauge.llm.decontamination import drop_contaminated
from helpgauge.llm.jaccard import find_jaccard_components
from helpgauge.llm.line_runs import dedup_lines
from helpgauge.llm.quality import evaluate_quality
from helpgauge.llm.queries import RANK_FILE
from helpgauge.llm.rows import restore_original_rows, pack_original_rows, text_or_empty
from helpgauge.llm.tables import read_table
from helpgauge.sources.folders import ScratchSpace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    evaluated = evaluate_quality(
        pack_original_rows(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return restore_original_rows(evaluated.filter("kept"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first, and drop documents left with none.

    `n_chars` is recomputed when the text changes. Null and empty texts, and rows with a null id,
    pass through unchanged.
    """
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("kept_text")).otherwise(
        F.col("original.n_chars")
    )
    deduped = dedup_lines(pack_original_rows(docs), min_lines=1)
    remaining = deduped.filter(~is_changed | (F.col("n_removed") < F.col("n_lines")))
    updated = remaining.withColumn(
        "original", F.col("original").withField("n_chars", n_chars)
    )
    return restore_original_rows(updated, "kept_text")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Ties on that id are broken by text in ascending order. A text with no words forms its own
    group. Rows with a null id belong to no group and are dropped.
    """
    canonical = find_jaccard_components(pack_original_rows(docs)).filter(
        F.col("doc_id") == F.col("component_id")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    return restore_original_rows(
        canonical.withColumn("place", row_num).filter(F.col("place") == 1)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null texts and ids pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and round-trip check, `lossless`.

    A null text has no tokens. The other columns are `doc_id`, `lang` and `source`.
    """
    return encode_and_decode(docs, Vocabulary.read(RANK_FILE)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))
