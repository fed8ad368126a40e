"""Helpers for building document keys and joining operator results back to the input rows.

Operators work on narrow projections, so the caller's other columns cannot cause name collisions
or increase shuffle size.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import ColumnOrName, evaluate_once

# `version` is a hash of the text. It distinguishes rows with the same id but different texts.
DOCUMENT_KEYS = ("doc_id", "version")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def fingerprint(value: ColumnOrName) -> Column:
    """Return the first 128 bits of a string's SHA-256, for use as a compact shuffle key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def select_versioned_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `version`, a non-null `text` and any extra columns."""
    return docs.select(
        "doc_id",
        _text_version().alias("version"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to `docs` from `results`, which must have at most one row per id and version.

    `build_columns` receives a document's result as a struct, or null if there is no match. A
    shuffle hash join is used to avoid sorting the texts.
    """
    version_name = _temp_column_name()
    result_name = _temp_column_name()
    result = F.col(result_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.col(version_name) == result["version"]
    )
    return (
        docs.withColumn(version_name, _text_version())
        .join(
            results.select(F.struct("*").alias(result_name)).hint("shuffle_hash"),
            join_condition,
            "left",
        )
        .withColumns(build_columns(result))
        .drop(version_name, result_name)
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once per row."""
    temp_name = _temp_column_name()
    packed = df.withColumn(temp_name, evaluate_once(struct_column))
    field_names = packed.schema[temp_name].dataType.names
    return packed.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def pack_original_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, preserving the row in an `original` struct.

    Operators leave the struct unchanged. Its `text` field is empty until the row is restored.
    """
    return docs.select(
        "doc_id", "text", *extra_columns, _with_text(F.struct("*"), F.lit(""))
    )


def restore_original_rows(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Unpack the rows saved by `pack_original_rows`, taking their text from `text_column`."""
    return df.select(_with_text(F.col("original"), F.col(text_column))).select(
        "original.*"
    )


def _with_text(row: Column, text: Column) -> Column:
    return row.withField("text", text).alias("original")


def _text_version() -> Column:
    return F.xxhash64(text_or_empty())


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
