"""An exact n-gram Jaccard self-join using parity sketches, returned as connected components.

1. Generate join keys per size band from each document's sketch; similar documents share some keys.
2. Link documents with identical shingle sets directly, keeping the smallest id as representative.
3. Count keys across the corpus. Drop unique keys, which match nothing, and prune the most frequent
   ones, which come from boilerplate, as far as the pigeonhole principle allows.
4. Assign documents that share a key to the neighbourhood of their smallest id. Within it, compare
   bit sketches first, and compare the full sets only if the sketches are close.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.llm.neighbourhoods import (
    SHINGLES_PER_SLOT,
    cluster_similar_documents,
    labelled,
)
from helpgauge.llm.parity_sketch import (
    JaccardThreshold,
    generate_pigeonhole_keys,
    compute_shingle_sets,
)
from helpgauge.llm.rows import (
    DOCUMENT_KEYS,
    select_versioned_text,
    join_document_results,
)
from helpgauge.llm.workers import per_text
from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace, materialize

# The keys are the largest shuffle. Each pass handles a subset and frees disk space for the next.
KEY_PASSES = 2

_HASHES_TYPE = pa.list_(pa.int64())
_BAND_TYPE = pa.struct(
    [("band", pa.int64()), ("spare", pa.int32()), ("keys", _HASHES_TYPE)]
)
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("set_id", pa.binary()),
        ("bands", pa.list_(_BAND_TYPE)),
    ]
)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_seats: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    A document's shingle set holds its distinct n-grams of `shingle_words` words after ASCII
    lowercasing; a shorter text is a single shingle. Two documents are linked if their intersection
    is at least `min_percent` percent of their union (inclusive). Full texts are compared, and no
    link is lost to sampling or caps. Null texts and texts without words match nothing. Rows with
    the same id share a component. Rows with a null id are not compared and get a null component.

    Args:
        docs: DataFrame with `doc_id` and `text`.
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity for a link, from 1 to 100.
        tile_seats: About half the number of documents a task compares at once. Does not affect
            the result.

    Returns:
        `docs` with `n_shingles` and `component_id` (the smallest id in the component), which
        replace any columns of the same name.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and a similarity is 1 to 100 percent"
        )
    spark = docs.sparkSession
    threshold = JaccardThreshold(min_percent)
    texts = select_versioned_text(docs).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    sketch = per_text(
        spark, partial(_compute_sketches, shingle_words, threshold), _SKETCH_TYPE
    )
    shingles = per_text(spark, partial(_compute_shingles, shingle_words), _HASHES_TYPE)
    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    with ScratchSpace(spark) as scratch:
        sketches = scratch.store(
            texts.select(*DOCUMENT_KEYS, F.inline(F.array(sketch)))
        )
        summaries = scratch.store(sketches.drop("bands"))
        set_ids = summaries.filter(is_eligible)
        set_groups = scratch.store(_group_identical_sets(set_ids))
        candidate_keys = _build_candidate_keys(
            sketches.filter(is_eligible), set_groups, scratch
        )
        members = scratch.store(_build_neighbourhoods(candidate_keys, scratch))
        scratch.release(sketches, candidate_keys)
        shingle_sets = scratch.store(
            texts.join(
                members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
            )
            .dropDuplicates(list(DOCUMENT_KEYS))
            .select(*DOCUMENT_KEYS, shingles.alias("shingles"))
        )

        grouped_docs = join_counted(
            set_ids.select("doc_id", "set_id"), set_groups, ["set_id"]
        )
        duplicate_edges = grouped_docs.filter(
            F.col("doc_id") != F.col("first_id")
        ).select("doc_id", "first_id")
        components = cluster_similar_documents(
            members, shingle_sets, duplicate_edges, threshold, tile_seats
        )
        shingle_counts = summaries.select(*DOCUMENT_KEYS, "n_shingles").distinct()
        results = materialize(labelled(shingle_counts, components))
    return join_document_results(
        docs,
        results,
        lambda result: {
            "n_shingles": result["n_shingles"],
            "component_id": result["label"],
        },
    )


def _compute_sketches(
    shingle_words: int, threshold: JaccardThreshold, texts: pa.Array
) -> pa.Array:
    rows = (
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            [*generate_pigeonhole_keys(shingles, threshold)],
        )
        for shingles in compute_shingle_sets(texts, shingle_words)
    )
    return pa.array(rows, _SKETCH_TYPE)


def _compute_shingles(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(texts, shingle_words)
        ],
        _HASHES_TYPE,
    )


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    weight = (SHINGLES_PER_SLOT + F.max("n_shingles")).alias("weight")
    return sketches.groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), weight, _row_count()
    )


def _build_candidate_keys(
    sketches: DataFrame, set_groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the join keys that remain after pruning for each group's representative document."""
    keys = sketches.select("doc_id", F.inline("bands")).select(
        "doc_id", "band", "spare", F.explode("keys").alias("key")
    )
    pass_index = F.pmod("key", F.lit(KEY_PASSES))
    shared_key_batches = [
        _filter_shared_keys(keys.filter(pass_index == i), scratch)
        for i in range(KEY_PASSES)
    ]
    representatives = set_groups.groupBy(F.col("first_id").alias("doc_id")).agg(
        F.sum("weight").alias("weight")
    )
    n_required_keys = F.size("rarest") - F.col("spare")
    candidate_keys = scratch.store(
        reduce(DataFrame.unionByName, shared_key_batches)
        .groupBy("doc_id", "band", "spare")
        .agg(
            F.sort_array(F.collect_set(F.struct("n_rows", "key")))["key"].alias(
                "rarest"
            )
        )
        .filter(n_required_keys > 0)
        .join(representatives, "doc_id")
        .select(
            "doc_id",
            "weight",
            F.explode(F.slice("rarest", 1, n_required_keys)).alias("key"),
        )
    )
    scratch.release(*shared_key_batches)
    return candidate_keys


def _filter_shared_keys(keys: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the rows whose key occurs more than once, with the key's count as `n_rows`."""
    key_counts = scratch.store(
        keys.groupBy("key").agg(_row_count()).filter(F.col("n_rows") > 1)
    )
    shared_keys = scratch.store(join_counted(keys, key_counts, ["key"]))
    scratch.release(key_counts)
    return shared_keys


def _build_neighbourhoods(
    candidate_keys: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    buckets = candidate_keys.groupBy("key").agg(
        F.min("doc_id").alias("hub"), _row_count()
    )
    members = join_counted(
        candidate_keys, scratch.store(buckets.filter(F.col("n_rows") > 1)), ["key"]
    )
    return members.select("hub", "doc_id", "weight").distinct()
