"""Tests for longest-processing-time (LPT) shard assignment."""

import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from helpgauge.llm import queries
from helpgauge.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    read_stored_rows,
)


def assign_shards_greedily(sizes, n_shards):
    """Assign each size, largest first, to the least-loaded shard.

    Return the assignments in that order and the final load of each non-empty shard.
    """
    loads = [(0, shard) for shard in range(n_shards)]
    assignments = []
    for size in sorted(sizes, reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        assignments.append(shard)
    return assignments, {shard: load for load, shard in loads if load}


def assert_greedy_shard_assignment(manifest, texts, n_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )
    group_sizes = Counter()
    loads = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in manifest:
        group_sizes[row.text_crc32] += row.size
        loads[row.shard] += row.size
        shards_by_group[row.text_crc32].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert loads == assign_shards_greedily(group_sizes.values(), n_shards)[1]


@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 60), max_size=8),
    st.integers(1, 7),
)
def test_batch_assignment_matches_sequential_assignment(counts_by_size, n_shards):
    loads = [(0, shard) for shard in range(n_shards)]
    assignments = []
    for size, count in sorted(counts_by_size.items(), reverse=True):
        segments = list(assign_to_least_loaded(loads, size, count))
        for rank in range(count):
            start_rank, shard_cycle = [
                segment for segment in segments if segment[0] <= rank
            ][-1]
            assignments.append(shard_cycle[(rank - start_rank) % len(shard_cycle)])
    assert (
        assignments
        == assign_shards_greedily(Counter(counts_by_size).elements(), n_shards)[0]
    )


def test_large_batch_is_assigned_in_few_steps():
    loads = [(0, 0), (5, 1), (10**9, 2), (10**15, 3)]
    assert len(list(assign_to_least_loaded(loads, 10, 10**12))) < 10


def test_edge_case_rows_and_skewed_group(spark):
    texts = [(i, "same") for i in range(600)] + [(i, str(i)) for i in range(600, 1400)]
    texts += generate_edge_case_texts(2000)
    assert_greedy_shard_assignment(
        assign_shards(create_documents_df(spark, texts, clashing=True), 5).collect(),
        texts,
        5,
    )


def test_written_shards_match_manifest(spark, tmp_path):
    texts = [(i, "x" * i, f"lang {i % 7}") for i in range(60)] * 2
    manifest_df = write_shards(
        create_documents_df(spark, texts, clashing=True), f"{tmp_path}/out", 3, "lang"
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            i
            for file in files
            for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        manifest_rows = (
            manifest_df.filter(manifest_df.shard == shard).orderBy("slot").collect()
        )
        assert written_ids == [row.doc_id for row in manifest_rows]
        assert set(written_ids) == {
            i for i in range(60) if i % 7 in {j % 7 for j in written_ids}
        }


def test_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    assert_greedy_shard_assignment(
        manifest,
        read_stored_rows(sample_dir, "documents", "doc_id", "text"),
        queries.NUM_SHARDS,
    )
