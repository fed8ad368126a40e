"""Tests for byte-level BPE, using tiktoken as the reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from helpgauge.llm import bpe, queries
from helpgauge.llm.bpe import codec_of, decode, encode, merge_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    assert_rows_equal,
    read_stored_rows,
)


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert merge_bytes(b"aaa", ranks) == [2, 0]
    assert merge_bytes(b"aaab", ranks) == [2, 3]
    assert merge_bytes(b"baab", ranks) == [1, 4]


def test_token_id_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 4)
    cache = bpe.TokenIdCache({b"a": 0})
    assert all(cache["a" * length] == bytes(4 * length) for length in range(1, 99))
    assert "a" in cache
    assert len(cache) <= 4


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n'aeinrst")
    )
)
def test_token_ids_match_tiktoken(vocabulary, tiktoken_ids, text):
    codec = codec_of(vocabulary)
    packed = b"".join(
        codec.packed_ids[pre_token] for pre_token in codec.splitter.findall(text)
    )
    assert memoryview(packed).cast("i").tolist() == tiktoken_ids(text)


def test_edge_case_rows_round_trip(spark, vocabulary, tiktoken_ids):
    texts = [
        *generate_edge_case_texts(0),
        (20, "it's <|endoftext|>  we're\n\n"),
        (21, "long text " * 300_000),
    ]
    result_df = decode(
        encode(create_documents_df(spark, texts, clashing=True), vocabulary), vocabulary
    )
    assert_rows_equal(
        result_df.select("doc_id", "token_ids", "decoded"),
        [(doc_id, tiktoken_ids(text), (text or "").encode()) for doc_id, text in texts],
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([None],), ([-1],), ([5, 10**12],), ([],)]
    result_df = decode(spark.createDataFrame(rows, "token_ids array<long>"), vocabulary)
    assert [row.decoded for row in result_df.collect()] == [None, None, None, None, b""]


def test_empty_input(spark, vocabulary):
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir, tiktoken_ids):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = tiktoken_ids(text)
        digests = brute_force.sha256(",".join(map(str, ids))), brute_force.sha256(
            text or ""
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)
