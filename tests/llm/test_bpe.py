"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm import bpe, merge_cache, queries
from hazeline.llm.merge_cache import MergeCache
from hazeline.llm.perfect_hash import PerfectHash
from hazeline.llm.pretokens import SPLIT_PATTERN, pretokens
from hazeline.sources.tables import read_table, create_local_table
from tests.llm.corpora import make_documents, generate_text
from tests.support import collect_by_key, collect_records

EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\u00a0\x1c''strevmldS1²é!中😀\x00", max_size=12), max_size=5
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.RANK_FILE)


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(ranks):
    table = PerfectHash(list(ranks))
    keys = pa.array(list(ranks), pa.large_binary())
    assert (
        sorted(table.slots(keys))
        == table.find(keys).tolist()
        == list(range(len(ranks)))
    )
    unknown_keys = pa.array(
        [b"", *(key + b"\x00\xff" for key in ranks)], pa.large_binary()
    )
    assert set(table.find(unknown_keys)) == {-1}


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merge = bpe.BytePairMerger(
        {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    )
    assert (merge(b"abc"), merge(b"aaa")) == ([0, 3], [5, 0])


def test_cached_pretoken_is_not_merged_again():
    merged = []
    cache = MergeCache(lambda piece: merged.append(piece) or list(piece))
    for pieces in ([b"ab", b"c"], [], [b"de", b"c", b"ab"]):
        assert cache.tokens(pa.array(pieces, pa.large_binary())).to_pylist() == list(
            map(list, pieces)
        )
    assert sorted(merged) == [b"ab", b"c", b"de"]


@pytest.mark.parametrize("hash_bits", [1, 64])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(monkeypatch, hash_bits):
    original_key_hashes = merge_cache.key_hashes
    monkeypatch.setattr(
        merge_cache,
        "key_hashes",
        lambda keys: original_key_hashes(keys) >> (64 - hash_bits),
    )
    cache = MergeCache(list, max_bytes=1000)
    rng = np.random.default_rng(1)
    for _ in range(50):
        pieces = [
            b"%d" % number * (1 if number else 2000)
            for number in rng.choice(100, 20, replace=False)
        ]
        assert cache.tokens(pa.array(pieces, pa.large_binary())).to_pylist() == list(
            map(list, pieces)
        )
        assert cache.nbytes <= 1000


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    codec = bpe.BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert codec.encode(pa.array(["abc", "abcd"])).to_pylist() == [[300], list(b"abcd")]
    with pytest.raises(ValueError, match="every byte"):
        bpe.BytePairCodec({b"a": 0})


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXTS)
def test_pretokens_match_split_pattern(texts):
    pieces, offsets = pretokens(pa.array(texts, pa.string()))
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS | st.lists(st.text()))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_handles_edge_case_rows(spark, codec, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 5000 + "x",
        generate_text(150_000, 1),
    ]
    docs = make_documents(spark, texts, [None] * len(texts)).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(1)}
    )
    rows = collect_records(bpe.decode(bpe.encode(docs, codec), codec))
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["token_ids"], row["decoded"].decode()) == (
            expected_ids(row["text"] or ""),
            row["text"] or "",
        )
    assert bpe.encode(make_documents(spark, []), codec).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, codec, ranks):
    id_lists = [None, [None], [-1], [10**6], [], [ranks[b"\xc3"]]]
    df = create_local_table(
        spark, list(enumerate(id_lists)), {"no": "int", "token_ids": "array<int>"}
    ).coalesce(1)
    assert collect_by_key(bpe.decode(df, codec), "no", "decoded") == dict(
        enumerate([None] * 4 + [b"", b"\xc3"])
    )


def test_query_digests_match_tiktoken(spark, medium_dir, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    texts = collect_by_key(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    actual = collect_by_key(
        queries.token_round_trip(spark, medium_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}
