"""Tests that processing long texts in segments preserves results and keeps memory usage low."""

import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import bpe, simhash, text_cnn
from hazeline.llm.frames import CHUNK_BYTES, segments
from hazeline.llm.pretokens import SPLIT_PATTERN
from hazeline.llm.text_statistics import text_statistics
from hazeline.llm.words import Words, hash_spans
from tests.llm.corpora import generate_text

EDGE_CASE_TEXTS = st.lists(
    st.text("  \n\t 　\x1c\x85'sa1é!中", max_size=30), max_size=4
)


@pytest.fixture(scope="module")
def network():
    texts = pa.array([generate_text(30, seed) for seed in range(20)])
    return text_cnn.TextCnn.fit(
        texts, np.arange(20) % 2, text_cnn.NetworkSettings(steps=5)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXTS, st.integers(1, 8))
def test_segments_do_not_split_words_or_pretokens(texts, size):
    text_array = pa.array(texts, pa.string())
    parts, offsets = segments(text_array, size)
    assert Words.of(parts).hashes().tolist() == Words.of(text_array).hashes().tolist()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        pieces = [
            piece
            for part in parts[start:end].to_pylist()
            for piece in regex.findall(SPLIT_PATTERN, part)
        ]
        assert pieces == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("length", [1, 7, 100_003])
def test_span_hash_is_independent_of_offset(length):
    span = np.random.default_rng(1).integers(1, 200, length, np.uint32)
    values = np.tile(span, 400_000 // length)
    starts = np.arange(0, len(values), length)
    (span_hash,) = hash_spans(span, np.array([0]), np.array([length]))
    assert set(hash_spans(values, starts, starts + length)) == {span_hash}
    values[-1] += 1
    assert hash_spans(values, starts, starts + length)[-1] != span_hash


@pytest.mark.parametrize("count", [1, 3, 4, 5, 9])
def test_shingles_span_long_whitespace_runs(count):
    words = generate_text(count, 1).encode().split()
    assert simhash._compute_simhash(
        (b" " * 100_000).join(words), 4
    ) == simhash._compute_simhash(b" ".join(words), 4)


def test_convolution_filters_span_segment_boundaries(network, monkeypatch):
    texts = pa.array(["", generate_text(40, 1), " ", generate_text(3, 2)])
    expected = network.scores(texts)
    monkeypatch.setattr(text_cnn, "segments", lambda texts: segments(texts, 1))
    assert network.scores(texts).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("kernel", "bytes_per_character"),
    [("bpe", 8), ("toxicity", 12), ("statistics", 30)],
)
def test_peak_memory_is_bounded_relative_to_text_size(
    network, kernel, bytes_per_character
):
    codec = bpe.BytePairCodec({bytes([byte]): byte for byte in range(256)})
    run_kernel = {
        "bpe": codec.encode,
        "toxicity": network.scores,
        "statistics": text_statistics,
    }[kernel]
    passage = generate_text(1000, 1) + " "
    size = 16 * CHUNK_BYTES
    texts = pa.array([passage * (size // len(passage))])
    tracemalloc.start()
    try:
        run_kernel(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < bytes_per_character * size
