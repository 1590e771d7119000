"""Document-level style features, transformed to be roughly Gaussian for ordinary prose."""

import unicodedata

import numpy as np
import pyarrow as pa

from hazeline.llm.words import Words, to_code_points, mix64, map_characters, hash_spans

_LETTER, _CAPITAL, _DIGIT, _SPACE, _BREAK, _STOP, _COMMA, _SYMBOL = range(8)

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "line_length",
    "capitals",
    "digits",
    "spaces",
    "stops",
    "commas",
    "symbols",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BREAK if character == "\n" else _SPACE
    if character in ".。।":
        return _STOP
    if character in ",，、،":
        return _COMMA
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


def _repeats(text_ids: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    id_bits = max(texts.bit_length(), 20)
    keys = np.sort(hashes << id_bits | text_ids.view(np.uint64))
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] % (1 << id_bits)).view(np.int64),
        minlength=texts,
    )


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``counts / totals``, treating 0 / 0 as zero."""
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per ``STATISTICS`` entry: log sizes and transformed proportions."""
    num_texts = len(texts)
    codes, text_starts = to_code_points(texts)
    classes = map_characters(codes, _classify_character, np.uint8)
    counted_classes = _CAPITAL, _DIGIT, _SPACE, _STOP, _COMMA, _SYMBOL
    char_counts = {
        kind: np.diff(np.flatnonzero(classes == kind).searchsorted(text_starts))
        for kind in counted_classes
    }
    text_lengths = np.diff(text_starts) - 1

    words = Words.of_code_points(codes, text_starts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    word_count = np.diff(words.bounds)
    del words
    text_ids = np.repeat(np.arange(num_texts), word_count)
    doubled_word_text_ids = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = mix64(mix64(hashes[:-2]) * 3 + mix64(hashes[1:-1]) + hashes[2:])[
        same_text
    ]

    line_ends = np.flatnonzero(classes == _BREAK)
    line_starts = np.concatenate([[0], line_ends + 1])[:-1]
    line_starts, line_ends = (
        line_starts[line_starts < line_ends],
        line_ends[line_starts < line_ends],
    )
    line_text_ids = np.searchsorted(text_starts, line_starts, "right") - 1
    line_hashes = hash_spans(codes + 1, line_starts, line_ends)
    line_count = np.bincount(line_text_ids, minlength=num_texts)

    features = {
        "words": np.log1p(word_count),
        "word_length": np.log1p(
            np.bincount(text_ids, word_lengths, num_texts) / np.maximum(word_count, 1)
        ),
        "short_words": _arcsine_proportion(
            np.bincount(text_ids[word_lengths <= 3], minlength=num_texts), word_count
        ),
        "line_length": np.log1p(text_lengths / np.maximum(line_count, 1)),
        "capitals": _arcsine_proportion(char_counts[_CAPITAL], text_lengths),
        "digits": _arcsine_proportion(char_counts[_DIGIT], text_lengths),
        "spaces": _arcsine_proportion(char_counts[_SPACE], text_lengths),
        "stops": _arcsine_proportion(char_counts[_STOP], text_lengths),
        "commas": _arcsine_proportion(char_counts[_COMMA], text_lengths),
        "symbols": _arcsine_proportion(char_counts[_SYMBOL], text_lengths),
        "repeated_words": _arcsine_proportion(
            _repeats(text_ids, hashes, num_texts), word_count
        ),
        "doubled_words": _arcsine_proportion(
            np.bincount(doubled_word_text_ids, minlength=num_texts), word_count
        ),
        "repeated_triples": _arcsine_proportion(
            _repeats(text_ids[2:][same_text], trigrams, num_texts), word_count
        ),
        "repeated_lines": _arcsine_proportion(
            _repeats(line_text_ids, line_hashes, num_texts), line_count
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])
