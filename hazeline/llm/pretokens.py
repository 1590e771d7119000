"""Pre-tokenisation for byte-level BPE, based on the classes of adjacent characters.

Pre-tokens are the matches of ``SPLIT_PATTERN``. They are stored as offsets into the UTF-8 buffer to avoid copying.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.frames import offsets

# The split pattern used to build the rank files, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    chars = pa.array(list(map(chr, unique_code_points)), pa.string())
    masks = (
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.match_substring_regex(chars, _WHITE_SPACE),
    )
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[unique_code_points] = np.select(
        masks, (_LETTER, _NUMBER, _BLANK), _OTHER
    )
    return class_lookup[code_points]


def pretokens(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all pre-tokens and the offsets of each text within that array."""
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_starts = offsets([len(string) for string in strings])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, attach it to the next token.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:-1]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data = joined.encode()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    starts = np.flatnonzero(is_token_start)
    buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_starts)
