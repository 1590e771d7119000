"""Estimate password strength as the minimum-cost segmentation into patterns that attackers try first.

Costs are in bits, so a 20-bit value takes about a million guesses. The approach follows Wheeler,
"zxcvbn: Low-Budget Password Strength Estimation" (2016). Here segment costs are additive, which keeps
the dynamic programming algorithm linear in the input length.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords, placeholders and words that follow "password:" in prose, ordered from most to least likely.
COMMON_WORDS = """
    password admin secret test example changeme default user login root guest welcome letmein token key api your my
    the here none null true false required optional string value redacted hidden placeholder sample dummy demo todo
    insert enter replace change me new old current invalid incorrect missing unknown undefined protected expired
    encrypted forgotten generated important necessary access private master pass word iloveyou love monkey dragon
    sunshine princess football baseball soccer shadow superman batman hunter freedom whatever trustno starwars
    computer internet hello world summer winter spring autumn flower cookie cheese orange banana pepper ginger
    silver golden purple angel tiger horse correct battery staple michael jennifer jordan thomas robert daniel
    jessica charlie ashley andrew george database server system service local production development
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")

# Brute-force alphabets as (character set, bits per character) pairs. None matches any character.
ALPHABETS = (
    *(
        (frozenset(charset), log2(len(charset)))
        for charset in (
            "_-. ",
            string.digits,
            string.digits + "abcdef",
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.ascii_letters + string.digits,
            string.ascii_letters + string.digits + string.punctuation + " ",
        )
    ),
    (None, 10.0),
)

# Per-segment overhead: the attacker also has to guess which of the five patterns comes next.
SEGMENT_BITS = log2(5)

_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@3!10$57", string.ascii_lowercase + "aaeiiosst"
)
_KEY_POSITIONS = {
    key: (row, col)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for col, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD))
_DIRECTIONS = frozenset({(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)})
_MAX_REPEAT_UNIT_LENGTH = 32
_CHUNK_SIZE = 1 << 16

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-4]\d)"
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))", re.ASCII), log2(150)),
    *(
        (
            re.compile(rf"(?=({first}([-./_]?){second}\2{third}))", re.ASCII),
            log2(366 * num_years * 5),
        )
        for year, num_years in ((_YEAR, 150), (r"\d\d", 100))
        for first, second, third in (
            (_DAY, _MONTH, year),
            (_MONTH, _DAY, year),
            (year, _MONTH, _DAY),
        )
    ),
)


class Segment(NamedTuple):
    """A pattern match on ``value[start:end]``, with the cost in bits of guessing it given that pattern."""

    pattern: str
    start: int
    end: int
    bits: float


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), bits)


def _find_runs(values: Sequence) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` bounds of each maximal run of truthy values."""
    start = 0
    for is_truthy, run in groupby(values, bool):
        end = start + sum(1 for _ in run)
        if is_truthy:
            yield start, end
        start = end


def _key_direction(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[next_key][0] - _KEY_POSITIONS[key][0],
        _KEY_POSITIONS[next_key][1] - _KEY_POSITIONS[key][1],
    )
    return step if step in _DIRECTIONS else None


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length, turns and shift key changes."""
    directions = [_key_direction(*keys) for keys in pairwise(value)]
    for start, last in _find_runs(directions):
        length = last - start + 1
        if length >= 3:
            turns = sum(a != b for a, b in pairwise(directions[start:last]))
            shifts = sum(
                (a in _SHIFTED_KEYS) != (b in _SHIFTED_KEYS)
                for a, b in pairwise(value[start : last + 1])
            )
            bits = (
                log2(len(_KEY_POSITIONS))
                + (1 + turns) * log2(len(_DIRECTIONS) * length)
                + shifts * log2(length)
            )
            yield Segment("walk", start, last + 1, bits)


class GuessCostEstimator:
    """Estimate guessing cost from the built-in patterns and a word list ordered from most to least likely."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(words, 1):
            self._ranks.setdefault(word.translate(_LEET_TRANSLATION), rank)
        self._beginnings = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all dictionary word, date, repeat and keyboard walk matches, including overlapping ones."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation into matches and brute-force spans. Empty input has no segments."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        costs, backpointers = [0.0], [None]
        # For each alphabet, track the start and total cost of the cheapest brute-force span ending at this position.
        open_spans = [(0, inf)] * len(ALPHABETS)
        for position, character in enumerate(value):
            end = position + 1
            candidates = matches_by_end.pop(end, [])
            for index, (charset, bits) in enumerate(ALPHABETS):
                start, cost = open_spans[index]
                if charset is not None and character not in charset:
                    open_spans[index] = (end, inf)
                    continue
                if costs[position] < cost:
                    start, cost = position, costs[position]
                open_spans[index] = (start, cost + bits)
                candidates.append(Segment("brute", start, end, (end - start) * bits))
            best = min(
                candidates, key=lambda segment: costs[segment.start] + segment.bits
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)
        best_path, segment = [], backpointers[-1]
        while segment:
            best_path.append(segment)
            segment = backpointers[segment.start]
        return best_path[::-1]

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits. Input is scored in 65,536-character chunks to bound memory."""
        chunks = (
            value[start : start + _CHUNK_SIZE]
            for start in range(0, len(value), _CHUNK_SIZE)
        )
        return sum(
            segment.bits + SEGMENT_BITS
            for chunk in chunks
            for segment in self.segments(chunk)
        )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, adding one bit per capital or leetspeak character, or one in total for all caps."""
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    raw = value[start:end]
                    variant_bits = (
                        1
                        if raw == word.upper()
                        else sum(a != b for a, b in zip(raw, word, strict=True))
                    )
                    yield Segment(
                        "word", start, end, log2(self._ranks[word]) + variant_bits
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield maximal runs in which a unit occurs at least twice, scored by unit cost and repeat count."""
        for period in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for start, end in _find_runs(
                [a == b for a, b in zip(value, value[period:], strict=False)]
            ):
                unit = value[start : start + period]
                if end - start >= period and (unit + unit).find(unit, 1) == period:
                    repeat_count = (end - start) / period + 1
                    yield Segment(
                        "repeat",
                        start,
                        end + period,
                        self.bits(unit) - SEGMENT_BITS + log2(repeat_count),
                    )
