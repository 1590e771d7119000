"""Detect and redact credentials in a single pass over the texts, without a shuffle.

Three base patterns match long assigned values, access keys and hexadecimal strings. They miss short passwords,
passwords with punctuation, and those in URLs, options and headers, so every value in such a credential context is
scored by :mod:`hazeline.llm.guess_cost`. Values with a high guess cost are treated as secrets and the rest as
placeholders or prose. Short passwords have a low cost even when random, so the threshold scales with length when the
context unambiguously indicates a password.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import column, apply_text_kernel, expand_struct
from hazeline.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
MIN_BITS = 40.0

# Random digits, the weakest random passwords, cost 3.3 bits each. Dictionary words and repeats cost far less.
_BITS_PER_CHARACTER = 3.0

# Base kind -> (pattern whose last group captures the secret, minimum length of that group).
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

_PASSWORD_NAME = r"pass(?:word|wd|phrase|code)|pwd"
_SECRET_NAME = rf"(?:{_PASSWORD_NAME}|secret|token|credentials?|(?:api|access|private|secret)[-_ ]?key)"
_SECRET_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<${][^\s"']*[^\s"'.,;)]))"""
# Context preceding a secret value: an assignment, a command-line option, prose, or an authorisation header.
_SECRET_PREFIX = rf"""(?:{_SECRET_NAME}["']? *+(?::=|=>|[:=]) *+|--{_SECRET_NAME} ++|password is ++|authorization: *+(?:bearer|basic) ++)"""
_URL_PASSWORD = r"://[^\s/:@]++:([^\s/@]++)@"
_CONTEXT_PATTERN = re.compile(
    f"{_SECRET_PREFIX}{_SECRET_VALUE}|{_URL_PASSWORD}", re.ASCII | re.IGNORECASE
)
_PASSWORD_PREFIX = re.compile(rf"://|(?:--)?(?:{_PASSWORD_NAME})")
# Password placeholders: a variable, a template field, or a run of asterisks.
_PLACEHOLDER = re.compile(
    r"\$?\{.*\}|\$[A-Z_]+|<.*>|\[.*\]|%(?:\(\w+\))?s|%[A-Z_]+%|\*+"
)
_NEXT_WORD = re.compile(r",? +[^\W\d_]")
# Every text with a detectable secret matches this pattern. Most texts do not and can be skipped.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME}|authorization:)|AKIA|[0-9a-f]{{16}}|://[^ /:@]+:"
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_bits": pa.float64(),
        "match_start": pa.int32(),
    }
)

Span = tuple[str, int, int, float | None, int]


def _is_password(match: re.Match) -> bool:
    """Return whether the matched value is unambiguously a password, rather than a placeholder or prose."""
    value = match[match.lastindex]
    prefix = match.string[match.start() : match.start(match.lastindex)].rstrip().lower()
    if not _PASSWORD_PREFIX.match(prefix) or _PLACEHOLDER.fullmatch(value):
        return False
    if prefix.startswith("://") or prefix.endswith(("=", "=>", '"', "'")):
        return True
    letters = value.rstrip("!?:").replace("-", "")
    is_word = letters.isalpha() and (letters[1:].islower() or letters.isupper())
    return not (
        is_word
        and (prefix == "password is" or _NEXT_WORD.match(match.string, match.end()))
    )


def _find_spans(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[Span]:
    spans = [
        (
            kind,
            *match.span(pattern.groups),
            estimator.bits(match[2]) if kind == "assign" else None,
            match.start(),
        )
        for kind, (pattern, min_length) in _BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    assign_spans = {(start, end) for kind, start, end, *_ in spans if kind == "assign"}
    for match in _CONTEXT_PATTERN.finditer(text):
        span, value = match.span(match.lastindex), match[match.lastindex]
        threshold = (
            min(min_bits, _BITS_PER_CHARACTER * len(value))
            if _is_password(match)
            else min_bits
        )
        if span not in assign_spans and (bits := estimator.bits(value)) >= threshold:
            spans.append(("credential", *span, bits, span[0]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_texts(
    texts: pa.Array, estimator: GuessCostEstimator, min_bits: float
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(index, text, spans)`` for each text that contains secrets."""
    for index in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[index].as_py()
        if spans := _find_spans(text, estimator, min_bits):
            yield index, text, spans


def _redact(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Scan each full text and add ``secrets``: spans of ``(kind, start, end, guess_bits)``, sorted by start and kind.

    Offsets are in code points and ends are exclusive. A span covers the value, not the variable name. Spans of
    different kinds may overlap. ``credential`` spans are additional values with a guess cost of at least ``min_bits``,
    plus passwords in URLs, options and assignments with at least three bits per character. ``guess_bits`` is set for
    ``credential`` and ``assign`` spans. ``words`` is the attacker's dictionary, most likely word first. Each span also
    has a ``match_start``: the start of the name for ``assign`` spans, and ``start`` for the other kinds.

    Null and empty texts have no spans. Rows are scanned independently, so duplicates are preserved and empty input
    returns no rows. An existing ``secrets`` column is replaced; all other columns pass through.
    """
    estimator = GuessCostEstimator(words)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_index = {
            index: spans for index, _, spans in _scan_texts(texts, estimator, min_bits)
        }
        return pa.array(
            [spans_by_index.get(index, []) for index in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    secrets = apply_text_kernel(scan_batch, pa.list_(_SPAN_TYPE), text_column)
    return expand_struct(docs, F.struct(secrets.alias("secrets")), ["secrets"])


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    mask: str = "[SECRET]",
    min_bits: float = MIN_BITS,
    words: Sequence[str] = COMMON_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``mask``, merging overlapping spans.

    For redacted texts, ``length_column`` is updated to the new length in code points. Texts without secrets
    (including nulls) and all other columns are unchanged.
    """
    estimator = GuessCostEstimator(words)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_index = {
            i: _redact(text, spans, mask)
            for i, text, spans in _scan_texts(texts, estimator, min_bits)
        }
        return pa.array(
            [redacted_by_index.get(i) for i in range(len(texts))], pa.string()
        )

    redacted = apply_text_kernel(redact_batch, pa.string(), text_column)
    updates = {text_column: redacted} | (
        {length_column: F.length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, column(name)) for name, value in updates.items()}
    )


def to_full_match_spans(spans: Column) -> Column:
    """Extend each ``assign`` span to include the variable name, and sort all spans by the new start and kind."""
    kinds = F.array(*map(F.lit, KINDS))

    def extend_span(span: Column) -> Column:
        kind_rank = F.array_position(kinds, span.kind).alias("kind_no")
        return F.struct(
            span.match_start.alias("start"),
            kind_rank,
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    return F.sort_array(F.transform(spans, extend_span))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
