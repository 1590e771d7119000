"""Convert chat logs to training text using only DataFrame operations.

Services often log the full conversation after every turn. Training on all those snapshots would repeat early
turns many times, so only maximal conversations are rendered: those that are not a prefix of a longer one.

Conversations are processed in parts of bounded size, and only per-part summaries are combined across parts. As a
result, no task holds an unbounded conversation, and text is shuffled only once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.sources.tables import stage_table

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "range"]
# A prefix is identified by its length and two independent 64-bit hashes.
_HASH_COLUMNS = ["low_hash", "high_hash"]
_PREFIX_KEYS = ["length", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role + role + before_text + text + after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def _hash_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``digest`` of each turn's role and text, and a ``range`` bucket based on its turn number."""
    cleaned_df = (
        turns_df.select("conv_id", "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
        .fillna({"turn": -1, "text": ""})
    )
    # The length prefix makes the role/text boundary unambiguous and distinguishes a null role from an empty one.
    content = F.concat_ws(":", F.coalesce(F.length("role"), F.lit(-1)), "role", "text")
    return cleaned_df.withColumns(
        {
            "range": F.expr(f"turn div {turns_per_part}"),
            "digest": F.unhex(F.sha1(content)),
        }
    )


def _find_skewed_ranges(digests_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the ranges that need multiple ``slices`` because too many distinct turns share turn numbers."""
    slice_counts_df = digests_df.groupBy(_PART_KEYS).agg(
        F.ceil(F.count("*") / turns_per_part).alias("slices")
    )
    return stage_table(slice_counts_df.filter("slices > 1"))


def _group_turns_into_parts(
    turns_df: DataFrame, skewed_ranges_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Collect each part's distinct ``turns`` into a sorted array. Skewed ranges are split further, preserving order."""
    hash_fraction = (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint") / 2**32
    )
    slice_key = F.when(
        F.col("slices").isNotNull(),
        F.array("range", "turn", F.floor(hash_fraction * F.col("slices"))),
    )
    turns_df = turns_df.join(skewed_ranges_df, _PART_KEYS, "left").withColumn(
        "range", F.coalesce(slice_key, F.array("range"))
    )
    return turns_df.groupBy(_PART_KEYS).agg(
        F.sort_array(F.collect_set(F.struct("turn", "digest", *extra_columns))).alias(
            "turns"
        )
    )


def _compute_part_offsets(
    digests_df: DataFrame, skewed_ranges_df: DataFrame
) -> DataFrame:
    """Return each part's turn digests, index and turn offset, along with its conversation's total turn count."""
    parts_df = stage_table(
        _group_turns_into_parts(digests_df, skewed_ranges_df).select(
            *_PART_KEYS, F.col("turns.digest").alias("digests")
        )
    )
    conversation_window = Window.partitionBy("conv_id")
    running_window = conversation_window.orderBy("range")
    offsets_df = parts_df.select(*_PART_KEYS, F.size("digests").alias("size")).select(
        *_PART_KEYS,
        (F.row_number().over(running_window) - 1).alias("part"),
        (F.sum("size").over(running_window) - F.col("size")).alias("before"),
        F.sum("size").over(conversation_window).alias("n_turns"),
    )
    return stage_table(parts_df.join(offsets_df, _PART_KEYS))


def _compute_prefix_hashes(parts_df: DataFrame) -> DataFrame:
    """Compute rolling hashes of every conversation prefix as the cumulative XOR of its (position, turn) hashes."""
    turns_df = parts_df.select(
        *_PART_KEYS,
        "before",
        "n_turns",
        F.posexplode("digests").alias("place", "digest"),
    )
    turns_df = turns_df.withColumn("length", F.col("before") + F.col("place") + 1)
    turns_df = turns_df.withColumns(
        {name: F.xxhash64(F.lit(name), "length", "digest") for name in _HASH_COLUMNS}
    )

    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_hashes_df = turns_df.groupBy(_PART_KEYS).agg(
        *(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS)
    )
    carry_hashes = (
        F.coalesce(F.bit_xor(name).over(preceding_window), F.lit(0)).alias(name)
        for name in _HASH_COLUMNS
    )
    carry_df = part_hashes_df.select(
        *_PART_KEYS, F.struct(*carry_hashes).alias("carry")
    )

    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("length")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hashes = (
        F.bit_xor(name)
        .over(running_window)
        .bitwiseXOR(F.col("carry")[name])
        .alias(name)
        for name in _HASH_COLUMNS
    )
    is_last_turn = (F.col("length") == F.col("n_turns")).alias("whole")
    return stage_table(
        turns_df.join(carry_df, _PART_KEYS).select(
            "conv_id", is_last_turn, "length", *rolling_hashes
        )
    )


def _find_maximal_conversations(parts_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``copies`` for each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join are deduplicated first, so a common prefix does not become a hot key.
    """
    prefixes_df = _compute_prefix_hashes(parts_df)
    conversations_df = (
        prefixes_df.filter("whole")
        .groupBy(_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    )
    proper_prefixes_df = prefixes_df.filter("NOT whole").select(_PREFIX_KEYS).distinct()
    return conversations_df.join(proper_prefixes_df, _PREFIX_KEYS, "left_anti").select(
        "conv_id", "copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    """Build ``text`` and ``trained_spans``, the code point ranges of each trained turn's text and end marker."""

    def render_header(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(template.missing_role))
        return F.concat(F.lit(template.before_role), role, F.lit(template.before_text))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(render_header(turn))
        end = start + F.length(turn.text) + len(template.after_text)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    rendered_turns = F.transform(
        turns,
        lambda turn: F.concat(
            render_header(turn), turn.text, F.lit(template.after_text)
        ),
    )
    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return [
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate(turns, initial_acc, add_span).spans.alias("trained_spans"),
    ]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``(conv_id, turn, role, text)``, keeping the smallest id among duplicates.

    The output columns are ``conv_id``, ``part``, ``n_turns`` (conversation length), ``copies`` (number of identical
    conversations), ``text`` and ``trained_spans``. Each conversation produces one row, unless it has more than
    ``turns_per_part`` turns or its turn numbers cross a multiple of that value. It is then split into parts, numbered
    from 0, that concatenate to the full conversation.

    Conversations are compared by role and full text in ``turn`` order; the turn numbers themselves are ignored.
    Null text is treated as empty, a null role is rendered as ``template.missing_role``, and a null turn number is
    treated as -1. Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered
    deterministically by content. Rows with a null ``conv_id`` are dropped. Empty input gives empty output, and other
    columns are ignored.
    """
    hashed_df = _hash_turns(turns_df, turns_per_part)
    digests_df = stage_table(hashed_df.drop("role", "text").distinct())
    skewed_ranges_df = _find_skewed_ranges(digests_df, turns_per_part)
    parts_df = _compute_part_offsets(digests_df, skewed_ranges_df)
    maximal_parts_df = parts_df.drop("digests").join(
        _find_maximal_conversations(parts_df), "conv_id"
    )
    part_turns_df = _group_turns_into_parts(
        hashed_df, skewed_ranges_df, "role", "text"
    ).join(maximal_parts_df, _PART_KEYS)
    return part_turns_df.select(
        "conv_id", "part", "n_turns", "copies", *_render_turns(F.col("turns"), template)
    )
