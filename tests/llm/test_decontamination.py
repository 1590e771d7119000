"""Tests for benchmark decontamination. Benchmark items and documents are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.cgk import WindowHashes, find_closest_passage
from hazeline.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from hazeline.sources.tables import read_table, create_local_table
from tests.llm.corpora import make_documents, generate_text, words
from tests.support import assert_same_rows, collect_by_key, collect_records


def make_benchmark(spark, texts):
    return create_local_table(
        spark, list(enumerate(texts)), {"item_id": "bigint", "text": "string"}
    )


def reference_edit_distance(
    pattern: list[str], text: list[str], anywhere: bool = True
) -> int:
    """Compute edit distance by full dynamic programming, to the closest passage if `anywhere`, else the whole text."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(item: list[str], edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(item)
    for position in sorted(rng.sample(range(len(item)), edits), reverse=True):
        edited[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", item[position]]]
        )
    return edited


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from("abc"), min_size=1, max_size=size) for size in (70, 90)]
)
def test_closest_passage_matches_reference_edit_distance(pattern, text):
    edits = reference_edit_distance(pattern, text)
    assert find_closest_passage(pattern, text, edits - 1) is None
    actual, start, end = find_closest_passage(pattern, text, edits)
    assert (
        actual
        == edits
        == reference_edit_distance(pattern, text[start:end], anywhere=False)
    )


def test_cgk_walk_preserves_window_symbol_order():
    symbols = np.random.default_rng(0).integers(1, 1 << 63, 40).astype(np.uint64)
    embedded = WindowHashes.draw(12, range(8), seed=1).embed(
        symbols, np.array([5]), len(symbols)
    )
    for walk in embedded[:, :, 0].T.tolist():
        visited = list(dict.fromkeys(walk))
        assert visited == [*symbols[5:17].tolist(), 0][: len(visited)]


def test_higher_recall_and_more_edits_require_more_walks():
    walk_counts = [
        len(WindowHashes.for_recall(40, *target, seed=1).coins)
        for target in ((0, 0.99), (8, 0.9), (8, 0.999))
    ]
    assert walk_counts[0] < walk_counts[1] < walk_counts[2]


def test_meets_target_recall_at_edit_limit_without_false_positives(spark):
    items = [words(size, size) for size in (10, 17, 30, 45, 64, 150)]
    doc_words = {}
    for i in range(420):
        item = items[i % len(items)]
        edits = len(item) // 5 + (3 if i % 7 == 0 else 0)
        doc_words[i] = (
            words(i % 30, 1000 + i)
            + apply_random_edits(item, edits, i)
            + words(i % 4 * 8, 2000 + i)
        )
    docs = make_documents(spark, [" ".join(text) for text in doc_words.values()])
    actual = collect_by_key(
        find_contamination(docs, make_benchmark(spark, map(" ".join, items))),
        "doc_id",
        "item_id",
        "edits",
    )

    closest = {
        i: (i % len(items), reference_edit_distance(items[i % len(items)], text))
        for i, text in doc_words.items()
    }
    expected = {
        i: (item_id, edits)
        for i, (item_id, edits) in closest.items()
        if edits <= len(items[item_id]) // 5
    }
    assert len(expected) < len(doc_words)
    assert actual.items() <= expected.items()
    assert len(actual) >= MatchSettings.recall * len(expected)


def test_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    item = "Où est la gare, demanda le voyageur à son ami?"
    passage = "OÙ  est la “gare” —\ndemanda le voyageur à son ami"
    chinese = "今天的天气很好我们一起去公园"
    docs = make_documents(spark, [f"😀😀 {passage}! {item}", f"他说{chinese}吧"])
    actual = collect_by_key(
        find_contamination(docs, make_benchmark(spark, [item, chinese])),
        "doc_id",
        "edits",
        "start",
        "end",
    )
    assert actual == {0: (0, 3, 3 + len(passage)), 1: (0, 2, 2 + len(chinese))}


def test_matches_do_not_cross_document_boundaries(spark):
    item = words(40, 1)
    docs = make_documents(spark, [" ".join(item[:20]), " ".join(item[20:])]).coalesce(1)
    assert find_contamination(docs, make_benchmark(spark, [" ".join(item)])).isEmpty()


@pytest.mark.parametrize("changed", [{"block_bytes": 600}, {"edit_share": 0.4}])
def test_finds_same_matches_with_benchmark_blocks_or_without_window_prefilter(
    spark, changed
):
    items = [generate_text(20, seed) for seed in range(10)]
    docs = make_documents(
        spark,
        [f"{generate_text(30, 50 + i)} {item}" for i, item in enumerate([*items, ""])],
    )
    matches = find_contamination(
        docs, make_benchmark(spark, items), MatchSettings(**changed)
    )
    assert collect_by_key(matches, "doc_id", "item_id", "edits") == {
        i: (i, 0) for i in range(10)
    }
    assert list(
        collect_by_key(
            drop_contaminated(
                docs, make_benchmark(spark, items), MatchSettings(**changed)
            ),
            "doc_id",
        )
    ) == [10]


def test_short_items_require_exact_word_match(spark):
    items = [
        " ".join(f"w{size}x{position}" for position in range(size))
        for size in range(1, 8)
    ]
    contaminated_texts = [
        *items,
        *(
            f"{generate_text(20, i)} {item.upper()}! {item}"
            for i, item in enumerate(items)
        ),
    ]
    split_item = items[-1].split(" ", 1)
    docs = make_documents(
        spark,
        [
            *contaminated_texts,
            *split_item,
            *(item.replace("x0", "y0") for item in items),
        ],
    ).coalesce(1)
    benchmark = make_benchmark(spark, [*items, generate_text(25, 99)])
    starts = [0] * 7 + [len(generate_text(20, i)) + 1 for i in range(7)]
    actual = collect_by_key(
        find_contamination(docs, benchmark),
        "doc_id",
        "item_id",
        "edits",
        "start",
        "end",
    )
    assert actual == {
        i: (i % 7, 0, start, start + len(items[i % 7]))
        for i, start in enumerate(starts)
    }
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        docs.filter(F.col("doc_id") >= len(contaminated_texts)),
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(25, 1)
    texts = [None, "", "Yes.", f"{generate_text(200_000, 2)} {item}", item, item, item]
    docs = make_documents(spark, texts, [0, 1, 2, 3, 4, 4, None]).withColumns(
        {"item_id": F.lit("x"), "edits": F.lit(9)}
    )
    benchmark = make_benchmark(spark, [item, None, "", "Yes."])
    matches = collect_records(find_contamination(docs, benchmark.union(benchmark)))
    assert sorted(str(row["doc_id"]) for row in matches) == ["2", "3", "4", "4", "None"]
    assert_same_rows(drop_contaminated(docs, benchmark), docs.filter("doc_id < 2"))
    assert find_contamination(docs, make_benchmark(spark, [])).isEmpty()
    assert find_contamination(make_documents(spark, []), benchmark).isEmpty()


def test_query_finds_all_exact_matches_and_respects_edit_limit(spark, medium_dir):
    texts = collect_by_key(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    items = collect_by_key(
        read_table(spark, medium_dir, "benchmark"), "item_id", "text"
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = collect_records(queries.benchmark_copies(spark, medium_dir))
    assert (
        set()
        < exact_matches
        <= {(row["doc_id"], row["item_id"]) for row in matches if row["edits"] == 0}
    )
    assert all(5 * row["edits"] <= row["item_words"] for row in matches)
