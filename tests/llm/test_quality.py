"""Tests for the quality classifier. Low-quality examples are deliberately corrupted texts."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.quality import Gaussian, fit_discriminant, score_quality
from hazeline.llm.text_statistics import STATISTICS, text_statistics
from hazeline.sources.tables import read_table, create_local_table
from tests.llm.corpora import make_documents, generate_text
from tests.support import collect_by_key, collect_records

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_text_statistics_match_hand_computed_values():
    line = "Go go, 7 cats!."
    empty_stats, stats, _ = text_statistics(pa.array(["", f"{line}\n\n{line}", line]))
    sizes = {"words": 8, "word_length": 18 / 8, "line_length": 16}
    ratios = dict.fromkeys(
        ("capitals", "digits", "stops", "commas", "symbols"), 2 / 32
    ) | {"spaces": 6 / 32}
    ratios |= {
        "short_words": 6 / 8,
        "repeated_words": 5 / 8,
        "doubled_words": 2 / 8,
        "repeated_triples": 2 / 8,
    }
    expected = {name: math.log1p(size) for name, size in sizes.items()} | {
        "repeated_lines": math.pi / 4
    }
    expected |= {name: math.asin(math.sqrt(ratio)) for name, ratio in ratios.items()}
    assert dict(zip(STATISTICS, stats, strict=True)) == pytest.approx(expected)
    assert not empty_stats.any()


def test_cached_cholesky_factor_gives_gaussian_log_density():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 4))
    covariance = np.cov(rng.normal(size=(4, 9)))
    distances = np.einsum(
        "ni,ij,nj->n", points - 1, np.linalg.inv(covariance), points - 1
    )
    expected = -(distances + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian(np.ones(4), np.linalg.cholesky(covariance)).log_density(
        points
    ) == pytest.approx(expected)


def test_separates_classes_that_differ_only_in_covariance(spark):
    rng = np.random.default_rng(0)
    high_variance, low_variance = (
        rng.normal(size=(2, 600, 3))
        @ rng.normal(size=(3, 3))
        * np.array([8, 1])[:, None, None]
    )
    rows = [
        (point.tolist(), label)
        for label, points in enumerate((high_variance, low_variance))
        for point in points[:400]
    ]
    model = fit_discriminant(
        create_local_table(
            spark, rows, {"statistics": "array<double>", "label": "int"}
        ),
        width=3,
    )
    positive_class = model.classes[1]
    assert positive_class.mean == pytest.approx(low_variance[:400].mean(axis=0))
    assert positive_class.factor @ positive_class.factor.T == pytest.approx(
        np.cov(low_variance[:400].T), rel=0.02
    )
    assert (
        np.mean(model.log_odds(low_variance[400:]) > 0)
        > 0.95
        < np.mean(model.log_odds(high_variance[400:]) < 0)
    )


def test_held_out_corrupted_texts_score_low(spark):
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:20] * 30,
    ]
    texts = [transforms[i % 6](generate_text(60 + i, i)) for i in range(360)]
    labels = create_local_table(
        spark, [(i, int(i % 6 < 3)) for i in range(360) if i % 5], LABELS_SCHEMA
    )
    scores = collect_by_key(
        score_quality(make_documents(spark, texts), labels), "doc_id", "score"
    )
    assert [scores[i] >= 0.3 for i in range(0, 360, 5)] == [
        i % 6 < 3 for i in range(0, 360, 5)
    ]


def test_handles_edge_case_rows(spark):
    clean_text = generate_text(50, 1)
    docs = make_documents(
        spark,
        [None, "", clean_text, clean_text, generate_text(200_000, 2), "#" * 50],
        [0, 1, 2, 2, None, 3],
    )
    docs = docs.withColumns(
        {"score": F.lit("x"), "statistics": F.lit("x"), "label": F.lit("x")}
    )
    labels = create_local_table(
        spark, [(0, None), (None, 0), (2, 1), (2, 1), (3, 0)], LABELS_SCHEMA
    )

    def collect_scores(train_labels) -> list[float]:
        return [
            row["score"]
            for row in collect_records(
                score_quality(docs, train_labels).orderBy("doc_id")
            )
        ]

    long_score, null_score, empty_score, clean_score, duplicate_score, junk_score = (
        collect_scores(labels)
    )
    assert (
        0 <= long_score <= 1
        and 0 <= null_score == empty_score <= 1
        and junk_score < 0.3 < clean_score == duplicate_score
    )
    assert collect_scores(labels.filter("quality = 0")) == pytest.approx([1 / 3] * 6)
    assert collect_scores(labels.limit(0)) == [0.5] * 6
    assert score_quality(docs.limit(0), labels).isEmpty()


def test_query_predicts_held_out_labels(spark, medium_dir):
    true_labels = collect_by_key(
        read_table(spark, medium_dir, "labels"), "doc_id", "quality"
    )
    result = collect_by_key(queries.quality_scores(spark, medium_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result.values())
    assert (
        np.mean(
            [
                result[doc_id]["predicted"] == label
                for doc_id, label in true_labels.items()
                if result[doc_id]["held_out"]
            ]
        )
        > 0.95
    )
