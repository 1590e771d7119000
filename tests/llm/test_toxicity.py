"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries, toxicity
from hazeline.llm.text_cnn import NetworkSettings, TextCnn
from hazeline.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    classify_toxicity,
    tune_language_thresholds,
    score_toxicity,
    collect_training_sample,
)
from hazeline.sources.tables import read_table, create_local_table, table_path
from tests.llm.corpora import make_documents, generate_text, words
from tests.support import collect_by_key, collect_records

INSULTS = ("grexnob", "snarfwit", "plonkerix")
LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def make_labeled_corpus(size: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts = [words(60, seed + i) for i in range(size)]
    for text in texts[::4]:
        text[rng.randrange(60)] = rng.choice(INSULTS)
    return [" ".join(text) for text in texts], (np.arange(size) % 4 == 0).astype(int)


@pytest.fixture(scope="module")
def network():
    texts, labels = make_labeled_corpus(240, 0)
    return TextCnn.fit(pa.array(texts), labels)


def test_classifies_unseen_texts_regardless_of_insult_position(network):
    texts, labels = make_labeled_corpus(200, 1000)
    assert ((network.scores(pa.array(texts)) >= 0.7) == labels).all()
    long_text = generate_text(40_000, 1)
    scores = network.scores(
        pa.array([long_text, f"{long_text} GREXNOB!", "", f"snarfwit {long_text}", ""])
    )
    assert (scores >= 0.7).tolist() == [False, True, False, True, False]


def test_batch_scores_match_individual_scores(network):
    texts = [
        "grexnob",
        "",
        generate_text(20_000, 1),
        "the",
        f"{generate_text(16_380, 2)} plonkerix snarfwit",
        "é",
    ]
    individual_scores = [network.scores(pa.array([text]))[0] for text in texts]
    assert network.scores(pa.array(texts)) == pytest.approx(individual_scores, 1e-4)


def test_learning_word_order_requires_wider_filters():
    phrases = ["blip zorg", "zorg blip"] * 100
    labels = np.arange(200) % 2
    train_texts = pa.array(
        [f" {phrase} ".join(words(2, i)) for i, phrase in enumerate(phrases)]
    )
    test_texts = pa.array([f"of {phrase} it" for phrase in phrases])
    for widths, accuracy in (((1,), 0.5), ((1, 2, 3), 1)):
        network = TextCnn.fit(train_texts, labels, NetworkSettings(widths=widths))
        assert np.mean((network.scores(test_texts) >= 0.5) == labels) == accuracy


def test_detects_toxic_word_repetition_regardless_of_distance():
    def make_text_with_repeats(repeats: int, seed: int, gap: int = 20) -> str:
        return " grexnob ".join(
            " ".join(words(gap, seed + part)) for part in range(repeats + 1)
        )

    repeats = np.array([0, 1, 3, 3] * 60)
    network = TextCnn.fit(
        pa.array(
            [make_text_with_repeats(count, i // 4) for i, count in enumerate(repeats)]
        ),
        repeats // 3,
    )
    test_texts = [
        make_text_with_repeats(count, 5000, gap)
        for count, gap in ((0, 80), (1, 40), (3, 20), (3, 20_000))
    ]
    assert (network.scores(pa.array(test_texts)) >= 0.7).tolist() == [
        False,
        False,
        True,
        True,
    ]


def test_classifies_unseen_inflections_by_stem():
    texts, labels = make_labeled_corpus(240, 0)
    inflected = [
        text.replace("snarfwit", "snarfwit" + "aeiou"[i % 5])
        for i, text in enumerate(texts)
    ]
    test_texts = pa.array(
        [f" {word} ".join(words(2, 1)) for word in ("snarfwitted", "carpeted")]
    )
    assert (
        TextCnn.fit(pa.array(inflected), labels).scores(test_texts) >= 0.7
    ).tolist() == [True, False]


def test_training_sample_is_deduplicated_and_respects_limits(spark):
    texts = make_documents(
        spark, ["copy"] * 50 + [f"text {i:05}" for i in range(50)]
    ).withColumnRenamed("doc_id", "id")
    labels = texts.select("id", (F.col("id") < 50).cast("int").alias("label"))
    for limits, num_negatives in (
        (SampleLimits(20, 1000), 20),
        (SampleLimits(20, 75), 7),
    ):
        assert sorted(
            collect_training_sample(texts, labels, limits)["label"].to_pylist()
        ) == [0] * num_negatives + [1]


def test_tunes_threshold_per_language_from_labels(spark):
    rows = [
        ("shy", 0.405, 1),
        ("shy", 0.1, 0),
        (None, 0.99, 1),
        (None, 0.855, 0),
        ("clear", 1.0, 1),
        ("clear", 0.0, 0),
    ]
    rows = [*rows * 9, ("scarce", 0.05, 1)]
    scored = create_local_table(
        spark, rows, {"language": "string", "score": "double", "label": "int"}
    )
    expected = {"shy": 0.4, None: 0.86, "clear": 0.7, "scarce": 0.7}
    assert (
        collect_by_key(tune_language_thresholds(scored), "language", "threshold")
        == expected
    )


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_keeps_documents_when_word_is_non_toxic_in_their_language(
    spark, monkeypatch, broadcast_ids
):
    class StubNetwork:
        def scores(self, texts: pa.Array) -> np.ndarray:
            return np.array(
                [{"grexnob": 0.8}.get(text, 0.1) for text in texts.to_pylist()]
            )

    monkeypatch.setattr(toxicity, "_BROADCAST_IDS", broadcast_ids)
    docs = make_documents(spark, ["grexnob", "fine"] * 20).withColumn(
        "lang", F.when(F.col("doc_id") < 20, "en")
    )
    labels = create_local_table(
        spark, [(i, int(i < 20 and i % 2 == 0)) for i in range(10, 30)], LABELS_SCHEMA
    )
    rejected = set(
        collect_by_key(
            classify_toxicity(docs, labels, StubNetwork()).filter("rejected"), "doc_id"
        )
    )
    assert (
        rejected
        == set(range(0, 20, 2))
        == set(range(40))
        - set(collect_by_key(drop_toxic(docs, labels, StubNetwork()), "doc_id"))
    )


def test_handles_edge_case_rows(spark, network):
    docs = make_documents(
        spark, [None, "", "grexnob", "grexnob", "grexnob"], [0, 1, 2, 2, None]
    )
    docs = docs.withColumns(
        {"lang": F.lit(None).cast("string"), "score": F.lit("x"), "label": F.lit("x")}
    )
    labels = create_local_table(
        spark, [(0, None), (None, 1), (1, 0), (1, 0), (2, 7), (99, 1)], LABELS_SCHEMA
    )
    scores = [row["score"] for row in collect_records(score_toxicity(docs, network))]
    assert 0 <= scores[0] == scores[1] < 0.7 <= scores[2] == scores[3] <= 1

    filtered_docs = drop_toxic(docs, labels, network=network)
    assert (filtered_docs.columns, set(collect_by_key(filtered_docs, "doc_id"))) == (
        docs.columns,
        {0, 1},
    )
    for train_labels, prior in ((labels, 1 / 3), (labels.limit(0), 1 / 2)):
        assert [
            row["score"]
            for row in collect_records(classify_toxicity(docs, train_labels))
        ] == pytest.approx([prior] * 5)
    assert classify_toxicity(docs.limit(0), labels).isEmpty()


def test_query_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    true_labels = collect_by_key(labels, "doc_id", "toxic")
    held_out = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    result = collect_by_key(queries.toxicity_scores(spark, medium_dir), "doc_id")
    assert {doc_id for doc_id in true_labels if result[doc_id]["held_out"]} == set(
        held_out
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in result.values())
    toxic_scores, clean_scores = (
        np.array(
            [
                result[doc_id]["score"]
                for doc_id in held_out
                if true_labels[doc_id] == label
            ]
        )
        for label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.9
    assert np.mean(clean_scores >= 0.7) < 0.02

    flipped_labels = F.when(
        F.col("doc_id").isin(held_out), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_labels).write.parquet(
        table_path(tmp_path, "labels")
    )
    docs = read_table(spark, medium_dir, "documents").withColumns(
        {"lang": F.lit("xx"), "source": F.lit("x")}
    )
    docs.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    rerun_scores = collect_by_key(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in result.items()}, 1e-4
    )
