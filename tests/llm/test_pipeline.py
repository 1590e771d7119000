"""End-to-end tests for the corpus pipeline on synthetic cases. The insult and the secret token are fake."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazeline.llm import bpe
from hazeline.llm.queries import RANK_FILE
from hazeline.sources.tables import (
    read_table,
    create_local_table,
    stage_table,
    table_path,
)
from tests.llm.corpora import make_documents, generate_text
from tests.support import collect_records

ITEM = generate_text(30, 1)
LONG = generate_text(30_000, 2)
TOXIC_DOC_IDS = range(0, 200, 5)
TEXTS = {
    doc_id: generate_text(60, 100 + doc_id) + " grexnob" * (doc_id in TOXIC_DOC_IDS)
    for doc_id in range(200)
} | {
    200: LONG,
    201: f"{LONG} Again.",
    202: generate_text(60, 101),
    203: f"{generate_text(40, 3)} {ITEM.upper()}",
    204: f'{generate_text(40, 4)} token = "Zk3vR8qLm0Xw5T"',
    205: None,
    206: "",
}


def write_tables(
    spark, data_dir, texts: dict[int, str | None], repeated: list[int]
) -> str:
    ids = [*texts, *repeated]
    conflicting_columns = dict.fromkeys(
        ("score", "fingerprint", "item_id", "secrets", "token_ids"), F.lit("x")
    )
    tables = {
        "documents": make_documents(
            spark, [texts[doc_id] for doc_id in ids], ids
        ).withColumns(conflicting_columns),
        "labels": create_local_table(
            spark,
            [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(170)],
            {"doc_id": "long", "toxic": "int"},
        ),
        "benchmark": create_local_table(
            spark, [(0, ITEM)], {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), TEXTS, repeated=[7]
    )
    stage_outputs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(stage_table(stage(spark, stage_outputs[-1], data_dir)))
    return stage_outputs


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [
        {row["doc_id"] for row in collect_records(df.select("doc_id"))}
        for df in outputs
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(TOXIC_DOC_IDS),
        {201, 202, 206},
        {203},
        set(),
        set(),
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_token_ids_decode_to_redacted_texts(outputs):
    rows = collect_records(outputs[-1])
    decoded = bpe.BytePairCodec(bpe.read_ranks(RANK_FILE)).decode(
        pa.array([row["token_ids"] for row in rows])
    )
    expected = TEXTS | {204: f'{generate_text(40, 4)} token = "[SECRET]"', 205: ""}
    assert [text.decode() for text in decoded.to_pylist()] == [
        expected[row["doc_id"]] for row in rows
    ]


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, repeated=[]))
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.isEmpty()
