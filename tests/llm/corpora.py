"""Builders for small synthetic text corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.tables import create_local_table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya zen mor dal kin".split()
_STOP_WORDS = "the of and to a in is it".split()


def words(num_words: int, seed: int) -> list[str]:
    """Generate random synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate synthetic text in sentences of up to nine words."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a DataFrame of documents from the texts. IDs default to sequential integers starting at 0."""
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return create_local_table(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )
