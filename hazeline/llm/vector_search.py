"""Exact top-k search by inner product.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors don't cause skew. Each shard is
indexed as an M-tree, stored as a table of pages. Each query block searches every tree, and Spark merges the per-shard
top-k results.
"""

from dataclasses import dataclass, fields
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm import mtree
from hazeline.llm.frames import column
from hazeline.session import get_shuffle_partitions
from hazeline.sources.tables import stage_table

_NUMBERS = pa.list_(pa.float64())
_INTEGERS = pa.list_(pa.int64())
_PAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "page": pa.int64(),
        "ids": _INTEGERS,
        "points": _NUMBERS,
        "parent_distances": _NUMBERS,
        "radii": _NUMBERS,
        "children": _INTEGERS,
    }
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: the staged pages of all trees and the number of shards."""

    pages: DataFrame
    shards: int


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<double>")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.toDF("id", "vector").where(F.col("id").isNotNull() & is_finite)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (by default, the length of the longest vector)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _serialize_pages(shard: int, pages: list[mtree.Page]) -> pa.Table:
    columns = {
        field.name: [getattr(page, field.name).ravel() for page in pages]
        for field in fields(mtree.Page)
    }
    return pa.table(
        {"shard": [shard] * len(pages), "page": range(len(pages)), **columns},
        _PAGES_SCHEMA,
    )


def _deserialize_pages(table: pa.Table) -> list[mtree.Page]:
    table = table.sort_by("page")
    rows = zip(
        *(table[field.name].to_numpy() for field in fields(mtree.Page)), strict=True
    )
    return [
        mtree.Page(ids, points.reshape(len(ids), -1), *rest)
        for ids, points, *rest in rows
    ]


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    page_entries: int = 128,
) -> VectorIndex:
    """Index every row, except those with a null id or vector or with a null, NaN or infinite component.

    Each task holds a few copies of a shard as doubles, so lower ``shard_rows`` for thousands of dimensions.
    """
    if page_entries < 2:
        raise ValueError("A page must have room for two entries.")
    num_shards = max(1, ceil(vectors.count() / shard_rows))

    def build_tree(key, shard):
        pages = mtree.build(
            shard["id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        return _serialize_pages(key[0].as_py(), pages)

    sharded = _filter_valid_vectors(vectors, id_column, vector_column).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    grouped = sharded.repartition(
        get_shuffle_partitions(vectors.sparkSession), "shard"
    ).groupBy("shard")
    return VectorIndex(
        stage_table(grouped.applyInArrow(build_tree, from_arrow_schema(_PAGES_SCHEMA))),
        num_shards,
    )


def top_inner_products(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top vectors per query.

    Ties go to the smaller id. Scores are doubles, which are exact for integer vectors up to 2**53. Shorter vectors
    are zero-padded. Queries that :func:`build_index` would filter out are skipped, and an empty index returns no rows.
    Duplicate indexed vectors match once per row, while duplicate queries are deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_vectors = stage_table(
        _filter_valid_vectors(queries, id_column, vector_column).distinct()
    )
    num_blocks = max(1, ceil(query_vectors.count() / block_rows))

    def search_tree(page_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (page_table.num_rows and query_block.num_rows):
            return _HITS_SCHEMA.empty_table()
        pages = _deserialize_pages(page_table)
        query_ids = query_block["id"].to_numpy()
        vectors = _to_matrix(query_block["vector"], pages[0].points.shape[1] - 1)
        result = mtree.BestFirstSearch(
            pages, vectors, k, query_ids if skip_own_id else None
        )
        hit_idx = np.nonzero(result.scores > -np.inf)
        return pa.table(
            [query_ids[hit_idx[0]], result.ids[hit_idx], result.scores[hit_idx]],
            schema=_HITS_SCHEMA,
        )

    trees = index.pages.withColumn("block", _explode_partition_ids(num_blocks))
    query_vectors = query_vectors.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(index.shards))
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    keys = ("shard", "block")
    trees, query_vectors = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (trees, query_vectors)
    )
    hits = trees.cogroup(query_vectors).applyInArrow(
        search_tree, from_arrow_schema(_HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
