"""Near-duplicate clustering with SimHash (Charikar, 2002), without missing matches or materialising document pairs.

1. Compute a 64-bit fingerprint for each text in one pass. Each distinct fingerprint becomes a node.
2. Assign nodes to buckets so that any two within the distance threshold share one. Split oversized buckets into slices.
3. Within each slice, prune pairs by pivot distance and verify the remaining candidates (:mod:`hazeline.llm.pivots`).
   Merge the resulting spanning edges into connected components.
4. An oversized bucket is usually dominated by one cluster, which is already connected at this point. Compare only the
   remaining nodes against all of the bucket's slices in the same way, and merge those edges into the components.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.components import (
    find_connected_components,
    update_connected_components,
)
from hazeline.llm.frames import column, apply_text_kernel, exclude_ids
from hazeline.llm.pivots import find_spanning_edges
from hazeline.session import get_shuffle_partitions
from hazeline.sources.tables import stage_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
# A chunk of text that ends on a word boundary and has few enough shingles for the per-bit counts to fit in uint16.
_SEGMENT = re.compile(rb"(?s).{1,65536}\S*")
_EXPECTED_COLLISIONS = 16


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one segment at a time, carrying trailing words over to the next segment."""
    words, is_short = [], True
    for segment in _SEGMENT.finditer(text):
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + segment[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(words[shift:] for shift in range(shingle_words)), strict=False),
        )
    if words and is_short:
        yield [b" ".join(words)]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint``, the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return docs.select(
        column(id_column).alias("id"),
        apply_text_kernel(hash_batch, pa.int64(), text_column).alias("fingerprint"),
    )


def bucket_masks(max_distance: int, n_nodes: int) -> list[int]:
    """Return masks such that any pair within ``max_distance`` agrees on at least one (Manku, Jain and Das Sarma, 2007).

    The bits are split into ``max_distance + k`` blocks, and each mask selects ``k`` of them. Larger inputs use more
    and wider masks to limit random collisions. This affects bucket assignment, but not which pairs are found.
    """
    valid_k_values = (
        k
        for k in count(2)
        if n_nodes <= _EXPECTED_COLLISIONS << 64 * k // (max_distance + k)
    )
    n_blocks = max_distance + (k := next(valid_k_values))
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return (
        np.array([sum(selected) for selected in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return one ``(fingerprint, bucket)`` row per node and mask."""
    masks = bucket_masks(max_distance, nodes.count())
    mask = F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    return nodes.select("fingerprint", mask).select("fingerprint", bucket)


def _slice_index(slice_count_column: str) -> Column:
    """Return a node's slice index within a bucket. The hash includes the bucket, so groupings differ across buckets."""
    return F.pmod(F.xxhash64("bucket", "fingerprint"), slice_count_column)


def build_candidate_tiles(members: DataFrame, slice_rows: int) -> DataFrame:
    """Map ``(bucket, fingerprint, root)`` to ``(tile, fingerprint)`` to compare nodes across a bucket's components.

    A bucket's largest component and its remaining ("loose") nodes are sliced separately. Each loose slice forms a tile
    with every other slice, so output grows with bucket size times loose node count. Connected buckets produce no rows.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("root", "count").alias("main_root"),
        F.ceil(F.max("count") / slice_rows).alias("main_slices"),
        F.ceil((F.sum("count") - F.max("count")) / slice_rows).alias("loose_slices"),
    )
    members = members.join(stage_table(layouts.filter("loose_slices > 0")), "bucket")
    is_loose = F.col("root") != F.col("main_root")
    loose_slices = F.col("loose_slices")
    slice_idx = F.when(is_loose, _slice_index("loose_slices")).otherwise(
        loose_slices + _slice_index("main_slices")
    )
    fanout = F.when(is_loose, loose_slices + F.col("main_slices")).otherwise(
        loose_slices
    )
    exploded = members.select(
        "*",
        slice_idx.alias("own"),
        F.explode(F.sequence(F.lit(0), fanout - 1)).alias("other"),
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return exploded.filter("own != other").select(tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch tile-sorted input into column arrays so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [values.to_numpy() for values in batch.columns]], axis=1
        )
        complete_tiles, buffer = np.split(
            buffer, np.searchsorted(buffer[0], buffer[0, -1:]), axis=1
        )
        yield complete_tiles
    yield buffer


def _find_tile_edges(
    tiled: DataFrame, max_distance: int, pivot_count: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate components in each tile of ``(tile, fingerprint)`` rows."""
    pivots = np.random.default_rng(_HASH_SEED).integers(
        1 << 64, size=pivot_count, dtype=np.uint64
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, fingerprints in _rebatch_by_tile(batches):
            a, b = find_spanning_edges(
                tiles, fingerprints.view(np.uint64), pivots, max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_partition_edges, "a long, b long").distinct()


def _find_component_roots(
    nodes: DataFrame, max_distance: int, pivot_count: int, slice_rows: int
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each node that has a near duplicate. Connected nodes share a root."""
    bucketed = _assign_buckets(nodes, max_distance)
    n_slices = F.ceil(F.col("count") / slice_rows).alias("slices")
    candidate_buckets = stage_table(
        bucketed.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", n_slices)
    )
    tile = F.xxhash64("bucket", _slice_index("slices")).alias("tile")
    tiled = bucketed.join(candidate_buckets, "bucket").select(tile, "fingerprint")
    roots = find_connected_components(
        _find_tile_edges(tiled, max_distance, pivot_count)
    )
    oversized = candidate_buckets.filter("slices > 1").select("bucket")
    if not oversized.isEmpty():
        initial_roots = stage_table(roots)
        members = bucketed.join(oversized, "bucket").join(
            initial_roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = stage_table(
            members.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        roots = update_connected_components(
            initial_roots,
            _find_tile_edges(
                build_candidate_tiles(members, slice_rows), max_distance, pivot_count
            ),
        )
    return roots.toDF("fingerprint", "root")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pivot_count: int = 32,
    slice_rows: int = 512,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to ``(id, fingerprint)`` rows.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``pivot_count`` and ``slice_rows``
    affect only performance, not the result.
    """
    fingerprints = stage_table(fingerprints.select("id", "fingerprint"))
    nodes = stage_table(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    node_roots = stage_table(
        nodes.join(
            _find_component_roots(nodes, max_distance, pivot_count, slice_rows),
            "fingerprint",
        )
    )
    # Spark's skew join optimisation applies only when both sides are plain shuffles, so stage the aggregates first.
    min_ids = stage_table(
        node_roots.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    )
    node_min_ids = node_roots.join(min_ids, "root").select("fingerprint", "smallest_id")
    component_id = F.coalesce("smallest_id", "first_id").alias("component_id")
    components = stage_table(
        nodes.join(node_min_ids, "fingerprint", "left").select(
            "fingerprint", component_id
        )
    )
    return fingerprints.join(components, "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    Texts are never truncated. Null and empty texts have fingerprint zero and therefore share a cluster. Duplicate rows
    are preserved. A row with a null id can connect other rows but never supplies the component id. Empty input returns
    no rows, and other columns are ignored.
    """
    fingerprints = compute_fingerprints(docs, shingle_words, id_column, text_column)
    return cluster_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each cluster, plus rows with a null id. Values are unchanged."""
    clusters = cluster_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    ).toDF("id", "print", "first")
    id_stats = (
        clusters.dropna()
        .groupBy("id")
        .agg(F.bool_or(F.col("id") == F.col("first")).alias("kept"), F.count("*"))
    )
    duplicate_ids = stage_table(
        id_stats.toDF(id_column, "kept", "rows").filter("NOT kept OR rows > 1")
    )
    unique_docs = exclude_ids(docs, duplicate_ids, id_column)
    ids_to_dedupe = duplicate_ids.filter("kept")
    if ids_to_dedupe.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(ids_to_dedupe, [id_column], "left_semi").dropDuplicates(
            [id_column, text_column]
        )
    )
