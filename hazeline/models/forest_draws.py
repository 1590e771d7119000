"""Random forest sampling that matches Spark ML, so a given seed produces the same forest in either implementation."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each (row, tree) pair is a slot. Slot indices wrap around at this size so that each sample fits in one byte. The
# encoding is lossless unless a full cycle of slots goes unsampled, which has a probability below 1e-55.
_ROUND_SIZE = 128
_CHUNK_DRAWS = 16_384


def bootstrap_counts(df: DataFrame, num_trees: int, seed: int) -> RDD:
    """Return one row-major array per partition of bootstrap counts by row and tree, for up to 128 trees.

    Each array omits trailing zeros and may extend past the last row.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    class_tags = jvm.scala.reflect.ClassTag
    # Represent each cycle by the row in which it starts, to avoid generating a row per slot.
    offsets_df = df.select(
        (F.monotonically_increasing_id() % _ROUND_SIZE * num_trees).alias("start")
    )
    cycles_df = offsets_df.filter(
        F.pmod(-F.col("start"), F.lit(_ROUND_SIZE)) < num_trees
    ).select(F.lit(0))
    slots = getattr(
        spark.range(_ROUND_SIZE).select(F.col("id").cast("byte"))._jdf, "as"
    )(encoders.BYTE()).collectAsList()
    pairs = (
        getattr(cycles_df._jdf, "as")(encoders.INT())
        .javaRDD()
        .cartesian(spark._jsc.parallelize(slots, 1))
    )
    # The JVM's sampleByKey is the only Spark sampler that seeds each partition the way Spark ML does.
    pairs = jvm.org.apache.spark.api.java.JavaPairRDD(
        pairs.rdd(), class_tags.Int(), class_tags.Byte()
    )
    sampled_slots = (
        pairs.sampleByKey(True, {0: 1.0}, seed + 1).values().rdd().glom().toJavaRDD()
    )
    return RDD(sampled_slots, spark.sparkContext, NoOpSerializer()).map(_count_draws)


def _count_draws(drawn: bytes) -> np.ndarray:
    deltas = (
        np.diff(np.frombuffer(drawn, np.uint8), prepend=np.uint8(0)) & _ROUND_SIZE - 1
    )
    counts = np.zeros(int(deltas.sum()) + bool(drawn), np.uint8)
    offset = 0
    for start in range(0, len(deltas), _CHUNK_DRAWS):
        chunk_counts = np.bincount(
            deltas[start : start + _CHUNK_DRAWS].cumsum(dtype=np.intp)
        )
        counts[offset : offset + len(chunk_counts)] += chunk_counts.astype(np.uint8)
        offset += len(chunk_counts) - 1
    return counts


def get_tree_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return the order in which trees enqueue their next nodes for ``sample_feature_subsets``."""
    keys = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(tree_ids), 0)).keys()
    return [int(tree_id) for tree_id in keys.mkString(" ").split()]


def sample_feature_subsets(
    spark: SparkSession, num_nodes: int, num_features: int, seed: int
) -> np.ndarray:
    """Select one third of the features as split candidates for each node, using reservoir sampling."""
    java = spark._jvm.java
    seeds = java.nio.ByteBuffer.allocate(8 * num_nodes)
    seeds.asLongBuffer().put(java.util.Random(seed).longs(num_nodes).toArray())
    subset_size = math.ceil(num_features / 3)
    subsets = np.tile(np.arange(subset_size), (num_nodes, 1))
    for feature, uniform in zip(
        range(subset_size, num_features), _generate_uniforms(bytes(seeds.array()))
    ):
        positions = (uniform * (feature + 1)).astype(int)
        subsets[positions < subset_size, positions[positions < subset_size]] = feature
    return subsets


def _generate_uniforms(seeds: bytes) -> Iterator[np.ndarray]:
    """Yield successive ``rand(seed)`` values, vectorized over big-endian seeds to avoid a JVM call per seed."""
    words = np.frombuffer(seeds, "<u4").reshape(-1, 2).T
    low_bits = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        mantissa = 0
        for num_bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            mantissa = mantissa << num_bits | state % 2**num_bits
        yield mantissa / 2**53


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 4 * len(words)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier
    return state
