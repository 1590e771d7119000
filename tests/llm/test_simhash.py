"""Tests for SimHash near-duplicate detection against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.components import (
    find_connected_components,
    update_connected_components,
)
from hazeline.llm.pivots import compute_pivot_distances, find_spanning_edges
from hazeline.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
    cluster_near_duplicates,
    build_candidate_tiles,
)
from hazeline.sources.tables import read_table, create_local_table
from tests.llm.corpora import make_documents, generate_text
from tests.support import assert_same_rows, collect_by_key


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4 and components[
            a
        ] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def flip_random_bits(fingerprint: int, num_bits: int, rng: random.Random) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B\vc",
        "a b c d e",
        "É é\u00a0x\x1cy z w v",
        "x " * 9,
        generate_text(70_000, 1),
    ]
    actual = collect_by_key(
        compute_fingerprints(make_documents(spark, texts)), "id", "fingerprint"
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("nodes", [10, 10**9, 10**11])
def test_bucket_masks_tolerate_four_bit_differences_with_few_random_collisions(nodes):
    rng = random.Random(0)
    masks = [mask % 2**64 for mask in bucket_masks(4, nodes)]
    for difference in (flip_random_bits(0, 4, rng) for _ in range(2000)):
        assert any(mask & difference == 0 for mask in masks)
    assert np.median([nodes / 2 ** mask.bit_count() for mask in masks]) <= 16


def test_pivots_lower_bound_hamming_distance_and_prune_most_distant_pairs():
    values = np.random.default_rng(0).integers(1 << 64, size=332, dtype=np.uint64)
    pivot_distances = compute_pivot_distances(values[:300], values[300:])
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    assert (lower_bounds <= np.bitwise_count(values[:300, None] ^ values[:300])).all()
    assert (lower_bounds <= 4).sum() <= 302


def test_each_dense_tile_yields_a_separate_spanning_tree():
    fingerprints = np.array(
        [(1 << a) | (1 << b) for a, b in combinations(range(64), 2)], np.uint64
    )
    nodes, roots = find_spanning_edges(
        np.arange(len(fingerprints)) % 2, fingerprints, fingerprints[:8], 4
    )
    assert len(set(nodes)) == len(nodes) == len(fingerprints) - 2
    assert len(set(roots)) == 2


@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [2, 70, 1, 3, 70, 9]])
def test_spanning_edges_match_brute_force_for_mixed_tile_sizes(sizes):
    rng = random.Random(2)
    tiles = np.repeat(np.arange(len(sizes)), sizes)
    fingerprints = np.array(rng.sample(range(1 << 20), len(tiles)), np.uint64)
    expected = set()
    for tile in range(len(sizes)):
        roots = reference_connected_components(
            {value: value for value in fingerprints[tiles == tile].tolist()}
        )
        expected |= {(value, root) for value, root in roots.items() if value != root}
    pivots = np.array([rng.getrandbits(64) for _ in range(32)], np.uint64)
    assert (
        set(zip(*find_spanning_edges(tiles, fingerprints, pivots, 4), strict=True))
        == expected
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(2000, 2000)]
    )
    roots = collect_by_key(
        find_connected_components(
            create_local_table(spark, edges, {"a": "bigint", "b": "bigint"})
        ),
        "node",
        "root",
    )
    assert len(roots) == 602
    assert (
        len({(node // 1000, root) for node, root in roots.items()})
        == len(set(roots.values()))
        == 3
    )


def test_incremental_edges_merge_existing_components_and_add_nodes(spark):
    existing_roots = [(1, 1), (2, 1), (3, 4), (4, 4), (11, 12), (12, 12)]
    edges = create_local_table(
        spark, [(2, 3), (3, 5), (11, 12), (21, 22)], {"a": "bigint", "b": "bigint"}
    )
    actual = update_connected_components(
        create_local_table(spark, existing_roots, {"node": "bigint", "root": "bigint"}),
        edges,
    ).collect()
    assert sorted(node for node, _ in actual) == [1, 2, 3, 4, 5, 11, 12, 21, 22]
    assert (
        len({(node // 10, root) for node, root in actual})
        == len({root for _, root in actual})
        == 3
    )


def test_candidate_tiles_cover_bucket_without_self_joining_largest_component(spark):
    connected = [(1, node, 0) for node in range(2000)] + [
        (2, node, 5000) for node in range(5000, 6000)
    ]
    singletons = [(1, node, node) for node in range(2000, 2030)]
    members = create_local_table(
        spark,
        connected + singletons,
        dict.fromkeys(("bucket", "fingerprint", "root"), "bigint"),
    )
    tiles = [
        row[1]
        for row in build_candidate_tiles(members, 20)
        .groupBy("tile")
        .agg(F.collect_list("fingerprint"))
        .collect()
    ]
    for _, node, _ in singletons:
        assert {other for tile in tiles if node in tile for other in tile} == set(
            range(2030)
        )
    # There are 2 singleton slices and 100 largest-component slices. Pairing all slices would need 2030 * 101 rows.
    assert sum(map(len, tiles)) == 2000 * 2 + 30 * 101
    assert max(map(len, tiles)) <= 60


def test_tiling_skewed_buckets_preserves_components(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = [centre] * 200 + [
        flip_random_bits(centre, rng.randint(1, 9), rng) for _ in range(400)
    ]
    for num_bits in (4, 5) * 100:
        values += [
            outlier := rng.getrandbits(64),
            flip_random_bits(outlier, num_bits, rng),
        ]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints = create_local_table(
        spark, list(enumerate(signed)), {"id": "bigint", "fingerprint": "bigint"}
    )
    actual = collect_by_key(
        cluster_fingerprints(fingerprints, slice_rows=8), "id", "component_id"
    )
    assert actual == reference_connected_components(dict(enumerate(values)))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(20_000, 1)
    short_text = generate_text(50, 2)
    docs = make_documents(
        spark,
        [None, "", long_text, f"{long_text} more", short_text, short_text, short_text],
        [0, 1, 2, 3, 4, 4, None],
    )
    docs = docs.withColumns(
        {"fingerprint": F.lit("x"), "component_id": F.lit(7), "id": F.lit(7)}
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        docs.filter("doc_id IS NULL OR doc_id IN (0, 2, 4)").distinct(),
    )
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_clustering(spark, medium_dir):
    texts = collect_by_key(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_connected_components(fingerprints).items()
    }
    assert (
        collect_by_key(
            queries.near_copy_components(spark, medium_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
