"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.sources.tables import stage_table


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest seeded hash among itself and its neighbours."""
    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("order"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by(min_endpoint["id"], min_endpoint["order"]).alias("root")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, if it has one, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges_df = edges_df.join(
            leaders_df.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges_df = edges_df.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
            "root"
        )
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _resolve_roots(leaders_df: DataFrame, leader_roots_df: DataFrame) -> DataFrame:
    """Map each node to its leader's root in ``leader_roots_df``, falling back to the leader itself."""
    joined_df = leaders_df.join(
        leader_roots_df.toDF("root", "final_root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("final_root", "root").alias("root"))


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each endpoint of the edges ``(a, b)``, with one unique root per component.

    Each iteration merges every node into its leader. Leaders are chosen in random order, so a fraction of the nodes is
    eliminated even on a long path and the iteration count is logarithmic. Neighbours of high-degree nodes are
    aggregated before the shuffle, and every iteration is staged in the shared directory.
    """
    leader_dfs = []
    edges_df = stage_table(edges_df)
    for seed in count():
        leader_dfs.append(stage_table(_select_leaders(edges_df, seed)))
        edges_df = stage_table(_contract_edges(edges_df, leader_dfs[-1]))
        if edges_df.isEmpty():
            break
    roots_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        roots_df = _resolve_roots(leaders_df, roots_df)
    return roots_df


def update_connected_components(
    components_df: DataFrame, new_edges_df: DataFrame
) -> DataFrame:
    """Add edges to a :func:`find_connected_components` result, processing only those that link different components."""
    new_roots_df = stage_table(
        find_connected_components(
            _contract_edges(stage_table(new_edges_df), components_df)
        )
    )
    return _resolve_roots(components_df, new_roots_df).union(
        new_roots_df.join(components_df, "node", "left_anti")
    )
