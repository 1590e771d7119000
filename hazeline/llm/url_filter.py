"""Rule-based URL classification that falls back to the host link graph. Uses only DataFrame operations.

Trust propagates forward along links from trusted hosts (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004), and
distrust backward from blocked hosts (Anti-TrustRank; Krishnan and Raj, 2006), since good sites rarely link to bad ones.
Both are personalised PageRanks. Pages are reduced to host edges during the scan, so no HTML is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import column
from hazeline.llm.urls import (
    UrlRule,
    longest_matching_rule,
    extract_host,
    lower_ascii,
    extract_path,
)
from hazeline.sources.tables import stage_table

# Captures the host of an anchor's absolute href. Comments and scripts are matched only to skip them and yield no host.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation and host blocking.

    Each host distributes a ``damping`` fraction of its score evenly over its edges. Scores are in units of one
    full-weight seed, so they don't shrink as the graph grows. Iteration stops once the remaining mass of each score,
    summed over all hosts, is at most ``tolerance``, regardless of the number of seeds. A host is blocked if
    ``distrust - trust > threshold * max(trust, 1)``. The margin scales with trust because hubs score highly on both.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    threshold: float = 0.5

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("Needs 0 <= damping < 1 and tolerance > 0.")


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the distinct ``(source, target)`` edges from each page's host to the other hosts it links to."""
    targets = F.array_distinct(
        F.regexp_extract_all(column(html_column), F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(column(url_column)).alias("source"),
        F.explode(targets).alias("target"),
    )
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def _transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the fraction of a host's score sent to each neighbour: forward for trust, backward for distrust."""
    forward = F.struct(
        F.lit(True).alias("trusting"),
        F.col("source").alias("host"),
        F.col("target").alias("next"),
    )
    backward = F.struct(
        F.lit(False).alias("trusting"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
    )
    edges = stage_table(links.select(F.inline(F.array(forward, backward))))
    # Stage aggregates first: Spark's skew join optimisation only applies when both sides are plain shuffles.
    weights = stage_table(
        edges.groupBy("trusting", "host").agg((damping / F.count("*")).alias("share"))
    )
    return stage_table(edges.join(weights, ["trusting", "host"]))


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from ``seeds``, which has the same columns.

    PageRank is computed as the sum of each iteration's contributions. Only the current frontier is joined with the
    edges, and each frontier is staged in shared storage. Seed weights are summed per host, and nulls are ignored.
    """
    transitions = _transition_weights(links, settings.damping)

    def aggregate_scores(
        contributions: DataFrame,
    ) -> tuple[DataFrame, dict[bool, float]]:
        frontier = stage_table(
            contributions.groupBy("trusting", "host").agg(F.sum("score").alias("score"))
        )
        return frontier, dict(frontier.groupBy("trusting").sum("score").collect())

    unpivot_expr = (
        "stack(2, true, double(trust), false, double(distrust)) AS (trusting, score)"
    )
    frontier, totals = aggregate_scores(
        seeds.selectExpr("host", unpivot_expr).filter("host IS NOT NULL AND score > 0")
    )
    frontiers = [frontier]
    residual_factor = settings.damping / (1 - settings.damping)
    while any(mass * residual_factor > settings.tolerance for mass in totals.values()):
        joined = transitions.join(frontier, ["trusting", "host"])
        frontier, totals = aggregate_scores(
            joined.selectExpr("trusting", "next AS host", "score * share AS score")
        )
        frontiers.append(frontier)
    trust, distrust = (
        F.sum(F.when(F.col("trusting") == is_trust, F.col("score")).otherwise(0))
        for is_trust in (True, False)
    )
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict``, with its host's ``trust`` and ``distrust``.

    The verdict (``allow`` or ``block``) comes from the longest matching rule, falling back to the host's scores. A
    host's trust and distrust seed weights are the fractions of its pages that the rules allow and block, respectively.
    ``seeds`` (``host``, ``trust``, ``distrust``) supplies additional allowlists and blocklists of any size.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. HTML is searched without
    truncation, and null HTML has no links. Links are deduplicated, but duplicate rows are each classified. Empty input
    gives empty output, and other columns are ignored.
    """
    url = column(url_column)
    parsed = pages.select(
        column(id_column).alias("id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    with_rules = parsed.withColumn(
        "fit", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    allow_rate, block_rate = (
        F.avg(F.col("fit.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in ("allow", "block")
    )
    rule_seeds = with_rules.groupBy("host").agg(
        allow_rate.alias("trust"), block_rate.alias("distrust")
    )
    all_seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.union(seeds.select(rule_seeds.columns))
    )
    scores = stage_table(
        propagate_trust(
            extract_host_links(pages, url_column, html_column), all_seeds, settings
        )
    )

    excess_distrust = (F.col("distrust") - F.col("trust")) / F.greatest(
        "trust", F.lit(1.0)
    )
    link_verdict = F.when(excess_distrust > settings.threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", link_verdict).alias("verdict")
    scored = with_rules.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        verdict,
        "trust",
        "distrust",
    )
