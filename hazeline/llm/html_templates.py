"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page, so they share an occurrence vector. Spark
hashes each vector with a sum aggregation, so no task has to hold all of a host's pages. A class is valid if it is
frequent and its tokens are consistently ordered. Valid classes nest like their elements, and a text node belongs to
the template if its class includes one of its ancestors. The remaining regions are the slots.

A layout is a set of pages whose article is in a class of containers that the host's other pages lack. Each layout gets
an additional template inferred from its own pages, however small its share of the host is.
"""

from collections import Counter
from dataclasses import fields
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.frames import apply_text_kernel
from hazeline.llm.html_slots import TokenRole, RoleTree, extract_roles
from hazeline.llm.html_tokens import CONTAINER_TAGS, ROOT, TEXT, ParsedPage
from hazeline.sources.tables import stage_table

MIN_PAGES = 3
MIN_SHARE = 0.05

# Articles occasionally share a paragraph, so text with varying siblings needs this many pages to count as boilerplate.
_MIN_PAGES_WITHIN_CONTENT = 8
# Pages are duplicates of one article if less than this fraction of the text under a fixed headline varies.
_MAX_DUPLICATE_VARIATION = 0.2

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "kin": pa.int64(),
        "tag": pa.string(),
        "occurrences": pa.int32(),
        "weight": pa.int32(),
        "holds_article": pa.bool_(),
    }
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "slot": pa.int64(),
        "fixed": pa.list_(pa.int64()),
    }
)
# One template is inferred per (host, layout) group. Each host also has a group containing all its pages.
_GROUP, _WHOLE_HOST = ["host", "layout"], 0


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page and token, without text. ``place`` is the order of first occurrence."""
    get_role_fields = attrgetter(*_TOKEN_TYPE.names[:-1])

    def tokenize_page(html: str) -> list[tuple]:
        roles = extract_roles(ParsedPage(html))
        article_containers = RoleTree(roles).article_boxes()
        return [
            (*get_role_fields(role), role.token in article_containers) for role in roles
        ]

    def tokenize_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [tokenize_page(html) for html in htmls.to_pylist()], pa.list_(_TOKEN_TYPE)
        )

    tokens = apply_text_kernel(tokenize_batch, pa.list_(_TOKEN_TYPE), "html").alias(
        "tokens"
    )
    parsed = (
        pages.where("host != ''")
        .select("host", tokens)
        .distinct()
        .withColumn("page", F.xxhash64("tokens"))
    )
    return parsed.select("*", F.posexplode("tokens").alias("place", "role")).select(
        "host", "page", "place", "role.*"
    )


def _support_aggregates() -> list[Column]:
    """Return aggregates for a token's page count (``pages``) and occurrence vector hash (``vector``)."""
    return [
        F.count("*").alias("pages"),
        F.sum(F.hash("page", "occurrences")).alias("vector"),
    ]


def _assign_layouts(tokens: DataFrame, min_pages: int) -> DataFrame:
    """Find each page's rarest article container (``box``) and use its equivalence class as the ``layout``.

    The container must occur on at least ``min_pages`` of the host's pages but not on all. Pages with none are omitted.
    """
    containers = tokens.where(
        (F.col("token") == ROOT) | F.col("tag").isin(*sorted(CONTAINER_TAGS))
    )
    support = stage_table(
        containers.groupBy("host", "token")
        .agg(*_support_aggregates())
        .where(F.col("pages") >= min_pages)
    )
    host_sizes = support.where(F.col("token") == ROOT).select(
        "host", F.col("pages").alias("host_pages")
    )
    markers = stage_table(support.join(host_sizes, "host").where("pages < host_pages"))
    candidates = (
        tokens.where("holds_article")
        .select("host", "page", "token")
        .join(markers, ["host", "token"])
    )
    rarest = F.min(
        F.struct("pages", F.col("vector").alias("layout"), F.col("token").alias("box"))
    )
    return stage_table(
        candidates.groupBy("host", "page")
        .agg(rarest.alias("rarest"))
        .select("host", "page", "rarest.*")
    )


def _find_frequent_roles(
    tokens: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return tokens meeting minimum support, at most ``1 / min_share`` times as many as a group's average page has."""
    roles = tokens.groupBy(*_GROUP, "token", "tag").agg(
        F.min("parent").alias("parent"),
        F.min("kin").alias("kin"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("weight").alias("weight"),
        *_support_aggregates(),
    )
    roles = stage_table(roles.where(F.col("pages") >= min_pages))
    group_sizes = roles.where(F.col("token") == ROOT).select(
        *_GROUP, F.col("pages").alias("group_pages")
    )
    return stage_table(
        roles.join(group_sizes, _GROUP).where(
            F.col("pages") >= min_share * F.col("group_pages")
        )
    )


def _find_unordered_classes(tokens: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the (equivalence class, parent) pairs whose token order differs between pages."""
    class_keys = [*_GROUP, "vector", "parent"]
    members = roles.select(
        *class_keys,
        "token",
        F.count("*").over(Window.partitionBy(class_keys)).alias("size"),
    )
    positions = tokens.select(*_GROUP, "page", "place", "token").join(
        members.where("size > 1"), [*_GROUP, "token"]
    )
    order_hash = F.xxhash64(
        F.sort_array(F.collect_set(F.struct("place", "token")))["token"]
    )
    orders = positions.groupBy(*class_keys, "page").agg(order_hash.alias("order"))
    return (
        orders.groupBy(class_keys)
        .agg((F.min("order") != F.max("order")).alias("unordered"))
        .where("unordered")
    )


def _find_duplicate_articles(tree: RoleTree) -> set[int]:
    """Return the classes that represent one article duplicated with different surrounding markup.

    These classes contain both a headline and body text at paths where other pages have different content.
    """
    texts = (role for role in tree.roles.values() if role.tag == TEXT and role.weight)
    variable_texts = [
        text for text in texts if text.pages < tree.roles[text.parent].pages
    ]
    headline_vectors = {
        text.vector for text in variable_texts if tree.roles[text.parent].tag == "h1"
    }
    return headline_vectors & {
        text.vector for text in variable_texts if tree.roles[text.parent].tag != "h1"
    }


def _find_boilerplate_texts(tree: RoleTree, unordered_tokens: set[int]) -> set[int]:
    """Return text tokens that share an ordered class with an ancestor and therefore always co-occur with it.

    Ancestors identified only by position are ignored, since the last element of a long sequence occurs on few pages.
    """
    duplicate_vectors = _find_duplicate_articles(tree)
    texts = (
        role
        for role in tree.roles.values()
        if role.tag == TEXT and role.token not in unordered_tokens
    )
    texts = (text for text in texts if text.vector not in duplicate_vectors)
    candidates = [
        text
        for text in texts
        if any(a.vector == text.vector and a.token == a.kin for a in tree.above(text))
    ]
    weight_by_parent = Counter()
    for role in candidates:
        weight_by_parent[role.parent] += role.weight
    static_parents = {
        parent
        for parent, weight in weight_by_parent.items()
        if weight == tree.roles[parent].weight
    }
    return {
        r.token
        for r in candidates
        if r.parent in static_parents or r.pages >= _MIN_PAGES_WITHIN_CONTENT
    }


def _is_single_article(tree: RoleTree, fixed: set[int]) -> bool:
    """Return whether the pages are duplicates of one article, so their shared text is content, not boilerplate."""
    slot = tree.content_slot(())
    headlines = (role for role in tree.children[slot.token] if role.tag == "h1")
    has_fixed_headline = any(
        text.token in fixed
        for headline in headlines
        for text in tree.children[headline.token]
    )
    fixed_weight = sum(role.weight for role in tree.below(slot) if role.token in fixed)
    is_mostly_fixed = (
        slot.weight - fixed_weight < _MAX_DUPLICATE_VARIATION * slot.weight
    )
    return (
        fixed_weight == tree.roles[ROOT].weight
        or is_mostly_fixed
        and (has_fixed_headline or slot.tag == "article")
    )


def _find_widgets(tree: RoleTree, slot: TokenRole, fixed: set[int]) -> set[int]:
    """Return the slot's small containers that include template text, such as comments under a fixed heading."""
    containers = (
        r
        for r in tree.children[slot.token]
        if r.tag in CONTAINER_TAGS and r.tag not in ("table", "tr")
    )
    small_containers = (child for child in containers if 2 * child.weight < slot.weight)
    return {
        child.token
        for child in small_containers
        if any(role.token in fixed for role in tree.below(child))
    }


def _infer_group_template(roles: pa.Table) -> pa.Table:
    """Infer one group's template from its frequent roles. Return an empty table if no template is found."""
    tree = RoleTree(
        TokenRole(**role)
        for role in roles.select(
            [field.name for field in fields(TokenRole)]
        ).to_pylist()
    )
    fixed = _find_boilerplate_texts(
        tree, set(roles["token"].filter(roles["unordered"]).to_pylist())
    )
    if _is_single_article(tree, fixed):
        return _TEMPLATE_SCHEMA.empty_table()
    slot = tree.content_slot(fixed)
    excluded = sorted(fixed | _find_widgets(tree, slot, fixed))
    return pa.table(
        [roles["host"][:1], roles["layout"][:1], [slot.token], [excluded]],
        schema=_TEMPLATE_SCHEMA,
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer the content ``slot`` token and the ``fixed`` tokens to exclude per ``host`` from ``(host, html)`` rows.

    ``layouts`` lists the ``slot`` and ``fixed`` tokens of each of the host's layouts, rarest first, along with the
    container tokens (``boxes``) that identify its pages. It is empty if the host has only one layout.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of the pages in its layout or host. Hosts with
    fewer pages or only one article are omitted, as is the empty host. Duplicate pages are counted once.
    """
    tokens = stage_table(_tokenize_pages(pages))
    layouts = _assign_layouts(tokens, min_pages)
    layout_tokens = tokens.join(layouts.select(*_GROUP, "page"), ["host", "page"])
    group_tokens = layout_tokens.unionByName(
        tokens.withColumn("layout", F.lit(_WHOLE_HOST))
    )
    roles = _find_frequent_roles(group_tokens, min_pages, min_share)
    flagged_roles = roles.join(
        _find_unordered_classes(group_tokens, roles),
        [*_GROUP, "vector", "parent"],
        "left",
    )
    templates = flagged_roles.groupBy(_GROUP).applyInArrow(
        _infer_group_template, from_arrow_schema(_TEMPLATE_SCHEMA)
    )

    markers = layouts.groupBy(*_GROUP, "pages").agg(F.collect_set("box").alias("boxes"))
    is_host = F.col("layout") == _WHOLE_HOST
    layout_struct = F.struct("pages", "layout", "boxes", "slot", "fixed")
    host_aggs = (
        F.first(F.when(is_host, F.col(name)), ignorenulls=True).alias(name)
        for name in ("slot", "fixed")
    )
    layouts_agg = F.sort_array(F.collect_list(F.when(~is_host, layout_struct))).alias(
        "layouts"
    )
    return (
        templates.join(markers, _GROUP, "left")
        .groupBy("host")
        .agg(*host_aggs, layouts_agg)
    )
