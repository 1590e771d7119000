"""Extract the main text of web pages from the content slot of each host's template.

Pages are scanned twice: once to infer the templates (:mod:`hazeline.llm.html_templates`) and once to apply them. As
long as the templates are small enough to broadcast, no HTML is shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import column, sanitize_text
from hazeline.llm.html_slots import RoleTree, extract_roles
from hazeline.llm.html_templates import MIN_PAGES, MIN_SHARE, infer_templates
from hazeline.llm.html_tokens import CONTAINER_TAGS, Node, ParsedPage
from hazeline.llm.urls import extract_host
from hazeline.sources.tables import stage_table

BROADCAST_BYTES = 32 << 20

_MIN_MENU_LINK_DENSITY = 0.8


def _is_menu_entry(block: Node) -> bool:
    in_list_or_container = (
        block.parent.tag == "li" or block.parent.tag in CONTAINER_TAGS
    )
    return in_list_or_container and block.linked >= _MIN_MENU_LINK_DENSITY * len(
        block.text
    )


def _apply_layout_template(
    page: ParsedPage, host_slot: Node, excluded: set[int], layouts: list[dict]
) -> tuple[Node, set[int]]:
    """Merge the page's layout template with the host template and return the slot and excluded tokens.

    The host template is based on more pages, so a layout cannot move the slot outside the host's slot or into a
    container that the host excludes and that has no headline. Otherwise this would happen on pages with more comment
    text than article text.
    """
    tree = RoleTree(extract_roles(page))
    containers = tree.article_boxes()
    layout = next(
        (layout for layout in layouts if not containers.isdisjoint(layout["boxes"])),
        None,
    )
    if layout is None or layout["slot"] not in tree.roles:
        return host_slot, excluded
    slot_path = {
        layout["slot"],
        *(role.token for role in tree.above(tree.roles[layout["slot"]])),
    }
    host_excluded = excluded - {node.token for node in page.nodes if node.leads}
    if host_slot.token not in slot_path or not slot_path.isdisjoint(host_excluded):
        return host_slot, excluded
    return next(
        node for node in page.nodes if node.token == layout["slot"]
    ), host_excluded.union(layout["fixed"])


def _extract_page_text(
    html: str, slot: int | None, fixed: list[int] | None, layouts: list[dict] | None
) -> str:
    """Concatenate the text blocks in the content slot, prepending the headline if it precedes the slot.

    A template only locates the slot down to where its pages diverge. The search continues on each page from that node,
    or from the root if no template slot matches.
    """
    page = ParsedPage(html)
    excluded = set(fixed or ())
    template_slot = next(
        (node for node in page.nodes if node.token == slot), page.nodes[0]
    )
    if layouts:
        template_slot, excluded = _apply_layout_template(
            page, template_slot, excluded, layouts
        )
    slot = template_slot.token
    if template_slot.tag != "article":
        slot = (
            RoleTree(extract_roles(page))
            .content_slot(excluded, template_slot.token)
            .token
        )
    slot_tokens, headline, blocks = {slot}, [], []
    for node in page.nodes[1:]:
        if node.token in excluded or node.parent.token in excluded:
            excluded.add(node.token)
        elif node.parent.token in slot_tokens:
            slot_tokens.add(node.token)
            if node.text and not node.furniture and not _is_menu_entry(node):
                blocks.append(node)
        elif (
            node.parent.tag == "h1" and node.text and not node.furniture and not blocks
        ):
            headline = [node]
    if any(block.parent.tag == "h1" for block in blocks):
        headline = []
    return " ".join(block.text for block in headline + blocks)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ID, ``url`` and extracted article ``text`` of each page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single
    space. Template text, all other slots, and elements marked up as menus, ads or comments are removed. A page with no
    matching template (e.g. a null URL or a host with too few pages) is segmented using only its own structure.

    HTML is never truncated, and null or empty HTML yields an empty string. Duplicate rows each produce an output row
    and do not cause an article to be treated as boilerplate. Empty input returns no rows. Other columns are ignored.
    """
    df = pages.select(
        column(id_column),
        column(url_column),
        extract_host(column(url_column)),
        sanitize_text(html_column),
    )
    df = df.toDF("id", "url", "host", "html")
    templates = stage_table(infer_templates(df, min_pages, min_share))
    num_fixed = F.coalesce(F.array_size("fixed"), F.lit(0)).cast("long")
    num_tokens = F.aggregate(
        "layouts",
        num_fixed,
        lambda acc, x: acc + F.size(x.fixed) + F.size(x.boxes) + 12,
    )
    estimated_bytes = (
        templates.agg(F.sum(8 * num_tokens + F.octet_length("host") + 80)).first()[0]
        or 0
    )
    # Above the broadcast threshold, use a plain shuffle join so Spark can split a skewed host across tasks.
    df = df.join(
        F.broadcast(templates) if estimated_bytes <= broadcast_bytes else templates,
        "host",
        "left",
    )

    @F.arrow_udf("string")
    def text_udf(
        htmls: pa.Array, slots: pa.Array, fixed: pa.Array, layouts: pa.Array
    ) -> pa.Array:
        column_iterators = (
            (value.as_py() for value in array)
            for array in (htmls, slots, fixed, layouts)
        )
        return pa.array(map(_extract_page_text, *column_iterators), pa.string())

    return df.select(
        F.col("id").alias(id_column),
        "url",
        text_udf("html", "slot", "fixed", "layouts").alias("text"),
    )
