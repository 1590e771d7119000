"""A lenient HTML parser that tokenizes a page into block elements and text blocks.

A token is the hash of a tag or text combined with its DOM path, so the same tag at different paths gets different
tokens, while the same tag and path on different pages gets the same token.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

ROOT, TEXT = 0, "#text"

# Elements that group other blocks, and elements that contain prose.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section table tbody td tr".split()
)
PROSE_TAGS = frozenset(
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li menu
    ol p pre summary tfoot th thead ul""".split()
)
# Elements that need no end tag, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SERIAL_NUMBER = re.compile(r"(?<=\.)(.*)[-_]\d{3,}$|(?<=#)(.*)[-_]\d+$")
_NAME_WORD = re.compile("[a-z0-9]+")
# Truncate long references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")


@dataclass(slots=True)
class Node:
    """An element or a text block.

    ``kin`` is the token shared by siblings with the same name. ``size`` counts the characters in all descendants,
    ``linked`` counts a text block's characters inside links, and ``leads`` is true if a descendant is an h1 or main.
    """

    token: int
    kin: int
    tag: str
    parent: "Node | None"
    furniture: bool = False
    in_article: bool = False
    text: str = ""
    linked: int = 0
    size: int = 0
    leads: bool = False


def _hash_token(name: str, parent_token: int) -> int:
    return xxh64_intdigest(name.encode(), parent_token) >> 1


def _describe_element(tag: str, raw_attributes: str) -> tuple[str, bool]:
    """Return an element's name (its tag plus first class, or else ID) and whether it is boilerplate or hidden."""
    if not raw_attributes:
        return tag, tag in _BOILERPLATE_TAGS
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    classes = attributes.get("class", "").split()
    element_id = attributes.get("id", "")
    selector = _SERIAL_NUMBER.sub(
        r"\1\2", f".{classes[0]}" if classes else element_id and f"#{element_id}"
    )
    semantic_classes = (
        name
        for name in classes
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    words = _NAME_WORD.findall(
        " ".join([*semantic_classes, element_id, attributes.get("role", "")])
    )
    is_hidden = (
        "hidden" in attributes
        or _DISPLAY_NONE.search(attributes.get("style", "")) is not None
    )
    return (
        tag + selector,
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words),
    )


class ParsedPage:
    """A page's ``nodes`` in document order, root first. Skips scripts, styles and comments; tolerates unclosed tags."""

    def __init__(self, html: str):
        self._element = Node(ROOT, ROOT, "", None)
        self.nodes = [self._element]
        # Stack of open tags, each with the parser state to restore when it closes.
        self._open: list[tuple[str, Node, bool]] = []
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces: list[str] = []
        self._linked, self._muted = 0, False
        parts = _MARKUP.split(html)
        self._add_text(parts[0].lstrip("\ufeff"))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                unescape(
                    _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            if self._open_tags["a"]:
                self._linked += len(self._pieces[-1])

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            token = _hash_token(f"{TEXT} {text}", self._element.token)
            self.nodes.append(
                Node(
                    token,
                    token,
                    TEXT,
                    self._element,
                    text=text,
                    linked=min(self._linked, len(text)),
                )
            )
        self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost matching tag, if any, along with all unclosed tags inside it."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, parent, self._muted = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if parent is not self._element:
                self._end_block()
                self._element = parent

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in CONTAINER_TAGS or tag in PROSE_TAGS:
            self._close("p")
            while self._element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._element.tag)
            self._end_block()
            self._push(tag)
            self._enter(tag, *_describe_element(tag, attributes))
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._push(tag)
            self._muted |= _describe_element(tag, attributes)[1]

    def _push(self, tag: str) -> None:
        self._open.append((tag, self._element, self._muted))
        self._open_tags[tag] += 1

    def _enter(self, tag: str, name: str, is_boilerplate: bool) -> None:
        parent = self._element
        token = base_token = _hash_token(name, parent.token)
        # Anonymous containers can only be distinguished by their position among siblings with the same name.
        if name in ("div", "td") or tag == "article":
            self._siblings[id(parent), base_token] += 1
            token = _hash_token(str(self._siblings[id(parent), base_token]), base_token)
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate |= tag == "article" and parent.in_article
        self._element = Node(
            token,
            base_token,
            tag,
            parent,
            is_boilerplate,
            parent.in_article or tag == "article",
        )
        self.nodes.append(self._element)

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, ignoring markers on page wrappers and article headers."""
        for node in self.nodes[:0:-1]:
            node.parent.size += node.size + len(node.text)
            node.parent.leads |= node.leads or node.tag in ("h1", "main")
        for node in self.nodes[1:]:
            if node.furniture and node.leads:
                is_wrapper = (
                    node.tag in ("div", "form", "section")
                    and 2 * node.size > self.nodes[0].size
                )
                node.furniture = not (
                    is_wrapper or node.in_article and node.tag != "article"
                )
            node.furniture |= node.parent.furniture
