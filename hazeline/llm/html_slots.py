"""Build the tree of token roles for a template or a single page and locate the slot containing the article."""

from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass

from hazeline.llm.html_tokens import CONTAINER_TAGS, ROOT, TEXT, ParsedPage

# A container's text weight is multiplied by this factor if it contains the headline, and again if it contains an
# article or main element. The weight of repeated records, such as comments and teasers, is divided by it.
_CUE_WEIGHT = 3
# A container is itself the slot if its direct paragraphs make up at least this fraction of its text.
_UNIQUE_PROSE_THRESHOLD = 0.05


@dataclass(slots=True)
class TokenRole:
    """Statistics for a token, aggregated over one or more pages.

    ``weight`` is the character count of a text node, or of all text inside an element, excluding links and
    boilerplate. Tokens with equal occurrence counts on every page share a ``vector`` and form an equivalence class.
    """

    token: int
    parent: int | None
    kin: int
    tag: str
    occurrences: int = 0
    weight: int = 0
    pages: int = 1
    vector: int = 0


def extract_roles(page: ParsedPage) -> list[TokenRole]:
    """Return one role per distinct token on the page, in order of first occurrence."""
    roles: dict[int, TokenRole] = {}
    for node in page.nodes:
        if (role := roles.get(node.token)) is None:
            role = roles[node.token] = TokenRole(
                node.token, node.parent and node.parent.token, node.kin, node.tag
            )
        role.occurrences += 1
        if not node.furniture:
            role.weight += len(node.text) - node.linked
    ordered_roles = list(roles.values())
    for role in ordered_roles[:0:-1]:
        roles[role.parent].weight += role.weight
    return ordered_roles


class RoleTree:
    """A tree of token roles nested by DOM path. The input must include every role's parent."""

    def __init__(self, roles: Iterable[TokenRole]):
        self.roles = {role.token: role for role in roles}
        self.children: dict[int | None, list[TokenRole]] = defaultdict(list)
        for token in sorted(self.roles):
            self.children[self.roles[token].parent].append(self.roles[token])

    def below(self, root: TokenRole) -> list[TokenRole]:
        """Return ``root`` and all its descendants in breadth-first order."""
        subtree = [root]
        for role in subtree:
            subtree += self.children.get(role.token, ())
        return subtree

    def above(self, role: TokenRole) -> Iterator[TokenRole]:
        while role.parent is not None:
            role = self.roles[role.parent]
            yield role

    def content_slot(self, fixed: Container[int], start_token: int = ROOT) -> TokenRole:
        """Descend from ``start_token`` while one non-repeating container holds most of the non-template text."""
        slot = self.roles[start_token]
        weights = {token: role.weight for token, role in self.roles.items()}
        with_h1, with_main = set(), set()
        for role in self.below(slot)[:0:-1]:
            if role.token in fixed:
                weights[role.token] = 0
            if role.token in with_h1 or role.tag == "h1" and weights[role.token]:
                with_h1.update((role.token, role.parent))
            if (
                role.token in with_main
                or role.tag in ("article", "main")
                and weights[role.token]
            ):
                with_main.update((role.token, role.parent))
            if role.tag == "h1":
                weights[role.token] = 0
            elif self._is_record(role):
                weights[role.token] //= _CUE_WEIGHT
            weights[role.parent] -= role.weight - weights[role.token]

        def score(role: TokenRole) -> int:
            return weights[role.token] * _CUE_WEIGHT ** (
                (role.token in with_h1) + (role.token in with_main)
            )

        while (
            slot.tag != "article"
            and weights[slot.token]
            and (children := self.children[slot.token])
        ):
            best = max(children, key=score)
            rest_score = (
                weights[slot.token]
                + sum(score(role) - weights[role.token] for role in children)
                - score(best)
            )
            prose_weight = sum(
                weights[role.token]
                for role in children
                if role.tag not in CONTAINER_TAGS
            )
            has_content_cue = best.token in with_h1 or best.token in with_main
            if (
                not self._is_box(best)
                or score(best) <= rest_score
                or self._repeats(best, best.token in with_h1)
            ):
                break
            if (
                not has_content_cue
                and prose_weight >= _UNIQUE_PROSE_THRESHOLD * weights[slot.token]
            ):
                break
            slot = best
        return slot

    def article_boxes(self) -> set[int]:
        """Return the container tokens enclosing a single page's headline or main text, which identify its layout."""
        content_roles = [
            self.content_slot(()),
            *(r for r in self.roles.values() if r.tag == "h1" and r.weight),
        ]
        path_tokens = set()
        for role in content_roles:
            while role.token != ROOT and role.token not in path_tokens:
                path_tokens.add(role.token)
                role = self.roles[role.parent]
        return {
            token for token in path_tokens if self.roles[token].tag in CONTAINER_TAGS
        }

    def _is_box(self, role: TokenRole) -> bool:
        """Return whether an element can be a slot. A text-only div with no class or ID counts as a paragraph."""
        is_anonymous_div = role.tag == "div" and role.token != role.kin
        children = self.children[role.token]
        return role.tag in CONTAINER_TAGS and not (
            is_anonymous_div and all(child.tag == TEXT for child in children)
        )

    def _is_record(self, role: TokenRole) -> bool:
        """Return whether an element is a repeated record with multiple fields."""
        is_repeated = (
            role.tag in ("div", "li")
            and role.occurrences > self.roles[role.parent].occurrences
        )
        return (
            is_repeated
            and sum(child.tag != TEXT for child in self.children[role.token]) > 1
        )

    def _repeats(self, role: TokenRole, has_headline: bool) -> bool:
        """Return whether a container is part of a variable-length sequence rather than a standalone field."""
        if role.tag == "tr" or role.token != role.kin and has_headline:
            return False
        siblings = (
            child for child in self.children[role.parent] if child.kin == role.kin
        )
        return role.occurrences > self.roles[role.parent].occurrences or any(
            role.vector != s.vector for s in siblings
        )
