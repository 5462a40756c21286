"""Extract language-independent features from each HTML block's ancestors, text and position."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from clickyield.llm.html_blocks import Block, Element, is_inline, parse_page

CONTENT_ROLES = ("article", "main", "content")

# Maps each role to its tags and to the keywords that suggest it in a class, id or ARIA role.
# The first match takes precedence, so that "comment-body" is a comment rather than content.
ROLES = {
    "comment": (
        "",
        "comment comments commentlist discussion disqus replies reply respond responses",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle adv advert advertisement promo sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal newsletter notice "
        "overlay paywall popup signup subscribe",
    ),
    "form": ("button fieldset form label select", "form login search"),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
    ),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "byline": ("address", "author byline meta share sharing social tags"),
    "header": ("header", "banner brand header logo masthead topbar"),
    "article": ("article", ""),
    "main": ("main", ""),
    "content": ("", "article body content entry main post prose story text"),
}

# Only keywords for these roles can override an <article> or <main> tag.
_ARTICLE_LOOKALIKES = ("advert", "comment", "sidebar")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)-\S+")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementContext(NamedTuple):
    """The tags and roles of an element and its ancestors.

    ``role`` and ``tag`` are the nearest role and block-level tag. ``container`` is the nearest
    element that groups paragraphs, and ``path`` hashes the tags and roles that lead to it.
    """

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    role: str = ""
    tag: str = "body"
    container: int = 0
    path: int = 0

    @property
    def is_furniture(self) -> bool:
        """Whether the markup indicates boilerplate. An article's headline counts as content."""
        boilerplate_roles = self.roles.difference(CONTENT_ROLES)
        is_headline = (
            self.tag in _HEADINGS
            and boilerplate_roles == {"header"}
            and boilerplate_roles != self.roles
        )
        return bool(boilerplate_roles) and not is_headline


class Page:
    """A parsed HTML page with its text blocks and their contexts."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_page(html)
        self._by_element = _build_contexts(self.elements, self.blocks)
        self.contexts = [self._by_element[block.element] for block in self.blocks]

    def features(self) -> list[list[str]]:
        """Return the names of the active features for each block."""
        boilerplate = [context.is_furniture for context in self.contexts]
        candidates = [
            i for i, is_boilerplate in enumerate(boilerplate) if not is_boilerplate
        ]
        roles = set().union(*[self.contexts[i].roles for i in candidates])
        content_role = next((role for role in CONTENT_ROLES if role in roles), "")
        headline = next((i for i in candidates if self.contexts[i].tag == "h1"), None)
        body = self._body(candidates, headline)
        relative_to_body = self._sides(body)
        relative_to_outer = self._sides(self._outer(body))
        relative_to_headline = self._sides(
            None if headline is None else self.contexts[headline].container
        )
        page_features = []
        for i, (block, context) in enumerate(zip(self.blocks, self.contexts)):
            length_bin = min(len(block.text).bit_length(), 9)
            link_bin = round(block.link_share * 3)
            block_features = [
                f"length:{length_bin}",
                f"links:{link_bin}",
                f"block:{context.tag}",
                f"nearest:{context.role}",
                f"stop:{block.text[-1] in '.!?。'}",
                *_ancestor_features(context.tags, context.roles),
            ]
            zone = (
                "furniture"
                if boilerplate[i]
                else f"{content_role}:{content_role in context.roles}"
            )
            block_features += [
                f"zone:{zone}",
                f"zone block:{zone}:{context.tag}",
                f"zone links:{zone}:{link_bin}",
            ]
            # When the markup is ambiguous, also use the block's position relative to the body.
            if not boilerplate[i] and content_role != "article":
                same_path = context.path == self._by_element[body].path
                block_features += [
                    f"body:{relative_to_body[i]}:{content_role}",
                    f"body links:{relative_to_body[i]}:{link_bin}",
                    f"outer:{relative_to_outer[i]}:{same_path}",
                    f"child of body:{context.container == body}",
                    f"headline:{'is' if i == headline else relative_to_headline[i]}",
                ]
            page_features.append(block_features)
        return page_features

    def joints(self) -> list[int]:
        """Return transition types: 1 if container and roles match the previous block's, else 0."""
        keys = [(context.container, context.roles) for context in self.contexts]
        return [
            int(current == previous) for current, previous in zip(keys, [None, *keys])
        ]

    def _outer(self, container: int) -> int:
        return self._by_element[self.elements[container].parent].container

    def _body(self, candidates: Sequence[int], headline: int | None) -> int:
        """Find the container with the most non-link text, boosting the one after the headline."""
        weights = Counter({0: 0.0})
        for i in candidates:
            block, context = self.blocks[i], self.contexts[i]
            weight = len(block.text) * (1 - block.link_share)
            weights[context.container] += weight
            weights[self._outer(context.container)] += weight * (
                0.3 if context.tag == "p" else 0.6
            )
        if headline is not None and candidates[-1] > headline:
            weights[
                self.contexts[candidates[candidates.index(headline) + 1]].container
            ] *= 4
        return max(weights, key=weights.get)

    def _sides(self, container: int | None) -> list[str]:
        """Return each block's position relative to a container: before, in or after."""
        if container is None:
            return [""] * len(self.blocks)
        subtree = {container}
        for i in range(container + 1, len(self.elements)):
            if self.elements[i].parent not in subtree:
                break
            subtree.add(i)
        positions, outside_label = [], "before"
        for block in self.blocks:
            if block.element in subtree:
                outside_label = "after"
            positions.append("in" if block.element in subtree else outside_label)
        return positions


@lru_cache(maxsize=2**12)
def _ancestor_features(tags: frozenset[str], roles: frozenset[str]) -> list[str]:
    return [f"tag:{tag}" for tag in sorted(tags)] + [
        f"role:{role}" for role in sorted(roles)
    ]


def _get_element_role(element: Element) -> str:
    if not element.attributes:
        return _infer_role_from_names(element.tag, "")
    attrs = {
        name.lower(): "".join(rest)
        for name, *rest in _ATTRIBUTE.findall(element.attributes)
    }
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if has_hidden_attr or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return "hidden"
    return _infer_role_from_names(
        element.tag, " ".join(attrs.get(name, "") for name in _NAMING_ATTRIBUTES)
    )


@lru_cache(maxsize=2**12)
def _infer_role_from_names(tag: str, names: str) -> str:
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_IGNORED_NAME_PATTERN.sub("", names))
    }
    for role, (tags, keywords) in ROLES.items():
        can_override = tag not in CONTENT_ROLES or role in _ARTICLE_LOOKALIKES
        if (
            tag in tags.split()
            or can_override
            and not words.isdisjoint(keywords.split())
        ):
            return role
    return "hidden" if tag == "svg" else ""


def _build_contexts(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[ElementContext]:
    wrappers = _find_wrappers(elements, blocks)
    contexts = [ElementContext()]
    for i, element in enumerate(elements[1:], 1):
        tags, roles, nearest_role, tag, container, path = contexts[element.parent]
        role = _get_element_role(element)
        if role and (i not in wrappers or role in CONTENT_ROLES):
            roles, nearest_role = roles | {role}, role
        if not is_inline(element.tag):
            tag = element.tag
            # Skip custom tags: they have no learned weights and their cardinality is unbounded.
            tags = tags | {tag} if tag.isalnum() and len(tags) < 32 else tags
            if tag not in _TEXT_TAGS:
                container, path = i, hash((path, tag, role))
        contexts.append(ElementContext(tags, roles, nearest_role, tag, container, path))
    return contexts


def _find_wrappers(elements: Sequence[Element], blocks: Sequence[Block]) -> set[int]:
    """Find elements that wrap a headline and most non-link text, such as a page-wide form."""
    text_lengths = [0] * len(elements)
    has_headline = [element.tag == "h1" for element in elements]
    for block in blocks:
        text_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for i in range(len(elements) - 1, 0, -1):
        text_lengths[elements[i].parent] += text_lengths[i]
        has_headline[elements[i].parent] |= has_headline[i]
    return {
        i
        for i, element in enumerate(elements)
        if has_headline[i]
        and 2 * text_lengths[i] > text_lengths[0]
        and _get_element_role(element) != "header"
    }
