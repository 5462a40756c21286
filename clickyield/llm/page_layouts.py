"""Generate labelled pages in common layouts to train the extractor on markup the corpus labels lack.

The extractor ignores word meaning, so the pages are filled with placeholder words.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from string import ascii_lowercase

from clickyield.llm.block_features import ROLES

_AROUND_ARTICLE = ("advert", "byline", "comment", "form", "menu", "notice", "sidebar")
_INSIDE_ARTICLE = ("advert", "form", "hidden", "notice", "sidebar")


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a randomly generated page."""
    return _Layout(seed).page()


class _Layout:
    """Builder for a random page that uses semantic tags, class names or minimal markup.

    On some pages the article is marked up but the surrounding boilerplate blocks omit their role
    markup with probability ``unmarked``.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = self.random.choice(["tags", "tags", "names", "names", "plain"])
        self.unmarked = self.random.choice([0, 0.5])
        self.main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        extra_layouts = [self.grid, self.fragment] if self.style == "plain" else []
        html = self.random.choice([self.boxes] * 3 + extra_layouts)()
        return html, " ".join(self.main_text)

    def fragment(self) -> str:
        """Render a page containing only a short text block."""
        return self.kept(self.random.choice(["div", "p"]), self.words(1, 20))

    def grid(self) -> str:
        """Render a page with a table-based layout."""
        article = self.kept("h1", self.words(2, 12), 0.8) + self.section("p")
        rows = [
            self.filling("header"),
            f"{self.links()}<td>{article}",
            self.filling("footer"),
        ]
        return f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"

    def boxes(self) -> str:
        prefix = self.around(["advert", "menu", "notice"], 0.15)
        main_column = prefix + self.article() + self.around(_AROUND_ARTICLE, 0.2)
        if self.chance(0.5):
            main_column = self.box(
                self.random.choice(["main", "content", ""]), main_column
            )
        columns = [
            main_column,
            self.around(["sidebar"], 0.5),
            self.around(["advert"], 0.3),
        ]
        self.random.shuffle(columns)
        top = self.around(["notice", "hidden"], 0.2) + self.around(
            ["header", "menu"], 0.7
        )
        bottom = self.around(["comment", "notice"], 0.15) + self.around(
            ["footer"], 0.85
        )
        body = top + "".join(columns) + bottom
        return f"<div>{body}</div>" if self.chance(0.4) else body

    def article(self) -> str:
        if self.style != "plain" and not self.unmarked and self.chance(0.08):
            return ""
        head = self.kept(
            self.random.choice(["h1"] * 5 + ["h2"]), self.words(2, 12), 0.85
        )
        if self.style != "plain":
            head += self.furniture(["byline"], 0.3)
            head = (
                self.box("header", head)
                if head.startswith("<h") and self.chance(0.3)
                else head
            )
        tag = self.random.choice(["p"] * 7 + ["div"])
        sections = [
            self.section(tag) for _ in range(self.random.choice([1, 1, 1, 2, 3]))
        ]
        if self.chance(0.3):
            wrapper = self.random.choice(["div", "section"])
            sections = [f"<{wrapper}>{section}</{wrapper}>" for section in sections]
        body = self.furniture(["advert"], 0.2).join(sections)
        body = self.box("content", body) if self.chance(0.3) else body
        if self.style != "plain":
            body += self.furniture(["byline", "comment", "footer", "menu"], 0.15)
        role = self.random.choice(["article", "article", "main"])
        role = role if self.style == "tags" and self.chance(0.9) else "content"
        if head.startswith("<h1") and self.chance(0.1):
            return head + self.box(role, body)
        return self.box(role, head + body)

    def section(self, tag: str) -> str:
        parts = [
            self.kept(self.random.choice(["h2", "h3", "h4"]), self.words(1, 8), 0.3)
        ]
        for _ in range(self.random.randint(1, 5)):
            parts.append(self.kept(tag, self.prose()))
            parts.append(
                self.kept(self.random.choice(["blockquote", "pre"]), self.prose(), 0.06)
            )
            if self.chance(0.12):
                outer_tag, inner_tag = self.random.choice(
                    [
                        ("ul", "li"),
                        ("ol", "li"),
                        ("dl", "dd"),
                        ("table", "td"),
                        ("table", "th"),
                    ]
                )
                items = "".join(
                    self.kept(inner_tag, self.words(1, 14)) for _ in range(3)
                )
                parts.append(
                    f"<{outer_tag}>{'<tr>' * (outer_tag == 'table')}{items}</{outer_tag}>"
                )
            parts.append(
                self.furniture(
                    ["menu"] if self.style == "plain" else _INSIDE_ARTICLE, 0.03
                )
            )
        return "".join(parts)

    def kept(self, tag: str, text: str, prob: float = 1.0) -> str:
        """Render and record a main text block with probability ``prob``, sometimes with a link."""
        if not self.chance(prob):
            return ""
        self.main_text.append(text)
        link_length = self.random.randint(3, 40) if self.chance(0.15) else 0
        return f"<{tag}><a>{text[:link_length]}</a>{text[link_length:]}</{tag}>"

    def around(self, roles: Sequence[str], prob: float) -> str:
        return "".join(
            self.box("" if self.chance(self.unmarked) else role, self.filling(role))
            for role in roles
            if self.chance(prob)
        )

    def furniture(self, roles: Sequence[str], prob: float) -> str:
        return "".join(
            self.box(role, self.filling(role)) for role in roles if self.chance(prob)
        )

    def filling(self, role: str) -> str:
        level = self.random.randint(2, 4)
        heading = f"<h{level}>{self.words(1, 4)}</h{level}>" * self.chance(0.5)
        text = self.random.choice(["{}", "<p>{}</p>"]).format(
            self.words(3, 20) + "." if self.style == "plain" else self.prose()
        )
        match role:
            case "menu":
                return self.links()
            case "header":
                tag = (
                    "div"
                    if self.style == "plain"
                    else self.random.choice(["h1", "div"])
                )
                site_name = "<a>" * self.chance(0.6) + self.words(1, 3)
                return f"<{tag}>{site_name}</{tag}>{text * self.chance(0.5)}"
            case "sidebar" | "footer":
                return (
                    heading + self.links() * self.chance(0.6) + text * self.chance(0.7)
                )
            case "form":
                label, button = self.words(1, 5), self.words(1, 2)
                return f"{text * self.chance(0.4)}<label>{label}</label><button>{button}</button>"
            case "comment":
                is_marked = self.style == "tags" and not self.unmarked
                tag = self.random.choice(["div", "li"] + ["article"] * is_marked)
                return heading + "".join(
                    f"<{tag}><div><a>{self.words(1, 3)}</a></div><p>{self.prose()}</p></{tag}>"
                    for _ in range(self.random.randint(1, 4))
                )
        return f"<a>{self.words(2, 9)}</a>" if self.chance(0.25) else text

    def links(self) -> str:
        links = [f"<a>{self.words(1, 4)}</a>" for _ in range(self.random.randint(2, 5))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def box(self, role: str, content: str) -> str:
        tag = self.random.choice(["div", "div", "section" if "<" in content else "p"])
        if role == "hidden":
            return f"<{tag} hidden>{content}</{tag}>"
        tags, classes = (words.split() for words in ROLES.get(role, ("", "")))
        if tags and (self.style == "tags" or role == "form") and self.chance(0.85):
            tag = "form" if role == "form" else tags[-1]
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            self.random.choice(classes) if classes and self.style != "plain" else "box"
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def prose(self) -> str:
        return self.words(1, self.random.choice([8, 40, 90, 150])) + "." * self.chance(
            0.9
        )

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(1, 10), k=self.random.randint(min_words, max_words)
        )
        return " ".join(ascii_lowercase[:length] for length in lengths)

    def chance(self, prob: float) -> bool:
        return self.random.random() < prob
