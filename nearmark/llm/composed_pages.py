"""Generate random synthetic training pages for the block classifier, with a known label for every block.

Crawled pages are unlabelled, and deriving labels from their markup would only teach the classifier to trust that
markup. Instead, paragraphs are placed in common web layouts whose class names and ids are accurate, missing or
misleading.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from nearmark.llm.block_features import (
    BOILERPLATE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS_BY_KIND,
)

# Each block's text is prefixed with its label.
CONTENT, BOILERPLATE = "+", "-"
FILLER_TEXT = "lorem ipsum dolor sit amet "


class PageComposer:
    """Generates pages from HTML-escaped ``paragraphs`` and filler text, or from filler alone if none are given."""

    def __init__(self, paragraphs: Sequence[str] = (), seed: int = 0):
        self._random = random.Random(seed)
        self._paragraphs = [
            *paragraphs,
            *(f"{FILLER_TEXT * repeats}sed." for repeats in range(20)),
        ]

    def _pick(self, *options: str) -> str:
        return self._random.choice(options)

    def _maybe(self, probability: float, fragment: str) -> str:
        return fragment if self._random.random() < probability else ""

    def _word(self, words: frozenset[str]) -> str:
        return self._pick(*sorted(words))

    def _named(self, kind: str, inner_html: str) -> str:
        return f'<div class="{self._word(BOILERPLATE_WORDS_BY_KIND[kind])}">{inner_html}</div>'

    def _phrase(self, label: str) -> str:
        return (
            label
            + (FILLER_TEXT * 2)[: self._random.choice([0, 4, 5, 10, 16, 25, 40, 50])]
        )

    def _prose(self, label: str, max_paragraphs: int) -> str:
        tag = self._pick("p", "p", "p", "div")
        paragraphs = self._random.choices(
            self._paragraphs, k=self._random.randint(1, max_paragraphs)
        )
        return "".join(f"<{tag}>{label}{paragraph}</{tag}>" for paragraph in paragraphs)

    def _anchors(self) -> list[str]:
        return [
            f'<a href="/">{self._phrase(BOILERPLATE)}link</a>'
            for _ in range(self._random.randint(1, 5))
        ]

    def _links(self) -> str:
        links = self._anchors()
        return self._pick(
            f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"
        )

    def _comments(self) -> str:
        tag = self._pick("article", "div", "li")
        heading = f"<h3>{BOILERPLATE}3 Comments</h3>"
        posts = "".join(
            f"<{tag}>{self._prose(BOILERPLATE, 3)}</{tag}>"
            for _ in range(self._random.randint(1, 3))
        )
        posts = (
            posts
            if tag == "article"
            else self._pick(posts, self._prose(BOILERPLATE, 6))
        )
        comments_div = self._named("comments", self._maybe(0.3, heading) + posts)
        return self._pick(comments_div, f"<section>{heading}{posts}</section>")

    def _insert(self) -> str:
        """Generate a boilerplate fragment that can appear anywhere, including inside the article."""
        inner_html = self._pick(
            self._prose(BOILERPLATE, 2),
            self._prose(BOILERPLATE, 1),
            self._phrase(BOILERPLATE),
        )
        tag = self._pick("aside", "footer", "form", "form", "nav")
        return self._pick(
            self._named("insert", inner_html),
            self._named("insert", BOILERPLATE + self._pick(*self._paragraphs)),
            self._named("sidebar", inner_html),
            self._named("furniture", self._links()),
            self._named("furniture", " ".join(self._anchors())),
            f"<{tag}>{self._pick(inner_html, self._links(), BOILERPLATE + self._pick(*self._paragraphs))}</{tag}>",
            f"<{tag}>{inner_html}</{tag}>",
        )

    def _surroundings(self) -> str:
        fragments = (
            self._pick(
                self._insert(),
                self._links(),
                self._named("furniture", self._prose(BOILERPLATE, 1)),
                f"<div><div>{self._phrase(BOILERPLATE)}</div></div>",
                f"<ul><li>{self._phrase(BOILERPLATE)}<li>{self._phrase(BOILERPLATE)}</ul>",
                f'<section id="newsletter"><h3>{BOILERPLATE}Our newsletter</h3>{self._prose(BOILERPLATE, 1)}</section>',
            )
            for _ in range(self._random.randint(0, 2))
        )
        return "".join(fragments)

    def _passage(self, has_content_markup: bool) -> str:
        """Generate one article passage. Inside explicit content markup, a section may have a boilerplate-like id."""
        prose = self._prose(CONTENT, 2)
        heading = f"<h2>{self._phrase(CONTENT)}</h2>"
        word = self._word(BOILERPLATE_WORDS)
        sections = (
            f'<section id="{self._word(BOILERPLATE_WORDS_BY_KIND["furniture"])}">{heading}{prose}</section>',
            f'<section id="{word}-rules"><h2>{CONTENT}{word} rules</h2>{prose}</section>',
            f"<div>{self._phrase(CONTENT)}<div>{self._phrase(CONTENT)}</div></div>",
        )
        bullet_list = f"<ul><li>{self._phrase(CONTENT)}<li>{CONTENT}{self._pick(*self._paragraphs)}</ul>"
        linked_prose = f'<p>{self._phrase(CONTENT)} <a href="/">a source</a> {FILLER_TEXT}{self._pick(*self._paragraphs)}</p>'
        return self._pick(
            prose,
            heading + prose,
            bullet_list,
            linked_prose,
            *sections * has_content_markup,
        )

    def _article(self, title_tag: str) -> str:
        content_div = f'div class="{self._word(CONTENT_WORDS)}"'
        open_tag = self._pick(
            "article", "article", "article", "main", content_div, "div", "div"
        )
        passages = (
            self._passage(open_tag != "div") + self._maybe(0.25, self._insert())
            for _ in range(3)
        )
        body = self._prose(CONTENT, 3) + "".join(
            self._maybe(0.5, passage) for passage in passages
        )
        if open_tag == "article":
            ambiguous_div = f'<div class="article-body {self._word(BOILERPLATE_WORDS)}-free">{body}</div>'
            body = self._pick(
                body, body, body, ambiguous_div, f"<article>{body}</article>"
            )
            body += self._maybe(
                0.15, f"<article>{self._prose(BOILERPLATE, 2)}</article>"
            )
        heading = f"<{title_tag}>{self._phrase(CONTENT)}</{title_tag}>"
        heading = self._pick(
            heading,
            heading,
            "",
            heading if open_tag == "div" else f"<header>{heading}</header>",
        )
        teaser = self._maybe(
            0.15 * (open_tag == "article"),
            f"<article>{self._prose(BOILERPLATE, 2)}</article>",
        )
        return f"<{open_tag}>{heading}{body}{self._maybe(0.15, self._comments())}</{open_tag.split()[0]}>{teaser}"

    def _wrapped(self, article: str) -> str:
        """Wrap the article and optional boilerplate siblings in a layout element.

        The wrapper can be misleading only if the article is identifiable by an ``<article>`` or ``<h1>`` tag.
        """
        kind = self._pick(
            "insert",
            "sidebar",
            "header",
            "furniture",
            "comments" if "<h1>" in article else "sidebar",
        )
        misleading_div = (
            f'div class="layout {self._word(BOILERPLATE_WORDS_BY_KIND[kind])}-right"'
        )
        is_identifiable = article.startswith("<article") or "<h1>" in article
        open_tag = self._pick(
            "div",
            "div",
            "main",
            *("form", misleading_div, misleading_div) * is_identifiable,
        )
        siblings = self._maybe(0.2, self._comments()) + self._maybe(
            0.5, self._surroundings()
        )
        return f"<{open_tag}>{article}{siblings}</{open_tag.split()[0]}>"

    def page(self) -> str:
        """Generate one page of HTML. Some pages omit trailing full stops, as verse and many writing systems do."""
        site_title = self._maybe(0.3, f"<h1>{self._phrase(BOILERPLATE)}</h1>")
        article = self._article(self._pick("h1", "h2") if site_title else "h1")
        trailing_prose = self._maybe(
            0.3 * article.startswith("<article"), self._prose(BOILERPLATE, 1)
        )
        for _ in range(self._random.randint(0, 2)):
            article = self._wrapped(article)
        banner = site_title + self._maybe(0.4, self._prose(BOILERPLATE, 1))
        header = self._pick(
            site_title,
            f"<header>{banner}{self._links()}</header>",
            self._named("header", banner),
        )
        footer = (
            self._maybe(0.25, self._comments()) + trailing_prose + self._surroundings()
        )
        return f"<body>{header}{self._surroundings()}{article}{footer}".replace(
            ".<", self._maybe(0.9, ".") + "<"
        )
