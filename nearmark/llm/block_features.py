"""Features for the text block classifier: text statistics and structural flags from the enclosing elements.

This module does no classification. The lists below only group tags, names and headings into kinds. The weight of each
kind is learned separately for elements that wrap the page's title or article, are inside marked content, or neither.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

import numpy as np

from nearmark.llm.page_blocks import (
    NAME_WORD_PATTERN,
    SENTENCE_ENDS,
    SUBHEADING_TAGS,
    Element,
    Page,
)

# Tags, and keywords in class names, ids and roles, that identify page sections.
BOILERPLATE_KIND_BY_TAG = {"header": "header", "form": "form"} | dict.fromkeys(
    "aside dialog footer menu nav".split(), "margin"
)
CONTENT_WORDS = frozenset("article articlebody entry main post story".split())
BOILERPLATE_WORDS_BY_KIND = {
    "comments": frozenset("comment comments disqus replies reply".split()),
    "insert": frozenset(
        "ad ads advert advertisement adverts consent cookie cookies dialog gdpr modal newsletter popup promo signup "
        "sponsor sponsored subscribe".split()
    ),
    "sidebar": frozenset("complementary sidebar".split()),
    "header": frozenset("header masthead".split()),
    "furniture": frozenset(
        "alert banner breadcrumb breadcrumbs contentinfo copyright disclaimer discussion foot footer login menu nav "
        "navbar navigation notice pager pagination related search share sharing side social toolbar topbar "
        "widget".split()
    ),
}
BOILERPLATE_WORDS = frozenset().union(*BOILERPLATE_WORDS_BY_KIND.values())
# Headings of comment sections and related-article lists, in English, German, French and Spanish.
APPENDIX_HEADING = re.compile(
    r"[\d\W]*+(?:(?:readers?'? |user )?comments?|(?<=\d )(?:responses|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts)|(?:leser)?kommentare?|ähnliche artikel|commentaires?|à lire aussi"
    r"|comentarios?|artículos relacionados)[\d\W]*+",
    re.IGNORECASE,
)

TEXT_FEATURES = (
    "constant",
    "log_length",
    "log_prose",
    "linked_share",
    "linked_share_if_suspect",
    "ends_sentence",
    "is_paragraph",
    "is_title",
    "is_subheading",
    "is_list_item",
    "parent_share_of_prose",
    "parent_linked_share",
    "parent_has_title",
    "parent_has_running_text",
    "beside_marked_prose",
    "beside_titled_content",
    "beside_titled_article",
)
BOILERPLATE_KINDS = (
    *BOILERPLATE_WORDS_BY_KIND,
    "form",
    "margin",
    "also_content",
    "named_after_heading",
    "appendix",
    "further_article",
)
STRUCTURE_FLAGS = (
    "in_content",
    "in_article",
    "in_titled_content",
    "in_titled_article",
    "is_suspect",
    *(
        kind + relation
        for kind in BOILERPLATE_KINDS
        for relation in ("", "_in_content", "_around_article", "_around_title")
    ),
)
FEATURES = (*TEXT_FEATURES, *STRUCTURE_FLAGS)
FLAG_BITS = {flag: 1 << position for position, flag in enumerate(STRUCTURE_FLAGS)}


def _is_content(element: Element) -> bool:
    """Check whether the tag or any one name indicates content: "post-body" does, "post-comments" does not."""
    if element.tag in ("article", "main"):
        return True
    return any(
        name & CONTENT_WORDS and not name & BOILERPLATE_WORDS for name in element.names
    )


def _is_titled(element: Element) -> bool:
    return element.has_title and element.has_running_text


def _get_boilerplate_kinds(element: Element) -> list[str]:
    """Return the boilerplate kinds suggested by an element's tag, names and leading heading."""
    block = element.first_block
    heading = (
        block.text
        if block.element is not element and block.element.tag in SUBHEADING_TAGS
        else ""
    )
    kinds = (
        [BOILERPLATE_KIND_BY_TAG[element.tag]]
        if element.tag in BOILERPLATE_KIND_BY_TAG
        else []
    )
    if heading and APPENDIX_HEADING.fullmatch(heading):
        kinds.append("appendix")
    if element.names and (
        matched_words := BOILERPLATE_WORDS & frozenset().union(*element.names)
    ):
        if _is_content(element):
            kinds.append("also_content")
        elif element.tag == "section" and matched_words < {
            word.lower() for word in NAME_WORD_PATTERN.findall(heading)
        }:
            kinds.append("named_after_heading")
        else:
            kinds += [
                kind
                for kind, keywords in BOILERPLATE_WORDS_BY_KIND.items()
                if matched_words & keywords
            ]
    return kinds


def _compute_structure_flags(page: Page) -> dict[Element, int]:
    """Map each element with text to a ``FLAG_BITS`` bitmask of its own flags and those of its ancestors."""
    articles = [element for element in page.elements if element.tag == "article"]
    main_article = next(
        (article for article in articles if article.has_title),
        articles[0] if articles else None,
    )
    main_ancestors = set(main_article.ancestors()) if main_article else set()
    element_flags = {page.elements[0]: 0}
    for element in page.elements[1:]:
        flags, kinds = element_flags[element.parent], _get_boilerplate_kinds(element)
        is_other_article = element.tag == "article" and element not in main_ancestors
        if (
            is_other_article
            and element.first_running_text is not main_article.first_running_text
        ):
            kinds.append("further_article")
        if kinds:
            relations = ["", "_in_content"] if flags & FLAG_BITS["in_content"] else [""]
            if _is_titled(element) or element in main_ancestors:
                relations = [
                    "_around_title" if _is_titled(element) else "_around_article"
                ]
            flags |= sum(
                {FLAG_BITS[kind + relation] for kind in kinds for relation in relations}
            )
            flags |= FLAG_BITS["is_suspect"] * ("" in relations)
        if _is_content(element):
            flags |= FLAG_BITS["in_content"] | FLAG_BITS["in_article"] * (
                element.tag == "article"
            )
            if _is_titled(element):
                flags |= FLAG_BITS["in_titled_content"] | FLAG_BITS[
                    "in_titled_article"
                ] * (element.tag == "article")
        element_flags[element] = flags
    return element_flags


def extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``FEATURES`` order."""
    element_flags = _compute_structure_flags(page)
    total_prose = 1 + page.elements[0].prose
    block_flags = [element_flags[block.element] for block in page.blocks]
    content_prose = sum(
        block.prose
        for block, flags in zip(page.blocks, block_flags)
        if flags & FLAG_BITS["in_content"]
    )
    page_flags = reduce(or_, block_flags, 0)
    text_features = [
        (
            1.0,
            math.log(len(block.text)),
            math.log1p(block.prose),
            block.linked_share,
            block.linked_share if flags & FLAG_BITS["is_suspect"] else 0.0,
            block.text[-1] in SENTENCE_ENDS,
            block.element.tag in ("p", "blockquote", "pre"),
            block.element.tag == "h1",
            block.element.tag in SUBHEADING_TAGS,
            block.element.tag == "li",
            (parent := block.element.parent or block.element).prose / total_prose,
            1 - parent.prose / parent.length,
            parent.has_title,
            parent.has_running_text,
            0.0 if flags & FLAG_BITS["in_content"] else content_prose / total_prose,
            bool(page_flags & ~flags & FLAG_BITS["in_titled_content"]),
            bool(page_flags & ~flags & FLAG_BITS["in_titled_article"]),
        )
        for block, flags in zip(page.blocks, block_flags)
    ]
    flag_features = (
        np.array(block_flags, np.int64)[:, None] >> np.arange(len(STRUCTURE_FLAGS)) & 1
    )
    return np.hstack(
        [
            np.array(text_features).reshape(len(block_flags), len(TEXT_FEATURES)),
            flag_features,
        ]
    )
