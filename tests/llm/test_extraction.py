import html
import re
from dataclasses import replace
from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearmark.llm import jobs
from nearmark.llm.block_features import extract_block_features
from nearmark.llm.composed_pages import CONTENT, PageComposer
from nearmark.llm.extraction import CAPACITY_PER_LOG_ODDS, MainTextExtractor
from nearmark.llm.min_cut import min_cut_source_side
from nearmark.llm.page_blocks import parse_page

FIRST_PARAGRAPH = "The river rose overnight and closed the lower road, so the market moved up to the school yard."
SECOND_PARAGRAPH = "Traders said that the day went well, although the stalls had to be packed away before the evening."
READER_COMMENT = "I read this with great interest, and I would like to add a long remark of my own about the river."
MENU = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)).filter(
            lambda edge: edge[0] != edge[1]
        )
    ),
)
def test_min_cut_returns_smallest_optimal_labelling(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, is_selected in zip(gains, labels) if is_selected
        ) - cut_weight, -sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


def test_job_extracts_article_from_each_page(spark, corpus):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: (row.url, extract_article(row.html))
        for row in spark.read.parquet(f"{corpus}/pages.parquet").collect()
    }
    actual = jobs.html_extraction(spark, corpus).collect()
    assert {row.page_id: (row.url, row.text) for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


@pytest.fixture(scope="module")
def general():
    return MainTextExtractor.train()


@pytest.fixture(scope="module", params=["general", "fitted"])
def extractor(request, general):
    if request.param == "general":
        return general
    spark, corpus = map(request.getfixturevalue, ("spark", "corpus"))
    return MainTextExtractor.fit(spark.read.parquet(f"{corpus}/pages.parquet"))


BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Wet.</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1></header><main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<p>Wet."
        f"<div class=ad-slot>{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}</article>"
        f"<section id=userComments><article><p>{READER_COMMENT}</p></article></section></main>"
    ),
    "unmarked": f"{MENU}<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Wet.</p><p>{SECOND_PARAGRAPH}</p></div><div><div>Imprint</div></div>",
    "class names": (
        f'<form><div class="page has-sidebar">{MENU}<div class="post"><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><ul><li>Wet.'
        f'<li>{SECOND_PARAGRAPH}</ul></div><div class="sidebar"><p>{READER_COMMENT}</p></div></div></form>'
    ),
    "comments under a heading": (
        f"{MENU}<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Wet.</p><p>{SECOND_PARAGRAPH}</p></div>"
        f"<div><h3>4 Comments:</h3>{f'<p>{READER_COMMENT}</p>' * 4}</div>"
    ),
    "comments inside the article": (
        f"<main><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Wet.<p>{SECOND_PARAGRAPH}</p><article><p>{READER_COMMENT}</article>"
        f"<section><div><h2>Kommentare (1)</h2></div><p>{READER_COMMENT}</section></article><article><p>{READER_COMMENT}</article></main>"
    ),
    "body in an inner article": f"<article><h1>Flood</h1><article><p>{FIRST_PARAGRAPH}<p>Wet.<p>{SECOND_PARAGRAPH}</article></article>",
    "a body without adverts": f'<article><h1>Flood</h1><div class="article-body ad-free">{BODY}</div></article>',
    "a layout named after its sidebar": (
        f'<h1>Site</h1><div class="layout sidebar-right"><article><h2>Flood</h2>{BODY}</article></div>'
    ),
    "a form around everything": f'<form id="aspnetForm">{MENU}<article><h2>Flood</h2>{BODY}</article></form>',
    "comments far longer than the article": (
        f'<div class="content-sidebar-wrap"><article><h1>Flood</h1>{BODY}</article></div>'
        f'<div id="comments">{f"<p>{READER_COMMENT} {READER_COMMENT}</p>" * 30}</div>'
    ),
    "sloppy": (
        f'<ARTICLE><h1 title="a > b">Fl<b>ood</h1><script>"</p><p>no"</script><!-- <p>no --><p>{FIRST_PARAGRAPH}'
        '<svg><path d="1"/><text>no</text></svg></p><p hidden>no</p><p>\n Wet&#46;<button>Share</button>'
        f"<p>{SECOND_PARAGRAPH}<form>{READER_COMMENT}</form>"
    ),
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_different_layouts(extractor, page):
    assert (
        extractor.main_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nWet.\n{SECOND_PARAGRAPH}"
    )


def test_keeps_article_sections_with_comment_like_headings(extractor):
    page = f"<article><h1>Flood</h1><h2>Comments</h2><p>{FIRST_PARAGRAPH}<section><h2>Comments on the plan</h2><p>{SECOND_PARAGRAPH}"
    assert (
        extractor.main_text(page)
        == f"Flood\nComments\n{FIRST_PARAGRAPH}\nComments on the plan\n{SECOND_PARAGRAPH}"
    )
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<section><h2>Responses</h2><p>{SECOND_PARAGRAPH}</section>"
    page += f"<div><h2>2 Responses</h2>{READER_COMMENT}"
    assert (
        extractor.main_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nResponses\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "name, heading",
    [
        ("discussion", "Discussion"),
        ("related-work", "Earlier floods"),
        ("ad-revenue", "Ad revenue"),
    ],
)
@pytest.mark.parametrize("before, after", [(1, 1), (1, 0), (20, 20), (20, 0)])
def test_keeps_article_prose_despite_boilerplate_like_section_id(
    extractor, name, heading, before, after
):
    section = (
        f'<section id="{name}"><h2>{heading}</h2><p>{SECOND_PARAGRAPH}</p></section>'
    )
    page = f"{MENU}<article><h1>Flood</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * before}{section}{f'<p>{FIRST_PARAGRAPH}</p>' * after}</article>"
    assert extractor.main_text(page).split("\n") == [
        "Flood",
        *[FIRST_PARAGRAPH] * before,
        heading,
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH] * after,
    ]


def test_drops_boilerplate_links_inside_article_and_boilerplate_prose_outside(
    extractor,
):
    related_links = '<ul class="related"><li><a href="/1">Storm hits the coast</a><li><a href="/2">Bridge reopens</a></ul>'
    share_links = (
        '<div class="share"><a href="/mail">Mail</a> <a href="/print">Print</a></div>'
    )
    article = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{share_links}<p>{SECOND_PARAGRAPH}</p>{related_links}</article>"
    page = f'<main>{article}<div class="related"><p>{READER_COMMENT}</p></div></main>'
    assert extractor.main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_extraction_depends_on_classifier_and_edge_weights(spark, general):
    page = f'{MENU}<div><p>{FIRST_PARAGRAPH}</p><div>See <a href="/map">this map</a></div><p>{SECOND_PARAGRAPH}</p></div>'
    pages_df = spark.createDataFrame(
        [(1, "u", page)], "page_id bigint, url string, html string"
    )
    ablations = (
        {},
        {"adjacency": 0, "siblinghood": 0},
        {"weights": (0,) * len(general.weights)},
    )
    texts = [
        replace(general, **overrides).extract(pages_df).first().text
        for overrides in ablations
    ]
    assert texts == [
        f"{FIRST_PARAGRAPH}\nSee this map\n{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        "",
    ]


def test_block_error_rate_is_low_on_held_out_synthetic_pages(general):
    composer = PageComposer([FIRST_PARAGRAPH, SECOND_PARAGRAPH, READER_COMMENT], seed=1)
    n_errors = 0
    n_blocks = 0
    for page in (composer.page() for _ in range(300)):
        labels = [block.text.startswith(CONTENT) for block in parse_page(page).blocks]
        extracted_labels = [
            line.startswith(CONTENT) for line in general.main_text(page).splitlines()
        ]
        n_errors = (
            n_errors
            + extracted_labels.count(False)
            + sum(labels)
            - sum(extracted_labels)
        )
        n_blocks = n_blocks + len(labels)
    assert n_errors < 0.02 * n_blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<a href=",
                "</a>",
                "<li>",
                "<svg>",
                "</div>",
                "<",
                ">",
                '"',
                "&#",
                "x ",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_yields_normalized_lines(general, fragments):
    text = general.main_text("<article>" + "".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    deeply_nested_html = (
        "<article>" + "<div>a &amp; b" * 20_000 + "</b></span>" * 20_000
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU),
        (4, "u", deeply_nested_html),
        (None, "u", f"<p>{FIRST_PARAGRAPH}"),
        (None, "u", f"<p>{FIRST_PARAGRAPH}"),
    ]
    rows.append((5, "u", f"<article>&#{'9' * 5000};</article>"))
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS text", "2 AS look")
    actual = MainTextExtractor.fit(pages_df).extract(pages_df).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "\n".join(["a & b"] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "�",
    ]
    assert (
        MainTextExtractor.fit(pages_df.limit(0)).extract(pages_df.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize("smoothness", [1.5, 20])
def test_short_pages_match_brute_force_labelling(general, smoothness):
    extractor = replace(general, adjacency=smoothness)

    def extract_by_brute_force(page):
        features = extract_block_features(page)
        gains = [
            round(CAPACITY_PER_LOG_ODDS * sum(row * extractor.weights))
            for row in features
        ]
        edges = list(extractor._edges(page.blocks, features))

        def objective(labels):
            cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(compress(gains, labels)) - cut_weight, -sum(labels)

        best_labels = max(product([False, True], repeat=len(gains)), key=objective)
        return "\n".join(block.text for block in compress(page.blocks, best_labels))

    short_layouts = [
        layout for layout in LAYOUTS.values() if len(parse_page(layout).blocks) <= 12
    ]
    assert len(short_layouts) >= 3
    for layout in short_layouts:
        assert extractor.main_text(layout) == extract_by_brute_force(parse_page(layout))
