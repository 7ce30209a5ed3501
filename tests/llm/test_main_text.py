"""Tests for main text extraction from HTML. All test pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitweave.llm.jobs import page_texts, read_table
from remitweave.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import to_multiset, documents

LONG_PARAGRAPH = " ".join(
    ["The mill stood by the river, and it was older than any of the houses."] * 4
)
MEDIUM_PARAGRAPH = (
    "It was rebuilt in the spring, when the water had gone down and the road was dry."
)
KEYWORDS = " ".join(["cheap mills bargain wheels discount flour"] * 6)
LINKS = "<div><a href='/a'>Home</a> | <a href='/b'>About us</a> | <a href='/c'>Shop</a></div>"
NESTING_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in ("h1", "article", "form", "header", "main")
        for slash in ("", "/")
    ),
    *("<div class=ad>", "<span class=ad>", "</div>", "<p hidden>", LONG_PARAGRAPH),
]


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        (
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        ([LINKS, "Short.", LINKS, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        (["Log in", LONG_PARAGRAPH, "Share this", LINKS], [LONG_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, LINKS],
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([LONG_PARAGRAPH, LINKS, MEDIUM_PARAGRAPH, LINKS], [LONG_PARAGRAPH]),
        ([LINKS, MEDIUM_PARAGRAPH, LINKS], [MEDIUM_PARAGRAPH]),
        ([KEYWORDS, LONG_PARAGRAPH, KEYWORDS], [LONG_PARAGRAPH]),
        (
            [LINKS, "<h1>The mill</h1>", LONG_PARAGRAPH, "<h2>More</h2>", LINKS],
            ["The mill", LONG_PARAGRAPH],
        ),
        ([f"<a href='/x'>{LONG_PARAGRAPH}</a>", f"&copy; {LONG_PARAGRAPH}"], []),
        (
            [LINKS, "<ul><li>May 3</ul>", LONG_PARAGRAPH, "<ul><li>rye<li>oats</ul>"],
            [LONG_PARAGRAPH, "rye", "oats"],
        ),
    ],
)
def test_classifies_unmarked_blocks_by_features_and_context(blocks, kept):
    assert main_text("".join(f"<div>{block}</div>" for block in blocks)) == "\n".join(
        kept
    )


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<html><head><title>Title</title><style>p {{}}</style></head><body class="sidebar">
        <form><header><h1>Site</h1></header><div id="cookie-notice">{LONG_PARAGRAPH}</div>
        <div class="has-sidebar"><article><header><h1>The mill</h1><p>By a writer</p></header>
        <p>{LONG_PARAGRAPH}<span class="ad">Buy!</span><script>let p = "</p>";</script></p><!-- {LONG_PARAGRAPH} -->
        <div class="ad-slot"><p>{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}<p>Yes.<form><p>{LONG_PARAGRAPH}</p></form>
        <p>See <a href="/w">the wheel</a> too.</p>{LINKS}
        <section class="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article></div>
        <aside>{LONG_PARAGRAPH}</aside><p>{LONG_PARAGRAPH}</p><footer>{LONG_PARAGRAPH}</footer></form>"""
    assert main_text(page) == f"The mill\n{LONG_PARAGRAPH}\nYes.\nSee the wheel too."


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='sidebar-right'><h1>Title</h1><p>{0}<div class='sidebar'>{0}</div></div>",
        "<h1>Title</h1><div class='post-body'><p>{0}</div><div>Print</div>",
        "<main><article><h1>Title</h1><p>{0}</article><div>{0}</div></main>",
        "<article>A teaser</article>{1}<h1>Title</h1><p>{0}",
        "{1}<div class='sidebar-left'><h1>Title</h1><p>{0}<aside>{0}</aside></div>",
        "<article class='post comments-open'><h1>Title</h1><p>{0}</article><p>{0}<p>{0}",
        "<form>{1}<h1>Title</h1><p>{0}</form><p>&copy; The mill",
        "<div id=header><h1>Site</h1></div><h2>Title</h2><p>{0}",
        "<header>Site</header><div class=entry><header><h1>Title</h1></header><p>{0}</div>",
        "<article><h1>Title</h1><article><p>{0}</article></article>",
    ],
)
def test_uses_markup_hints_only_when_plausible(layout):
    assert main_text(layout.format(LONG_PARAGRAPH, LINKS)) == f"Title\n{LONG_PARAGRAPH}"


@pytest.mark.parametrize(
    "trailer",
    [
        "<div class='commentList'><p>{0}</div><div id='SIDEBAR'><p>{0}</div>",
        "<ol class='commentlist'><li>{0}</ol><div id='respond'><p>{0}</div>",
        "<div aria-label='Advertisement'>{0}</div>",
        "<h3>12 Comments</h3><h4>Ann wrote</h4><p>{0}<h3>Leave a reply</h3><p>{0}",
        "<section><h2>Kommentare (2)</h2><p>Ja.<p>{0}</section>",
    ],
)
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_removes_trailing_comments_and_ads(around, trailer):
    page = f"<{around}><h1>Title</h1><p>{LONG_PARAGRAPH}</p>{trailer.format(LONG_PARAGRAPH)}</{around}>"
    assert main_text(page) == f"Title\n{LONG_PARAGRAPH}"


def test_removes_sibling_and_nested_articles_of_main_article():
    other_article = f"<article><h3>Ann</h3><p>{LONG_PARAGRAPH}</article>"
    page = f"<main>{other_article}<article><h1>Title</h1><p>{LONG_PARAGRAPH}</p>{other_article}</article></main>"
    assert main_text(page) == f"Title\n{LONG_PARAGRAPH}"


@pytest.mark.parametrize(
    "blocks",
    [
        [
            LONG_PARAGRAPH,
            "<h2>Comments</h2>",
            LONG_PARAGRAPH,
            "<h2>Strings</h2>",
            LONG_PARAGRAPH,
        ],
        ["<h4>3 comments</h4>", LONG_PARAGRAPH],
        [
            LONG_PARAGRAPH,
            "<h2>Responses</h2>",
            LONG_PARAGRAPH,
            "<h2>Comments on the method</h2>",
            LONG_PARAGRAPH,
        ],
    ],
)
def test_article_section_is_not_misclassified_as_comments(blocks):
    page = "<article>" + "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page) == re.sub("<[^>]*>", "", "\n".join(blocks))


@pytest.mark.parametrize(
    "inside",
    [
        f"<h1><a href=/a>Title</a></h1><p>{LONG_PARAGRAPH}</p><h2><a href=#b>More</a></h2><p>{LONG_PARAGRAPH}</p>",
        f"<p>{LONG_PARAGRAPH}</p><p><a href=/report>The whole report</a></p><p>{LONG_PARAGRAPH}</p>",
        f"<p>{LONG_PARAGRAPH}</p><p>It holds <span class=market-share>41</span> <b class=share>%</b>.</p>",
        f"<p>{LONG_PARAGRAPH}</p><section id=related-work><h2>Related work</h2><p>{LONG_PARAGRAPH}</p></section>",
        f"<p>{LONG_PARAGRAPH}</p><div id=social-history><p>{LONG_PARAGRAPH}</p><p>So it was.</p></div>",
        f"<header><h1>Title</h1><p>{MEDIUM_PARAGRAPH}</p></header><p>{LONG_PARAGRAPH}</p>",
    ],
)
def test_keeps_article_except_notices_and_suspected_boilerplate_without_prose(inside):
    trailer = (
        f"<div class=related-reading><h3>Read on</h3><p>{MEDIUM_PARAGRAPH}</p></div>"
    )
    trailer += "<div>Advertisement</div><p>We use cookies. Accept all</p>"
    expected = re.sub("<[^>]*>", "", re.sub("</(p|h1|h2)>", "\n", inside)).strip()
    assert main_text(f"{LINKS}<article>{inside}{trailer}</article>") == expected


@pytest.mark.parametrize(
    "sentence", ["Старая мельница стояла у реки. ", "老磨坊坐落在河边，年代久远。"]
)
def test_detects_non_latin_prose_by_length_and_link_density(sentence):
    assert (
        main_text(f"{LINKS}<div>{sentence * 8}</div>{LINKS}") == (sentence * 8).strip()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([LONG_PARAGRAPH, MEDIUM_PARAGRAPH, "Short.", KEYWORDS, LINKS]),
        max_size=9,
    )
)
def test_pages_without_hints_match_two_pass_reference(texts):
    label_by_text = {
        LONG_PARAGRAPH: "good",
        MEDIUM_PARAGRAPH: "likely" if LONG_PARAGRAPH in texts else "good",
        "Short.": "short",
    }
    labels = [label_by_text.get(text, "bad") for text in texts]

    def is_content(index):
        sides = labels[:index][::-1], labels[index + 1 :]
        nearest_definite = [
            next((label for label in side if label in ("good", "bad")), "bad")
            for side in sides
        ]
        nearest_non_short = [
            next((label for label in side if label != "short"), "bad") for side in sides
        ]
        if labels[index] == "short":
            return "good" in nearest_definite and "bad" not in nearest_non_short
        return labels[index] == "good" or (
            labels[index] == "likely" and "good" in nearest_definite
        )

    expected = [text for index, text in enumerate(texts) if is_content(index)]
    assert main_text("".join(f"<div>{text}</div>" for text in texts)) == "\n".join(
        expected
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = """<nav><a href=/>Home<article><p> A &amp;amp; B&#233;&#x21;\n &lt;b&gt;<b>bo</b>ld<br>on
        <p><i>open<br><br>next<ul><li>one<li>two</ul><table><tr><td>x<td>y</table></span>tail"""
    assert main_text(page) == "A &amp; Bé! <b>bold on\nopen\nnext\none\ntwo\nx\ny\ntail"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/![]-&#;= "a', "<p>", "</div>", "<![", "&#" + "9" * 5000])
    )
)
def test_malformed_html_yields_trimmed_blocks_without_raising(fragments):
    text = main_text("<main>" + "".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(NESTING_FRAGMENTS), max_size=12))
def test_arbitrary_tag_nesting_yields_only_input_words(fragments):
    assert set(main_text(" ".join(fragments)).split()) <= set(LONG_PARAGRAPH.split())


def test_handles_edge_case_pages(spark):
    nested_html = "<article>" + "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}</p>" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, LINKS),
        (None, LONG_PARAGRAPH),
        (5, nested_html),
        (5, nested_html),
    ]
    pages = documents(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    texts = ["", "", "", LONG_PARAGRAPH, *["\n".join([LONG_PARAGRAPH] * 5000)] * 2]
    expected = [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    assert to_multiset(extract_main_text(pages).drop("html")) == to_multiset(expected)


def test_job_extracts_all_article_blocks(spark, medium_tables):
    expected = []
    for page in read_table(spark, medium_tables, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(page_texts(spark, medium_tables)) == to_multiset(expected)
