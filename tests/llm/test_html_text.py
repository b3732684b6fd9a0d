"""Tests for main content extraction from synthetic HTML pages, with and without semantic markup."""

import random
from math import sqrt
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from billrelay.llm.html_text import (
    FADING,
    LINK_PENALTY,
    MARK_WEIGHT,
    extract_content_blocks,
)
from tests.llm.support import documents, generate_random_words, evaluate_column

FIRST_PARAGRAPH = "The ferry left at dawn, as it always did, and the gulls, being gulls, followed it. Nobody on board minded."
SECOND_PARAGRAPH = "By noon, with the coast gone, the cook had run out of onions, patience and jokes. Lunch was quiet, but hot."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_BLOCKS = [FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]
MENU_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
COMMENT_TEXT = (
    "What a story, really, I loved it, and so, I am told, did my aunt, who reads nothing. "
    * 8
)

PAGES = {
    "semantic markup, unclosed tags and a short article beside a long advert": (
        f'<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul>{MENU_HTML}'
        f'</ul></nav><!-- note --><div class="ad">{COMMENT_TEXT}</div><article><h1>Ferry</h1><p><b>Short<br>one<p>Two</p>'
        f"</article><footer>&copy; {COMMENT_TEXT}</footer>",
        ["Ferry", "Short one", "Two"],
    ),
    "no telling names, so the ratios alone decide": (
        f'<div class="a"><ul>{MENU_HTML}</ul></div><div class="b"><h1>Ferry</h1><div class="c">{ARTICLE_HTML}<h2>Later</h2>'
        '<ul><li>onions<li>jokes</ul></div></div><div class="d"><p>Buy boats now</p><p>Cheap rope</p></div>'
        '<div class="e">Made by nobody, 2020.</div>',
        ["Ferry", *ARTICLE_BLOCKS, "Later", "onions", "jokes"],
    ),
    "nothing but nameless boxes, with comments as long as the article": (
        f"<div><div><ul>{MENU_HTML}</ul></div><div><h1>Ferry</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div>"
        f"<div><div><p>Ann</p><p>{COMMENT_TEXT[:120]}</p></div><div><p>Bo</p><p>{COMMENT_TEXT[:90]}</p></div></div>"
        "<div>Made by nobody, 2020.</div></div>",
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "teasers that are marked up as articles": (
        f'<div class="a"><h1>Ferry</h1>{ARTICLE_HTML}</div><div class="b"><article><p>{COMMENT_TEXT[:80]}</p></article></div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "numbered boxes, with the headline in one of its own": (
        f'<div id="x0"><h1>Ferry</h1></div><div id="x1">{ARTICLE_HTML}</div><div id="x2"><p>Made by nobody.</p></div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a page inside one form": (
        f'<form><p>Search</p><div class="post"><div class="post-header"><h1>Ferry</h1>By nobody</div>{ARTICLE_HTML}</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a layout table": (
        f"<table><tr><td class='l'><ul>{MENU_HTML}</ul><p>Visitors today 12</p><td class='m'>{ARTICLE_HTML}"
        "<tr><td>Made by nobody</table>",
        ARTICLE_BLOCKS,
    ),
    "furniture inside the article, and comments that outweigh it": (
        f'<div id="cookieNotice">{COMMENT_TEXT}</div><main><article><header><h1>Ferry</h1><p>By A. Nobody</p></header>'
        f"{ARTICLE_HTML}<aside>Related</aside><form><label>Mail</label><input><button>Go</button></form>"
        '<div class="share-bar">Share</div><p hidden>x</p><p style="display: none">y</p></article>'
        f'<section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a wrapper whose class only describes the layout": (
        f'<div class="page has-sidebar"><div class="text">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_TEXT}</div></div>',
        ARTICLE_BLOCKS,
    ),
    "wrappers that are named after the furniture beside the article": (
        '<div id="header"><h1>Site</h1></div><div class="content-sidebar-wrap"><article class="post comments-open">'
        f'<h1>Ferry</h1>{ARTICLE_HTML}<div class="comments">{COMMENT_TEXT}</div></article><div class="sidebar">{COMMENT_TEXT}</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "such a wrapper without an article element": (
        f'<div class="page nav-closed"><div class="a"><h1>Ferry</h1>{ARTICLE_HTML}</div><div class="ad">{COMMENT_TEXT}</div></div>'
        '<div class="b">Made by nobody.</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "the only headline is the site's name": (
        f'<div id="header"><h1>Site</h1><p>Boats, daily.</p></div><div class="a"><h2>Ferry</h2>{ARTICLE_HTML}</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a site's name and no article": (
        '<div id="header"><h1>Site</h1><p>Boats, daily.</p></div>',
        [],
    ),
    "references, white space, inline markup and nested blocks": (
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F389;&nbsp;un<i>bro</i>ken <a href='x'>link</a> </p>"
        "<blockquote>before<p>inside</p>after</blockquote><pre>x\n  y</pre><table><tr><td>1<td>2</table></article>",
        ["a&b <p> é🎉 unbroken link", "before", "inside", "after", "x y", "1", "2"],
    ),
    "highlighted code, a table's header row and a linked heading": (
        '<article><h1><a class="header" href="#t">Ferry</a></h1><span class="comment-count">3</span>'
        '<pre><code>x = 1 <span class="hljs-comment"># why</span></code></pre>'
        '<table><tr class="header"><th>Port<tr class="odd"><td>Oban</table></article>',
        ["Ferry", "x = 1 # why", "Port", "Oban"],
    ),
    "a headline in the header of the main element": (
        f"<header><h1>Site</h1></header><main><header><h1>Ferry</h1><p>By nobody</p></header>{ARTICLE_HTML}</main>",
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a post's own header, and a heading that is called one": (
        f'<div class="post"><header><h1>Ferry</h1></header><h2 class="section-header">Dawn</h2>{ARTICLE_HTML}</div>',
        ["Ferry", "Dawn", *ARTICLE_BLOCKS],
    ),
    "the site's name and the headline are both called header": (
        f'<div class="a"><h1 class="site-header">Site</h1><h1 class="page-header">Ferry</h1>{ARTICLE_HTML}</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "a section whose id spells its heading": (
        f'<article>{ARTICLE_HTML}<section id="social-life-on-board"><h2>Social life on board</h2><p>Cards.</p></section>'
        '<section id="social-links"><p>Follow us.</p></section></article>',
        [*ARTICLE_BLOCKS, "Social life on board", "Cards."],
    ),
    "comments as articles inside the article": (
        f'<article><h1>Ferry</h1>{ARTICLE_HTML}<section><article class="comment">{COMMENT_TEXT}</article></section>'
        '<section id="comments"><article>Nice.</article></section>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    **{
        f"a live blog after {num_paragraphs} paragraphs": (
            f"<article><h1>Live</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * num_paragraphs}<article><p>Goal.</p></article><article>{SECOND_PARAGRAPH}",
            ["Live", *[FIRST_PARAGRAPH] * num_paragraphs, "Goal.", SECOND_PARAGRAPH],
        )
        for num_paragraphs in (0, 9)
    },
    **{
        f"a short article with an {heading_tag} in a wrapper that is named after the sidebar": (
            f'<div class="content-sidebar-wrap"><article><{heading_tag}>Ferry</{heading_tag}><p>It left.</p></article>'
            f'<div class="sidebar">{COMMENT_TEXT}</div></div><div>Made by nobody.</div>',
            ["Ferry", "It left."],
        )
        for heading_tag in ("h1", "h2")
    },
    "inline elements with the names of furniture": (
        '<article><p>Closed at <span class="share-price">$41.20</span>.</p>'
        '<p>See <a class="related-link" href="x">the report</a> now.</p></article>',
        ["Closed at $41.20.", "See the report now."],
    ),
    "sections whose ids have everyday words": (
        f'<article>{ARTICLE_HTML}<section id="side-effects"><h2>Side effects</h2><p>Nausea.</p></section>'
        '<section id="social-impact"><p>Few spoke at dinner.</p></section></article>',
        [*ARTICLE_BLOCKS, "Side effects", "Nausea.", "Few spoke at dinner."],
    ),
    "an article that is open for comments and has no headline": (
        f'<article class="post comments-open"><h2>Ferry</h2>{ARTICLE_HTML}</article><div>Made by nobody.</div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "such an article as a plain box, and a box that is all there is": (
        f'<div class="cookie-recipes"><div class="post comments-open"><h2>Ferry</h2>{ARTICLE_HTML}</div></div>',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "an article with its headline inside furniture that was never closed": (
        f'<div id="header"><ul>{MENU_HTML}</ul><article class="sponsored"><h1>Ferry</h1>{ARTICLE_HTML}</article><p>Bye.',
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "bare paragraphs in a box after the headline": (
        f"<h1>Ferry</h1><div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div><p>Made by nobody.</p></div>",
        ["Ferry", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a short price and a short section with everyday names": (
        f'<article>{ARTICLE_HTML}<td><span class="share-price">$4</span></td><section id="side-effects">None.</section>',
        [*ARTICLE_BLOCKS, "$4", "None."],
    ),
    "a lead in the article's own header": (
        f"<article><header><h1>Ferry</h1><p>A crossing without onions.</p></header>{ARTICLE_HTML * 20}</article>",
        ["Ferry", "A crossing without onions.", *ARTICLE_BLOCKS * 20],
    ),
    "a page-wide form around a nameless box": (
        f"<form><div>{ARTICLE_HTML}</div></form><footer>Bye.</footer>",
        ARTICLE_BLOCKS,
    ),
    "an article whose body is an article again": (
        f"<article><h1>Ferry</h1><article>{ARTICLE_HTML}</article></article>",
        ["Ferry", *ARTICLE_BLOCKS],
    ),
    "search boxes and a dialog inside the article": (
        f'<article>{ARTICLE_HTML}<div role="search">Find</div><search>Look</search><div role="alertdialog">Agree?</div>',
        ARTICLE_BLOCKS,
    ),
    "paths that tie": (
        '<div class="x"><p>One, two.</p></div><div class="y"><p>Six, ten.</p></div>',
        ["One, two.", "Six, ten."],
    ),
    "plain text": ("no  markup at all", ["no markup at all"]),
    "broken markup": (
        f"</div></p><![weird[ x ]]><p <>a &#{'9' * 5000}; b</b></p><div",
        ["a � b"],
    ),
    "only furniture": (f"<nav><ul>{MENU_HTML}</ul></nav><footer>Bye.</footer>", []),
    "empty": ("", []),
    "null": (None, []),
    "very long": ("<article>" + ARTICLE_HTML * 10_000, ARTICLE_BLOCKS * 10_000),
    "very deep": (
        "<div><span>" * 30_000 + ARTICLE_HTML + "</em>" * 30_000,
        ARTICLE_BLOCKS,
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    return dict(
        zip(
            PAGES,
            evaluate_column(
                spark,
                [html for html, _ in PAGES.values()],
                extract_content_blocks("text"),
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_content(extracted, case):
    assert extracted[case] == PAGES[case][1]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_column(spark, [], extract_content_blocks("text")) == []


def test_ignores_unrelated_columns(spark):
    pages = documents(spark, [ARTICLE_HTML] * 2).withColumns(
        {"html": lit("<p>Other</p>"), "blocks": lit(1)}
    )
    assert [
        row[0] for row in pages.select(extract_content_blocks("text")).collect()
    ] == [ARTICLE_BLOCKS] * 2


def test_zero_threshold_keeps_all_visible_text(spark):
    page = f'<nav><a href="x">Home</a></nav><div class="ad">Buy</div><article>{ARTICLE_HTML}</article><form>Find</form>'
    assert evaluate_column(
        spark, [page], extract_content_blocks("text", threshold=0)
    ) == [["Home", "Buy", *ARTICLE_BLOCKS, "Find"]]


def generate_random_page(rng, path=()):
    """Return random nested HTML with non-semantic class names, and its blocks as (path, text, is_link) tuples."""
    html, blocks = "", []
    for _ in range(rng.randint(1, 4)):
        if len(path) < 3 and rng.random() < 0.6:
            class_name = rng.choice("xyz")
            child_html, child_blocks = generate_random_page(rng, (*path, class_name))
            html = f'{html}<div class="{class_name}">{child_html}</div>'
            blocks = blocks + child_blocks
        else:
            tag = rng.choice(("p", "h2"))
            is_link = rng.random() < 0.2
            text = rng.choice((" ", ", ")).join(
                generate_random_words(rng, rng.choice((1, 8, 40)))
            )
            html += f"<{tag}>{f'<a href=x>{text}</a>' if is_link else text}</{tag}>"
            blocks.append(((*path, tag), text, is_link))
    return html, blocks


def plain_ratios(blocks):
    """Reference extractor: compute ratios per tag path, smooth over all path pairs, combine and apply the threshold."""
    text_ratios = {}
    punct_ratios = {}
    link_density = {}
    for path in {path for path, _, _ in blocks}:
        path_blocks = [
            (text, is_link)
            for block_path, text, is_link in blocks
            if block_path == path
        ]
        link_density[path] = sum(
            len(text) * is_link for text, is_link in path_blocks
        ) / sum(len(text) for text, _ in path_blocks)
        text_ratios[path] = (
            sum(len(text) for text, _ in path_blocks)
            * (1 - link_density[path])
            / sqrt(len(path_blocks))
        )
        punct_ratios[path] = (
            sum(text.count(",") for text, _ in path_blocks)
            * (1 - link_density[path])
            / sqrt(len(path_blocks))
        )

    def smooth_ratio(ratios, path):
        distances = {
            other: len(path)
            + len(other)
            - 2
            - 2 * len(commonprefix([path[:-1], other[:-1]]))
            for other in ratios
        }
        return max(
            ratios[other] * FADING**distance for other, distance in distances.items()
        )

    scores = {
        path: smooth_ratio(text_ratios, path)
        + MARK_WEIGHT * smooth_ratio(punct_ratios, path)
        for path in text_ratios
    }
    content_paths = {
        path
        for path in scores
        if scores[path] * (1 - LINK_PENALTY * link_density[path])
        >= max(1, *scores.values()) / 2
    }
    return [text for path, text, _ in blocks if path in content_paths]


def test_extraction_matches_reference_implementation(spark):
    pages, blocks = zip(
        *(generate_random_page(random.Random(seed)) for seed in range(300))
    )
    expected = list(map(plain_ratios, blocks))
    assert 0.2 < sum(map(len, expected)) / sum(map(len, blocks)) < 0.8
    assert evaluate_column(spark, pages, extract_content_blocks("text")) == expected
