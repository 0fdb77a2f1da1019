"""Tests for article extraction. The sites and their malformed HTML are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from lakeprep.llm.dom import parse_html
from lakeprep.llm.html_extraction import extract_main_text
from lakeprep.llm.queries import page_articles
from lakeprep.llm.wrapper import Slot, SiteTemplate, match_trees
from lakeprep.sources.rows import from_rows
from tests.compare import assert_rows
from tests.llm.corpus import random_words, read_rows, with_conflicting_columns

COOKIE_NOTICE = "We store small files on your device. By going on you agree to all of our terms of use."
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <a> <li> <td> <nav> < x y".split()
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{ad}</aside><footer>{ad}</footer></article>
        <section id=comments><article>{comments}</article></section></main>
        <form>{notice}<button>OK</button></form>""",
    "named": """<form><div class="page has-sidebar"><div id=menu>{links}</div><div class=post><h1>
        {title}</h1><div class=entry>{body}<div class=ad-slot>{ad}</div></div></div>
        <div class=comments>{comments}</div><p class=cookie-bar>{notice}</div></form>""",
    "opaque": """<div class=k><div class=a>{links}</div><div class=b>{ad}</div><div class=c><h1>
        {title}</h1>{body}<p>Thanks for reading.</p><div class=g>{notice}</div></div><div class=d>
        {comments}</div></div><div class=e>{notice} {notice}</div>""",
    "bare": """<div>{links}</div><div><p>{notice}</div><div><h1>{title}</h1>{body}</div><div>
        <h3>Replies</h3>{comments}</div><div>All rights reserved.</div>""",
    "boxes": """<div class=a>{links}</div><div class=b>{ad}</div><div class=c><h1>{title}</h1>
        {boxes}</div><div class=d><p>{ad}<p>{ad}<p>{ad}</div><div class=e>{notice}</div>""",
    "teasers": """<div class=c><h1>{title}</h1>{body}</div><div><article>{ad}</article></div>""",
    "nested": """<article><h1>{title}</h1>{body}<div><article>{ad}</article></div></article>""",
    "wrapped": """<div class=top><h1>Site</h1></div><div class=content-sidebar-wrap><div>
        <div class=post-header><h1>{title}</h1></div><div class=text>{body}</div></div>
        <div class=sidebar>{ad}</div></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h1>{title}</h1>{body}<td>{ad}
        <tr><td>All rights reserved.</table>""",
}


def generate_site_pages(layout, n_pages):
    """Yield the HTML and expected article text for each page."""
    rng = random.Random(0)
    for _ in range(n_pages):
        title, *paragraphs = (
            " ".join(random_words(rng, n)) for n in [5, *[40] * rng.randint(1, 5)]
        )
        comments = (" ".join(random_words(rng, 25)) for _ in range(rng.randrange(9)))
        markup = SITE_TEMPLATES[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            links=" | ".join(
                f"<a href=/{word}>{word} news</a>" for word in random_words(rng, 6)
            ),
            comments="".join(
                f"<div><b>reader</b><p>{text}</p></div>" for text in comments
            ),
            ad=" ".join(random_words(rng, 20)),
            notice=COOKIE_NOTICE,
        )
        yield markup, "\n".join([title, *paragraphs])


def extract(*markups):
    trees = list(map(parse_html, markups))
    return list(map(SiteTemplate(trees).extract, trees))


def make_pages(spark, rows):
    return with_conflicting_columns(
        from_rows(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize("layout", SITE_TEMPLATES)
@pytest.mark.parametrize("n_pages", [2, 30])
def test_learns_site_template_from_pages(layout, n_pages):
    markups, articles = zip(*generate_site_pages(layout, n_pages), strict=True)
    assert extract(*markups) == list(articles)


@pytest.mark.parametrize(
    "layout", [name for name in SITE_TEMPLATES if name != "opaque"]
)
def test_extracts_article_from_single_page_and_duplicates(layout):
    [(markup, article)] = generate_site_pages(layout, 1)
    assert extract(markup) == [article]
    assert extract(*(f"{markup}<!-- {n} -->" for n in range(9))) == [article] * 9


def test_preserves_text_shared_by_two_articles():
    markups = [f"<article><h1>Same title</h1><p>{text}</article>" for text in "ab"]
    assert extract(*markups) == ["Same title\na", "Same title\nb"]


def test_tree_matching_preserves_order_and_ancestry():
    wrapper = Slot(
        "body", [Slot("ul", [Slot("")]), Slot("div", [Slot("ol", [Slot("")])])]
    )
    assert match_trees(wrapper, parse_html("<div><ol>a</ol></div><ul>b</ul>"), {}) == (
        4,
        {0: 1},
    )
    assert match_trees(wrapper, parse_html("<ul>a</ul><ol>b</ol>"), {}) == (3, {0: 0})


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x1F4E1; &copy\n\t c<b>d</b>e<br>f",
            "a &lt; bé📡 © cde\nf",
        ),
        (
            '<title>t</title><script>"</p><p>x"</SCRIPT ><p title="a>b">1 < 2<!-- <p>y -->',
            "1 < 2",
        ),
        (
            "<p>a<span hidden>b</span><svg/> c<p style='display: none'>d<p>e <a href=x",
            "a c\ne",
        ),
        (
            "<article>a<ul><li>b<li><a>c</a> too</ul>d<table><td>e<td>f",
            "a\nb\nc too\nd\ne\nf",
        ),
        ("<nav><a>menu</a><article><h1>a</h1>b", "a\nb"),
        ("<article><p><a href=x>only a link</a></article>", "only a link"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert extract(markup) == [text]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP_TOKENS))))
def test_aligns_arbitrary_malformed_html(token_lists):
    assert len(extract(*map("".join, token_lists))) == len(token_lists)


def test_extract_main_text_handles_edge_case_rows(spark):
    [(html_a, article_a), (html_b, article_b)] = generate_site_pages("opaque", 2)
    lines = [[f"{page} {n}" for n in range(8000)] for page in "ab"]
    long_html = [
        ("<div class=x>{}</div><div class=y>{}</div>" * 4000).format(*texts)
        for texts in lines
    ]
    rows = [(None, "HTTP://me@A.example:80/1", html_a, article_a)]
    rows += [(1, "//a.example", html_b, article_b)] * 2
    rows += [
        (2, "https://a.example", None, ""),
        (3, None, "", ""),
        (4, None, "<p>x", "x"),
    ]
    rows += [
        (5 + n, "http://long", f"<article>{long_html[n]}", "\n".join(lines[n]))
        for n in (0, 1)
    ]
    pages_df = make_pages(spark, [row[:3] for row in rows]).withColumn("text", lit(1))
    assert_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert_rows(extract_main_text(make_pages(spark, [])), [])


def test_large_host_is_split_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    markups, articles = zip(*generate_site_pages("opaque", 800), strict=True)
    rows = [
        (n, f"https://large.example/{n}", markup) for n, markup in enumerate(markups)
    ]
    actual = (
        extract_main_text(make_pages(spark, rows))
        .select("text", spark_partition_id())
        .collect()
    )
    assert sorted(text for text, _ in actual) == sorted(articles)
    assert len({partition_id for _, partition_id in actual}) > 3


def test_sample_page_text_matches_article_elements(spark, data_dir):
    expected = []
    for page_id, url, markup in read_rows(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append(
            (page_id, url, text := "\n".join(filter(None, texts)), len(text))
        )
    assert_rows(page_articles(spark, data_dir), expected)
