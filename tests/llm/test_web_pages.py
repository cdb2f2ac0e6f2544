"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegraph.llm import markup
from tastegraph.llm.markup import Page
from tastegraph.llm.tables import read_corpus_table
from tastegraph.llm.web_pages import TemplateRemoval
from tests.comparison import data_dir
from tests.llm.corpus import sort_nulls_first, make_prose
from tests.samples import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <tr> <svg> </svg> <a> </a> <main> <!-- < > x &lt; ="'.split()
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text, 1 < 2": "just text, 1 < 2",
    "<P>a&amp;b &#233;&#x1F600;\n\t c<b>d</b></P><p><i>e<br>f<p>g": "a&b é😀 cd\ne\nf\ng",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept': "kept",
    "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f</form><footer>f</footer>": "kept",
    '<div class="ad">x</div><div id=cookie-notice>x</div><div class="has-sidebar lead">kept</div>': "kept",
    '<p>out<article><header><h1>Head</h1></header><p>body<div class="comments"><article>c</article>': "Head\nbody",
    '<ul><li><a href="/">Home</a><li>see <a href="/">this</a> for more</ul>': "see this for more",
    '<p>a<span hidden>x<span>y</span>z</span>b<span style="display: none">x</span></p>': "ab",
    "<table><tr><td>1<td>2<tr><td>3</table></div></p>after<script>open": "1\n2\n3\nafter",
    "<form>search<main>kept &#" + "9" * 5_000: "kept \ufffd",
    '<div class="content-sidebar-wrap"><article>story</article><div class="sidebar">at some length</div>': "story",
    '<article class="post comments-open">story</article><div id="comments"><article>a long reply': "story",
    "<p>top<form><article>story<form>search</form></article></form>": "story",
    '<article><h2 id="social-policy">Policy</h2><section id="related-work">Work</section>': "Policy\nWork",
    '<p>The <span class="share-price">12.5</span> price.<span class="ad">Buy</span>': "The 12.5 price.",
    "<main><p>the whole story</p></main><article>teaser</article>": "the whole story",
    "<main><h1>Head</h1><p>the whole story</p><article>more</article></main>": "Head\nthe whole story\nmore",
    '<article>story</article><article class="comment">a much longer reply</article>': "story",
    "<div>" * 20_000 + make_prose(0, 20_000): make_prose(0, 20_000),
}


def make_page(body):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<div><div>Welcome to one</div><div><p>{body}</p><p>Write to us.</p></div><div>Imprint of one</div></div>"


def test_strips_markup_and_explicit_boilerplate_from_standalone_pages(spark):
    urls = [None, "", "no host", "https://example.com/"]
    rows = [
        (n // 2 or None, urls[n % 4], html)
        for n, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ] * 2
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["host", "text", "template", "main"], F.lit(0))
    )
    expected = [
        (page_id, url, EXPECTED_TEXT_BY_HTML[html], len(EXPECTED_TEXT_BY_HTML[html]), 0)
        for page_id, url, html in rows
    ]
    assert collect_sorted_rows(TemplateRemoval().extract(pages)) == sort_nulls_first(
        expected
    )


@pytest.mark.usefixtures("either_scale")
def test_removes_subtrees_only_when_repeated_across_host(spark):
    rows = [
        (
            n,
            f"https://user@ONE.example:80{n}/{n}",
            make_page(make_prose(n) + "<p>Quoted." * (n < 4)),
        )
        for n in range(40)
    ]
    expected = [(n, make_prose(n) + "\nQuoted." * (n < 4), 3) for n in range(40)]
    rows += [
        (n, f"http://copies.example/?v={n}", make_page("Same.")) for n in range(40, 50)
    ]
    expected += [
        (n, "Welcome to one\nSame.\nWrite to us.\nImprint of one", 0)
        for n in range(40, 50)
    ]
    rows += [
        (n, "//news.example", f"<article><p>{n}<p>Share this.{'<p>Often.' * (n % 2)}")
        for n in range(50, 70)
    ]
    expected += [(n, f"{n}" + "\nOften." * (n % 2), 1) for n in range(50, 70)]
    extracted_df = TemplateRemoval().extract(make_df(spark, rows, PAGES_SCHEMA))
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_template_blocks")
        == expected
    )


@pytest.mark.usefixtures("either_scale")
def test_removes_section_templates_on_large_host_but_keeps_quotes_in_articles(spark):
    def make_section_page(n):
        return f"<div>Section {n % 5}</div><p>Story {n}</p><div>Desk {n % 5}</div>"

    rows = [
        (n, f"https://large.example/{n}", make_section_page(n))
        for n in [0, *range(300)]
    ]
    expected = [(n, f"Story {n}", 2) for n in [0, *range(300)]]
    rows += [
        (300, "https://large.example/", f"<article>{make_section_page(300)}"),
        (301, "//other.example", rows[0][2]),
    ]
    expected += [
        (300, "Section 0\nStory 300\nDesk 0", 0),
        (301, "Section 0\nStory 0\nDesk 0", 0),
    ]
    rows += [(302, "https://large.example/", None), (303, None, "<div>Section 0</div>")]
    expected += [(302, "", 0), (303, "Section 0", 0)]
    extracted_df = TemplateRemoval().extract(make_df(spark, rows, PAGES_SCHEMA))
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_template_blocks")
        == expected
    )


@pytest.mark.usefixtures("either_scale")
def test_unmarked_block_removal_matches_reference_text_and_slot_counts(spark):
    rng = random.Random(0)
    rules = TemplateRemoval(many_pages=12)
    pages_by_host = defaultdict(dict)
    for page_id in range(150):
        static_blocks = {
            name: f"Always {name} {rng.randrange(n_variants)}"
            for name, n_variants in [("top", 1), ("end", 4)]
        }
        blocks = static_blocks | {
            "teaser": make_prose(-page_id, 4),
            "rare": make_prose(-page_id, 5),
            "essay": make_prose(-page_id, 70),
        }
        probabilities = {
            "top": 0.9,
            "end": 0.8,
            "teaser": 0.6,
            "rare": 0.1,
            "essay": 0.7,
        }
        blocks = {
            name: text
            for name, text in blocks.items()
            if rng.random() < probabilities[name]
        }
        pages_by_host[min(rng.randrange(12), rng.randrange(12))][page_id] = blocks | {
            "story": make_prose(page_id, 150)
        }

    rows, expected = [], []
    for host, pages in pages_by_host.items():
        min_support = max(
            rules.min_pages, min(rules.min_share * len(pages), rules.many_pages)
        )
        for page_id, blocks in pages.items():
            retained_texts = []
            for name, text in blocks.items():
                pages_with_slot = [other for other in pages.values() if name in other]
                mean_text_share = sum(
                    len(other[name]) / sum(map(len, other.values()))
                    for other in pages_with_slot
                ) / len(pages_with_slot)
                is_frequent_text = (
                    sum(other[name] == text for other in pages_with_slot) >= min_support
                )
                retained_texts += (
                    []
                    if is_frequent_text
                    or (
                        len(pages_with_slot) >= min_support
                        and mean_text_share < rules.max_slot_share
                    )
                    else [text]
                )
            rows.append(
                (
                    page_id,
                    f"//{host}.example",
                    "".join(f"<div id={n}>{t}</div>" for n, t in blocks.items()),
                )
            )
            expected.append(
                (page_id, "\n".join(retained_texts), len(blocks) - len(retained_texts))
            )
    assert collect_sorted_rows(
        rules.extract(make_df(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
        "n_template_blocks",
    ) == sorted(expected)


def test_shared_dataset_text_is_unchanged_without_boilerplate_class_keywords(
    spark, monkeypatch
):
    pages = read_corpus_table(spark, data_dir("sf0.1"), "pages")
    with_keywords = collect_sorted_rows(
        TemplateRemoval().extract(pages), "page_id", "text"
    )
    monkeypatch.setattr(markup, "FURNITURE_WORDS", frozenset())
    without_keywords = collect_sorted_rows(
        TemplateRemoval().extract(pages), "page_id", "text", "n_template_blocks"
    )
    assert [row[:2] for row in without_keywords] == with_keywords
    assert min(n_blocks for *_, n_blocks in without_keywords) > 0


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_subtrees_with_valid_block_ranges(fragments):
    parsed = Page("".join(fragments))
    assert all(
        0 <= tree.start < tree.stop <= len(parsed.blocks) for tree in parsed.subtrees
    )
