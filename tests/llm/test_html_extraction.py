import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabgauge.llm import queries
from tabgauge.llm.html_blocks import split_blocks
from tabgauge.llm.html_extraction import extract_main_text
from tests.comparing import assert_rows_equal, collect_by_key, collect_rows
from tests.llm.made_up import generate_text, with_conflicting_columns

# Synthetic test pages. A, B and C are paragraphs of body text.
A, B, C = (generate_text(seed, 80) for seed in range(3))
MENU = '<div><a href="/">Home</a> <a href="/x">About us</a></div>'
KEYWORDS = "cheap flights hotels deals " * 9
CARD = "<article><p>Read on.</p></article>"
SUMMARY = generate_text(3, 50)
SENTENCE = generate_text(4, 25)
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": (f"<nav>{A}</nav>{MENU}<footer>{B}</footer>", ""),
    "plain text": (A, A),
    "references and white space": (
        f"<p> {A}\n\t&amp;lt; caf&eacute; &#x1F338; un<b>bro</b>ken<br>line</p>",
        f"{A} &lt; café 🌸 unbroken line",
    ),
    "unseen": (
        f"<title>{B}</title><style>p{{}}</style><script>x='</p>{B}'</script><!-- {B} -->"
        f"<p>{A}</p><p hidden>{B}</p><div style='display: none'><p>{C}</p></div>",
        A,
    ),
    "short between good": (f"<p>{A}</p><div>Aside</div><p>{B}</p>", f"{A} Aside {B}"),
    "short between bad": (f"{MENU}<p>Follow us</p>{MENU}<p>{A}</p>", A),
    "short at the edges": (
        f"{MENU}<div><p>Sale</p></div><h1>Title</h1><div><p>{A}</p><p>End.</p></div><div>©</div>",
        f"Title {A} End.",
    ),
    "short beside an advert": (
        f'{MENU}<div><p>Intro.</p><div class="ad">{B}</div><p>{A}</p></div>',
        f"Intro. {A}",
    ),
    "no stop words": (f"<p>{A}</p><div>{KEYWORDS}</div><p>{B}</p>", f"{A} {B}"),
    "links": (f'<p>{A} <a href="/">see</a></p><p><a href="/">{B}</a></p>', f"{A} see"),
    "named furniture": (
        f'<div class="has-sidebar"><div id="cookie-notice">{B}</div><p>{A}</p><form>{C}</form>'
        f'<section class="comments"><article><p>{C}</p></article></section></div>',
        A,
    ),
    "article": (
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{A}"
        f'<div class="ad">{B}</div><ul><li>One<li>Two</ul></article><div><p>{C}</p></div>',
        f"Title {A} One Two",
    ),
    "comments under a heading": (
        f"<div><p>{A}</p><div><h3>2 Comments</h3><div><h4>Ann</h4><p>{C}</p></div><p>{C}</p></div>"
        f"<p>{B}</p></div>",
        f"{A} {B}",
    ),
    "comments up to the next section": (
        f"<article><p>{A}</p><h2>Kommentare (1)</h2><p>{C}</p><h2>Update</h2><p>{B}</p></article>",
        f"{A} Update {B}",
    ),
    "a heading about comments": (
        f"<article><h2>Comments</h2><p>{A}</p><h2>Comments in code</h2><p>{B}</p></article>",
        f"Comments {A} Comments in code {B}",
    ),
    "comments as inner articles": (
        f'<article class="post comments-open"><p>{A}</p><article><p>{C}</p></article></article>',
        A,
    ),
    "wrapped article": (f"<article><article><p>{A}</p></article></article>", A),
    "teasers": (
        f'<div><h1>Title</h1><p>{A}</p></div><article><h3><a href="/">Next</a></h3><p>Read on.</p>',
        f"Title {A}",
    ),
    "bare card": (
        f"<div><h1>Title</h1><p>{A}</p><p>{B}</p></div>{CARD}",
        f"Title {A} {B}",
    ),
    "bare main": (f"<main><p>Read on.</p></main><div>{A}</div>", A),
    "many bare cards": (f"<div><p>{A}</p></div><main>{CARD * 60}</main>", A),
    "card with a sentence": (
        f"<div><p>{A}</p></div><article><p>{SENTENCE}</p></article>",
        A,
    ),
    "cards of prose": (
        f"<div><p>{A}</p></div>" + f"<article><p>{SUMMARY}</p></article>" * 3,
        A + f" {SUMMARY}" * 3,
    ),
    "card beside brief prose": (
        f"<div><p>{SENTENCE}</p></div>{CARD}",
        f"{SENTENCE} Read on.",
    ),
    "only the lead is marked": (
        f"<article><h1>Title</h1><p>{A}</p></article><div><p>{B}</p><p>{C}</p></div>",
        f"Title {A} {B} {C}",
    ),
    "article of short lines": (
        f"<article><ul>{'<li>One egg' * 60}</ul></article>{MENU}<div><p>{A}</p></div>",
        "One egg " * 60 + A,
    ),
    "tiny article": (f"{MENU}<article><p>Hi.</p></article><div>Imprint</div>", "Hi."),
    "page in a form": (f"<form>Search<article><p>{A}</p></article></form>", A),
    "broken": (f"</div><![bad]><p><b>{A}<p>{B}</i></p><a href='", f"{A} {B}"),
    "very long": (
        f"<p>{A}</p>" + "<div><p>on" * 30_000 + f"<p>{B}",
        f"{A}{' on' * 30_000} {B}",
    ),
}


@pytest.fixture(scope="module")
def extracted(table) -> dict:
    pages = table(
        "name string, html string", [(name, page) for name, (page, _) in PAGES.items()]
    )
    return collect_by_key(
        extract_main_text(
            with_conflicting_columns(pages, "text", "blocks", "_has_good")
        ),
        "name",
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].text == PAGES[name][1]


def test_blocks_include_initial_label_and_final_decision(extracted):
    classifications = [
        (block.label, block.kept) for block in extracted["short between bad"].blocks
    ]
    assert classifications == [
        ("bad", False),
        ("short", False),
        ("bad", False),
        ("good", True),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-[?&#;=' x", "<p", "</p>", "<a ", "class", "<script>"])
    )
)
def test_split_blocks_handles_arbitrary_markup(fragments):
    assert all(block[0].strip() for block in split_blocks("".join(fragments)))


def test_handles_duplicate_rows_and_empty_input(table):
    for n_rows in (2, 0):
        result_df = extract_main_text(table("html string", [A] * n_rows))
        assert_rows_equal(result_df.select("text"), [(A,)] * n_rows)


def test_query_extracts_each_article(spark, small):
    expected = []
    for page_id, url, page in collect_rows(
        queries.read_corpus_table(spark, small, "pages")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        content = " ".join(html.unescape(article).split())
        expected.append((page_id, url, content, len(content)))
    assert_rows_equal(queries.page_texts(spark, small), expected)
