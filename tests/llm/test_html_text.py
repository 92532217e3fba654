"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.html_text import extract_text, extract_main_text
from tests.llm.support import TextGenerator, table, with_conflicting_columns

MENU = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World news", "Contact")
)
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{noise}</title><style>p {{}}</style>
        <script>var end = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1>
        </header><nav><ul>{menu}</ul></nav><main><article><header><h1>{title}</h1><p>By us</p>
        </header>{body}<div class="ad">{noise}</div><section id="comments"><article><p>{prose}
        </article></section></article></main><aside>{prose}</aside><footer>{noise}</footer>""",
    "named": """<div id="cookie-notice">{prose}</div><div class="mainMenu"><ul>{menu}</ul></div>
        <div class="page with-sidebar"><h1>{title}</h1><div class="story">{body}</div>
        <div class="sidebar"><p>{prose}</p></div></div><ol class="comment-list"><li>{prose}</ol>
        <form><label>{noise}</label><textarea>{prose}</textarea></form><!-- {prose} -->""",
    "nameless": """<div><div class="a"><ul>{menu}</ul></div><div class="b">{noise}</div>
        <div class="c"><h2>{title}</h2>{body}<ul>{menu}</ul></div><div class="d"><p>{noise}
        <p>{noise}</div></div><div class="e">{noise}</div>""",
    "table": """<table><tr><td class="l"><ul>{menu}</ul><td class="m"><h1>{title}</h1>{body}
        <tr><td class="f">{noise}</table>""",
    "form": """<form><nav><ul>{menu}</ul></nav><article><h1><a href="/">{title}</a></h1>{body}
        <p hidden>{prose}<p style="display: none">{prose}</article><p>{noise}</form>""",
    "form without article": """<form><div id="menu"><ul>{menu}</ul></div><div id="story">
        <h1>{title}</h1>{body}</div><div id="footer">{prose}</div></form>""",
    "wrapper named after its sidebar": """<div class="content-sidebar-wrap"><div class="post">
        <h1>{title}</h1>{body}</div><div class="sidebar">{prose}</div></div><div>Imprint</div>""",
    "article named after its comments": """<article class="post comments-open"><h1>{title}</h1>
        {body}</article><div id="comments"><p>{prose}<p>{prose}<p>{prose}<p>{prose}</div>""",
    "menu and advert left open": """<nav><ul>{menu}</ul><div class="ad">Buy now<article>
        <h1>{title}</h1>{body}</article><footer>{prose}</footer>""",
    "nameless sidebar and comments": """<div class="a"><p>{prose}</div><main><article><h1>{title}
        </h1>{body}</article><section><h3>Two responses</h3><article><p>{prose}</article>
        <div><p>{prose}</div></section></main>""",
    "nameless notices around the main part": """<p>{prose}</p><div role="main"><h1>{title}</h1>
        {body}</div><h4>Small print</h4><p>{noise}""",
    "comments with a headline": """<article><h1>{title}</h1>{body}</article><div id="comments">
        <h1>Comments</h1>"""
    + "<p>{prose}" * 20,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    generator = TextGenerator(layout)

    def generate_paragraph():
        return " ".join(
            f"{generator.text(9)}, {generator.text(6)}."
            for _ in range(generator.randint(3, 6))
        )

    for _ in range(30):
        title = generator.text(5)
        first_paragraph = generate_paragraph() + " <a & b>"
        last_paragraph = generate_paragraph()
        body = f"<p>{html.escape(first_paragraph)}<h3>Part two</h3><ul><li>One<li>Two</ul><p>Yes<p>{last_paragraph}</p>"
        page = LAYOUTS[layout].format(
            title=title,
            body=body,
            menu=MENU,
            noise=generator.text(8) + ".",
            prose=generate_paragraph(),
        )
        blocks = extract_main_text(page).split("\n\n")
        assert blocks == [
            title,
            first_paragraph,
            "Part two",
            "One",
            "Two",
            "Yes",
            last_paragraph,
        ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &#233;&#x1F600;<br>c<b>d</b><i> e",
            "a b &amp; é😀 cd e",
        ),
        ("<p><b>left open<br><p>next</b> one</p>tail", "left open\n\nnext one\n\ntail"),
        (
            "<p>See <a href=x>this</a> page<span class=ad> Buy!</span>.",
            "See this page.",
        ),
        ("<div class=x>Same.</div><div class=y>Size.</div>", "Same.\n\nSize."),
        ("<p>Again.<p>Again.", "Again.\n\nAgain."),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<nav>Only furniture.</nav><footer>Nothing else.</footer>", ""),
        (
            "<header><h1>Site</h1><p>Our motto.</header><div id=footer><h1>Us</h1>Call.</div>",
            "",
        ),
        (f"<nav><h1>Site</h1><ul>{MENU}</ul></nav>", ""),
        (f"<ul>{MENU}</ul>", ""),
        ("<p>Cut off.<script>var x", "Cut off."),
    ],
)
def test_extracts_expected_text(page, text):
    assert extract_main_text(page) == text


def test_keeps_short_article_next_to_long_boilerplate():
    page = f"<div>{'A notice, at some length. ' * 5}</div><article><h1>Hi</h1><p>All is well."
    assert extract_main_text(page).endswith("Hi\n\nAll is well.")


def test_keeps_body_text_outside_article_element():
    body = ("The story goes on, and on. " * 12).strip()
    page = f"<article><h1>Title</h1><p>The story, in brief.</article><div><h2>One</h2><p>{body}"
    assert extract_main_text(page).split("\n\n") == [
        "Title",
        "The story, in brief.",
        "One",
        body,
    ]


HTML_FRAGMENTS = (
    "< > </ <p> </p> <li> <td> </div> <div> <![ <!-- & # x . \0 = ' <a <script>".split()
)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert (
        all(block == block.strip() != "" for block in text.split("\n\n")) or text == ""
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_main_text("<p>A sentence.</p>" * 30_000).count("A sentence.") == 30_000
    )
    assert (
        extract_main_text("<div><b>" * 20_000 + "Deep down." + "</i>" * 20_000)
        == "Deep down."
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, ""), (2, "", ""), *[(None, "<p>Hi", "Hi")] * 2]]
)
def test_handles_edge_case_rows_and_preserves_columns(spark, rows):
    pages_df = table(
        spark, rows, page_id=pa.int64(), html=pa.string(), wanted=pa.string()
    )
    pages_df = with_conflicting_columns(pages_df, "text")
    result_df = extract_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert [row.text == row.wanted for row in result_df.collect()] == [True] * len(rows)
