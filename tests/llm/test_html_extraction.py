"""Tests for main text extraction on synthetic sites with known article text."""

import random

import pytest

from tastemesh.llm import dom
from tastemesh.llm.html_extraction import extract_main_text
from tests.llm.support import create_test_df, sort_rows, generate_text
from tests.support import collect_sorted_tuples, session_with_limits

SCHEMA = "page_id bigint, url string, html string"
# No tags or attributes in this markup identify the boilerplate.
NON_SEMANTIC_TEMPLATE = """<div class=a><a href=/1>{other}</a> <a href=/2>Home</a></div><div><div>We use biscuits on this site.</div>
    <div id=b{number}><h2>{title}</h2>{body}<div class=c>Tell your friends about this story</div></div>
    <div><p>About us: a long and constant text on who we are and what we do all day.</p><div>Day {number}</div></div>
    </div>All rights reserved."""
SEMANTIC_TEMPLATES = [
    """<header><h1>Site</h1></header><nav>{other}</nav><main><div class=adSlot>{other}</div><article><header>
    <h1>{title}</h1></header>{body}<footer>{other}</footer><article>{other}</article></article>
    <section id=comments><p>{other} {other}</p></section></main><form><label>{other}</label></form>""",
    """<form><div class="page has-sidebar"><div class=entry-header><h1>{title}</h1></div><div class=text>{body}</div>
    <div class=sidebar>{other}</div><div role=dialog>{other}</div></div></form>""",
    "<table><tr><td>{other}<td><h1><a href=/>{title}</a></h1>{body}<tr><td>{other}</table>",
]


def generate_site_pages(
    host: str, template: str, first_id: int, n_pages: int
) -> list[tuple]:
    pages = []
    for page_id in range(first_id, first_id + n_pages):
        rng = random.Random(page_id)
        title, paragraphs = generate_text(rng, 5), [
            generate_text(rng, 30) for _ in range(rng.randrange(1, 6))
        ] + ["The end."]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        html = template.format(
            title=title, body=body, other=generate_text(rng, 12), number=page_id
        )
        pages.append(
            (
                page_id,
                f"https://{host}/{page_id}",
                html,
                "\n".join([title, *paragraphs]),
            )
        )
    return pages


def assert_extracted_text(spark, pages: list[tuple], **options) -> None:
    result = extract_main_text(
        create_test_df(spark, [page[:3] for page in pages], SCHEMA), **options
    )
    assert collect_sorted_tuples(result) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in pages
    )


def test_style_tree_removes_host_boilerplate_without_markup_hints(spark):
    other_host_html = "<div><div>We use biscuits on this site.</div></div>"
    pages = generate_site_pages(
        "one.example", NON_SEMANTIC_TEMPLATE, 0, 30
    ) + generate_site_pages("user@ONE.example:8080", NON_SEMANTIC_TEMPLATE, 100, 1)
    pages += [
        (200, "https://two.example/", other_host_html, "We use biscuits on this site.")
    ]
    assert_extracted_text(
        session_with_limits(spark, broadcast_bytes=0), pages, use_marks=False
    )


def test_markup_hints_handle_varying_boilerplate_and_single_page_hosts(spark):
    pages = []
    for i, template in enumerate(SEMANTIC_TEMPLATES):
        pages += generate_site_pages(f"large{i}.example", template, 100 * i, 12)
        pages += generate_site_pages(f"small{i}.example", template, 100 * i + 50, 1)
    assert_extracted_text(spark, pages)


def test_removes_unmarked_comments_and_keeps_sections_and_data_tables(spark):
    comments = (
        "<div class=y>"
        + "<div class=z><p>Reader {number}<p>{other}</div>" * 4
        + "</div>"
    )
    pages = generate_site_pages(
        "titled.example", "<div class=x><h1>{title}</h1>{body}</div>" + comments, 0, 20
    )
    pages += generate_site_pages(
        "untitled.example",
        "<div class=x><h2>{title}</h2>{body}</div>" + comments,
        100,
        20,
    )
    table_pages = generate_site_pages(
        "table.example",
        "<div><h1>{title}</h1>{body}<table><tr><td>Yes<td>No</table></div>",
        200,
        20,
    )
    pages += [(*page[:3], f"{page[3]}\nYes\nNo") for page in table_pages]
    sections = "<section><h1>Title</h1><p>The first and longer part</section><section><p>The rest</section>"
    assert_extracted_text(
        spark,
        [*pages, (300, None, sections, "Title\nThe first and longer part\nThe rest")],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(8), 100_000)
    pages = [
        (1, "https://a.example/", None, ""),
        (2, None, "", ""),
        (None, None, "Only text", "Only text"),
    ]
    pages += [
        (3, "no url", "<nav>Only a menu</nav>", ""),
        (4, "https://b.example/", f"<p>{long_text}", long_text),
    ]
    pages += [
        (5, "https://c.example/", "<div>Repeated</div><div>row</div>", "Repeated\nrow")
    ] * 8
    pages += [(6, "https://d.example/", "<div>" * 5000 + "Deep", "Deep")]
    assert_extracted_text(spark, pages)
    assert_extracted_text(spark, [])


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#233;&#x41;&nbsp;\n\t d &lt;p&gt;</p>",
            ["a &amp; bcéA d <p>"],
        ),
        (
            "<P>one<BR>two<p><b>three<li>four</b> five",
            ["one", "two", "three", "four five"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</SCRIPT >a<style>p{}</style><!-- <p>c -->b",
            ["ab"],
        ),
        ("""<p title="a>b" lang='>'>1 < 2 > 0</p>""", ["1 < 2 > 0"]),
        (
            "a<span hidden><span>x</span>y</span>b<div style='display: none'><p>z</div>c<svg/>d",
            ["ab", "cd"],
        ),
        ("<button><div>Click</button>after", ["after"]),
        ("text</div></p><script>never closed <p>x", ["text"]),
        ("text<a href='cut off", ["text"]),
    ],
)
def test_parsed_text_matches_browser_rendering(html, texts):
    assert [block.text for block in dom.parse(html, 0)[1]] == texts
