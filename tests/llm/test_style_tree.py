"""Tests for main text extraction, using synthetic sites with known article text."""

import html
import math
import random
import re

import pytest

from speciesmill.llm.dom import PAGE, parse_page
from speciesmill.llm.queries import page_texts
from speciesmill.llm.style_tree import extract_main_text, build_site_style_tree
from speciesmill.sources.catalog import create_small_df
from tests.helpers import index_by, read_input_rows, rows
from tests.llm.samples import random_prose, random_sentence, with_conflicting_columns

MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies on this site so that we can count how many of you read all the way down to this line."
LEGAL_DISCLAIMER = "Nothing on this site is advice, and all of it is made up. " * 6

LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><h1>{title}</h1>{body}<aside>{advert}</aside>"
    "</article><section id='comments'>{comments}</section></main><footer>{legal}</footer>",
    "named": "<div class='top-menu'>{menu}</div><div class='wrap has-sidebar'><div class='post post-{number}'>"
    "<h1>{title}</h1>{body}<div class='ad'>{advert}</div></div><div class='sidebar'>{advert}</div></div>",
    "meaningless": "<div class='x1'>{menu}</div><div class='x2'>{notice}</div><div class='x3'><div class='x4'>"
    "<h1>{title}</h1>{body}<div class='x5'>{notice}</div></div><div class='x6'>{links}</div>"
    "<div class='x7'>{comments}</div></div><div class='x8'><p>{legal}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div><p>{legal}</p></div>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td>{menu}{links}<td><h1>{title}</h1>{body}<tr><td>{legal}</table>",
    "wrapped": "<form><div>{menu}</div><div class='c'><h1>{title}</h1><div class='d'>{body}</div>"
    "<div class='e'>{comments}</div></div><div>Page {number} of 900</div></form>",
    "untitled form": "<form><nav>{menu}</nav><div><h2>{title}</h2>{body}</div><footer>{advert}</footer></form>",
    "own header": "<div id='header'><h1>Site</h1></div><div><div class='entry-header'><h1>{title}</h1></div>"
    "<div class='entry-body'>{body}</div></div><div class='comments-area'>{comments}</div>",
    "bare adverts": "<div><p>{advert}</p></div><div><h1>{title}</h1>{body}</div><div><p>{advert}</p></div>",
    "cells": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{advert}<tr><td>{comments}</table>",
    "lead": "<div><div class='t'><h1>{title}</h1><p>{lead}</div><div class='b'>{rest}</div></div><div>{comments}</div>",
    "data table": "<div>{menu}</div><div><h1>{title}</h1><table>{cells}</table></div>",
    "inner links": "<a name=top><div>{menu}</div><article><h1><a href=x>{title}</a></h1>{body}{links}</article>",
    "flat": "{menu}<h1>{title}</h1>{body}<div>{legal}</div>",
    "sections": "<div class='m'>{menu}</div><div class='k'><h2>{title}</h2>{sections}</div><div>{legal}</div>",
    "boxes": "<div>{menu}</div><div><h1>{title}</h1>{boxes}</div><div>{notice}</div>",
    "breaks": "<div>{links}</div><div><h1>{title}</h1>{breaks}</div><p>{legal}</p>",
    "inner comments": "<article><header><h1>{title}</h1></header>{body}<div class='z'>{comments}</div></article>",
}


def make_site_page(layout, page_number, rng):
    """Return a page's HTML and expected article text. The article, adverts, comments and link lists vary per page."""
    title = random_sentence(rng)
    paragraphs = [
        random_prose(rng, rng.randint(1, 6)) for _ in range(rng.randint(1, 7))
    ]
    comment_template = "<div class='r'><b>{}</b><p>{}</p></div>"
    fragments = {
        "body": "".join(f"<p>{text}</p>" for text in paragraphs),
        "sections": "".join(f"<section><p>{text}</p></section>" for text in paragraphs),
        "boxes": "".join(f"<div>{text}</div>" for text in paragraphs),
        "lead": paragraphs[0],
        "rest": "".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        "cells": "".join(f"<tr><td>{text}" for text in paragraphs),
        "breaks": "<br><br>".join(paragraphs),
        "comments": "<h3>Readers write</h3>"
        + "".join(
            comment_template.format(random_sentence(rng, 2), random_prose(rng, 2))
            for _ in range(rng.randint(0, 6))
        ),
        "links": "<ul>"
        + "".join(f"<li><a href='#'>{random_sentence(rng)}</a></li>" for _ in range(8))
        + "</ul>",
        "advert": random_sentence(rng),
    }
    body = LAYOUTS[layout].format(
        menu=MENU,
        notice=COOKIE_NOTICE,
        legal=LEGAL_DISCLAIMER,
        title=title,
        number=page_number,
        **fragments,
    )
    page = f"<!DOCTYPE html><html><head><title>{title}</title><script>a = '</p>'</script></head><body>{body}</body>"
    return page, "\n".join([title, *paragraphs])


def make_pages(spark, records):
    page_rows = [dict(zip(("page_id", "url", "html"), record)) for record in records]
    return create_small_df(spark, page_rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    """Return (layout, actual text, expected text) for each page. A third of each site's pages are duplicates."""
    rng, pages = random.Random(11), []
    for layout in LAYOUTS:
        site_pages = [
            (layout, *make_site_page(layout, page_number, rng))
            for page_number in range(20)
        ]
        pages += site_pages + site_pages[:1] * 10
    records = [
        (page_id, f"https://{layout.replace(' ', '-')}.example/{page_id}", page)
        for page_id, (layout, page, _) in enumerate(pages)
    ]
    results_by_id = index_by("page_id", extract_main_text(make_pages(spark, records)))
    return [
        (layout, results_by_id[page_id]["text"], expected)
        for page_id, (layout, _, expected) in enumerate(pages)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    for _, actual, expected in (page for page in extracted if page[0] == layout):
        assert actual == expected


def test_importance_scores_match_hand_computed_values(spark):
    bodies = ["<p>aa</p>", "<p>aa</p><p>bb</p>", "<p>cc</p>", "<p>dd</p><p>ee</p>"]
    parsed = [
        parse_page("host", f"<div>same</div><section>{body}</section>")
        for body in [*bodies, bodies[0]]
    ]
    tree = index_by(
        "node",
        build_site_style_tree(
            create_small_df(
                spark, [{"page": p} for p in parsed], f"page {PAGE}"
            ).select("page.*")
        ),
    )
    root, template, section, paragraph = (tree[node.node] for node in parsed[0][2])
    assert (root["presentation"], template["content"], section["styles"]) == (0, 0, 2)
    assert section["presentation"] == pytest.approx(math.log(2, 4))
    assert paragraph["content"] == pytest.approx(1 - 2 / 6 * math.log(2, 4))


def test_handles_edge_case_pages(spark, like_a_cluster):
    long_text = "word " * 300_000 + "end"
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><footer>and a footer</footer>": "",
        "no markup, a < b &amp; c&nbsp;&#x41;&eacute;": "no markup, a < b & c Aé",
        "<P>One\n  <B>bo</B>ld<p>Two<!-- <p>no --><style>p{}</style><span hidden>no</span></div></i>": "One bold\nTwo",
        "<article><h2>T</h2><ul><li>a<li>b</ul><table><tr><td>1<td>2</table><p>end": "T\na\nb\n1\n2\nend",
        "<p title='a > b'>cut off <![oops]> here<a href='": "cut off here",
        f"<p>&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000};": "A \ufffd \ufffd",
        "<div>" * 3000 + "deep": "deep",
        f"<article><p>{long_text}</p></article>": long_text,
    }
    records = [(None, url, page) for page in cases for url in (None, None, "")]
    result = rows(
        extract_main_text(with_conflicting_columns(make_pages(spark, records)))
    )
    assert list(result[0]) == ["page_id", "url", "text"]
    assert sorted(row["text"] for row in result) == sorted([*cases.values()] * 3)


def test_preserves_article_on_site_of_near_duplicates(spark):
    rng = random.Random(12)
    text = random_prose(rng, 20)
    page_template = "<div>{}</div><div><p>{}</p></div><div class='ad'>{}</div>"
    records = [
        (
            page_id,
            "http://copies.example",
            page_template.format(MENU, text, random_sentence(rng)),
        )
        for page_id in range(9)
    ]
    assert {
        row["text"] for row in rows(extract_main_text(make_pages(spark, records)))
    } == {text}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_extracts_article_text_from_sample_pages(
    spark, like_a_cluster, monkeypatch, tables, broadcast_bytes
):
    monkeypatch.setattr(
        "speciesmill.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_bytes
    )
    results_by_id = index_by("page_id", page_texts(spark, tables))
    for page in read_input_rows(tables, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert list(results_by_id.pop(page["page_id"]).values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
    assert not results_by_id


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(make_pages(spark, []))) == []
