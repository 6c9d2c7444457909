"""Tests for HTML main text extraction. Pages are synthetic and many are deliberately malformed."""

import html
import re

import numpy as np
import pytest

from millrace.llm.html_text import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smooth,
)
from millrace.llm.jobs import read_corpus_table, page_texts
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)

ONE = generate_prose(1, 80)
TWO = generate_prose(2, 70)
OTHER = generate_prose(3, 12)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
COMMENTS = f"<div><b>A reader</b><p>{TWO}</p></div>" * 6
ARTICLE = f"{ONE} Short. {TWO}"

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just  some\ntext & more &amp", "just some text & more &"),
    "only furniture": (f"<nav><ul>{MENU}</ul></nav><footer>{ONE}</footer>", ""),
    "references": (
        "<p>a&lt;b &#233;&#x1F600; &amp;amp; x<i>y</i>z<br>w",
        "a<b é😀 &amp; xyz w",
    ),
    "endless references": (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
    "scripts": (
        f'<title>t</title><style>p{{}}</style><script>a="</p>"</script><!-- {TWO} --><p>{ONE}',
        ONE,
    ),
    "named furniture": (
        f"""<header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div><main><article>
        <header><h1>Title</h1><p>By someone</p></header><p>{ONE}</p><div class="ad-slot">{OTHER}
        </div><p>Short.<span class="share">Share</span></p><p hidden>{OTHER}</p><p>{TWO}</p>
        <form><label>Mail</label><input></form><section class="comments"><article>{ONE} {ONE} {ONE}
        </article></section></article></main><aside>{TWO}</aside>""",
        f"Title {ARTICLE}",
    ),
    "nameless furniture": (
        f"""<div class="x1"><ul>{MENU}</ul></div><div class="x2"><b>{OTHER}</b></div>
        <div class="x3"><h1>Title</h1>{BODY}<p>End.</p></div>
        <div class="x4"><div><b>Reader</b><p>{OTHER}</p></div></div>
        <div class="x5">{OTHER}</div>""",
        f"Title {ARTICLE} End.",
    ),
    "title outside the body": (
        f"<ul>{MENU}</ul><div><h1>Title</h1><div>{BODY}</div></div><div>{OTHER}</div>",
        f"Title {ARTICLE}",
    ),
    "article in pieces": (
        f'<ul>{MENU}</ul><div class="t">{BODY}</div><div class="u">Buy</div><div class="t">{BODY}',
        f"{ARTICLE} {ARTICLE}",
    ),
    "nameless comments that outweigh the article": (
        f"<ul>{MENU}</ul><div><h1>Title</h1>{BODY}</div><div><h3>Said</h3>{COMMENTS}</div>",
        f"Title {ARTICLE}",
    ),
    "no container": (
        f"<body><div>{OTHER}</div><h1>Title</h1>{BODY}<div>{OTHER}</div><div>{OTHER}</div>",
        f"Title {ARTICLE}",
    ),
    "table layout": (
        f"""<table><tr><td><ul>{MENU}</ul><td><h2>Title</h2>{ONE}<br><br>Short.<br>{TWO}
        <td><h3>More</h3><p>{TWO}</p><tr><td colspan=3>{OTHER}</table>""",
        f"Title {ARTICLE}",
    ),
    "paragraphs as divisions": (
        f"<ul>{MENU}</ul><div><div>{ONE}</div><div>{TWO}</div><div>End.</div></div><p>{OTHER}",
        f"{ONE} {TWO} End.",
    ),
    "sections after a lead": (
        f"""<ul>{MENU}</ul><div><h1>Title</h1><p>{OTHER}</p><section><h2>A</h2>{BODY}</section>
        <section><h2>B</h2><p>End.</p></section></div><div>{OTHER}</div>""",
        f"Title {OTHER} A {ARTICLE} B End.",
    ),
    "layout named like furniture": (
        f'<form><div class="sidebar-layout"><article class="tag-cookies"><h1>Title</h1>{BODY}',
        f"Title {ARTICLE}",
    ),
    "lists, tables and one link": (
        f"""<article><p>{ONE}<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>
        <p><a href="x">A source</a></p><p>{TWO}</p><ul>{MENU}</ul></article>""",
        f"{ONE} one two 3 4 A source {TWO}",
    ),
    "broken": (
        f'</div><![if x]><![?><p><b>{ONE}</i></p></u><p>{TWO}<a href="cut',
        f"{ONE} {TWO}",
    ),
    "deep": ("<div>" * 5000 + ONE, ONE),
    "long": (
        f"<ul>{MENU}</ul><article>{BODY * 3000}</article>",
        " ".join([ARTICLE] * 3000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = with_colliding_columns(
        make_documents_df(spark, [page for page, _ in PAGES.values()] * 2)
    )
    texts = collect_by_doc_id(pages_df, extract_main_text("text"))
    assert texts[: len(PAGES)] == texts[len(PAGES) :]
    return dict(zip(PAGES, texts))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_by_doc_id(make_documents_df(spark, []), extract_main_text("text")) == []
    )


def test_smoothing_spreads_impulse_and_preserves_constant_signal():
    assert gaussian_smooth(np.full(2, 5.0), 1.0) == pytest.approx([5, 5])
    impulse_response = gaussian_smooth(np.eye(15)[7], 1.0)
    assert impulse_response[6:9] == pytest.approx([0.242, 0.399, 0.242], abs=1e-3)


def test_threshold_separates_clusters():
    assert find_cluster_threshold(np.array([9.0, 0.1, 7.0, 0.0, 1.0, 8.0])) == 7.0


def test_sample_page_texts_match_article_elements(spark, samples):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = str(samples / "sf0.01")
    pages = read_corpus_table(spark, data_dir, "pages").collect()
    expected = {
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    }
    assert set(page_texts(spark, data_dir).collect()) == expected
