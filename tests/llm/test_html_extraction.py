"""Tests for main text extraction on synthetic HTML pages, some intentionally malformed."""

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.html_blocks import extract_text_blocks
from footfall.llm.html_extraction import (
    extract_main_text,
    fit_block_model,
    build_training_pages,
)
from footfall.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import collect_by_doc_id, generate_prose
from tests.support import table

FIRST, SECOND, OTHER = (" ".join(generate_prose(60, seed).split()) for seed in range(3))
BODY = f"<h1>Fish &amp; chips</h1><p>{FIRST}</p><h2>Salt</h2><p>Yes.</p><p>{SECOND}</p>"
BODY_WITH_AD = BODY.replace("<h2>", f'<div class="ad-slot">{OTHER}</div><h2>')
MAIN_TEXT = "\n\n".join(["Fish & chips", FIRST, "Salt", "Yes.", SECOND])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Contact us")
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main>
        <article>{BODY}<footer>Filed under food</footer></article><section id="comments">
        <article><p>{OTHER}</p></article></section></main><aside><p>{OTHER}</p></aside>""",
    "class names": f"""<div class="topNav"><ul>{LINKS}</ul></div><div class="page has-sidebar">
        <div class="post-body">{BODY_WITH_AD}</div>
        <div id="sidebar"><p>{OTHER}</p></div><div class="comment"><div class="text">{OTHER}</div>
        </div></div><div class="cookie-banner">{OTHER}</div>""",
    "no marks": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2">{BODY}</div>
        <div class="c3"><form><p>Get our letter.</p><button>Send</button></form></div>
        <div class="d4">&copy; 2031 Example Ltd. All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Copyright Example Ltd.</table>""",
    "lone article": f"<div class=x>{OTHER}</div><article>{BODY}</article><div>{OTHER}</div>",
    "form around all": f'<form><div class="menu">{LINKS}</div><div>{BODY}</div></form>',
    "comments as articles": f"<article>{BODY}</article>{f'<article>{OTHER}</article>' * 5}",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_block_model(build_training_pages(table(spark, [], "html string")))

    def extract(pages: list) -> list[str]:
        pages_df = table(spark, enumerate(pages), "doc_id long, html string")
        return collect_by_doc_id(
            extract_main_text(pages_df.withColumn("text", lit(0)), model), "text"
        )

    return extract


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>\n c<br>d&nbsp;e<P>f", ["ab c d e", "f"]),
        ("<div>a<p>b</p>c</div></div></p>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script>a<!-- <p>b --><style>p{}</STYLE >c',
            ["ac"],
        ),
        ('<p title="a>b" class=\'"\'>1 < 2</p>', ["1 < 2"]),
        ("&lt;i&gt; &amp;amp; &#x41;&copy", ["<i> &amp; A©"]),
        ("a<script>never closed", ["a"]),
        (f"<p>&#{'9' * 5000};<a href='cut", ["�"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_extracts_article_from_unseen_layouts(extract):
    assert dict(zip(LAYOUTS, extract(LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_high_precision_and_recall_on_held_out_pages(extract):
    pages, expected = zip(*generate_synthetic_pages(300, seed=1))
    actual_blocks, expected_blocks = (
        {(n, block) for n, text in enumerate(texts) for block in text.split("\n\n")}
        for texts in (extract(pages), expected)
    )
    assert len(actual_blocks & expected_blocks) >= 0.98 * max(
        len(actual_blocks), len(expected_blocks)
    )


def test_handles_null_empty_huge_and_deeply_nested_pages(extract):
    huge_page = f"<nav><ul>{LINKS}</ul></nav><article>{f'<p>{FIRST}' * 5000}</article>"
    nested_page = (
        f"{'<div>' * 50_000}<article>{BODY}</article>{'</span></table>' * 50_000}"
    )
    pages = [
        None,
        "",
        f"<nav><ul>{LINKS}</ul></nav>",
        "<a b='" * 50_000,
        huge_page,
        nested_page,
    ]
    assert extract(pages) == ["", "", "", "", "\n\n".join([FIRST] * 5000), MAIN_TEXT]


def test_training_labels_determine_extracted_blocks(spark):
    pages = [
        (f"<article>{BODY}</article><aside>note {n}</aside>", f"note {n}")
        for n in range(30)
    ]
    labelled_df = table(
        spark, [*pages, ("<p>unlabelled", None)], "html string, main_text string"
    )
    extracted_df = extract_main_text(labelled_df.dropna(), fit_block_model(labelled_df))
    assert extracted_df.filter(col("text") != col("main_text")).isEmpty()
