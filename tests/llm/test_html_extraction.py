"""Tests for HTML extraction on synthetic pages that the decision tree was not trained on."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartmill.llm import queries
from chartmill.llm.html_blocks import parse_blocks
from chartmill.llm.html_extraction import (
    BlockTree,
    extract_main_text,
    load_labelled_blocks,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    records,
    with_conflicting_columns,
)

PROSE = (
    "The harbour froze early that year, and the ferries waited for weeks at the quay. "
    * 2
)
ARTICLE_HTML = f"<h1>Ice &amp; ferries</h1><p>{PROSE}<p>Yes.</p><p>See <a href=x>the map</a>\n too.</p>"
ARTICLE_TEXT = f"Ice & ferries\n{PROSE.strip()}\nYes.\nSee the map too."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a></ul>"


@pytest.fixture(scope="module")
def tree(spark) -> BlockTree:
    return BlockTree.train(load_labelled_blocks(spark))


@pytest.fixture(scope="module")
def sample_pages(sample_folder) -> list[dict]:
    return pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()


def extract_article_lines(page: str) -> list[str]:
    article_html = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        re.sub(r"<[^>]*>", "", block)
        for block in re.split(r"</?(?:p|h1)>", article_html)
    )
    return [
        line for block in blocks if (line := " ".join(html.unescape(block).split()))
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><footer>{PROSE}</footer>",
        f"<div>{PROSE}</div><main>{ARTICLE_HTML}<section id=comments><p>{PROSE}</section></main>",
        f"<body class='has-sidebar'><div class=post-body>{ARTICLE_HTML}</div><div class=sideBar>{PROSE}",
        f"<div class='cookie-notice'>{PROSE}</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><form>Sign up</form>",
        f"<article>{ARTICLE_HTML}<div class=ad>Buy now</div>{MENU_HTML}<aside>{PROSE}</aside></article>",
        f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}<p hidden>No</p><button>Like</button></main></form>",
        f"<form><article>{ARTICLE_HTML}<article><p>{PROSE}</article></article></form>",
        f"<div id=story>Ice &amp; ferries<br> <BR/>{PROSE}<br><br>Yes.<p>See the<br>map too.</div>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div><p>{PROSE}</div></div><div>Imprint</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>{PROSE}<tr><td>All rights reserved</table>",
        f"<ARTICLE><header>{ARTICLE_HTML}</header><script>'</p><p>no'</script><!-- <p>no --><a href='",
    ],
)
def test_extracts_only_article_text(tree, page):
    assert tree.main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "opening",
    [
        "<div class='content-sidebar-wrap'><article>",
        "<div class='layout sidebar-right'><article>",
        "<div><article class='post comments-open'>",
        "<div class='page ad-free'><article>",
        "<h1 id=masthead>Site</h1><div id=side-by-side><div class='nav-open widget'><article>",
        "<main><div class=share-enabled><article>",
    ],
)
def test_keeps_article_despite_misleading_class_or_id(tree, opening):
    comments = f"<p>{PROSE}" * 9
    suffix = f"<div class=comments>{comments}</div></article><div class=sidebar>{PROSE}"
    assert (
        tree.main_text(f"{MENU_HTML}{opening}{ARTICLE_HTML}{suffix}</div></div>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "comment",
    [
        "<div><div><a href=u>Anna K.</a> schrieb am Montag</div><p>{}<div><a href=r>Antworten</a>",
        "<div><div><p>Von <a href=u>hafenfreund</a></p><p>{}</p>",
    ],
)
@pytest.mark.parametrize("remark", ["Danke für den Text!", PROSE])
def test_detects_comments_by_byline_when_container_id_is_unknown(tree, comment, remark):
    thread = (
        "<div id=kommentare><h3>Meinungen</h3>"
        + f"{comment.format(remark)}</div></div>" * 3
    )
    page = f"{MENU_HTML}<article>{ARTICLE_HTML}{f'<p>{PROSE}</p>' * 3}{thread}</div></article>"
    assert tree.main_text(page) == ARTICLE_TEXT + f"\n{PROSE.strip()}" * 3


@pytest.mark.parametrize("after", ["", MENU_HTML, f"<footer>{PROSE}</footer>"])
def test_keeps_trailing_section_without_bylines(tree, after):
    section = (
        f"<section><h2>The thaw</h2><table><tr><td>March<td>12 days</table><p>{PROSE}"
    )
    page = f"{MENU_HTML}<article>{ARTICLE_HTML}<p>{PROSE}</p>{section}</section></article>{after}"
    lines = [ARTICLE_TEXT, PROSE.strip(), "The thaw", "March", "12 days", PROSE.strip()]
    assert tree.main_text(page) == "\n".join(lines)


def test_boilerplate_only_page_returns_empty_text(tree):
    header = "<div id=header><h1>Site</h1><p>All the news</p></div>"
    assert (
        tree.main_text(f"{header}{MENU_HTML}<div class=cookie-notice>{PROSE * 3}</div>")
        == ""
    )


def test_parse_blocks_extracts_text_and_features():
    page = '<title>No</title><p title="a>b">1 < 2&nbsp;<b>bo</b>ld<br>x&#233;&lt;p&gt;'
    page += "<p><a href>ab</a> cd"
    actual = [
        (block.text, block.n_words, block.link_density) for block in parse_blocks(page)
    ]
    assert actual == [("1 < 2 bold xé<p>", 5, 0.0), ("ab cd", 2, 0.5)]


@pytest.mark.parametrize(("element", "most_wrong"), [("div", 0.01), ("p", 0.1)])
def test_held_out_accuracy_without_semantic_markup(
    tree, sample_pages, element, most_wrong
):
    n_blocks = n_errors = 0
    for page in sample_pages:
        stripped = re.sub(
            r"<(/?)(?:nav|article|footer|div)[^>]*>", rf"<\1{element}>", page["html"]
        )
        actual = tree.main_text(stripped).split("\n")
        expected = extract_article_lines(page["html"])
        n_blocks += len(parse_blocks(stripped))
        n_errors += len(set(actual) ^ set(expected))
    assert n_errors / n_blocks < most_wrong


def test_handles_null_and_malformed_html(spark, tree):
    nested_html = "<article>" + "<div>" * 5000 + "deep" + "</span>" * 5000
    pages = {
        None: "",
        "": "",
        "<": "<",
        "<!--": "",
        MENU_HTML: "",
        nested_html: "deep",
        "&#" + "9" * 5000: "�",
    }
    table = pa.table({"html": [*pages, *pages]})
    rows = records(
        extract_main_text(
            with_conflicting_columns(spark.createDataFrame(table), "Text"), tree=tree
        )
    )
    assert [(row["html"], row["text"]) for row in rows] == [*pages.items()] * 2
    assert_conflicting_columns_preserved(rows)


def test_html_extraction_job_returns_article_text(spark, sample_folder, sample_pages):
    texts = ["\n".join(extract_article_lines(page["html"])) for page in sample_pages]
    assert sorted(
        map(tuple, queries.html_extraction(spark, sample_folder).collect())
    ) == sorted(
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(sample_pages, texts)
    )
