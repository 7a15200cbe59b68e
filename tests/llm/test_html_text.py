"""Tests for main text extraction, using synthetic pages with layouts unseen during training."""

import html
import re

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tocsin.llm.html_examples import generate_example_pages
from tocsin.llm.html_text import extract_main_text, fit_block_tree
from tocsin.llm.queries import read_corpus_table
from tocsin.sources.records import local_table

FIRST = generate_text(1, 90)
SECOND = generate_text(2, 80)
NOISE = generate_text(3, 45)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"
ARTICLE = f"<h1>A title</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
LAYOUTS = [
    f"""<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}<footer>Tags</footer></article>
    <section id=comments><article><p>{NOISE}</article></section></main><aside><p>{NOISE}</aside>""",
    f"""<div class="cookieBanner"><p>{NOISE}</p></div><div class="page has-sidebar">
    <div class=entry-content>{ARTICLE}<div class=share-bar>Share this</div></div>
    <div id=sidebar><p>{NOISE}</p></div></div>""",
    f"""<form><nav>{MENU}</nav><div role=main>{ARTICLE}<p hidden>{NOISE}</p></div></form>
    <form><label>Name</label><button>Send</button></form><script>p = '<p>{NOISE}</p>'</script>""",
    f"<table><tr><td>{MENU}<td>{ARTICLE}</table><div><a>Terms</a> | <a>Privacy</a></div>",
    f"""<nav>{MENU}</nav><article><header><h1>A title</h1><p class=byline>By me</p></header>
    <section><p>{FIRST}</p><aside><p>{NOISE}</p></aside></section><section><p>Yes.<p>{SECOND}
    </section><div class=comments><h2>Replies</h2><p>{NOISE}<p>{NOISE}</div></article>""",
    f"""<div class=x1><p>{NOISE}</p></div><div class=x2>{MENU}</div><div class=x3>{ARTICLE}</div>
    <div class=x4><h3>Readers say</h3><div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div>""",
]
UNTITLED = ARTICLE.replace("h1", "h2")
REMARK = f"<p>{NOISE}</p>"
MISLEADING_LAYOUTS = {
    "names run together": f"""<div id=topnav>{MENU}</div><div id=maincontent>{ARTICLE}
        <div class=commentlist>{REMARK * 2}</div></div><div id=pagefooter>{REMARK}</div>""",
    "comment services": f"""<article>{ARTICLE}<div id=disqus_thread>{REMARK}</div>
        <div id=respond>{REMARK}</div></article>""",
    "long discussion": f"<main><div>{ARTICLE}</div><section class=discussion>{REMARK * 30}</main>",
    "comments by heading": f"{MENU}<div>{ARTICLE}</div><div><h3>30 comments</h3>{REMARK * 30}",
    "unannounced comments": f"{MENU}<div>{ARTICLE}</div><div>{REMARK * 8}</div>",
    "nested articles": f"<article>{ARTICLE}<article>{REMARK}</article></article>",
    "adverts": f"""<article>{ARTICLE}<span class=ad>{NOISE}</span><div class=gdpr>{REMARK}</div>
        <ins class=adsbygoogle>{NOISE}</ins><div aria-hidden=true>{NOISE}</div></article>""",
    "teasers": f"<main><article>{ARTICLE}</article><article><h3>More</h3>{REMARK}</article></main>",
    "topic classes": f"<article class='post has-comments tag-social'>{UNTITLED}</article>",
    "layout classes": f"<div class=with-sidebar><div>{UNTITLED}</div><aside>{REMARK}</aside></div>",
    "no paragraph tags": f"""<header><h1>Site</h1></header><div><h2>A title</h2><div>{FIRST}</div>
        <div>Yes.</div><div>{SECOND}</div></div><footer>{NOISE}</footer>""",
    "line breaks": f"{MENU}<div><h1>A title</h1>{FIRST}<br><br>Yes.<br><br>{SECOND}</div>{REMARK}",
    "page in a form": f"<form>{MENU}<article>{UNTITLED}</article></form>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


@pytest.fixture
def extract(spark, tree):
    def extract_texts(*pages):
        pages_df = with_conflicting_columns(
            local_table(spark, [(p, 1) for p in pages], "html string, text int")
        )
        return [row.text for row in extract_main_text(pages_df, tree).collect()]

    return extract_texts


def test_extracts_article_from_each_layout(extract):
    assert extract(*LAYOUTS) == [f"A title\n{FIRST}\nYes.\n{SECOND}"] * len(LAYOUTS)


def test_extracts_article_despite_misleading_markup(extract):
    actual = dict(zip(MISLEADING_LAYOUTS, extract(*MISLEADING_LAYOUTS.values())))
    assert actual == dict.fromkeys(
        MISLEADING_LAYOUTS, f"A title\n{FIRST}\nYes.\n{SECOND}"
    )


def test_preserves_article_discussion_section_and_code_comments(extract):
    page = f"""<article class=commentary><h1>A title</h1><section id=discussion><p>{FIRST}</section>
    <h2>2 replies</h2>{REMARK}<h2>Code</h2><pre>x <span class=comment># why</span></pre>"""
    assert extract(page) == [f"A title\n{FIRST}\nCode\nx # why"]


def test_handles_html_entities_whitespace_and_inline_markup(extract):
    page = "<article><p> a&nbsp;&amp;\n <b>b</b>c &lt;p&gt; &#233;<!-- no --><br>next<p>next</article>"
    assert extract(page) == ["a & bc <p> é\nnext\nnext"]


def test_handles_empty_malformed_long_and_duplicate_pages(extract):
    long_page = "<article>" + "<div><b>" * 20_000 + f"<p>{FIRST}" * 1000
    malformed = ["</p></div><", "<![bogus]><a href='", "<script>never closed"]
    assert (
        extract(None, "", MENU, *malformed, long_page, long_page)
        == [""] * 6 + ["\n".join([FIRST] * 1000)] * 2
    )
    assert extract() == []


def test_block_classifier_precision_and_recall_on_held_out_pages(spark, tree):
    rows = extract_main_text(generate_example_pages(spark, 150, seed=1), tree).collect()
    actual, expected = (
        "\n".join(row[name] for row in rows).split() for name in ("text", "main_text")
    )
    assert actual.count("story") >= 0.97 * max(len(actual), len(expected))


def test_extracts_articles_from_sample_pages(spark, tree, medium_data):
    for page in extract_main_text(
        read_corpus_table(spark, medium_data, "pages"), tree
    ).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))


def test_training_without_text_blocks_raises(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(
            local_table(spark, [(None, None)], "html string, main_text string")
        )
