"""Toxicity on held-out rows, main text of made-up pages, tool calls with faults."""

import json
import random
import time

import numpy as np
import pytest

from terrascreen.llm import html_text, tool_calls, toxicity
from terrascreen.llm.html_text import main_text, page_texts


def test_toxicity_on_held_out_rows(spark):
    r = random.Random(2)
    # Made-up words stand for insults.
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 8)))
    rows = []
    for i in range(800):
        words = [word() for _ in range(r.randrange(5, 150))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["zurk", "vomple", "quash"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(801, None, 0), (802, "", 0), (803, "?!", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt = ~toxicity.held_out(table["doc_id"])
    model = toxicity.train(table, table.select("doc_id", "toxic").where(learnt), per_label=500)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()}
    held = {r["doc_id"] for r in table.where(toxicity.held_out(table["doc_id"])).collect()}
    right = [(got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i in held and toxic is not None]
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean(right) > 0.95
    assert toxicity.clean_documents(table, model).where("toxic = 0").count() > 600


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] < 0.3 for r in toxicity.score(table, toxicity.train(table, labels)).collect()] == [True, True]


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><main><article><header><h1>Head &amp; line</h1></header><p>One <i>two</i>
      three<br>four<p>Short.</p><div class="advert">Buy</div><ul><li>Item<li>Other</ul><script>var a="</p>"</script></article>
      <section id="comments"><h2>Comments</h2><p>First!</p></section></main><aside>More</aside><form>Mail</form><footer>(c)</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\nOne two three four\nShort.\nItem\nOther"
    assert [html_text.main_text(p) for p in (None, "", "<p></p>", "<nav>x</nav>", "plain")] == ["", "", "", "", "plain"]


def test_main_text_among_plain_blocks():
    long = "A made-up paragraph that is long enough to stand out from menus, notices and other short lines of a page. " * 2
    text = f"<h1>Headline</h1><p>By someone</p><p>{long}</p><ul><li>One<li>Two<li>Three</ul><p>{long}</p><p>Short.</p><p>Very.</p><p>End.</p>"
    want = ["Headline", "By someone", long.strip(), "One", "Two", "Three", long.strip(), "Short.", "Very.", "End."]
    menu = "".join(f"<div>{w}</div>" for w in ("Home", "News", "About us", "We use cookies to improve this site."))
    foot = "<div>Example Ltd, all prices with tax</div><div>Imprint</div><div>Terms</div>"
    assert html_text.main_text(f"<body>{menu}<div>{text}</div>{foot}</body>").split("\n") == want
    assert html_text.main_text(f"<body><div>{menu}<div>{text}</div>{foot}</div></body>").split("\n") == want
    assert html_text.main_text(f"<body>{menu}{text}{foot}</body>").split("\n") == want


def test_main_text_keeps_its_links():
    long = "A made-up paragraph that is long enough to stand out from menus, notices and other short lines of a page. " * 2
    link = "<a href=x>A whole paragraph in one link</a>"
    sources = "<h2>Sources</h2><ul><li><a href=x>First source</a><li><a href=y>Second source</a><li><a href=z>Third source</a></ul>"
    menu = "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"
    want = [long.strip(), "A whole paragraph in one link", long.strip(), "Sources", "First source", "Second source", "Third source"]
    text = f"<p>{long}</p><p>{link}</p><p>{long}</p>{sources}"
    assert html_text.main_text(f"<body><div>{menu}</div><div>{text}</div><div>{menu}</div></body>").split("\n") == want
    # Link lists beside a text with no section of its own are menus.
    assert html_text.main_text(f"<body>{menu}<p>{long}</p><p>{link}</p><p>{long}</p>{menu}</body>").split("\n") == want[:3]
    assert html_text.main_text(f"<body>{menu}</body>") == ""


def test_linked_calls(spark):
    calls = spark.createDataFrame([  # made up, with one fault of each kind
        (1, "a", "add", '{"y": 2, "x": 1}', None), (1, "b", "add", '{"x": "1", "z": 0}', ["a"]), (1, "c", "add", "{", ["a", "b"]),
        (2, "d", "none", "{}", ["e"]), (2, "e", "add", '{"x":1,"y":1}', ["d"]), (1, "a", "add", '{"y": 2, "x": 1}', None), (3, None, "add", "{}", None),
    ], "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "4"), (1, "c", "5"), (2, "d", "6"), (2, "x", "7")],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", True)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {r["call_id"]: r for r in tool_calls.linked_calls(calls, results, tools).collect()}
    assert {k: r["level"] for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert {k: r["errors"] for k, r in got.items()} == {
        "a": [], "b": ["missing y", "not integer: x", "unknown z"], "c": ["arguments are no JSON object"],
        "d": ["no order", "unknown tool"], "e": ["no order", "no result"]}
    assert got["a"]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert json.loads(got["e"]["json"])["id"] == "e"


def test_calls_numbered_afresh_in_each_conversation(spark):
    calls = spark.createDataFrame(  # made up
        [(c, f"call_{k}", "add", "{}", [f"call_{k - 1}"] if k > 1 else []) for c in (1, 2, None) for k in (1, 2)],
        "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = calls.selectExpr("conv_id", "call_id", "concat_ws(' ', 'of', conv_id, call_id) content")
    tools = spark.createDataFrame([("add", [])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {(r["conv_id"], r["call_id"], r["level"], json.loads(r["json"])["result"]) for r in tool_calls.linked_calls(calls, results, tools).collect()}
    assert got == {(c, f"call_{k}", k - 1, f"of {c} call_{k}" if c else f"of call_{k}") for c in (1, 2, None) for k in (1, 2)}


PARAGRAPHS = [f"Paragraph {i} of an article that is made up for this test and long enough to stand out from a page." for i in range(4)]


@pytest.mark.parametrize("around", [
    '<div class="content">{}</div>', '<div class="content no-sidebar">{}</div>', '<div class="wrap with-sidebar"><article>{}</article></div>',
    '<form id="aspnetForm">{}</form>', '<div id="search-page">{}</div>', '<div class="widget">{}</div>', "<table><tr><td>{}</td></tr></table>", "{}"])
def test_names_of_wrappers_cost_no_text(around):
    body = around.format("".join(f"<p>{p}</p>" for p in PARAGRAPHS))
    page = f'<body><nav><a href="/">Home</a></nav>{body}<div class="sidebar">Latest news</div><footer>All rights reserved</footer></body>'
    assert main_text(page) == "\n".join(PARAGRAPHS)


def test_parts_of_an_article_stay_and_comments_go():
    kept = ['<h2 id="related">Related work</h2>', '<section id="legal-issues"><p>Legal issues.</p></section>', '<p class="share-price">The price.</p>']
    article = "<article><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS) + "".join(kept) + "</article>"
    page = article + '<div id="comments">' + "<p>A reader's comment that goes on and on.</p>" * 200 + "</div>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS, "Related work", "Legal issues.", "The price."]


@pytest.mark.parametrize("part", ["<a b", "<div>", '<a "', "<a '\"", "<script ", "<!-", "</", '<div class="ad">'])
def test_broken_markup_takes_time_in_proportion_to_its_length(part):
    def seconds(size):
        page = part * (size // len(part)) + "</p>" * 1000
        start = time.process_time()
        main_text(page)
        return time.process_time() - start

    assert seconds(800_000) < 40 * max(seconds(80_000), 0.02)


def test_pages_with_clashing_columns_and_none(spark):
    pages = spark.createDataFrame([(1, "u", "<p>One</p>", "x", "y"), (2, None, None, "x", "y"), (2, None, None, "x", "y")],
                                  "page_id long, url string, html string, text string, page string")
    got = page_texts(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(1, "One"), (2, ""), (2, "")]
    assert page_texts(pages.limit(0)).count() == 0
