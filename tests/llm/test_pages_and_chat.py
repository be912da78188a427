"""Web pages and conversations; all of them are made up for the test."""

import pytest

from farelens.llm.chat import CONTROL_ENDS, format_conversations, parse
from farelens.llm.html_text import crossing, extract_main_text, main_text

PAGE = """<html><head><title>t</title></head><body><nav><a href="/">Menu</a></nav><div class="cookie-notice">We use</div>
<{0}><h1>Title</h1><p>One &amp; <b>two</b>
 lines<p>Three<span class="ad">buy</span></{0}><div id="comments">First!</div><script>var a="<p>";</script><footer>&copy;</footer></body>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_leaves_out_the_rest(tag):
    assert main_text(PAGE.format(tag), []) == "Title\nOne & two lines\nThree"


def test_template_text_is_left_out(spark):
    page = "<body><div class=box>Read more here</div><div class=text><p>Story {} is told</p></div></body>"
    rows = [(k, "http://a.example/x", page.format("abc" * (k + 1))) for k in range(10)] + [(99, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {**{k: f"Story {'abc' * (k + 1)} is told" for k in range(10)}, 99: ""}


@pytest.mark.parametrize("tag", ["article", "div"])
def test_copied_articles_keep_their_text(spark, tag):
    page = "<head><title>{1}</title></head><body><{0}><p>Story {2} is told</p></{0}></body>".format
    rows = [(k, "http://a.example/x", page(tag, k, max(k, 17))) for k in range(20)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Story {max(k, 17)} is told" for k in range(20)}


def test_short_and_rare_parts_are_kept(spark):
    page = "<body><div class=lead>Lead {0}</div><div class=text><p>{1} {0}</p></div>{2}</body>".format
    rows = [(k, "http://a.example/x", page(k, "long story " * 20, f"<div class=more>More {k}</div>" if k < 3 else "")) for k in range(10)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    story = "long story " * 20
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Lead {k}\n{story} {k}".replace("  ", " ") + (f"\nMore {k}" if k < 3 else "") for k in range(10)}


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><p>Text</p></body>', '<body class="sidebar"><article class="post ad-free"><p>Text</p></article></body>',
    '<body><section id="share-prices"><p>Text</p></section></body>', '<body><div class="with-sidebar"><p>Text</p></div><div class="site-footer">x</div></body>',
    '<body><article><p>Text</p></article><article class="comment">First!</article></body>',
])
def test_names_of_wrappers_do_not_hide_the_text(page):
    assert main_text(page, []) == "Text"


def test_doubtful_parts_go_with_the_template(spark):
    page = "<body><article><p>Story {0}</p><div class=share-buttons>Seen {0} times</div></article></body>".format
    odd = "<body><article><p>Story</p><div class=share-prices>Prices rose</div></article></body>"
    rows = [(k, "http://a.example/x", page(k)) for k in range(20)] + [(20, "http://a.example/x", odd), (21, "http://b.example/x", page(21))]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows * 2, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Story {k}" for k in range(20)}, 20: "Story\nPrices rose", 21: "Story 21\nSeen 21 times"}


def test_texts_that_keep_no_order_are_no_template(spark):
    words = "red green blue grey pink teal".split()
    pages = ["".join(f"<p>{words[(k * step + k // 6) % 6]}</p>" for k in range(6)) for step in (1, 5)]
    rows = [(k, "http://a.example/x", f"<body>{pages[k % 2]}<p>Page {k}</p></body>") for k in range(10)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(len(r["text"].split("\n")) == 7 for r in got)


def test_classes_nest():
    assert crossing([1, 2, 2, 1, 3, 1]) == set() and crossing([1, 2, 1, 2]) == {2} and crossing([]) == set()


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_conversations_round_trip(spark):
    controls = "".join(f"<{c} [{c} <\\{c} <\\\\{c}" for c in CONTROL_ENDS)
    rows = [(1, 0, "user", controls), (1, 1, "assistant", "é" + controls), (2, 1, "a\n\\nb", None), (2, None, None, "x"), (None, 0, "user", "")]
    rows += [(k, t, "user", str(t)) for k in range(10, 40) for t in range(3)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = {r["conv_id"]: parse(r["text"]) for r in got}
    assert len(got) == 33 and turns[1] == [("user", controls), ("assistant", "é" + controls)]
    assert turns[2] == [("", "x"), ("a\n\\nb", "")] and turns[None] == [("user", "")]
