import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import html_extraction
from skyledger.llm.html_blocks import blocks

# A made-up page whose article is marked by class names only.
PAGE = """<html><head><title>Post</title><style>p{}</style></head><body><div class="site-header"><a href="/">Daily Post</a></div>
<div id="cookie-notice">We use cookies to improve this site.<button>Fine</button></div>
<div class="post-content"><h1>Low &amp; slow</h1><p>The river ran <b>low</b> that
summer&nbsp;&mdash; people walked across.<p>They sold fruit on the other side until the rain came back.</div>
<div class="sidebar"><ul><li><a href="x">More rivers</a><li><a href="y">More lakes</a></ul></div>
<div class="comments"><p>I remember that summer, we walked to the market as well.</p></div>
<script>if (1 < 2) { show("<p>no</p>") }</script><footer>Daily Post, all rights reserved</footer></body></html>"""
MAIN = "Low & slow The river ran low that summer — people walked across. They sold fruit on the other side until the rain came back."


def alternating(n):
    return (np.arange(n) % 2).astype("f4")


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").where("page_id < 700")


@pytest.fixture(scope="module")
def labeller(pages):
    return html_extraction.train_labeller(pages.where("page_id < 300"))


def test_stored_pages_give_their_article(pages, labeller):
    unseen = pages.where("page_id >= 300")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(unseen, labeller).collect()}
    for row in unseen.collect():
        page = blocks(row["html"])
        assert got[row["page_id"]] == " ".join(b.text for b in page if "article" in b.path)


def test_an_unknown_layout_and_odd_pages(spark, labeller):
    odd = [None, "", "plain words", "<p", "<div><p>open", "<!-- only a comment", "<b>" * 50, PAGE]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id bigint, html string").withColumn("TEXT", F.lit("old"))
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(df, labeller).collect()}
    assert got[7] == MAIN
    assert got[0] == got[1] == got[5] == got[6] == ""
    assert html_extraction.extract_main_text(df.limit(0), labeller).collect() == []


@pytest.mark.parametrize(
    "part",
    [
        '<form action="/join"><p>Get our letter every week</p><label>Your address</label><button>Join</button></form>',
        '<aside><h3>More to read</h3><p>The lake that vanished in a night</p></aside>',
        '<div class="advert"><p>Boots for every river, now cheaper</p></div>',
        '<div class="newsletter-signup"><p>Sign up and never miss a story</p></div>',
    ],
)
def test_parts_inside_the_article_are_left_out(spark, labeller, part):
    begin, end = "<p>The river ran low that summer and people walked across.</p>", "<p>They sold fruit until the rain came back.</p>"
    page = f'<body><nav><a href="/">Home</a></nav><article><h1>Low water</h1>{begin}{part}{end}</article><footer>All rights reserved</footer></body>'
    row = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    text = html_extraction.extract_main_text(row, labeller).first()["text"]
    assert text == "Low water The river ran low that summer and people walked across. They sold fruit until the rain came back."


def test_a_stray_quote_ends_with_its_tag():
    page = """<p class="a"">kept</p><p title='1 > 0'>said "so"</p><a href=x">one</a> <p data="open>two</p>"""
    assert [b.text for b in blocks(page)] == ["kept", 'said "so"', "one", "two"]


def test_tables_without_a_marked_article_have_a_result(spark):
    none = spark.createDataFrame([], "page_id bigint, html string")
    assert html_extraction.extract_main_text(none, html_extraction.train_labeller(none)).collect() == []
    plain = spark.createDataFrame([(1, PAGE)], none.schema)
    assert html_extraction.extract_main_text(plain, html_extraction.train_labeller(plain)).first()["text"] == MAIN


def test_blocks_follow_the_elements():
    found = [(b.text, *b.path[-1:]) for b in blocks("<ul><li>a<li>b</ul><p>x<br>y<div>z</div>tail<table><tr><td>1<td>2</table>")]
    assert found == [("a", "li"), ("b", "li"), ("x", "p"), ("y", "p"), ("z", "div"), ("tail",), ("1", "td"), ("2", "td")]


def test_text_after_a_self_closed_icon_is_kept():
    page = '<p>one</p><svg class="icon" /><p>two</p><svg><text>no</text></svg><p>three</p><svg/><p>four</p>'
    assert [b.text for b in blocks(page)] == ["one", "two", "three", "four"]


def test_gradients_match_differences():
    labeller = html_extraction.BlockLabeller.untrained()
    labeller.weights = {k: v.astype("f8") for k, v in labeller.weights.items()}
    page = blocks(PAGE)
    batch = [(labeller._inputs(page), alternating(len(page))), (labeller._inputs(page[:4]), alternating(4))]
    grads = labeller._gradients(batch)

    def loss():
        total = count = 0
        for inputs, y in batch:
            x, mask = labeller._pad([labeller._embed(inputs)])
            states = [labeller._read(x, mask, way)[0] for way in ("forward", "backward")]
            p = html_extraction._sigmoid(np.concatenate([*states, np.ones((*x.shape[:2], 1))], 2) @ labeller.weights["out"])[:, 0]
            total -= (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
            count += len(y)
        return total / count

    for name in ("forward", "backward", "out", "path", "word"):
        at = abs(grads[name]).argmax()
        flat, step = labeller.weights[name].reshape(-1), 1e-2
        old = flat[at]
        flat[at] = old + step
        up = loss()
        flat[at] = old - step
        down = loss()
        flat[at] = old
        assert abs((up - down) / (2 * step) - grads[name].reshape(-1)[at]) < 2e-3 * max(1, abs(grads[name]).max())
