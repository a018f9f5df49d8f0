"""Main text of pages: the block parser, the network's gradients, and accuracy on layouts that were not learned from."""

import numpy as np
import pytest

from tidemark.llm import main_text
from tidemark.llm.html_blocks import leaf_blocks
from tidemark.llm.lstm import Labeller

# All pages are made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="home has-sidebar">
<header class="site-header"><a href=/>My Site</a></header><div class="cookie-notice">We use cookies. <button>OK</button></div>
<nav><ul><li><a href=a>Home</a><li><a href=b>About us</a></ul></nav>
<OPEN><h1>A title &amp; more</h1><p>First paragraph of the story,
 which is rather long.&nbsp;It has two sentences.</p><script>var x = "</p>";</script><p>Second <b>para</b>graph, with a <a href=x>link</a> in it.</p><CLOSE>
<section id="comments"><div class="comment"><p>I disagree with what the author writes, since it is badly argued.</p></div></section>
<aside><p>Another story that you may like to read as well today.</p></aside><footer>&copy; My Site</footer></body></html>"""
STORY = "A title & more\nFirst paragraph of the story, which is rather long. It has two sentences.\nSecond paragraph, with a link in it."
LAYOUTS = [('article class="post"', "article"), ("main", "main"), ('div class="entry-content"', "div"), ('div id="article-text"', "div")]


@pytest.mark.parametrize("html, texts", [
    (None, []), ("", []), (" \n", []), ("a<b>b</b>c &lt d<br>e", ["abc < d e"]), ("<ul><li>x<li>y</ul>z", ["x", "y", "z"]), ("<p>a<div>b</div>c", ["a", "b", "c"]),
    ('<p title="a>b">t</p><!-- never closed <p>x', ["t"]), ("<p>x<script>if (a < b)", ["x"]), ("</p>x < 3 &am", ["x < 3 &am"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]), ("<TEXTAREA>no</TextArea >yes", ["yes"])])
def test_leaf_blocks(html, texts):
    assert [b.text for b in leaf_blocks(html)] == texts


def test_gradients_match_differences():
    g = np.random.default_rng(0)
    rows, labels = [g.normal(size=(n, 3)).astype(np.float32) for n in (4, 1, 3)], [np.array(x, np.float32) for x in ([0, 1, np.nan, 1], [1], [0, 0, 1])]
    want = np.concatenate(labels)

    def loss(model):
        p = np.concatenate(model.probabilities(rows))
        return -np.nanmean(np.where(np.isnan(want), np.nan, np.log(np.where(want > 0, p, 1 - p))))

    model = Labeller(3, 4, 1)
    before = {k: w.copy() for k, w in model.weights.items()}
    slope = {}
    for name, w in before.items():
        at = (0,) * w.ndim
        ends = []
        for step in (0.01, -0.01):
            model.weights = {k: v.copy() for k, v in before.items()}
            model.weights[name][at] += step
            ends.append(loss(model))
        slope[name] = (ends[0] - ends[1]) / 0.02
    # The first step of Adam goes against the sign of each gradient.
    model.weights = before
    model.fit(rows, labels, epochs=1, batch=3, rate=0.001)
    for name, s in slope.items():
        at = (0,) * before[name].ndim
        fresh = Labeller(3, 4, 1).weights[name][at]
        assert abs(s) < 1e-4 or np.sign(fresh - model.weights[name][at]) == np.sign(s), name


def test_articles_of_several_layouts(spark):
    pages = [PAGE.replace("OPEN", a).replace("CLOSE", f"/{b}") for a, b in LAYOUTS]
    rows = [(k, "u", h, "old") for k, h in enumerate([*pages, pages[0], None, "", "<nav><a href=x>Home</a></nav>"])]
    table = spark.createDataFrame(rows + [(None, None, pages[1], None)], "page_id BIGINT, url STRING, html STRING, text STRING")
    out = main_text.extract_main_text(table, main_text.fit_main_text(table)).collect()
    assert len(out) == len(rows) + 1 and out[0].asDict().keys() == {"page_id", "url", "text"}
    texts = {r["page_id"]: r["text"] for r in out}
    assert [texts[k] for k in (0, 1, 2, 3, 4, None)] == [STORY] * 6
    assert [texts[k] for k in (5, 6, 7)] == [""] * 3


def test_accuracy_on_held_out_layouts():
    model = main_text.train([PAGE], made=900, epochs=10)
    rng = np.random.default_rng(77)
    pages = [main_text.made_page(rng, [b.text for b in leaf_blocks(PAGE)]) for _ in range(300)]
    chances = model.probabilities(main_text.block_vectors([p[0] for p in pages]))
    right = np.concatenate([(c >= 0.5) == (p[1] > 0) for c, p in zip(chances, pages)])
    assert right.mean() > 0.97


def test_no_pages(spark):
    table = spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")
    assert main_text.extract_main_text(table, main_text.fit_main_text(table)).count() == 0
