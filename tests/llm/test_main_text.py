"""Main-text extraction on hand-written and on made-up labelled pages."""

import itertools
from math import exp

import pytest

from feedloom.llm import main_text as M


@pytest.fixture(scope="module")
def model():
    return M.train(M.made_up_pages())


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice"><p>We use cookies to serve you.</p></div>
<article><h1>Rain &amp; wind</h1><p><b>It rained
   all&#32;day.<br><p title="a > b">A second paragraph, with <a href="/x">a link</a>, of some length.<ul><li>one<li>two</ul>
<form><p>Sign up here for more news.</p><input></form><!-- <p>gone</p> --></article>
<section class="comments"><h3>Comments</h3><p>I think that this is a very fine article, thank you for it.</p></section>
<aside><p>Read this other long story about the sun as well.</p></aside><footer>&copy; 2024 Example</footer>"""
TEXT = "Rain & wind\nIt rained all day.\nA second paragraph, with a link, of some length.\none\ntwo"


def test_rows(spark, model):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "u", ""), (3, "u", "a < b"), (4, "u", "<nav>x</nav>"),
            (5, "u", "<div>" * 4 + "<article><p>Deep text of the page.</p>"), (7, "u", "<div>" * 5000 + "x"), (6, "u", '<article><p>' + "long text " * 50000 + '"<p class="')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text").repartition(3)
    found = M.extract_main_text(pages, model).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == TEXT
    assert texts[2] == texts[None] == texts[4] == ""
    assert texts[5] == "Deep text of the page."
    assert len(texts[6]) > 499_000
    assert all(r.n_chars == len(r.text) for r in found)
    assert M.extract_main_text(pages.limit(0), model).count() == 0


def test_unseen_layouts(model):
    right = total = 0
    for page in M.made_up_pages(150, seed=77):
        elements, runs = M.read_page(page)
        probability, _ = model.marginals(elements, M.features(elements))
        truth = []
        for e in elements:
            truth.append(not e.marked and (e.parent < 0 or truth[e.parent]))
        right += sum((probability[i] >= 0.5) == truth[i] for i, _ in runs)
        total += len(runs)
    assert right / total > 0.97


def test_messages_give_exact_marginals(model):
    elements, _ = M.read_page("<div><p>some text</p><nav><ul><li>x</li></ul></nav></div>")
    found = M.features(elements)
    unary = [sum(model.weights.get(f, 0) for f in fs) for fs in found]
    total, inside = 0.0, [0.0] * len(elements)
    for states in itertools.product((0, 1), repeat=len(elements)):
        weight = exp(sum(u * s for u, s in zip(unary, states, strict=True))
                     + sum(model.pairs[2 * states[e.parent] + s] for e, s in zip(elements[1:], states[1:], strict=True)))
        total += weight
        inside = [a + weight * s for a, s in zip(inside, states, strict=True)]
    assert model.marginals(elements, found)[0] == pytest.approx([x / total for x in inside])
