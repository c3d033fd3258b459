"""Article extraction on layouts the model was not trained on. All pages are made up for the test."""

import re

import numpy as np
from layout_pages import PAGES, expected, plain

from tablescope.llm import html_text
from tablescope.llm.html_text import SIZE, _read, _slope, article_texts, extract_articles, page_blocks, train, training_pages

PAGE = """<!DOCTYPE html><html><head><title>Name</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> -->
<article><h1>The  title &amp; more</h1><p>First <b>part</b>,\n second&nbsp;part.<p>Second paragraph, 1 &lt; 2 of it.</p>
<div class="advert">Buy this now.</div><ul><li>One item that counts.</li></ul></article>
<div class="comments"><p>I liked this article very much, thank you.</p></div><footer>&copy; somebody</footer></body></html>"""
ARTICLE = "The title & more\n\nFirst part, second part.\n\nSecond paragraph, 1 < 2 of it.\n\nOne item that counts."


def test_blocks_of_a_page():
    texts, features = page_blocks(PAGE)
    assert texts[:4] == ["Name", "Home", "News", "The title & more"] and "no" not in texts
    assert features.shape == (len(texts), SIZE)


def test_hidden_elements_end_where_they_should():
    texts = lambda page: page_blocks(page)[0]
    for icon in ('<svg class="icon" viewBox="0 0 9 9"/>', "<svg>", "<select>", '<iframe src="/x"/>', "<template>", "<textarea>", "<noscript>"):
        assert texts(f"{icon}<p>The article.</p>") == ["The article."]
        assert texts(f"{icon}<p>The article.</p><svg><title>a</title></svg><select><option>b</select><p>More.</p>") == ["The article.", "More."]
    assert texts("<p>One <svg/>block <svg><title>a</title><svg>b</svg>c</svg>of text.</p>") == ["One block of text."]
    assert texts("<p>Shown.</p><textarea><script></textarea><p>Also shown.</p><script>var a = '<svg>';</script><style>never closed <p>no</p>") == ["Shown.", "Also shown."]
    assert article_texts([PAGE.replace("<nav>", '<svg class="icon"/><nav>')], train()) == [ARTICLE]
    assert texts("<select>" * 20_000 + "<textarea>" * 20_000 + "<p>The article.</p>") == ["The article."]


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    x, w = draw.standard_normal((3, 4, SIZE)), draw.standard_normal((SIZE + html_text.HIDDEN + 1, 4 * html_text.HIDDEN)) * 0.1
    loss = lambda weights: (_read(x, weights)[0] ** 2).sum() / 2
    out, kept = _read(x, w)
    slope = _slope(x, w, kept, out)
    for at in ((0, 0), (SIZE + 2, 20), (-1, 40), (5, 13)):
        step = np.zeros_like(w)
        step[at] = 1e-5
        assert abs((loss(w + step) - loss(w - step)) / 2e-5 - slope[at]) < 1e-5


def test_unseen_layouts():
    weights, right, total = train(), 0, 0
    for page in training_pages(300, seed=99):
        truth = [t.replace("\x02", "") for t in page_blocks(page)[0] if "\x02" in t]
        found = article_texts([page.replace("\x02", "")], weights)[0].split("\n\n")
        blocks = page_blocks(page.replace("\x02", ""))[0]
        total += len(blocks)
        right += sum((b in truth) == (b in found) for b in blocks)
    assert right / total > 0.96


def test_layouts_written_by_hand():
    found = {name: article_texts([plain(page)], train())[0].split("\n\n") for name, page in PAGES.items()}
    whole = [name for name, page in PAGES.items() if found[name] == expected(page)]
    wrong = sum(len(set(found[name]) ^ set(expected(page))) for name, page in PAGES.items())
    assert len(whole) >= 20 and wrong <= 5
    assert {"encyclopedia", "layout table", "figure", "recipe", "forum question"} <= set(whole)


def test_odd_pages(spark):
    odd = [PAGE, None, "", "<", "<div", "<p>" * 3000, "<!-- never closed", "<article>" + "<p>Long text of a page, and more.</p>" * 5000 + "</article>", PAGE]
    frame = spark.createDataFrame([(k, "u", p, "x") for k, p in enumerate(odd)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_articles(frame).collect()}
    assert got[0].text == got[8].text == ARTICLE and got[0].n_chars == len(ARTICLE)
    assert all(got[k].text == "" and got[k].n_chars == 0 for k in (1, 2, 5, 6))
    assert len(re.findall("Long text", got[7].text)) == 5000
    assert extract_articles(frame.limit(0)).count() == 0
