"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks, split where block-level tags begin or end. Each
block is described by the tags, classes and ids around it, by hashed words and by a few
measures such as its share of link text. A bidirectional LSTM in NumPy reads the whole
sequence and decides for each block whether it belongs to the article; menus, headers, footers,
sidebars, notices, adverts, forms and reader comments do not. It is trained on pages that ``training_pages`` builds
from many layouts with invented words, so that it learns from structure.

Scripts, styles, comments and the insides of drawings, frames and controls never become blocks. A
drawing, frame or control that is never closed hides only its own tag, not the page behind it.
Character references are decoded, white space inside a block becomes one space. Null and empty pages, and pages without an article, give an
empty text.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)(?![^\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(iframe|textarea)(?![^\s/>])(?:(?!<\2(?![^\s/>])).)*?</\2\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that run within a block of text.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose end is implied by the next one of their kind.
_IMPLIED = set("p li td th tr dt dd option".split())
#: Elements whose inside is no text of the page.
_HIDDEN = set("noscript template svg iframe textarea select".split())

PATH, LAST, WORDS, MEASURES = 192, 24, 32, 6
SIZE = PATH + LAST + WORDS + MEASURES
HIDDEN = 16


@lru_cache(1 << 14)
def _names(tag: str, attributes: str) -> list[int]:
    """Hashed tag, class and id names of an element."""
    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower())
    return [zlib.crc32(w.encode()) % PATH for w in (f"<{tag}", *words)]


def _hidden_ends(tokens: list[re.Match]) -> dict[int, int]:
    """For each tag that opens a hidden element, the place of the tag that closes it; unclosed ones are left out."""
    ends, opened, waiting = {}, [], Counter()
    for k, token in enumerate(tokens):
        tag = (token[4] or "").lower()
        if tag not in _HIDDEN:
            continue
        if not token[3]:
            if tag != "svg" or not token[5].endswith("/"):
                opened.append((tag, k))
                waiting[tag] += 1
        elif waiting[tag]:
            name = ""
            while name != tag:
                name, start = opened.pop()
                waiting[name] -= 1
            ends[start] = k
    return ends


def page_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks, and one row of features for each."""
    texts, rows = [], []
    stack, around = [""], [np.zeros(PATH, np.float32)]
    parts, linked, in_link, at = [], 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.lower().encode().split()
            last = np.zeros(LAST, np.float32)
            last[zlib.crc32(stack[-1].encode()) % LAST] = 1
            # a word repeated over and over must not outweigh the page's structure
            hashed = np.minimum(0.2, np.bincount([zlib.crc32(w) % WORDS for w in words], minlength=WORDS) / len(words))
            marks = sum(map(text.count, ".,;")) / len(words)
            measures = [np.log1p(len(text)) / 8, min(1, linked / len(text)), min(1, marks), text[-1] in ".!?", len(words) < 4, text[0] in "©"]
            texts.append(text)
            rows.append(np.concatenate([around[-1], last, hashed, measures]))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        if tag in stack:
            k = len(stack) - 1 - stack[::-1].index(tag)
            del stack[k:], around[k:]

    tokens = list(_TAG.finditer(page))
    ends = _hidden_ends(tokens)
    for k, token in enumerate(tokens):
        if token.start() < at:
            continue
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = tokens[ends.get(k, k)].end()
        tag = (token[4] or "").lower()
        if tag in _HIDDEN:
            continue
        if tag in _INLINE:
            in_link = not token[3] if tag == "a" else in_link
            if tag in _VOID:
                parts.append(" ")
        elif tag:
            flush()
            if token[3]:
                close(tag)
            elif tag not in _VOID:
                if stack[-1] in _IMPLIED and (stack[-1] == tag or stack[-1] == "p"):
                    close(stack[-1])
                vector = around[-1].copy()
                vector[_names(tag, token[5])] = 1
                stack.append(tag)
                around.append(vector)
    parts.append(page[at:])
    flush()
    return texts, np.array(rows, np.float32).reshape(-1, SIZE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence back to front; the filling stays behind it."""
    steps = np.arange(x.shape[1])
    order = np.where(steps < lengths[:, None], lengths[:, None] - 1 - steps, steps)
    return np.take_along_axis(x, order[:, :, None], axis=1)


def _read(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs of an LSTM at every step, and what its training needs."""
    n, steps, _ = x.shape
    h = c = np.zeros((n, HIDDEN), x.dtype)
    given, out, kept = x @ w[:SIZE] + w[-1], np.zeros((n, steps, HIDDEN), x.dtype), []
    for t in range(steps):
        gates = given[:, t] + h @ w[SIZE:-1]
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[:, t] = h
    return out, kept


def _slope(x: np.ndarray, w: np.ndarray, kept: list, error: np.ndarray) -> np.ndarray:
    """Slope of the loss by the weights of an LSTM, from that by its outputs."""
    slope, dh, dc = np.zeros_like(w), 0, 0
    for t in range(x.shape[1] - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        now = np.tanh(f * c + i * g)
        dh = dh + error[:, t]
        dc = dc + dh * o * (1 - now**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        slope[:SIZE] += x[:, t].T @ gates
        slope[SIZE:-1] += h.T @ gates
        slope[-1] += gates.sum(axis=0)
        dh, dc = gates @ w[SIZE:-1].T, dc * f
    return slope


def _batch(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, rows)))
    x = np.zeros((len(rows), lengths.max(), SIZE), np.float32)
    for k, row in enumerate(rows):
        x[k, : len(row)] = row
    return x, lengths


def _scores(x: np.ndarray, lengths: np.ndarray, weights: list[np.ndarray]) -> tuple:
    ahead, first = _read(x, weights[0])
    back, second = _read(_reversed(x, lengths), weights[1])
    both = np.concatenate([ahead, _reversed(back, lengths), np.ones((*x.shape[:2], 1), x.dtype)], axis=2)
    return _sigmoid(both @ weights[2]), both, first, second


_JUNK = """nav|ul class="menu"|div id="navigation"|div class="breadcrumbs"|header|div class="site-header"|div class="topbar"|div class="masthead"|div class="site title"|footer|div id="footer"|div class="copyright"|div id="bottom"
aside|div class="sidebar"|div class="related posts"|div class="widget"|div class="tags"|div class="share social"|div class="cookie notice"|div id="consent"|div class="banner"|div class="newsletter"|div class="subscribe"|div role="alert"|div class="toc"|div class="toolbar"
div class="ad"|div class="advert"|div class="sponsored"|div id="ads"|div class="promo"|form|form class="search"|div class="login"|div id="comments"|section class="comments"|ol class="commentlist"|div class="comment reply"|div class="pagination"|div class="pager"|div class="popular"|div class="categories"
div id="panel"|div id="head"|div class="navbar"|div class="links"|div class="sections menu"|div id="top"|menu"""
_ARTICLE = """article|main|article class="post"|div class="content"|div id="content"|div class="article body"|div class="post entry"|section class="story"|div class="text"|div id="main"|div itemprop="articleBody"|div"""
#: Names that elements around a whole page carry, though they tell nothing about what is inside.
_AROUND = "page wrapper layout container has sidebar comments open header fixed menu left right column home site footer sticky two with nav ads".split()
#: Second halves of names such as "ad-slot" or "post-box".
_HALVES = "bar box slot area block wrap inner list item section".split()
_MARK = "\x02"


def training_pages(n: int, seed: int = 7) -> list[str]:
    """Pages in many layouts with invented words; blocks of the article begin with a mark."""
    draw = random.Random(seed)
    syllables = "ba de fi go lu men tra on er is qu ß é ch ien ou st ly ing".split()
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    common: list[str] = []  # a few words fill much of a page, as in any language

    def text(lengths: tuple[int, ...] = (1, 3, 8, 20, 60)) -> str:
        """A sentence or a paragraph; now and then one word over and over, a row of cells, or capitals."""
        words = [(draw.choice(common) if draw.random() < 0.4 else word()) + draw.choice(["", "", "", ",", "."]) for _ in range(draw.choice(lengths))]
        style = draw.random()
        words = [words[0]] * len(words) if style < 0.15 else words
        joined = (" | " if 0.15 < style < 0.2 else " ").join(words).capitalize() + draw.choice(["", ".", "."])
        return joined.upper() if style > 0.95 else joined

    junk_kinds, article_kinds = re.split(r"[|\n]", _JUNK), _ARTICLE.split("|")
    wrap = lambda kind, inner: f"<{kind}>{inner}</{kind.split()[0]}>"
    own = lambda kind, *lengths: wrap(kind, _MARK + text(lengths or (1, 3, 8, 20, 60)))
    neutral = lambda: draw.choice(["div", "div", f'div class="{word()}"', f'div id="{word()}"', f'div class="{word()} {word()}"', f'section class="{word()}"'])

    def named(kinds: list[str]) -> str:
        """One of the kinds, now and then with a longer name."""
        kind = draw.choice(kinds)
        return f'{kind[:-1]}-{draw.choice(_HALVES)}"' if kind.endswith('"') and draw.random() < 0.4 else kind

    def links() -> str:
        found = [f'<a href="/{word()}">{text() if draw.random() < 0.2 else word()}</a>' for _ in range(draw.randint(1, 7))]
        if draw.random() < 0.5:
            return draw.choice([" ", "<br>", " | "]).join(found)
        listed = "".join(wrap("li", a) for a in found)
        return wrap("ul", listed) if draw.random() < 0.7 else listed

    def junk() -> str:
        style = draw.choice(["links", "links", "text", "text", "list", "plain"])
        if style == "links":
            inner = draw.choice(["", "", wrap("h3", word())]) + links()
        elif style == "text":
            inner = "".join(wrap(draw.choice(["p", "p", "div", "h3"]), text()) for _ in range(draw.randint(1, 4)))
        elif style == "list":
            inner = "".join(wrap("li", wrap("p", text())) for _ in range(draw.randint(1, 4)))
        else:
            inner = draw.choice(["", "&copy; "]) + text()
        return wrap(named(junk_kinds), inner)

    def edge() -> str:
        """What stands before or after the article: named parts, or links and a copyright line without a name."""
        if draw.random() < 0.8:
            return junk()
        return wrap(draw.choice([neutral(), "p", "center"]), links() if draw.random() < 0.7 else f"&copy; {text((1, 3))}")

    def part() -> str:
        """A paragraph or another part of an article."""
        kind = draw.choice(["p"] * 14 + ["h2", "h3", "ul", "ul", "ul", "blockquote", "pre", "td", "div", "div", "table", "figure", "dl", "section"])
        if kind == "ul":
            return wrap(draw.choice(["ul", "ol"]), "".join(own("li") for _ in range(draw.randint(1, 5))))
        if kind == "table":
            rows = (own(draw.choice(["th", "td"]), 1, 3) + own("td", 1, 3, 8) for _ in range(draw.randint(1, 5)))
            return wrap(draw.choice(["table", f'table class="{word()}"']), "".join(wrap("tr", row) for row in rows))
        if kind == "figure":
            return draw.choice([wrap("figure", "<img>" + own("figcaption", 3, 8)), wrap('div class="image"', "<img>" + own('p class="caption"', 3, 8))])
        if kind == "dl":
            return wrap("dl", "".join(own("dt", 1, 3) + own("dd", 3, 8, 20) for _ in range(draw.randint(1, 4))))
        if kind == "section":
            return wrap(neutral(), own("h2", 1, 3) + "".join(own("p") for _ in range(draw.randint(1, 3))))
        one = _MARK + text((1, 3, 8, 20, 20, 60, 60, 200))
        one = draw.choice([one, one, one, f"<b>{one}<br>", f'{one} <a href="/x">{text()}</a>'])
        return f"<{kind}>{one}" + (f"</{kind}>" if kind == "div" else draw.choice(["", f"</{kind}>", f"</{kind}>", f"</{kind}>"]))

    def article() -> str:
        title = own(f"h{draw.randint(1, 2)}") if draw.random() < 0.8 else ""
        parts = [wrap("header", title) if title and draw.random() < 0.1 else title]
        if draw.random() < 0.1:
            parts.append(own(draw.choice(["div", f'p class="{word()}"', 'div class="date"', "time"]), 1, 3))
        for _ in range(draw.choice([0, 1, 2, 3, 5, 5, 12, 30])):
            parts.append(part())
            if draw.random() < 0.08:
                parts.append(junk())
        inner = "".join(parts) or own("p")
        for _ in range(draw.choice([0, 0, 0, 1, 2])):
            inner = wrap(neutral(), inner)
        return wrap(named(article_kinds) if draw.random() < 0.6 else neutral(), inner)

    def around() -> str:
        return draw.choice(["", "", f' class="{" ".join(draw.sample(_AROUND, draw.randint(1, 4)))}"'])

    pages = []
    for _ in range(n):
        common[:] = [word() for _ in range(8)]
        before, after = ("".join(edge() for _ in range(draw.randint(0, 4))) for _ in range(2))
        if draw.random() < 0.12:
            side, cells = wrap("td", draw.choice([links(), wrap("table", wrap("tr", wrap("td", links())))])), wrap("td", article())
            body = before * (draw.random() < 0.5) + wrap("table", wrap("tr", draw.choice([side + cells, cells + side]))) + after * (draw.random() < 0.5)
        else:
            body = before + article() + after
        for _ in range(draw.choice([0, 0, 1, 2])):
            body = wrap("div" + around(), body)
        pages.append(f"<html><head><title>{text()}</title></head><body{around()}>{body}</body></html>")
    return pages


@cache
def train(pages: int = 2000, rounds: int = 24, batch: int = 50) -> list[np.ndarray]:
    """Weights of both reading directions and of the decision, fitted to the training pages."""
    marked = training_pages(pages)
    parsed = [([_MARK in t for t in page_blocks(page)[0]], page_blocks(page.replace(_MARK, ""))[1]) for page in marked]
    parsed.sort(key=lambda p: len(p[0]))
    draw = np.random.default_rng(1)
    weights = [(draw.standard_normal(s) * 0.1).astype(np.float32) for s in ((SIZE + HIDDEN + 1, 4 * HIDDEN),) * 2 + ((2 * HIDDEN + 1,),)]
    mean, spread, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for passed in range(rounds):
        for low in draw.permutation(range(0, pages, batch)):
            part = parsed[low : low + batch]
            x, lengths = _batch([row for _, row in part])
            inside = np.arange(x.shape[1]) < lengths[:, None]
            truth = np.zeros(x.shape[:2], np.float32)
            truth[inside] = np.concatenate([t for t, _ in part])
            score, both, first, second = _scores(x, lengths, weights)
            error = ((score - truth) * inside / inside.sum()).astype(np.float32)
            outputs = error[:, :, None] * weights[2][:-1]
            back = _slope(_reversed(x, lengths), weights[1], second, _reversed(outputs[:, :, HIDDEN:], lengths))
            slopes = [_slope(x, weights[0], first, outputs[:, :, :HIDDEN]), back, np.tensordot(error, both, 2)]
            turn, rate = turn + 1, 0.015 * (1 - passed / rounds)
            # a single odd batch must not throw the weights far off
            steep = max(1.0, 4 * float(np.sqrt(sum((slope**2).sum() for slope in slopes))))
            for k, slope in enumerate(slopes):
                slope = slope / steep
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(spread[k] / (1 - 0.99**turn)) + 1e-8)
    return [w.astype(np.float32) for w in weights]


def article_texts(pages: list[str | None], weights: list[np.ndarray]) -> list[str]:
    """The article of each page, blocks joined by an empty line."""
    parsed = [page_blocks(page or "") for page in pages]
    out, order = [""] * len(pages), sorted((k for k, (texts, _) in enumerate(parsed) if texts), key=lambda k: len(parsed[k][0]))
    while order:
        part = order[-max(1, 20_000 // len(parsed[order[-1]][0])) :]
        order = order[: -len(part)]
        scores = _scores(*_batch([parsed[k][1] for k in part]), weights)[0]
        for k, score in zip(part, scores):
            out[k] = "\n\n".join(text for text, s in zip(parsed[k][0], score) if s > 0.5)
    return out


def extract_articles(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page."""
    sent = pages.sparkSession.sparkContext.broadcast(train())

    @F.arrow_udf("string")
    def article(column: pa.Array) -> pa.Array:
        return pa.array([text for low in range(0, len(column), 500) for text in article_texts(column[low : low + 500].to_pylist(), sent.value)], pa.string())

    found = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), article(F.col(page)).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
