"""Main text of web pages by a tree-structured graphical model.

A page is read into a tree of its block elements. Each is content or not; its
tag, its class names and its text speak for either, and a parent and its child
tend to agree. Sum-product messages, first from the leaves up and then from
the root down, give every element its exact probability of being content. The
weights are trained on labelled pages by maximum likelihood, whose gradient
needs the same messages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Comments, declarations and tags; a quoted attribute may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:"[^"<]*"|'[^'<]*'|[^<>])*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
MARK = "data-aside"  # names the elements of a labelled page that are not content, with all they hold

# Elements whose text is never part of a page's text.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "picture", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# An element of a key's kind ends an open one of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Parts of class names that say what an element is for; short ones count as whole words only.
STEMS = (
    "ad", "ads", "nav", "menu", "header", "masthead", "foot", "sidebar", "aside", "advert", "banner", "sponsor", "promo", "cookie", "consent",
    "notice", "gdpr", "comment", "discuss", "repl", "share", "social", "related", "recommend", "newsletter", "subscri", "signup", "login",
    "form", "breadcrumb", "popup", "modal", "widget", "copyright", "search", "article", "content", "post", "entry", "story", "main", "body", "text",
)


@dataclass
class Element:
    tag: str
    parent: int
    features: list = field(default_factory=list)
    marked: bool = False
    chars: int = 0
    linked: int = 0


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the text runs between block limits."""
    elements, runs = [Element("root", -1)], []
    open_now, pieces, at, in_link = [0], [], 0, False

    def close_run():
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text:
                runs.append((open_now[-1], text))
                elements[open_now[-1]].chars += len(text)

    def add_text(text):
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if in_link:
                elements[open_now[-1]].linked += len(text)

    while found := MARKUP.search(html, at):
        add_text(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in SILENT:
            if not closing and not attributes.endswith("/"):
                end = _end_of(tag).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
        elif tag in VOID:
            close_run() if tag == "hr" else None
        elif closing:
            close_run()
            depth = next((d for d in range(len(open_now) - 1, 0, -1) if elements[open_now[d]].tag == tag), 0)
            if depth:
                del open_now[depth:]
        else:
            close_run()
            ended = ENDS.get(tag, {"p"})
            while elements[open_now[-1]].tag in ended:
                open_now.pop()
            elements.append(Element(tag, open_now[-1], _names(attributes) if attributes else [], MARK in attributes))
            open_now.append(len(elements) - 1)
            in_link = False
    add_text(html[at:])
    close_run()
    return elements, runs


@cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE)


def _names(attributes: str) -> list[str]:
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join("".join(m) for m in NAMES.findall(attributes))).lower())
    return sorted({"." + stem for stem in STEMS for word in words if word == stem or len(stem) > 3 and stem in word})


def features(elements: list[Element]) -> list[list[str]]:
    """What speaks for or against each element being content."""
    out, in_article = [], [False] * len(elements)
    chars, linked = [e.chars for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):  # with all that an element holds
        chars[elements[i].parent] += chars[i]
        linked[elements[i].parent] += linked[i]
    for i, e in enumerate(elements):
        within = e.parent >= 0 and in_article[e.parent]
        in_article[i] = within or e.tag in ("article", "main")
        tag = "heading" if re.fullmatch("h[1-6]", e.tag) else e.tag
        found = ["", f"{tag} in article" if within and tag in ("header", "footer") else tag, *e.features]
        if e.chars:
            found.append("short" if e.chars < 25 else "medium" if e.chars < 100 else "long")
        if chars[i]:
            found.append("links" if 2 * linked[i] > chars[i] else "prose")
        out.append(found)
    return out


@dataclass
class PageModel:
    """Log odds of each feature, and of (parent, child) states against (0, 0)."""

    weights: dict = field(default_factory=lambda: defaultdict(float))
    pairs: list = field(default_factory=lambda: [0.0, 0.0, 0.0, 1.0])

    def marginals(self, elements: list[Element], found: list[list[str]]) -> tuple[list[float], list]:
        """Probability of content of each element, and the joint of each with its parent."""
        p00, p01, p10, p11 = (exp(x) for x in self.pairs)
        weights = self.weights
        up = [max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in fs))) for fs in found]
        message = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            up[i] = max(-60.0, min(60.0, up[i]))
            odds = exp(up[i])
            message[i] = log((p10 + p11 * odds) / (p00 + p01 * odds))
            up[elements[i].parent] += message[i]
        joint, total = [None] * len(elements), up
        for i in range(1, len(elements)):
            above = exp(max(-60.0, min(60.0, total[elements[i].parent] - message[i])))
            below = exp(up[i])
            joint[i] = (p00, p01 * below, p10 * above, p11 * above * below)
            total[i] = up[i] + log((p01 + p11 * above) / (p00 + p10 * above))
        return [1 / (1 + exp(-max(-60.0, min(60.0, t)))) for t in total], joint

    def text(self, html: str) -> str:
        """The text runs of all elements that are more likely content than not."""
        elements, runs = read_page(html)
        probability, _ = self.marginals(elements, features(elements))
        return "\n".join(text for i, text in runs if probability[i] >= 0.5)


def train(pages: list[str], epochs: int = 25, rate: float = 0.3, decay: float = 1e-3) -> PageModel:
    """Fit the weights to labelled pages: elements marked ``data-aside`` are not content."""
    model, seen = PageModel(), defaultdict(float)
    read = []
    for page in pages:
        elements, _ = read_page(page)
        truth = [1] * len(elements)
        for i, e in enumerate(elements):
            truth[i] = int(not e.marked and (e.parent < 0 or truth[e.parent] == 1))
        read.append((elements, features(elements), truth))
    for _ in range(epochs):
        for elements, found, truth in read:
            probability, joint = model.marginals(elements, found)
            change, pairs = defaultdict(float), [0.0] * 4
            for i, fs in enumerate(found):
                for f in fs:
                    change[f] += truth[i] - probability[i]
                if i:
                    whole = sum(joint[i])
                    for s in range(4):
                        pairs[s] += (s == 2 * truth[elements[i].parent] + truth[i]) - joint[i][s] / whole
            for key, g in [*change.items(), *enumerate(pairs)]:  # steps shrink as gradients add up
                seen[key] += g * g
                step = rate * g / (seen[key] ** 0.5 + 1e-6)
                if isinstance(key, int):
                    model.pairs[key] += step
                else:
                    model.weights[key] += step - decay * model.weights[key]
    model.weights = dict(model.weights)
    return model


def made_up_pages(n: int = 500, seed: int = 2) -> list[str]:
    """Labelled pages in many layouts, invented by rule."""
    rng = np.random.default_rng(seed)

    def one(options):
        return options[rng.integers(len(options))]

    def words(least, most):
        return " ".join("".join(one("bcdfglmnprst") + one("aeiou") for _ in range(rng.integers(1, 4))) for _ in range(rng.integers(least, most + 1)))

    def prose():
        return words(3, 60).capitalize() + "."

    def links(k):
        return "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(k))

    def aside(tags, names, inner):
        tag = one(tags)
        name = f' class="{one(["", "site-", "page-", "block "])}{one(names)}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        return f"<{tag}{name} {MARK}>{inner}</{tag}>"

    def extra():
        return one([
            lambda: aside(["aside", "div"], ["sidebar", "related", "widget", "recommended"], f"<h3>{words(1, 3)}</h3><ul>{links(4)}</ul>"),
            lambda: aside(["aside", "div"], ["sidebar", "promo", "newsletter"], f"<p>{prose()}</p>"),
            lambda: aside(["div"], ["ad", "ads", "advert", "banner", "sponsored"], one([prose(), f"<p>{prose()}</p>"])),
            lambda: aside(["div", "section"], ["cookie-notice", "consent", "notice", "gdpr", "popup", "modal"], f"<p>{prose()}</p><button>OK</button>"),
            lambda: f'<form {MARK}><label>{words(1, 4)}</label><input name="q"><p>{prose()}</p></form>',
            lambda: aside(["div"], ["share", "social", "breadcrumbs"], f"<ul>{links(3)}</ul>"),
        ])()

    def comments():
        body = "".join(f"<{t}><p>{prose()}</p></{t}>" for t in [one(["li", "div"])] for _ in range(rng.integers(1, 5)))
        return aside(["div", "section"], ["comments", "comment-list", "discussion", "replies"], f"<h3>{words(1, 2)}</h3>{body}")

    def block():
        return one([
            *[lambda: f"<p>{prose()}</p>"] * 6, lambda: f"<h2>{words(1, 6)}</h2>", lambda: f"<blockquote><p>{prose()}</p></blockquote>",
            lambda: "<ul>" + "".join(f"<li>{words(2, 14)}</li>" for _ in range(3)) + "</ul>", lambda: f"<p>{words(1, 8)} <a href='/'>{words(1, 3)}</a>.</p>",
            lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 3)}</td></tr></table>", lambda: f"<pre>{words(4, 20)}</pre>",
            lambda: f"<figure><img><figcaption>{words(3, 9)}</figcaption></figure>", lambda: f"<div>{prose()}</div>",
        ])()

    pages = []
    for _ in range(n):
        title = f"<h1>{words(2, 9)}</h1>"
        story = one([title, title, f"<header>{title}</header>"]) + "".join(block() for _ in range(one([1, 1, 2, 4, 8, 12])))
        for part in (extra, comments):
            story += part() if rng.random() < 0.2 else ""
        if rng.random() < 0.2:
            story += f"<footer {MARK}>{words(2, 8)}</footer>"
        open_tag = one(["article", "article", "article", "article", "main", "main", "section", 'div class="entry-content"', 'div class="post"', 'div id="story"', 'section class="article-body"', "div"])
        story = f"<{open_tag}>{story}</{open_tag.split()[0]}>"
        before = [aside(["nav", "div"], ["nav", "menu", "navbar"], f"<ul>{links(5)}</ul>"), aside(["header", "div"], ["header", "masthead"], f"<p>{words(1, 6)}</p>")]
        after = [aside(["footer", "div"], ["footer", "copyright"], one([f"&copy; {words(2, 5)} {prose()}", f"<p>{prose()}</p>"]))]
        before += [extra() for _ in range(rng.integers(3))]
        after = [f() for f in (extra, comments) if rng.random() < 0.4] + after
        inner = "".join(x for x in before if rng.random() < 0.85) + story + "".join(x for x in after if rng.random() < 0.9)
        pages.append("<html><body>" + one([inner, f'<div id="{one(["page", "wrapper", "container"])}">{inner}</div>']) + "</body></html>")
    return pages


def extract_main_text(pages: DataFrame, model: PageModel, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every whole page.

    Returns one row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.
    Character references are decoded, white space inside a block is one space,
    and blocks are joined by line breaks in page order. Null and empty pages,
    and pages without content, have an empty text. Repeated rows each give a
    row. Other columns are not carried.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*pages.schema.fields[:2], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches):
        for batch in batches:
            texts = [shared.value.text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], schema.names)

    return pages.mapInArrow(extract, schema)
