"""Main text of web pages.

A page becomes a tree of its block elements. Boosted trees judge each element
by its text and link density, attribute words, depth and siblings. Decoding
then picks the most likely labels for the whole tree under one rule: going
down, a page may enter its main text once and leave it once. So no element
is kept inside a part that was dropped from the main text.

The trees are trained on pages put together from known parts, whose labels
are therefore exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelake.llm import arrow_text
from tradelake.llm.boosting import BoostedTrees

BLOCKS = """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
 form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
# Never shown as running text, or part of a form.
SILENT = frozenset("script style noscript template title svg math iframe object button select textarea option datalist".split())
# An opening tag ends an open element of these kinds.
ENDS = {t: {"p"} for t in BLOCKS} | {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}}
ENDS |= {"td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}
SCOPES = frozenset("ul ol dl table td th".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_WORDS = "article body content entry main post story text".split()
OTHER_WORDS = """ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright
 disclaimer discussion footer header legal links login masthead menu meta modal nav navbar navigation newsletter notice pagination
 popup promo recommended related replies reply respond search share sidebar signup social sponsor sponsored subscribe tags toolbar
 topbar widget""".split()
WORDS = {w: i for i, w in enumerate(MAIN_WORDS + OTHER_WORDS)}
TAGS = {t: i for i, t in enumerate(BLOCKS)}
WORD = re.compile(r"[a-z]+")
# Words of other languages and of common services, and the word that each stands for here.
SAME_AS = {
    "comments": "comentarios commentaires commenti disqus feedback guestbook isso kommentar kommentare livefyre reactions reacties utterances",
    "cookies": "ccpa cmp gdpr privacy rgpd",
    "sidebar": "barra lateral seitenleiste",
    "related": "aehnliche relacionados similaires trending",
    "advertisement": "anzeige publicidad publicite werbung",
}
ALIASES = {other: word for word, others in SAME_AS.items() for other in others.split()}
# A class such as has-sidebar tells about the page around the element, not about the element.
ABOUT_OTHERS = re.compile(r"(?<![a-z0-9])(?:has|with|without|no|is|hide|show)[-_][a-z0-9_-]+")


def attribute_words(text: str) -> frozenset[str]:
    """The known words in an element's class, id and role."""
    found = WORD.findall(ABOUT_OTHERS.sub(" ", text.lower()))
    return frozenset(ALIASES.get(w, w) for w in found) & WORDS.keys()


class Page(HTMLParser):
    """Block elements of a page and the pieces of text that each holds directly."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.pieces = ["body"], [-1], [frozenset()], []
        self.links = [0]
        self.open, self.silent, self.link = [0], [], 0
        self.feed(html)
        self.close()

    def break_line(self) -> None:
        self.pieces.append((self.open[-1], " "))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent or tag in SILENT:
            if tag in SILENT or (tag in TAGS and tag not in VOID):
                self.silent.append(tag)
            return
        if tag == "a":
            self.link = 1
        if tag == "br":
            self.break_line()
        if tag not in TAGS or tag == "body":
            return
        self.break_line()
        for i in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[i]]
            if name in ENDS[tag]:
                del self.open[i:]
            elif name in SCOPES or name not in ("p", "li", "dt", "dd", "tr"):
                break
        text = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.words.append(attribute_words(text))
        self.links.append(0)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # In HTML a closing slash has a meaning only for these two.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in SILENT and tag in self.silent:
                del self.silent[self.silent.index(tag) :]
                return
            if tag in self.silent:
                # A block inside the silent part.
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
                return
            if "template" in self.silent or all(self.tags[i] != tag for i in self.open[1:]):
                return
            # A block around the silent part closes, and ends it.
            self.silent = []
        if tag == "a":
            self.link = 0
        if tag in TAGS and tag != "body":
            self.break_line()
            for i in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[i]] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append((self.open[-1], data))
            self.links[self.open[-1]] += self.link * len(data)


def features(page: Page) -> np.ndarray:
    """One row per element."""
    n = len(page.tags)
    own, stops, links = np.zeros(n), np.zeros(n), np.array(page.links, float)
    for node, text in page.pieces:
        if len(text) > 1:
            own[node] += len(text)
            stops[node] += text.count(".") + text.count(",")
    size, tags, depth = own.copy(), np.ones(n), np.zeros(n)
    children, place, inherited = np.zeros(n), np.zeros(n), np.zeros((n, 4))
    table = np.zeros((n, len(WORDS) + len(TAGS)), np.float32)
    for i in range(n):
        p = page.parents[i]
        table[i, len(WORDS) + TAGS[page.tags[i]]] = 1
        for w in page.words[i]:
            table[i, WORDS[w]] = 1
        mine = (page.tags[i] in ("article", "main"), page.tags[i] in ("nav", "aside", "footer", "header", "form"))
        named = [WORDS[w] < len(MAIN_WORDS) for w in page.words[i]]
        inherited[i] = (*mine, any(named), not all(named))
        if p >= 0:
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
            inherited[i] = np.maximum(inherited[i], inherited[p])
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        size[p] += size[i]
        tags[p] += tags[i]
        links[p] += links[i]
        stops[p] += stops[i]
    siblings = np.array([1.0] + [children[p] for p in page.parents[1:]])
    shape = [np.log1p(size), np.log1p(own), size / max(1, size[0]), size / tags, links / np.maximum(size, 1), stops / np.maximum(size, 1)]
    measures = np.column_stack([*shape, depth, siblings, place / siblings, children, inherited])
    return np.concatenate([measures.astype(np.float32), table], 1)


def decode(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """Which elements belong to the main text.

    States: not in it yet (0), in it (1), dropped from it (2). A child's state
    is its parent's or the next one; the sum of log odds of state 1 is largest.
    """
    n = len(parents)
    value = np.zeros((n, 3))
    value[:, 1] = odds
    value = value.tolist()
    for i in range(n - 1, 0, -1):
        a, b, c = value[i]
        up = value[parents[i]]
        up[0] += max(a, b)
        up[1] += max(b, c)
        up[2] += c
    state = [0] * n
    state[0] = int(value[0][1] > value[0][0])
    for i in range(1, n):
        s = state[parents[i]]
        state[i] = s + (s < 2 and value[i][s + 1] > value[i][s])
    return np.array(state) == 1


def sample_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A made-up page of known parts, and whether each of its elements, in page order, is main text."""
    out, labels = [], []

    def text(low: int, high: int) -> str:
        words = ["".join(rng.choice(list("aeinorstl"), rng.integers(2, 9))) for _ in range(rng.integers(low, high))]
        return " ".join(w + "." * (rng.random() < 0.1) + "," * (rng.random() < 0.05) for w in words)

    def element(tag: str, good: bool, inner, name: str = "") -> None:
        labels.append(good)
        attribute = f' {"id" if rng.random() < 0.2 else "class"}="{name}"' if name else ""
        out.append(f"<{tag}{attribute}>")
        inner() if callable(inner) else out.append(inner)
        out.append(f"</{tag}>")

    def prose(good: bool, low: int = 1, high: int = 9) -> None:
        for _ in range(rng.integers(low, high)):
            kind = rng.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "pre", "ul", "table"])
            if kind == "ul":
                element("ul", good, lambda: [element("li", good, text(2, 25)) for _ in range(rng.integers(1, 5))])
            elif kind == "table":
                element("table", good, lambda: element("tr", good, lambda: [element("td", good, text(1, 9)) for _ in range(3)]))
            else:
                element(kind, good, text(1, 12) if kind == "h2" else text(1, 90))

    def links() -> None:
        element("ul", False, lambda: [element("li", False, f'<a href="/">{text(1, 5)}</a>') for _ in range(rng.integers(2, 9))])

    def other() -> None:
        name = str(rng.choice(OTHER_WORDS))
        kind = rng.choice(["links", "links", "short", "short", "short", "prose"])
        inner = links if kind == "links" else text(1, 30) if kind == "short" else lambda: prose(False, 1, 4)
        tag = str(rng.choice(["div", "div", "div", "section", "nav", "aside", "header", "footer", "form"]))
        element(tag, False, inner, name if tag in ("div", "section") or rng.random() < 0.4 else "")

    def article() -> None:
        if rng.random() < 0.8:
            element("h1", True, text(1, 14))
        for _ in range(rng.integers(1, 4)):
            prose(True)
            if rng.random() < 0.3:
                other()

    for _ in range(rng.integers(0, 4)):
        other()
    tag = str(rng.choice(["article", "article", "main", "div", "section"]))
    name = str(rng.choice(MAIN_WORDS)) if tag in ("div", "section") or rng.random() < 0.3 else ""
    wrap = rng.random() < 0.3
    element("div", False, lambda: element(tag, True, article, name), "") if wrap else element(tag, True, article, name)
    for _ in range(rng.integers(0, 4)):
        other()
    return "".join(out), labels


@lru_cache(maxsize=1)
def train(pages: int = 300, seed: int = 5) -> BoostedTrees:
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        html, good = sample_page(rng)
        rows.append(features(Page(html)))
        labels.append([False, *good])
    return BoostedTrees(trees=24).fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    out = []
    for html in pages:
        page = Page(html or "")
        chosen = decode(page.parents, model.score(features(page))).tolist()
        # A piece that is left out still parts the text around it.
        out.append(" ".join("".join(text if chosen[node] else " " for node, text in page.pieces).split()))
    return out


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text``: the page's main text, white space turned into single spaces.

    Empty if the page is NULL or has none. An existing column of that name is replaced.
    """
    model = train()
    names = [c for c in pages.columns if c not in (html, text)]
    schema = T.StructType([*(pages.schema[c] for c in names), T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in arrow_text.blocks(batches, html, 2 << 20):
            yield pa.RecordBatch.from_arrays([*map(b.column, names), pa.array(extract_texts(b.column(html).to_pylist(), model), pa.string())], [*names, text])

    return pages.select(*names, html).mapInArrow(run, schema)
