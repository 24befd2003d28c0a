"""Main text of web pages by tag-path ratios.

Each piece of text has a path of tags from the root to it. Content shares few paths that hold much text with much
punctuation; menus and the like have many short pieces. So the text length and the punctuation of all pieces are
summed per path and divided by their number, both ratios are smoothed over the page's order and fused, and paths
that reach the threshold are content. The article is the article tag that holds nearly all content; all its text
counts, headings and short paragraphs too, except for elements that are marked as something else. On a page without
such a tag an article can be spread over several elements, so everything that isn't marked counts, except for menus:
elements without content that are mostly links and stand outside the one with most of the content.

A null or empty page, or one without text outside such elements, gives an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.batches import map_slices

# Elements whose text is never part of an article.
DROPPED_TAGS = frozenset(
    "annotation aside button canvas datalist dialog footer form head iframe input menu nav noscript object option "
    "script select style svg template textarea title".split()
)
# Words in a class, id or role that mark an element as something else than the article.
DROPPED_MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disclaimer disqus footer form masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promoted promotion related reply replies search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
# Words that make a class or id the name of a page's state, as in no-sidebar or comments-open.
STATE_WORDS = frozenset(
    "active closed disabled enabled has have hidden hide is no not off on open opened show shown with without".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can also stand around the article.
WRAPPER_TAGS = frozenset(("form", "header"))
CONTAINER_TAGS = ARTICLE_TAGS | {"html", "body", "div", "section", "center", "table", "tbody", "tr", "td"}
LIST_TAGS = frozenset("dl ol ul".split())
# An open paragraph ends where one of these starts.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
# An open element of the first kind ends where one of the second kind starts.
_CELLS = {"td", "th", "tr"}
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": _CELLS, "th": _CELLS}

# Elements nested deeper count as part of the one around them, as browsers do it at a similar depth.
MAX_DEPTH = 128

SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
THRESHOLD = 0.5
CONTENT_SHARE = 0.9


class _Page(HTMLParser):
    """Pieces of text with the open elements around them; a piece without a path is a block's border."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, number of the element, whether its text is dropped, and equal tags within it that aren't listed.
        self.open: list[tuple[str, int, bool, list[str]]] = []
        self.elements = 0
        self.marked: set[int] = set()  # elements that look like something else than the article
        self.articles: set[int] = set()
        self.pieces: list[tuple[str, tuple[int, ...], str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._border()
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if tag in _CLOSED_BY.get(name, ()):
                    del self.open[i:]
                    break
                if name == "p" and tag in PARAGRAPH_ENDS:
                    del self.open[i:]
                elif name != "p" and name not in INLINE_TAGS:
                    break
        if tag in VOID_TAGS:
            return
        dropped, marked = self._dropped(tag, attrs), self._marked(tag, attrs)
        # Unclosed tags would otherwise pile up: the same formatting again changes nothing.
        same = next((x for x in reversed(self.open) if x[0] == tag), None)
        again = same is not None and tag in INLINE_TAGS and not marked
        if (again or len(self.open) >= MAX_DEPTH) and (not dropped or self.open[-1][2]):
            if same is not None:
                same[3].append(tag)
            return
        self.elements += 1
        self.open.append((tag, self.elements, dropped, []))
        if marked and tag not in ("html", "body", "article", "main"):
            self.marked.add(self.elements)
        if tag in ARTICLE_TAGS and not marked:
            self.articles.add(self.elements)

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if self.open and self.open[-1][2] or tag in DROPPED_TAGS - WRAPPER_TAGS:
            return True
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        return hidden and tag not in ("html", "body", "article", "main")

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        inside = any(x[0] in ARTICLE_TAGS for x in self.open)
        if inside and tag in INLINE_TAGS:
            return False  # such as a comment in a code sample
        if tag == "form" or tag == "header" and not inside:
            return True
        for name, value in attrs:
            # Headings and terms, and sections of an article, have ids made from their titles.
            if name == "id" and (tag in HEADINGS or tag in INLINE_TAGS or tag == "dt" or inside and tag != "div"):
                continue
            if name in ("class", "id", "role") and value:
                for mark in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower().split():
                    words = re.split(r"[^a-z]+", mark)
                    if not DROPPED_MARKS.isdisjoint(words) and STATE_WORDS.isdisjoint(words):
                        return True
        return False

    def without_marked(self) -> list[tuple[str, tuple[int, ...], str]]:
        """The pieces outside marked elements. An element that holds the page's longest article or, on a page without
        one, most of its content text isn't taken for something else."""
        texts = [p for p in self.pieces if p[2].strip()]
        if not self.marked or not texts:
            return self.pieces
        sizes: dict[int, int] = defaultdict(int)
        for _, elements, text in texts:
            for element in elements:
                sizes[element] += len(text.strip())
        article = max(self.articles & sizes.keys(), key=lambda e: (sizes[e], -e), default=0)
        if article:
            around = set(next(elements for _, elements, _ in texts if article in elements))
            marked = self.marked - {e for e in around if e < article}
        else:
            held: dict[int, int] = defaultdict(int)
            content = [p for p, good in zip(texts, _content(texts)) if good]
            for _, elements, text in content:
                for element in elements:
                    held[element] += len(text)
            marked = {e for e in self.marked if 2 * held[e] <= sum(len(text) for _, _, text in content)}
        return [p for p in self.pieces if marked.isdisjoint(p[1])]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._border()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.open[i][3]:
                    self.open[i][3].pop()
                else:
                    del self.open[i:]
                break
            if tag in INLINE_TAGS and self.open[i][0] not in INLINE_TAGS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.pieces.append(("/".join([x[0] for x in self.open]), tuple([x[1] for x in self.open]), data))

    def _border(self) -> None:
        self.pieces.append(("", (), " "))


def _content(pieces: list[tuple[str, tuple[int, ...], str]]) -> list[bool]:
    """Which pieces lie on paths whose fused ratio reaches the threshold."""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, _, text in pieces:
        sums[path] += (len(text), len(re.findall(r"[.,;:!?]", text)), 1)
    ratios = np.array([sums[path][:2] / sums[path][2] for path, _, _ in pieces])
    smooth = np.stack([np.convolve(np.pad(r, 2, "edge"), SMOOTHING / SMOOTHING.sum(), "valid") for r in ratios.T])
    fused = np.sqrt(smooth[0] * (1 + smooth[1]))
    by_path: dict[str, list[float]] = defaultdict(list)
    for (path, _, _), value in zip(pieces, fused):
        by_path[path].append(value)
    mean = {path: sum(values) / len(values) for path, values in by_path.items()}
    least = THRESHOLD * max(mean.values())
    return [mean[path] >= least for path, _, _ in pieces]


def _beside(pieces: list[tuple[str, tuple[int, ...], str]]) -> tuple[int, set[int]]:
    """The number of the article tag that holds the article, or 0, and the elements that then are menus beside it."""
    weights: dict[int, int] = defaultdict(int)
    chains: dict[int, list[tuple[str, int]]] = {}
    total = 0
    for (path, elements, text), content in zip(pieces, _content(pieces)):
        if content:
            total += len(text)
            chain = [x for x in zip(path.split("/"), elements) if x[0] in CONTAINER_TAGS | LIST_TAGS]
            for i, (_, element) in enumerate(chain):
                weights[element] += len(text)
                chains.setdefault(element, chain[: i + 1])
    # Elements are numbered in page order, so the last one that holds enough lies deepest.
    deepest = max((e for e, weight in weights.items() if weight >= CONTENT_SHARE * total), default=0)
    for tag, element in chains.get(deepest, [])[::-1]:
        if tag in ARTICLE_TAGS:
            return element, set()
    # All that stands in the element with most of the content belongs to it, lists of links too.
    core = max((e for e, w in weights.items() if 2 * w > total and chains[e][-1][0] not in ("html", "body")), default=0)
    sizes: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for path, elements, text in pieces:
        if core not in elements:
            tags = path.split("/")
            for tag, element in zip(tags, elements):
                if tag in CONTAINER_TAGS | LIST_TAGS and element not in weights:
                    sizes[element]["a" in tags] += len(text.strip())
    return 0, {element for element, (plain, linked) in sizes.items() if linked > plain}


def main_text(html: str) -> str:
    """The article's text: white space within a block is one space, and so is the border between blocks."""
    page = _Page()
    page.feed(html)
    page.close()
    found = page.without_marked()
    pieces = [p for p in found if p[2].strip()]
    if not pieces:
        return ""
    article, menus = _beside(pieces)
    kept = (t for _, e, t in found if t == " " or (article in e if article else menus.isdisjoint(e)))
    return " ".join("".join(kept).split())


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Per row of `pages`: key, the columns `keep`, text, n_chars (code points)."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            texts = [main_text(h) if h else "" for h in batch.column(html).to_pylist()]
            return {n: batch.column(n) for n in names} | {"text": texts, "n_chars": list(map(len, texts))}

        return make

    names = [key, *keep]
    schema = pages.select(*names).schema.add("text", "string").add("n_chars", "long")
    return map_slices(pages.select(*names, html), html, schema, prepare)
