"""Elements of stored HTML pages, as columns for Spark.

The reader runs in ``mapInArrow`` over the fetched pages and only says which
elements and pieces of text a page holds, in document order. Which of them are
links, names, prices or specifications is decided in Spark
(``operators/page_elements.py``). Elements are closed the way browsers do in
the common cases: void elements, a new ``li``, ``td``, ``tr`` or ``p`` closing
its open sibling, stray end tags ignored. Script, style and template text is
left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

# Opening one of these closes an open <p> directly above it.
P_CLOSERS = frozenset({
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol",
    "p", "pre", "section", "table", "ul",
})

# tag -> (open tags it closes, tags that stop the search)
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "option": ({"option"}, {"select"}),
}

# Pages whose elements are held as Python objects at once.
PAGES_AT_ONCE = 32

HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})

# number: from 1 in document order; parent: its number, 0 for none; last: number of the last element inside;
# first_text, texts: which of the page's pieces of text stand inside; link: absolute href.
ELEMENT = pa.struct([
    ("number", pa.int32()), ("parent", pa.int32()), ("last", pa.int32()), ("tag", pa.string()), ("id", pa.string()),
    ("classes", pa.list_(pa.string())), ("first_text", pa.int32()), ("texts", pa.int32()), ("link", pa.string()),
])


class _ElementReader(HTMLParser):
    def __init__(self, page_url: str) -> None:
        super().__init__(convert_charrefs=True)
        self.page_url = page_url
        self.elements: list[dict] = []
        self.texts: list[str] = []
        self.open: list[dict] = []
        self.hidden = 0

    def _close_from(self, depth: int) -> None:
        for element in self.open[depth:]:
            element["last"] = len(self.elements)
            element["texts"] = len(self.texts) - element["first_text"] + 1
            self.hidden -= element["tag"] in HIDDEN_TEXT_TAGS
        del self.open[depth:]

    def _close_to(self, names: set[str], stops: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth]["tag"]
            if tag in names:
                self._close_from(depth)
                return
            if tag in stops:
                return

    def _link(self, href: str) -> str | None:
        href = href.strip()
        return urljoin(self.page_url, href) if href and not href.lower().startswith("javascript:") else None

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> dict:
        named = dict(attrs)
        element = {
            "number": len(self.elements) + 1, "parent": self.open[-1]["number"] if self.open else 0,
            "last": len(self.elements) + 1, "tag": tag, "id": named.get("id"),
            "classes": (named.get("class") or "").split(), "first_text": len(self.texts) + 1, "texts": 0,
            "link": self._link(named.get("href") or ""),
        }
        self.elements.append(element)
        if tag == "br" and not self.hidden:
            self.texts.append("\n")
        return element

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSERS and self.open and self.open[-1]["tag"] == "p":
            self._close_from(len(self.open) - 1)
        if tag in IMPLIED_END:
            self._close_to(*IMPLIED_END[tag])
        element = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self.hidden += tag in HIDDEN_TEXT_TAGS

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        self._close_to({tag}, set())

    def handle_data(self, data):
        if not self.hidden:
            self.texts.append(data)


def read_elements(html: str, page_url: str) -> tuple[list[dict], list[str]]:
    """The page's elements and pieces of text, in document order."""
    reader = _ElementReader(page_url)
    reader.feed(html)
    reader.close()
    reader._close_from(0)
    return reader.elements, reader.texts


def element_reader(kept: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``mapInArrow`` function: the ``kept`` columns, then ``elements`` and ``texts``.

    Both are null for pages without HTML or not fetched with status 200.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                columns = (part.column(c).to_pylist() for c in ("html", "http_status", "url"))
                found = [read_elements(html, url) if html is not None and status == 200 else (None, None)
                         for html, status, url in zip(*columns)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array([e for e, _ in found], pa.list_(ELEMENT)),
                     pa.array([t for _, t in found], pa.list_(pa.string()))], [*kept, "elements", "texts"])

    return read
