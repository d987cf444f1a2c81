"""The main text of web pages by tag-path ratios.

Text blocks with the same path of tags from the root play the same part in a
page. For each path the text length and the punctuation per block are taken,
smoothed over neighbouring blocks and multiplied; the paths above the page's
threshold show where its content lies. The smallest section that holds nearly
all of it lies in the article. The article is the element of that name (or
``main``) around the section; a page without one has the headings, paragraphs
and content beside the section too. Every block there counts, however short,
unless it belongs to a menu, notice, form or other furniture.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vitrine.llm.words import Slice, arrow_map, texts_of

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、]")

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that one of the same kind closes when its end tag is missing.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption caption ul ol dl table tbody".split())
FURNITURE = set("head nav header footer aside button dialog menu".split())
FURNITURE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                      "cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo "
                      "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split())
# Names of parts that can be longer than the article they stand beside.
WORDY_NAMES = set("comment comments consent cookie cookies modal newsletter notice popup related replies reply".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# A header of one of these is part of the article and holds its title or a heading.
TITLED_NAMES = set("article chapter content entry post section story".split())
# Share of the page's content that the article's section must hold.
HELD = 0.8


@dataclass(frozen=True)
class Mark:
    """An element that is a form or named like furniture; those of one kind have the same path and names."""

    number: int
    kind: tuple[tuple[str, ...], frozenset[str]]


@dataclass
class Block:
    """The text between two block borders, with the open elements around it (number, tag).

    ``marks`` are those elements around it that may be furniture by their name.
    """

    path: tuple[tuple[int, str], ...]
    furniture: bool
    marks: tuple[Mark, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def tags(self) -> tuple[str, ...]:
        return tuple(tag for _, tag in self.path)

    @property
    def is_link(self) -> bool:
        """Whether most of the text is links; a page's title may link to itself."""
        return 2 * self.linked > len(self.text) and "h1" not in self.tags


def _furniture_names(tag: str, rest: str, in_article: bool) -> frozenset[str]:
    """The words in the element's class, id and role that name furniture; a form is named by its tag.

    Headings are never furniture by name, and paragraphs only if a whole name
    says so (``advert``, but not ``share-price``). A header named after the
    article's parts, or inside an article, is none either.
    """
    if tag in ("body", "html") or tag in HEADINGS:
        return frozenset()
    found = set()
    for name in " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower().split() if rest else ():
        words = {name} if tag == "p" else set(re.split(r"[^a-z]+", name))
        if in_article or words & TITLED_NAMES:
            words.discard("header")
        found |= words & FURNITURE_NAMES
    return frozenset(found | {"form"} if tag == "form" else found)


def blocks_of(page: str) -> list[Block]:
    """The page's non-empty text blocks in order."""
    stack: list[tuple[int, str, bool, tuple[Mark, ...]]] = []
    blocks: list[Block] = []
    number, at, open_block = 0, 0, None
    # Number of elements around the open link; it ends with the innermost of them at the latest.
    link: int | None = None

    def text(piece: str) -> None:
        nonlocal open_block
        if piece:
            if open_block is None:
                open_block = Block(tuple(x[:2] for x in stack), *(stack[-1][2:] if stack else (False,)))
                blocks.append(open_block)
            open_block.parts.append(piece)
            if link is not None and len(stack) >= link:
                open_block.linked += len(piece.strip())

    for m in _MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text(" ")
            elif tag == "a":
                link = None if m["end"] else len(stack)
            continue
        open_block = None
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][1] == tag:
                    del stack[i:]
                    break
            if link is not None and len(stack) < link:
                link = None
            continue
        if tag in VOID:
            continue
        closes = SIBLINGS.get(tag, set())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][1] == "p" or stack[i][1] in closes or (stack[i][1] == "head" and tag == "body"):
                del stack[i:]
                break
            if stack[i][1] not in LEAVES or stack[i][1] in ("ul", "ol", "dl", "table"):
                break
        number += 1
        furniture, marks = stack[-1][2:] if stack else (False, ())
        # An article's own header holds its title.
        in_article = any(x[1] == "article" for x in stack)
        titled = tag == "header" and in_article
        names = _furniture_names(tag, m["rest"], in_article)
        if names:
            marks = (*marks, Mark(number, ((*(x[1] for x in stack), tag), names)))
        stack.append((number, tag, furniture or tag in FURNITURE and not titled, marks))
    text(page[at:])
    for b in blocks:
        b.text = _SPACE.sub(" ", html.unescape("".join(b.parts))).strip()
    return [b for b in blocks if b.text]


def path_scores(blocks: list[Block]) -> list[float]:
    """For each block, its path's text length and punctuation per block, each smoothed, multiplied."""
    groups = defaultdict(list)
    for b in blocks:
        groups[b.tags].append(b.text)
    ratio = {path: (sum(map(len, texts)) / len(texts), sum(len(_PUNCTUATION.findall(t)) for t in texts) / len(texts))
             for path, texts in groups.items()}
    fused = [1.0] * len(blocks)
    for k in (0, 1):
        row = [ratio[b.tags][k] for b in blocks]
        row = [row[0], *row, row[-1]]
        fused = [f * (row[i] + 2 * row[i + 1] + row[i + 2]) / 4 for i, f in enumerate(fused)]
    return fused


def without_furniture(blocks: list[Block]) -> list[Block]:
    """The blocks outside menus, notices and other furniture.

    A name or a form makes an element furniture only if the page's content lies
    elsewhere. Elements that hold most of it, alone or with others of their
    kind, are wrappers. Where the name fits a long text beside an article, such
    as comments, the wrapper must hold the page's title or all of its content.
    """
    blocks = [b for b in blocks if not b.furniture]
    if not any(b.marks for b in blocks):
        return blocks
    scores = path_scores(blocks)
    least = sum(scores) / len(scores) / 4
    content = [b for b, score in zip(blocks, scores) if score >= least and not b.is_link]
    total = sum(len(b.text) for b in content)
    held: dict[object, int] = defaultdict(int)
    for b in content:
        for key in {*b.marks, *(m.kind for m in b.marks)}:
            held[key] += len(b.text)
    kinds_with_one = {m.kind for m in held if isinstance(m, Mark) and 2 * held[m] > total}

    def is_wrapper(mark: Mark) -> bool:
        key = mark if mark.kind in kinds_with_one else mark.kind
        if 2 * held.get(key, 0) <= total:
            return False

        def inside(b: Block) -> bool:
            return any(key in (m, m.kind) for m in b.marks)

        wordy = mark.kind[1] & WORDY_NAMES
        # An article outside, in no furniture but what is around both, is what the page is about.
        if any(not inside(b) and marks_around[mark].issuperset(b.marks)
               and any(x[1] in ("article", "main") and x not in around[mark] for x in b.path)
               for b in (blocks if wordy else content)):
            return False
        return (not wordy or held[key] == total
                or any("h1" in b.tags and inside(b) for b in blocks))

    marks_around = {m: set(b.marks[:i]) for b in blocks for i, m in enumerate(b.marks)}
    around = {m: {x for x in b.path if x[0] < m.number} for b in blocks for m in b.marks}
    wrappers = {m for m in around if is_wrapper(m)}
    return [b for b in blocks if wrappers.issuperset(b.marks)]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one to a line; empty if the page has none."""
    blocks = without_furniture(blocks_of(page or ""))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = sum(scores) / len(scores) / 4
    held: dict[tuple, int] = defaultdict(int)
    total = 0
    for b, score in zip(blocks, scores):
        if score >= least:
            total += len(b.text)
            for depth in range(len(b.path) + 1):
                held[b.path[:depth]] += len(b.text)
    sections = [p for p, n in held.items() if n >= HELD * total and not (p and p[-1][1] in LEAVES)]
    section = max(sections, key=len, default=())
    tags = [tag for _, tag in section]
    for around in ("article", "main"):
        if around in tags:
            section = section[:tags.index(around) + 1]
            return "\n".join(b.text for b in blocks if b.path[:len(section)] == section)
    return "\n".join(b.text for b in _with_neighbours(blocks, [x >= least for x in scores], section))


def _with_neighbours(blocks: list[Block], scored: list[bool], section: tuple) -> list[Block]:
    """The section's blocks and the content beside it and beside the elements around it.

    Headings, paragraphs, lists and loose text there count unless they are
    mostly links. Another container counts if most of its text is headings or
    lies on paths with content.
    """
    beside = []
    good: dict[tuple, int] = defaultdict(int)
    for i, b in enumerate(blocks):
        shared = 0
        while shared < min(len(section), len(b.path)) and b.path[shared] == section[shared]:
            shared += 1
        branch = b.path[:shared + 1]
        if shared == len(section):
            branch = section
        elif len(b.path) == shared:
            branch = (*b.path, (-i, ""))
        beside.append(branch)
        plain = branch == section or branch[-1][1] in LEAVES or not branch[-1][1]
        counts = branch == section or not b.is_link and (plain or scored[i] or b.tags[-1] in HEADINGS)
        good[branch] += len(b.text) if counts else -len(b.text)
    return [b for b, branch in zip(blocks, beside) if good[branch] > 0]


def _extract(part: Slice) -> dict[str, object]:
    raw = part.data.tobytes()
    texts = [main_text(raw[a:b].decode()) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
    return {"text": texts, "n_chars": [len(t) for t in texts]}


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points of the text).

    A null or empty html gives an empty text. Character references are
    decoded, white space inside a block becomes one space.
    """
    page = pages.select(pages["page_id"], pages["url"], pages["html"])
    keyed = page.selectExpr("struct(page_id, url) AS doc_id", "html AS text")
    return arrow_map(texts_of(keyed), _extract, "text string, n_chars long").selectExpr(
        "doc_id.page_id AS page_id", "doc_id.url AS url", "text", "n_chars")
