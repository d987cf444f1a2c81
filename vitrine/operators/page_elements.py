"""CSS selectors over the elements of a page, as Spark expressions.

A page's elements stand in one array in document order (``functions/html.py``),
each with the number of its parent and of the last element inside it. So the
elements inside another one are a slice of the array, and every selector step
is a filter of it: nothing leaves the page's row, and no shuffle is needed.

Selectors are made of tags, ``.class`` and ``#id``, joined by spaces
(anywhere inside) or ``>`` (directly inside), which is what site rules use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"(?:(?:[A-Za-z][A-Za-z0-9-]*|\*)(?:[.#][A-Za-z0-9_-]+)*|(?:[.#][A-Za-z0-9_-]+)+)"
_SELECTOR = rf"^\s*{_PART}(?:\s*>\s*{_PART}|\s+{_PART})*\s*$"
# White space of any kind at both ends.
_OUTER_SPACE = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z"

ELEMENTS_TYPE = ("array<struct<number: int, parent: int, last: int, tag: string, id: string, "
                 "classes: array<string>, first_text: int, texts: int, link: string>>")


def is_supported(selector: Column) -> Column:
    """Whether a selector is made of the supported parts only."""
    return F.regexp_like(selector, F.lit(_SELECTOR))


def selector_steps(selector: Column) -> Column:
    """The selector's parts from left to right: directly inside the one before or not, tag, id and classes."""
    parts = F.filter(F.split(F.regexp_replace(selector, r"\s*>\s*", " >"), r"\s+"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        part.startswith(">").alias("child"),
        F.lower(F.regexp_extract(part, r"^>?([A-Za-z][A-Za-z0-9-]*)", 1)).alias("tag"),
        F.regexp_extract(part, r"#([A-Za-z0-9_-]+)", 1).alias("id"),
        F.regexp_extract_all(part, F.lit(r"\.([A-Za-z0-9_-]+)"), F.lit(1)).alias("classes")))


def _fits(element: Column, step: Column) -> Column:
    return (((step["tag"] == "") | (element["tag"] == step["tag"]))
            & ((step["id"] == "") | element["id"].eqNullSafe(step["id"]))
            & F.forall(step["classes"], lambda name: F.array_contains(element["classes"], name)))


def select(elements: Column, steps: Column) -> Column:
    """The elements that a selector (as ``selector_steps``) selects, in document order."""
    def narrow(outer: Column, step: Column) -> Column:
        def stands_inside(element: Column) -> Column:
            return F.exists(outer, lambda o: F.when(step["child"], o["number"] == element["parent"]).otherwise(
                (o["number"] < element["number"]) & (element["number"] <= o["last"])))
        # Before the first step there is nothing to stand inside of.
        return F.filter(elements, lambda e: _fits(e, step) & (outer.isNull() | stands_inside(e)))

    return F.aggregate(steps, F.lit(None).cast(ELEMENTS_TYPE), narrow)


def first_match(elements: Column, selectors: Column) -> Column:
    """What the first selector that selects anything selects; null or empty if none does."""
    return F.aggregate(selectors, F.lit(None).cast(ELEMENTS_TYPE),
                       lambda found, steps: F.when(F.size(found) > 0, found).otherwise(select(elements, steps)))


def inside(elements: Column, element: Column) -> Column:
    """The elements inside another one."""
    return F.slice(elements, element["number"] + 1, element["last"] - element["number"])


def text_of(texts: Column, element: Column) -> Column:
    """An element's text, with ``<br>`` as a line break and without outer white space."""
    return F.regexp_replace(F.array_join(F.slice(texts, element["first_text"], element["texts"]), ""),
                            _OUTER_SPACE, "")


def first_text(elements: Column, texts: Column, selectors: Column) -> Column:
    """Text of the first element of the first selector that matches; null if there is none or it is empty."""
    return F.nullif(text_of(texts, F.try_element_at(first_match(elements, selectors), F.lit(1))), F.lit(""))


def links(elements: Column, selectors: Column) -> Column:
    """(pos, url) of the selected elements that link somewhere, numbered in document order."""
    linked = F.filter(first_match(elements, selectors), lambda e: e["link"].isNotNull())
    return F.transform(linked, lambda e, i: F.struct((i + 1).alias("pos"), e["link"].alias("url")))


def spec_pairs(elements: Column, texts: Column, selectors: Column) -> Column:
    """(pos, label, value) of the selected rows; ``pos`` is the row's number among them.

    A row's label and value are its first two table cells, or the first ``p``
    and the first ``div`` of a list item; other rows are left out.
    """
    def parts(row: Column, i: Column) -> Column:
        def tagged(tag: str) -> Column:
            return F.filter(inside(elements, row), lambda e: e["tag"] == tag)
        return F.struct((i + 1).alias("pos"), row["tag"].alias("tag"), tagged("td").alias("cells"),
                        tagged("p").alias("labels"), tagged("div").alias("values"))

    def pair(row: Column) -> Column:
        in_cells = F.size(row["cells"]) >= 2
        in_item = (row["tag"] == "li") & (F.size(row["labels"]) > 0) & (F.size(row["values"]) > 0)
        label = F.when(in_cells, row["cells"][0]).when(in_item, row["labels"][0])
        value = F.when(in_cells, F.try_element_at(row["cells"], F.lit(2))).when(in_item, row["values"][0])
        return F.struct(row["pos"].alias("pos"), text_of(texts, label).alias("label"),
                        text_of(texts, value).alias("value"))

    rows = F.transform(first_match(elements, selectors), parts)
    return F.filter(F.transform(rows, pair), lambda found: found["label"].isNotNull())
