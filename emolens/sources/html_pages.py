"""Extraction from saved ranking pages.

Pages are parsed on the executors with the standard library's ``html.parser`` inside
``mapInPandas``; only the few selector steps the ranking pages need are supported: an element
with a class, an element with an attribute, a direct child, and "first descendant".  Entities
are decoded and text is kept untrimmed.  Real pages are not XML (unclosed ``<br>`` and the
like), so a forgiving tree builder is used: void elements never open, and an end tag closes
the nearest open element of its name or is ignored.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The extraction functions run in Python workers; ship this module's code with them by value
# so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def elements(self) -> Iterator["Node"]:
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(c for c in reversed(n.children) if isinstance(c, Node))

    def text(self) -> str:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, Node):
                stack.extend(reversed(c.children))
            else:
                out.append(c)
        return "".join(out)

    def first(self, pred) -> "Node | None":
        return next((e for e in self.elements() if pred(e)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def has_class(name: str):
    return lambda e: name in e.classes


def _text_of(node: "Node | None"):
    return None if node is None else node.text()


# ---- ranking rows -------------------------------------------------------------------------

RANKING_FIELDS = ["rank_text", "Account_ID", "Influencer", "Followers", "Country"]
RANKING_SCHEMA = (
    "page_key long, url string, fetched_at timestamp, has_card boolean, row_index int, "
    "rank_text string, Account_ID string, Influencer string, Followers string, Country string"
)


def _rank_span(e: Node) -> bool:
    return e.tag == "span" and e.parent is not None and "rank" in e.parent.classes


def ranking_rows_of(html: str | None) -> tuple[bool, list[tuple]]:
    """(has_card, rows) of one page: one tuple of RANKING_FIELDS per ``.row`` of the first
    ``.ranking-card``, in document order; a missing field is None."""
    if html is None:
        return False, []
    root = parse_html(html)
    card = root.first(has_class("ranking-card"))
    if card is None:
        return False, []
    rows = []
    for row in card.elements():
        if "row" not in row.classes:
            continue
        rows.append(
            (
                _text_of(row.first(_rank_span)),
                _text_of(row.first(has_class("contributor__name-content"))),
                _text_of(row.first(has_class("contributor__title"))),
                _text_of(row.first(has_class("subscribers"))),
                _text_of(row.first(has_class("audience"))),
            )
        )
    return True, rows


def _ranking_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["page_key", "url", "fetched_at", "has_card", "row_index", *RANKING_FIELDS]
    for pdf in batches:
        out = []
        for key, url, fetched_at, html in zip(pdf["page_key"], pdf["url"], pdf["fetched_at"], pdf["html"]):
            has_card, rows = ranking_rows_of(html)
            if not rows:
                out.append((key, url, fetched_at, has_card, None, None, None, None, None, None))
            for i, r in enumerate(rows):
                out.append((key, url, fetched_at, has_card, i, *r))
        df = pd.DataFrame(out, columns=cols)
        df["row_index"] = df["row_index"].astype("Int32")
        yield df


def extract_ranking_rows(pages: DataFrame) -> DataFrame:
    """Per page (``page_key, url, fetched_at, html``): one row per ranking row, or one row
    with a null ``row_index`` when the page has no ranking rows."""
    # Parsing costs far more than moving a page, so pages are dealt to as many tasks as there are cores.
    tasks = pages.sparkSession.sparkContext.defaultParallelism
    dealt = pages.select("page_key", "url", "fetched_at", "html").repartition(tasks)
    return dealt.mapInPandas(_ranking_batches, RANKING_SCHEMA)


# ---- category menu ------------------------------------------------------------------------

MENU_SCHEMA = "item_index int, Category string"


def menu_items_of(html: str | None, scope_attr: str) -> list[str]:
    """Category names of the first ``div.menu[scope_attr]``: the text of the first span of each
    ``.menu__item[scope_attr]`` that has one, in document order."""
    if html is None:
        return []
    root = parse_html(html)
    menu = root.first(lambda e: e.tag == "div" and "menu" in e.classes and scope_attr in e.attrs)
    if menu is None:
        return []
    names = []
    for item in menu.elements():
        if "menu__item" in item.classes and scope_attr in item.attrs:
            span = item.first(lambda e: e.tag == "span")
            if span is not None:
                names.append(span.text())
    return names


def extract_menu_items(page: DataFrame, scope_attr: str) -> DataFrame:
    """The menu entries of the page rows in ``page`` (column ``html``)."""

    def run(batches):
        for pdf in batches:
            out = [(i, n) for html in pdf["html"] for i, n in enumerate(menu_items_of(html, scope_attr))]
            df = pd.DataFrame(out, columns=["item_index", "Category"])
            df["item_index"] = df["item_index"].astype("int32")
            yield df

    return page.select("html").mapInPandas(run, MENU_SCHEMA)


def latest_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """Per ``key``, the latest fetch (ties: greatest html); null html is kept as a fetch."""
    best = pages.groupBy(key).agg(
        F.max_by(F.struct("fetched_at", "html"), F.struct("fetched_at", "html")).alias("b")
    )
    return best.select(key, "b.fetched_at", "b.html")
