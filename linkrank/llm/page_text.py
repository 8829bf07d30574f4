"""The main text of web pages, found by what the pages of a site have in common.

1. Every page is read into a tree of elements.  Menus, headers, footers,
   sidebars, notices, adverts, forms, comments and scripts are left out by the
   name, class or id of their element.
2. The trees become wrappers (:mod:`linkrank.llm.page_wrappers`).  Equal ones of
   a host count once; the others are combined in groups of bounded size until
   one is left for each host, so a host may own any share of all pages.
3. The wrapper tells where the host's pages keep their main text.  Each page
   gives the text of that region, or that of its own wrapper's if it has none.
"""

from __future__ import annotations

import html as references
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, store
from linkrank.llm.page_wrappers import PROSE, PROSE_WORDS, SLOT, Part, align, main_region, pack, repeats, unpack

#: Elements whose content isn't markup.
RAW = "script style textarea title iframe noembed noframes xmp".split()
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
ASIDE = frozenset(
    "aside button canvas dialog footer form head header map menu nav noscript object select svg template".split()
)
#: Words in a class or id that mark such an element.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar widget comment comments commentlist respond disqus share sharing social related recommended "
    "popup modal overlay footer masthead toolbar search pagination pager copyright".split()
)
#: First words of classes that only tell what a page has, as in ``with-sidebar``.
TELLING = frozenset("has with no is".split())
#: An element of these ends when the next one begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 150

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW)})\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    rf"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


def element_names(attributes: str) -> list[str]:
    """The classes, id and role of an element, in lower case."""
    return [n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()] if "=" in attributes else []


def is_aside(name: str, names: list[str], in_article: bool) -> bool:
    """Whether an element holds anything but main text."""
    if name in ("html", "body", "main", "article"):
        return name == "article" and in_article and not ASIDE_WORDS.isdisjoint(names)
    if name in ASIDE:
        return not (name == "header" and in_article)  # an article's own header has its title
    words = [re.split(r"[^a-z0-9]+", n) for n in names]
    return any(w[0] not in TELLING and not ASIDE_WORDS.isdisjoint(w) for w in words)


def label(name: str, names: list[str]) -> str:
    """An element's name in wrappers: with its first class or id, without numbers, if it is a mere box."""
    if name == "div" and "main" in names:
        return "main"
    first = re.sub(r"\d+", "", names[0]) if names and name in ("div", "section", "td", "table") else ""
    return f"{name}.{first}" if first else name


class Element:
    """An element of a page: its label in wrappers, and its elements and texts in order."""

    __slots__ = ("name", "label", "content", "aside")

    def __init__(self, name: str, label: str, aside: bool):
        self.name, self.label, self.content, self.aside = name, label, [], aside


def read_page(html: str) -> Element:
    """The elements and blocks of text of a page, without those beside the main text.

    Broken markup is read as browsers do: an end tag also ends what is open inside
    its element, and is ignored if nothing of that name is open.
    """
    root = Element("html", "html", False)
    open_elements = [root]
    line: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            open_elements[-1].content.append(text)

    def add(text: str) -> None:
        if text and not open_elements[-1].aside:
            line.append(references.unescape(text) if "&" in text else text)

    at = 0
    for tag in _MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if name not in INLINE:
                end_block()
            place = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].name == name), 0)
            if place:
                end_block()
                del open_elements[place:]
            continue
        if name in VOID or name in ("html", "body"):
            if name not in INLINE:
                end_block()
            continue
        inside = open_elements[-1]
        names = element_names(tag["attributes"])
        aside = is_aside(name, names, any(e.name == "article" for e in open_elements))
        if name in INLINE and not aside or tag["attributes"].endswith("/") and name in ("svg", "path"):
            continue
        end_block()
        if name not in INLINE and inside.name in UNCLOSED and (inside.name == name or inside.name == "p"):
            open_elements.pop()
            inside = open_elements[-1]
        if len(open_elements) > DEEPEST and not aside:
            continue
        element = Element(name, label(name, names), aside or inside.aside)
        if not element.aside:
            inside.content.append(element)
        open_elements.append(element)
    add(html[at:])
    end_block()
    return root


def wrapper_of(element: Element) -> Part:
    """The wrapper that fits this element alone."""
    parts = []
    for part in element.content:
        if isinstance(part, Element):
            parts.append(wrapper_of(part))
        else:
            prose = element.name == "h1" or part.count(" ") >= PROSE_WORDS - 1
            parts.append(Part(PROSE if prose else SLOT))
    return Part(element.label, "", repeats(parts))


def texts_within(element: Element, region: str, path: str = "", inside: bool = False) -> list[str]:
    """The blocks of text in every part of a page that ``region`` names, in page order."""
    path = f"{path}/{element.label}" if path else element.label
    inside = inside or region in (path, element.name, element.label)
    out = []
    for part in element.content:
        if isinstance(part, Element):
            out += texts_within(part, region, path, inside)
        elif inside:
            out.append(part)
    return out


def main_text(html: str, region: str | None = None) -> str:
    """The main text of a page, all white space as single spaces; empty if it has none."""
    page = read_page(html)
    texts = texts_within(page, region) if region else []
    return " ".join(texts or texts_within(page, main_region(wrapper_of(page))))


def host_wrappers(pages: DataFrame, group: int = 32) -> DataFrame:
    """One wrapper for the pages of each ``host``: ``host, wrapper``.

    Pages without html have no say.  Wrappers meet in groups of about ``group``,
    round by round; a round's result is written before the next.
    """

    def read(batch: pa.RecordBatch) -> list:
        return [[pack(wrapper_of(read_page(h))) for h in batch.column("html").to_pylist()]]

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = [unpack(w) for w in sorted(rows["wrapper"])]
        whole = found[0]
        for other in found[1:]:
            whole = Part(whole.label, "", align(whole.parts, other.parts))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [pack(whole)]})

    known = pages.where("html is not null").select("host", "html")
    wrappers = add_columns(known, read, "wrapper string", sized="html").select("host", "wrapper").distinct()
    while True:
        wrappers = store(wrappers, "page-wrappers")
        most = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 1
        if most == 1:
            return wrappers
        heap = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // group)))
        wrappers = wrappers.groupBy("host", heap.alias("heap")).applyInPandas(join, "host string, wrapper string")


def extract(pages: DataFrame, most_hosts: int = 1_000_000) -> DataFrame:
    """``pages(url, html)`` with the main text of each as ``text``; ``html`` goes.

    Pages without a url count as one host.  A null or empty page gives an empty
    text, and repeated pages give equal ones.  Other columns stay; one named
    ``text`` is replaced.  Regions are sent to all tasks while there are at most
    ``most_hosts``, and joined by host beyond that.
    """
    others = [c for c in pages.columns if c.lower() not in ("html", "text")]
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.struct(*others).alias("page"), host.alias("host"), "html")

    def find(batch: pa.RecordBatch) -> list:
        return [[main_region(unpack(w)) for w in batch.column("wrapper").to_pylist()]]

    regions = store(add_columns(host_wrappers(rows), find, "region string").select("host", "region"), "page-regions")
    if regions.count() <= most_hosts:
        regions = F.broadcast(regions)

    def read(batch: pa.RecordBatch) -> list:
        rows = zip(batch.column("html").to_pylist(), batch.column("region").to_pylist())
        return [[main_text(html or "", region) for html, region in rows]]

    placed = rows.join(regions, "host", "left").select("page", "html", "region")
    return add_columns(placed, read, "text string", sized="html").select("page.*", "text")
