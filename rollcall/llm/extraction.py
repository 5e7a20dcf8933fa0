"""Main text of web pages, by a style tree for each site.

The pages of a host are merged into one tree: elements with the same names and
classes on the way down are one node. A node matters if its texts and the layout of
its children differ from page to page; what repeats on all pages, such as a list of
links or a disclaimer, does not. Branches that don't matter are left out of each
page, and so are those that the page itself declares to be something else, such as
``nav``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import small_batches, staged

#: A branch is left out if it matters less than this, from 0 (the same on all pages) to 1 (different on each).
LEAST_IMPORTANCE = 0.2
#: What the layout of the children counts for, the texts below making up the rest.
LAYOUT_SHARE = 0.1
#: A node on fewer pages of its host is not judged.
LEAST_PAGES = 5
#: Elements below this depth count as part of the one above them.
MOST_DEPTH = 64

TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<unclosed>\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|(?P<unended>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that these ones end when they have no end tag.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold no main text.
OTHER_ELEMENTS = set("head nav footer aside form menu dialog button select datalist template svg canvas object audio video map search".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar toolbar".split())
#: First or last parts of the class names and ids of such elements.
OTHER_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs
footer comment comments disqus replies cookie cookies consent gdpr notice newsletter subscribe signup login share sharing social related popup modal overlay""".split())
#: Elements that are main text whatever their class says.
MAIN_ELEMENTS = {"html", "body", "main", "article"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


class Element(NamedTuple):
    """An open element: its place in the style tree, whether it is declared as no main text, and whether it is in an article."""

    tag: str
    path: str
    depth: int
    other: bool
    article: bool
    keep: bool


class Block(NamedTuple):
    path: str
    text: str
    other: bool
    keep: bool


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names, other = "", parent.other or tag in OTHER_ELEMENTS or (tag == "header" and not parent.article)
    if attributes.strip(" /"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden" or name == "style" and "display:none" in value.replace(" ", ""):
                other = True
            elif name == "role":
                other |= value in OTHER_ROLES
            elif name in ("class", "id") and tag not in MAIN_ELEMENTS:
                parts = [re.split("[-_]+", n) for n in value.split()]
                other |= any(p[0] in OTHER_NAMES or p[-1] in OTHER_NAMES for p in parts)
                if name == "class":
                    names = "." + re.sub("[0-9]+", "0", ".".join(value.split())).replace("/", "")
    article = parent.article or tag in ("article", "main")
    keep = tag in PARAGRAPHS and parent.tag in ("article", "main")
    if tag not in BLOCKS or parent.depth >= MOST_DEPTH:
        return Element(tag, parent.path, parent.depth, other, article, parent.keep or keep)
    return Element(tag, f"{parent.path}/{tag}{names}", parent.depth + 1, other, article, keep)


def read_page(html: str) -> tuple[list[Block], dict[str, list[str]]]:
    """The blocks of text in page order, and the elements inside each element of the style tree."""
    blocks: list[Block] = []
    layout: dict[str, list[str]] = {}
    stack = [Element("", "", 0, False, False, False)]
    text: list[str] = []

    def flush() -> None:
        words = "".join(text).split()
        if words:
            blocks.append(Block(stack[-1].path, " ".join(words), stack[-1].other, stack[-1].keep))
        text.clear()

    def add(raw: str) -> None:
        if raw:
            text.append(unescape(raw) if "&" in raw else raw)

    at, last = 0, html.rfind(">") + 1
    for m in TOKEN.finditer(html, 0, last):
        add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            if m["unclosed"] is not None or m["unended"] is not None:
                at = len(html)
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS or stack[-1].other or tag in OTHER_ELEMENTS:
            flush()
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in BLOCKS and stack[-1].tag != "":
            # a paragraph ends where the next block starts, and list items and cells where the next one does
            open_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
            if stack[open_p].tag == "p" or stack[open_p].tag in ENDED_BY.get(tag, ()):
                del stack[open_p:]
        element = _opened(tag, m["attributes"], stack[-1])
        if element.path != stack[-1].path:
            inside = layout.setdefault(stack[-1].path, [])
            if not inside or inside[-1] != element.path:
                inside.append(element.path)
            layout.setdefault(element.path, [])
        if tag not in VOID and not m["attributes"].endswith("/") or tag in BLOCKS - VOID:
            stack.append(element)
    add(html[at:])
    flush()
    return blocks, layout


def main_text(html: str, low: set[str]) -> str:
    """The page's blocks without declared other parts and without the branches in ``low``, unless nothing else is there."""
    blocks = [b for b in read_page(html)[0] if not b.other]
    if low:
        above = lambda path: any(path[:i] in low for i in [*(k for k, c in enumerate(path) if c == "/" and k), len(path)])
        found: dict[str, bool] = {path: above(path) for path in {b.path for b in blocks}}
        blocks = [b for b in blocks if b.keep or not found[b.path]] or blocks
    return "\n".join(b.text for b in blocks)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page has in each node of the tree: hashes of its texts, and one of its layout."""
    for batch in small_batches(batches):
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks, layout = read_page(html)
            rows += {(host, b.path, True, xxhash.xxh3_64_intdigest(b.text.encode("utf-8", "replace")) >> 1) for b in blocks}
            rows += ((host, path, False, xxhash.xxh3_64_intdigest("|".join(inside).encode("utf-8", "replace")) >> 1) for path, inside in layout.items() if path)
        types = [pa.string(), pa.string(), pa.bool_(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "path", "is_text", "feature"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches of each host's style tree that matter too little: ``host, low`` (their paths).

    ``pages`` has ``host`` and ``html``. A text on c of the node's m pages has an
    entropy of log c / log m: 0 if it is on one page alone and 1 if it is on all. A branch's
    importance is 1 less the mean entropy of all texts in it, with a small share for how
    much the layout of its children varies. All are counts by node, so that no task holds the
    pages of a host.
    """
    known = pages.filter("host is not null and html is not null").select("host", "html")
    counts = known.mapInArrow(_features, "host string, path string, is_text boolean, feature long").groupBy("host", "path", "is_text", "feature").agg(F.count("*").alias("c"))
    text, layout = F.col("is_text"), ~F.col("is_text")
    nodes = counts.groupBy("host", "path").agg(
        F.sum(F.when(layout, F.col("c"))).alias("pages"), F.sum(F.when(layout, F.col("c") * F.ln("c"))).alias("layouts"),
        F.coalesce(F.sum(F.when(text, F.ln("c"))), F.lit(0.0)).alias("repeats"), F.count_if(text).alias("texts"),
    )
    log_pages = F.ln(F.greatest("pages", F.lit(2)))
    nodes = nodes.select("host", "path", "pages", (1 - F.col("layouts") / (F.col("pages") * log_pages)).alias("layout"), (F.col("repeats") / log_pages).alias("entropy"), "texts")
    # each node and all those above it
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    branches = nodes.filter("texts > 0").select("host", F.explode(above).alias("path"), "entropy", "texts").groupBy("host", "path").agg((1 - F.sum("entropy") / F.sum("texts")).alias("content"))
    importance = LAYOUT_SHARE * F.col("layout") + (1 - LAYOUT_SHARE) * F.col("content")
    low = nodes.filter(F.col("pages") >= LEAST_PAGES).join(branches, ["host", "path"]).filter(importance < LEAST_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("low"))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by line breaks. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments are left out where the page declares them by element,
    role or class, and where its host repeats them. Paragraphs and headings that
    stand directly in an article always stay. Pages without a host are judged by
    themselves. A NULL or empty page has an empty text, and repeated rows stay.
    """
    host = F.nullif(F.translate(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"))
    low = staged(unimportant_branches(rows)).withColumnRenamed("host", "site")
    judged = rows.join(low, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(html or "", set(low or ())) for html, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return judged.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
