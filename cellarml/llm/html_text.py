"""Main text of web pages, without the templates of their sites.

A page's text is cut into blocks. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts and comments are known by their elements or by the
names in their class, id and role. What a site repeats under other names is
found by counting: the source of every element that encloses a block is
hashed, and elements that recur with many different articles of a host are removed.
Paragraphs, headings and list items are content and never removed for that.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.shipping import ship_by_value
from cellarml.llm.frames import stored

ship_by_value(sys.modules[__name__].__name__)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements never shown as part of the main text.
DROPPED = RAW | frozenset("head nav footer aside form button select svg template dialog object canvas audio video menu".split())
#: Names in class, id or role that mark the same, alone or as a part of a longer name such as ``site-footer``.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer menu nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
#: First parts of names that tell of something else: ``has-comments`` stands at the post, ``no-sidebar`` at the whole page.
MODIFIERS = frozenset("no not has have with without is hide hides show shows after before".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul caption".split()
)
#: Elements that a start tag of the same group ends.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements in which a search for such a sibling stops.
SCOPES = frozenset("article aside body blockquote div footer form header main nav ol section table ul dl".split())
#: Elements that can be a template of the site.
CONTAINERS = frozenset("div section header ul ol table dl figure details blockquote address center".split())

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


class Element:
    """An open element. ``named`` says that it was dropped for its name only; its ``source`` is hashed as it is read."""

    def __init__(self, tag: str, above: Element | None, dropped: bool, named: bool):
        self.tag, self.above, self.dropped, self.named = tag, above, dropped, named
        self.level = max(above.level if above else 0, {"article": 2, "main": 1}.get(tag, 0))
        self.around = [*(above.around if above else ()), *([self] if tag in CONTAINERS else ())]
        self.source, self.subtree = xxhash.xxh64(), 0

    def read(self, source: str) -> None:
        self.source.update(" ".join(source.split()).encode("utf-8", "surrogatepass"))


def _is_dropped(attributes: str) -> bool:
    """Whether an element's names or its being hidden take it out of the main text."""
    values = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
        return True
    for name in " ".join(values.get(k, "") for k in ("class", "id", "role")).split():
        parts = re.split("[^a-z0-9]+", name)
        if parts[0] not in MODIFIERS and not DROPPED_NAMES.isdisjoint(parts):
            return True
    return False


def page_blocks(page: str) -> list[tuple[str, list[int]]]:
    """The blocks of the main text in page order, each with the hashes of the containers around it.

    The main text is what ``article`` elements hold; without one ``main``; without that the whole body.
    """
    found: list[tuple[str, list[Element], int]] = []
    open_: list[Element] = []
    pieces: list[str] = []
    told = read = 0  # an article was seen; the source up to here is hashed
    places: dict[str, list[int]] = {}  # where elements of each kind are open

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((text, open_[-1].around if open_ else [], open_[-1].level if open_ else 0))
        pieces.clear()

    def close(count: int, at: int) -> None:
        nonlocal read
        while len(open_) > count:
            e = open_.pop()
            places[e.tag].pop()
            e.read(page[read:at])
            read = at
            e.subtree = e.source.intdigest() - (1 << 63)
            if open_:
                open_[-1].source.update(e.source.digest())

    def last(tags: frozenset[str] | set[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=-1)

    at = 0
    while m := TAG.search(page, at):
        shown = not (open_ and open_[-1].dropped)
        if shown and m.start() > at:
            pieces.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS and shown:
            flush()
        elif shown and tag in ("br", "td", "th"):
            pieces.append(" ")
        if m[1] or m[4]:
            i = last({tag})
            if i >= 0 and (tag in BLOCKS or i >= last(SCOPES)):
                if shown and last(BLOCKS) >= i:
                    flush()
                close(i, at)
            continue
        attributes = m[3] or m[6] or ""
        i = last(SIBLINGS.get(tag, frozenset()))
        if i >= 0 and i > last(SCOPES):
            close(i, m.start())
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS | RAW:
            continue
        above = open_[-1] if open_ else None
        dropped, named = bool(above and above.dropped), bool(above and above.named)
        if tag == "article" and named and not told and not _is_dropped(attributes):
            dropped = named = False  # whatever the elements around it are called, they hold the page's article
        if not dropped:
            dropped = tag in DROPPED or tag == "header" and not (above and above.level)
            named = not dropped and tag not in ("html", "body", "article", "main") and bool(attributes) and _is_dropped(attributes)
            dropped |= named
        told |= tag == "article" and not dropped
        if above:
            above.read(page[read : m.start()])
        read = m.start()
        open_.append(Element(tag, above, dropped, named))
        places.setdefault(tag, []).append(len(open_) - 1)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            close(len(open_) - 1, at)
    if not (open_ and open_[-1].dropped):
        pieces.append(page[at:])
        flush()
    close(0, len(page))
    best = max((level for _, _, level in found), default=0)
    return [(text, [e.subtree for e in around]) for text, around, level in found if level == best]


def extract_main_text(pages: DataFrame, min_pages: int = 10, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """(page_id, url, text) for every page; blocks are joined by an empty line, white space inside one is a single space.

    A container is a template if at least ``min_pages`` different pages of its
    host have it; copies of one page count as one. So do pages that consist
    mostly of the same recurring text: they are one article at several addresses. Null or empty pages have the
    text ''. Pages without a host in their url form one host. Repeated rows
    come back as often as given.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
        for batch in batches:
            blocks = [[{"text": t, "around": a} for t, a in page_blocks(p or "")] for p in batch.column("page").to_pylist()]
            columns = [batch.column(i) for i in range(4)] + [pa.array(blocks, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[page_id, url, "host", "copy", "blocks"])

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id), F.col(url), host.alias("host"), F.xxhash64(source).alias("copy"), F.col(source).alias("page"))
    schema = f"`{page_id}` {types[page_id]}, `{url}` {types[url]}, host string, copy long, blocks array<struct<text:string,around:array<bigint>>>"
    parsed = stored(rows.mapInArrow(parse, schema), "page-blocks")
    elements = parsed.select("host", "copy", F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("element")).distinct()
    templates = elements.groupBy("host", "element").count().where(F.col("count") >= min_pages).select("host", "element")
    repeated = stored(elements.join(templates, ["host", "element"]).groupBy("host", "copy").agg(F.collect_set("element").alias("templates")), "page-repeats")
    # A page of which more than two thirds recur is known by its longest recurring block, any other by its source.
    sizes = F.transform("blocks", lambda b: F.struct(F.length(b["text"]).alias("size"), F.xxhash64(b["text"]).alias("hash"), b["around"].alias("around")))
    total = lambda blocks: F.aggregate(blocks, F.lit(0), lambda n, b: n + b["size"])
    pages_with = parsed.select("host", "copy", sizes.alias("blocks")).join(repeated, ["host", "copy"])
    pages_with = pages_with.withColumn("again", F.filter("blocks", lambda b: F.arrays_overlap(b["around"], F.col("templates"))))
    article = F.when(3 * total("again") > 2 * total("blocks"), F.array_max("again")["hash"]).otherwise(F.col("copy"))
    found = stored(pages_with.select("host", "copy", article.alias("article"), F.explode("templates").alias("element")).distinct(), "page-articles")
    templates = found.select("host", "element", "article").distinct().groupBy("host", "element").count().where(F.col("count") >= min_pages)
    repeated = stored(
        found.join(templates.select("host", "element"), ["host", "element"]).groupBy("host", "copy").agg(F.collect_set("element").alias("templates")),
        "page-templates",
    )
    own = F.filter("blocks", lambda b: F.col("templates").isNull() | ~F.arrays_overlap(b["around"], F.col("templates")))
    return parsed.join(repeated, ["host", "copy"], "left").select(
        page_id, url, F.array_join(F.transform(own, lambda b: b["text"]), "\n\n").alias("text")
    )
