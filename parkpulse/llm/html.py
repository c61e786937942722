"""Main text of web pages, with the help of the page nearest by URL.

A page is read as text blocks.  Pages are sorted by host and URL path, each is
paired with the nearest one that is not a copy of it, and the two are aligned
line by line by their longest common subsequence: what both share is furniture
of the site.  Markup overrules this in two ways.  Blocks inside a declared
article stay even if another page repeats them, since articles are republished
and share licence lines; and menus, footers, forms and the like go even if no
other page has the same.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import attach, read_table, sorted_groups
from parkpulse.session import staged

# Elements whose content is never main text, wherever they stand.
DROPPED = set("aside button canvas dialog footer form head iframe menu nav noscript object select style script svg template textarea title video audio".split())
MAIN = {"article", "main"}
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

# What a class, id or role is called that marks reader comments or furniture.
COMMENTS = set("comment comments disqus replies reply".split())
FURNITURE = COMMENTS | set(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie cookies "
    "consent footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Parts of a name that say what holds the thing named, as in "comment-list".
HOLDERS = set("area bar block box container content inner items links list outer panel section slot thread unit wrap wrapper".split())
# Parts of a name that say that it describes a page or article, as in "has-sidebar" or "entry-header".
DESCRIBES = set("article entry has no post story with without".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

COPY_SHARE = 0.8
"""A page that shares more than this part of its lines is a copy, not a guide."""

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|annotation-xml|annotation)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden\b(?!\s*=\s*["']?false)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAMES = re.compile(r"[a-z]+")

IN_MAIN, OPEN = 1, 0


def _names(name: str, things: set[str]) -> bool:
    """Whether a class, id or role as a whole names one of ``things``:
    "site-footer" and "comment-list" do, "related-work" and "has-sidebar" don't."""
    parts = NAMES.findall(name)
    while len(parts) > 1 and parts[-1] in HOLDERS:
        parts.pop()
    return bool(parts) and parts[-1] in things and (parts[-1] in COMMENTS or DESCRIBES.isdisjoint(parts))


def _is_furniture(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element is furniture by its attributes.  In a declared article
    headings never are by name, and sections only if they hold comments."""
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    if "=" not in attributes or tag in HEADINGS and inside:
        return False
    things = FURNITURE if inside else FURNITURE | {"header"}
    if inside and tag == "section":
        things = COMMENTS
    return any(_names(name, things) for mark in MARKS.findall(attributes) for name in mark.strip("\"'").lower().split())


def blocks(page: str) -> list[tuple[int, str]]:
    """The text blocks outside of furniture: whether each stands in a declared
    article, and its text with single spaces.  Unclosed tags are let pass."""
    found: list[tuple[int, str]] = []
    words: list[str] = []
    dropped, depth, inside, at = "", 0, 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            found.append((IN_MAIN if inside else OPEN, text))
        words.clear()

    for token in TOKENS.finditer(page):
        if not dropped and token.start() > at:
            words.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        ends = token[2] == "/"
        if dropped:
            if name == dropped:
                depth += -1 if ends else 1
            if depth == 0 or name in MAIN and not ends and dropped not in MAIN and dropped != "form":
                dropped, depth = "", 0  # an article also ends furniture that was left open
            else:
                continue
            if ends:
                continue
        if name in BLOCKS or name in DROPPED:
            close()
        elif name == "br":
            words.append(" ")
        if name in MAIN and (ends or not _is_furniture(name, token[4], bool(inside))):
            inside = max(0, inside + (-1 if ends else 1))
        elif not ends and name not in EMPTY and name not in ("html", "body") and (
                name in DROPPED or name == "header" and not inside or _is_furniture(name, token[4], bool(inside))):
            close()
            dropped, depth = name, 1
    if not dropped:
        words.append(page[at:])
    close()
    return found


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    Each row of the usual table is one integer, with a 0 in every column where
    the length grows, so that a page's whole row is updated at once."""
    places: dict[int, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(own)) - 1
    row, rows = full, []
    for line in other:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & full
        rows.append(row)
    found, i, j = set(), len(rows), len(own)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            j -= 1
            found.add(j)
    return found


def _nearness(a: str, b: str) -> int:
    """Length of the common beginning of two URL paths."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _others(lines: list[list[int]]) -> list[int | None]:
    """For each page, the last one before it that has other lines."""
    found: list[int | None] = []
    for i, own in enumerate(lines):
        found.append(None if i == 0 else i - 1 if lines[i - 1] != own else found[-1])
    return found


def _shared_with_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages sorted by URL: the open lines that the nearest page has too."""
    for host in sorted_groups(batches, 1):
        ids, paths, lines, openly = (host[c].to_pylist() for c in ("page_id", "path", "lines", "open"))
        before, after = _others(lines), [None if o is None else len(lines) - 1 - o for o in _others(lines[::-1])][::-1]
        out = []
        for i, own in enumerate(lines):
            found = []
            for o in (before[i], after[i]):
                if o is not None and any(openly[i]):
                    shared = shared_lines(own, lines[o])
                    if len(shared) <= COPY_SHARE * max(len(own), len(lines[o])):
                        found.append((_nearness(paths[i], paths[o]), sorted({own[k] for k in shared if openly[i][k]})))
            if found and (best := max(found, key=lambda f: f[0])[1]):
                out.append((ids[i], best))
        yield pa.record_batch([pa.array([i for i, _ in out], pa.int64()), pa.array([s for _, s in out], pa.list_(pa.int64()))],
                              ["page_id", "shared"])


def _line_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def _page_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks(page.as_py() or "") for page in batch.column(3)]
        yield pa.record_batch(
            [*batch.columns[:3], pa.array([[_line_hash(t) for _, t in f] for f in found], pa.list_(pa.int64())),
             pa.array([[m == OPEN for m, _ in f] for f in found], pa.list_(pa.bool_()))],
            ["host", "path", "page_id", "lines", "open"])


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, shared in zip(batch.column(2), batch.column(3), strict=True):
            found, gone = blocks(page.as_py() or ""), set(shared.as_py() or ())
            declared = any(m == IN_MAIN for m, _ in found)
            texts.append("\n".join(t for m, t in found if (m == IN_MAIN if declared else _line_hash(t) not in gone)))
        yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Input: page_id, url, html (null: empty; other columns are ignored).  Output:
    page_id, url, text.  Blocks are joined by line breaks; a page without main
    text gives an empty one.  Only hashes of lines are sorted by URL, and a hot
    host spreads over as many tasks as its pages fill; a page at the edge of a
    task is compared with the neighbour on its other side.
    """
    path = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://|[?#].*$", "")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    lines = pages.select(F.lower(F.substring_index(path, "/", 1)).alias("host"), path.alias("path"), "page_id", "html").mapInArrow(
        _page_lines, "host string, path string, page_id long, lines array<long>, open array<boolean>")
    shared = staged(
        lines.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id").mapInArrow(
            _shared_with_nearest, "page_id long, shared array<long>").groupBy("page_id").agg(F.flatten(F.collect_set("shared")).alias("shared")),
        "shared-lines")
    return attach(pages, shared, "page_id", "left", 400).select("page_id", "url", "html", "shared").mapInArrow(
        _main_text, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
