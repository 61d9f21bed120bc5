"""Main text of web pages, without the boilerplate around it.

Pages of one host share a style tree: the tree of element paths that their
documents merge into, where each node keeps how many pages show it and with
which content. Text that nearly every page of a host repeats says nothing about
any of them and is cut from all; the share of pages that it takes is the same
for small and large hosts. What markup itself declares to be boilerplate (menus,
footers, forms, adverts, comments and the like) has no importance to begin
with, unless it wraps the page's text, and a declared article outranks all that
stands around it. Inside an article, repetition counts as it does elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import dimension_join
from ..sources.tables import shared_folder
from .exchange import free_name
from .words import slices

#: A block on at least this share of a host's pages is cut from them.
REPEATED_SHARE = 0.9
#: Hosts with fewer pages tell nothing about repetition.
LEAST_PAGES = 8

# Elements that end a run of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no page text.
UNSEEN = frozenset("head title nav footer aside button select menu dialog iframe object svg canvas audio video template noscript".split())
# Parts of class names, ids and roles that mark boilerplate.
BOILERPLATE = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification popup promo related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


def _is_unseen(tag: str, attributes: str) -> bool:
    return tag in UNSEEN or bool(attributes and _HIDDEN.search(attributes))


def _boilerplate_words(tag: str, attributes: str) -> frozenset[str]:
    """What speaks for an element being boilerplate: parts of its names, or that it is a form."""
    if tag in ("html", "body", "article", "main"):
        return frozenset()
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    return BOILERPLATE.intersection(re.split(r"[\s_-]+", names)) | ({"form"} if tag == "form" else frozenset())


@dataclass
class _Block:
    """A run of text, in parts with the numbers of the marked elements around each."""

    rank: int
    path: str
    parts: list[tuple[tuple[int, ...], str]]
    article: int


def _cut_elements(blocks: list[_Block], marked: list[tuple[frozenset[str], int]], articles: list[tuple[int, ...]]) -> set[int]:
    """Marked elements that are boilerplate indeed, and not wrappers around the page's text.

    An element around the article stays, and so does one with over half of the
    page's text in blocks inside it. Words that mark over half of the text in
    this way, in many elements together, mark nothing on this page.
    """
    total, in_article, inside = 0, Counter(), []
    for block in blocks:
        depth = block.path.count("/") + 1 if block.path else 0
        for marks, text in block.parts:
            size = len(text.strip())
            total += size
            in_article[block.article] += size
            inside.append((size, [m for m in marks if marked[m][1] < depth]))
    held: Counter = Counter()
    for size, marks in inside:
        held.update(dict.fromkeys(marks, size))
    cut = {m for m in range(len(marked)) if 2 * held[m] <= total}
    del in_article[-1]
    for article, size in in_article.most_common(1):
        if 2 * size > in_article.total():  # of many short ones, none is the page's own
            cut.difference_update(articles[article])
    # A layout named for its sidebar says nothing about the sidebar in it.
    chains = {marks for block in blocks for marks, _ in block.parts}
    around = {a for marks in chains for k, a in enumerate(marks) for b in marks[k + 1 :] if marked[a][0] & marked[b][0]}
    words: Counter = Counter()
    for size, marks in inside:
        words.update(dict.fromkeys({w for m in marks if m not in around for w in marked[m][0]}, size))
    common = {w for w, size in words.items() if 2 * size > total}
    return {m for m in cut if not marked[m][0] <= common}


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Element path and text of each block of a page that its markup doesn't declare to be boilerplate.

    If the page has an article (or else a main element) with text, only what is inside.
    """
    found: list[_Block] = []
    marked: list[tuple[frozenset[str], int]] = []  # words, and depth in blocks
    articles: list[tuple[int, ...]] = []  # marked elements around each
    # tag, whether it is unseen, 2 in an article or 1 in main, marked elements around, number of the article
    stack: list[tuple[str, bool, int, tuple[int, ...], int]] = [("", False, 0, (), -1)]
    held: list[tuple[tuple[int, ...], str]] = []
    at = 0

    def flush() -> None:
        if any(text.strip() for _, text in held):
            path = "/".join(x[0] for x in stack if x[0] in BLOCKS)
            found.append(_Block(stack[-1][2], path, held.copy(), stack[-1][4]))
        held.clear()

    for markup in _MARKUP.finditer(html):
        if markup.start() > at and not stack[-1][1]:
            held.append((stack[-1][3], html[at : markup.start()]))
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag in UNSEEN:
            flush()
        elif tag == "br":
            held.append((stack[-1][3], " "))
        if markup[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in EMPTY and not markup[4].endswith("/"):
            if tag in BLOCKS and stack[-1][0] == "p" or tag == stack[-1][0] == "li":
                stack.pop()  # its end tag may be left out
            _, unseen, rank, marks, article = stack[-1]
            rank = max(rank, {"article": 2, "main": 1}.get(tag, 0))
            # The header of an article holds its title; any other is the page's.
            unseen = unseen or _is_unseen(tag, markup[4]) or (tag == "header" and rank == 0)
            if not unseen and (words := _boilerplate_words(tag, markup[4])):
                marks = (*marks, len(marked))
                marked.append((words, sum(x[0] in BLOCKS for x in stack) + (tag in BLOCKS)))
            if tag == "article" and article < 0:
                article = len(articles)
                articles.append(marks)
            stack.append((tag, unseen, rank, marks, article))
    if not stack[-1][1]:
        held.append((stack[-1][3], html[at:]))
    flush()
    cut = _cut_elements(found, marked, articles) if marked else set()
    texts = [(b.rank, b.path, " ".join(unescape("".join(text for marks, text in b.parts if cut.isdisjoint(marks))).split())) for b in found]
    best = max((rank for rank, _, text in texts if text), default=0)
    return [(path, text) for rank, path, text in texts if text and rank == best]


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.expr(f"try_parse_url(`{url}`, 'HOST')")), F.lit(""))


def _node(path: str, text: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


def style_tree(pages: DataFrame, *, url: str = "url", html: str = "html") -> DataFrame:
    """Per host, the nodes (path and content) of its merged pages that nearly all of these pages repeat.

    Pages of a host with the same text count as one, so that copies of a page don't make its text boilerplate.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                own = [sorted({_node(path, text) for path, text in page_blocks(page or "")}) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(own, pa.list_(pa.int64()))], names=["host", "nodes"])

    seen = pages.select(_host(url).alias("host"), F.col(html).alias("html")).where("host != ''").mapInArrow(nodes, "host string, nodes array<long>")
    different = seen.where(F.size("nodes") > 0).distinct()
    # A page itself counts as node 0 of its host.
    each = different.select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), "nodes")).alias("node"))
    counts = each.groupBy("host", "node").count().where(F.col("count") >= LEAST_PAGES)
    sizes = counts.where("node = 0").select("host", F.col("count").alias("pages"))
    poor = counts.where("node != 0").join(sizes, "host").where(F.col("count") >= REPEATED_SHARE * F.col("pages"))
    # Nearly every page has each of these nodes, so a host has no more of them than a page has blocks.
    return poor.groupBy("host").agg(F.collect_list("node").alias("unimportant"))


def extract_text(pages: DataFrame, *, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in order, one a line, with single spaces inside.

    Null or empty html, and pages with nothing but boilerplate, give an empty
    text. Pages without a readable host are judged by their markup alone. An
    input column named like the output is replaced; others and repeated rows stay.
    """
    columns = pages.drop(output)
    names = columns.columns
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in columns.schema]).add(output, "string")
    own_host, cut_nodes = free_name("page_host", names), free_name("cut_nodes", names)
    with_host = columns.withColumn(own_host, _host(url))
    shared_folder(pages.sparkSession)  # where checkpoints go
    tree = style_tree(pages, url=url, html=html).select(F.col("host").alias(f"{own_host}_of_tree"), F.col("unimportant").alias(cut_nodes)).checkpoint()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = []
                for page, cut in zip(part.column(html).to_pylist(), part.column(cut_nodes).to_pylist()):
                    blocks, cut = page_blocks(page or ""), set(cut or ())
                    texts.append("\n".join(text for path, text in blocks if not cut or _node(path, text) not in cut))
                kept = [part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*names, output])

    # A host with a third of all pages is not gathered in one task.
    return dimension_join(with_host, tree, [(own_host, f"{own_host}_of_tree")], "left").mapInArrow(extract, schema)
