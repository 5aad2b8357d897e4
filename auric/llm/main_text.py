"""Main text of web pages, without the boilerplate that a host repeats.

Parsing splits a page into blocks of text.  Where the page marks articles, their blocks belong to
the main text, reprinted passages included.  All other text has to be told from the host's
boilerplate: the token streams of all pages of a host are compared suffix by suffix, every stretch
of ``RUN`` tokens that starts suffixes of pages with different texts is boilerplate, and the runs that
remain are kept.

A host may print one article at several addresses.  What such copies share is no boilerplate, so pages
are compared twice: first by all their text, then by what the first comparison leaves of it.  A stretch
goes only if it stands on pages that differ both times.

Suffixes only need to be in order up to ``RUN`` tokens, so Spark groups them by that much of
their start instead of building one array per host: a host may hold any share of all pages, and
equal suffixes are counted before they are shuffled.  Menus, forms, adverts, notices, comments
and the like go by their element or class name even if no other page repeats them; those of pages
that mark their article also tell what the host's other pages repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auric.llm.url_lists import URL
from auric.session import store

RUN = 8
#: Kinds of blocks: in an article, named boilerplate, and those that the comparison decides on.
INSIDE, NAMED, OPEN = "ino"
#: Text in a form: named boilerplate, unless the form wraps most of the page.
FORM = "f"
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time",
          "tt", "u", "var", "wbr"}
#: These break words apart although they are part of a block.
SPACED = {"br", "td", "th", "img"}
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
           "select", "style", "svg", "template", "textarea"}
#: Elements whose text no reader sees.
UNSEEN = {"head", "noscript", "object", "script", "style", "svg", "template", "title"}
#: Words in a class, id or role that name something beside the article.
BESIDE = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
          "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
          "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe"}
#: What comes after these in a name isn't there, or stands elsewhere on the page: ``has-sidebar``, ``no-comments``.
MODIFIERS = {"has", "hide", "no", "show", "with", "without"}
SPACE = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text: its articles', named boilerplate, and the others."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        #: One letter for each block.
        self.kinds = ""
        self.marked = False
        self.pending: list[str] = []
        #: Open elements as (tag, in an article, dropped or ``FORM``).
        self.open: list[tuple[str, bool, bool | str]] = [("", False, False)]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        elif tag in SPACED:
            self.pending.append(" ")
        if tag in VOID:
            return
        _, inside, dropped = self.open[-1]
        named = {w for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()
                 for w in takewhile(lambda w: w not in MODIFIERS, NAME.findall(name))}
        beside = tag in DROPPED - {"form"} or (tag not in ARTICLE | {"body", "html"} and bool(named & BESIDE)) or (
            tag == "header" and not inside)
        if beside:
            dropped = True
        elif tag == "form" and not dropped:
            dropped = True if inside else FORM
        elif tag in ARTICLE and dropped == FORM:
            dropped = False  # the form wraps the page
        inside = inside or (tag in ARTICLE and not dropped)
        self.marked |= inside
        self.open.append((tag, inside, dropped))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        elif tag in SPACED:
            self.pending.append(" ")
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] not in INLINE | {"p", "li"} and tag in INLINE | {"p", "li"}:
                break  # a stray end tag closes nothing around it

    def handle_data(self, data):
        if not any(tag in UNSEEN for tag, _, dropped in self.open[-2:] if dropped):
            self.pending.append(data)

    def end_block(self):
        text = SPACE.sub(" ", "".join(self.pending)).strip()
        self.pending = []
        if text:
            _, inside, dropped = self.open[-1]
            self.blocks.append(text)
            self.kinds += FORM if dropped == FORM else NAMED if dropped else INSIDE if inside else OPEN

    def parts(self) -> tuple[str | None, list[str], str]:
        """The articles' text, the blocks outside them, and the kinds of both in the order of the page.

        If no article is marked, its text is null and named boilerplate is left out.
        """
        size = Counter()
        for block, kind in zip(self.blocks, self.kinds):
            size[kind] += len(block)
        self.kinds = self.kinds.replace(FORM, OPEN if not self.marked and size[FORM] > size[OPEN] else NAMED)
        kinds = self.kinds if self.marked else self.kinds.replace(NAMED, "")
        article = "\n".join(b for b, k in zip(self.blocks, self.kinds) if k == INSIDE)
        outside = [b for b, k in zip(self.blocks, self.kinds) if k == OPEN or k == NAMED and self.marked]
        return article if self.marked else None, outside, kinds


def page_parts(html: str | None) -> tuple[str | None, list[str], str]:
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.parts()


def page_blocks(html: str | None) -> tuple[str | None, list[str]]:
    """The article's text and the blocks outside it; null and the unnamed blocks if none is marked."""
    return page_parts(html)[:2]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            found = [page_parts(h.as_py()) for h in part.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"), "url": part.column("url"), "row": range(row, row + len(found)),
                "article": pa.array([a for a, _, _ in found], pa.string()),
                "around": pa.array([b for _, b, _ in found], pa.list_(pa.string())),
                "kinds": pa.array([k for _, _, k in found], pa.string()),
                "content": pa.array([digest(main_text(*f, set())) for f in found], pa.int64())})
            row += len(found)


def unique_runs(blocks: list[str], repeated: set[int]) -> list[str]:
    """``blocks`` without the tokens covered by runs that start at the ``repeated`` positions."""
    covered = {i for start in repeated for i in range(start, start + RUN)}
    at, kept = 0, []
    for block in blocks:
        words = block.split(" ")
        kept.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return kept


def main_text(article: str | None, around: list[str], kinds: str, repeated: set[int]) -> str:
    """The articles' blocks and what is unique of the unnamed ones, in the order of the page."""
    inside, outside = iter((article or "").split("\n")), iter(unique_runs(around, repeated))
    blocks = [(kind, next(inside if kind == INSIDE else outside)) for kind in kinds]
    return "\n".join(block for kind, block in blocks if block and kind != NAMED)


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(a.as_py(), b.as_py(), k.as_py(), set(r.as_py() or ()))
                 for a, b, k, r in zip(*map(batch.column, ("article", "around", "kinds", "repeated")))]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id"), "url": batch.column("url"), "row": batch.column("row"),
            "text": pa.array(texts, pa.string()), "content": pa.array(map(digest, texts), pa.int64())})


def _without(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """(page_id, url, row, text, content) of parsed pages without the runs that start at (row, at)."""
    kind = pages.schema["page_id"].dataType.simpleString()
    covered = runs.groupBy(F.col("row").alias("of")).agg(F.collect_set("at").alias("repeated"))
    return pages.join(covered, pages["row"] == covered["of"], "left").select(
        "page_id", "url", "row", "article", "around", "kinds", "repeated").mapInArrow(
        _remove, f"page_id {kind}, url string, row long, text string, content long")


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    White space inside a block becomes one space, and blocks are joined by line breaks.  A null,
    empty or textless page has an empty text.  Pages without a host form one host; repeated
    rows return one row each and are one page to the comparison; other columns are ignored.
    """
    kind = {f.name: f.dataType.simpleString() for f in pages.schema}
    parsed = store(pages.select("page_id", "url", "html").mapInArrow(
        _parse, f"page_id {kind['page_id']}, url string, row long, article string, around array<string>, "
        "kinds string, content long"), "pages")
    undecided = F.contains("kinds", F.lit(OPEN))
    tokens = F.split(F.array_join("around", " "), " ")
    suffixes = parsed.select("row", "content", undecided.alias("open"), F.lower(F.coalesce(F.regexp_extract("url", URL, 1), F.lit(""))).alias(
        "host"), tokens.alias("tokens")).where(F.size("tokens") >= RUN).select(
        "row", "content", "open", "host", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("tokens") - RUN + 1), lambda i: F.xxhash64(
            F.slice("tokens", i, RUN)))).alias("at", "start"))
    # The text of pages without unnamed blocks is settled: it counts in both comparisons.
    settled = F.when(~F.col("open"), F.col("content"))
    repeated = store(suffixes.groupBy("host", "start").agg(
        F.min("content").alias("a"), F.max("content").alias("b"), F.min(settled).alias("low"), F.max(settled).alias("high"))
        .where("a < b").drop("a", "b"), "repeated-runs")
    runs = store(suffixes.where("open").join(repeated, ["host", "start"], "left_semi").select("row", "host", "start", "at"), "runs")
    pages_left = parsed.where(undecided)
    left = _without(pages_left, runs).select("row", "content")
    boilerplate = runs.join(left, "row").groupBy("host", "start").agg(F.min("content").alias("a"), F.max("content").alias("b")).join(
        repeated, ["host", "start"]).where(F.least("a", "low") < F.greatest("b", "high"))
    rest = _without(pages_left, runs.join(boilerplate, ["host", "start"], "left_semi")).select("page_id", "url", "text")
    texts = parsed.where(~undecided).select("page_id", "url", F.coalesce("article", F.lit("")).alias("text")).unionByName(rest)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_texts(spark.read.parquet(f"{root}/pages.parquet"))
