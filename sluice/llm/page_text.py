"""Main text of web pages, with what a host repeats from page to page taken out.

Menus, notices and footers come back on page after page of a host. Every task lays the words
and tags of its pages end to end and sorts all suffixes; neighbours in that order that begin
alike show which runs repeat. The tasks' counts are then added up by Spark, so a run counts
as repeated wherever the host's pages lie. A block that runs of a few other pages cover as a
whole is boilerplate. Of a block with words of its own, only those go that a good share of the
host's pages has, so a quote stays. An article stored under several addresses counts as one page.

Suffixes are compared by their first few tokens only: a longer repeated run is covered by the
short ones that begin at each of its tokens.

What a page marks as its article is its own word even where pages quote each other, so it
stays out of the comparison and is kept whole. And what is marked as a menu, advert, form
or the like goes even where no second page of the host shows that it repeats, unless the
article lies inside.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import SPACES, mix, shingles, split_words
from sluice.tables import checkpoint_dir, ship_package

#: Words and tags in a row that must repeat on other pages, a power of two.
MIN_RUN = 4
#: Pages of a host with different texts that must have a run, as two may quote each other, and
#: the least share of all pages that takes a run out of a block with words of its own.
MIN_PAGES = 3
MIN_SHARE = 0.2
#: Rows up to which a table is sent to all tasks.
SENT_ROWS = 500_000

ARTICLE_TAGS = frozenset("article main".split())
DROPPED_TAGS = frozenset("nav footer aside form dialog menu".split())
#: Dropped outside of an article; inside, it holds the headline.
PAGE_HEADER = "header"
#: Elements that hold the page or name a part of it, whatever their class or id.
KEPT_TAGS = frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Whole class names, ids and roles that mark what is not the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav "
    "main-navigation nav-menu newsletter-signup page-footer related-articles related-posts share-buttons site-footer site-nav social-links social-share".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^"'>]|"[^"]*"|'[^']*')*+(?<=/)>
    |<(?P<raw>script|style|noscript|template|iframe|textarea|title|select|button|svg|object)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^"'>]|"[^"]*"|'[^']*')*+)>
    |</?[a-z][^>]*>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
#: Markup, scripts and blanks, for Spark's own expressions.
_NO_TEXT = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript|template|svg)(?=[\s/>]).*?(?:</\1\s*>|\z)|<[^>]*>|\s+"
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Block:
    """A block's words, and whether its markup calls it article, dropped or neither."""

    tag: str
    zone: str
    words: list[str] = field(default_factory=list)


def _is_dropped(name: str, rest: str, inside_article: bool) -> bool:
    if name in DROPPED_TAGS or name == PAGE_HEADER and not inside_article:
        return True
    return name not in KEPT_TAGS and any(w in DROPPED_NAMES for value in _NAMES.findall(rest) for w in value.strip("\"'").lower().split())


def blocks_of(html: str | None) -> list[Block]:
    """The blocks of a page in order. Markup that breaks the rules never fails."""
    html = html if isinstance(html, str) else ""
    marks = [m for m in _MARKUP.finditer(html)]
    opened: dict[str, list[int]] = {}
    articles: list[int] = []
    closed_by: dict[int, int] = {}
    for i, m in enumerate(marks):
        if m["name"]:
            name = m["name"].lower()
            if not m["close"]:
                opened.setdefault(name, []).append(i)
                if name in ARTICLE_TAGS and not _is_dropped(name, m["rest"], True):
                    articles.append(i)
            elif opened.get(name):
                closed_by[opened[name].pop()] = i
    if "form" in opened:
        ends = [0, *(m.end() for m in marks)]
        written = list(accumulate(len(html[a : m.start()].strip()) for a, m in zip(ends, marks)))  # text ahead of each mark

    def holds_page(i: int) -> bool:
        """Whether an article lies in the element, or it is a form around most of the page's text."""
        at = bisect_right(articles, i)
        if at < len(articles) and articles[at] < closed_by[i]:
            return True
        return marks[i]["name"].lower() == "form" and 2 * (written[closed_by[i]] - written[i]) > written[-1]

    blocks = [Block("", "")]
    zones = [("", len(marks))]  # what encloses the current place, and the mark that ends it
    text: list[str] = []
    at = 0

    def next_block(tag: str) -> None:
        blocks[-1].words = unescape("".join(text)).split()
        text.clear()
        blocks.append(Block(tag, zones[-1][0]))

    for i, m in enumerate(marks):
        text.append(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif i == zones[-1][1]:
            zones.pop()
            next_block("/" + name)
        elif i in closed_by and zones[-1][0] != "dropped" and _is_dropped(name, m["rest"], "article" in dict(zones)) and not holds_page(i):
            zones.append(("dropped", closed_by[i]))
            next_block(name)
        elif i in closed_by and zones[-1][0] != "dropped" and name in ARTICLE_TAGS:
            zones.append(("article", closed_by[i]))
            next_block(name)
        elif name and name not in INLINE_TAGS:
            next_block(name)
    text.append(html[at:])
    next_block("")
    return [b for b in blocks if b.words]


def sorted_runs(tokens: np.ndarray, left: np.ndarray, run: int = MIN_RUN) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``run`` tokens, and where in that order another run begins.

    ``left`` counts the tokens up to the end of a token's page; suffixes shorter than
    ``run`` are left out.
    """
    rank, width = np.unique(tokens, return_inverse=True)[1], 1
    while width < run:  # ranked by their first token, then by twice as many tokens each time
        ahead = np.where(left > width, np.append(rank[width:], np.zeros(width, np.int64))[: len(rank)] + 1, 0)
        rank = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    order = order[left[order] >= run]
    return order, np.flatnonzero(np.diff(rank[order], prepend=-1))


def _outside(blocks: list[Block]) -> bytes:
    """The words and tags of a page outside of its article."""
    return " ".join(t for b in blocks if b.zone != "article" for t in (f"<{b.tag}>", *b.words)).encode()


def _open_words(blocks: list[Block]) -> list[bool]:
    """Per token outside of the article, whether it is a word that only repetition can rule out."""
    return [x for b in blocks if b.zone != "article" for x in (False, *[b.zone == ""] * len(b.words))]


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs with the number of pages that have them, and the pages with each run in their open words.

    A page whose text other pages have too (``content`` is set) is not counted but named by its content.
    """
    for batch in batches:
        parsed = [blocks_of(html) for html in batch["html"]]
        site, page = batch["site"].to_numpy(np.int64), batch["page"].to_numpy(np.int64)
        copied, content = batch["content"].notna().to_numpy(), batch["content"].fillna("0").to_numpy().astype(np.int64)
        for words in split_words([_outside(blocks) for blocks in parsed], SPACES):
            owner = words.texts()
            tokens = mix(words.codes() ^ site.view(np.uint64)[owner])  # the same word of another host is another token
            order, begins = sorted_runs(tokens, words.bounds[owner - words.first + 1] - np.arange(len(owner)))
            if not len(order):
                continue
            run = shingles(tokens, MIN_RUN).view(np.int64)[order]
            group = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))
            pairs = np.unique(group * len(batch) + owner[order])  # each run of each page once
            group, holder = pairs // len(batch), pairs % len(batch)
            single = np.bincount(group[~copied[holder]], minlength=len(begins))
            some = np.flatnonzero(single)
            yield pd.DataFrame({"run": run[begins[some]], "site": site[owner[order[begins[some]]]], "n": single[some], "content": None, "pages": None})
            some = copied[holder]
            yield pd.DataFrame({"run": run[begins[group[some]]], "site": site[holder[some]], "n": 1, "content": content[holder[some]], "pages": None})
            open_words = np.cumsum([0, *(x for blocks in parsed[words.first : words.first + len(words.bounds) - 1] for x in _open_words(blocks))])
            some = open_words[order + MIN_RUN] > open_words[order]
            run, pages = run[some], page[owner[order[some]]]
            if len(run):  # a run that many pages of the task have is one row
                begins = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
                yield pd.DataFrame({"run": run[begins], "site": None, "n": None, "content": None, "pages": np.split(pages, begins[1:])})


def _sent(table: DataFrame) -> DataFrame:
    """``table``, sent to all tasks of a join while it is small."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``page``, ``runs`` and ``common``: the runs in a page's open words that other pages of its ``site`` have, and those that a good share has.

    ``pages`` holds ``page`` (a number per page), ``site`` and ``html``. Pages of a site with
    the same text outside of markup count as one. Written to the checkpoint folder.
    """
    checkpoint_dir(pages.sparkSession)
    text = F.regexp_replace(F.coalesce("html", F.lit("")), _NO_TEXT, "")
    texts = pages.select("page", "site", F.xxhash64("site", text).alias("content")).checkpoint()
    contents = texts.groupBy("site", "content").agg((F.min("page") < F.max("page")).alias("several"), F.count(F.lit(1)).alias("rows")).checkpoint()
    copied = texts.join(_sent(contents.where("several or rows > 1").select("content")), "content").select(F.col("page").alias("_page"), F.col("content").cast("string")).distinct()
    marked = pages.select("page", "site", "html").join(_sent(copied.checkpoint()), F.col("page") == F.col("_page"), "left")
    found = marked.select("page", "site", "html", "content").mapInPandas(_find_runs, "run long, site long, n long, content long, pages array<long>").checkpoint()
    counted = found.where("n is not null").groupBy("run", "content").agg(
        F.first("site").alias("site"), F.when(F.col("content").isNull(), F.sum("n")).otherwise(1).alias("n")
    ).groupBy("run").agg(F.first("site").alias("site"), F.sum("n").alias("n")).where(F.col("n") >= MIN_PAGES)
    sites = contents.groupBy(F.col("site").alias("_site")).agg((F.count(F.lit(1)) * MIN_SHARE).alias("_least")).where(F.col("_least") > MIN_PAGES)
    often = F.col("n") >= F.coalesce("_least", F.lit(0.0))
    shared = counted.join(_sent(sites), F.col("site") == F.col("_site"), "left").select("run", F.when(often, F.col("run")).alias("common"))
    held = found.where("pages is not null").select("run", "pages").join(shared, "run").select("run", "common", F.explode("pages").alias("page"))
    return held.groupBy("page").agg(F.collect_set("run").alias("runs"), F.collect_set("common").alias("common"))


def _own_words(repeated: np.ndarray, covered: np.ndarray, run: int = MIN_RUN) -> np.ndarray:
    """Which words of a block stay.

    A block that other pages have as a whole goes. One with words of its own loses only what
    a good share of the pages has, and only whole runs of it, not a shared word or two.
    """
    if repeated.all():
        return ~repeated
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    own = np.ones(len(covered), bool)
    for begin, end in edges.reshape(-1, 2):
        own[begin:end] = end - begin < run
    return own


def _covered(blocks: list[Block], site: int, runs: np.ndarray) -> np.ndarray:
    """Which tokens outside of the article lie in one of ``runs``."""
    words = next(split_words([_outside(blocks)], SPACES))
    tokens = mix(words.codes() ^ np.array([site], np.int64).view(np.uint64))
    begins = np.flatnonzero(np.isin(shingles(tokens, MIN_RUN).view(np.int64), runs))
    edges = np.zeros(len(tokens) + MIN_RUN + 1, np.int64)
    edges[begins] += 1
    edges[begins + MIN_RUN] -= 1
    return np.cumsum(edges)[: len(tokens)] > 0


def main_text(html: str | None, site: int = 0, runs: np.ndarray | None = None, common: np.ndarray | None = None) -> str:
    """A page's main text, given the ``runs`` that its ``site`` repeats and the ``common`` ones among them."""
    blocks = blocks_of(html)
    covered = None if runs is None else [_covered(blocks, site, x) for x in (runs, runs if common is None else common)]
    kept, at = [], 0
    for block in blocks:
        words = block.words
        if block.zone != "article":
            begin, at = at + 1, at + 1 + len(words)
            if block.zone == "dropped":
                continue
            if covered is not None:
                words = [w for w, own in zip(words, _own_words(*(x[begin:at] for x in covered))) if own]
        kept += words
    return " ".join(kept)


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null page has an empty text. Pages without a host are not compared with each other.
    Rows that are equal in all three columns count as one page.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(batch["html"], batch["site"], batch["runs"], batch["common"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site"), F.xxhash64("page_id", "url", "html").alias("page"))
    runs = repeated_runs(rows.where(host != "")).withColumnRenamed("page", "_page")
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(runs, F.col("page") == F.col("_page"), "left").select("page_id", "url", "html", "site", "runs", "common").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_texts(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")))
