"""Main text of web pages, by consensus of the pages of a host.

What a page is about stands in one of its containers; around it are menus, adverts, notices and reader
comments. On a single page it is a guess which container that is: comments may be longer than the
article. The pages of a host share their layout, so they vote.

1. Every page scores its containers by the text they hold and votes for the best one. A container is
   named by its path of tags and classes, with numbers taken out, so that it means the same on every page.
2. The path with most votes wins on its host.
3. Every page is read again and gives the text under the winning path. A page that lacks it (another
   layout) gives the text of its own best container.

Parts that name themselves as something else (``nav``, ``footer``, ``form``, a class ``sidebar`` or
``comments``) count neither as text nor in the votes, wherever they stand.

Null and empty pages have an empty text. Pages without a host vote together. Repeated rows vote as often
as they occur, and each gets its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.llm.tables import read_table
from donorscore.sources.scratch import written

# Comments, elements whose content is no markup, declarations, and tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|template|svg)\b[^<>]*>.*?(?:</\1[^<>]*>|\Z)"
    r"|<[!?][^<>]*>"
    r"|<(/?)([a-z][^\s/<>\"']*)([^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBERS = re.compile(r"\d+")
_NAME_PARTS = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr td th".split())
# Lists and tables are part of the text, so they name no place on the page.
_PARTS_OF_TEXT = frozenset("ul ol dl table thead tbody tfoot figure details summary address hgroup".split())
_PLACES = frozenset("html head body main article section div header footer nav aside form fieldset center dialog menu search".split())
_CONTAINERS = _PARTS_OF_TEXT | _PLACES
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
# A new one of these ends an open one, since their end tags may be left out.
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_OTHER_PARTS = frozenset("head nav footer aside form fieldset button select dialog menu search".split())
# Parts of class names, ids and roles by which an element says that it isn't the main text.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar aside footer masthead comment comments respond replies disqus "
    "share sharing social related recommended newsletter subscribe signup login search popup modal overlay complementary contentinfo form".split()
)
# A class such as "has-sidebar" speaks of the page, not of the element.
_ABOUT_THE_PAGE = frozenset(("has", "with", "no", "without"))
_WHOLE_PAGE = frozenset(("html", "body"))
_ARTICLES = frozenset(("article", "main"))

# What a container's parent may add (a headline, a date) to be taken in its place.
MAX_ADDED_SHARE = 0.2


def _is_other_part(tag: str, names: list[str], in_article: bool) -> bool:
    if tag in _OTHER_PARTS or tag == "header" and not in_article:
        return True
    if tag in _WHOLE_PAGE or tag in _ARTICLES:
        return False
    parts = [_NAME_PARTS.findall(name.lower()) for name in names]
    return any(p[0] not in _ABOUT_THE_PAGE and not _OTHER_NAMES.isdisjoint(p) for p in parts if p)


def text_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order, each with the path of containers around it."""
    page = page or ""
    blocks: list[tuple[tuple[str, ...], str]] = []
    # Open elements: tag, path of containers, whether it is part of something else than text.
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1][1], text))

    def close(tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    at = 0
    for found in _MARKUP.finditer(page):
        if not stack[-1][2]:
            pieces.append(page[at : found.start()])
        at = found.end()
        if found[3] is None:
            continue
        tag = found[3].lower()
        if tag in _BLOCKS or tag == "hr":
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if tag in _VOID:
            continue
        if found[2]:
            # The end of a text block or of inline markup doesn't reach beyond its container.
            close({tag}, frozenset() if tag in _CONTAINERS else _CONTAINERS)
            continue
        if tag in _BLOCKS:
            close({"p"}, _CONTAINERS)
        if tag in _ENDS_ITSELF:
            close(_ENDS_ITSELF[tag], _CONTAINERS)
        names = [(name[0].lower(), (name[1] or name[2] or name[3]).split()) for name in _NAMES.findall(found[4])] if "=" in found[4] else []
        _, path, other = stack[-1]
        in_article = any(step.partition(".")[0] in _ARTICLES for step in path)
        other = other or _is_other_part(tag, [name for _, given in names for name in given], in_article)
        if tag in _PLACES:
            classes = sorted({_NUMBERS.sub("", name) for kind, given in names if kind == "class" for name in given})
            path = (*path, ".".join([tag, *classes]))
        stack.append((tag, path, other))
    if not stack[-1][2]:
        pieces.append(page[at:])
    end_block()
    return blocks


def best_container(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...] | None:
    """The path of the container that holds the main text, judged by this page alone; None without text."""
    held, score = Counter(), Counter()
    for path, text in blocks:
        for depth in range(len(path) + 1):
            held[path[:depth]] += len(text)
        # Text speaks for the container right around it, and half as much for the next one.
        score[path] += len(text)
        score[path[:-1]] += len(text) / 2 if path else 0
    if not blocks:
        return None
    best = max(score, key=lambda path: (score[path], len(path), path))
    for depth in range(len(best) - 1, 0, -1):
        tag, outer = best[-1].partition(".")[0], best[:depth]
        if tag in _ARTICLES or outer[-1].partition(".")[0] in _WHOLE_PAGE:
            break
        if outer[-1].partition(".")[0] in _ARTICLES or held[best] < held[outer] <= (1 + MAX_ADDED_SHARE) * held[best]:
            best = outer
        elif held[outer] > held[best]:
            break
    return best


def main_text(page: str | None, path: str | None) -> str:
    """The text under ``path``, or under the page's own best container if nothing is there."""
    blocks = text_blocks(page)
    for wanted in (None if path is None else tuple(path.split(" ")) if path else (), best_container(blocks)):
        if wanted is not None and (inside := [text for at, text in blocks if at[: len(wanted)] == wanted]):
            return "\n\n".join(inside)
    return ""


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The pages with their main text in place of the html, in column ``text``."""

    @F.pandas_udf("string")
    def vote(page: pd.Series) -> pd.Series:
        return page.map(lambda p: None if (path := best_container(text_blocks(p))) is None else " ".join(path), na_action=None)

    @F.pandas_udf("string")
    def read(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, w) for p, w in zip(page, path, strict=True)], dtype="object")

    host = F.coalesce(F.lower(F.regexp_extract(url_column, "://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), vote(html_column).alias("path")).where("path IS NOT NULL")
    # Votes are counted inside each task first, so a host with very many pages sends few rows.
    winners = (
        votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")).groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))
    )
    # Once written, their size is known: Spark leaves the pages where they are if it is small, and splits large hosts if not.
    winners = written(winners, "host-paths")
    rest = [F.col(c) for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(host.alias("host"), F.struct(*rest).alias("row"), F.col(html_column).alias("html"))
    read_again = rows.join(winners, "host", "left").select("row", read("html", "path").alias("text"))
    return read_again.select("row.*", "text")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
