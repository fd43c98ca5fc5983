"""Extraction of headlines and dates from stored archive pages.

Pages are parsed inside ``mapInPandas`` with the standard library's tolerant
``html.parser`` (script and style bodies are raw text to it, so markup inside a
script is never mistaken for a tag; unclosed elements run to the document end).
Parsing is map-only; the only shuffles are picking the latest fetch of each url
and joining each headline to its article by url.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.columns import parse_day_first
from quillcast.session import ensure_importable, task_partitions

ARCHIVE_BASE = "http://archive.fxdesk.example/"
LISTING_MARK = "archive.php?start="
ARTICLE_MARK = "article.php?id="


class _PageParser(HTMLParser):
    """Reads any page to its end: ``<![...`` is a comment up to the next ``>``, as in browsers, and never an error."""

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


class _NewsTableCells(_PageParser):
    """Cells of the ``table_index``-th table (0-based): text and first link per td."""

    def __init__(self, table_index: int = 1):
        super().__init__(convert_charrefs=True)
        self.table_index = table_index
        self.tables_seen = 0
        self.depth = 0          # nesting depth inside the news table (0 = outside)
        self.row = -1
        self.cell = None        # [row, text parts, href]
        self.cells: list[tuple[int, str, str | None]] = []
        self.skip_text = 0

    def _close_cell(self):
        if self.cell is not None:
            self.cells.append((self.cell[0], "".join(self.cell[1]), self.cell[2]))
            self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip_text += 1
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            else:
                if self.tables_seen == self.table_index:
                    self.depth = 1
                self.tables_seen += 1
            return
        if self.depth != 1:
            if tag == "a" and self.cell is not None and self.cell[2] is None:
                self.cell[2] = dict(attrs).get("href")
            return
        if tag == "tr":
            self._close_cell()
            self.row += 1
        elif tag == "td":
            self._close_cell()
            self.cell = [self.row, [], None]
        elif tag == "th":
            self._close_cell()
        elif tag == "a" and self.cell is not None and self.cell[2] is None:
            self.cell[2] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip_text = max(0, self.skip_text - 1)
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_cell()
            return
        if self.depth == 1 and tag in ("td", "tr"):
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and not self.skip_text:
            self.cell[1].append(data)

    def result(self):
        self._close_cell()
        return self.cells


class _NthElementText(_PageParser):
    """Text of the n-th (0-based) element with a tag in document order, nested ones counted."""

    def __init__(self, index: int = 3, tag: str = "div"):
        super().__init__(convert_charrefs=True)
        self.index = index
        self.tag = tag
        self.divs_seen = 0
        self.open_depth = 0     # >0 while inside the target div
        self.parts: list[str] | None = None
        self.skip_text = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip_text += 1
        elif tag == self.tag:
            if self.open_depth:
                self.open_depth += 1
            elif self.divs_seen == self.index and self.parts is None:
                self.parts, self.open_depth = [], 1
            self.divs_seen += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip_text = max(0, self.skip_text - 1)
        elif tag == self.tag and self.open_depth:
            self.open_depth -= 1

    def handle_data(self, data):
        if self.open_depth and not self.skip_text:
            self.parts.append(data)


def _parse(parser: HTMLParser, html: str) -> HTMLParser:
    parser.feed(html or "")
    parser.close()
    return parser


def _cells_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"page_url": [], "cell_no": [], "txt": [], "href": []}
        for url, html in zip(pdf["url"], pdf["html"]):
            cells = [c for c in _parse(_NewsTableCells(1), html).result() if c[0] >= 1]
            for i, (_, text, href) in enumerate(cells):
                out["page_url"].append(url)
                out["cell_no"].append(i)
                out["txt"].append(text.strip())
                out["href"].append(href)
        yield pd.DataFrame(out, columns=list(out))


def _element_batches(tag: str, index: int, out: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = []
            for html in pdf["html"]:
                p = _parse(_NthElementText(index, tag), html)
                texts.append(None if p.parts is None else "".join(p.parts).strip())
            yield pd.DataFrame({"url": pdf["url"], out: texts})
    return run


def element_text(pages: DataFrame, tag: str = "div", index: int = 3, out: str = "text") -> DataFrame:
    """Trimmed text of the ``index``-th (0-based) ``tag`` element of each page; NULL when absent."""
    ensure_importable(pages.sparkSession)
    return pages.select("url", "html").mapInPandas(_element_batches(tag, index, out), f"url string, {out} string")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every url (ties to the larger page id), dealt out evenly for parsing.

    Only urls, times and ids are grouped to find it, so older fetches are dropped before
    any page moves.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).select(F.col("p.page_id").alias("page_id"))
    return (pages.select("page_id", "url", "html").join(latest, "page_id", "left_semi").select("url", "html")
            .repartition(task_partitions(pages.sparkSession), "url").dropDuplicates(["url"]))


def listing_cells(pages: DataFrame) -> DataFrame:
    """Every td of the news table's rows after the first: its text and first link."""
    ensure_importable(pages.sparkSession)
    listing = latest_pages(pages.filter(F.col("url").contains(LISTING_MARK)))
    return listing.mapInPandas(_cells_batches, "page_url string, cell_no int, txt string, href string")


def article_links(cells: DataFrame, base: str = ARCHIVE_BASE) -> DataFrame:
    """Absolute article urls (every ``./`` removed); pagination links dropped."""
    url = F.concat(F.lit(base), F.replace(F.col("href"), F.lit("./"), F.lit("")))
    return (cells.filter(F.col("href").isNotNull()).withColumn("url", url)
            .filter(~F.col("url").contains(LISTING_MARK)).select("page_url", "cell_no", "txt", "url"))


def article_dates(pages: DataFrame) -> DataFrame:
    """Text of each article page's fourth div and the day it names."""
    articles = latest_pages(pages.filter(F.col("url").contains(ARTICLE_MARK)))
    texts = element_text(articles, "div", 3, "date_text")
    return texts.withColumn("news_date", parse_day_first("date_text"))


def news_archive_join(links: DataFrame, dates: DataFrame) -> DataFrame:
    """Each listing headline with its article's date text (NULL when the page is missing or short)."""
    return links.join(dates.select("url", "date_text"), "url", "left") \
        .select("page_url", "cell_no", "txt", "url", "date_text")


def archive_urls(spark, template: str = ARCHIVE_BASE + "archive.php?start=%d", start: int = 2100,
                 stop: int = 3000, step: int = 12) -> DataFrame:
    """The paginated listing urls a crawl would visit (``range(start, stop, step)``)."""
    return spark.range(start, stop, step).select(F.format_string(template, F.col("id")).alias("url"))
