"""Jobs that rebuild the headline archive from stored listing and article pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillcast.operators import news, web
from quillcast.plans.inputs import headlines
from quillcast.session import work_path
from quillcast.sources.files import write_csv
from quillcast.sources.tables import read_table


def listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.listing_cells(read_table(spark, data_dir, "web_pages"))


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.article_links(listing_cells(spark, data_dir))


def article_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.article_dates(read_table(spark, data_dir, "web_pages"))


def news_archive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "web_pages")
    return web.news_archive_join(web.article_links(web.listing_cells(pages)), web.article_dates(pages))


def scrape_news_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(txt, url, date_text)`` per headline cell with a link, written as a headed CSV."""
    archive = news_archive_join(spark, data_dir).select("txt", "url", "date_text")
    root = work_path(spark, "scrape_news_archive")
    archive.write.mode("errorifexists").parquet(f"{root}/archive")
    out = spark.read.parquet(f"{root}/archive")
    write_csv(out, f"{root}/csv")
    return out


def merge_news_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headlines of the scraped feed and of the archive pages in one table without repeats, written and read back."""
    archive, undated = news.dated_archive(scrape_news_archive(spark, data_dir))
    root = work_path(spark, "merge_news_archives")
    undated.write.mode("errorifexists").parquet(f"{root}/quarantine_undated")
    merged = news.merge_archives(headlines(spark, data_dir), archive)
    merged.write.mode("errorifexists").parquet(f"{root}/headlines")
    return spark.read.schema(merged.schema).parquet(f"{root}/headlines")
