"""Derived inputs shared by many jobs, each computed from the raw tables.

They are plain lazy DataFrames: Catalyst prunes each to the columns a job uses
and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.operators import news, quotes
from quillcast.operators.corpus import category_names
from quillcast.operators.regressors import continent_daily_cases
from quillcast.sources.tables import read_table


def merged_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily close table (weekend rows left out)."""
    state, _ = quotes.merge_quotes(read_table(spark, data_dir, "fx_quotes"))
    return quotes.merged_closes(state)


def merged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ticker, ds, y)`` of the merged table, NULL closes kept."""
    return quotes.merged_close_series(read_table(spark, data_dir, "fx_quotes"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean closes ``(ticker, ds, y)``, NULL closes removed."""
    return merged_series(spark, data_dir).filter(F.col("y").isNotNull())


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, dated headlines from 2020 on."""
    clean, _ = news.clean_headlines(read_table(spark, data_dir, "news_raw"))
    return clean


def headline_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids, texts and days of ``headlines``."""
    return news.headline_texts(read_table(spark, data_dir, "news_raw"))


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return continent_daily_cases(read_table(spark, data_dir, "health_daily"))


def categories(spark: SparkSession, data_dir: str, label_set: str) -> list[str]:
    return category_names(read_table(spark, data_dir, "label_sets"), label_set)

