"""Jobs over the headline feed: cleaning, audits, counts, ids and the direction corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.operators import news, ordering, series, text
from quillcast.plans.inputs import closes, headline_texts, headlines
from quillcast.session import work_path
from quillcast.sources.files import write_csv, write_splits
from quillcast.sources.tables import read_table


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean and date headlines; undated rows are quarantined; the table is written."""
    clean, undated = news.clean_headlines(read_table(spark, data_dir, "news_raw"))
    root = work_path(spark, "ingest_news")
    undated.write.mode("errorifexists").parquet(f"{root}/quarantine_undated")
    clean.write.mode("errorifexists").parquet(f"{root}/headlines")
    return spark.read.parquet(f"{root}/headlines")


def news_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_date_audit(read_table(spark, data_dir, "news_raw"))


def headline_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.headline_dedup_report(read_table(spark, data_dir, "news_raw"))


def relevant_news_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines naming the hot pair; ``date,relevant`` is also written as a headed CSV."""
    rel = news.relevant_news_dates(headlines(spark, data_dir))
    root = work_path(spark, "relevant_news_dates")
    rel.write.mode("errorifexists").parquet(f"{root}/relevant")
    out = spark.read.parquet(f"{root}/relevant")
    write_csv(out.select(F.col("news_date").alias("date"), "relevant"), f"{root}/csv")
    return out


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.approx_distinct_headlines(headlines(spark, data_dir))


def attach_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.attach_news(closes(spark, data_dir), headlines(spark, data_dir))


def assign_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``T0, T1, ...`` over clean headlines ordered by day, then id."""
    numbered = headlines(spark, data_dir).select("news_date", "news_id")  # texts aren't needed to number them
    return ordering.assign_text_ids(numbered, [F.col("news_date"), F.col("news_id")]).select("news_id", "text_id")


def busiest_ticker(series_df: DataFrame) -> str:
    """The ticker with the most rows, ties to the smaller name."""
    row = series_df.groupBy("ticker").count().orderBy(F.col("count").desc(), F.col("ticker")).first()
    if row is None:
        raise ValueError("no series rows")
    return row.ticker


def label_news_direction(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Each headline labelled with its day's five-row-ahead up flag of one pair."""
    c = closes(spark, data_dir)
    t = ticker or busiest_ticker(c)
    fut = series.future_direction(c.filter(F.col("ticker") == t)).select(F.col("ds").alias("news_date"), "up")
    h = headlines(spark, data_dir)
    return h.join(fut, "news_date").select("news_id", "txt", F.col("up").alias("y_difference"))


def signal_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words come before a rise of the busiest pair."""
    labelled = label_news_direction(spark, data_dir)
    path = f"{work_path(spark, 'signal_words')}/labelled"
    labelled.write.mode("errorifexists").parquet(path)
    return news.signal_words(spark.read.schema(labelled.schema).parquet(path))


def corpus_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The direction corpus cut 70/20/10 by a seeded order; each split written as headerless TSV."""
    corpus = label_news_direction(spark, data_dir).cache()
    split = ordering.seeded_split(corpus, ["news_id"], seed)
    root = work_path(spark, "corpus_split")
    split.write.mode("errorifexists").parquet(f"{root}/corpus")
    corpus.unpersist()
    out = spark.read.parquet(f"{root}/corpus")
    write_splits(out, f"{root}/tsv", ["txt", "y_difference", "news_id"])
    return out.select("news_id", "txt", "y_difference", "split")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokenize_text(headline_texts(spark, data_dir))


def token_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.token_attributes(tokenize_text(spark, data_dir))


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.context_features(tokenize_text(spark, data_dir))


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.hashed_features(tokenize_text(spark, data_dir))


def pooled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    from quillcast.plans.corpus_jobs import valid_word_vectors
    return text.pooled_vectors(tokenize_text(spark, data_dir), valid_word_vectors(spark, data_dir))
