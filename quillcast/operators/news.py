"""Cleaning and auditing of scraped headlines.

The headline feed is the largest input. Deduplication is one aggregation on the
raw ``(txt, date)`` pair that keeps the smallest ``news_id``; ``min`` of a struct
aggregates partially before the shuffle, so a headline re-scraped many times
(a hot key) collapses map-side instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.columns import clean_text, parse_day_first, tokenize

# Keyword naming the most-watched pair in headlines (case-sensitive substring).
HOT_PAIR_KEYWORD = "VEXQOR"
NEWS_START = "2020-01-01"
CLEAN_COLUMNS = ["news_id", "txt", "news_date", "url", "site"]


def _key_hash():
    # A 64-bit hash leads the grouping key: the struct minimum below runs as a
    # sort-based aggregate, and comparing hashes first spares most comparisons
    # of long headline texts. The texts stay in the key, so the grouping is exact.
    return F.xxhash64("txt", "date").alias("_h")


def dedupe_state(raw: DataFrame) -> DataFrame:
    """Per raw ``(txt, date)``: the smallest ``news_id`` with its url and site (NULL txt dropped)."""
    return (raw.filter(F.col("txt").isNotNull())
            .groupBy(_key_hash(), "txt", "date")
            .agg(F.min(F.struct("news_id", "url", "site")).alias("first"))
            .drop("_h"))


def combine_dedupe_states(states: DataFrame) -> DataFrame:
    """Re-aggregate dedupe states (the stored state plus a new batch)."""
    return states.groupBy(_key_hash(), "txt", "date").agg(F.min("first").alias("first")).drop("_h")


def clean_from_state(state: DataFrame) -> DataFrame:
    """Cleaned headlines with their parsed day (NULL when the date does not parse)."""
    return state.select(F.col("first.news_id").alias("news_id"), clean_text("txt").alias("txt"),
                        parse_day_first("date").alias("news_date"),
                        F.col("first.url").alias("url"), F.col("first.site").alias("site"))


def split_dated(cleaned: DataFrame, start: str = NEWS_START) -> tuple[DataFrame, DataFrame]:
    """(dated headlines on or after ``start``, undated headlines for quarantine)."""
    dated = cleaned.filter(F.col("news_date").isNotNull() & (F.col("news_date") >= F.lit(start).cast("date")))
    return dated.select(*CLEAN_COLUMNS), cleaned.filter(F.col("news_date").isNull())


def clean_headlines(raw: DataFrame, start: str = NEWS_START) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, clean and date raw headlines: (clean table, quarantined undated rows)."""
    return split_dated(clean_from_state(dedupe_state(raw)), start)


def headline_texts(raw: DataFrame, start: str = NEWS_START) -> DataFrame:
    """``news_id, txt, news_date`` of the clean table, reading only the columns these need.

    The smallest id alone, unlike one with its url and site, is found without sorting the texts.
    """
    first = F.when(F.count("news_id") == F.count(F.lit(1)), F.min("news_id")).alias("news_id")
    texts = raw.filter(F.col("txt").isNotNull()).groupBy(_key_hash(), "txt", "date").agg(first)
    return (texts.select("news_id", clean_text("txt").alias("txt"), parse_day_first("date").alias("news_date"))
            .where(F.col("news_date") >= F.lit(start).cast("date")))


def news_date_audit(raw: DataFrame) -> DataFrame:
    """Raw date texts counted by parse outcome: parsed, invalid or null."""
    outcome = (F.when(F.col("date").isNull(), "null")
               .when(parse_day_first("date").isNotNull(), "parsed").otherwise("invalid"))
    return raw.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def headline_dedup_report(raw: DataFrame) -> DataFrame:
    """Per site: rows, distinct raw (txt, date) pairs and rows removed by deduplication."""
    rows = raw.filter(F.col("txt").isNotNull())
    per_pair = rows.groupBy("site", "txt", "date").agg(F.count(F.lit(1)).alias("k"))
    return per_pair.groupBy("site").agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")) \
        .select("site", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_removed"))


def mentions(col: str, keyword: str = HOT_PAIR_KEYWORD):
    """Case-sensitive substring flag as 0/1."""
    return F.col(col).contains(keyword).cast("int")


def relevant_news_dates(clean: DataFrame, keyword: str = HOT_PAIR_KEYWORD) -> DataFrame:
    """Headlines naming the keyword, with their day."""
    return (clean.select("news_id", "news_date", "txt", mentions("txt", keyword).alias("relevant"))
            .filter(F.col("relevant") == 1))


def approx_distinct_headlines(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct texts (HyperLogLog++) per site and month."""
    return (clean.groupBy("site", F.trunc("news_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("txt", rsd).alias("n_distinct_approx")))


def daily_headline_counts(clean: DataFrame, keyword: str = HOT_PAIR_KEYWORD) -> DataFrame:
    """Headlines per day, and those naming the keyword."""
    return clean.groupBy(F.col("news_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_headlines"), F.sum(mentions("txt", keyword)).cast("bigint").alias("n_relevant"))


def attach_news(closes: DataFrame, clean: DataFrame, keyword: str = HOT_PAIR_KEYWORD) -> DataFrame:
    """Each ticker's close joined to the day's headline counts; days without news vanish.

    Headlines are reduced to one row per day before the join, so the join side is
    bounded by the calendar and no price row is repeated per headline.
    """
    daily = daily_headline_counts(clean.filter(F.col("news_date").isNotNull()), keyword)
    return closes.join(daily, "ds", "inner").select("ticker", "ds", "y", "n_headlines", "n_relevant")


def dated_archive(archive: DataFrame, start: str = NEWS_START) -> tuple[DataFrame, DataFrame]:
    """(clean, dated archive headlines on or after ``start``, those without a valid date) from ``txt, url, date_text``."""
    clean = archive.select(clean_text("txt").alias("txt"), parse_day_first("date_text").alias("news_date"), "url", "date_text")
    return (clean.where(F.col("news_date") >= F.lit(start).cast("date")).drop("date_text"),
            clean.where(F.col("news_date").isNull()))


def merge_archives(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per headline text and day over both sources, with the smallest url and which sources hold it.

    Swapping the sources only swaps the flags, and rows given twice change nothing.
    """
    def marked(df: DataFrame, in_feed: bool) -> DataFrame:
        return df.select("txt", "news_date", "url", F.lit(in_feed).alias("in_feed"), F.lit(not in_feed).alias("in_archive"))

    # A hash leads the key: long headline texts are then compared only where it agrees.
    return (marked(feed, True).unionByName(marked(archive, False))
            .groupBy(F.xxhash64("txt", "news_date").alias("_h"), "txt", "news_date")
            .agg(F.min("url").alias("url"), F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_archive").alias("in_archive"))
            .drop("_h"))


def signal_words(labelled: DataFrame) -> DataFrame:
    """For every word of the labelled headlines ``(txt, y_difference)``: how often the pair rose after it.

    A word is a token with a letter, in lower case, and counts once per headline. ``lift``
    compares its share of rises with that of all headlines; NULL if the pair never rose.
    The counts are summed before the shuffle, so a word in every headline costs no more than others.
    """
    up = F.count_if(F.col("y_difference") == 1)
    all_up, n = labelled.agg(up, F.count(F.lit(1))).first()
    words = F.array_distinct(F.transform(F.filter(tokenize("txt"), lambda t: t.rlike(r"\p{L}")), F.lower))
    share = F.col("n_up") / F.col("n_headlines")
    return (labelled.select("y_difference", F.explode(words).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_headlines"), up.alias("n_up"))
            .select("word", "n_headlines", "n_up", share.alias("up_share"),
                    (share / F.lit(all_up / n) if all_up else F.lit(None).cast("double")).alias("lift")))


# Expected-result SQL (DuckDB, over news_raw): cleaned headlines.
_DAY_FIRST_SQL = """CASE WHEN regexp_matches(tok, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
  THEN try_strptime(tok, '%d-%m-%Y')::DATE END"""

CLEAN_HEADLINES_SQL = """
WITH s AS (
  SELECT txt, date, min(news_id) AS news_id FROM news_raw WHERE txt IS NOT NULL GROUP BY txt, date
), j AS (
  SELECT s.news_id, replace(replace(s.txt, chr(10), ''), chr(9), '') AS txt,
         regexp_extract(coalesce(s.date, ''), '^\\s*(\\S+)', 1) AS tok, r.url, r.site
  FROM s JOIN news_raw r ON r.news_id = s.news_id
), p AS (SELECT news_id, txt, """ + _DAY_FIRST_SQL + """ AS news_date, url, site FROM j)
SELECT news_id, txt, news_date, url, site FROM p WHERE news_date >= DATE '2020-01-01'
"""

NEWS_DATE_AUDIT_SQL = """
WITH j AS (SELECT date, regexp_extract(coalesce(date, ''), '^\\s*(\\S+)', 1) AS tok FROM news_raw)
SELECT CASE WHEN date IS NULL THEN 'null' WHEN (""" + _DAY_FIRST_SQL + """) IS NOT NULL THEN 'parsed' ELSE 'invalid' END AS outcome,
       count(*) AS n
FROM j GROUP BY 1
"""

HEADLINE_DEDUP_SQL = """
SELECT site, count(*) AS n_rows, count(DISTINCT (txt, date)) AS n_distinct,
       count(*) - count(DISTINCT (txt, date)) AS n_removed
FROM news_raw WHERE txt IS NOT NULL GROUP BY site
"""

RELEVANT_NEWS_SQL = "SELECT news_id, news_date, txt, 1 AS relevant FROM (" + CLEAN_HEADLINES_SQL + ") c WHERE contains(txt, 'VEXQOR')"

# Expected-result SQL (DuckDB): daily headline counts attached to each pair's clean closes.
def _attach_news_sql() -> str:
    from quillcast.operators.quotes import CLEAN_CLOSES_CTE
    return ("WITH " + CLEAN_CLOSES_CTE + ", h AS (" + CLEAN_HEADLINES_SQL + """),
d AS (SELECT news_date AS ds, count(*) AS n_headlines, sum(CASE WHEN contains(txt, 'VEXQOR') THEN 1 ELSE 0 END) AS n_relevant
      FROM h GROUP BY news_date)
SELECT c.ticker, c.ds, c.y, d.n_headlines, d.n_relevant FROM clean c JOIN d ON d.ds = c.ds""")


ATTACH_NEWS_SQL = _attach_news_sql()


def _label_direction_sql() -> str:
    from quillcast.operators.quotes import CLEAN_CLOSES_CTE
    return ("WITH " + CLEAN_CLOSES_CTE + ", h AS (" + CLEAN_HEADLINES_SQL + """),
t AS (SELECT ticker FROM clean GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1),
f AS (SELECT ds, lead(y, 5) OVER (ORDER BY ds) - y AS ch FROM clean WHERE ticker = (SELECT ticker FROM t))
SELECT h.news_id, h.txt, CASE WHEN ch > 0 THEN 1 ELSE 0 END AS y_difference
FROM h JOIN f ON f.ds = h.news_date WHERE ch IS NOT NULL""")


LABEL_NEWS_DIRECTION_SQL = _label_direction_sql()

# Expected-result SQL (DuckDB): the direction corpus cut by its seeded split (seed 42).
CORPUS_SPLIT_SQL = ("WITH c AS (" + LABEL_NEWS_DIRECTION_SQL + """),
n AS (SELECT count(*) AS n, floor(count(*) * 0.7::DOUBLE) AS tr FROM c),
r AS (SELECT c.*, row_number() OVER (ORDER BY md5(concat_ws(chr(1), '42', CAST(news_id AS VARCHAR))), news_id) - 1 AS rk FROM c)
SELECT news_id, txt, y_difference,
  CASE WHEN rk < tr THEN 'train' WHEN rk < tr + floor((n - tr) * 2 / 3) THEN 'test' ELSE 'dev' END AS split
FROM r, n""")
