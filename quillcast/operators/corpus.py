"""Labelled corpora: the ``sentence@label`` file and the multi-label emotion set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.columns import count_invalid_labels, encode_sentiment, multi_hot, parse_labels
from quillcast.operators.ordering import bucketed_position, global_position, id_bucket_width, seeded_split

_LAST_SEP = r"(?s)^(.*)@([^@]*)$"


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that hold a separator, split on the last ``@``."""
    kept = lines.filter(~F.col("value").rlike(r"^\s*$") & F.col("value").contains("@"))
    return kept.select("line_no", F.regexp_extract("value", _LAST_SEP, 1).alias("text"),
                       F.regexp_extract("value", _LAST_SEP, 2).alias("raw_label"))


def build_sentiment_corpus(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Id-numbered corpus with integer sentiment and an exact seeded 70/20/10 split."""
    kept = labelled_lines(lines)
    label = F.lower(F.regexp_replace("raw_label", r"^\s+|\s+$", ""))
    corpus = kept.select("line_no", "text", encode_sentiment(label).alias("sentiment_id"))
    lo, hi, n = corpus.agg(F.min("line_no"), F.max("line_no"), F.count(F.lit(1))).first()
    width = id_bucket_width(lo or 0, hi or 0)
    corpus = bucketed_position(corpus, [F.col("line_no")], [F.floor((F.col("line_no") - F.lit(lo or 0)) / width)], "_pos") \
        .withColumn("text_id", F.concat(F.lit("T"), F.col("_pos").cast("string"))).drop("_pos")
    return seeded_split(corpus, ["text_id"], seed, n=n).select("text", "sentiment_id", "text_id", "split")


def distinct_labels(lines: DataFrame) -> DataFrame:
    """Raw label texts after the last separator, exactly as stored, with their counts."""
    return (lines.filter(F.col("value").contains("@"))
            .select(F.regexp_extract("value", _LAST_SEP, 2).alias("raw_label"))
            .groupBy("raw_label").agg(F.count(F.lit(1)).alias("n")))


def sentiment_class_counts(corpus: DataFrame) -> DataFrame:
    """Rows per (split, sentiment) plus the overall counts under split ``all``."""
    per = corpus.groupBy("split", "sentiment_id").agg(F.count(F.lit(1)).alias("n"))
    tot = corpus.groupBy("sentiment_id").agg(F.count(F.lit(1)).alias("n")).select(F.lit("all").alias("split"), "sentiment_id", "n")
    return per.unionByName(tot)


def read_categories(label_sets: DataFrame, label_set: str = "emotion") -> DataFrame:
    """Categories of one label set with their zero-based ids."""
    return label_sets.filter(F.col("label_set") == label_set).select("label_id", "label").distinct()


def category_names(label_sets: DataFrame, label_set: str = "emotion") -> list[str]:
    """Category names in id order; a label set is a fixed list that does not grow with the data."""
    rows = read_categories(label_sets, label_set).orderBy("label_id").collect()
    if [r.label_id for r in rows] != list(range(len(rows))):
        raise ValueError(f"label set {label_set!r} ids are not 0..n-1")
    return [r.label for r in rows]


def with_row_position(corpus: DataFrame, out: str = "r") -> DataFrame:
    """Position of each row by ``text_id`` then ``text`` (text ids may repeat)."""
    return global_position(corpus, [F.col("text_id"), F.col("text")], out)


def parse_corpus_labels(corpus: DataFrame, n_categories: int = 28) -> DataFrame:
    """Parsed label ids per row (empty items skipped) and the count of invalid items."""
    return with_row_position(corpus).select(
        "text_id", "r", F.filter(parse_labels("labels"), lambda x: x.isNotNull()).alias("labels"),
        count_invalid_labels("labels", n_categories).alias("n_invalid"))


def convert_emotion_corpus(corpus: DataFrame, categories: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with label ids and a 0/1 target per category, quarantined rows with bad ids)."""
    bad = count_invalid_labels("labels", len(categories)) > 0
    valid = corpus.filter(~bad).select("text_id", "split", "text", parse_labels("labels").alias("labels"))
    valid = valid.withColumn("targets", multi_hot("labels", categories))
    return valid, corpus.filter(bad)


# Expected-result SQL (DuckDB) for the corpus jobs with exactly stated results.
DISTINCT_LABELS_SQL = r"""
SELECT regexp_extract(value, '@([^@]*)$', 1) AS raw_label, count(*) AS n
FROM phrase_lines WHERE contains(value, '@') GROUP BY 1
"""

READ_CATEGORIES_SQL = "SELECT DISTINCT label_id, label FROM label_sets WHERE label_set = 'emotion'"

CORPUS_LABEL_PARSE_SQL = r"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY text_id, text) - 1 AS r,
  list_filter(string_split(labels, ','), lambda x: x <> '') AS items FROM emotion_corpus)
SELECT text_id, r, list_filter(list_transform(items, lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL) AS labels,
  CAST(len(list_filter(items, lambda x: coalesce(NOT (TRY_CAST(x AS INTEGER) BETWEEN 0 AND 27), true))) AS INTEGER) AS n_invalid
FROM p
"""

SENTIMENT_TOTALS_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(regexp_extract(value, '@([^@]*)$', 1), '^\s+|\s+$', '', 'g')) AS label
           FROM phrase_lines WHERE contains(value, '@') AND NOT regexp_matches(value, '^\s*$'))
SELECT 'all' AS split, CASE label WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS sentiment_id, count(*) AS n
FROM k GROUP BY 2
"""

# Expected-result SQL (DuckDB): the sentiment corpus with its seeded split (seed 42).
SENTIMENT_CORPUS_SQL = r"""
WITH k AS (
  SELECT line_no, regexp_extract(value, '(?s)^(.*)@([^@]*)$', 1) AS text,
         lower(regexp_replace(regexp_extract(value, '(?s)^(.*)@([^@]*)$', 2), '^\s+|\s+$', '', 'g')) AS label
  FROM phrase_lines WHERE contains(value, '@') AND NOT regexp_matches(value, '^\s*$')
), ids AS (
  SELECT text, CASE label WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS sentiment_id,
         'T' || CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS text_id FROM k
), n AS (SELECT count(*) AS n, floor(count(*) * 0.7::DOUBLE) AS tr FROM ids),
r AS (SELECT ids.*, row_number() OVER (ORDER BY md5(concat_ws(chr(1), '42', text_id)), text_id) - 1 AS rk FROM ids)
SELECT text, sentiment_id, text_id,
  CASE WHEN rk < tr THEN 'train' WHEN rk < tr + floor((n - tr) * 2 / 3) THEN 'test' ELSE 'dev' END AS split
FROM r, n
"""

SENTIMENT_CLASS_COUNTS_SQL = ("WITH c AS (" + SENTIMENT_CORPUS_SQL + """)
SELECT split, sentiment_id, count(*) AS n FROM c GROUP BY split, sentiment_id
UNION ALL SELECT 'all', sentiment_id, count(*) FROM c GROUP BY sentiment_id""")
