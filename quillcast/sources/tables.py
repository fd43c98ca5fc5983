"""Explicit schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps a job's types
stable when a vendor file changes, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, DT, TS, L, I = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "fx_quotes": _schema(("ticker", S), ("date", DT), ("open", D), ("high", D), ("low", D),
                         ("close", D), ("ingested_at", TS)),
    "news_raw": _schema(("news_id", L), ("txt", S), ("url", S), ("date", S), ("site", S),
                        ("scraped_at", TS)),
    "phrase_lines": _schema(("line_no", L), ("value", S)),
    "emotion_corpus": _schema(("text", S), ("labels", S), ("text_id", S), ("split", S)),
    "web_pages": _schema(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS)),
    "label_sets": _schema(("label_set", S), ("label_id", I), ("label", S)),
    "macro_indicators": _schema(("obs_date", DT), ("cpi_index", D), ("gdp_level", D),
                                ("breakeven_rate", D)),
    "health_daily": _schema(("iso_code", S), ("continent", S), ("location", S), ("date", DT),
                            ("new_cases", D), ("total_vaccinations_per_hundred", D)),
    "word_vectors": _schema(("token", S), ("vector", T.ArrayType(T.FloatType(), True))),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
