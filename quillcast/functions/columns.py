"""Scalar column functions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are maximal runs of Unicode letters or decimal digits; every other
# non-space character is a token of its own (punctuation, symbols, emoji).
TOKEN_PATTERN = r"(?U)[\p{L}\p{Nd}]+|[^\s\p{L}\p{Nd}]"

# Day-first date token: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"

# Sentiment names in label-id order; any other label is encoded as the last id.
SENTIMENT_NAMES = ["negative", "neutral", "positive"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating NaN as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def clean_text(col: Column | str) -> Column:
    """Delete every newline and tab, inserting nothing (other white space is kept)."""
    return F.translate(_c(col), "\n\t", "")


def first_token(col: Column | str) -> Column:
    """Text before the first white-space character, after stripping leading white space."""
    return F.regexp_extract(_c(col), r"^\s*(\S+)", 1)


def parse_day_first(col: Column | str) -> Column:
    """Read the first token of a date text as day-month-year; NULL when invalid or impossible."""
    tok = first_token(col)
    valid = tok.rlike(DAY_FIRST_PATTERN)
    day = F.regexp_extract(tok, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(tok, DAY_FIRST_PATTERN, 2)
    year = F.regexp_extract(tok, DAY_FIRST_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(valid, F.try_to_date(iso, "yyyy-MM-dd"))


def iso_date(col: Column | str) -> Column:
    """Parse an ISO ``yyyy-MM-dd`` text; NULL when it does not parse."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def horizon_days(ds: Column | str, cutoff: Column | str) -> Column:
    """Whole calendar days from the cutoff to ``ds``."""
    return F.datediff(_c(ds), _c(cutoff))


def is_weekend(col: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday and 7 for Saturday)."""
    return F.dayofweek(_c(col)).isin(1, 7)


def normalize_ticker(col: Column | str) -> Column:
    """Trim white space, upper-case, and append ``=X`` when missing."""
    t = F.upper(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))
    return F.when(t.endswith("=X"), t).otherwise(F.concat(t, F.lit("=X")))


def ticker_name(col: Column | str) -> Column:
    """``EURUSD=X`` becomes ``eurusd_close``."""
    return F.concat(F.lower(F.substring_index(_c(col), "=", 1)), F.lit("_close"))


def encode_sentiment(col: Column | str) -> Column:
    """negative is 0, neutral is 1, anything else (unknown labels and NULL too) is 2."""
    c = _c(col)
    return (F.when(c == "negative", 0).when(c == "neutral", 1).otherwise(2)).cast("int")


def direction(delta: Column | str) -> Column:
    """1 when strictly positive; zero and missing give 0."""
    return F.when(_c(delta) > 0, 1).otherwise(0).cast("int")


def label_items(col: Column | str) -> Column:
    """Comma-separated items with empty items skipped (order and repeats kept)."""
    return F.filter(F.split(_c(col), ","), lambda x: x != "")


def parse_labels(col: Column | str) -> Column:
    """``"7,13"`` becomes ``[7, 13]``; the empty string gives ``[]``; bad items become NULL."""
    return F.transform(label_items(col), lambda x: x.try_cast("int"))


def count_invalid_labels(col: Column | str, n_categories: int) -> Column:
    """Items that are not integers or lie outside ``0 .. n_categories - 1``."""
    items = label_items(col)
    return F.size(F.filter(items, lambda x: F.coalesce(~x.try_cast("int").between(0, n_categories - 1), F.lit(True))))


def multi_hot(labels: Column | str, categories: list[str]) -> Column:
    """Map every category name to 1.0 when its id occurs in ``labels``, else 0.0."""
    lab = _c(labels)
    names = F.array(*[F.lit(c) for c in categories])
    flags = F.array(*[F.when(F.array_contains(lab, i), 1.0).otherwise(0.0) for i in range(len(categories))])
    return F.map_from_arrays(names, flags)


def top_label(scores: Column | str) -> Column:
    """1-based position of the highest score; the earliest position wins a tie."""
    s = _c(scores)
    return F.array_position(s, F.array_max(s)).cast("int")


def tokenize(col: Column | str) -> Column:
    """Words (letter/digit runs) and single other non-space characters, in text order."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def token_shape(col: Column | str) -> Column:
    """Upper-case letters become X, lower-case x, digits d, others kept; runs cut to four."""
    c = _c(col)
    mapped = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, r"\p{Lu}", "X"), r"\p{Ll}", "x"), r"\p{Nd}", "d")
    return F.regexp_replace(mapped, r"(.)\1{4,}", "$1$1$1$1")


def token_suffix(col: Column | str, n: int = 3) -> Column:
    """Last ``n`` characters (the whole token when shorter)."""
    c = _c(col)
    return F.when(F.length(c) <= n, c).otherwise(F.substring(c, -n, n))
