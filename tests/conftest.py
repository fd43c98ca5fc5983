import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from quillcast.session import build_session

TABLES = ["fx_quotes", "news_raw", "phrase_lines", "emotion_corpus", "web_pages", "label_sets",
          "macro_indicators", "health_daily", "word_vectors"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("quillcast-tests", master="local[4]", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys (skipped when absent)."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture
def tmp_run():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9):
    """Same columns, same rows in any order, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    cols = list(expected.columns)
    a = _norm(actual).sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    b = _norm(expected).sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {x[~ok][:3]} vs {y[~ok][:3]}"
        else:
            assert a[c].astype(str).tolist() == b[c].astype(str).tolist(), f"column {c} differs"
