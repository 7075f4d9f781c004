import os
import tempfile

import duckdb
import pandas as pd
import pytest

from geopulse.session import create_session

TABLES = ["tweet_docs", "tweet_lines", "watch_areas", "watch_words"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = create_session(
        "geopulse-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize_frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.map(lambda v: None if pd.isna(v) else str(pd.Timestamp(v)))
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _canon(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    return v


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if hasattr(v, "asDict") or hasattr(v, "tolist") or isinstance(v, (list, dict, tuple)):
        return repr(_canon(v))
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6):
    """Compare a Spark result with a pandas frame as multisets of rows."""
    got = _normalize_frame(spark_df.toPandas())
    exp = _normalize_frame(expected)
    exp = exp[list(got.columns)]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="last", key=_sort_key).reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="last", key=_sort_key).reset_index(drop=True)
    for c in keys:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            gv, ev = g.astype(float), e.astype(float)
            both_null = gv.isna() & ev.isna()
            close = (gv - ev).abs() <= float_tol * (1 + ev.abs())
            assert (both_null | close).all(), f"column {c} differs"
        else:
            gl = [None if (x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT) else x for x in g.tolist()]
            el = [None if (x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT) else x for x in e.tolist()]
            mismatches = [(i, a, b) for i, (a, b) in enumerate(zip(gl, el)) if a != b and not (pd.isna(a) and pd.isna(b))]
            assert not mismatches, f"column {c} differs, e.g. {mismatches[:3]}"


def _sort_key(s: pd.Series):
    return s.map(lambda v: (v is None or (isinstance(v, float) and pd.isna(v)), str(v)))
