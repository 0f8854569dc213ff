"""Shared fixtures: one local session, the test data folder and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from fraudlens.session import build_session

TABLES = ("card_transactions", "landing_lines", "holdout_scores", "feature_batches", "score_batches")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fraudlens-tests", shuffle_partitions=8,
                            extra={"spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_query(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):+.6e}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{v:+022d}" if isinstance(v, int) else str(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[list]:
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        rows.append([_norm(v) for v in rec])
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
                     ordered: bool = False) -> None:
    """Both frames hold the same multiset of rows (or the same sequence when ``ordered``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        a_rows = [[_norm(v) for v in r] for r in actual.itertuples(index=False, name=None)]
        e_rows = [[_norm(v) for v in r] for r in expected.itertuples(index=False, name=None)]
    else:
        a_rows = rows_of(actual, columns)
        e_rows = rows_of(expected, columns)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        for col, x, y in zip(columns, a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, col, x, y, a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (i, col, x, y, a, e)
            else:
                assert x == y, (i, col, x, y, a, e)
