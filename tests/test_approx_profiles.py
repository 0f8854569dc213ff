"""Approximate quartiles: each is a data value whose rank lies within 0.001·count of the exact position."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fraudlens.plans import transactions
from fraudlens.sources.tables import read_transactions


def _rank_ok(values: np.ndarray, got: float, q: float, tolerance: float = 0.001) -> bool:
    ordered = np.sort(values)
    n = len(ordered)
    target = (n - 1) * q
    hits = np.flatnonzero(ordered == got)
    if len(hits) == 0:
        return False
    return abs(hits[0] - target) <= tolerance * n + 1 or abs(hits[-1] - target) <= tolerance * n + 1 \
        or hits[0] <= target <= hits[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_numeric_approx_rank_error(spark, folder):
    import os
    from conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    tx = read_transactions(spark, data_dir).toPandas()
    exact = {r["column_name"]: r for r in transactions.describe_numeric(spark, data_dir).collect()}
    for row in transactions.describe_numeric_approx(spark, data_dir).collect():
        values = tx[row["column_name"]].dropna().to_numpy(dtype=np.float64)
        assert row["count"] == len(values)
        assert row["min"] == values.min() and row["max"] == values.max()
        assert math.isclose(row["mean"], exact[row["column_name"]]["mean"], rel_tol=1e-9)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, row[name], q), (row["column_name"], name, row[name])


def test_describe_by_label_approx_rank_error(spark, sf001):
    tx = read_transactions(spark, sf001).toPandas()
    for row in transactions.describe_by_label_approx(spark, sf001).collect():
        values = tx.loc[tx["is_fraud"] == row["is_fraud"], "amt"].dropna().to_numpy(dtype=np.float64)
        assert row["count"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, row[name], q)


def test_box_stats_approx_whiskers_follow_returned_quartiles(spark, sf001):
    rows = transactions.box_stats_by_label_approx(spark, sf001).collect()
    exact = {(r["column_name"], r["is_fraud"]): r for r in transactions.box_stats_by_label(spark, sf001).collect()}
    assert set(exact) == {(r["column_name"], r["is_fraud"]) for r in rows}
    values = transactions._box_values(spark, sf001).toPandas()
    for row in rows:
        v = values[(values.column_name == row["column_name"]) & (values.is_fraud == row["is_fraud"])]["value"]
        v = v.to_numpy(dtype=np.float64)
        assert row["n"] == len(v) == exact[(row["column_name"], row["is_fraud"])]["n"]
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(v, row[name], q)
        iqr = row["q3"] - row["q1"]
        inside = v[(v >= row["q1"] - 1.5 * iqr) & (v <= row["q3"] + 1.5 * iqr)]
        assert row["lower_whisker"] == inside.min() and row["upper_whisker"] == inside.max()
        assert row["n_outliers"] == len(v) - len(inside)
