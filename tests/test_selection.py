"""Ranks found by counting equal those of a sorted list, whatever the ties and the distribution."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fraudlens.functions import scalars
from fraudlens.operators import profiling, selection, splits
from fraudlens.operators.selection import first_rows_by, values_at_ranks
from fraudlens.sources.tables import read_transactions


def samples() -> dict[str, list[float]]:
    rng = random.Random(5)
    return {
        "spread": [10.0 ** rng.uniform(-9, 300) for _ in range(4000)],
        "tied": [float(min(rng.randrange(40), 7)) for _ in range(3000)],
        "two": [0.0] * 1500 + [1.0] * 1500,
        "between": [0.0] * 2000 + [rng.random() for _ in range(300)] + [1.0] * 2000,
        "one": [-2.5],
        "same": [3.0] * 500,
        "signs": [rng.gauss(0, 1) for _ in range(2500)] + [-1e18, 1e18],
    }


@pytest.mark.parametrize("few", [3, selection.FEW])
def test_values_at_ranks(spark, monkeypatch, few):
    monkeypatch.setattr(selection, "FEW", few)
    groups = samples()
    rows = [(g, v) for g, values in groups.items() for v in values]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    wanted = lambda n: sorted({0, n // 4, n // 2, (n * 3) // 4, n - 1})
    found, sizes = values_at_ranks(df, ["g"], wanted)
    assert sizes == {(g,): len(v) for g, v in groups.items()}
    assert len(found) == sum(len(wanted(len(v))) for v in groups.values())
    for f in found:
        ordered = sorted(groups[f.group[0]])
        assert f.value == ordered[f.rank]
        assert (f.below, f.equal) == (ordered.index(f.value), ordered.count(f.value))


def test_exact_quantiles_interpolate(spark):
    groups = samples()
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, value double")
    for row in profiling.exact_quantiles(df, ["g"]).collect():
        expected = np.quantile(groups[row["g"]], profiling.QUARTILES)
        assert np.allclose([row["q_0"], row["q_1"], row["q_2"]], expected, rtol=1e-9)
    assert profiling.exact_quantiles(df.limit(0), ["g"]).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 17, 60, 119, 120, 500])
def test_first_rows_with_ties_and_nulls(spark, n):
    rows = [(None if i % 12 == 0 else i % 7, i) for i in range(120)]
    df = spark.createDataFrame(rows, "k long, tie long").repartition(4)
    got = sorted(first_rows_by(df, F.col("k"), ["tie"], n).collect(), key=lambda r: r["tie"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:n]
    assert [tuple(r) for r in got] == sorted(ordered, key=lambda r: r[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_without_positions_equals_the_numbered_one(spark, folder):
    tx = read_transactions(spark, os.path.join(data_root(), folder)).select("trans_num", "trans_date", "trans_time")
    numbered, _, _ = splits.time_ordered_split(splits.with_row_pos(tx), 0.8)
    count = lambda df: {(r["trans_num"], r["split"]): r["count"] for r in df.groupBy("trans_num", "split").count().collect()}
    assert count(splits.with_split(tx, 0.8)) == count(numbered)


def test_wanted_rows_are_found_without_sorting_the_table(spark, sf0001):
    tx = read_transactions(spark, sf0001)
    first = first_rows_by(tx, scalars.epoch_seconds(scalars.trans_ts()), ["trans_num"], 50)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "rangepartitioning" not in plan
    assert first.count() == 50
