"""Hand-worked feature values: frame edges, same-second peers, zero means, leap days and time zones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fraudlens.functions import scalars
from fraudlens.operators import features as feat
from fraudlens.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def tx_rows(spark, rows):
    """Transaction rows from (trans_num, cc_num, date, time, category, merchant, amt); other columns filled.

    The cardholder values are made up for the tests.
    """
    full = []
    for trans_num, card, date, time, category, merchant, amt in rows:
        rec = {c: None for c in TRANSACTION_COLUMNS}
        rec.update(ssn="000-00-0001", cc_num=card, lat=40.0, long=-75.0, merch_lat=40.1, merch_long=-75.1,
                   dob="1990-06-15", acct_num=1, profile="p", trans_num=trans_num, trans_date=date, trans_time=time,
                   unix_time=0, category=category, amt=amt, is_fraud=0, merchant=merchant)
        full.append(tuple(rec[c] for c in TRANSACTION_COLUMNS))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


GOLDEN_INPUT = [
    ("t1", 1, "2024-01-07", "00:00:00", "food", "m1", 10.0),
    ("t2", 1, "2024-01-07", "01:00:00", "food", "m1", 30.0),
    ("t3", 1, "2024-01-08", "00:00:00", "gas", "m2", 20.0),
    ("t4", 1, "2024-01-08", "00:00:00", "gas", "m2", 60.0),
    ("t5", 1, "2024-01-14", "00:00:01", "food", "m1", 90.0),
    ("t6", 2, "2024-01-07", "12:00:00", "food", "m1", 0.0),
    ("t7", 2, "2024-01-07", "13:00:01", "food", "m1", 8.0),
]

# trans_num: gap, n24h, n7d, avg24h, avg7d, ratio24h, ratio7d, hist, ratio_hist, category count, merchant hour count
GOLDEN_EXPECTED = {
    "t1": (None, 1, 1, 10, 10, 1, 1, None, None, 0, 1),
    "t2": (3600, 2, 2, 20, 20, 1.5, 1.5, 10, 3, 1, 2),
    "t3": (82800, 4, 4, 30, 30, 2 / 3, 2 / 3, 20, 1, 0, 2),
    "t4": (0, 4, 4, 30, 30, 2, 2, 20, 3, 1, 2),
    "t5": (518401, 1, 4, 90, 50, 1, 1.8, 30, 3, 2, 1),
    "t6": (None, 1, 1, 0, 0, None, None, None, None, 0, 1),
    "t7": (3601, 2, 2, 4, 4, 2, 2, 0, None, 1, 1),
}

GOLDEN_COLUMNS = ["time_since_last_tx_sec", "tx_in_last_24h", "tx_in_last_7d", "avg_amt_in_last_24h",
                  "avg_amt_in_last_7d", "ratio_to_avg_amt_in_last_24h", "ratio_to_avg_amt_in_last_7d",
                  "avg_amt_historical", "amt_ratio_to_avg", "category_tx_count", "tx_with_same_merch_in_last_1h"]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("partitions", [1, 3])
def test_golden_window_features(spark, partitions):
    df = tx_rows(spark, GOLDEN_INPUT).repartition(partitions)
    out = {r["trans_num"]: r for r in feat.build_features(df).collect()}
    for trans_num, expected in GOLDEN_EXPECTED.items():
        got = tuple(out[trans_num][c] for c in GOLDEN_COLUMNS)
        assert all(_close(g, e) for g, e in zip(got, expected)), (trans_num, got, expected)


def test_copies_get_consistent_positions(spark):
    rows = GOLDEN_INPUT + [GOLDEN_INPUT[1]]
    out = feat.build_features(tx_rows(spark, rows)).where(F.col("trans_num") == "t2").collect()
    pairs = sorted((r["time_since_last_tx_sec"], r["category_tx_count"], r["avg_amt_historical"]) for r in out)
    assert pairs == [(0, 2, 20.0), (3600, 1, 10.0)]


def test_age_completed_years(spark):
    df = spark.createDataFrame(
        [("2000-02-29", "2023-02-28", "12:00:00"), ("2000-02-29", "2023-03-01", "00:00:00"),
         ("1990-06-15", "2023-06-14", "23:59:59"), ("1990-06-15", "2023-06-15", "00:00:00"),
         (None, "2023-06-15", "00:00:00")], "dob string, d string, t string")
    out = df.select(scalars.age_at(scalars.trans_ts("d", "t"), "dob").alias("age")).collect()
    assert [r["age"] for r in out] == [22, 23, 32, 33, None]


def test_weekday_and_name(spark):
    df = spark.createDataFrame([("2024-01-07", "10:00:00")], "d string, t string")
    ts = scalars.trans_ts("d", "t")
    row = df.select(scalars.day_of_week(ts).alias("dow"), scalars.day_name(ts).alias("name"),
                    scalars.weekday_index(ts).alias("idx")).first()
    assert (row["dow"], row["name"], row["idx"]) == (0, "Sunday", 7)


def test_distance_clamp_and_null(spark):
    df = spark.createDataFrame([(25.2, -80.0, 25.2, -80.0), (25.2, None, 25.2, -80.0)],
                               "lat double, long double, merch_lat double, merch_long double")
    out = [r["d"] for r in df.select(scalars.distance_km().alias("d")).collect()]
    assert out[0] == 0.0
    assert out[1] is None


def test_gap_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("a", 9, "2024-03-10", "01:30:00", "c", "m", 1.0), ("b", 9, "2024-03-10", "02:30:00", "c", "m", 1.0),
                ("c", 9, "2024-03-10", "03:30:00", "c", "m", 1.0)]
        out = {r["trans_num"]: r["time_since_last_tx_sec"] for r in feat.build_features(tx_rows(spark, rows)).collect()}
        assert out == {"a": None, "b": 3600, "c": 3600}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_single_exchange_and_no_python(spark, sf0001):
    from fraudlens.sources.tables import read_transactions
    plan = feat.build_features(read_transactions(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_longer_span_never_counts_less(spark, sf001):
    from fraudlens.plans import transactions
    df = transactions.tx_in_last_span(spark, sf001)
    assert df.where((F.col("tx_in_last_6h") < F.col("tx_in_last_1h")) | (F.col("tx_in_last_1h") < 1)).count() == 0
