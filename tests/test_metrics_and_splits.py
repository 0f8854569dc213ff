"""Ranking metrics, ordering and splits on small hand-built inputs, plus brute-force comparisons."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from fraudlens.operators import splits
from fraudlens.operators.ordering import global_row_number, global_running_sums, rank_within_groups

SCORES = [.9, .8, .8, .7, .6, .5, .4, .3, .2, .1]
LABELS = [1, 0, 1, 0, 1, 0, 0, 0, 0, 0]


def scored(spark, group="m"):
    rows = [(group, f"id{i:02d}", s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "model string, trans_num string, score double, is_fraud long")


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_global_row_number_with_hot_key(spark, partitions):
    rows = [(5, "same")] * 500 + [(i % 7, f"k{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "t long, k string").repartition(3)
    out = global_row_number(df, ["t", "k"], "pos", partitions).collect()
    positions = sorted(r["pos"] for r in out)
    assert positions == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r["pos"])
    keys = [(r["t"], r["k"]) for r in ordered]
    assert keys == sorted(keys)


def test_rank_within_groups_and_running_sums(spark):
    rows = [("g1", i, 1) for i in range(50)] + [("g2", i, 2) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, v long, w long")
    ranked = rank_within_groups(df, ["g"], [F.col("v").desc()], "rank").collect()
    for r in ranked:
        size = 50 if r["g"] == "g1" else 30
        assert r["rank"] == size - r["v"]
    sums = global_running_sums(df, ["g", "v"], {"cw": "w"}).collect()
    by_key = {(r["g"], r["v"]): r["cw"] for r in sums}
    assert by_key[("g1", 49)] == 50
    assert by_key[("g2", 29)] == 50 + 60
    grouped = global_running_sums(df.repartition(5), ["v"], {"cw": "w"}, groups=["g"], num_partitions=7).collect()
    by_key = {(r["g"], r["v"]): r["cw"] for r in grouped}
    assert all(by_key[("g1", v)] == v + 1 for v in range(50))
    assert all(by_key[("g2", v)] == 2 * (v + 1) for v in range(30))


def test_split_and_chunk_sizes(spark):
    rows = [("2024-01-01", f"00:00:{i:02d}", f"t{i:02d}", 1 if i == 9 else 0) for i in range(11)]
    df = spark.createDataFrame(rows, "trans_date string, trans_time string, trans_num string, is_fraud long")
    ranked = splits.with_row_pos(df)
    split_rows, n, n_train = splits.time_ordered_split(ranked, 0.8)
    assert (n, n_train) == (11, 8)
    chunks = {(r["split"], r["chunk_id"]): r["n_rows"] for r in splits.time_chunks(split_rows, n_train, 3).collect()}
    assert chunks == {("train", 0): 3, ("train", 1): 3, ("train", 2): 2, ("holdout", 0): 3}


@pytest.mark.parametrize("neg,pos,weight", [(8, 2, 4.0), (8, 0, 1.0), (0, 2, 0.0)])
def test_class_weight(spark, neg, pos, weight):
    rows = [(i, "train", 0) for i in range(neg)] + [(neg + i, "train", 1) for i in range(pos)] + [(99, "holdout", 1)]
    df = spark.createDataFrame(rows, "row_pos long, split string, is_fraud long")
    row = splits.class_weight_row(df).first()
    assert (row["n_negative"], row["n_positive"], row["weight"]) == (neg, pos, weight)


def test_exact_sample_size_and_repeatability(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "row_pos").withColumn("trans_num", F.col("row_pos").cast("string"))
    a = sorted(r["row_pos"] for r in splits.exact_sample(df, 100, 5).collect())
    b = sorted(r["row_pos"] for r in splits.exact_sample(df.repartition(7), 100, 5).collect())
    c = sorted(r["row_pos"] for r in splits.exact_sample(df, 100, 6).collect())
    assert len(a) == 100 and len(set(a)) == 100
    assert a == b
    assert a != c
    assert splits.exact_sample(df, 5000, 5).count() == 1000


def test_row_numbers_hold_over_thousands_of_partitions(spark):
    from fraudlens.operators.ordering import global_row_number
    ranked = global_row_number(spark.range(0, 6000).withColumn("k", F.hash("id")), ["k"], num_partitions=2000)
    rows = sorted((r["row_pos"], r["k"]) for r in ranked.collect())
    assert [p for p, _ in rows] == list(range(1, 6001))
    assert [k for _, k in rows] == sorted(k for _, k in rows)
