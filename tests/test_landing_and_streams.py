"""Landing drops, idempotent stores, refresh and streaming jobs against batch results."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from fraudlens.plans import  transactions
from fraudlens.schema import FEATURE_TABLE_COLUMNS, TRANSACTION_COLUMNS
from fraudlens.sources.store import StoredTable
from fraudlens.sources.tables import read_transactions

HEADER = "|".join(TRANSACTION_COLUMNS)
# Made-up cardholder and transaction values for the test drop.
GOOD = ("001-00-0001|4000000000000001|Ann|Bee|F|1 Main St|Town|NY|10001|40.0|-75.0|1000|Clerk|1990-01-01|"
        "100000000001|mid_f_town|{tn}|2023-12-01|10:00:00|1701424800|groceries_store|{amt}|0|Shop A|40.1|-75.1")


def drop(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


def test_append_is_idempotent_per_batch(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    table = StoredTable(spark, root)
    df = spark.range(5)
    assert table.append(df, "b1") is True
    assert table.append(df, "b1") is False
    assert table.read().count() == 5
    table.replace(spark.range(3))
    assert table.read().count() == 3
    assert table.append(df, "b1") is False


def _split_into_files(df, folder, pieces, seed):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // pieces + 1)
    paths = []
    for i in range(0, len(rows), size):
        path = os.path.join(folder, f"part-{i:06d}")
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).write.parquet(path)
        paths.append(path)
    return paths


def test_large_files_are_read_in_blocks_with_right_line_numbers(spark):
    from fraudlens.sources.csv_files import folder_lines
    folder = os.path.join(tempfile.mkdtemp(prefix="large-drop-"), "drop")
    os.makedirs(folder)
    rng, expected = random.Random(4), {}
    for name, n in (("a.csv", 9000), ("b.csv", 1), ("c.csv", 4000), ("d.csv", 0)):
        lines = ["é" * rng.randrange(60) + ("\r" if i % 3 else "") for i in range(n)]
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n" * (name != "c.csv" and n > 0))
        expected |= {(f"drop/{name}", i): line for i, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = folder_lines(spark, folder).withColumn("task", F.spark_partition_id()).collect()
        assert spark.read.text(f"{folder}/a.csv").rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r["file_name"], r["line_no"]): r["line"] for r in rows}
    if expected["drop/c.csv", 4000] == "":  # without a final line feed an empty last line is none
        del expected["drop/c.csv", 4000]
    assert got == expected and len(rows) == len(expected)


def test_narrow_integers_applies_widths(spark):
    from fraudlens.operators.prepare import narrow_integers
    from fraudlens.operators.profiling import narrow_integer_columns
    df = spark.createDataFrame([(127, 128, 32768, 2 ** 31, None), (0, 0, 0, 0, 1)],
                               "a long, b long, c long, d long, e long")
    widths = narrow_integer_columns(df, df.columns)
    assert {r["column_name"]: r["width"] for r in widths.collect()} == {"a": 8, "b": 16, "c": 32, "d": 64, "e": 64}
    out = narrow_integers(df, widths)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["tinyint", "smallint", "int", "bigint", "bigint"]


def _file(name, *ids, amt="1"):
    return [(name, 1, HEADER), *((name, i, GOOD.format(tn=t, amt=amt)) for i, t in enumerate(ids, start=2))]


def test_build_report_counts_missing_values(spark, odd):
    report = {r["column_name"]: r for r in transactions.feature_build_report(spark, odd).collect()}
    source = read_transactions(spark, odd)
    assert [r["column_name"] for r in sorted(report.values(), key=lambda r: r["position"])] == FEATURE_TABLE_COLUMNS
    assert {(r["n_rows"], r["n_source_rows"]) for r in report.values()} == {(source.count(),) * 2}
    nulls = source.agg(*(F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in TRANSACTION_COLUMNS)).first()
    assert all(report[c]["n_null"] == nulls[c] for c in TRANSACTION_COLUMNS)
