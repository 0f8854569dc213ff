"""Splitting hot cards into time slices gives exactly the per-card window results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from fraudlens.operators import features as feat
from fraudlens.sources.tables import read_transactions


@pytest.mark.parametrize("folder,threshold,slice_days", [("sf0.01", 50, 7), ("sf0.01", 1000, 30), ("odd", 20, 9)])
def test_sliced_cards_match_plain_windows(spark, folder, threshold, slice_days):
    tx = read_transactions(spark, os.path.join(data_root(), folder))
    assert not feat.hot_cards(feat.with_event_time(tx), threshold).isEmpty()
    plain = feat.build_features(tx, hot_card_rows=None).toPandas()
    sliced = feat.build_features(tx, hot_card_rows=threshold, slice_seconds=slice_days * feat.DAY).toPandas()
    assert_same_rows(sliced, plain, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("folder,threshold", [("sf0.01", 50), ("odd", 5)])
@pytest.mark.parametrize("job", [feat.card_history_deviation, feat.tx_in_last_span])
def test_narrow_card_windows_match_when_sliced(spark, job, folder, threshold):
    tx = read_transactions(spark, os.path.join(data_root(), folder))
    plain = job(tx, hot_card_rows=None).toPandas()
    sliced = job(tx, hot_card_rows=threshold, slice_seconds=7 * feat.DAY).toPandas()
    assert_same_rows(sliced, plain, rel=1e-9, abs_tol=1e-7)


def test_rows_without_a_card_number_can_be_sliced(spark, sf0001):
    tx = read_transactions(spark, sf0001).withColumn("cc_num", F.lit(None).cast("long"))
    assert [r[0] for r in feat.hot_cards(tx, 100).collect()] == [None]
    plain = feat.build_features(tx, hot_card_rows=None).toPandas()
    sliced = feat.build_features(tx, hot_card_rows=100).toPandas()
    assert_same_rows(sliced, plain, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("threshold", [None, 100])
def test_columns_of_one_row_can_be_added_after_the_windows(spark, sf0001, monkeypatch, threshold):
    tx, given, row_features = read_transactions(spark, sf0001), [], feat.row_features
    expected = feat.build_features(tx, hot_card_rows=threshold).toPandas()
    monkeypatch.setattr(feat, "row_features", lambda df: given.append(df.columns) or row_features(df))
    built = feat.build_features(tx, hot_card_rows=threshold, keep_all=True).toPandas()
    assert given and all("category_tx_count" in columns for columns in given)
    assert_same_rows(built, expected, rel=1e-9, abs_tol=1e-7)


def test_slices_shorter_than_a_week_are_rejected(spark, sf0001):
    tx = read_transactions(spark, sf0001)
    with pytest.raises(ValueError):
        feat.build_features(tx, hot_card_rows=10, slice_seconds=feat.DAY).count()


def test_trailing_spans_of_a_busy_card_take_one_step_a_row(spark, sf0001):
    """A sliding frame would add up about 20,000 rows for each of the 60,000 here, 1.2 billion steps a feature."""
    n, first = 60_000, read_transactions(spark, sf0001).limit(1)
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(F.col("id") * (21 * feat.DAY / n)))
    busy = first.crossJoin(spark.range(n)).withColumns({
        "trans_num": F.col("id").cast("string"), "trans_date": F.date_format(at, "yyyy-MM-dd"),
        "trans_time": F.date_format(at, "HH:mm:ss"), "amt": F.lit(0.1)})
    built = feat.build_features(busy).where("trans_ts >= '2023-11-23'").agg(
        F.min("tx_in_last_7d"), F.max("tx_in_last_7d"), F.min("avg_amt_in_last_7d"), F.max("avg_amt_in_last_7d")).first()
    assert tuple(built) == (n // 3 + 1, n // 3 + 1, 0.1, 0.1)


def test_restated_hot_cards_match_a_full_build(spark, sf001):
    """A busy card's restatement is split into time slices too, and reads only the totals of the slices before its cutoff."""
    tx = read_transactions(spark, sf001)
    late = F.col("trans_date") >= tx.agg(F.percentile("unix_time", 0.9).alias("t")) \
        .select(F.date_format(F.timestamp_seconds("t"), "yyyy-MM-dd")).first()[0]
    resent = tx.where(late & (F.crc32("trans_num") % 3 == 0))
    history = tx.where(~late | (F.crc32("trans_num") % 3 != 0))
    restated = feat.restate_features(history, resent, hot_card_rows=100, slice_seconds=9 * feat.DAY)
    full = feat.build_features(history.unionByName(resent), hot_card_rows=None)
    merged = feat.merge_restated(feat.build_features(history, hot_card_rows=None), restated, feat.new_row_cutoffs(resent))
    assert_same_rows(merged.toPandas(), full.toPandas(), rel=1e-9, abs_tol=1e-7)


def test_a_hot_card_sorts_each_row_once_a_window(spark, sf0001):
    """Trailing spans need no further copies of the rows: each slice holds its own rows and its week of halo rows."""
    tx = read_transactions(spark, sf0001)
    plan = feat.build_features(tx, hot_card_rows=20)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan
