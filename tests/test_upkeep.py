"""Card states, feature drift and the compaction of streamed feature and score tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from fraudlens.operators import card_state
from fraudlens.operators import features as feat
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.sources.tables import read_table, read_transactions

HISTORY_FEATURES = [
    "time_since_last_tx_sec", "tx_in_last_24h", "tx_in_last_7d", "avg_amt_in_last_24h", "avg_amt_in_last_7d",
    "ratio_to_avg_amt_in_last_7d", "ratio_to_avg_amt_in_last_24h", "avg_amt_historical", "amt_ratio_to_avg",
    "category_tx_count", "tx_with_same_merch_in_last_1h",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_gives_the_features_of_each_cards_last_row(spark, folder):
    built = feat.build_features(read_transactions(spark, os.path.join(data_root(), folder)))
    by_card = Window.partitionBy("cc_num")
    marked = built.withColumn("latest", F.max("trans_ts").over(by_card)) \
        .withColumn("is_last", F.col("trans_ts") == F.col("latest")).withColumn("n_last", F.sum(F.col("is_last").cast("int")).over(by_card))
    marked = marked.where("n_last = 1").cache()
    history, last = marked.where("NOT is_last").select(*TRANSACTION_COLUMNS), marked.where("is_last")
    got = card_state.next_transaction_features(card_state.card_states(history), last.select(*TRANSACTION_COLUMNS))
    assert last.count() > 20
    assert_same_rows(got.select("trans_num", *HISTORY_FEATURES).toPandas(), last.select("trans_num", *HISTORY_FEATURES).toPandas(),
                     rel=1e-9, abs_tol=1e-9)


def logs(spark, folder: str, odd: str) -> tuple:
    """The streamed tables, cut by a hash of their rows into three parts that arrive in turn."""
    tables = [read_table(spark, odd, name) for name in ("feature_batches", "score_batches")]
    parts = [t.withColumn("part", F.abs(F.hash("trans_num", "batch_id")) % 3) for t in tables]
    paths = [f"{folder}/features", f"{folder}/scores"]
    return tables, parts, paths
