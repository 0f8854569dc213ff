"""Per-card state that stands in for a card's history when its next transaction is scored.

The window features of a new transaction depend on the card's totals and on its rows of the last seven days only. The
state keeps just that, so a scoring service computes the features from one row per card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import scalars
from fraudlens.operators.features import DAY, HOUR, WEEK

STATE_COLUMNS = ["cc_num", "last_trans_ts", "n_tx", "n_amt", "avg_amt", "recent", "categories"]


def card_states(transactions: DataFrame) -> DataFrame:
    """One row per card: totals, rows per category, and the rows of the seven days up to its last transaction.

    Totals come from counts per card and category, so a card with a large share of all rows is added up in every task. Only
    rows of a card's last week are ever gathered. Exact copies of a row count as rows; rows without a card number form a
    card of their own.
    """
    rows = transactions.select("cc_num", "trans_num", "category", "amt", "merchant", scalars.trans_ts().alias("trans_ts"))
    per_category = rows.groupBy("cc_num", "category").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count("amt").alias("n_amt"), F.sum("amt").alias("sum_amt"),
        F.max("trans_ts").alias("last"))
    totals = per_category.groupBy("cc_num").agg(
        F.max("last").alias("last_trans_ts"), F.sum("n_tx").alias("n_tx"), F.sum("n_amt").alias("n_amt"),
        F.try_divide(F.sum("sum_amt"), F.sum("n_amt")).alias("avg_amt"),
        F.sort_array(F.collect_list(F.struct("category", "n_tx"))).alias("categories"))
    last = rows.groupBy(F.col("cc_num").alias("card")).agg(F.max("trans_ts").alias("last"))
    in_last_week = F.col("trans_ts") >= F.col("last") - F.expr(f"INTERVAL {WEEK} SECONDS")
    recent = rows.join(last, F.col("cc_num").eqNullSafe(F.col("card"))).where(in_last_week).groupBy("card").agg(
        F.sort_array(F.collect_list(F.struct("trans_ts", "trans_num", "amt", "merchant"))).alias("ordered"))
    states = totals.join(recent, F.col("cc_num").eqNullSafe(F.col("card")), "left")
    shown = F.transform("ordered", lambda r: F.struct(r["trans_ts"].alias("trans_ts"), r["amt"].alias("amt"),
                                                      r["merchant"].alias("merchant")))
    return states.withColumn("recent", F.coalesce(shown, F.array())).select(*STATE_COLUMNS)


def _mean(amounts: Column) -> Column:
    """The mean of the non-NULL amounts, NULL without any."""
    known = F.filter(amounts, lambda a: a.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, a: total + a), F.size(known))


def next_transaction_features(states: DataFrame, transactions: DataFrame) -> DataFrame:
    """The window features of transactions that follow their card's state, as a feature build over the history gives them.

    Takes one transaction per card, later than the state's last. A card without a state has no history. Only the state
    and the transaction are read; the transaction's columns are returned with the features.
    """
    known = states.select(F.col("cc_num").alias("card"), *STATE_COLUMNS[1:])
    rows = transactions.withColumn("trans_ts", scalars.trans_ts()) \
        .join(known, F.col("cc_num").eqNullSafe(F.col("card")), "left").withColumn("recent", F.coalesce("recent", F.array()))

    def within(span: int) -> Column:
        return F.filter("recent", lambda r: r["trans_ts"] >= F.col("trans_ts") - F.expr(f"INTERVAL {span} SECONDS"))

    def with_own(past: Column) -> Column:
        return F.concat(F.transform(past, lambda r: r["amt"]), F.array("amt"))

    same_category = F.filter("categories", lambda c: c["category"].eqNullSafe(F.col("category")))
    same_merchant = F.filter(within(HOUR), lambda r: r["merchant"].eqNullSafe(F.col("merchant")))
    features = {
        "time_since_last_tx_sec": scalars.epoch_seconds("trans_ts") - scalars.epoch_seconds("last_trans_ts"),
        "tx_in_last_24h": F.size(within(DAY)).cast("long") + 1,
        "tx_in_last_7d": F.size(within(WEEK)).cast("long") + 1,
        "avg_amt_in_last_24h": _mean(with_own(within(DAY))),
        "avg_amt_in_last_7d": _mean(with_own(within(WEEK))),
        "avg_amt_historical": F.col("avg_amt"),
        "category_tx_count": F.coalesce(F.get(same_category, F.lit(0))["n_tx"], F.lit(0).cast("long")),
        "tx_with_same_merch_in_last_1h": F.size(same_merchant).cast("long") + 1,
    }
    out = rows.withColumns(features).withColumns({
        "ratio_to_avg_amt_in_last_7d": F.try_divide("amt", "avg_amt_in_last_7d"),
        "ratio_to_avg_amt_in_last_24h": F.try_divide("amt", "avg_amt_in_last_24h"),
        "amt_ratio_to_avg": F.try_divide("amt", "avg_amt_historical"),
    })
    return out.drop("card", *STATE_COLUMNS[1:])
