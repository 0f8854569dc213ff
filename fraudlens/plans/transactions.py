"""Jobs over the transaction table: typing, features, splits, samples and profiles.

Every job takes a session and the folder holding the tables, reads what it
needs and returns a DataFrame. Jobs that store results also take the folder to
store into; when it is omitted they use a fresh folder of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import scalars
from fraudlens.operators import features as feat
from fraudlens.operators import profiling as prof
from fraudlens.operators import splits
from fraudlens.schema import INTEGER_COLUMNS, LABEL, MODEL_FEATURES, TRANSACTION_COLUMNS
from fraudlens.session import materialize, warehouse_dir
from fraudlens.sources.store import StoredTable
from fraudlens.sources.tables import read_transactions

DESCRIBED_COLUMNS: tuple[str, ...] = ("amt", "lat", "long", "merch_lat", "merch_long")
BOX_COLUMNS: tuple[str, ...] = ("amt", "distance_from_home_km", "age_at_tx")
DENSITY_COLUMNS: tuple[str, ...] = ("log_amt_ratio", "log_time_since_last", "tx_in_last_24h", "category_tx_count")


# ---------------------------------------------------------------- typing and features

def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time text become one ``trans_ts``; ``dob`` becomes a date; the label stays an integer."""
    tx = read_transactions(spark, data_dir)
    kept = [c for c in TRANSACTION_COLUMNS if c not in ("trans_date", "trans_time")]
    typed = tx.withColumn("trans_ts", scalars.trans_ts()).withColumn("dob", scalars.birth_date("dob"))
    return typed.select(*kept, "trans_ts")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42-column feature table over the stored transactions (not written)."""
    return feat.build_features(read_transactions(spark, data_dir))


def build_feature_transactions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the feature table, store it as a new snapshot with a report on it, and return the stored rows.

    The previous snapshot stays current until the new one is fully committed.
    """
    root = store_root or f"{warehouse_dir(spark)}/feature_transactions"
    table = StoredTable(spark, root)
    table.replace(feat.build_features(read_transactions(spark, data_dir), keep_all=True))
    build_report(spark, root).replace(prof.missing_values(table.read(), read_transactions(spark, data_dir).count()))
    return table.read()


def build_report(spark: SparkSession, root: str) -> StoredTable:
    """The stored report on the last build of the feature table in ``root``."""
    return StoredTable(spark, f"{root}_report")


def feature_build_report(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build and store the feature table; per column its missing values, with stored and source row counts."""
    root = store_root or f"{warehouse_dir(spark)}/feature_transactions"
    build_feature_transactions(spark, data_dir, root)
    return build_report(spark, root).read()


def card_history_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: gap to the card's previous transaction, 24-hour count, amount against earlier mean."""
    return feat.card_history_deviation(read_transactions(spark, data_dir))


def tx_in_last_span(spark: SparkSession, data_dir: str, spans: Sequence[int] = (21600, 3600)) -> DataFrame:
    """Trailing per-card counts over the given spans in seconds (default six hours and one hour)."""
    return feat.tx_in_last_span(read_transactions(spark, data_dir), spans)


def log_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + x)`` of the amount-to-history ratio and of the time gap."""
    return feat.log_scaled_features(feature_table(spark, data_dir))


def feature_array(features: DataFrame) -> DataFrame:
    """Model input: ``trans_num``, ``trans_ts``, ``label`` and the 19 zero-filled features as an array."""
    return features.select(
        "trans_num", "trans_ts", F.col(LABEL).alias("label"),
        F.array(*[scalars.zero_filled(c) for c in MODEL_FEATURES]).alias("features"),
    )


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 configured features in fixed order, NULL and NaN as 0, with the fraud label."""
    return feature_array(feature_table(spark, data_dir))


# ---------------------------------------------------------------- ordering and splits

def ranked_transactions(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All transaction rows with ``trans_ts`` and their global ``row_pos``.

    ``columns`` narrows the rows before the sort, so the checkpointed ranking
    carries only what the job needs (the scan reads only those columns).
    """
    tx = read_transactions(spark, data_dir)
    if columns is not None:
        needed = list(dict.fromkeys(["trans_num", "trans_date", "trans_time", *columns]))
        tx = tx.select(*needed)
    return splits.with_row_pos(tx)


def first_rows_by_time(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """The earliest ``n`` rows in (trans_ts, trans_num) order, with their position."""
    first = splits.first_rows(read_transactions(spark, data_dir), n)
    return splits.with_row_pos(first).select(*TRANSACTION_COLUMNS, "row_pos")


def time_ordered_split(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Each row's position and split: the earliest ``floor(N·ratio)`` rows train, the rest holdout."""
    split_rows, _, _ = splits.time_ordered_split(ranked_transactions(spark, data_dir, []), ratio)
    return split_rows.select("trans_num", "trans_ts", "row_pos", "split")


def early_stopping_sample(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` rows of the whole table in time order, used to stop training early."""
    labels = read_transactions(spark, data_dir).select("trans_num", "trans_date", "trans_time", "is_fraud")
    return splits.with_row_pos(splits.first_rows(labels, n)).select("row_pos", "trans_num", "is_fraud")


def time_chunks(spark: SparkSession, data_dir: str, size: int = 5000, ratio: float = 0.8) -> DataFrame:
    """Consecutive fixed-size chunks of the train split and of the holdout."""
    split_rows, _, n_train = splits.time_ordered_split(ranked_transactions(spark, data_dir, ["is_fraud"]), ratio)
    return splits.time_chunks(split_rows, n_train, size)


def train_sample(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 87,
                 ratio: float = 0.8) -> DataFrame:
    """Exactly ``min(n, train rows)`` train rows drawn uniformly without replacement, from ``seed``."""
    split_rows, _, _ = splits.time_ordered_split(ranked_transactions(spark, data_dir, []), ratio)
    train = split_rows.where(F.col("split") == splits.TRAIN).select("row_pos", "trans_num")
    return splits.exact_sample(train, n, seed)


def class_weight(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Genuine rows over fraud rows in the train split (1.0 without fraud)."""
    labels = read_transactions(spark, data_dir).select("trans_num", "trans_date", "trans_time", "is_fraud")
    return splits.class_weight_row(splits.with_split(labels, ratio))


def category_risk_score(spark: SparkSession, data_dir: str, weight: float = 100.0, ratio: float = 0.8,
                        store_root: str | None = None) -> DataFrame:
    """Each transaction with the fraud rate of its category, learned on the train split and smoothed by ``weight``.

    The risk per category is stored for scoring new transactions; its row without a category holds the overall rate,
    which also applies to categories that the train split lacks.
    """
    if weight <= 0:
        raise ValueError(f"weight must be positive, got {weight}")
    split_rows, _, _ = splits.time_ordered_split(ranked_transactions(spark, data_dir, ["is_fraud", "category"]), ratio)
    table = StoredTable(spark, store_root or f"{warehouse_dir(spark)}/category_risk")
    table.replace(prof.category_risk(split_rows.where(F.col("split") == splits.TRAIN), weight))
    risks = table.read()
    overall = risks.where(F.col("category").isNull()).first()["category_risk"]
    return split_rows.join(risks, "category", "left").select(
        "row_pos", "trans_num", "split", "category", F.coalesce("category_risk", F.lit(overall)).alias("category_risk"))


# ---------------------------------------------------------------- profiles

def describe_numeric(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the amount and the four coordinates."""
    values = prof.long_values(read_transactions(spark, data_dir), DESCRIBED_COLUMNS)
    return prof.describe(values, ["column_name"], approximate)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_numeric` with quartiles within a 0.0001·count rank error."""
    return describe_numeric(spark, data_dir, approximate=True)


def describe_by_label(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Summary statistics of the amount for each fraud label."""
    tx = prof.labelled(read_transactions(spark, data_dir))
    values = prof.long_values(tx, ["amt"], keep=["is_fraud"])
    return prof.describe(values, ["is_fraud"], approximate)


def describe_by_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_by_label` with approximate quartiles."""
    return describe_by_label(spark, data_dir, approximate=True)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label and their percentage shares."""
    return prof.class_balance(read_transactions(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate in percent per spend category, highest first."""
    return prof.fraud_rate_by_category(read_transactions(spark, data_dir))


def tx_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per spend category, largest first."""
    return prof.tx_count_by_category(read_transactions(spark, data_dir))


def category_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category against label counts, exposing one-label categories."""
    return prof.category_label_crosstab(read_transactions(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and count per hour of the day."""
    return prof.fraud_by_hour(read_transactions(spark, data_dir))


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and count per weekday, Monday first, all seven days."""
    return prof.fraud_by_weekday(spark, read_transactions(spark, data_dir))


def _box_values(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = prof.labelled(read_transactions(spark, data_dir))
    rows = feat.row_features(tx.withColumn("trans_ts", scalars.trans_ts()))
    return prof.long_values(rows, BOX_COLUMNS, keep=["is_fraud"])


def box_stats_by_label(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Box-plot statistics of amount, distance from home and age per fraud label.

    Distance and age depend on the row alone, so no window (and no shuffle) is
    needed to derive them.
    """
    return prof.box_stats(_box_values(spark, data_dir), ["column_name", "is_fraud"], approximate)


def box_stats_by_label_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`box_stats_by_label` with approximate quartiles."""
    return box_stats_by_label(spark, data_dir, approximate=True)


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Amount counts per label on equal-width bins shared by both labels."""
    return prof.amount_histogram(read_transactions(spark, data_dir), bins)


def density_by_label(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Kernel density curves per label of the log ratio, log gap, 24-hour count and category count."""
    features = feature_table(spark, data_dir)
    logs = materialize(features.select(  # read twice: for the groups' ranges and for the curves
        "is_fraud", "tx_in_last_24h", "category_tx_count",
        scalars.log1p_or_zero("amt_ratio_to_avg").alias("log_amt_ratio"),
        scalars.log1p_or_zero("time_since_last_tx_sec").alias("log_time_since_last"),
    ))
    values = prof.long_values(prof.labelled(logs), DENSITY_COLUMNS, keep=["is_fraud"])
    return prof.density_by_label(values, grid)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-NULL count of each transaction column, with the row count."""
    return prof.column_profile(read_transactions(spark, data_dir))


def narrow_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest integer width holding each bigint column of the transaction table."""
    return prof.narrow_integer_columns(read_transactions(spark, data_dir), INTEGER_COLUMNS)
