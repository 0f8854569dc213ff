"""Column layouts of the transaction, feature and score tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 columns of a loaded transaction: 16 cardholder columns, then 10 transaction columns.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("ssn", T.StringType()),
    ("cc_num", T.LongType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.LongType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.LongType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("acct_num", T.LongType()),
    ("profile", T.StringType()),
    ("trans_num", T.StringType()),
    ("trans_date", T.StringType()),
    ("trans_time", T.StringType()),
    ("unix_time", T.LongType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("is_fraud", T.LongType()),
    ("merchant", T.StringType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
]

TRANSACTION_COLUMNS: list[str] = [name for name, _ in TRANSACTION_FIELDS]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
CARDHOLDER_COLUMNS: list[str] = TRANSACTION_COLUMNS[:16]

# Columns the feature build appends, in table order.
FEATURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("trans_ts", T.TimestampNTZType()),
    ("age_at_tx", T.LongType()),
    ("hour_of_day", T.LongType()),
    ("day_of_week", T.LongType()),
    ("distance_from_home_km", T.DoubleType()),
    ("time_since_last_tx_sec", T.LongType()),
    ("tx_in_last_24h", T.LongType()),
    ("tx_in_last_7d", T.LongType()),
    ("avg_amt_in_last_24h", T.DoubleType()),
    ("avg_amt_in_last_7d", T.DoubleType()),
    ("ratio_to_avg_amt_in_last_7d", T.DoubleType()),
    ("ratio_to_avg_amt_in_last_24h", T.DoubleType()),
    ("avg_amt_historical", T.DoubleType()),
    ("amt_ratio_to_avg", T.DoubleType()),
    ("category_tx_count", T.LongType()),
    ("tx_with_same_merch_in_last_1h", T.LongType()),
]
FEATURE_TABLE_COLUMNS: list[str] = TRANSACTION_COLUMNS + [n for n, _ in FEATURE_FIELDS]

# The 19 model inputs, in the order the models see them.
MODEL_FEATURES: list[str] = [
    "amt", "lat", "long", "city_pop",
    "age_at_tx", "hour_of_day", "day_of_week", "distance_from_home_km",
    "time_since_last_tx_sec", "tx_in_last_24h", "tx_in_last_7d",
    "avg_amt_in_last_24h", "avg_amt_in_last_7d",
    "ratio_to_avg_amt_in_last_7d", "ratio_to_avg_amt_in_last_24h",
    "avg_amt_historical", "amt_ratio_to_avg",
    "category_tx_count", "tx_with_same_merch_in_last_1h",
]
LABEL = "is_fraud"

# Integer (bigint) columns of the transaction table.
INTEGER_COLUMNS: list[str] = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.LongType)]
# Numeric columns, whose text in raw files must parse as numbers.
NUMERIC_COLUMNS: list[str] = [n for n, t in TRANSACTION_FIELDS if isinstance(t, (T.LongType, T.DoubleType))]

SCORE_SCHEMA = "model string, row_pos bigint, trans_num string, is_fraud bigint, score double"
