"""Time-ordered positions, the train/holdout split, chunks and samples.

``row_pos`` is the 1-based position of a row in the order (``trans_ts``,
``trans_num``) over the whole table, computed by the distributed ranking of
:mod:`fraudlens.operators.ordering`; nothing passes through a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import scalars
from fraudlens.operators.ordering import global_row_number
from fraudlens.operators.selection import first_rows_by, mark_first_rows

TRAIN = "train"
HOLDOUT = "holdout"


def with_row_pos(df: DataFrame) -> DataFrame:
    """Add ``trans_ts`` (when missing) and ``row_pos`` in (trans_ts, trans_num) order."""
    if "trans_ts" not in df.columns:
        df = df.withColumn("trans_ts", scalars.trans_ts())
    return global_row_number(df, ["trans_ts", "trans_num"], "row_pos")


def train_size(n_rows: int, ratio: float = 0.8) -> int:
    """Rows in the train split: ``floor(N * ratio)``."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError("ratio must lie in [0, 1]")
    return int(math.floor(n_rows * float(ratio)))


def split_column(n_train: int):
    return F.when(F.col("row_pos") <= F.lit(n_train), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))


def time_ordered_split(ranked: DataFrame, ratio: float = 0.8) -> tuple[DataFrame, int, int]:
    """Label each ranked row ``train`` or ``holdout``; also return N and the train size."""
    n_rows = ranked.count()
    n_train = train_size(n_rows, ratio)
    return ranked.withColumn("split", split_column(n_train)), n_rows, n_train


def with_split(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Add ``split`` as :func:`time_ordered_split` does, without sorting the table or numbering its rows."""
    marked = mark_first_rows(df, scalars.epoch_seconds(scalars.trans_ts()), ["trans_num"], train_size(df.count(), ratio))
    return marked.withColumn("split", F.when(F.col("is_first"), F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))).drop("is_first")


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in (trans_ts, trans_num) order, without their positions; the table is not sorted."""
    return first_rows_by(df, scalars.epoch_seconds(scalars.trans_ts()), ["trans_num"], n)


def chunk_index(n_train: int, size: int):
    """0-based chunk number of a row within its own split."""
    if size <= 0:
        raise ValueError("chunk size must be positive")
    within = F.when(F.col("row_pos") <= F.lit(n_train), F.col("row_pos") - 1) \
        .otherwise(F.col("row_pos") - F.lit(n_train) - 1)
    return F.floor(within / F.lit(int(size))).cast("long")


def time_chunks(split_rows: DataFrame, n_train: int, size: int = 5000) -> DataFrame:
    """One row per split and chunk: first and last position, row and fraud counts."""
    chunked = split_rows.withColumn("chunk_id", chunk_index(n_train, size))
    return chunked.groupBy("split", "chunk_id").agg(
        F.min("row_pos").alias("first_row_pos"),
        F.max("row_pos").alias("last_row_pos"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("n_fraud"),
    )


def sample_key(seed: int):
    """A pseudo-random key per row from the seed and the row's position; stable under retries."""
    return F.xxhash64(F.lit(int(seed)), F.col("row_pos"))


def exact_sample(rows: DataFrame, n: int, seed: int = 87) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, repeatable from ``seed``.

    The ``n`` rows with the smallest seeded hash of their position (ties by position) are kept, which is a uniform random
    subset for a well-mixed hash.
    """
    return first_rows_by(rows, sample_key(seed), ["row_pos"], n)


def class_weight_row(split_rows: DataFrame) -> DataFrame:
    """Genuine over fraud rows in the train split; 1.0 when the split has no fraud."""
    train = split_rows.where(F.col("split") == TRAIN)
    counts = train.agg(
        F.sum(F.when(F.col("is_fraud") == 0, 1).otherwise(0)).cast("long").alias("n_negative"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
    ).select(F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"),
             F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"))
    weight = F.when(F.col("n_positive") == 0, F.lit(1.0)) \
        .otherwise(F.col("n_negative").cast("double") / F.col("n_positive").cast("double"))
    return counts.withColumn("weight", weight)
