"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.schema import TRANSACTION_COLUMNS

TRANSACTIONS = "card_transactions"
LANDING = "landing_lines"
ARRIVING = "arriving_lines"
HOLDOUT_SCORES = "holdout_scores"
FEATURE_BATCHES = "feature_batches"
SCORE_BATCHES = "score_batches"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction table in its 26-column order."""
    return read_table(spark, base_dir, TRANSACTIONS).select(*TRANSACTION_COLUMNS)


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw landed lines: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, base_dir, LANDING).select("file_name", "line_no", "line")


def read_arriving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of a feed's files: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, base_dir, ARRIVING).select("file_name", "line_no", "line")


def read_holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored model scores: ``model``, ``trans_num``, ``score``."""
    return read_table(spark, base_dir, HOLDOUT_SCORES).select("model", "trans_num", "score")
