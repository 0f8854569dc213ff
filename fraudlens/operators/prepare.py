"""Preparing loaded frames: column names, a combined timestamp column and integer widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.scalars import TIMESTAMP_FORMAT

COMBINED_TIMESTAMP = "trans_date_trans_time"
WIDTH_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


def normalize_name(name: str) -> str:
    """Lower case with each space turned into '_'; nothing trimmed."""
    return name.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name` (a header read as ``Cc Num`` becomes ``cc_num``)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def parse_combined_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``trans_date_trans_time`` text into a timestamp without time zone, when the column exists."""
    if COMBINED_TIMESTAMP not in df.columns:
        return df
    return df.withColumn(COMBINED_TIMESTAMP, F.to_timestamp_ntz(F.col(COMBINED_TIMESTAMP), F.lit(TIMESTAMP_FORMAT)))


def narrow_integers(df: DataFrame, widths: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast integer columns to the widths chosen by ``narrow_integer_columns`` (one small collected table)."""
    chosen = {r["column_name"]: r["width"] for r in widths.select("column_name", "width").collect()}
    names = columns if columns is not None else list(chosen)
    return df.withColumns({c: F.col(c).cast(WIDTH_TYPES[chosen[c]]) for c in names if c in chosen})
