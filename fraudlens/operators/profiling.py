"""Profiles of the transaction table: summaries, label balance, rates, box plots, histograms, densities.

The tables behind the exploratory charts, computed over all rows. Everything
is a grouped aggregation with map-side partial aggregation; exact quantiles
are selected by counting (:mod:`fraudlens.operators.selection`), and the
approximate variants use ``percentile_approx`` with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions import scalars
from fraudlens.operators.ordering import MAX_BROADCAST_GROUPS
from fraudlens.operators.selection import values_at_ranks
from fraudlens.session import ship_package

QUARTILES: tuple[float, ...] = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most count / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
WEEKDAYS: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, dropping NULL values."""
    stacked = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot(list(keep), list(columns), "column_name", "value")
    return stacked.where(F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, groups: Sequence[str], qs: Sequence[float] = QUARTILES) -> DataFrame:
    """Per group, the value at position (n − 1)·q of the ascending values, linearly interpolated.

    The two neighbouring ranks of each position are found by counting, not by sorting the values; the result holds one row
    per group with ``q_<i>`` columns and the size ``n``.
    """
    def around(n: int, q: float) -> tuple[int, int, float]:
        place = (n - 1) * q
        return math.floor(place), math.ceil(place), place - math.floor(place)

    found, sizes = values_at_ranks(values, groups, lambda n: [r for q in qs for r in around(n, q)[:2]] if n else [])
    at = {(v.group, v.rank): v.value for v in found}
    rows = []
    for key, n in sizes.items():
        if n:
            ends = [(at[key, low], at[key, high], part) for low, high, part in (around(n, q) for q in qs)]
            rows.append((*key, *(float(low + (high - low) * part) for low, high, part in ends), n))
    schema = T.StructType([*(values.schema[g] for g in groups), *(T.StructField(f"q_{i}", T.DoubleType()) for i in range(len(qs))),
                           T.StructField("n", T.LongType())])
    return values.sparkSession.createDataFrame(rows, schema)


def approx_quantiles(values: DataFrame, groups: Sequence[str], qs: Sequence[float] = QUARTILES,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per group, data values whose rank is within count/accuracy of each requested position."""
    pct = F.percentile_approx("value", list(qs), accuracy)
    out = values.groupBy(*groups).agg(pct.alias("__qs"), F.count(F.lit(1)).alias("n"))
    return out.select(*groups, *[F.col("__qs")[i].alias(f"q_{i}") for i in range(len(qs))], "n")


def _moments(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    return values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def describe(values: DataFrame, groups: Sequence[str], approximate: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per group of a long value table."""
    moments = _moments(values, groups)
    quant = approx_quantiles(values, groups) if approximate else exact_quantiles(values, groups)
    cond = [moments[g].eqNullSafe(quant[g]) for g in groups]
    joined = moments.join(quant, cond, "left")
    std = F.when(F.col("count") < 2, F.lit(None).cast("double")).otherwise(F.col("std"))
    return joined.select(*[moments[g] for g in groups], F.col("count").cast("long").alias("count"), "mean",
                         std.alias("std"), "min", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"),
                         F.col("q_2").alias("p75"), "max")


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a known label."""
    return df.where(F.col("is_fraud").isNotNull())


def class_balance(df: DataFrame) -> DataFrame:
    """Rows per label and each label's share in percent."""
    counts = labelled(df).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"))
    # The total runs over the per-label counts, one row per label value.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("is_fraud", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def _categorised(df: DataFrame) -> DataFrame:
    return labelled(df).where(F.col("category").isNotNull())


def fraud_rate_by_category(df: DataFrame) -> DataFrame:
    """Fraud rate in percent per category, highest first."""
    out = _categorised(df).groupBy("category").agg((F.avg("is_fraud") * 100.0).alias("rate_pct"))
    return out.orderBy(F.col("rate_pct").desc(), F.col("category"))


def category_risk(train: DataFrame, weight: float) -> DataFrame:
    """``category, category_risk``: fraud rates drawn towards the overall rate by ``weight`` rows of it.

    The row with a NULL category holds the overall rate (0.0 without any row).
    """
    fraud = F.count(F.when(F.col("is_fraud") == 1, 1))
    total = train.agg(F.count(F.lit(1)).alias("n"), fraud.alias("f")).first()
    overall = total["f"] / total["n"] if total["n"] else 0.0
    risks = train.where(F.col("category").isNotNull()).groupBy("category").agg(
        ((fraud + F.lit(weight * overall)) / (F.count(F.lit(1)) + F.lit(weight))).alias("category_risk"))
    return risks.union(train.sparkSession.createDataFrame([(None, overall)], risks.schema))


def tx_count_by_category(df: DataFrame) -> DataFrame:
    """Rows per category (all labels), largest first."""
    out = _categorised(df).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return out.orderBy(F.col("n").desc(), F.col("category"))


def category_label_crosstab(df: DataFrame) -> DataFrame:
    """Genuine and fraud row counts per category, zeros where a label never occurs."""
    return _categorised(df).groupBy("category").agg(
        F.sum(F.when(F.col("is_fraud") == 0, 1).otherwise(0)).cast("long").alias("n_genuine"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("n_fraud"),
    )


def fraud_by_hour(df: DataFrame) -> DataFrame:
    """Fraud rate in percent and row count per hour of ``trans_time``."""
    hour = F.substring("trans_time", 1, 2).try_cast("bigint")
    out = labelled(df).groupBy(hour.alias("hour")).agg(
        (F.avg("is_fraud") * 100.0).alias("rate_pct"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("hour").isNotNull()).orderBy("hour")


def fraud_by_weekday(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Seven rows, Monday first: fraud rate and row count per weekday of ``trans_date``."""
    day = F.try_to_date(F.col("trans_date"), "yyyy-MM-dd")
    stats = labelled(df).groupBy(scalars.weekday_index(day).alias("day_index")).agg(
        (F.avg("is_fraud") * 100.0).alias("rate_pct"), F.count(F.lit(1)).alias("n"))
    days = spark.createDataFrame([(name, i + 1) for i, name in enumerate(WEEKDAYS)], "day_name string, day_index int")
    return days.join(stats, "day_index", "left").select("day_name", "day_index", "rate_pct", "n") \
        .orderBy("day_index")


def box_stats(values: DataFrame, groups: Sequence[str], approximate: bool = False) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers at the furthest data values inside the fences, and outlier counts."""
    quant = approx_quantiles(values, groups) if approximate else exact_quantiles(values, groups)
    fences = quant.withColumn("__iqr", F.col("q_2") - F.col("q_0")) \
        .withColumn("__lo_fence", F.col("q_0") - 1.5 * F.col("__iqr")) \
        .withColumn("__hi_fence", F.col("q_2") + 1.5 * F.col("__iqr"))
    renamed = fences.select(*[F.col(g).alias(f"__f_{g}") for g in groups], "__lo_fence", "__hi_fence")
    cond = [F.col(g).eqNullSafe(F.col(f"__f_{g}")) for g in groups]
    inside = (F.col("value") >= F.col("__lo_fence")) & (F.col("value") <= F.col("__hi_fence"))
    whiskers = values.join(F.broadcast(renamed), cond, "inner").groupBy(*groups).agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("n_outliers"),
    )
    out = quant.join(whiskers, list(groups))
    return out.select(*groups, F.col("n").cast("long").alias("n"), F.col("q_0").alias("q1"),
                      F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "lower_whisker", "upper_whisker",
                      "n_outliers")


def amount_histogram(df: DataFrame, bins: int = 50, column: str = "amt") -> DataFrame:
    """Counts per label on ``bins`` equal-width bins shared by both labels, the last bin closed."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = labelled(df).where(F.col(column).isNotNull()).select("is_fraud", F.col(column).cast("double").alias("v"))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return values.select("is_fraud", F.lit(0).cast("long").alias("bin"), F.lit(0.0).alias("bin_start"),
                             F.lit(0.0).alias("bin_end"), F.lit(0).cast("long").alias("n")).limit(0)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    if width == 0.0:
        bin_col = F.lit(1).cast("long")
    else:
        raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("long") + 1
        bin_col = F.least(F.greatest(raw, F.lit(1).cast("long")), F.lit(bins).cast("long"))
    counts = values.groupBy("is_fraud", bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("is_fraud", "bin",
                         (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("bin_start"),
                         (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("bin_end"),
                         "n")


def density_by_label(values: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian kernel density per (column_name, is_fraud) on ``grid`` points, bandwidth s·n^(−1/5).

    Equal values are first collapsed to counts. Each task then sums the kernel
    of its distinct values on every grid point with NumPy and emits one partial
    sum per (group, grid point), so the shuffle carries groups × grid rows per
    task, whatever the number of values. The group parameters (count, standard
    deviation, range) are one small aggregation, checked in size.
    """
    groups = ["column_name", "is_fraud"]
    stats = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0)).limit(MAX_BROADCAST_GROUPS + 1).collect()
    if len(stats) > MAX_BROADCAST_GROUPS:
        raise ValueError("too many groups for density estimation")
    params = {}
    for r in stats:
        h = float(r["s"]) * float(r["n"]) ** -0.2
        params[(r["column_name"], r["is_fraud"])] = (int(r["n"]), h, float(r["lo"]) - 3 * h,
                                                     (float(r["hi"]) - float(r["lo"]) + 6 * h) / (grid - 1))
    ship_package(values.sparkSession)
    distinct = values.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("c"))
    schema = "column_name string, is_fraud bigint, i bigint, k double"

    def partial_sums(batches):
        import numpy as np
        import pandas as pd
        idx = np.arange(grid, dtype=np.float64)
        norm = 1.0 / np.sqrt(2.0 * np.pi)
        acc: dict = {}
        for pdf in batches:
            for key, part in pdf.groupby(groups, sort=False):
                p = params.get((key[0], int(key[1])))
                if p is None:
                    continue
                _, h, x0, step = p
                x = x0 + idx * step
                v = part["value"].to_numpy(dtype=np.float64)
                c = part["c"].to_numpy(dtype=np.float64)
                total = acc.setdefault((key[0], int(key[1])), np.zeros(grid))
                for start in range(0, len(v), 4096):
                    z = (x[None, :] - v[start:start + 4096, None]) / h
                    total += (c[start:start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0) * norm
        rows = [(k[0], k[1], i, float(t[i])) for k, t in acc.items() for i in range(grid)]
        yield pd.DataFrame(rows, columns=["column_name", "is_fraud", "i", "k"])

    sums = distinct.select(*groups, "value", "c").mapInPandas(partial_sums, schema) \
        .groupBy(*groups, "i").agg(F.sum("k").alias("k"))
    spark = values.sparkSession
    table = spark.createDataFrame([(k[0], k[1], v[0], v[1], v[2], v[3]) for k, v in params.items()],
                                  "column_name string, is_fraud bigint, n bigint, h double, x0 double, step double")
    out = sums.join(F.broadcast(table), groups)
    return out.select(*groups, F.col("i").cast("long").alias("i"),
                      (F.col("x0") + F.col("i").cast("double") * F.col("step")).alias("x"),
                      (F.col("k") / (F.col("n").cast("double") * F.col("h"))).alias("density"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type, non-NULL count, and the table's row count."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    meta = spark.createDataFrame([(i + 1, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)],
                                 "position long, column_name string, data_type string")
    pairs = F.array(*[F.struct(F.lit(i + 1).cast("long").alias("position"), F.col(f"__nn_{i}").alias("non_null"))
                      for i in range(len(df.columns))])
    long = stats.select(F.col("__rows").alias("n_rows"), F.explode(pairs).alias("p")) \
        .select("p.position", "p.non_null", "n_rows")
    return meta.join(long, "position").select("position", "column_name", "data_type",
                                              F.col("non_null").cast("long"), F.col("n_rows").cast("long")) \
        .orderBy("position")


def missing_values(stored: DataFrame, n_source_rows: int) -> DataFrame:
    """Per column of a stored table its position, name and NULL count, with the rows stored and the rows it was built from."""
    return column_profile(stored).select("position", "column_name", (F.col("n_rows") - F.col("non_null")).alias("n_null"), "n_rows",
                                         F.lit(n_source_rows).cast("long").alias("n_source_rows"))


def narrow_integer_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest of 8, 16, 32 bits holding each integer column's range; 64 with any NULL."""
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"__min_{i}"), F.max(c).alias(f"__max_{i}"),
                 F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"__nul_{i}")]
    stats = df.agg(*aggs)
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__min_{i}").cast("long").alias("min_value"),
                               F.col(f"__max_{i}").cast("long").alias("max_value"),
                               F.coalesce(F.col(f"__nul_{i}"), F.lit(0)).cast("long").alias("null_count"))
                      for i, c in enumerate(columns)])
    rows = stats.select(F.explode(parts).alias("p")).select("p.*")
    width = F.lit(64)
    for bits in (32, 16, 8):
        fits = (F.col("null_count") == 0) & F.col("min_value").isNotNull() \
            & (F.col("min_value") >= F.lit(-(1 << (bits - 1)))) & (F.col("max_value") <= F.lit((1 << (bits - 1)) - 1))
        width = F.when(fits, F.lit(bits)).otherwise(width)
    return rows.withColumn("width", width.cast("int"))
