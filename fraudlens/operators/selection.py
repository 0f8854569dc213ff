"""Rows and values at given ranks, found by counting instead of sorting the table.

A rank is first bracketed between two data values by approximate percentiles. Counting the rows below and inside the
bracket shows where in it the rank lies, which gives a narrower bracket. Once few values are left inside, they are counted
one by one. Every step is one aggregation with map-side partial results; what reaches the driver is bounded by the number
of wanted ranks times :data:`FEW`, whatever the number of rows or their distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators.ordering import MAX_BROADCAST_GROUPS, global_row_number

#: Rows strictly inside a bracket that are few enough to count value by value.
FEW = 2_000
#: Percentiles that cut a bracket, and their accuracy: ranks are off by at most rows / ACCURACY.
CUTS = 1_000
ACCURACY = 10_000


@dataclass
class RankedValue:
    """The value at a 0-based rank of its group, and how many rows of the group are smaller and equal."""

    group: tuple
    rank: int
    value: float | int | None = None
    below: int = 0
    equal: int = 0


@dataclass
class _Bracket:
    """Between ``low`` and ``high`` lies the wanted rank; ``below`` rows are smaller than the first of ``cuts``, ``inside`` lie in them."""

    wanted: RankedValue
    cuts: list
    below: int
    inside: int
    margin: float = 1 + CUTS / ACCURACY
    low: float | int = 0
    high: float | int = 0

    def narrow(self) -> None:
        """Take the nearest cuts on either side of the wanted rank, allowing for their error."""
        place = (self.wanted.rank - self.below) / self.inside * CUTS
        margin = self.margin + CUTS / self.inside
        self.low = self.cuts[max(math.floor(place - margin), 0)]
        self.high = self.cuts[min(math.ceil(place + margin), CUTS)]


def _cuts(df: DataFrame, keys: Sequence[str]) -> list:
    """Rows, and percentiles from the smallest to the largest value, of every group."""
    inner = F.percentile_approx("value", [i / CUTS for i in range(1, CUTS)], ACCURACY)
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.concat(F.array(F.min("value")), inner, F.array(F.max("value"))).alias("cuts")) \
        .limit(MAX_BROADCAST_GROUPS + 1).collect()
    if len(found) > MAX_BROADCAST_GROUPS:
        raise ValueError(f"more than {MAX_BROADCAST_GROUPS} groups")
    return found


def _with_brackets(values: DataFrame, groups: Sequence[str], brackets: list[_Bracket]) -> DataFrame:
    """Each row of a bracket's group with the group's brackets as ``__brackets``, an array of number, low and high."""
    kind = values.schema["value"].dataType
    entry = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("low", kind), T.StructField("high", kind)])
    by_group: dict[tuple, list] = {}
    for i, b in enumerate(brackets):
        by_group.setdefault(b.wanted.group, []).append((i, b.low, b.high))
    if not groups:
        return values.withColumn("__brackets", F.array(*(
            F.struct(F.lit(i).alias("b"), F.lit(low).cast(kind).alias("low"), F.lit(high).cast(kind).alias("high"))
            for i, low, high in by_group[()])))
    schema = T.StructType([*(T.StructField(f"__g_{g}", values.schema[g].dataType) for g in groups), T.StructField("__brackets", T.ArrayType(entry))])
    table = values.sparkSession.createDataFrame([(*key, entries) for key, entries in by_group.items()], schema)
    return values.join(F.broadcast(table), [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in groups])


def _counts(values: DataFrame, groups: Sequence[str], brackets: list[_Bracket]) -> dict[int, tuple[int, int, int, int]]:
    """By bracket number: rows below it, at its low end, strictly inside and at its high end."""
    most = max(sum(b.wanted.group == key for b in brackets) for key in {b.wanted.group for b in brackets})
    value, counters = F.col("value"), []
    for i in range(most):
        b = F.get("__brackets", F.lit(i))
        tests = (value < b["low"], value == b["low"], (value > b["low"]) & (value < b["high"]), value == b["high"])
        counters.append(F.struct(F.first(b["b"]).alias("b"), *(F.count(F.when(t, 1)).alias(f"n{j}") for j, t in enumerate(tests))))
    rows = _with_brackets(values, groups, brackets).groupBy(*groups).agg(F.array(*counters).alias("all")).collect()
    return {c["b"]: tuple(c)[1:] for r in rows for c in r["all"] if c["b"] is not None}


def _strictly_inside(values: DataFrame, groups: Sequence[str], brackets: list[_Bracket]) -> DataFrame:
    """``__b, value`` of the rows between the ends of each bracket."""
    fitting = F.filter("__brackets", lambda b: (F.col("value") > b["low"]) & (F.col("value") < b["high"]))
    return _with_brackets(values, groups, brackets).select("value", F.explode(fitting).alias("__in")).select("value", F.col("__in.b").alias("__b"))


def values_at_ranks(values: DataFrame, groups: Sequence[str], ranks: Callable[[int], Sequence[int]]) -> tuple[list[RankedValue], dict]:
    """The values at the 0-based ranks that ``ranks`` lists for a group's size, and the sizes by group.

    ``values`` has the columns ``groups`` and a numeric ``value`` without NULLs. Equal values share their ranks. Ranks outside
    a group are an error.
    """
    values = values.select(*groups, "value")
    found, sizes, open_ = [], {}, []
    for row in _cuts(values, groups):
        key = tuple(row[g] for g in groups)
        sizes[key] = row["n"]
        for rank in dict.fromkeys(ranks(row["n"])):
            if not 0 <= rank < row["n"]:
                raise ValueError(f"rank {rank} of {row['n']} rows")
            open_.append(_Bracket(RankedValue(key, rank), row["cuts"], 0, row["n"]))
    found = [b.wanted for b in open_]
    while open_:
        for b in open_:
            b.narrow()
        few, many, missed = [], [], []
        counts = _counts(values, groups, open_)
        for i, b in enumerate(open_):
            below, at_low, inside, at_high = counts[i]
            rank, past_low = b.wanted.rank, below + at_low
            if below <= rank < past_low:
                b.wanted.value, b.wanted.below, b.wanted.equal = b.low, below, at_low
            elif past_low + inside <= rank < past_low + inside + at_high:
                b.wanted.value, b.wanted.below, b.wanted.equal = b.high, past_low + inside, at_high
            elif past_low <= rank < past_low + inside:
                b.below, b.inside = past_low, inside
                (few if inside <= FEW else many).append(b)
            else:  # the percentiles were further off than they should be
                b.margin *= 8
                missed.append(b)
        if few:
            tally: dict[int, list] = {}
            for r in _strictly_inside(values, groups, few).groupBy("__b", "value").agg(F.count(F.lit(1)).alias("n")).collect():
                tally.setdefault(r["__b"], []).append((r["value"], r["n"]))
            for i, b in enumerate(few):
                for value, n in sorted(tally[i]):
                    if b.below <= b.wanted.rank < b.below + n:
                        b.wanted.value, b.wanted.below, b.wanted.equal = value, b.below, n
                    b.below += n
        if many:
            for row in _cuts(_strictly_inside(values, groups, many), ["__b"]):
                many[row["__b"]].cuts = row["cuts"]
        open_ = many + missed
    return found, sizes


def mark_first_rows(df: DataFrame, key: Column, ties: Sequence[str | Column], n: int, name: str = "is_first") -> DataFrame:
    """Mark the ``n`` rows that come first by a bigint ``key`` and then by ``ties``; a NULL key comes before all others.

    Only rows that share the key of the last marked row are ranked, never the table.
    """
    keyed = df.withColumn("__key", F.coalesce(key, F.lit(-1 << 63)))
    found, sizes = values_at_ranks(keyed.select(F.col("__key").alias("value")), [], lambda rows: [n - 1] if 0 < n < rows else [])
    if not found:
        return df.withColumn(name, F.lit(n > 0))
    last = found[0]
    parts = [keyed.where(F.col("__key") < last.value).withColumn(name, F.lit(True)),
             keyed.where(F.col("__key") > last.value).withColumn(name, F.lit(False))]
    tied, wanted = keyed.where(F.col("__key") == last.value), n - last.below
    if wanted < last.equal:
        ranked = global_row_number(tied, ties, "__place")
        parts.append(ranked.withColumn(name, F.col("__place") <= wanted).drop("__place"))
    else:
        parts.append(tied.withColumn(name, F.lit(True)))
    return reduce(DataFrame.unionByName, parts).drop("__key")


def first_rows_by(df: DataFrame, key: Column, ties: Sequence[str | Column], n: int) -> DataFrame:
    """The ``n`` rows that :func:`mark_first_rows` marks."""
    return mark_first_rows(df, key, ties, n, "__first").where("__first").drop("__first")
