"""Exact global order without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) sends the
whole table to a single task. Instead the table is range-partitioned on the sort
key plus a unique tag, so every partition is one contiguous slice of the global
order and a hot key (or a pile of identical rows) is spread over many
partitions. Each partition numbers its own rows; the only thing gathered is one
count per partition, and the prefix sums of those counts become offsets.

The sorted rows are checkpointed before counting, so the counting job and the
numbering job read the same partitions even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Union

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.session import materialize

ColumnLike = Union[str, Column]

_TAG = "__fl_tag"
_MID = "__fl_mid"
_PART = "__fl_part"
_LOW_BITS = (1 << 33) - 1

# Upper bound on the number of groups whose offsets are broadcast.
MAX_BROADCAST_GROUPS = 200_000


def _cols(cols: Iterable[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _offset_lookup(part: Column, offsets: dict[int, int]) -> Column:
    """Offset of a partition, by its position in one literal array: the cost per row is the same for any number."""
    if not offsets:
        return F.lit(0).cast("long")
    by_part = np.zeros(max(offsets) + 1, dtype=np.int64)
    by_part[list(offsets)] = list(offsets.values())
    return F.get(F.lit(by_part), part.cast("int"))


def sort_into_ranges(df: DataFrame, order: Sequence[ColumnLike], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` plus a unique tag, checkpointed.

    Without ``num_partitions`` the range exchange starts from the session's
    shuffle partition count and adaptive execution coalesces small ranges, so
    partitions track the data size rather than a fixed number.

    The result carries ``__fl_mid``, a monotonically increasing id assigned after
    the sort: its high bits are the partition index and its low 33 bits the
    position within the partition, both in global order.
    """
    keys = _cols(order) + [F.col(_TAG)]
    tagged = df.withColumn(_TAG, F.monotonically_increasing_id())
    if num_partitions:
        ranged = tagged.repartitionByRange(int(num_partitions), *keys)
    else:
        ranged = tagged.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    ordered = ordered.withColumn(_MID, F.monotonically_increasing_id()).drop(_TAG)
    return materialize(ordered)


def _offsets(ordered: DataFrame, groups: Sequence[str] = ()) -> tuple[dict[int, int], list]:
    """One small job: rows and first local position per (partition, group).

    Returns the global offset of each partition and, per group, its size and
    first global position. The collected table has at most partitions + groups
    rows, because each partition holds a contiguous range of the order.
    """
    part = F.shiftright(F.col(_MID), 33)
    local = F.col(_MID).bitwiseAND(F.lit(_LOW_BITS))
    stats = ordered.groupBy(part.alias(_PART), *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(local).alias("__first")).collect()
    per_part: dict[int, int] = {}
    for row in stats:
        per_part[row[_PART]] = per_part.get(row[_PART], 0) + row["__n"]
    offsets: dict[int, int] = {}
    running = 0
    for key in sorted(per_part):
        offsets[key] = running
        running += per_part[key]
    by_group: dict[tuple, list] = {}
    for row in stats:
        key = tuple(row[g] for g in groups)
        start = offsets[row[_PART]] + row["__first"] + 1
        entry = by_group.setdefault(key, [0, start])
        entry[0] += row["__n"]
        entry[1] = min(entry[1], start)
    if len(by_group) > MAX_BROADCAST_GROUPS:
        raise ValueError(f"{len(by_group)} groups exceed the broadcast bound of {MAX_BROADCAST_GROUPS}")
    return offsets, [(*key, size, first) for key, (size, first) in by_group.items()]


def _position(offsets: dict[int, int]) -> Column:
    part = F.shiftright(F.col(_MID), 33)
    return (_offset_lookup(part, offsets) + F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long")


def global_row_number(df: DataFrame, order: Sequence[ColumnLike], name: str = "row_pos",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the order of ``order``.

    Rows equal on every ``order`` column (for instance exact copies) take
    adjacent positions in an unspecified but repeatable order.
    """
    ordered = sort_into_ranges(df, order, num_partitions)
    offsets, _ = _offsets(ordered)
    return ordered.withColumn(name, _position(offsets)).drop(_MID)


def rank_with_sizes(df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike], name: str = "rank",
                    num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """1-based rank within each group by ``order`` (ties broken arbitrarily), and a group-size table.

    The sort is global (groups first), so a group holding most rows still spans
    many partitions. Group sizes and first positions come out of the same small
    counting job and are joined back as a broadcast table of checked size.
    """
    ordered = sort_into_ranges(df, [F.col(g) for g in groups] + _cols(order), num_partitions)
    offsets, group_rows = _offsets(ordered, groups)
    fields = [ordered.schema[g] for g in groups]
    schema = T.StructType([T.StructField(f"__s_{f.name}", f.dataType, True) for f in fields]
                          + [T.StructField("__size", T.LongType(), False),
                             T.StructField("__start", T.LongType(), False)])
    sizes = df.sparkSession.createDataFrame(group_rows, schema)
    cond = [F.col(g).eqNullSafe(F.col(f"__s_{g}")) for g in groups]
    joined = ordered.withColumn("__pos", _position(offsets)).join(F.broadcast(sizes), cond, "inner")
    ranked = joined.withColumn(name, (F.col("__pos") - F.col("__start") + 1).cast("long")) \
        .drop(_MID, "__pos", "__start", "__size", *[f"__s_{g}" for g in groups])
    size_table = sizes.select(*[F.col(f"__s_{g}").alias(g) for g in groups], F.col("__size").alias("n"))
    return ranked, size_table


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike],
                       name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """1-based rank within each group of ``groups`` by ``order``, ties broken arbitrarily."""
    ranked, _ = rank_with_sizes(df, groups, order, name, num_partitions)
    return ranked


def global_running_sums(df: DataFrame, order: Sequence[ColumnLike], sums: dict[str, str],
                        groups: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Inclusive running totals of long columns in ``order``, restarting at each group (see :func:`running_sums`)."""
    return running_sums(df, order, sums, groups, num_partitions)[0]


def running_sums(df: DataFrame, order: Sequence[ColumnLike], sums: dict[str, str],
                 groups: Sequence[str] = (), num_partitions: int | None = None) -> tuple[DataFrame, dict]:
    """Inclusive running totals of long columns in ``order``, restarting at each group; and group totals.

    ``sums`` maps an output name to an input column. With ``groups``, rows are
    sorted by the groups first and each total counts only its own group. Every
    range of the order is a window of its own; one small job collects, per
    (range, group) segment, its first position and its totals, from which the
    driver derives every offset.
    """
    ordered = sort_into_ranges(df, [F.col(g) for g in groups] + _cols(order), num_partitions) \
        .withColumn(_PART, F.shiftright(F.col(_MID), 33))
    values = {name: F.coalesce(F.col(src).cast("long"), F.lit(0)) for name, src in sums.items()}
    stats = ordered.groupBy(_PART, *groups).agg(
        F.min(F.col(_MID).bitwiseAND(F.lit(_LOW_BITS))).alias("__first"),
        *[F.sum(value).alias(name) for name, value in values.items()]).collect()
    upto = Window.partitionBy(_PART).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumns({name: F.sum(value).over(upto) for name, value in values.items()})
    segments = sorted(stats, key=lambda r: (r[_PART], r["__first"]))
    part_offset: dict[str, dict[int, int]] = {name: {} for name in sums}
    group_offset: dict[tuple, dict[str, int]] = {}
    group_total: dict[tuple, dict[str, int]] = {}
    running = {name: 0 for name in sums}
    part_start = {name: 0 for name in sums}
    current_part = None
    for seg in segments:
        if seg[_PART] != current_part:
            current_part = seg[_PART]
            for name in sums:
                part_start[name] = running[name]
                part_offset[name][current_part] = running[name]
        key = tuple(seg[g] for g in groups)
        if key not in group_offset:
            group_offset[key] = dict(running)
            group_total[key] = {name: 0 for name in sums}
        for name in sums:
            running[name] += seg[name] or 0
            group_total[key][name] += seg[name] or 0
    if len(group_offset) > MAX_BROADCAST_GROUPS:
        raise ValueError(f"{len(group_offset)} groups exceed the broadcast bound of {MAX_BROADCAST_GROUPS}")
    result = local
    for name in sums:
        result = result.withColumn(name, (F.col(name) + _offset_lookup(F.col(_PART), part_offset[name])).cast("long"))
    if groups:
        fields = [ordered.schema[g] for g in groups]
        schema = T.StructType([T.StructField(f"__g_{f.name}", f.dataType, True) for f in fields]
                              + [T.StructField(f"__o_{name}", T.LongType(), False) for name in sums])
        rows = [(*key, *[offs[name] for name in sums]) for key, offs in group_offset.items()]
        table = df.sparkSession.createDataFrame(rows, schema)
        cond = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in groups]
        result = result.join(F.broadcast(table), cond, "inner")
        for name in sums:
            result = result.withColumn(name, (F.col(name) - F.col(f"__o_{name}")).cast("long"))
        result = result.drop(*[f"__g_{g}" for g in groups], *[f"__o_{name}" for name in sums])
    return result.drop(_PART, _MID), group_total
