"""Best-fit packing of documents into fixed-size training sequences, with conflicts.

No bin may hold two pieces from one source or one duplicate cluster. Open bins are kept in order of free space, each
with a bitmap of its sources and one of its clusters. A piece, longest first, looks at the bin with the least sufficient
space and moves on to the next larger until it meets one without conflict: the tightest compatible bin.

Pieces are dealt at random into packs of about :data:`PACK_PIECES`, each packed by itself, so memory stays bounded, a
source or cluster of any size spreads over all packs, and the result does not depend on the number of tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import read_table, stored, whole_text
from fraudlens.session import ship_package

CAPACITY = 8192
PACK_PIECES = 2048


def best_fit(pieces: list[tuple[int, object, object]], capacity: int) -> list[int]:
    """The bin of each piece ``(length, source, cluster)``, taken in the given order. None never conflicts."""
    bits: dict[tuple[str, object], int] = {}
    room: list[tuple[int, int]] = []  # free space and number of each bin, least space first
    held: list[tuple[int, int]] = []  # bitmaps of sources and clusters in each bin
    out = []
    for length, source, cluster in pieces:
        of = 0 if source is None else 1 << bits.setdefault(("source", source), len(bits))
        copy = 0 if cluster is None else 1 << bits.setdefault(("cluster", cluster), len(bits))
        at = bisect_left(room, (length, -1))
        while at < len(room) and (held[room[at][1]][0] & of or held[room[at][1]][1] & copy):
            at += 1
        if at < len(room):
            free, number = room.pop(at)
            held[number] = (held[number][0] | of, held[number][1] | copy)
        else:
            free, number = capacity, len(held)
            held.append((of, copy))
        insort(room, (free - length, number))
        out.append(number)
    return out


def _pack(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            packs = table.column("pack").to_numpy()
            ends = [0, *((packs[1:] != packs[:-1]).nonzero()[0] + 1).tolist()]
            for first, last in zip(ends[:-1], ends[1:]):  # the last pack may go on in the next batch
                yield from packed(table.slice(first, last - first))
            rest = table.slice(ends[-1])
        if rest is not None and len(rest):
            yield from packed(rest)

    def packed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        length = [b - a for a, b in zip(table.column("start").to_pylist(), table.column("end").to_pylist())]
        bins = best_fit(list(zip(length, table.column("source").to_pylist(), table.column("cluster").to_pylist())), capacity)
        used: dict[int, int] = {}
        offset = []
        for number, size in zip(bins, length):
            offset.append(used.get(number, 0))
            used[number] = offset[-1] + size
        base = table.column("pack")[0].as_py() << 32
        out = table.select(["doc_id", "piece", "start", "end"]).append_column("bin_id", pa.array([base + b for b in bins], pa.int64())) \
            .append_column("bin_offset", pa.array(offset, pa.int64())).append_column("bin_used", pa.array([used[b] for b in bins], pa.int64()))
        yield from out.combine_chunks().to_batches()
    return pack


def pack_documents(docs: DataFrame, length: Column, source: Column, cluster: Column, capacity: int = CAPACITY,
                   id_col: str = "doc_id") -> DataFrame:
    """Pack all of every document into bins of ``capacity`` units; ``length`` counts a document's units.

    Units are whatever the caller measures, such as characters or a tokenizer's tokens. A longer document is cut
    into pieces of ``capacity`` and a rest. NULL length counts as 0, and an empty document still gets a place; NULL sources
    and clusters conflict with nothing; repeated rows are packed each on their own.

    Returns one row per piece: ``doc_id, piece, start, end`` (units of the document), ``bin_id, bin_offset``
    (where in the bin it starts) and ``bin_used`` (units in use in the whole bin).
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), size.alias("size"), source.cast("string").alias("source"),
                        cluster.cast("string").alias("cluster"))
    last = F.greatest(F.ceil(F.col("size") / capacity).cast("long") - 1, F.lit(0))
    cut = whole.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")) \
        .select("doc_id", "source", "cluster", "piece", (F.col("piece") * capacity).alias("start"),
                F.least("size", (F.col("piece") + 1) * capacity).alias("end"), F.monotonically_increasing_id().alias("row"))
    pieces = stored(cut, "pieces")
    packs = max(1, -(-pieces.count() // PACK_PIECES))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(packs))) \
        .repartition("pack").sortWithinPartitions("pack", (F.col("start") - F.col("end")), "doc_id", "piece", "row")
    return dealt.mapInArrow(_pack(capacity), "doc_id long, piece long, start long, end long, bin_id long, bin_offset long, bin_used long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed by characters; exact copies form the duplicate clusters."""
    return pack_characters(read_table(spark, data_dir, "documents"))


def pack_characters(docs: DataFrame) -> DataFrame:
    """Pack ``doc_id, text, source`` rows into sequences of :data:`CAPACITY` characters, exact copies apart."""
    return pack_documents(docs, F.length(whole_text("text")), F.col("source"), F.xxhash64("text"))
