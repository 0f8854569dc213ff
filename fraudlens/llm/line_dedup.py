"""Incremental line deduplication: sharded cuckoo filters backed by an exact reference-count table.

The store keeps one row per distinct long line of each document, with +1 when the document was added and -1 when it
was deleted. Their sums are exact reference counts, so deleting documents undoes what adding them did. Beside the
table, one small cuckoo filter per shard of line hashes holds the lines that may be common. Deciding about a
line first asks its filter, which rejects almost all lines in memory; only the few that pass are shuffled and
counted exactly, so false positives cost time and never change a result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, read_table, stored, whole_text
from fraudlens.llm.text_hash import mix
from fraudlens.session import scratch_path, ship_package
from fraudlens.sources.store import StoredTable

LEAST_CHARS = 40
LEAST_DOCS = 5
SHARDS = 64
SLOTS = 4
MOST_KICKS = 200
#: Filters are sent to every task only up to this size; beyond it all lines are counted exactly.
FILTER_BYTES = 64 << 20

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, least_chars: int = LEAST_CHARS) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None if it is shorter than the limit."""
    line = line.strip(SPACE).lower()
    if len(line) < least_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < least_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """Sets of 64-bit keys as 16-bit fingerprints in buckets of four, with deletion; tables are added as they fill."""

    def __init__(self, tables: list[np.ndarray] | None = None) -> None:
        self.tables = tables or []

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(buckets - 1)
        prints = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = mix(keys) & mask
        return prints, first, first ^ (mix(prints.astype(np.uint64)) & mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            prints, first, second = self._places(keys, len(table))
            out |= (table[first] == prints[:, None]).any(axis=1) | (table[second] == prints[:, None]).any(axis=1)
        return out

    def add(self, keys: np.ndarray) -> None:
        for key in keys:
            if not (self.tables and self._put(self.tables[-1], key)):
                buckets = 2 * len(self.tables[-1]) if self.tables else 1 << max(4, math.ceil(math.log2(len(keys) / SLOTS / 0.9 + 1)))
                self.tables.append(np.zeros((buckets, SLOTS), dtype=np.uint16))
                self._put(self.tables[-1], key)

    def _put(self, table: np.ndarray, key: np.uint64) -> bool:
        prints, first, second = (x[0] for x in self._places(np.array([key], dtype=np.uint64), len(table)))
        for place in (first, second):
            free = np.flatnonzero(table[place] == 0)
            if len(free):
                table[place, free[0]] = prints
                return True
        moved, held = [], prints
        place = second
        for kick in range(MOST_KICKS):
            slot = kick % SLOTS
            moved.append((place, slot))
            held, table[place, slot] = table[place, slot], held
            place ^= mix(np.array([held], dtype=np.uint64))[0] & np.uint64(len(table) - 1)
            free = np.flatnonzero(table[place] == 0)
            if len(free):
                table[place, free[0]] = held
                return True
        for place, slot in reversed(moved):  # undo, so that no fingerprint is lost when the table is full
            held, table[place, slot] = table[place, slot], held
        return False

    def remove(self, keys: np.ndarray) -> None:
        for key in keys:
            for table in self.tables:
                prints, *places = (x[0] for x in self._places(np.array([key], dtype=np.uint64), len(table)))
                spot = next(((p, s) for p in places for s in np.flatnonzero(table[p] == prints)), None)
                if spot:
                    table[spot] = 0
                    break

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> CuckooFilter:
        return cls([np.frombuffer(p, dtype=np.uint16).reshape(-1, SLOTS).copy() for p in parts])


def _keys_of(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            own = {k for k in (line_key(x, least_chars) for x in (text or b"").split(b"\n")) if k}
            ids += [doc] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])


def _halves(keys: list[bytes]) -> np.ndarray:
    """The half of each digest that filters hold."""
    return np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)[:, 1]


def _update_filters(key: tuple, current: pd.DataFrame, crossed: pd.DataFrame) -> pd.DataFrame:
    """Apply the lines of one shard that crossed the threshold to its filter."""
    held = CuckooFilter.from_bytes(list(current["tables"].iloc[0]) if len(current) else [])
    halves, common = _halves(list(crossed["key"])), crossed["common"].to_numpy(dtype=bool)
    held.remove(halves[~common])
    held.add(halves[common])
    return pd.DataFrame({"shard": [key[0]], "tables": [held.to_bytes()]})


class LineStore:
    """Lines of all documents added and not deleted since, under ``root``; keep the parameters of a store fixed."""

    def __init__(self, spark: SparkSession, root: str, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS,
                 shards: int = SHARDS) -> None:
        self.spark, self.least_chars, self.least_docs, self.shards = spark, least_chars, least_docs, shards
        self.references = StoredTable(spark, f"{root}/references")
        self.filters = StoredTable(spark, f"{root}/filters")
        ship_package(spark)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of new documents."""
        least = self.least_chars
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        keys = texts.where(F.col("doc_id").isNotNull()).mapInArrow(lambda b: _keys_of(b, least), "doc_id long, key binary")
        self._change(keys.withColumn("delta", F.lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take back every reference of the given documents (a column ``doc_id``)."""
        own = self.references.read().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        live = own.groupBy("doc_id", "key").agg(F.sum("delta").alias("n")).where("n > 0")
        self._change(live.select("doc_id", "key", (-F.col("n")).cast("int").alias("delta")))

    def _change(self, rows: DataFrame) -> None:
        """Append reference rows and move the lines that became common or rare into or out of the filters."""
        new = stored(rows, "line-references")
        counts = new.groupBy("key").agg(F.sum("delta").alias("change")).withColumn("before", F.lit(0))
        if self.references.exists():
            before = self.references.read().join(counts.select("key"), "key", "left_semi") \
                .groupBy("key").agg(F.sum("delta").alias("before"))
            counts = counts.drop("before").join(before, "key", "left").fillna(0, ["before"])
        common = F.col("before") + F.col("change") >= self.least_docs
        crossed = counts.where(common != (F.col("before") >= self.least_docs)) \
            .select(self._shard().alias("shard"), "key", common.alias("common"))
        filters = self.filters.read() if self.filters.exists() else \
            self.spark.createDataFrame([], "shard int, tables array<binary>")
        updated = filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(
            _update_filters, filters.schema)
        self.filters.replace(updated)
        self.references.append(new, uuid4().hex)

    def _shard(self) -> Column:
        return F.pmod(F.crc32("key"), F.lit(self.shards)).cast("int")

    def maybe_common(self) -> DataFrame:
        """The reference rows whose line passes its shard's filter: all rows of common lines, and few others."""
        rows, filters = self.references.read(), self.filters.read()
        size = filters.select(F.sum(F.aggregate("tables", F.lit(0).cast("long"), lambda s, t: s + F.length(t)))).first()[0]
        if (size or 0) > FILTER_BYTES:
            return rows
        sent = self.spark.sparkContext.broadcast({r["shard"]: [bytes(t) for t in r["tables"]] for r in filters.collect()})

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {shard: CuckooFilter.from_bytes(tables) for shard, tables in sent.value.items()}
            for batch in batches:
                shard, half = batch.column("shard").to_numpy(), _halves(batch.column("key").to_pylist())
                keep = np.zeros(len(shard), dtype=bool)
                for number in held:
                    at = np.flatnonzero(shard == number)
                    keep[at] = held[number].contains(half[at])
                yield batch.select(["doc_id", "key", "delta"]).filter(pa.array(keep))

        return rows.withColumn("shard", self._shard()).mapInArrow(probe, rows.schema)

    def lines_to_drop(self) -> DataFrame:
        """Per document, the digests of common lines that a document with a larger id also holds."""
        live = stored(self.maybe_common().groupBy("key", "doc_id").agg(F.sum("delta").alias("n"))
                      .where("n > 0").drop("n"), "common-lines")
        common = stored(live.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
                        .where(F.col("n_docs") >= self.least_docs).drop("n_docs"), "reference-counts")
        return live.join(common, "key").where("doc_id < last_doc") \
            .groupBy("doc_id").agg(F.collect_list("key").alias("drop_keys"))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: bool = False) -> DataFrame:
        """``docs`` without the lines that many documents share, except in the document with the largest id.

        A line is compared without outer white space and with A-Z lower-cased. It is common if at least
        ``least_docs`` stored documents hold it and it has ``least_chars`` characters. The other lines stay as they
        are, joined by line feeds. NULL texts stay NULL and count as one empty line; rows without an id and
        documents that the store lacks stay whole; rows that share an id share its decisions. Returns the columns of
        ``docs``; with ``counts`` also ``n_lines`` and ``n_dropped``, in place of any columns of those names.
        """
        least = self.least_chars

        @F.arrow_udf("text string, n_dropped long")
        def drop_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
            out = []
            for text, drop in zip(texts.to_pylist(), keys.to_pylist()):
                lines, drop = (text or b"").split(b"\n"), set(drop or ())
                kept = [x for x in lines if line_key(x, least) not in drop] if drop else lines
                out.append({"text": b"\n".join(kept).decode("utf-8"), "n_dropped": len(lines) - len(kept)})
            return pa.array(out, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

        drops = self.lines_to_drop().toDF("_line_doc", "_line_keys")
        has, text = F.col("_line_keys").isNotNull(), whole_text(text_col)
        cut = docs.join(drops, F.col(id_col) == F.col("_line_doc"), "left") \
            .withColumn("_line_cut", drop_lines(F.when(has, F.col(text_col).cast("binary")), F.col("_line_keys")))
        columns = {c: F.col(c) for c in docs.columns}
        columns[text_col] = F.when(has, F.col("_line_cut.text")).otherwise(F.col(text_col))
        if counts:
            columns["n_lines"] = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
            columns["n_dropped"] = F.when(has, F.col("_line_cut.n_dropped")).otherwise(F.lit(0)).cast("long")
        return cut.select(*(value.alias(name) for name, value in columns.items()))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that many documents share, dropped from all but one: line counts and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    store = LineStore(spark, scratch_path(spark, "lines"))
    store.add(docs)
    return store.clean(docs, counts=True).select("doc_id", "n_lines", "n_dropped", hex_digest(whole_text("text")).alias("kept_sha256"))
