"""Compresses embedding vectors to short codes: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted on all vectors by Lloyd's rounds in exact integer arithmetic. Each vector keeps its codes and
exact distances in a written table between rounds. Where the assigned entry did not move in a round, the stored distance
still holds, so only entries that moved are compared with it; every other part is compared with the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, read_table, stored
from fraudlens.session import ship_package

#: Vectors compared with a codebook at once, which bounds a task's memory.
ROWS = 4096
#: Scaled components are clipped here, so that the squared distances of a vector add up within 64 bits.
LARGEST = 1 << 26
#: Float arithmetic is exact up to this bound.
EXACT = 1 << 53


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part; and which of them moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def digest_text(self) -> str:
        return ",".join(map(str, self.entries.ravel().tolist()))

    def updated(self, sums: list) -> Codebooks:
        """Entries replaced by the floor of their parts' mean; rows of ``sums`` hold part, entry, count and component sums."""
        entries = self.entries.copy()
        for part, entry, count, totals in sums:
            entries[part, entry] = [total // count for total in totals]
        return Codebooks(entries, (entries != self.entries).any(axis=2))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between each row of ``parts`` and each of ``entries``."""
    largest = max((int(np.abs(a).max()) for a in (parts, entries) if a.size), default=0)
    kind = np.float64 if 4 * largest * largest * max(parts.shape[1], 1) < EXACT else object
    x, c = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)[None, :]).astype(np.int64)


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Move the parts at one position to their nearest entries, in place; the lower of equally near entries wins.

    ``codes`` and ``errors`` hold the assignment before ``entries`` moved, and each part's exact distance then.
    """
    stale = moved[codes]
    rescan = np.flatnonzero(stale)
    if rescan.size:
        distance = _distances(parts[rescan], entries)
        codes[rescan] = distance.argmin(axis=1)
        errors[rescan] = distance.min(axis=1)
    active, steady = np.flatnonzero(moved), np.flatnonzero(~stale)
    if active.size and steady.size:
        distance = _distances(parts[steady], entries[active])
        challenger, gap = active[distance.argmin(axis=1)], distance.min(axis=1)
        wins = (gap < errors[steady]) | ((gap == errors[steady]) & (challenger < codes[steady]))
        codes[steady[wins]] = challenger[wins]
        errors[steady[wins]] = gap[wins]


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _assigner(books: Codebooks):
    """Assigns batches of ``vector`` (with ``codes`` and ``errors`` once they have them) anew."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, width = books.entries.shape
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                vectors = _matrix(batch["vector"], np.int64).reshape(len(batch), n_parts, width)
                first = batch["codes"].null_count > 0
                codes = np.zeros((len(batch), n_parts), np.int64) if first else _matrix(batch["codes"], np.int64)
                errors = np.zeros((len(batch), n_parts), np.int64) if first else _matrix(batch["errors"], np.int64)
                for p in range(n_parts):
                    moved = np.ones(books.moved.shape[1], bool) if first else books.moved[p]
                    reassign(vectors[:, p], codes[:, p], errors[:, p], books.entries[p], moved)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"],
                                                  _lists(codes.astype(np.int32)), _lists(errors)],
                                                 ["vec_id", "label", "vector", "codes", "errors"])
    return assign


def _adder(n_parts: int, n_entries: int, width: int):
    """Adds up a task's parts by position and entry, so that only codebook-sized tables leave it."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        for batch in batches:
            slot = (_matrix(batch["codes"], np.int64) + np.arange(n_parts) * n_entries).ravel()
            counts += np.bincount(slot, minlength=len(counts))
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            if used.size:
                sums[used] += np.add.reduceat(_matrix(batch["vector"], np.int64).reshape(-1, width)[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used // n_entries), pa.array(used % n_entries), pa.array(counts[used]),
                                          _lists(sums[used])], ["part", "entry", "n", "sums"])
    return add


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that turn them back into approximate vectors.

    Components are scaled and rounded down to integers. The codebooks start as the parts of the ``entries`` vectors with
    the smallest ids (a NULL id comes last, equal ids by their vectors) and take ``rounds`` rounds. A vector that is NULL
    or holds a NULL, NaN or infinite component is left out; shorter vectors count as ending in zeros, as do all if their
    length is no multiple of ``parts``. Scaled components beyond ±2^26 count as that. Repeated rows are all kept, and other
    columns are ignored. An empty table gives no rows and empty codebooks.

    Returns ``vec_id, label, codes, errors``, the last two by part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    bound = float(LARGEST)
    scaled = F.transform(F.col(vector_col), lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(bound)),
                                                                F.lit(-bound)).cast("int"))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), scaled.alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    state = kept.select("vec_id", "label", padded.alias("vector"), F.lit(None).cast("array<int>").alias("codes"),
                        F.lit(None).cast("array<bigint>").alias("errors"))
    seeds = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([s["vector"] for s in seeds], dtype=np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], dtype=bool))
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigner(books), state.schema), "vector-codes")
        sums = state.select("vector", "codes").mapInArrow(_adder(*start.shape), "part bigint, entry bigint, n bigint, sums array<bigint>") \
            .groupBy("part", "entry").agg(F.sum("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))))
        books = books.updated(sums.collect())
    coded = state.mapInArrow(_assigner(books), state.schema).drop("vector")
    return stored(coded, "vector-codes"), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings that share its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = coded.select("vec_id", "label", code.alias("code"),
                        F.aggregate("errors", F.lit(0).cast("bigint"), lambda total, e: total + e).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("shared_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("shared_label"))).select(
        "vec_id", "code", "error", "label_error", hex_digest(F.lit(books.digest_text())).alias("codebooks_sha256"))
