"""Benchmark decontamination with one Aho-Corasick automaton over normalised test questions and answers.

Texts are normalised byte by byte (A-Z lower-cased, everything but letters, digits and non-ASCII characters to spaces),
so every position in the normalised text is also a position in the original. Each benchmark item gives its windows of
consecutive words; the automaton finds all windows in one scan of a document.

A benchmark is small next to a corpus, but its size is checked: items are dealt into blocks whose windows take at most
:data:`BLOCK_CHARS` characters, and each block has its own automaton and scan. Usually there is one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, read_table, stored
from fraudlens.llm.text_hash import byte_table
from fraudlens.session import ship_package

WINDOW_WORDS = 10
BLOCK_CHARS = 32 << 20

#: Every ASCII character that is not a letter or digit separates words.
WORDS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)

SPANS = "array<struct<first:int,last:int,start:int,end:int>>"
HITS = pa.schema([("row_id", pa.int64()), ("n_words", pa.int64()),
                  ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")]))),
                  ("items", pa.list_(pa.int64()))])


def windows(text: bytes, width: int) -> set[str]:
    """Runs of ``width`` words of a normalised text, or all its words if there are fewer, as delimited strings."""
    words = text.translate(WORDS).split()
    return {(b" " + b" ".join(words[i:i + width]) + b" ").decode("latin-1")
            for i in range(max(1, len(words) - width + 1))} if words else set()


def _scanner(block: list[tuple[int | None, bytes]], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        owners: dict[str, set] = {}
        for item, text in block:
            for window in windows(text, width):
                owners.setdefault(window, set()).add(item)
        automaton = ahocorasick.Automaton()
        for window, items in owners.items():
            automaton.add_word(window, (window.count(" ") - 1, items))
        automaton.make_automaton()
        for batch in batches:
            rows = [_hits(text, automaton if owners else None) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), *(pa.array([r[i] for r in rows], HITS.types[i + 1]) for i in range(3))], schema=HITS)
    return scan


def _hits(text: bytes | None, automaton) -> tuple[int, list[dict], list[int]]:
    """Word count, runs of words inside found windows (with their code-point offsets), and the items found."""
    flat = (text or b"").translate(WORDS)
    words = flat.split()
    found = list(automaton.iter((b" " + b" ".join(words) + b" ").decode("latin-1"))) if automaton and words else []
    if not found:
        return len(words), [], []
    gaps = np.cumsum([0] + [len(w) + 1 for w in words])
    last = np.searchsorted(gaps, [end for end, _ in found])
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(hit, last - [count for _, (count, _) in found], 1)
    np.add.at(hit, last, -1)
    inside = np.concatenate(([False], np.cumsum(hit[:-1]) > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
    data = np.frombuffer(b" " + flat + b" ", dtype=np.uint8) != 32
    borders = np.flatnonzero(data[1:] != data[:-1])
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
    spans = [{"first": a, "last": b, "start": int(chars[borders[2 * a]]), "end": int(chars[borders[2 * b - 1]])}
             for a, b in edges]
    return len(words), spans, sorted({i for _, (_, items) in found for i in items if i is not None})


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The benchmark's items in blocks of bounded size; a single longer item is a block of its own."""
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text) * width > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text) * width
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", width: int = WINDOW_WORDS) -> DataFrame:
    """Passages of every document that repeat ``width`` consecutive words of a benchmark item.

    An item of fewer words counts when all of them occur together. NULL and wordless texts have no words and no
    hits; items without an id still mark passages but are not listed; repeated rows each get their own result, and an
    empty benchmark hits nothing. Other columns are ignored.

    Returns ``doc_id, n_words, spans, items``: spans have first and last word (exclusive) and start and end in code
    points of the original text; items are the ids found, ascending.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"row_id long, n_words long, spans {SPANS}, items array<long>"
    blocks = list(_blocks(benchmark, item_col, "text", width))
    if len(blocks) == 1:
        return texts.mapInArrow(_scanner(blocks[0], width), schema).withColumnRenamed("row_id", "doc_id")
    # Each row has a number of its own while the blocks' results are put together, since ids may repeat or be missing.
    keyed = stored(texts.select(F.monotonically_increasing_id().alias("key"), "row_id", "text"), "numbered-texts")
    scans = [stored(keyed.select(F.col("key").alias("row_id"), "text").mapInArrow(_scanner(b, width), schema), "benchmark-scan") for b in blocks]
    merged = reduce(DataFrame.unionByName, scans).groupBy(F.col("row_id").alias("key"), "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return keyed.select("key", F.col("row_id").alias("doc_id")).join(merged, "key").drop("key")


def count_hit_words(spans: Column) -> Column:
    """Words inside any span; spans of several scans, ordered by first word, may overlap."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["upto"], x["last"]).alias("upto"),
        (s["n"] + F.greatest(x["last"] - F.greatest(s["upto"], x["first"]), F.lit(0))).alias("n")), lambda s: s["n"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", count_hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        hex_digest(F.array_join(names, ",")).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
