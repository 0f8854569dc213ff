"""Sharding by extendible hashing: shards of bounded bytes, found by splitting only what is too large.

Every document has a string of hash bits. The directory starts with one bucket; a bucket over the byte limit splits
on the next bit, and only such buckets do, until every shard fits. Sizes are summed per prefix before they are
shuffled, and one pass over them settles :data:`STEP` bits; only rows of buckets that are still too large enter the
next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.tables import read_table, stored, whole_text
from fraudlens.session import scratch_path

SHARD_BYTES = 16 << 20
STEP = 8
ALL_BITS = 128


def _hash_bits(*columns: Column | str) -> Column:
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def _directory(sizes: DataFrame, depth: int, limit: int) -> DataFrame:
    """For each prefix of ``depth + STEP`` bits, the length of the shard name it falls under; NULL if still too large.

    A prefix splits while it holds over ``limit`` bytes and more than one row. All prefixes of one parent, at most
    ``2 ** STEP``, are compared in one place.
    """
    cells = sizes.groupBy(F.left("bits", F.lit(depth + STEP)).alias("cell")) \
        .agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows")) \
        .withColumn("parent", F.left("cell", F.lit(depth)))
    splits = F.lit(0)
    for bits in range(STEP + 1):
        under = Window.partitionBy("parent", F.left("cell", F.lit(depth + bits)))
        splits += F.when((F.sum("n_bytes").over(under) > limit) & (F.sum("n_rows").over(under) > 1), 1).otherwise(0)
    return cells.select("cell", splits.alias("splits")) \
        .select("cell", F.when(F.col("splits") <= STEP, F.col("splits") + depth).alias("length"))


def assign_shards(docs: DataFrame, key_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Add a column ``shard`` to every row so that no shard holds more than ``limit`` UTF-8 bytes of text.

    A single text above the limit has a shard of its own. A row's bits come from its key and text, so it lands in
    the same shard each time; exact repeats of a row are told apart by their position in ``docs``, which must
    therefore be a table or another frame that reads the same each time. NULL keys and texts are allowed, and an empty
    table gives no shards. All other columns are kept; a column named ``shard`` is replaced.
    """
    bits = F.concat(_hash_bits(*key_cols, text_col), _hash_bits(F.monotonically_increasing_id()))
    rows = docs.drop("shard").withColumn("_bits", bits)
    sizes = stored(rows.select(F.col("_bits").alias("bits"), F.octet_length(whole_text(text_col)).alias("n_bytes")), "sizes")
    length = F.lit(None).cast("int")
    for depth in range(0, ALL_BITS, STEP):
        directory = stored(_directory(sizes, depth, limit), "directory")
        cell, found = f"_cell{depth}", f"_length{depth}"
        rows = rows.withColumn(cell, F.left("_bits", F.lit(depth + STEP))) \
            .join(directory.toDF(cell, found), cell, "left").drop(cell)
        length = F.coalesce(length, F.col(found))
        large = directory.where(F.col("length").isNull())
        if large.isEmpty():
            break
        sizes = sizes.join(large.select(F.col("cell").alias("_cell")),
                           F.left("bits", F.lit(depth + STEP)) == F.col("_cell"), "left_semi")
    name = F.concat(F.lit("s"), F.left("_bits", F.coalesce(length, F.lit(ALL_BITS))))
    return rows.select(*docs.drop("shard").columns, name.alias("shard"))


def write_shards(docs: DataFrame, path: str, key_cols: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                 limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` with one folder per shard, and return the written table."""
    sharded = assign_shards(docs, key_cols, text_col, limit)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards and say where each one is: ``doc_id, shard, n_bytes``."""
    written = write_shards(read_table(spark, data_dir, "documents"), scratch_path(spark, "shards"))
    return written.select("doc_id", "shard", F.octet_length(whole_text("text")).cast("long").alias("n_bytes"))
