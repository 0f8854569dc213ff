"""Folders of raw pipe-delimited transaction files on any Hadoop-compatible file system.

A folder is read into the same ``(file_name, line_no, line)`` shape as a landing
table, so file selection, header handling and the malformed-line rules are
shared with :mod:`fraudlens.sources.landing`. Large files are read in several
blocks at once: each task numbers the lines of its own blocks, and the line
counts of a file's earlier blocks give the rest of the number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.session import materialize
from fraudlens.sources.landing import CUSTOMER_FILE


def transaction_file_paths(spark: SparkSession, folder: str) -> list[str]:
    """Every ``*.csv`` directly in ``folder`` except ``customers.csv``; none is an error."""
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    found = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isFile() and name.endswith(".csv") and name != CUSTOMER_FILE:
                found.append(status.getPath().toString())
    if not found:
        raise FileNotFoundError(f"no transaction file in {folder}")
    return sorted(found)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the folder's transaction files: ``file_name`` (parent/name), 1-based ``line_no``, ``line``.

    A final line feed does not start an extra line; carriage returns stay, as in
    the landing table, and are removed by the parser. An empty file has no lines.
    """
    text = spark.read.text(transaction_file_paths(spark, folder), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    placed = materialize(text.withColumn("place", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = F.split("path", "/")
    file_name = F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1))
    return placed.join(blocks, ["path", "block"]).select(
        file_name.alias("file_name"), (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")
