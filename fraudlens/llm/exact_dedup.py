"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced to one row per digest, a sort-merge
anti-join finds the digests the index lacks, and only those are appended, so the index is never rewritten or
shuffled. Only digests and ids move between tasks, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.tables import hex_digest, read_table, stored, whole_text
from fraudlens.session import scratch_path

BUCKETS = 64


@dataclass
class DigestIndex:
    """Digests of all texts kept so far, in ``path``; give the same ``buckets`` each time it is opened."""

    spark: SparkSession
    path: str
    buckets: int = BUCKETS
    table: str = field(default_factory=lambda: f"digest_index_{uuid4().hex[:12]}")

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE TABLE {self.table} (digest STRING, kept_id BIGINT) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def missing(self, groups: DataFrame) -> DataFrame:
        """The rows of ``groups`` whose digest the index lacks."""
        placed = groups.repartition(self.buckets, "digest")
        return placed.join(self.read().hint("merge"), "digest", "left_anti")

    def append(self, groups: DataFrame) -> None:
        (groups.select("digest", "kept_id").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index and say for each of its rows which row stands for its text.

    Texts are equal when identical; NULL counts as empty. A text that the index already holds keeps the row
    stored there; of a new text's rows the one with the largest id stays. A rerun of the same batch gives the
    same answer. Rows without an id are counted, and never stand for others unless no row of the text has an id;
    then ``keep_id`` is NULL and all of them are kept. Repeated rows with one id are kept or dropped together.
    Other columns are ignored. Returns ``doc_id, keep_id, group_size, kept, text_sha256``; group_size counts the
    batch's rows.
    """
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                              hex_digest(whole_text(text_col)).alias("digest")), "digests")
    groups = stored(rows.groupBy("digest").agg(F.max("doc_id").alias("kept_id"), F.count(F.lit(1)).alias("n")),
                    "digest-groups")
    index.append(index.missing(groups))
    decided = stored(groups.drop("kept_id").repartition(index.buckets, "digest")
                     .join(index.read().hint("merge"), "digest"), "digest-decisions")
    return rows.join(decided, "digest").select(
        "doc_id", F.col("kept_id").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("kept_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, decided through a fresh index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return deduplicate(read_table(spark, data_dir, "documents"), index)
