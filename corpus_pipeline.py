"""Prepares a text corpus for training: from raw documents to packed sequences, in five stages.

Each stage takes what the one before kept, written as Parquet in between, so a lost executor or a rerun of one stage
never repeats the others. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.decontamination import find_contamination
from fraudlens.llm.line_dedup import LineStore
from fraudlens.llm.near_dedup import near_duplicates
from fraudlens.llm.packing import pack_characters
from fraudlens.llm.quality import KEEP_SCORE, QualityModel
from fraudlens.llm.tables import read_table, stored
from fraudlens.session import scratch_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id is not among the ``doc_id`` of ``rejected``; rows without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labelled ones."""
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= KEEP_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many of them share; ``n_chars`` follows the text."""
    store = LineStore(spark, scratch_path(spark, "lines"))
    store.add(docs)
    cleaned = store.clean(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return _without(docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("size(spans) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_characters(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
