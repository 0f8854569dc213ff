"""Stored tables with all-or-nothing replacement and idempotent appends.

A table lives in a folder::

    <root>/version=<seq>/            full snapshots; the newest committed one is current
    <root>/batch=v<seq>-<id>/        batches appended on top of snapshot <seq>, each written once

A table may start from an external base folder (snapshot 0), such as an
existing Parquet table, which is read but never written.

A snapshot or batch counts only once Spark's commit has written its
``_SUCCESS`` marker, so readers never see a half-written replacement, and a
rerun after a failure rewrites the uncommitted folder instead of adding a
second copy. Nothing is ever deleted: earlier snapshots stay for readers that
already hold them and for rollback.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(name)
    return sorted(names)


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(hpath))


@dataclass
class StoredTable:
    """A table folder with versioned snapshots and appended batches."""

    spark: SparkSession
    root: str
    base: str | None = None

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def versions(self) -> list[str]:
        names = [n for n in _children(self.spark, self.root, "version=")
                 if _committed(self.spark, f"{self.root}/{n}")]
        return sorted(names, key=_seq)

    def current_seq(self) -> int:
        versions = self.versions()
        return _seq(versions[-1]) if versions else 0

    def batches(self) -> list[str]:
        """Committed batches appended on top of the current snapshot."""
        tag = f"batch=v{self.current_seq():08d}-"
        return [n for n in _children(self.spark, self.root, tag)
                if _committed(self.spark, f"{self.root}/{n}")]

    def exists(self) -> bool:
        return bool(self.base or self.versions() or self.batches())

    def current_version_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else self.base

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """The current snapshot plus the batches appended to it (optionally without one batch id)."""
        paths = []
        current = self.current_version_path()
        if current:
            paths.append(current)
        paths.extend(f"{self.root}/{b}" for b in self.batches()
                     if exclude_batch is None or not b.endswith(f"-{exclude_batch}"))
        if not paths:
            raise FileNotFoundError(f"no committed data under {self.root}")
        frames = [self.spark.read.parquet(p) for p in paths]
        out = frames[0]
        for extra in frames[1:]:
            out = out.unionByName(extra, allowMissingColumns=True)
        return out

    def replace(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as a new snapshot; it becomes current only once fully committed.

        Batches of older snapshots are not part of the new one, so a replacement
        built from ``read()`` switches readers over in one step.
        """
        all_versions = _children(self.spark, self.root, "version=")
        seq = max([_seq(n) for n in all_versions], default=0) + 1
        path = f"{self.root}/version={seq:08d}"
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        return path

    def committed_ids(self) -> set[str]:
        """The ids of all batches ever committed, under any snapshot."""
        return {n.split("-", 1)[1] for n in _children(self.spark, self.root, "batch=")
                if _committed(self.spark, f"{self.root}/{n}")}

    def has_batch(self, batch_id: str) -> bool:
        """Whether a batch with this id was ever committed, under any snapshot."""
        return batch_id in self.committed_ids()

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Write ``df`` as batch ``batch_id`` unless a batch with that id was ever committed.

        Returns False when it was, so a rerun never adds the same batch twice.
        """
        if self.has_batch(batch_id):
            return False
        path = f"{self.root}/batch=v{self.current_seq():08d}-{batch_id}"
        df.write.mode("overwrite").parquet(path)
        return True


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _seq(name: str) -> int:
    return int(name.split("=", 1)[1])
