"""Session helpers: building a session, the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fraudlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off.

    On a cluster, pass ``master=None`` and let the launcher decide; the shuffle
    partition count should then be sized so one partition stays well under an
    executor's memory (AQE coalesces small ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Reads the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``.
    Only a local-mode session with neither set gets a private temporary folder;
    on a cluster a missing setting is an error, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fraudlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where two jobs must see exactly the same rows (a sort and the offsets
    derived from it), and where a lost executor must not force recomputing a
    long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fraudlens-{name}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs keep their stored tables unless told otherwise.

    ``fraudlens.warehouse.dir`` when set; otherwise a fresh folder under the
    shared checkpoint folder, so each run of a query works on its own copy.
    """
    configured = spark.conf.get("fraudlens.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return scratch_path(spark, "warehouse")


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run its Arrow functions.

    When the package is installed on every node nothing is needed; when it runs
    from a source checkout, a zip of it is added with ``addPyFile`` once per
    application, and Spark distributes it to the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="fraudlens-pkg-"), "fraudlens.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
