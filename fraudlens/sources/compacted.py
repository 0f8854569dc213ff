"""One table of current rows, folded from the append-only logs of the feature stream and of the score stream behind it.

Both logs are folders of Parquet files that only ever gain files. A fold takes the files that no earlier fold took, from
both logs at once, and commits the new rows together with the list of all files folded so far. A stop before that commit
leaves the old snapshot with its own list; a rerun then folds the same files again, so nothing is lost or counted twice.
Picking the latest version and adding up row counts give the same result in any order of arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.store import StoredTable

KEYS = ["trans_num", "copy_no"]
FEATURES = [
    "time_since_last_tx_sec", "tx_in_last_24h", "tx_in_last_7d", "avg_amt_in_last_24h", "avg_amt_in_last_7d",
    "ratio_to_avg_amt_in_last_7d", "ratio_to_avg_amt_in_last_24h", "avg_amt_historical", "amt_ratio_to_avg",
    "category_tx_count", "tx_with_same_merch_in_last_1h",
]
SCORES = ["model", "score"]
COLUMNS = [*KEYS, "feature_batch_id", *FEATURES, "score_batch_id", *SCORES, "feature_rows", "score_rows"]
#: Separates the rows of a snapshot from its list of folded files, which are committed together.
PART = "part"
ROWS, FILES = "rows", "files"


def _version(batch: str, columns: list[str]) -> Column:
    """A row's batch number and values as one sortable struct; NULL where the row comes from the other log."""
    return F.when(F.col(batch).isNotNull(), F.struct(batch, *columns))


def fold(*tables: DataFrame) -> DataFrame:
    """Current rows of any mix of snapshots and logs, each with the columns of :data:`COLUMNS` that it has.

    A row's current version is the one with the greatest batch number, with all its values; features and scores are
    versioned apart. One shuffle serves both, after each task has folded its own rows.
    """
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    latest = both.groupBy(*KEYS).agg(
        F.max(_version("feature_batch_id", FEATURES)).alias("f"), F.max(_version("score_batch_id", SCORES)).alias("s"),
        F.coalesce(F.sum("feature_rows"), F.lit(0)).alias("feature_rows"), F.coalesce(F.sum("score_rows"), F.lit(0)).alias("score_rows"))
    return latest.select(*KEYS, "f.feature_batch_id", *(F.col(f"f.{c}") for c in FEATURES),
                         "s.score_batch_id", *(F.col(f"s.{c}") for c in SCORES), "feature_rows", "score_rows")


class CompactedFeatures:
    """The snapshot under ``root`` and the logs that feed it."""

    def __init__(self, spark: SparkSession, root: str, feature_log: str, score_log: str):
        self.spark = spark
        self.table = StoredTable(spark, f"{root}/rows")
        self.reports = StoredTable(spark, f"{root}/reports")
        self.logs = {"feature": (feature_log, FEATURES), "score": (score_log, SCORES)}

    def read(self) -> DataFrame:
        """The current rows."""
        return self.table.read().where(F.col(PART) == ROWS).select(*COLUMNS)

    def _folded(self) -> set[str]:
        if not self.table.exists():
            return set()
        return {r["file"] for r in self.table.read().where(F.col(PART) == FILES).select("file").collect()}

    def compact(self) -> bool:
        """Fold the files that have arrived since the last fold; False when there are none."""
        folded, tables, new_files = self._folded(), [], []
        for kind, (path, columns) in self.logs.items():
            files = sorted(set(self.spark.read.parquet(path).inputFiles()) - folded)
            if files:
                rows = self.spark.read.parquet(*files)
                tables.append(rows.select(*KEYS, F.col("batch_id").alias(f"{kind}_batch_id"), *columns,
                                          F.lit(1).cast("long").alias(f"{kind}_rows")))
                new_files += files
        if not new_files:
            return False
        if folded:
            tables.append(self.read())
        listed = self.spark.createDataFrame([(f,) for f in sorted(folded | set(new_files))], "file string")
        snapshot = fold(*self._complete(tables)).withColumn(PART, F.lit(ROWS)) \
            .unionByName(listed.withColumn(PART, F.lit(FILES)), allowMissingColumns=True)
        self.table.replace(snapshot, partition_by=PART)
        self._report()
        return True

    def _complete(self, tables: list[DataFrame]) -> list[DataFrame]:
        """The tables, and an empty one that has every column."""
        kinds = {**dict.fromkeys(SCORES, "string"), "score": "double", "trans_num": "string"}
        kinds |= {c: "double" for c in FEATURES if c.startswith(("avg", "ratio", "amt"))}
        return [*tables, self.spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in COLUMNS))]

    def _report(self) -> None:
        """For each log its stored rows and the current rows that remain of them."""
        counts = self.read().agg(*(F.struct(F.lit(f"{kind}_batches").alias("log"), F.sum(f"{kind}_rows").alias("rows_before"),
                                            F.count(f"{kind}_batch_id").alias("rows_after")).alias(kind) for kind in self.logs))
        self.reports.replace(counts.select(F.inline(F.array(*self.logs))))
