"""A table with the current row of each key, of which an update rewrites only the buckets that change.

Keys are dealt to a fixed number of buckets by hash.  ``bucket=<b>/version=<n>`` holds all rows of a bucket after update ``n``;
the newest version counts, and older ones stay for readers that have started.  Updates that bring nothing new write
nothing, so repeating one leaves the table as it is.  One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.dedup import latest_by_key
from epiframe.sources.tables import glob_folders

#: A task sorts about so many rows of a bucket; larger buckets are dealt to several tasks and files.
TASK_ROWS = 1 << 18


class CurrentState:
    """The row with the greatest ``order_by`` per key (ties: the greatest other columns).

    ``buckets`` is fixed for a table; choose it so that an update rewrites a convenient part.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_by: str, buckets: int = 16):
        self.spark, self.path, self.keys, self.order_by, self.buckets = spark, path, list(keys), order_by, buckets

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, or the newest one ``before`` an update."""
        newest: dict[int, int] = {}
        for folder in glob_folders(self.spark, f"{self.path}/rows/bucket=*/version=*"):
            bucket, version = (int(part.split("=")[1]) for part in folder.rsplit("/", 2)[1:])
            if before is None or version < before:
                newest[bucket] = max(version, newest.get(bucket, -1))
        return newest

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        if not versions:
            return None
        return self.spark.read.parquet(*[f"{self.path}/rows/bucket={b}/version={v}" for b, v in sorted(versions.items())])

    def rows(self) -> DataFrame | None:
        """The current row of every key; None before the first row."""
        return self._read(self.versions())

    def merge(self, updates: DataFrame, version: int | None = None) -> list[int]:
        """Merge rows into the table; returns the buckets that were rewritten.

        Rows are dealt to tasks by key before the newest are sought: reduce updates with very many rows per key first.

        ``version`` numbers the update, by default on from the last one.  A stream passes its batch, so that a batch repeated after a failure
        starts from what was there before it.
        """
        if version is None:
            version = max(self.versions().values(), default=-1) + 1
        before = self.versions(version)
        current, newest = self._read(before), self._newest(updates)
        if current is None:
            self._write(newest, version)
            return sorted(b for b, v in self.versions().items() if v == version)
        others = [c for c in updates.columns if c not in self.keys and c != self.order_by]
        value = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in [self.order_by, *others]])
        same = [F.col(f"u.{k}").eqNullSafe(F.col(f"c.{k}")) for k in self.keys]
        # Only what is new is kept from here on; it is written, so that it is found once.
        (newest.alias("u").join(current.withColumn("_known", F.lit(True)).alias("c"), same, "left")
         .where(F.col("c._known").isNull() | (value("u") > value("c"))).select("u.*")
         .write.mode("overwrite").parquet(f"{self.path}/changes/{version}"))
        changes = self.spark.read.parquet(f"{self.path}/changes/{version}")
        touched = sorted(r[0] for r in changes.select("bucket").distinct().collect())
        if touched:
            old = self._read({b: v for b, v in before.items() if b in touched})
            changes = changes.drop("bucket")
            self._write(self._newest(changes if old is None else old.unionByName(changes)), version)
        return touched

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The newest row per key and its ``bucket``, in tasks that hold a part of a bucket each, however large the table is."""
        parts = max(1, -(-rows.count() // (self.buckets * TASK_ROWS)))
        part = F.pmod(F.xxhash64(F.lit(parts), *self.keys), F.lit(parts))
        dealt = rows.withColumns({"bucket": self._bucket(), "_part": part}).repartition(self.buckets * parts, "bucket", "_part")
        return latest_by_key(dealt, ["bucket", "_part", *self.keys], self.order_by).drop("_part")

    def _write(self, rows: DataFrame, version: int) -> None:
        (rows.withColumn("version", F.lit(version))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(f"{self.path}/rows"))
