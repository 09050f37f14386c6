"""The cell table on disk.

Layout under the store folder:

* ``cells/``   Parquet partitioned by ``family`` and ``seq`` (the write that added the rows), with
  columns ``row_key, qualifier, value, version, written_at``.  Writes only ever append a new
  ``seq`` partition, so history is never rewritten.
* ``log/``     one small Parquet row per write or family drop: ``(seq, action, family, at)``.

Dropping a family records a drop marker at the current ``seq``: every cell of that family written
up to then is hidden from all later reads (the ``seq`` partitions are pruned at listing time), and
writing the family again later shows only the new cells.  Nothing is deleted.

Read-only base tables (for example an existing export of cells) can sit under the store: they
read as ``seq`` 0, so drops apply to them too.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import is_folder, make_folder

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version", "written_at"]
CELL_SCHEMA = ("row_key string, family string, qualifier string, value string, version bigint, "
               "written_at timestamp_ntz, seq bigint")
LOG_SCHEMA = "seq bigint, action string, family string, at timestamp_ntz"


class CellStore:
    """A versioned cell table at ``path`` over optional read-only ``base`` cell tables."""

    def __init__(self, spark: SparkSession, path: str, base: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = list(base)

    @property
    def cells_path(self) -> str:
        return f"{self.path}/cells"

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def _exists(self, path: str) -> bool:
        try:
            return is_folder(self.spark, path)
        except Exception:
            return False

    def create(self) -> CellStore:
        """Create the store's folders if they are absent; an empty folder reads as no cells."""
        for path in (self.log_path, self.cells_path):
            if not self._exists(path):
                make_folder(self.spark, path)
        return self

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _next_seq(self) -> int:
        last = self.log().agg(F.max("seq")).first()[0]
        return (last or 0) + 1

    def _append_log(self, seq: int, action: str, family: str | None) -> None:
        row = [(seq, action, family, None)]
        (self.spark.createDataFrame(row, LOG_SCHEMA).withColumn("at", F.localtimestamp())
         .write.mode("append").parquet(self.log_path))

    def raw_cells(self) -> DataFrame:
        """All stored rows, every version, including hidden ones, with their ``seq``."""
        own = self.spark.read.schema(CELL_SCHEMA).parquet(self.cells_path).select(*CELL_COLUMNS, "seq")
        out = own
        for b in self.base:
            base = (self.spark.read.parquet(b).select(*CELL_COLUMNS)
                    .withColumn("written_at", F.col("written_at").cast("timestamp_ntz"))
                    .withColumn("seq", F.lit(0).cast("bigint")))
            out = base.unionByName(out)
        return out

    def cells(self) -> DataFrame:
        """Visible cells, every version: rows of dropped families written before the drop are hidden.

        Drop markers are few (one per drop), so they are collected to build a partition filter that
        Spark applies while listing the ``family``/``seq`` folders.
        """
        drops = (self.log().where(F.col("action") == "drop_family")
                 .groupBy("family").agg(F.max("seq").alias("seq")).collect())
        rows = self.raw_cells()
        for d in drops:
            rows = rows.where(~((F.col("family") == d["family"]) & (F.col("seq") <= d["seq"])))
        return rows.select(*CELL_COLUMNS)

    def max_version(self) -> int | None:
        return self.cells().agg(F.max("version")).first()[0]

    def next_version(self) -> int:
        """A version greater than every stored version and not below the current time in ms."""
        now_ms = int(time.time() * 1000)
        current = self.max_version()
        return max(now_ms, (current or 0) + 1)

    def put(self, cells: DataFrame, version: int | None = None) -> int:
        """Append ``(row_key, family, qualifier, value)`` cells as a new version; returns it.

        Existing versions are never rewritten; the newest read returns these values.
        """
        self.create()
        version = self.next_version() if version is None else version
        seq = self._next_seq()
        out = cells.select("row_key", "family", "qualifier", F.col("value").cast("string").alias("value"),
                           F.lit(version).cast("bigint").alias("version"),
                           F.localtimestamp().alias("written_at"), F.lit(seq).cast("bigint").alias("seq"))
        out.write.mode("append").partitionBy("family", "seq").parquet(self.cells_path)
        self._append_log(seq, "put", None)
        return version

    def add_family(self, family: str) -> None:
        """Declare a family.  Families are partitions of the cell table, so this only records the
        event; cells written to the family afterwards are visible, earlier dropped ones are not."""
        self.create()
        self._append_log(self._next_seq(), "add_family", family)

    def drop_family(self, family: str) -> None:
        """Hide every cell of ``family`` written so far; later writes to it start afresh."""
        self.create()
        self._append_log(self._next_seq(), "drop_family", family)
