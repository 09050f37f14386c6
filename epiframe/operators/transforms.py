"""Row filters, cohort labels, ordering and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose key equals ``value`` exactly (case-sensitive; NULL never matches).

    An equality on a column reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(key) == F.lit(value))


def stack_metrics(df: DataFrame, key: str, metrics: Sequence[tuple[str, str]]) -> DataFrame:
    """Wide metric columns to long rows ``(key, position, metric, value)``, one scan.

    ``metrics`` lists ``(metric name, column)`` in their declared order; positions start at 1.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                        for name, col in metrics])
    return (df.select(key, F.posexplode(entries).alias("pos", "entry"))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("entry.metric").alias("metric"), F.col("entry.value").alias("value")))
