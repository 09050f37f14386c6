"""Operators over cumulative daily series: day totals, differences, revisions and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_values(df: DataFrame, keys: Sequence[str], day: str, order_by: str, values: Sequence[str]) -> DataFrame:
    """Per key and day, each value from the day's latest row by ``order_by`` (largest if tied)."""
    aggs = [F.max(F.struct(F.col(order_by), F.col(v))).getField(v).alias(v) for v in values]
    return df.groupBy(*keys, day).agg(*aggs)


def differences(df: DataFrame, keys: Sequence[str], day: str, value: str, name: str) -> DataFrame:
    """Change of ``value`` from the key's previous day; the first day keeps its own value.

    Negative changes (downward revisions) are kept.  The window is partitioned by the series key,
    whose length is the number of reported days.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    prev = F.lag(value).over(w)
    return df.withColumn(name, F.when(prev.isNull(), F.col(value)).otherwise(F.col(value) - prev))


def downward_revisions(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Days on which a cumulative value is lower than on the series' previous day.

    Returns the keys, ``day``, ``previous_value`` and ``value``.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    return (df.select(*keys, F.col(day), F.lag(value).over(w).alias("previous_value"), F.col(value).alias("value"))
            .where(F.col("value") < F.col("previous_value")))


def panel_gaps(df: DataFrame, entity: str, day: str) -> DataFrame:
    """Entity-days with no row, over every day from the least to the greatest day of the table.

    Each entity's row is exploded into the table-wide span of days (two scalar subqueries over the
    per-entity bounds) and the observed entity-days are anti-joined away.  Work grows with
    entities x days, the size of the panel itself.
    """
    per_entity = df.groupBy(entity).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    lo = per_entity.agg(F.min("_lo")).scalar()
    hi = per_entity.agg(F.max("_hi")).scalar()
    expected = per_entity.select(entity, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias(day))
    observed = df.select(F.col(entity), F.col(day)).distinct()
    return expected.join(observed, [entity, day], "left_anti")
