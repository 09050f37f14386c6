"""Keyed aggregates.

Every operator here is a single ``groupBy().agg()`` so Spark plans a partial aggregate before the
shuffle (map-side combine) and a final one after it: a key that holds a third of all rows is
reduced to one partial row per input partition before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.expressions import count_where, flag_set, percent, safe_divide


def sum_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
               count_as: str | None = None) -> DataFrame:
    """Sum each measure per key; integer measures are summed as 64-bit integers.

    NULL measures are skipped; a key whose measure is NULL on every row gets NULL.
    """
    aggs: list[Column] = []
    types = dict(df.dtypes)
    for v in values:
        col = F.col(v).cast("bigint") if types[v] in ("int", "smallint", "tinyint", "bigint") else F.col(v)
        aggs.append(F.sum(col).alias(v))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def argmax_by_key(df: DataFrame, key: str, label: str, value: str) -> DataFrame:
    """Per key, the label with the largest positive value and that value.

    Ties go to the label that is smallest in binary order.  A key whose values are all zero or
    negative gives the empty label and 0.  ``min`` over ``(-value, label)`` is an ordinary
    aggregate, so it is combined partially before the shuffle.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(label).alias("label"))).alias("best")
    return (df.groupBy(key).agg(best)
            .select(key,
                    F.when(-F.col("best.neg") > 0, F.col("best.label")).otherwise(F.lit("")).alias(label),
                    F.greatest(-F.col("best.neg"), F.lit(0)).cast(df.schema[value].dataType).alias(value)))


def latest_by_key_columns(order_by: str, values: Sequence[str]) -> list[Column]:
    """Aggregate expressions giving each value from the row with the greatest ``order_by``.

    Among rows sharing that greatest ``order_by``, the largest value wins.  Never a plain
    maximum of the value: a cumulative counter revised downward keeps its latest value.
    """
    return [F.max(F.struct(F.col(order_by), F.col(v))).getField(v).alias(v) for v in values]


def count_periods(df: DataFrame, rows_per_period: int) -> DataFrame:
    """One row: the table's row count and that count integer-divided by ``rows_per_period``."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count"), F.floor(n / F.lit(rows_per_period)).cast("bigint").alias("days"))


def rate_per_period(df: DataFrame, key: str, flows: dict[str, str], counters: dict[str, str],
                    order_by: str, rows_per_period: int) -> DataFrame:
    """Per key: each flow's sum and each counter's latest value, divided by one global period count.

    The period count is the whole table's row count integer-divided by ``rows_per_period``; it is
    not corrected for keys with missing periods.  It is summed from the per-key row counts of the
    same aggregate, so the table is scanned and shuffled once; the summing window runs over one row
    per key (regions), not over the table's rows.  A period count of 0 gives NULL.  ``flows`` and
    ``counters`` map output names to input columns.
    """
    aggs = [F.sum(F.col(src)).alias(f"_sum_{name}") for name, src in flows.items()]
    aggs += [F.max(F.struct(F.col(order_by), F.col(src))).getField(src).alias(f"_last_{name}")
             for name, src in counters.items()]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    per_key = df.groupBy(key).agg(*aggs)
    periods = F.floor(F.sum("_rows").over(Window.partitionBy()) / F.lit(rows_per_period))
    with_periods = per_key.withColumn("_periods", periods)
    outs = [safe_divide(F.col(f"_sum_{name}"), F.col("_periods")).alias(name) for name in flows]
    outs += [safe_divide(F.col(f"_last_{name}"), F.col("_periods")).alias(name) for name in counters]
    return with_periods.select(key, *outs)


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sum of the non-NULL values divided by their count, per key; NULL when all are NULL."""
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name))


def flag_prevalence_columns(flags: Sequence[str], total: Column, yes: str = "1",
                            prefix: str = "pct_") -> list[Column]:
    """Percentage of rows whose flag equals ``yes`` for each flag.  Every other code, unknowns
    included, stays in the denominator, and a flag nobody has gives 0.0."""
    return [percent(count_where(flag_set(f, yes)), total).alias(f"{prefix}{f}") for f in flags]


def collect_metric_vector(df: DataFrame, key: str, metrics: Sequence[str], name: str = "metrics",
                          optional: dict[str, Column] | None = None) -> DataFrame:
    """Gather wide metric columns into one ordered array per key.

    Each metric keeps its declared position; a metric listed in ``optional`` is appended only where
    its condition holds, so it can never shift another metric.
    """
    optional = optional or {}
    base = F.array(*[F.col(m).cast("double") for m in metrics if m not in optional])
    out = base
    for m, cond in optional.items():
        out = F.when(cond, F.concat(out, F.array(F.col(m).cast("double")))).otherwise(out)
    return df.select(key, out.alias(name))
