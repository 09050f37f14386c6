"""Approximate aggregates built on mergeable sketches.

Sketch aggregates are combined per partition before the shuffle and merged after it, so their
memory per key is fixed however many rows the key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the theta sketch's nominal entries: a key with fewer than 2^14 distinct values is counted
# exactly (every 64-bit hash is kept); beyond that the relative standard error is about 0.8%.
THETA_LG_NOM = 14


def approx_distinct_by_key(df: DataFrame, key: str, value: str, name: str, lg_nom: int = THETA_LG_NOM) -> DataFrame:
    """Estimated number of distinct non-NULL values per key (one theta sketch per key).

    The sketch's memory is bounded by its nominal entries however many rows or values a key has,
    and sketches of partitions are merged after the shuffle.  Values are prefixed with one fixed
    character before hashing because the sketch skips empty strings, which are ordinary values here.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("v"), F.col(value).cast("string")), lg_nom)
    return df.groupBy(key).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key; each answer is a value present in the data whose rank is
    within ``1 / accuracy`` of the cohort size of the exact rank."""
    qs = list(quantiles.values())
    est = F.percentile_approx(F.col(value), qs, accuracy).alias("_q")
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(est)
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_values(df: DataFrame, column: str, share: float, name: str = "rows") -> DataFrame:
    """Values that account for at least ``share`` of all rows, with their row counts.

    Counts are exact: a partial and final count per value, after which the threshold is a scalar
    subquery over those same per-value counts, so no row list is gathered anywhere and the scan
    and its shuffle are shared.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name).cast("double") >= F.lit(share) * total)


def heavy_values(df: DataFrame, column: str, most: int = 1000) -> list:
    """Values, NULL included, with more than one in ``most`` of all rows, by one scan of the column and a sketch of fixed size."""
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(10 * most))
    rows, found = df.agg(F.count(F.lit(1)), top).first()
    return [value for value, count in found if count * most > rows]
