"""De-duplication, upserts and change detection over keyed, versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.sketches import heavy_values


def distinct_rows(df: DataFrame, count_as: str | None = None, within: str | None = None) -> DataFrame:
    """One row per distinct combination of all columns, NULLs equal to NULLs.

    With ``count_as``, also the number of input rows each output row stands for.  With ``within``, the first column, its
    values keep their rows together and in the order of the columns, so a window over them needs no second shuffle.
    """
    if count_as is not None:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))
    if within is None:
        return df.distinct()
    heavy = heavy_values(df, within)
    if heavy:  # their copies are combined before all rows of a value meet in one task
        is_heavy = F.coalesce(F.col(within).isin([v for v in heavy if v is not None]), F.lit(None in heavy))
        df = df.where(~is_heavy).unionByName(df.where(is_heavy).distinct())
    copies = Window.partitionBy(*df.columns).orderBy(F.lit(0))
    return df.repartition(within).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def count_distinct_rows(df: DataFrame, keys: Sequence[str], count_as: str) -> DataFrame:
    """``keys`` of every distinct row, with the number of input rows it stands for.

    The other columns are told apart by two 64-bit hashes, so tasks hold and shuffle no wide rows.  Hashes pass over
    nulls, so whether a column is null is hashed with it.
    """
    others = [x for c in df.columns if c not in keys for x in (F.col(c).isNull(), F.col(c))]
    digests = [F.xxhash64(F.lit(seed), *others).alias(f"_digest_{seed}") for seed in (1, 2)]
    return df.select(*keys, *digests).groupBy(*keys, "_digest_1", "_digest_2").agg(F.count(F.lit(1)).alias(count_as)).select(*keys, count_as)


def one_per_key(df: DataFrame, keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key where rows sharing the key are known to be identical copies.

    Spark keeps any one row of each key after a partial de-duplication before the shuffle.
    """
    if count_as is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    aggs = [F.first(c, ignorenulls=False).alias(c) for c in others]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_as)).select(*df.columns, count_as)


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` per key, all columns kept.

    Implemented as a ``max`` over a struct led by ``order_by``: an ordinary aggregate that Spark
    combines partially before the shuffle, so a key with many versions is reduced on the map side
    instead of being sorted whole in one task.  Rows that tie on ``order_by`` must be identical.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    latest = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_latest")
    return (df.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_by, *others]])
            .select(*df.columns))


def latest_value(df: DataFrame, keys: Sequence[str], order_by: Column, value: Column, name: str) -> DataFrame:
    """One ``value`` per key, from the row with the greatest ``order_by``, which must be a number and comes first if null.

    If the value is a number too, Spark aggregates by hash and keeps two numbers per key instead of
    sorting whole rows.  Rows that tie on ``order_by`` must be identical.
    """
    return df.groupBy(*keys).agg(F.max_by(value, F.coalesce(order_by, F.lit(-(1 << 63)))).alias(name))


def consecutive_changes(df: DataFrame, key: str, order_by: str, watched: Sequence[str]) -> DataFrame:
    """Consecutive versions of a key whose watched columns differ (NULL-safe).

    Rows are ``(key, previous_<order_by>, <order_by>, old_<col>, new_<col>...)``.  The window is
    partitioned by the key, so one key's versions are ordered in one task; a key has few versions.
    """
    w = Window.partitionBy(key).orderBy(order_by)
    prev = {c: F.lag(c).over(w) for c in [order_by, *watched]}
    cols = [F.col(key), prev[order_by].alias(f"previous_{order_by}"), F.col(order_by)]
    for c in watched:
        cols += [prev[c].alias(f"old_{c}"), F.col(c).alias(f"new_{c}")]
    changed = None
    for c in watched:
        diff = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = diff if changed is None else changed | diff
    return df.select(*cols).where(F.col(f"previous_{order_by}").isNotNull() & changed)
