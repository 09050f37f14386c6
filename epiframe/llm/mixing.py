"""Mix sources to target weights, fitted to the word by subset sums over document lengths.

Each source gets a share of the total by its weight, up to ``max_repeats`` times its own size; what
a capped source can't take is shared again among the others.  A source's target is then met with
whole documents: full copies first, then an even part of the documents of every length, and for the
budget that is left a bounded knapsack over the counts of documents by exact length.  Which
documents of a length are taken depends on a seeded hash only, so reruns agree.

Defined results: null texts have size 0 and are never taken; a null source is a source of its own,
ordered last; an empty table gives an empty table; rows that repeat a ``doc_id`` are rows of their
own with the same draw; clashing columns of the input are kept apart by the names used here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents of one source and length are counted in so many seeded parts, so that no task ranks them all.
PARTS = 1024
#: Largest rest of a budget, in words, that the knapsack fills; what is above it is met greedily.
KNAPSACK_WORDS = 1 << 16


def document_size(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Targets that sum to all sizes by weight, none above ``max_repeats`` times its size."""
    targets, free, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n > 0}, float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        capped = {i for i in free if left * weights[i] / total > max_repeats * sizes[i]}
        if not capped:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in capped:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in capped)
        free -= capped
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as can be.

    An even part of every length comes first, then single documents from the longest down while the
    rest is large, then a bounded knapsack whose reachable sums are the bits of one integer.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return counts.astype(np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((taken * lengths).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    reachable, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i in order[::-1]:
        free, size, part = int(min(counts[i] - taken[i], left // lengths[i])), int(lengths[i]), 1
        while free > 0 and not reachable >> left & 1:
            n = min(part, free)
            steps.append((i, n, reachable))
            reachable |= reachable << n * size & mask
            free, part = free - n, part * 2
    at = reachable.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def _targets(totals: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """Target of every source, from one row per source."""
    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(key=[(s is None, (s or "").encode("utf-32-be")) for s in rows["_source"]]).sort_values("key")
        rows["_target"] = share_out([int(n) for n in rows["_source_size"]], [weights[i % len(weights)] for i in range(len(rows))], max_repeats)
        return rows[["_source", "_source_size", "_target"]]

    return totals.groupBy().applyInPandas(shared, "_source string, _source_size long, _target double")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3,
                seed: int = 20240229) -> DataFrame:
    """All input rows with ``_size``, ``_source_size``, ``_target`` and ``_copies`` (0 to ``max_repeats``)."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int")
    rows = (documents.withColumn("_size", document_size(F.col("text"))).withColumn("_source", F.col("source").cast("string"))
            .withColumn("_part", draw))
    by_part = rows.groupBy("_source", "_size", "_part").agg(F.count(F.lit(1)).alias("_n"))
    by_length = by_part.groupBy("_source", "_size").agg(F.sum("_n").alias("_n"))
    targets = _targets(by_length.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_n")).alias("_source_size")),
                       list(weights), max_repeats)

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["_source_size"].iloc[0]), float(group["_target"].iloc[0])
        full = min(int(target // size), max_repeats) if size else 0
        sized = group[group["_size"] > 0]
        more = fill_budget(sized["_size"].to_numpy(np.int64), sized["_n"].to_numpy(np.int64), round(target - full * size) if full < max_repeats else 0)
        return pd.DataFrame({"_source": sized["_source"], "_size": sized["_size"], "_full": full, "_more": more})

    plan = (by_length.join(targets, by_length["_source"].eqNullSafe(targets["_source"])).drop(targets["_source"])
            .groupBy("_source").applyInPandas(fitted, "_source string, _size long, _full int, _more long"))
    # Of each length, parts are taken whole in order until one is cut; only rows of the cut part are ranked.
    within = lambda *keys: [F.coalesce(F.col("_source"), F.lit("")), F.col("_source").isNull(), *keys]
    before = F.sum("_n").over(Window.partitionBy(*within("_size")).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = by_part.withColumn("_before", F.coalesce(before, F.lit(0)))
    parts = (parts.alias("p").join(plan.alias("q"), F.col("p._source").eqNullSafe(F.col("q._source")) & (F.col("p._size") == F.col("q._size")))
             .select("p._source", "p._size", "p._part", "_full", (F.col("_more") - F.col("_before")).alias("_room")))
    rank = F.row_number().over(Window.partitionBy(*within("_size", "_part")).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id"))
    ranked = rows.withColumn("_rank", rank)
    joined = (ranked.alias("d").join(parts.alias("p"), F.col("d._source").eqNullSafe(F.col("p._source")) & (F.col("d._size") == F.col("p._size"))
                                     & (F.col("d._part") == F.col("p._part")), "left")
              .select("d.*", (F.coalesce(F.col("_full"), F.lit(0)) + F.coalesce((F.col("_rank") <= F.col("_room")).cast("int"), F.lit(0))).alias("_copies")))
    return (joined.alias("d").join(F.broadcast(targets).alias("t"), F.col("d._source").eqNullSafe(F.col("t._source")))
            .select("d.*", "_source_size", "_target").drop("_source", "_part", "_rank"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the target of its source."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"))
