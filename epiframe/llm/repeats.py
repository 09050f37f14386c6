"""Windows of a text that also start earlier in the corpus, found without comparing all windows.

Every window gets a key that depends on nothing but its own content, chosen so that neighbouring
windows mostly share it.  A maximal run of windows with one key is a segment, and only segments are
shuffled.  A segment whose whole content was seen before is covered at once.  Where segments share a
key but not their content, a repeat begins or ends inside them; only those edges are looked at
window by window.  Operators choose the keys and may solve the edges in their own way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.arrays import mixed, slices
from epiframe.session import new_work_folder

SPANS = "array<struct<start:long,n:long,key:long>>"


@dataclass
class Windows:
    """The windows of a slice of documents, in units (bytes or words).

    ``first``: units of document i are ``first[i]:first[i+1]``; ``keys`` and ``valid`` by unit at which
    a window starts; ``content(start, end)`` hashes the units of each span.  ``breaks``: windows that
    begin a segment although their key stays; with them a segment never holds a window twice.
    """

    first: np.ndarray
    keys: np.ndarray
    valid: np.ndarray
    content: Callable[[np.ndarray, np.ndarray], np.ndarray]
    breaks: np.ndarray | None = None


def _later_copies(content: np.ndarray, document: np.ndarray, start: np.ndarray, within: bool) -> np.ndarray:
    """Which rows have an equal content in an earlier document, or, if ``within``, anywhere earlier."""
    order = np.lexsort((start, document, content))
    new = np.ones(len(order), bool)
    new[1:] = content[order][1:] != content[order][:-1]
    later = np.zeros(len(order), bool)
    lead = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    later[order] = ~new if within else document[order] > document[order][lead]
    return later


def _segment_rows(width: int, windows: Callable[[np.ndarray, np.ndarray], Windows], within: bool):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for rows, data, bounds in slices(batch):
                w = windows(data, bounds)
                if not len(w.keys):
                    continue
                change = w.keys[1:] != w.keys[:-1]
                if w.breaks is not None:
                    change |= w.breaks[1:]
                head = w.valid.copy()
                head[1:] &= change | ~w.valid[:-1]
                tail = w.valid.copy()
                tail[:-1] &= change | ~w.valid[1:]
                # Two documents never share a segment: the last windows of a document are not valid.
                start, end = np.flatnonzero(head), np.flatnonzero(tail) + 1
                owner = np.searchsorted(w.first, start, "right") - 1
                parts.append((w.keys[start], w.content(start, end + width - 1), rows.column("doc_id").to_numpy()[owner],
                              start - w.first[owner], end - start))
            if not parts:
                continue
            key, content, document, start, n = (np.concatenate(x) for x in zip(*parts))
            covered = _later_copies(content, document, start, within)
            # What a batch settles by itself needs no other rows of its key, however common that key is.
            key = np.where(covered, mixed(content ^ mixed(document.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64))), key)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(document), pa.array(start.astype(np.int32)),
                                   pa.array(n.astype(np.int32)), pa.array(covered)], ["key", "content", "doc_id", "start", "n", "covered"])

    return rows_of


def span_arrays(rows: pa.RecordBatch, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start (in units of the slice), length and key of every span in column ``spans``."""
    lists = rows.column("spans")
    count = np.array([0 if x is None else x for x in lists.value_lengths().to_pylist()], np.int64)
    flat, row = lists.flatten(), np.repeat(np.arange(len(rows)), count)
    start, n, key = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
    return row, start + first[row], n, key


def _edge_windows(width: int, windows: Callable, within: bool):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch):
                w = windows(data, bounds)
                row, start, n, _ = span_arrays(rows, w.first)
                row, at = np.repeat(row, n), np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                document, content = rows.column("doc_id").to_numpy()[row], w.content(at, at + width)
                covered = _later_copies(content, document, at, within)
                content = np.where(covered, mixed(content ^ mixed(at.astype(np.uint64) + document.astype(np.uint64) * np.uint64(31))), content)
                yield pa.record_batch([pa.array(content.view(np.int64)), pa.array(document), pa.array(at - w.first[row]), pa.array(covered)],
                                      ["content", "doc_id", "start", "covered"])

    return rows_of


def with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``doc_id``, ``text`` and the document's rows of ``spans`` as one list."""
    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct(
        F.col("start").cast("long").alias("start"), F.col("n").cast("long").alias("n"), F.col("key").cast("long").alias("key"))).alias("spans"))
    return documents.select("doc_id", "text").join(grouped, "doc_id", how).select(
        "doc_id", "text", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def solve_edges(documents: DataFrame, edges: DataFrame, width: int, windows: Callable, within: bool) -> DataFrame:
    """Covered windows among ``edges``, by the hash of each window."""
    rows = with_spans(documents, edges, "inner").mapInArrow(
        _edge_windows(width, windows, within), "content long, doc_id long, start long, covered boolean")
    same = Window.partitionBy("content")
    earlier = (F.row_number().over(same.orderBy("doc_id", "start")) > 1) if within else (F.min("doc_id").over(same) < F.col("doc_id"))
    return (rows.withColumn("_earlier", earlier).where(F.col("covered") | F.col("_earlier"))
            .select("doc_id", "start", F.lit(1).alias("n"), F.lit(0).cast("long").alias("key")))


def covered_windows(documents: DataFrame, width: int, windows: Callable[[np.ndarray, np.ndarray], Windows], within: bool,
                    solve: Callable[[DataFrame, DataFrame], DataFrame] | None = None, crowd: int = 20_000) -> DataFrame:
    """Windows (``doc_id``, first ``start``, ``n`` in a row) whose content also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or, if ``within``, also before it in the same
    document.  ``solve`` may take over the edges of keys with at most ``crowd`` segments; those of
    more common keys are always dealt out window by window, so that no task gathers them.
    """
    rows = documents.select("doc_id", "text").mapInArrow(
        _segment_rows(width, windows, within), "key long, content long, doc_id long, start int, n int, covered boolean")
    same, alike = Window.partitionBy("key", "content"), Window.partitionBy("key")
    earlier = (F.row_number().over(same.orderBy("doc_id", "start")) > 1) if within else (F.min("doc_id").over(same) < F.col("doc_id"))
    flagged = (rows.repartition("key").withColumn("_earlier", earlier)
               .withColumns({"_low": F.min("content").over(alike), "_high": F.max("content").over(alike), "_rows": F.count(F.lit(1)).over(alike)})
               .withColumn("edge", ~(F.col("covered") | F.col("_earlier"))).where(~F.col("edge") | (F.col("_low") != F.col("_high")))
               .select("doc_id", "start", "n", "key", "edge", (F.col("_rows") > crowd).alias("common")))
    folder = new_work_folder(documents.sparkSession, "segments")
    flagged.write.parquet(folder)
    flagged = documents.sparkSession.read.parquet(folder)
    edges, whole = flagged.where("edge"), flagged.where("not edge").select("doc_id", "start", "n", "key")
    if solve is None:
        return whole.unionByName(solve_edges(documents, edges, width, windows, within))
    common = edges.where("common")
    found = whole.unionByName(solve(documents, edges.where("not common")))
    return found if common.isEmpty() else found.unionByName(solve_edges(documents, common, width, windows, within))


def removed_units(row: np.ndarray, start: np.ndarray, n: np.ndarray, width: int, total: int) -> np.ndarray:
    """Units covered by any of the windows ``start`` to ``start + n - 1``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + n + width - 1, -1)
    return np.cumsum(change)[:-1] > 0
