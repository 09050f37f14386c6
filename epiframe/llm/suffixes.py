"""Removal of repeated byte strings by enhanced suffix arrays.

Where repeats begin or end, tasks build a suffix array over the bytes around, with the common prefix
of neighbours up to the shortest length that counts.  A scan over it yields the intervals of
suffixes that share that prefix.  An interval whose suffixes are preceded by different bytes, or by
the start of a document, can't be extended to the left: it is a maximal repeat, and all its
occurrences are known.  Inside long repeats, whole stretches are settled by their content alone.

Defined results: null texts are empty; texts shorter than the width stay whole; of equal documents
the one with the smallest ``doc_id`` stays; an empty table gives an empty table; other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.arrays import prefix_hashes, run_minimum, slices, span_hashes, window_starts
from epiframe.llm.repeats import Windows, covered_windows, removed_units, span_arrays, with_spans

WIDTH = 100
#: Bytes of the substrings whose smallest hash is a window's key.
_ANCHOR = 28
#: Bytes that one suffix array is built over; a group of equal keys is never split.
_ARRAY_BYTES = 2 << 20


def byte_windows(data: np.ndarray, bounds: np.ndarray) -> Windows:
    sums, n = prefix_hashes(data), len(data)
    if n < WIDTH:
        return Windows(bounds, np.zeros(0, np.uint64), np.zeros(0, bool), lambda start, end: span_hashes(sums, start, end))
    anchors = span_hashes(sums, np.arange(n - _ANCHOR + 1), np.arange(_ANCHOR, n + 1))
    keys = run_minimum(anchors, WIDTH - _ANCHOR + 1)
    # Where the first of the smallest substrings drops out of the window, another place takes over.
    breaks = np.concatenate([[True], anchors[:len(keys) - 1] == keys[:-1]])
    return Windows(bounds, keys, window_starts(bounds, WIDTH, len(keys)), lambda start, end: span_hashes(sums, start, end), breaks)


def suffix_array(data: np.ndarray, at: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ``at`` sorted by their first ``width`` bytes, and whether each shares them with the one before.

    Ranks by the first eight bytes are doubled until they tell ``width`` bytes apart.
    """
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    ranks = np.zeros(len(data) + width, np.uint64)
    for k in range(8):
        ranks = (ranks << np.uint64(8)) | padded[k:k + len(ranks)]
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    size = 8
    while 2 * size < width:
        joined = ranks.copy()
        joined[:-size] = (ranks[:-size] << np.uint64(32)) | ranks[size:]
        joined[-size:] <<= np.uint64(32)
        ranks, size = np.unique(joined, return_inverse=True)[1].astype(np.uint64), 2 * size
    last = (ranks[at] << np.uint64(32)) | ranks[at + width - size]
    order = np.argsort(last, kind="stable")
    shares = np.zeros(len(at), bool)
    shares[1:] = last[order][1:] == last[order][:-1]
    return order, shares


def repeat_groups(pieces: list[bytes], counts: np.ndarray, document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """All occurrences of strings of ``WIDTH`` bytes that occur twice or more in the pieces.

    Returns piece, offset, group, whether the group can't be extended to the left, and whether the
    occurrence is the first of its group by document and place.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begin = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begin[piece] + offset
    place = np.lexsort((start[piece] + offset, document[piece]))
    piece, offset, at = piece[place], offset[place], at[place]
    order, shares = suffix_array(data, at)
    # The sort is stable, so the first suffix of each interval is its first occurrence.
    group = np.cumsum(~shares) - 1
    heads = np.flatnonzero(~shares)
    sizes = np.diff(np.append(heads, len(shares)))
    left = np.where(offset[order] > 0, data[at[order] - 1].astype(np.int64), -1 - np.arange(len(order)))
    diverse = np.maximum.reduceat(left, heads) != np.minimum.reduceat(left, heads) if len(heads) else np.zeros(0, bool)
    repeated = sizes[group] > 1
    return piece[order][repeated], offset[order][repeated], group[repeated], diverse[group][repeated], ~shares[repeated]


def _solve(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Covered windows among the edges, from suffix arrays over all pieces of text that share a key."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch):
                row, start, n, key = span_arrays(rows, bounds)
                raw = data.tobytes()
                yield pa.record_batch([pa.array(key), rows.column("doc_id").take(pa.array(row)), pa.array(start - bounds[row]), pa.array(n),
                                       pa.array([raw[a:b] for a, b in zip(start.tolist(), (start + n + WIDTH - 1).tolist())], pa.binary())],
                                      ["key", "doc_id", "start", "n", "piece"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            document, start, n = (rows.column(c).to_numpy() for c in ("doc_id", "start", "n"))
            piece, offset, _, _, lead = repeat_groups(rows.column("piece").to_pylist(), n, document, start)
            later = np.sort((piece[~lead] << 32) + offset[~lead])
            head = np.flatnonzero(np.diff(later, prepend=-2) != 1)
            piece, offset, run = later[head] >> 32, later[head] & 0xFFFFFFFF, np.diff(np.append(head, len(later)))
            return pa.record_batch([pa.array(document[piece]), pa.array(start[piece] + offset), pa.array(run.astype(np.int32)),
                                    pa.array(np.zeros(len(piece), np.int64))], ["doc_id", "start", "n", "key"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("piece").nbytes
            if size >= _ARRAY_BYTES:
                rows = pa.Table.from_batches(held)
                keys = rows.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1], "left"))
                if cut:
                    yield found(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
                size = sum(b.column("piece").nbytes for b in held) if cut else 0
        if held:
            yield found(pa.Table.from_batches(held))

    rows = with_spans(documents, edges, "inner").mapInArrow(pieces, "key long, doc_id long, start long, n long, piece binary")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(scan, "doc_id long, start long, n int, key long")


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id``, bytes, removed bytes and runs, and the kept bytes of every document."""
    covered = covered_windows(documents, WIDTH, byte_windows, within=True, solve=_solve)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch):
                row, start, n, _ = span_arrays(rows, bounds)
                gone = removed_units(row, start, n, WIDTH, len(data))
                head = gone.copy()
                head[1:] &= ~gone[:-1]
                head[bounds[:-1][bounds[:-1] < len(data)]] = gone[bounds[:-1][bounds[:-1] < len(data)]]
                total = lambda flags: np.concatenate([[0], np.cumsum(flags)])[bounds]
                removed, runs, stay = np.diff(total(gone)), np.diff(total(head)), total(~gone)
                kept = data[~gone].tobytes()
                kept = [kept[a:b] for a, b in zip(stay[:-1].tolist(), stay[1:].tolist())]
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary()),
                                       pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return with_spans(documents, covered, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def document_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, and how many stand in strings that also start earlier."""
    return remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
