"""Removal of lines that stand, up to some edits, in an earlier document.

The edits allowed grow with the length of the longer line: ``edit_chars * e * e`` characters may differ
in e edits.  These leave one of e + 1 segments whole, so two similar lines share a stretch of known
length.  Shorter pieces are keys, those with the smallest hashes: as many as it takes to find e + 1 that
don't overlap.  The edits leave one of these whole.  It stands in the other line too, which has all pieces
up to a hash of its own; so the line with the lower bound shares a key with the other.  Edits before the
piece move it by no more characters than there are edits: a key also tells the piece's place, and only
lines that have the piece near the same place meet.

A line goes if any line of an earlier document is similar.  Lines are first compared with the
earliest line under each of their keys; only those that are not similar to it meet the others.  Many
near copies of one line are thus settled with one comparison each.

Edits are characters inserted, deleted or changed.  Defined results: null and empty texts have no
lines; lines without a visible character always stay; lines under ``MIN_CHARS`` go only if they are
equal; the first of several equal or similar lines stays, also within a document if they are equal;
every document stays, if need be with an empty text; an empty table gives an empty table; rows that
repeat a ``doc_id`` are one document; rows without one come last; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import SPACED, mixed, powers, prefix_hashes, slices, span_hashes, word_spans
from epiframe.llm.carried import carried, row_id, schema_with
from epiframe.session import new_work_folder

#: Shorter lines are only compared for equality.
MIN_CHARS = 24
#: A line of so many characters times e * e may differ in e edits.
EDIT_CHARS = 4
_LINE = np.arange(256) != 0x0A
#: The low bits of a key are the hash of its piece, those above the piece's place in steps of half the allowed edits.
_HASH_BITS = 48
_PIECE = (1 << _HASH_BITS) - 1
#: Steps by which the allowed edits can move a piece.
_MOVED = 2
#: So many rows on either side are searched for one that makes a row worth joining; where more meet, all of them stay.
_NEIGHBOURS = 256


def allowed_edits(chars: int, edit_chars: int = EDIT_CHARS) -> int:
    """Edits in which a line of ``chars`` characters may differ from a shorter or equally long one."""
    return isqrt(chars // edit_chars)


def within_one_band(a: str | bytes, b: str | bytes, limit: int = 1) -> bool:
    """Whether ``a`` becomes ``b`` with at most ``limit`` edits.

    For every number of edits it is known how far into ``a`` they lead on each diagonal of the distance matrix; equal
    characters from there on are passed for free.  Diagonals from which the edits left don't lead to the end are left out.
    """
    rows, columns = len(a), len(b)
    last = columns - rows
    far = [-rows - columns - limit] * (2 * limit + 3)  # by diagonal, from -limit - 1 on
    if abs(last) <= limit:
        far[limit + 1] = -1
    for edits in range(limit + 1):
        left, before = limit - edits, far[:]
        for d in range(max(-edits, last - left), min(edits, last + left) + 1):
            k = d + limit + 1
            i = min(max(before[k] + 1, before[k - 1], before[k + 1] + 1), rows, columns - d)
            if i < rows and i + d < columns and a[i] == b[i + d]:
                size, end = 1, min(rows, columns - d)
                while i + size <= end and a[i:i + size] == b[i + d:i + d + size]:
                    i, size = i + size, size * 2
                while size := size // 2:
                    if i + size <= end and a[i:i + size] == b[i + d:i + d + size]:
                        i += size
            far[k] = i
            if d == last and i == rows:
                return True
    return False


def similar_lines(a: str, b: str, edit_chars: int = EDIT_CHARS) -> bool:
    """Whether two lines differ in no more edits than the longer one allows."""
    limit = allowed_edits(max(len(a), len(b)), edit_chars)
    if abs(len(a) - len(b)) > limit:
        return False
    # An edit adds one character at most and takes one at most.
    x, y = (np.bincount(np.frombuffer(t.encode("utf-32-le"), np.uint32) & 63, minlength=64) for t in (a, b))
    if max(np.maximum(x - y, 0).sum(), np.maximum(y - x, 0).sum()) > limit:
        return False
    for _ in "ab":  # equal beginnings, then equal ends, don't change the distance
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        a, b = a[low:][::-1], b[low:][::-1]
    return max(len(a), len(b)) <= limit or within_one_band(a, b, limit)


def _disjoint(at: np.ndarray, start: np.ndarray, end: np.ndarray, width: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether ``wanted`` pieces of ``width`` that don't overlap begin at places ``at`` between each ``start`` and ``end``."""
    at, good = np.append(at, np.iinfo(np.int64).max), np.zeros(len(start), bool)
    left, here = np.arange(len(start)), start
    for found in range(1, int(wanted.max(initial=0)) + 1):
        next_at = at[np.searchsorted(at, here)]
        inside = next_at < end[left]
        good[left[inside & (wanted[left] == found)]] = True
        more = inside & (wanted[left] > found)
        left, here = left[more], next_at[more] + width[left[more]]
    return good


def _keys(data: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray, edit_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the index of the line of each."""
    at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    start, end = np.searchsorted(at, start), np.searchsorted(at, end)
    chars = end - start
    edits = np.sqrt(chars // edit_chars).astype(np.int64)
    # Lines meet others of their length, and those a little longer that allow one edit more.
    shortest = lambda e: np.maximum(MIN_CHARS, edit_chars * e * e - e)
    alone, longer = np.flatnonzero((chars >= MIN_CHARS) & (edits > 0)), np.flatnonzero(chars >= shortest(edits + 1))
    line, e = np.concatenate([alone, longer]), np.concatenate([edits[alone], edits[longer] + 1])
    whole = shortest(e) // (e + 1)
    width = np.minimum(whole, np.maximum(8, whole * 3 // 5))
    factors, share, keys, lines = powers(len(sums), inverse=True), 2.5, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while len(line):
        n = chars[line] - width + 1
        stop = np.cumsum(n)
        first = stop - n
        place = np.arange(stop[-1]) + np.repeat(start[line] - first, n)
        from_byte = at[place]
        place += np.repeat(width, n)
        piece = (sums[at[place]] - sums[from_byte]) * factors[from_byte]
        limit = np.minimum(share * (e + 1) / n, 1)
        below = lambda part: np.minimum(limit * part * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
        low = np.flatnonzero(piece <= np.repeat(below(1), n))
        piece, of = piece[low], np.searchsorted(stop, low, "right")
        part, left = np.zeros(len(line)), np.arange(len(line))
        for level in (0.4, 0.5, 0.62, 0.78, 1):
            part[left] = level
            few = low[(piece <= below(part)[of]) & (part[of] == level)]
            enough = _disjoint(few, first[left], stop[left], width[left], e[left] + 1)
            left = left[~enough]
        open_lines = np.zeros(len(line), bool)
        open_lines[left[limit[left] < 1]] = True
        chosen = (piece <= below(part)[of]) & ~open_lines[of]
        of = of[chosen]
        step = np.minimum((low[chosen] - first[of]) // (e[of] // 2 + 1), 0x7FFF)
        keys.append(mixed(piece[chosen] + e[of].astype(np.uint64)) & np.uint64(_PIECE) | step.astype(np.uint64) << np.uint64(_HASH_BITS))
        lines.append(line[of])
        line, e, width, share = line[open_lines], e[open_lines], width[open_lines], share * 2
    return np.concatenate(keys), np.concatenate(lines)


def _lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, document and hash of the lines that count, and the running hash sums."""
    start, end, first = word_spans(data, bounds, _LINE)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    visible = np.concatenate([[0], np.cumsum(SPACED[data])])
    keep = visible[end] > visible[start]
    sums = prefix_hashes(data)
    start, end = start[keep], end[keep]
    return start, end, document[keep], span_hashes(sums, start, end), sums


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How often characters of eight kinds stand in each line: the sum of 256 ** kind."""
    last = np.append(data[1:] & 0xC0 != 0x80, True)  # a character's last byte tells its kind
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.where(last, np.uint64(1) << ((data & 7).astype(np.uint64) * np.uint64(8)), np.uint64(0)), out=sums[1:])
    return sums[end] - sums[start]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of every document, with its characters and letters."""
    for batch in batches:
        for rows, data, bounds in slices(batch):
            start, end, document, line, _ = _lines(data, bounds)
            before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            yield pa.record_batch([pa.array(line.view(np.int64)), pa.array(rows.column("doc_id").to_numpy()[document]),
                                   pa.array(before[end] - before[start]), pa.array(_letters(data, start, end).view(np.int64))],
                                  ["line", "doc_id", "chars", "letters"])


def _line_keys(edit_chars: int):
    """The keys of each line once in a slice."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in slices(batch):
                start, end, _, line, sums = _lines(data, bounds)
                line, once = np.unique(line, return_index=True)
                key, of = _keys(data, sums, start[once], end[once], edit_chars)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(line[of].view(np.int64))], ["key", "line"])

    return rows_of


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by piece, place and ``line``, each one once whose piece another line has near the same place.

    It is enough to look at the rows next to each: of two lines with a piece in common, those rows that are closest stay.
    """
    held, known = np.zeros((2, 0), np.int64), False  # the last row, and whether the one before it was such a line
    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("key", "line")])], axis=1)
        if not rows.shape[1]:
            continue
        fresh = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))
        rows = rows[:, fresh]
        piece, place = rows[0] & _PIECE, rows[0] >> _HASH_BITS
        same = (piece[1:] == piece[:-1]) & (place[1:] - place[:-1] <= _MOVED) & (rows[1, 1:] != rows[1, :-1])
        before, after = np.append(known, same), np.append(same, False)
        out = rows[:, :-1][:, (before | after)[:-1]]
        held, known = rows[:, -1:], bool(before[-1])
        yield pa.record_batch([pa.array(out[0]), pa.array(out[1])], ["key", "line"])
    if known:
        yield pa.record_batch([pa.array(held[0]), pa.array(held[1])], ["key", "line"])


def _may_match(x: np.ndarray, y: np.ndarray, chars: np.ndarray, edit_chars: int) -> np.ndarray:
    """Whether letters ``x`` and ``y`` differ in no more than the edits can change that the longer line's ``chars`` allow."""
    limit = np.sqrt(chars // edit_chars).astype(np.int64)
    # Each count may differ by up to 127 either way; lines that allow more edits are all compared.
    apart = x.view(np.uint64) - y.view(np.uint64) + np.uint64(0x8080808080808080)
    apart = apart.view(np.uint8).reshape(-1, 8).astype(np.int16) - 128
    more, fewer = np.maximum(apart, 0).sum(axis=1), np.maximum(-apart, 0).sum(axis=1)
    return (limit > 127) | (np.maximum(more, fewer) <= limit)


def _alike(edit_chars: int):
    """Pairs whose letters differ in no more than the allowed edits can change."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, chars = (batch.column(c).to_numpy() for c in ("a_letters", "b_letters", "chars"))
            yield batch.select(["a", "a_doc", "b", "b_doc"]).filter(pa.array(_may_match(x, y, chars, edit_chars)))

    return rows_of


_ROW = ("piece", "place", "doc_id", "line", "chars", "letters")
_MET = (*_ROW, *(f"head_{c}" for c in _ROW[2:]))


def _partnered(edit_chars: int):
    """Of rows sorted by piece, place, document and line, those that may match a line of another document near their place.

    Each comes with the first row of its place, its head.
    """
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, partner = np.zeros((len(_MET), 0), np.int64), np.zeros(0, bool)
        for batch in chain(batches, [None]):
            if batch is not None:
                new = np.stack([batch.column(c).to_numpy() for c in _ROW])
                rows, partner = np.concatenate([rows, np.concatenate([new, new[2:]])], axis=1), np.append(partner, np.zeros(len(batch), bool))
            if not len(partner):
                continue
            spot, at = rows[0] << 15 | rows[1], np.arange(len(partner))
            rows[len(_ROW):] = rows[len(_ROW):, np.searchsorted(spot, spot)]
            before, after = at - np.searchsorted(spot, spot - _MOVED), np.searchsorted(spot, spot + _MOVED, "right") - at - 1
            partner |= np.maximum(before, after) > _NEIGHBOURS
            _, _, document, _, chars, letters = rows[:len(_ROW)]
            near = at
            for k in range(1, min(int(before.max()), _NEIGHBOURS) + 1):
                near = near[before[near] >= k]
                x = near[~(partner[near] & partner[near - k])]
                x = x[document[x] != document[x - k]]
                longer = np.maximum(chars[x], chars[x - k])
                close = np.abs(chars[x] - chars[x - k]) <= np.sqrt(longer // edit_chars).astype(np.int64)
                x, longer = x[close], longer[close]
                x = x[_may_match(letters[x], letters[x - k], longer, edit_chars)]
                partner[x] = partner[x - k] = True
            # Rows that come may still meet the last ones.
            wait = (spot >= spot[-1] - _MOVED) & (at >= len(at) - 1 - _NEIGHBOURS) & (batch is not None)
            out = rows[:, partner & ~wait]
            rows, partner = rows[:, wait], partner[wait]
            yield pa.record_batch([pa.array(c) for c in out], list(_MET))

    return rows_of


def _texts(documents: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """``line`` and its ``text`` for every wanted (``doc_id``, ``line``)."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch):
                start, end, document, line, _ = _lines(data, bounds)
                lists = rows.column("lines")
                flat = lists.flatten().to_numpy()
                owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
                mark = lambda d, h: mixed(h + mixed(d.astype(np.uint64)))
                _, at = np.unique(mark(document, line), return_index=True)
                at = at[np.isin(mark(document[at], line[at]), mark(owner, flat.view(np.uint64)))]
                raw = data.tobytes()
                yield pa.record_batch([pa.array(line[at].view(np.int64)), pa.array([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], pa.binary())],
                                      ["line", "bytes"])

    # Written first: of a table of known size Spark sends a small one to the documents instead of shuffling these.
    wanted.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).write.parquet(folder)
    return documents.select("doc_id", "text").join(documents.sparkSession.read.parquet(folder), "doc_id").mapInArrow(pick, "line long, bytes binary")


def _similar(documents: DataFrame, pairs: DataFrame, edit_chars: int, folder: str) -> DataFrame:
    """Lines ``a`` of the pairs (``a``, ``b``, their documents and letters, ``chars`` of the longer) that are similar to their ``b``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar_lines(a.decode(), b.decode(), edit_chars) for a, b in zip(batch.column("bytes_a").to_pylist(), batch.column("bytes_b").to_pylist())]
            yield batch.select(["a"]).filter(pa.array(good, pa.bool_()))

    spark = documents.sparkSession
    pairs.mapInArrow(_alike(edit_chars), "a long, a_doc long, b long, b_doc long").distinct().write.parquet(f"{folder}-pairs")
    pairs = spark.read.parquet(f"{folder}-pairs")
    wanted = pairs.select(F.col("a").alias("line"), F.col("a_doc").alias("doc_id")).union(pairs.select("b", "b_doc")).distinct()
    _texts(documents, wanted, f"{folder}-wanted").dropDuplicates(["line"]).write.parquet(f"{folder}-texts")
    texts = spark.read.parquet(f"{folder}-texts")
    side = lambda name: texts.select(F.col("line").alias(name), F.col("bytes").alias(f"bytes_{name}"))
    (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "bytes_a", "bytes_b").mapInArrow(verify, "a long")
     .distinct().write.parquet(folder))
    return spark.read.parquet(folder)


def drop_lines(documents: DataFrame, edit_chars: int = EDIT_CHARS) -> DataFrame:
    """``doc_id``, kept ``text``, ``n_lines`` that count and ``n_removed`` of every document; packed columns stay."""
    spark, folder = documents.sparkSession, new_work_folder(documents.sparkSession, "lines")
    rest, whole = carried(documents), documents
    documents = whole.select(row_id().alias("doc_id"), "text")
    documents.mapInArrow(_places, "line long, doc_id long, chars long, letters long").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    firsts = places.groupBy("line", "chars", "letters").agg(F.min("doc_id").alias("doc_id"))

    piece, place = F.col("key").bitwiseAND(F.lit(_PIECE)), F.shiftright("key", _HASH_BITS)
    (documents.mapInArrow(_line_keys(edit_chars), "key long, line long").repartition(piece).sortWithinPartitions(piece, "key", "line")
     .mapInArrow(_shared, "key long, line long").write.parquet(f"{folder}/keys"))
    (spark.read.parquet(f"{folder}/keys").join(firsts, "line").select(piece.alias("piece"), place.alias("place"), *_ROW[2:])
     .repartition("piece").sortWithinPartitions(*_ROW[:4])
     .mapInArrow(_partnered(edit_chars), ", ".join(f"{c} long" for c in _MET)).write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    near = lambda x, y: F.abs(x - y) <= F.floor(F.sqrt(F.floor(F.greatest(x, y) / edit_chars)))
    pair = lambda a, b: [F.col(f"{x}{c}").alias(n + t) for x, n in ((a, "a"), (b, "b")) for c, t in (("line", ""), ("doc_id", "_doc"), ("letters", "_letters"))] + [
        F.greatest(f"{a}chars", f"{b}chars").alias("chars")]
    settled = _similar(documents, shared.where((F.col("head_doc_id") < F.col("doc_id")) & near(F.col("chars"), F.col("head_chars"))).select(*pair("", "head_")),
                       edit_chars, f"{folder}/settled")
    open_lines = shared.join(settled.withColumnRenamed("a", "line"), "line", "left_anti")
    part = F.floor(F.col("place") / _MOVED)
    others = (open_lines.withColumn("part", F.explode(F.array(part - 1, part, part + 1))).alias("x")
              .join(shared.withColumn("part", part).alias("y"), (F.col("x.piece") == F.col("y.piece")) & (F.col("x.part") == F.col("y.part")))
              .where((F.abs(F.col("x.place") - F.col("y.place")) <= _MOVED) & (F.col("y.doc_id") < F.col("x.doc_id"))
                     & (F.col("y.line") != F.col("x.head_line")) & near(F.col("x.chars"), F.col("y.chars"))))
    later = _similar(documents, others.select(*pair("x.", "y.")), edit_chars, f"{folder}/later")
    similar = settled.union(later).select(F.col("a").alias("line"), F.lit(True).alias("similar"))
    (places.select("line", "doc_id").join(firsts.select("line", F.col("doc_id").alias("first")), "line").join(similar, "line", "left")
     .where(F.col("similar") | (F.col("first") < F.col("doc_id"))).groupBy("doc_id").agg(F.collect_set("line").alias("gone")).write.parquet(f"{folder}/gone"))
    gone = spark.read.parquet(f"{folder}/gone")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in slices(batch):
                start, end, document, line, _ = _lines(data, bounds)
                first = np.searchsorted(document, np.arange(len(part) + 1))
                raw, kept, removed = data.tobytes(), [], []
                for d, listed in enumerate(part.column("gone").to_pylist()):
                    a, b = first[d], first[d + 1]
                    own = line[a:b].view(np.int64)
                    drop = np.ones(b - a, bool)
                    drop[np.unique(own, return_index=True)[1]] = False
                    drop |= np.isin(own, np.array(listed or [], np.int64))
                    removed.append(int(drop.sum()))
                    at, pieces = bounds[d], []
                    for s, e in zip(start[a:b][drop].tolist(), end[a:b][drop].tolist()):
                        pieces.append(raw[at:s])
                        at = e + 1  # with its line break
                    pieces.append(raw[at:bounds[d + 1]])
                    kept.append(b"".join(pieces).decode())
                yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.string()), pa.array(np.diff(first)), pa.array(removed, pa.int64()),
                                       *(part.column(c) for c in rest)], ["doc_id", "text", "n_lines", "n_removed", *rest])

    return (whole.select("doc_id", "text", *rest, row_id().alias("_id")).join(gone.withColumnRenamed("doc_id", "_id"), "_id", "left")
            .mapInArrow(rewrite, schema_with(whole, "doc_id long, text string, n_lines long, n_removed long")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has."""
    return drop_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
