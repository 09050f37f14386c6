"""Benchmark decontamination by suffix arrays over the training text.

Each task builds suffix arrays over the words of its own documents and finds every suffix of the
benchmark in them by binary search.  Suffixes that can't match, because their first words begin no
benchmark suffix, are left out of the arrays.  Neighbouring matches are joined into the longest
verbatim passages, with their places in the document and in the benchmark item.

The benchmark is a stated set of queries, taken in blocks of bounded size; each block meets all
documents.  No document is shuffled.

Defined results: null and empty texts match nothing; an item of fewer words than a window is one
window; benchmark rows without an ``item_id`` or without a word are passed over, and rows that share an
``item_id`` count as one item; repeated documents get equal results; an empty table on either side gives no match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import ALPHANUMERIC, prefix_hashes, slices, span_hashes, word_spans
from epiframe.llm.carried import carried, packed, schema_with, unpacked

WINDOW = 10
#: Benchmark text, in bytes, that one pass sends to the tasks.
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<item_id:string,word:long,item_word:long,n_words:long>>"
_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("word", pa.int64()), ("item_word", pa.int64()), ("n_words", pa.int64())]))


def _suffixes(words: np.ndarray, at: np.ndarray, stop: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` words from each place as byte strings that sort alike; none from ``stop`` on."""
    out = np.zeros((len(at), width), ">u8")
    for k in range(width):
        inside = at + k < stop
        out[inside, k] = words[at[inside] + k]
    return out.view(f"S{8 * width}").reshape(-1)


class BenchmarkSuffixes:
    """The windows of one block of benchmark items, by number of words."""

    def __init__(self, items: list[tuple[str, str]], width: int = WINDOW):
        self.width, self.names = width, [name for name, _ in items]
        (_, data, bounds), = slices(pa.record_batch([pa.array([t for _, t in items], pa.large_string())], ["text"]), limit=1 << 40)
        starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
        self.words = span_hashes(prefix_hashes(data, lower=True), starts, ends) | np.uint64(1)
        length = np.diff(first)
        item = np.repeat(np.arange(len(items)), length)
        place = np.arange(len(item)) - first[item]
        keep = (place + width <= length[item]) | (place == 0)
        self.item, self.place = item[keep], place[keep]
        self.size = np.minimum(width, length[self.item])
        at = np.flatnonzero(keep)
        self.keys = _suffixes(self.words, at, at + self.size, width)
        #: Words that a suffix must share with a window before it enters a suffix array.
        self.lead = int(min(3, self.size.min())) if len(at) else 1
        self.leads = np.unique(self.lead_hashes(self.words)[at]) if len(at) else np.zeros(0, np.uint64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.leads >> np.uint64(44)] = True

    def lead_hashes(self, words: np.ndarray) -> np.ndarray:
        out = words.copy()
        for k in range(1, self.lead):
            out[:-k] += words[k:] * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        return out * np.uint64(0xD6E8FEB86659FD93)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of document word and window that match, from a suffix array over ``words``."""
        none = np.zeros(0, np.int64)
        if not len(self.keys) or not len(words):
            return none, none
        leads = self.lead_hashes(words)
        at = np.flatnonzero(self.seen[leads >> np.uint64(44)])
        at = at[np.isin(leads[at], self.leads)]
        stop = first[np.searchsorted(first, at, "right")]
        array = _suffixes(words, at, stop, self.width)
        order = np.argsort(array, kind="stable")
        array, at = array[order], at[order]
        low = np.searchsorted(array, self.keys, "left")
        # A shorter window is a prefix: its matches end before the same words followed by the largest value.
        above = self.keys.view(">u8").reshape(-1, self.width).copy()
        above[np.arange(self.width) >= self.size[:, None]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        high = np.searchsorted(array, above.view(f"S{8 * self.width}").reshape(-1), "right")
        n = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(n)), n)
        return at[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)], window

    def passages(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Longest verbatim passages: document, item, word in the document, word in the item, words."""
        at, window = self.find(words, first)
        document = np.searchsorted(first, at, "right") - 1
        item, place, size = self.item[window], self.place[window], self.size[window]
        at = at - first[document]
        order = np.lexsort((at, at - place, item, document))
        document, item, at, place, size = (x[order] for x in (document, item, at, place, size))
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(document) != 0) | (np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) != 1)
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(at))
        return np.stack([document[start], item[start], at[start], place[start], (end - start) + size[start] - 1]) if len(at) else np.zeros((5, 0), np.int64)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = -(-size // block_bytes)
    for block in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block) if n > 1 else items
        yield [(r.item_id, r.text) for r in part.collect()]


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` (verbatim benchmark passages) of every document; packed columns come with their text."""
    rest = carried(documents)
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"), *rest)
    context = documents.sparkSession.sparkContext
    for items in [*benchmark_blocks(benchmark)] or [[]]:
        shared = context.broadcast(BenchmarkSuffixes(items, width)) if items else None

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, bounds in slices(batch):
                    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
                    matches = rows.column("matches")
                    if shared is not None:
                        block = shared.value
                        words = span_hashes(prefix_hashes(data, lower=True), starts, ends) | np.uint64(1)
                        passages = block.passages(words, first)
                        if passages.shape[1]:
                            lists = matches.to_pylist()
                            for d, item, at, place, n in passages.T.tolist():
                                lists[d].append({"item_id": block.names[item], "word": at, "item_word": place, "n_words": n})
                            matches = pa.array(lists, _MATCHES)
                    yield pa.record_batch([rows.column("doc_id"), rows.column("text"), pa.array(np.diff(first)), matches, *(rows.column(c) for c in rest)],
                                          ["doc_id", "text", "n_words", "matches", *rest])

        found = found.mapInArrow(search, schema_with(documents, f"doc_id long, text string, n_words long, matches {MATCHES}"))
    return found if rest else found.drop("text")


def summarize_passages(passages: DataFrame) -> DataFrame:
    """Words hit and items found, by document: matches sorted by place are merged where they overlap."""
    spans = F.sort_array(F.transform("matches", lambda m: F.struct(m["word"].alias("start"), (m["word"] + m["n_words"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate(spans, zero, lambda done, m: F.struct(
        (done["n"] + F.greatest(F.lit(0).cast("long"), m["end"] - F.greatest(done["end"], m["start"]))).alias("n"),
        F.greatest(done["end"], m["end"]).alias("end")), lambda done: done["n"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return passages.withColumns({"n_hit": hit, "items": items})


def clean_documents(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark; all columns stay."""
    return unpacked(find_passages(packed(documents), benchmark, width).where(F.size("matches") == 0), documents.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and of which items."""
    passages = find_passages(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return summarize_passages(passages).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
