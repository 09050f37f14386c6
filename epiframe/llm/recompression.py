"""Removal of repeated passages by recompression.

Words are renamed in rounds: runs of one symbol, then pairs of neighbouring symbols, become new
symbols.  A name is a hash of what it stands for, so all tasks give the same name to the same words
without talking to each other, and equal passages get equal symbols except near their ends.  For
every symbol the words that its making looked at are known; the highest symbol that a window
determines alone is the window's key.  Shared keys reveal repeats, which are then verified on the
words themselves.

Defined results: null texts have no words and lose none; texts shorter than a window stay whole; of
equal documents the one with the smallest ``doc_id`` stays; an empty table gives an empty table; other columns
are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import SPACED, mixed, powers, prefix_hashes, run_minimum, slices, span_hashes, window_starts, word_spans
from epiframe.llm.repeats import Windows, covered_windows, removed_units, span_arrays, with_spans

WINDOW = 13
ROUNDS = 2
#: Words that a key's symbol may depend on; the fewer, the more neighbouring windows share the key.
CONTEXT = 7
_PAIR, _RUN = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


class Symbols:
    """A sequence of symbols with the words each spans and the words that determined it."""

    def __init__(self, names: np.ndarray, first: np.ndarray):
        self.names, at = names, np.arange(len(names))
        self.low, self.high = at, at + 1
        self.document = np.repeat(np.arange(len(first) - 1), np.diff(first))

    def _joined(self, head: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Make each stretch that begins at a ``head`` one symbol."""
        at = np.flatnonzero(head)
        self.names, self.document = names[at], self.document[at]
        self.low, self.high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)

    def _beside(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether each symbol has a neighbour before and behind it in its document."""
        behind = np.zeros(len(self.names), bool)
        behind[:-1] = self.document[1:] == self.document[:-1]
        return np.roll(behind, 1), behind

    def name_runs(self) -> None:
        """Name each run of one symbol by symbol and length; both neighbours had to be looked at."""
        before, behind = self._beside()
        low = np.where(before, np.minimum(self.low, np.roll(self.low, 1)), -1 << 40)
        high = np.where(behind, np.maximum(self.high, np.roll(self.high, -1)), 1 << 40)
        head = ~before | (self.names != np.roll(self.names, 1))
        at = np.flatnonzero(head)
        length = np.diff(np.append(at, len(head)))
        names = self.names.copy()
        names[at] = np.where(length > 1, mixed(names[at] * _RUN + length.astype(np.uint64)), names[at])
        self._joined(head, names, low, high)

    def name_pairs(self, turn: int) -> None:
        """Name pairs of a left and a right symbol; the side of a symbol is a bit of its name."""
        before, behind = self._beside()
        right = (mixed(self.names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        # A left symbol looks at the one behind it, a right symbol at the one before it.
        seen = np.where(right, np.roll(np.arange(len(right)), 1), np.roll(np.arange(len(right)), -1))
        known = np.where(right, before, behind)
        low = np.where(known, np.minimum(self.low, self.low[seen]), -1 << 40)
        high = np.where(known, np.maximum(self.high, self.high[seen]), 1 << 40)
        second = before & right & ~np.roll(right, 1)
        names = self.names.copy()
        first = np.flatnonzero(second) - 1
        names[first] = mixed(names[first] * _PAIR + mixed(names[first + 1]))
        self._joined(~second, names, low, high)


def window_keys(words: np.ndarray, first: np.ndarray, width: int = WINDOW, rounds: int = ROUNDS, context: int = CONTEXT) -> np.ndarray:
    """For each window the highest symbol that its own words determine, named with all words it depends on."""
    n = max(0, len(words) - width + 1)
    keys = np.zeros(n, np.uint64)
    if not n:
        return keys
    symbols, sums = Symbols(words, first), word_sums(words)
    for turn in range(1, rounds + 1):
        symbols.name_runs()
        symbols.name_pairs(turn)
        short = symbols.high - symbols.low <= context
        low, high = symbols.low[short], symbols.high[short]
        level = (span_hashes(sums, low, high) >> np.uint64(3)) | np.uint64(turn) << np.uint64(61)
        start, room = high - width, width - (high - low) + 1
        for k in range(int(room.max(initial=0))):
            at = start + k
            fits = (k < room) & (at >= 0) & (at < n)
            np.maximum.at(keys, at[fits], level[fits])
    return np.where(keys > 0, keys, run_minimum(mixed(words), width) >> np.uint64(3))


def word_sums(words: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any run of words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    return sums


def word_windows(data: np.ndarray, bounds: np.ndarray) -> Windows:
    starts, ends, first = word_spans(data, bounds, SPACED)
    words = span_hashes(prefix_hashes(data), starts, ends)
    keys = window_keys(words, first)
    sums = word_sums(words)
    return Windows(first, keys, window_starts(first, WINDOW, len(keys)), lambda start, end: span_hashes(sums, start, end))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, words, removed words and the kept text of every document."""
    covered = covered_windows(documents, WINDOW, word_windows, within=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch):
                starts, ends, first = word_spans(data, bounds, SPACED)
                row, start, n, _ = span_arrays(rows, first)
                gone = removed_units(row, start, n, WINDOW, len(starts))
                raw, kept = data.tobytes(), []
                for d in range(len(rows)):
                    own = np.arange(first[d], first[d + 1])
                    stay = own[~gone[own]]
                    kept.append(b" ".join([raw[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist())]))
                sums = np.concatenate([[0], np.cumsum(gone)])
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]]),
                                       pa.array([k.decode() for k in kept], pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
                                      ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    return with_spans(documents, covered, "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def document_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and how many stand in passages that an earlier document has."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
