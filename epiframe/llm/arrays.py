"""Words and window hashes of whole text columns as flat arrays.

Tasks get their rows as Arrow batches.  Instead of looping over rows, the helpers here treat a
column of texts as one run of UTF-8 bytes with document bounds, and find and hash all words or
windows of a slice with a few array passes.  Null texts count as empty.  Hashes are 64-bit
polynomials over randomised byte values: equal strings have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer document is still handled whole.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words between ASCII white space.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and every other byte to itself.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 0x20

_powers_cache: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse."""
    known = _powers_cache.get(inverse)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE_INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        known = _powers_cache[inverse] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` text bytes: rows, their bytes, document bounds."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
               bounds[first:last + 1] - bounds[first])
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and ``first``: document i has words first[i]:first[i+1]."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """``len(data) + 1`` running sums from which ``span_hashes`` gets the hash of any span."""
    values = _BYTE_VALUES[LOWERED] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every span of bytes (or of symbols); equal content has an equal hash."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` symbols, by start; shorter inputs have none."""
    n = len(symbols) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols)), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * powers(n, inverse=True))


def window_starts(first: np.ndarray, width: int, n_windows: int) -> np.ndarray:
    """Which of ``n_windows`` window starts keep the whole window inside one document."""
    good = np.ones(n_windows, bool)
    if n_windows and width > 1:
        ends = np.repeat(first[1:], width - 1) - np.tile(np.arange(1, width), len(first) - 1)
        good[ends[(ends >= 0) & (ends < n_windows)]] = False
    return good


def run_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by start."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
