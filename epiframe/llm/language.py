"""Language identification with unigram pieces, summed over all segmentations.

The vocabulary is fixed: the pieces of a public tokenizer, plus single bytes for what they don't
spell.  Each language has a probability for every piece.  The likelihood of a word is the sum over
all ways to cut it into pieces, found by a forward pass; a text is scored by all of its words.  Long
words, such as whole lines of scripts without spaces, are scored in consecutive chunks.  The probabilities come from expectation maximisation over a bounded sample of labelled texts.

Defined results: null texts and texts without a letter are ``und`` with score 0; equal texts get
equal predictions; an empty table gives an empty table, and without labelled rows every text is
``und``; other columns of the input are not looked at.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import ALPHANUMERIC, mixed, prefix_hashes, powers, slices, span_hashes, word_spans
from epiframe.llm.carried import carried, schema_with
from epiframe.llm.samples import in_sample

#: Labelled documents that the probabilities are fitted on, over all languages.
SAMPLE_DOCUMENTS = 6000
#: Longer words are split into chunks of about this many bytes, between characters.
WORD_BYTES = 48
#: Factor per byte that keeps forward sums of long words within range.
_SCALE = 64.0
#: Bytes of text, and words, that are worked on at once: a task's memory follows from these.
_SLICE = 2 << 20
_WORDS = 1 << 12


@dataclass
class PieceModel:
    """``hashes`` (sorted) of all pieces, ``seen`` their low bits, and log-free probabilities by language."""

    languages: list[str]
    hashes: np.ndarray
    sizes: np.ndarray
    seen: np.ndarray
    probability: np.ndarray

    @property
    def longest(self) -> int:
        return int(self.sizes.max())


def tokenizer_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a public sentencepiece vocabulary as bytes, with a space for the word mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def empty_model(pieces: list[bytes], languages: list[str]) -> PieceModel:
    """Every piece of up to 12 bytes, and every byte, equally likely in each language."""
    kept = sorted({p for p in pieces if 0 < len(p) <= 12 and b" " not in p[1:]} | {bytes([b]) for b in range(256)})
    data = np.frombuffer(b"".join(kept), np.uint8)
    ends = np.cumsum([len(p) for p in kept])
    starts = ends - [len(p) for p in kept]
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    order = np.argsort(hashes)
    seen = np.zeros(1 << 20, bool)
    seen[hashes & np.uint64((1 << 20) - 1)] = True
    return PieceModel(languages, hashes[order], (ends - starts)[order], seen, np.full((len(kept), len(languages)), 1.0 / len(kept)))


def _unique_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end of one copy of each word or chunk in ``data``; index of every word's copy; words by document."""
    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
    chunks = -(-(ends - starts) // WORD_BYTES)
    before = np.concatenate([[0], np.cumsum(chunks)])
    word = np.repeat(np.arange(len(starts)), chunks)
    place = np.arange(len(word)) - before[word]
    starts = starts[word] + place * WORD_BYTES
    for _ in range(3):  # back to the first byte of a character
        starts -= (place > 0) & (data[starts] & 0xC0 == 0x80)
    ends, first = np.where(np.append(place[1:], 0) > 0, np.append(starts[1:], 0), ends[word]), before[first]
    _, chosen, which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    return starts[chosen], ends[chosen], which, first


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in rows of equal width, each after a space; and their lengths."""
    lengths = ends - starts + 1
    table = np.full((len(starts), int(lengths.max())), 32, np.uint8)
    at = np.arange(table.shape[1] - 1)
    inside = at < (lengths - 1)[:, None]
    table[:, 1:][inside] = data[(starts[:, None] + at)[inside]]
    return table, lengths


def _cuts(model: PieceModel, table: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each end and size: which words have a piece there, and which piece it is."""
    width = table.shape[1]
    sums = prefix_hashes(table.reshape(-1))
    inverse = powers(len(sums), inverse=True)
    row = np.arange(len(table)) * width
    low = np.uint64((1 << 20) - 1)
    for end in range(1, width + 1):
        n = int(np.searchsorted(-lengths, -end, "right"))  # rows are sorted by length, longest first
        for size in range(1, min(end, model.longest) + 1):
            at = row[:n] + end - size
            h = mixed((sums[at + size] - sums[at]) * inverse[at] + np.uint64(size))
            maybe = np.flatnonzero(model.seen[h & low])
            piece = np.searchsorted(model.hashes, h[maybe])
            piece[piece == len(model.hashes)] = 0
            right = model.hashes[piece] == h[maybe]
            if right.any():
                yield end, size, maybe[right], piece[right]


def _forward(model: PieceModel, table: np.ndarray, lengths: np.ndarray, cuts) -> np.ndarray:
    """Scaled sums over all segmentations of every prefix: end, word, language."""
    sums = np.zeros((table.shape[1] + 1, len(table), len(model.languages)))
    sums[0] = 1.0
    for end, size, rows, pieces in cuts:
        sums[end, rows] += sums[end - size, rows] * (model.probability[pieces] * _SCALE ** size)
    return sums


def word_likelihoods(model: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language, summed over its segmentations."""
    out = np.zeros((len(starts), len(model.languages)))
    order = np.argsort(starts - ends, kind="stable")
    for at in range(0, len(order), _WORDS):
        part = order[at:at + _WORDS]
        table, lengths = _spelled(data, starts[part], ends[part])
        sums = _forward(model, table, lengths, _cuts(model, table, lengths))
        out[part] = np.log(sums[lengths, np.arange(len(part))]) - lengths[:, None] * np.log(_SCALE)
    return out


def fit_pieces(pieces: list[bytes], texts: list[str], labels: list[str], rounds: int = 3) -> PieceModel:
    """Expectation maximisation of each language's piece probabilities over labelled texts."""
    languages = sorted(set(labels))
    model = empty_model(pieces, languages)
    if not languages:
        return model
    # The distinct words of all texts, each with how often every language has it.
    words: dict[bytes, int] = {}
    spoken, found, at = np.searchsorted(languages, labels), [], 0
    for rows, data, bounds in slices(pa.record_batch([pa.array(texts, pa.large_string())], ["text"])):
        starts, ends, which, first = _unique_words(data, bounds)
        times = np.zeros((len(starts), len(languages)))
        np.add.at(times, (which, np.repeat(spoken[at:at + len(rows)], np.diff(first))), 1.0)
        raw, at = data.tobytes(), at + len(rows)
        found.append((np.array([words.setdefault(raw[a:b], len(words)) for a, b in zip(starts.tolist(), ends.tolist())], np.int64), times))
    counts = np.zeros((len(words), len(languages)))
    for index, times in found:
        counts[index] += times
    if not words:
        return model
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    order = np.argsort(starts - ends, kind="stable")
    for _ in range(rounds):
        expected = np.full_like(model.probability, 0.05)
        for at in range(0, len(order), _WORDS):
            part = order[at:at + _WORDS]
            table, lengths = _spelled(data, starts[part], ends[part])
            cuts = list(_cuts(model, table, lengths))
            forward = _forward(model, table, lengths, cuts)
            backward = np.zeros_like(forward)
            backward[lengths, np.arange(len(part))] = counts[part] / forward[lengths, np.arange(len(part))]
            for end, size, rows, found in reversed(cuts):
                through = backward[end, rows] * (model.probability[found] * _SCALE ** size)
                np.add.at(expected, found, forward[end - size, rows] * through)
                backward[end - size, rows] += through
        model.probability = expected / expected.sum(axis=0)
    return model


def labelled_sample(documents: DataFrame, learnable: Column, label: str, size: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[str]]:
    """About ``size`` labelled texts, evenly over the labels, drawn by a seeded hash of ``doc_id``."""
    known = documents.where(learnable & F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().orderBy(F.desc("count"), label).limit(size).collect()}
    if not counts:
        return [], []
    drawn = F.lit(False)
    for value, n in counts.items():
        drawn = drawn | ((F.col(label) == F.lit(value)) & in_sample(size / len(counts) / n))
    rows = known.where(drawn).select("text", label).toArrow()
    return rows.column(0).to_pylist(), rows.column(1).to_pylist()


def identify_language(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row; packed columns come with their text."""
    shared, rest = documents.sparkSession.sparkContext.broadcast(model), carried(documents)
    also = ["text", *rest] if rest else []

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, data, bounds in slices(batch, limit=_SLICE):
                lettered = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names, score = np.full(len(rows), "und", object), np.zeros(len(rows))
                if model.languages and lettered.any():
                    starts, ends, which, first = _unique_words(data, bounds)
                    by_word = word_likelihoods(model, data, starts, ends)
                    totals = np.empty((len(rows), len(model.languages)))
                    for k in range(totals.shape[1]):
                        sums = np.concatenate([[0.0], np.cumsum(by_word[which, k])])
                        totals[:, k] = sums[first[1:]] - sums[first[:-1]]
                    totals /= np.sqrt(np.maximum(1, np.diff(first)))[:, None]
                    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                    names = np.where(lettered, np.array(model.languages, object)[totals.argmax(axis=1)], "und")
                    score = np.where(lettered, 1.0 / odds.sum(axis=1), 0.0)
                yield pa.record_batch([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score), *(rows.column(c) for c in also)],
                                      ["doc_id", "lang_pred", "score", *also])

    schema = schema_with(documents, "doc_id long, lang_pred string, score double" + ", text string" * bool(rest))
    return documents.select("doc_id", "text", *rest).mapInArrow(predict, schema)


def fitted_model(documents: DataFrame, learnable: Column, vocabulary: str | None = None) -> PieceModel:
    """A model of the languages named in ``lang``, learned from a sample of the rows that ``learnable`` admits."""
    return fit_pieces(tokenizer_pieces(vocabulary), *labelled_sample(documents, learnable, "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; every third one, by a checksum of its id, is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fitted_model(documents, ~held_out)
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
