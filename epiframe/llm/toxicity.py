"""Toxic spans by a linear-chain conditional random field over words.

Each word is clean or toxic.  Its features are the word itself and its first bytes, hashed into one
table of weights; neighbouring words are tied by transition weights.  Forward and backward passes
give every word's marginal probability; a document's score comes from the expected number of toxic
words, and runs of likely toxic words are returned as character offsets.

Only documents are labelled, so the words to learn from are labelled first: in a toxic document,
words with a feature that toxic documents have far more often than others are toxic.

Defined results: null texts and texts without a word have no spans and the score of a text without
toxic words; equal texts get equal scores; an empty table gives an empty table, and without labels
every score is 0; other columns of the input are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import ALPHANUMERIC, prefix_hashes, slices, span_hashes, word_spans
from epiframe.llm.samples import in_sample

#: Labelled documents that the field is fitted on: up to a quarter of them toxic.
SAMPLE_DOCUMENTS = 6000
#: Bytes of the word starts that serve as features besides the whole word.
PREFIXES = (4, 5, 6)
_TABLE = 1 << 20


@dataclass
class ToxicField:
    """Weights of features and transitions, and of the document score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_TABLE, np.float32))
    #: Log weights of going from clean or toxic (row) to clean or toxic (column).
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = -8.0
    #: Intercept and slope of the score over the log of expected toxic words.
    scoring: tuple[float, float] = (-30.0, 0.0)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Table positions of every word's features: one row each for the word and its prefixes."""
    sums = prefix_hashes(data, lower=True)
    spans = [span_hashes(sums, starts, ends)]
    spans += [span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) * np.uint64(0x9E3779B97F4A7C15) for n in PREFIXES]
    return np.stack([(h >> np.uint64(44)).astype(np.int64) for h in spans])


def marginals(emission: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given the whole of its document.

    Both passes carry one number per word, the odds of toxic against clean.  A pass over all words
    at once moves every message one word further; it is repeated until no message changes.
    """
    n = len(emission)
    if not n:
        return np.zeros(0)
    stay = np.exp(steps)
    heads = np.zeros(n + 1, bool)
    heads[first] = True
    local = np.exp(np.clip(emission, -30, 30))

    def passed(start: np.ndarray, move: np.ndarray, shift: int) -> np.ndarray:
        message = np.ones(n)
        while True:
            odds = np.roll(message * local, shift)
            new = (move[0, 1] + move[1, 1] * odds) / (move[0, 0] + move[1, 0] * odds)
            new[start] = 1.0
            if np.all(np.abs(new - message) <= 1e-9 * message):
                return new
            message = new

    odds = local * passed(heads[:n], stay, 1) * passed(heads[1:] | (np.arange(n) == n - 1), stay.T, -1)
    return odds / (1 + odds)


def _by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def fit_field(texts: list[str], toxic: list[int], prevalence: float, rounds: int = 40) -> ToxicField:
    """Fit feature and transition weights by gradient steps on the likelihood of the labelled words."""
    out, toxic = ToxicField(), np.array(toxic, bool)
    if not toxic.any() or toxic.all():
        return out
    parts, at = [], 0
    for rows, data, bounds in slices(pa.record_batch([pa.array(texts, pa.large_string())], ["text"])):
        starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
        parts.append((word_features(data, starts, ends).astype(np.int32), first, np.repeat(toxic[at:at + len(rows)], np.diff(first))))
        at += len(rows)
    labels = [np.zeros(len(held), bool) for _, _, held in parts]
    for k in range(len(parts[0][0])):
        # Copies of a text must not count as evidence again: a feature counts once between the same two words.
        pairs = np.unique(np.concatenate([
            (f[k].astype(np.int64) << 21) + ((np.roll(f[0], 1).astype(np.int64) * 31 + np.roll(f[0], -1) & 0xFFFFF) << 1) + held for f, _, held in parts]))
        held, feature = pairs % 2 == 1, pairs >> 21
        bad, good = np.bincount(feature[held], minlength=_TABLE), np.bincount(feature[~held], minlength=_TABLE)
        ratio = (bad + 0.1) / toxic.sum() / ((good + 0.5) / (~toxic).sum())
        # How unlikely it is that a feature of ordinary words meets so many toxic documents by chance.
        n, share = np.maximum(bad + good, 1), toxic.mean()
        surprise = bad * np.log(np.maximum(bad, 1) / n / share) + good * np.log(np.maximum(good, 1) / n / (1 - share))
        telling = (surprise > 12) & (ratio > 12)
        for label, (f, _, held) in zip(labels, parts):
            label |= telling[f[k]] & held
    if not any(label.any() for label in labels):
        return out
    seen = np.ones((2, 2))
    for label, (_, first, _) in zip(labels, parts):
        follow = np.ones(len(label) + 1, bool)
        follow[first] = False
        seen += [[np.sum(follow[1:-1] & (label[:-1] == a) & (label[1:] == b)) for b in (0, 1)] for a in (0, 1)]
    # Transition weights relative to independence; they are held while the feature weights are fitted.
    out.steps = np.log(seen * seen.sum() / seen.sum(1, keepdims=True) / seen.sum(0, keepdims=True))
    weights, square = np.zeros(_TABLE), np.zeros(_TABLE)

    def believed(features: np.ndarray, first: np.ndarray) -> np.ndarray:
        emission = np.full(features.shape[1], out.bias)
        for row in features:
            emission += weights[row]
        return marginals(emission, first, out.steps)

    for _ in range(rounds):
        gradient = -0.02 * weights
        for label, (features, first, _) in zip(labels, parts):
            error = label - believed(features, first)
            for row in features:
                gradient += np.bincount(row, error, minlength=_TABLE)
        square += gradient ** 2
        weights += gradient / np.sqrt(square + 1e-6)
    out.weights = weights.astype(np.float32)
    amount = np.log(np.concatenate([_by_document(believed(features, first), first) for features, first, _ in parts]) + 1e-3)
    weight = np.where(toxic, prevalence / toxic.mean(), (1 - prevalence) / (1 - toxic.mean()))
    x, beta = np.stack([np.ones(len(amount)), amount]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + np.eye(2) * 1e-2, x @ (weight * (toxic - p)) - 1e-2 * beta)
        beta += np.clip(step, -3, 3)
    out.scoring = (float(beta[0]), float(beta[1]))
    return out


def tag_toxicity(documents: DataFrame, model: ToxicField, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (start, end in characters, probability) of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
        for batch in batches:
            for rows, data, bounds in slices(batch):
                starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
                emission = np.full(len(starts), model.bias)
                for row in word_features(data, starts, ends):
                    emission += model.weights[row]
                p = marginals(emission, first, model.steps)
                intercept, slope = model.scoring
                score = 1 / (1 + np.exp(-np.clip(intercept + slope * np.log(_by_document(p, first) + 1e-3), -30, 30)))
                spans: list[list[dict]] = [[] for _ in range(len(rows))]
                hits = np.flatnonzero(p >= threshold)
                owner = np.searchsorted(first, hits, "right") - 1
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(hits) else None
                last = -2
                for i, d in zip(hits.tolist(), owner.tolist()):
                    end = int(characters[ends[i]] - characters[bounds[d]])
                    if last == i - 1 and spans[d]:
                        spans[d][-1] = spans[d][-1] | {"end": end, "probability": max(float(p[i]), spans[d][-1]["probability"])}
                    else:
                        spans[d].append({"start": int(characters[starts[i]] - characters[bounds[d]]), "end": end, "probability": float(p[i])})
                    last = i
                yield pa.record_batch([rows.column("doc_id"), pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start:long,end:long,probability:double>>")


def fitted_field(documents: DataFrame, labels: DataFrame, learnable: Column, size: int = SAMPLE_DOCUMENTS) -> ToxicField:
    """A field learned from about ``size`` labelled documents, drawn by a seeded hash of ``doc_id``."""
    known = labels.where(learnable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicField()
    share = lambda toxic, part: (F.col("toxic") == toxic) & in_sample(size * part / counts[toxic])
    drawn = known.where(share(1, 0.25) | share(0, 0.75))  # about ``size`` ids, so no text needs to be moved to find theirs
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow()
    return fit_field(rows.column(0).to_pylist(), rows.column(1).to_pylist(), counts[1] / (counts[0] + counts[1]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; every fourth one, by a checksum of its id, is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fitted_field(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return tag_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"))
