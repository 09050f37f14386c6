"""Token groups of two tokenizers over the same text, by divide and conquer at shared cuts.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) cut a text differently, but some tokens of
both end at the same byte.  An interval of tokens is divided at such a common end near its middle, found by
bisection, and both halves are divided again; an interval without one is a group of tokens that stand for each
other.  The last tokens of a group are linked, and links are counted over the whole corpus.

Neither tokenizer joins characters over the space before a word, so every word border is a shared cut to begin
with, and a task encodes and divides equal words once.  Linked tokens end in the same byte, so one spells the
end of the other: the possible links follow from the two vocabularies, whatever the size of the corpus, and
their counts fit every task.

Defined results: texts that are null, empty or not given back exactly by both tokenizers have no tokens, no
links and the empty text as groups; equal rows get equal results, each counted; an empty table gives an empty
table; other columns of the input are not looked at.  One text is held whole by one task, with some 60 bytes of
arrays for each of its own.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from epiframe.llm.arrays import prefix_hashes, slices, span_hashes
from epiframe.session import new_work_folder

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLICE = 1 << 20
#: Words that a task remembers before it starts anew.
_KNOWN_WORDS = 250_000
#: Words that are encoded as one text.
_TOGETHER = 64
_ID_BITS = 20


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE ``tokenizer.json`` and of a sentencepiece model, to be sent to tasks."""

    byte_level: bytes
    pieces: bytes


def tokenizer_files(byte_level: str | None = None, pieces: str | None = None) -> TokenizerFiles:
    """Read both files; by default those of the folder that ``TOKENIZER_DIR`` names."""
    def content(path: str | None, name: str) -> bytes:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return TokenizerFiles(content(byte_level, "byte_bpe_50k.json"), content(pieces, "piece_bpe_32k.model"))


class Vocabulary:
    """An encoder of lists of texts, with the bytes of each token."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = [str(i) for i in range(len(tokens))]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_runs(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=2)
def vocabularies(files: TokenizerFiles) -> tuple[Vocabulary, Vocabulary]:
    """Both encoders for texts that begin with a space.  Strings of special tokens are plain text."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    # Printable bytes stand for themselves in the file; the others follow from code point 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    content = json.loads(files.byte_level)
    special = {t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    model = SentencePieceProcessor(model_proto=files.pieces)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else b"" if model.is_control(i) or model.is_unknown(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return (Vocabulary(lambda texts: [byte_level.encode_ordinary(t) for t in texts], tokens),
            Vocabulary(lambda texts: model.encode([t[1:] for t in texts], num_threads=1), pieces))  # it puts the first space itself


@lru_cache(maxsize=2)
def possible_links(files: TokenizerFiles) -> np.ndarray:
    """All pairs of tokens of which one spells the end of the other, as sorted numbers; a link is a place in this list."""
    a, b = vocabularies(files)
    links = set()
    for short, long, swapped in ((a, b, False), (b, a, True)):
        by_bytes = defaultdict(list)
        for i, token in enumerate(short.tokens):
            by_bytes[token].append(i)
        for j, token in enumerate(long.tokens):
            for at in range(len(token)):
                links.update((j << _ID_BITS | i) if swapped else (i << _ID_BITS | j) for i in by_bytes.get(token[at:], ()))
    return np.array(sorted(links), np.int64)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of every run, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _ends_blank(data: np.ndarray) -> np.ndarray:
    """Bytes that end a white space character; a few other characters with such last bytes are taken for one, too."""
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    last = (data >= 0x80) & (data <= 0x8A) | np.isin(data, [0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    blank[1:] |= last[1:] & (data[:-1] == 0xC2)
    blank[2:] |= last[2:] & (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    return blank


def encode_words(vocabulary: Vocabulary, data: np.ndarray, ends: np.ndarray, together: int = _TOGETHER) -> tuple[np.ndarray, np.ndarray]:
    """Ids of consecutive words and how many each has; 0 for a word that its tokens don't spell.

    Some words are encoded as one text.  If the tokens don't spell that text, its words are encoded one by one.
    """
    text = data.tobytes()
    at = [0, *ends[together - 1:-1:together].tolist(), len(text)]
    found = vocabulary.encode([text[i:j].decode() for i, j in zip(at, at[1:])])
    ids = np.fromiter((i for part in found for i in part), np.int64, sum(map(len, found)))
    if np.array_equal(vocabulary.spelled(ids), data):
        return ids, np.diff(np.searchsorted(np.cumsum(vocabulary.lengths[ids]), ends, "right"), prepend=0)
    if len(ends) == 1:
        return ids[:0], np.zeros(1, np.int64)
    parts = []
    for k, (i, j) in enumerate(zip(at, at[1:])):
        own = ends[k * together:(k + 1) * together] - i
        parts.append(encode_words(vocabulary, data[i:j], own, 1) if together > 1 else encode_words(vocabulary, data[i:j], own))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Tokens of A that end where a token of B ends, in order.

    The tokens ``first`` to ``last`` of A are an interval; ``last`` has a shared end.  All intervals are divided at the
    same time: each one tries the token in its middle, then its neighbours outwards, until bisection finds the end in B.
    Its halves go on; an interval that has tried all its tokens is a group.
    """
    found = [last]
    low, high, tried = first, last, np.zeros(len(first), np.int64)
    while len(low):
        at = (low + high) // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        inside = (at >= low) & (at < high)
        end = ends_a[np.where(inside, at, last[0])]
        shared = inside & (ends_b[np.searchsorted(ends_b, end)] == end)
        cut, more = at[shared], ~shared & (tried <= high - low)
        found.append(cut)
        tried = np.concatenate([np.zeros(2 * len(cut), np.int64), tried[more] + 1])
        low, high = np.concatenate([low[shared], cut + 1, low[more]]), np.concatenate([cut, high[shared], high[more]])
        low, high, tried = (x[low < high] for x in (low, high, tried))
    return np.sort(np.concatenate(found))


class WordBook:
    """Words that a task has met, with their tokens, groups and links."""

    def __init__(self, files: TokenizerFiles, possible: np.ndarray):
        (self.a, self.b), self.possible = vocabularies(files), possible
        self.clear()

    def clear(self) -> None:
        none = np.zeros(0, np.int64)
        self.hashes, self.places, self.data = np.zeros(0, np.uint64), none, np.zeros(0, np.uint8)
        self.starts = self.n_a = self.n_b = self.n_links = self.links = none
        self.groups: list[str] = []

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in this book of every word, and ``first``: text i has words first[i]:first[i+1].

        Every text begins with a space.  Words begin at single spaces behind visible characters, as runs of white
        space are split in other ways.
        """
        if len(self.groups) > _KNOWN_WORDS:
            self.clear()
        blank = _ends_blank(data)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == 0x20) & ~blank[:-1]
        begins[bounds[1:] - 1] = False  # a last space is no word
        begins[bounds] = True
        starts = np.flatnonzero(begins[:-1])
        sizes = np.diff(starts, append=len(data))
        hashes, chosen, which = np.unique(span_hashes(prefix_hashes(data), starts, starts + sizes), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        places = self.places[at] if len(self.hashes) else np.zeros(len(hashes), np.int64)
        places[new] = len(self.groups) + np.arange(int(new.sum()))
        self._add(data, starts[chosen[new]], sizes[chosen[new]], blank)
        self.hashes, self.places = np.concatenate([self.hashes, hashes[new]]), np.concatenate([self.places, places[new]])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.places = self.hashes[order], self.places[order]
        which = places[which]
        if not np.array_equal(data, self.data[np.minimum(_runs(self.starts[which], sizes), len(self.data) - 1)]):  # different words share a hash
            self.clear()
            self._add(data, starts, sizes, blank)
            which, self.hashes = np.arange(len(starts)), np.zeros(0, np.uint64)
        return which, np.searchsorted(starts, bounds)

    def _add(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, blank: np.ndarray) -> None:
        """Encode and divide new words."""
        if not len(starts):
            return
        spelled, ends = data[_runs(starts, sizes)], np.cumsum(sizes)
        # What follows a word that ends in white space would change its tokens, so such words are encoded alone.
        alone = blank[starts + sizes - 1]
        (ids_a, n_a), (ids_b, n_b) = (self._encode(v, spelled, ends - sizes, sizes, alone) for v in (self.a, self.b))
        whole = (n_a > 0) & (n_b > 0)  # a word that one tokenizer doesn't give back has tokens of neither
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        n_a, n_b = n_a * whole, n_b * whole
        last, ends_a, ends_b = np.cumsum(n_a), np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        cuts_a = shared_cuts(ends_a, ends_b, (last - n_a)[whole], last[whole] - 1)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        names_a, names_b = [self.a.names[i] for i in ids_a.tolist()], [self.b.names[i] for i in ids_b.tolist()]
        texts, from_a, from_b = [], 0, 0
        for to_a, to_b in zip((cuts_a + 1).tolist(), (cuts_b + 1).tolist()):
            texts.append(f"{','.join(names_a[from_a:to_a])}|{','.join(names_b[from_b:to_b])}")
            from_a, from_b = to_a, to_b
        groups_to = np.searchsorted(cuts_a, last).tolist()
        self.groups += [";".join(texts[i:j]) for i, j in zip([0, *groups_to], groups_to)]
        links = np.searchsorted(self.possible, ids_a[cuts_a] << _ID_BITS | ids_b[cuts_b])
        self.starts = np.concatenate([self.starts, len(self.data) + ends - sizes])
        for name, values in (("data", spelled), ("n_a", n_a), ("n_b", n_b), ("n_links", np.diff(groups_to, prepend=0)), ("links", links)):
            setattr(self, name, np.concatenate([getattr(self, name), values]))

    @staticmethod
    def _encode(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for all words, in order; those that stand ``alone`` are encoded one by one."""
        order = np.argsort(alone, kind="stable")
        parts = [encode_words(vocabulary, data[_runs(starts[some], sizes[some])], np.cumsum(sizes[some]), together)
                 for some, together in ((~alone, _TOGETHER), (alone, 1)) if some.any()]
        ids, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        back = np.argsort(order)
        return ids[_runs((np.cumsum(n) - n)[back], n[back])], n[back]


def align_tokens(documents: DataFrame, files: TokenizerFiles) -> DataFrame:
    """``doc_id``, the number of tokens of A and B, and the groups and links of every text.

    ``groups`` lists the ids of each group, as in ``11,12|7;13|8,9``: first those of A, then those of B.  ``links`` has
    the last tokens of each group, as a place among the possible links of the two vocabularies.
    """
    shared = documents.sparkSession.sparkContext.broadcast((files, possible_links(files)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, book = ["doc_id", "n_a", "n_b", "groups", "links"], WordBook(*shared.value)
        sums = lambda values: np.concatenate([[0], np.cumsum(values)])
        for batch in batches:
            some = pc.greater(pc.fill_null(pc.binary_length(batch.column("text")), 0), 0)
            bare = batch.filter(pc.invert(some)).column("doc_id")
            zeros = pa.array(np.zeros(len(bare), np.int64))
            yield pa.record_batch([bare, zeros, zeros, pa.array([""] * len(bare), pa.string()), pa.array([[]] * len(bare), pa.list_(pa.int32()))], names)
            for rows, data, bounds in slices(batch.filter(some), limit=_SLICE):
                data, bounds = np.insert(data, bounds[:-1], 0x20), bounds + np.arange(len(bounds))
                which, first = book.look_up(data, bounds)
                lost = sums(book.n_links[which] == 0)[first]
                whole = lost[1:] == lost[:-1]
                which, first = which[np.repeat(whole, np.diff(first))], sums(np.diff(first) * whole)
                n_a, n_b, n_links = (sums(values[which])[first] for values in (book.n_a, book.n_b, book.n_links))
                links = book.links[_runs((np.cumsum(book.n_links) - book.n_links)[which], book.n_links[which])]
                groups = list(map(book.groups.__getitem__, which.tolist()))
                texts = [";".join(groups[i:j]) for i, j in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(n_a)), pa.array(np.diff(n_b)), pa.array(texts, pa.string()),
                                       pa.ListArray.from_arrays(pa.array(n_links.astype(np.int32)), pa.array(links.astype(np.int32)))], names)

    return documents.select("doc_id", "text").mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links array<int>")


def count_links(aligned: DataFrame, files: TokenizerFiles) -> np.ndarray:
    """How often each possible link occurs in all texts."""
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(len(possible_links(files)), np.int64)
    counts[counted.column("link").to_numpy()] = counted.column("n").to_numpy()
    return counts


def score_links(aligned: DataFrame, counts: np.ndarray, files: TokenizerFiles) -> DataFrame:
    """The aligned texts with ``n_best``, links that are the most common ones of their token of B (ties
    included), and ``count_sum``, the counts of all their links added up, in place of the links."""
    token = possible_links(files) & ((1 << _ID_BITS) - 1)
    most = np.zeros(1 << _ID_BITS, np.int64)
    np.maximum.at(most, token, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[token]))
    kept = [f for f in aligned.schema if f.name != "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            bounds = links.offsets.to_numpy() - links.offsets[0].as_py()
            values = links.flatten().to_numpy()
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[values], dtype=np.int64)])[bounds]) for v in (best, counts)]
            yield pa.record_batch([*[batch.column(f.name) for f in kept], *map(pa.array, sums)], [*[f.name for f in kept], "n_best", "count_sum"])

    return aligned.mapInArrow(score, StructType([*kept]).add("n_best", LongType()).add("count_sum", LongType()))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, groups and links of every document; the groups as a digest, or '' without tokens."""
    files, folder = tokenizer_files(), new_work_folder(spark, "alignment")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    n_links = F.size("links").cast("long")
    (align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), files)
     .select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), digest.alias("groups_sha256"), "links")
     .write.parquet(folder))
    aligned = spark.read.parquet(folder)
    return score_links(aligned, count_links(aligned, files), files)
