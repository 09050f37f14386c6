"""Token groups against whole texts encoded by the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from epiframe.llm import alignment


def tokens(texts):
    """Per text the ids and end bytes of both tokenizers, or None; each text is encoded whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_level, pieces = alignment.vocabularies(alignment.tokenizer_files())
    for text in texts:
        found = []
        for vocabulary, ids in ((byte_level, a.encode(" " + (text or ""), add_special_tokens=False).ids), (pieces, b.encode(text or ""))):
            spelled = [vocabulary.tokens[i] for i in ids]
            if not text or b"".join(spelled) != (" " + text).encode():
                found = None
                break
            found.append((ids, np.cumsum([len(s) for s in spelled]).tolist()))
        yield found


def plain_alignment(texts):
    groups = []
    for found in tokens(texts):
        own, last = [], [0, 0]
        if found:
            (ids_a, ends_a), (ids_b, ends_b) = found
            for end in sorted(set(ends_a) & set(ends_b)):
                at = [ends_a.index(end) + 1, ends_b.index(end) + 1]
                own.append((ids_a[last[0]:at[0]], ids_b[last[1]:at[1]]))
                last = at
        groups.append(own)
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for own in groups:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        links = [(a[-1], b[-1]) for a, b in own]
        yield (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), sum(counts[x] == most[x[1]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def made_up_texts():
    draw = random.Random(2)
    parts = ["the", "street", "naïve", "Größe", "à", "天地玄黄宇宙洪荒", "</s>", "<|endoftext|>", "<0x0A>", "don't", "12345", "3.14", "!!!", "\n", "\n\n", "\t", "  ",
             "   ", " ", "　", " ", "\u0085", "🙂", "é", "ﬁ", "\x00", "\x1f", "'ll", "http://a.b/c?d=e", "x" * 40, "ab" * 30, "\r\n", "مرحبا", "​"]
    texts = [None, "", " ", "\n", "a", " a", "a ", "▁", "a ▁ b", "word " * 50, "天" * 300]
    texts += ["".join(draw.choice(parts) + draw.choice([" ", " ", "", "  "]) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    return texts + texts[20:30] + ["one ▁ mark in a long text " * 20]


def test_groups_and_links_of_odd_texts(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, links long").repartition(3)
    files = alignment.tokenizer_files()
    aligned = alignment.align_tokens(table, files).checkpoint()
    scored = {r.doc_id: r for r in alignment.score_links(aligned, alignment.count_links(aligned, files), files).collect()}
    n_links = {r.doc_id: len(r.links) for r in aligned.collect()}
    assert len(scored) == len(texts)
    for i, want in enumerate(plain_alignment(texts)):
        r = scored[i]
        digest = hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else ""
        assert (r.n_a, r.n_b, n_links[i], n_links[i], r.n_best, r.count_sum, digest) == want, repr(texts[i])


def test_whole_corpus(spark, data_root):
    found = {r.doc_id: r for r in alignment.document_alignment(spark, f"{data_root}/sf0.001").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert len(found) == len(texts)
    for i, want in zip(texts, plain_alignment(texts.values())):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = alignment.tokenizer_files()
    aligned = alignment.align_tokens(none, files)
    assert alignment.score_links(aligned, alignment.count_links(aligned, files), files).count() == 0


@pytest.mark.parametrize("known", [0, 5])
def test_words_are_met_again_or_forgotten(monkeypatch, known):
    monkeypatch.setattr(alignment, "_KNOWN_WORDS", known)
    files = alignment.tokenizer_files()
    book = alignment.WordBook(files, alignment.possible_links(files))
    for text in (b" one two one", b" two three", b" three one four"):
        which, _ = book.look_up(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        spelled = [book.data[book.starts[w]:][:n].tobytes() for w, n in zip(which, np.diff([i for i, c in enumerate(text) if c == 32], append=len(text)))]
        assert b"".join(spelled) == text


def test_cuts_are_all_shared_ends():
    draw = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(0, 30)), 60)) for _ in "ab")
        cuts = alignment.shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[cuts].tolist() == np.intersect1d(a, b).tolist()
