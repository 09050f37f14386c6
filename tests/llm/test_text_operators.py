"""Text operators against plain versions on small corpora with odd rows."""

import random
import tracemalloc

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epiframe.llm import contamination, language, licenses, lines, mixing, quality, recompression, stages, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, content string"


def invented_documents():
    """Made-up texts: copies, near copies, shared passages, periodic texts, nulls, a long text, odd white space."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    text = lambda n: " ".join(word() + draw.choice(["", "", ".", "\n"]) for _ in range(n))
    passage, texts = text(60), [None, "", " \t\n", "one", "one", "ONE", "two words", "Released under the MIT License. mit license"]
    texts += [text(draw.randint(1, 150)) for _ in range(25)]
    texts += [texts[10]] * 3 + [texts[12] + " tail"] + [f"{text(5)} {passage} {text(7)}" for _ in range(6)]
    texts += ["ha " * 300, "ha " * 290 + "end", "abcdefghij " * 40, text(6000), passage, " é x " * 40]
    near = texts[20].split(" ")
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in range(0, min(len(near), 40), 9)]
    return [(i * 3, t, "en" if i % 5 else None, f"s{i % 4}" if i % 7 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]


BENCHMARK = "item_id string, text string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(invented_documents(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts():
    return [row[:2] for row in invented_documents()]


def rows(df, *columns):
    found = df.select("doc_id", *columns).collect()
    out = {r[0]: tuple(r[1:]) for r in found}
    assert len(out) == len(found)
    return out


def same(got, want):
    """Fail with the first few documents that differ."""
    differ = [(d, got.get(d), want.get(d)) for d in sorted(got.keys() | want.keys()) if got.get(d) != want.get(d)]
    assert not differ[:3]


def test_quality_measures(documents, texts):
    got = quality.judge_quality(documents)
    same(rows(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), plain.quality(texts))
    assert got.where("base_failed and kept").count() == 0


def test_line_rules(spark):
    """Invented lines: menus, page furniture, symbols and fragments go; prose in any script stays."""
    gone = ["Home | About us | Contact", "» blog «", "1. Accept cookies to go on, please do.", "### $$$ %%% ###", "short piece"]
    stay = ["Это мой личный blog о жизни в большом городе.", "Τα news της ημέρας είναι καλά.", "About us there is much to say.", "A line that goes on without an end", "Fine."]
    docs = spark.createDataFrame([(1, "\n".join(gone + stay))], "doc_id long, text string")
    assert quality.judge_quality(docs).first().cleaned.split("\n") == stay


def test_license_phrases_and_suppression(spark, documents, texts):
    found = licenses.scan_licenses(documents)
    want = {d: (n, k) for d, (n, k, *_) in plain.licenses(texts).items()}
    same(rows(found, "n_words", F.size("base").cast("long")), want)
    notice = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0. All rights reserved")], "doc_id long, text string")
    labels = [d["label"] for d in licenses.scan_licenses(notice).first().detections]
    assert labels == ["apache-2.0", "proprietary"]  # the phrase "apache license" lies inside the first


def test_german_mit_is_no_licence(spark):
    texts = ["Apache License mit einer Ausnahme", "GNU General Public License mit Zusatz", 'license: MIT', '{"license": "MIT", "name": "x"}', "license = 'mit'", "license: mit\ntags: x", "Licensed MIT", "license Expat", "MIT License"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {r.doc_id: {d["label"] for d in r.detections} for r in found.collect()}
    assert ["mit" in labels[i] for i in range(len(texts))] == [False] * 2 + [True] * 7


#: Short notices and the standard headers or sentences of licences, with a label that each must get.
NOTICES = [
    ("Released under CC BY 4.0.", "cc-by"), ("Distributed under GPL v3", "gpl-3.0"), ("Available under Creative Commons Attribution", "cc-by"),
    ("All rights\nreserved.", "proprietary"), ("Dedicated to the public\n * domain", "public-domain"), ("Released under the Expat license", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', "apache-2.0"),
    ('"This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."', "apache-1.1"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or", "gpl-2.0"),
    ("under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or", "gpl-3.0"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "lgpl-3.0"),
    ("the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "agpl-3.0"),
    ("other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", "bsd-2-clause"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific", "bsd-3-clause"),
    ("All advertising materials mentioning features or use of this software must display the following acknowledgement:", "bsd-4-clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ('The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")', "mpl-1.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "mpl-2.0"),
    ("are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution", "epl-1.0"),
    ("are made available under the terms of the Eclipse Public License 2.0 which is available at", "epl-2.0"),
    ("Licensed under the EUPL, Version 1.2 or - as soon they will be approved", "eupl-1.2"),
    ("subject to the terms of the Common Development and Distribution License (the License).", "cddl-1.0"),
    ("This license establishes the terms under which a given free software Package may be copied, modified", "artistic-2.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "bsl-1.0"),
    ("In no event will the authors be held liable for any damages arising from the use of this software.", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("0. You just DO WHAT THE FUCK YOU WANT TO.", "wtfpl"),
    ('1. This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and', "psf-2.0"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "ofl-1.1"),
    ("This database is made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/.", "odbl-1.0"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "cc0-1.0"),
] + [(f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License.", label) for name, label in [
    ("", "cc-by"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"), ("-NonCommercial", "cc-by-nc"),
    ("-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("-NonCommercial-NoDerivatives", "cc-by-nc-nd")]]


def test_every_license_header_is_found(spark):
    found = rows(licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(NOTICES)], "doc_id long, text string")), "detections.label")
    assert not [(text, found[i][0]) for i, (text, label) in enumerate(NOTICES) if label not in found[i][0]]
    assert {label for label, *_ in licenses.LICENSES} <= {label for _, label in NOTICES}


def test_rules_hold_their_keywords():
    """Keywords are whole words of the pattern, so that the gate never hides a match."""
    for _, _, keyword, pattern, _ in licenses.signature_rules():
        assert all(word in pattern for word in keyword.split()), (keyword, pattern)


def test_mix_meets_targets_and_repeats_itself(documents):
    mixed = mixing.mix_sources(documents)
    first = rows(mixed, "_size", "_copies")
    same(first, rows(mixing.mix_sources(documents.repartition(5)), "_size", "_copies"))
    assert all(0 <= copies <= 3 and (size or not copies) for size, copies in first.values())
    totals = mixed.groupBy("source").agg(F.sum(F.col("_size") * F.col("_copies")).alias("taken"), F.first("_target").alias("target"), F.max("_size").alias("longest"))
    assert all(abs(r.taken - r.target) <= max(1, r.longest) for r in totals.collect())


def test_fill_budget_reaches_every_reachable_sum():
    import numpy as np

    lengths, counts = np.array([3, 5, 11]), np.array([2, 1, 3])
    sums = {3 * a + 5 * b + 11 * c for a in range(3) for b in range(2) for c in range(4)}
    for budget in range(45):
        taken = mixing.fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and int((taken * lengths).sum()) <= budget
    assert sum(int((mixing.fill_budget(lengths, counts, s) * lengths).sum()) == s for s in sums) >= len(sums) - 4


def test_contamination(spark, documents, texts):
    long = next(t for _, t in texts if t and len(t.split()) > 1000)
    items = [("a", " ".join(long.split()[100:130])), ("b", "two WORDS"), ("c", None), ("d", "..."), ("e", "never seen " * 9), ("b", "one")]
    got = contamination.summarize_passages(contamination.find_passages(documents, spark.createDataFrame(items, BENCHMARK)))
    want = plain.contamination(texts, items)
    same(rows(got, "n_words", "n_hit"), {d: v[:2] for d, v in want.items()})
    same(rows(got, F.size("items")), {d: (v[2],) for d, v in want.items()})
    assert contamination.find_passages(documents, spark.createDataFrame([], BENCHMARK)).where(F.size("matches") > 0).count() == 0


def test_repeated_words_and_bytes(documents, texts):
    same(rows(recompression.remove_repeats(documents), "n_words", "n_removed", "kept_sha256"), plain.repeated_words(texts))
    same(rows(suffixes.remove_repeated_bytes(documents), "n_bytes", "n_removed", "n_spans", "kept_sha256"), plain.repeated_bytes(texts))


def test_common_keys_are_dealt_window_by_window(documents, texts):
    from epiframe.llm.repeats import covered_windows

    few = suffixes.WIDTH, suffixes.byte_windows, True
    places = lambda df: {(r.doc_id, r.start + k) for r in df.collect() for k in range(r.n)}
    assert not places(covered_windows(documents, *few, solve=suffixes._solve, crowd=1)) ^ places(covered_windows(documents, *few))


def test_line_distance_and_removal(spark):
    draw = random.Random(5)
    for _ in range(3000):
        a, b = (bytes(draw.choice(b"ab") for _ in range(draw.randrange(8))) for _ in "ab")
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            before, row = row, [i]
            for j, e in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != e)))
        assert [lines.within_one_band(a, b, k) for k in (1, 2)] == [row[-1] <= 1, row[-1] <= 2]
    common = "this line stands in many documents"
    docs = [(1, f"first\n{common}\nlast"), (2, f"{common}!\nown"), (3, f"{common.replace('many', 'any')}"), (4, f"a short\n{common} and more"), (5, None)]
    docs += [(10 + i, f"{common[:i]}#{common[i + 1:]}") for i in range(20)]
    got = rows(lines.drop_lines(spark.createDataFrame(docs, "doc_id long, text string")), "text")
    assert [got[d][0] for d in (1, 2, 3, 4, 5)] == [docs[0][1], "own", "", docs[3][1], ""]
    assert all(got[10 + i] == ("",) for i in range(20))


def test_unlike_lines_are_told_apart_by_few_characters():
    """Made-up lines of 2,000 characters; the comparison looks at fewer of each."""
    seen = []

    class Read(str):
        def __getitem__(self, at):
            seen.append(at)
            return super().__getitem__(at)

        def __iter__(self):
            for c in super().__iter__():
                seen.append(c)
                yield c

    draw = random.Random(9)
    a, b = (Read("".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))) for _ in "ab")
    assert not lines.within_one_band(a, b, lines.allowed_edits(2000))
    assert len(seen) < 1000


def test_lines_with_more_edits_the_longer_they_are(spark):
    """Made-up lines with accents, each followed by a copy with some characters changed, taken out or put in."""
    draw, texts = random.Random(6), []
    for size in [*range(27, 120, 3), 200, 399, 400, 700, 1500]:
        line = "".join(draw.choices("abcdeé天 ", k=size - 1)) + "."
        texts.append(line)
        for edits in (lines.allowed_edits(size), lines.allowed_edits(size) + 3):
            copy = line
            for k in range(edits):
                at = (2 * k + 1) * len(copy) // (2 * edits)
                copy = copy[:at] + draw.choice(["", "X", "X" + copy[at]]) + copy[at + 1:]
            texts.append(copy)
    got = rows(lines.drop_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "n_removed")
    want = {i: (int(any(min(len(t), len(other)) >= lines.MIN_CHARS and lines.similar_lines(t, other) for other in texts[:i])),) for i, t in enumerate(texts)}
    same(got, want)
    assert sum(n for n, in want.values()) >= len(texts) // 3


def test_lines_have_few_keys():
    """A line of 360 made-up characters, which allows nine edits, has about two keys for each piece that these can leave."""
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcdefghij ", k=359)) + "." for _ in range(200)]
    batch = pa.record_batch([pa.array(range(200), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    keys = sum(len(rows) for rows in lines._line_keys(lines.EDIT_CHARS)([batch]))
    assert 10 * 200 <= keys <= 25 * 200


def test_keys_of_one_line_alone_are_left_out():
    """Also where the rows of a key lie in several batches."""
    rows = [(1, 1), (1, 1), (2, 1), (2, 1), (2, 3), (3, 4), (4, 1), (4, 2), (4, 5), (5, 5)]
    for size in (1, 2, 3, 10):
        batches = [pa.record_batch([pa.array(c) for c in zip(*rows[i:i + size])], ["key", "line"]) for i in range(0, len(rows), size)]
        got = [tuple(r.values()) for b in lines._shared(iter(batches)) for r in b.to_pylist()]
        assert got == [(2, 1), (2, 3), (4, 1), (4, 2), (4, 5)]


def test_lines_without_a_match_near_their_piece_are_not_joined():
    """Made-up rows of a piece: place, document, line, characters and letters.  Also where they lie in several batches."""
    rows = [(1, 0, 1, 10, 40, 5), (1, 0, 2, 11, 40, 5 + 9), (1, 1, 3, 12, 41, 5 + 3), (1, 4, 4, 13, 40, 5), (2, 4, 5, 14, 40, 5), (2, 5, 5, 15, 40, 5), (2, 6, 6, 16, 90, 5)]
    for size in (1, 2, 3, 10):
        batches = [pa.record_batch([pa.array(c) for c in zip(*rows[i:i + size])], lines._ROW) for i in range(0, len(rows), size)]
        got = [(r["line"], r["head_line"]) for b in lines._partnered(lines.EDIT_CHARS)(iter(batches)) for r in b.to_pylist()]
        assert got == [(10, 10), (12, 12)]
    crowd = [(3, 0, i, i, 24 + 20 * i, 0) for i in range(lines._NEIGHBOURS + 2)]  # too many to look at: all stay
    for size in (1, 100, 1000):
        batches = [pa.record_batch([pa.array(c) for c in zip(*crowd[i:i + size])], lines._ROW) for i in range(0, len(crowd), size)]
        got = [(r["line"], r["head_line"]) for b in lines._partnered(lines.EDIT_CHARS)(iter(batches)) for r in b.to_pylist()]
        assert {(0, 0), (lines._NEIGHBOURS + 1, 0)} <= set(got)


def test_language_needs_little_memory_for_many_words():
    """Made-up words; the sums over their segmentations are held for a part of them at a time."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=47)).encode() for _ in range(16000)]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.arange(1, len(words) + 1) * 47
    model = language.empty_model([b"ab", b"abc"], ["a", "b", "c", "d"])
    tracemalloc.start()
    language.word_likelihoods(model, data, ends - 47, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20


def test_short_lines_are_removed_if_equal(spark):
    docs = [(1, "Home\nAll rights reserved."), (2, "Home\n \nHomes\nAll rights reserved."), (3, " \nHome")]
    got = rows(lines.drop_lines(spark.createDataFrame(docs, "doc_id long, text string")), "text")
    assert got == {1: (docs[0][1],), 2: (" \nHomes\n",), 3: (" \n",)}


def test_language_and_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    # Made-up languages of two syllable sets, and made-up insults.
    syllables = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "ungu", "pfe", "tzo"]}
    rows_, labels = [], []
    for i in range(400):
        lang, toxic = "ab"[i % 2] * 2, i % 4 == 1
        words = ["".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(40)]
        if toxic:
            words[draw.randrange(40)] = words[draw.randrange(40)] = "wretch" + draw.choice(["ed", "es", ""])
        rows_.append((i, " ".join(words), lang))
        labels.append((i, int(toxic)))
    rows_ += [(1000, None, "aa"), (1001, "12 !", "aa")]
    docs = spark.createDataFrame(rows_, "doc_id long, text string, lang string")
    learn = F.col("doc_id") < 300
    found = rows(language.identify_language(docs, language.fitted_model(docs, learn)), "lang_pred")
    assert all(found[d] == (lang,) for d, _, lang in rows_[300:400]) and found[1000] == found[1001] == ("und",)
    model = toxicity.fitted_field(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), learn)
    scores = {r.doc_id: r for r in toxicity.tag_toxicity(docs, model).collect()}
    assert sum((scores[d].score >= 0.3) != bool(t) for d, t in labels[300:]) <= 2
    hit = next(scores[d] for d, t in labels[300:] if t)
    assert all(rows_[hit.doc_id][1][s.start:s.end].startswith("wretch") for s in hit.spans if " " not in rows_[hit.doc_id][1][s.start:s.end])


def test_language_of_long_runs_without_spaces(spark):
    """Made-up languages written without spaces, which differ only after the first 20 characters."""
    draw = random.Random(4)
    run = lambda signs: "天地" * 10 + "".join(draw.choices(signs, k=60))
    made = [(i, run(["山川田木", "人口目耳"][i % 2]), ["aa", "bb"][i % 2]) for i in range(80)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = rows(language.identify_language(docs, language.fitted_model(docs, F.col("doc_id") < 40)), "lang_pred")
    assert all(found[d] == (lang,) for d, _, lang in made)


def test_stages_keep_columns_and_clean_documents(spark, documents, data_root):
    kept = documents
    for stage in (stages.keep_known_languages, stages.drop_repeated_lines, stages.keep_one_of_each_group, stages.drop_benchmark_text):
        kept = stage(spark, kept, f"{data_root}/sf0.001")
        assert kept.columns == documents.columns
        kept = kept.checkpoint()
    assert kept.count() > 20
    assert stages.mix_to_targets(spark, kept, f"{data_root}/sf0.001").where("copies < 1").count() == 0


def test_stages_with_repeated_and_missing_ids(spark, data_root):
    """Made-up rows: one document three times, and others without an id, of which two are equal."""
    draw = random.Random(9)
    text = lambda: " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(60))
    same_text, lone = text(), text()
    made = [(1, same_text, "en", "s")] * 3 + [(None, lone, "en", "s")] * 2 + [(None, text(), "en", None), (2, text(), "en", "s")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    tables = f"{data_root}/sf0.001"
    for stage, left in ((stages.keep_known_languages, 7), (stages.drop_repeated_lines, 7), (stages.drop_benchmark_text, 7), (stages.keep_one_of_each_group, 4)):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect() if left == 7 else docs.distinct().collect()))
    assert stages.mix_to_targets(spark, docs, tables).count() <= 7
    benchmark = spark.createDataFrame([("a", lone)], BENCHMARK)
    assert contamination.clean_documents(docs, benchmark).count() == 5
