"""Licence scan by ordered signature rules, written with Spark's own functions only.

Each rule has a keyword: words that every match of its pattern holds, in this order.  A document is
normalised if it holds the keyword of any rule, and only the rules whose keyword it holds run.  Where detections overlap, one that lies inside another is
suppressed; between equal spans the rule of higher priority stays.

Defined results: null and empty texts have no words and no labels; an empty table gives an empty
table; equal documents get equal labels; other columns of the input are not looked at.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword (whole words, but the last may go on) that must occur, pattern of the licence's name in lower-case words without punctuation.
LICENSES = [
    ("mit", "mit", r"mit(?: x11)?"),
    ("mit", "expat", r"expat"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version)? v? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? v? ?1 1"),
    ("gpl-2.0", "general public license", r"(?:gnu )?general public license(?: version)? v? ?2(?: 0)?"),
    ("gpl-3.0", "general public license", r"(?:gnu )?general public license(?: version)? v? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general public license", r"(?:gnu )?lesser general public license(?: version)? v? ?2 1"),
    ("lgpl-3.0", "lesser general public license", r"(?:gnu )?lesser general public license(?: version)? v? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("agpl-3.0", "affero general public license", r"(?:gnu )?affero general public license(?: version)? v? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla public license", r"mozilla public license(?: version)? v? ?1 1"),
    ("mpl-2.0", "mozilla public license", r"mozilla public license(?: version)? v? ?2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse public license", r"eclipse public license(?: version)? v? ?1(?: 0)?"),
    ("epl-2.0", "eclipse public license", r"eclipse public license(?: version)? v? ?2(?: 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: version)?(?: v? ?1 2)?"),
    ("eupl-1.2", "european union public", r"european union public licen[cs]e(?: version)? v? ?1 2"),
    ("cddl-1.0", "common development and distribution", r"common development and distribution license(?: cddl)?(?: version)?(?: v? ?1 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: version)?(?: v? ?1 0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?(?: version)? v? ?2(?: 0)?"),
    ("bsl-1.0", "boost software", r"boost software(?: license)?(?: version)?(?: v? ?1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf-2.0", "python software foundation", r"python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font(?: license)?(?: version)?(?: v? ?1 1)?"),
    ("odbl-1.0", "open database", r"open database(?: license)?(?: 1 0)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
]

#: Ways in which texts name a licence: confidence and pattern; earlier forms have priority.
FORMS = [
    (0.99, r"spdx license identifier {name}"),
    (0.95, r"(?:licensed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: international| unported)?(?: license| licence)?"),
    (0.90, r"(?:subject to|governed by|in accordance with|under the terms (?:and conditions )?of) (?:the )?(?:terms (?:and conditions )?of )?(?:the |this |an? )?{name}(?: license| licence)?"),
    (0.85, r"{name} (?:license|licence)"),
    (0.80, r"(?:license|licence|licensed) {name}"),
]

#: Standard file headers and sentences of the licences' own texts: label, keyword, pattern.
_PUBLISHED = r"public license as published by the free software foundation (?:either )?"
TEXTS = [
    ("apache-2.0", "apache license", r"apache license version 2 0 january 2004"),
    ("apache-1.1", "this product includes software developed by", r"this product includes software developed by the apache (?:software foundation|group)"),
    ("gpl-2.0", "general public license", rf"gnu general {_PUBLISHED}version 2(?: of the license)?"),
    ("gpl-3.0", "general public license", rf"gnu general {_PUBLISHED}version 3(?: of the license)?"),
    ("gpl-2.0", "general public license", r"gnu general public license version 2 june 1991"),
    ("gpl-3.0", "general public license", r"gnu general public license version 3 29 june 2007"),
    ("lgpl-2.1", "lesser general public license", rf"gnu lesser general {_PUBLISHED}version 2 1(?: of the license)?"),
    ("lgpl-3.0", "lesser general public license", rf"gnu lesser general {_PUBLISHED}version 3(?: of the license)?"),
    ("lgpl-2.1", "lesser general public license", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", "lesser general public license", r"gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3.0", "affero general public license", rf"gnu affero general {_PUBLISHED}version 3(?: of the license)?"),
    ("agpl-3.0", "affero general public license", r"gnu affero general public license version 3 19 november 2007"),
    ("bsd-2-clause", "provided with the distribution", r"materials provided with the distribution this software is provided by"),
    ("bsd-3-clause", "endorse or promote products", r"(?:neither the names? of|the names? of) (?:\S+ ){1,30}may (?:not )?be used to endorse or promote products derived from this software without"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-1.1", "mozilla public license", r"mozilla public license version 1 1 1 definitions"),
    ("mpl-2.0", "copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("epl-1.0", "eclipse public license", r"eclipse public license v 1 0 the accompanying program is provided under the terms of this eclipse public license"),
    ("epl-2.0", "eclipse public license", r"eclipse public license v 2 0 the accompanying program is provided under the terms of this eclipse public license"),
    ("artistic-2.0", "this license establishes the terms", r"this license establishes the terms under which a given free software package may be copied"),
    ("bsl-1.0", "any person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("zlib", "in no event will the authors", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want to", r"do what the fuck you want to(?: public license)?"),
    ("psf-2.0", "python software foundation", r"this license agreement is between the python software foundation"),
    ("ofl-1.1", "copy of the font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("odbl-1.0", "database contents license", r"rights in individual contents of the database are licensed under the database contents license"),
    ("cc0-1.0", "to the extent possible under law", r"to the extent possible under law (?:\S+ ){1,30}(?:waived|dedicated) all copyright and related (?:and|or) neighboring rights"),
    ("cc0-1.0", "cc0", r"cc0 1 0 universal"),
]

#: Rules that name no single licence: label, keyword, pattern, confidence.
NOTICES = [
    ("proprietary", "all rights reserved", r"all rights reserved", 0.6),
    ("proprietary", "proprietary and confidential", r"proprietary and confidential", 0.8),
    ("proprietary", "confidential and proprietary", r"confidential and proprietary", 0.8),
    ("proprietary", "permission", r"(?:no part of this|may not be reproduced) (?:\S+ ){0,12}without (?:\S+ ){0,4}permission", 0.7),
    ("public-domain", "the public domain", r"(?:dedicated to|released into|in) the public domain", 0.8),
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification", 0.95),
]

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_BETWEEN = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: A field such as ``license: mit``.
_FIELD = r"""(?i)(licen[cs]e)["']?[ \t]*[:=][ \t]*["']?mit(?![0-9A-Za-z\x{80}-\x{10FFFF}])"""


def _gate() -> str:
    """Pattern of raw texts that hold the keyword of any rule, whatever stands between its words."""
    keywords = sorted({keyword for _, _, keyword, _, _ in signature_rules()})
    return rf"(?i)(?<![0-9A-Za-z\x{{80}}-\x{{10FFFF}}])(?:{'|'.join(k.replace(' ', _BETWEEN) for k in keywords)})"


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules in order of priority: rank, label, keyword, pattern, confidence."""
    whole = r"(?<![^ ]){}(?![^ ])"
    rules = [(label, phrase, whole.format(phrase), 0.85) for phrase, label in PHRASES.items()]
    rules += [(label, keyword, rf"(?<![^ ]){pattern}(?![^ ])", 0.97) for label, keyword, pattern in TEXTS]
    rules += [(label, keyword, whole.format(form.format(name=name)), confidence)
              for confidence, form in FORMS for label, keyword, name in LICENSES]
    rules += [(label, keyword, rf"(?<![^ ]){pattern}(?![^ ])", confidence) for label, keyword, pattern, confidence in NOTICES]
    return [(rank, *rule) for rank, rule in enumerate(rules)]


def _places(text: Column, pattern: Column | str) -> Column:
    """Start and end of every match of a pattern in a text."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern)
    length = lambda parts, n: F.length(F.array_join(F.slice(parts, F.lit(1), n), ""))
    return F.transform(found, lambda match, i: F.struct(
        (length(between, i + 1) + length(found, i)).alias("start"),
        (length(between, i + 1) + length(found, i + 1)).alias("end")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: words, places of the fixed phrases, and all ``detections`` that stand.

    A detection has label, confidence, first character and end in the normalised text (lower-case
    words joined by one space) and the index of its first word.
    """
    rules = F.from_json(F.lit(json.dumps([dict(zip(("rank", "label", "keyword", "pattern", "confidence"), rule)) for rule in signature_rules()])),
                        "array<struct<rank:int,label:string,keyword:string,pattern:string,confidence:double>>")
    text = F.coalesce(F.col("text"), F.lit(""))
    df = documents.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
                          F.when(text.rlike(_gate()), F.trim(F.regexp_replace(F.regexp_replace(text, _FIELD, "$1 MIT"), _BETWEEN, " "))).alias("_mixed"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    df = df.select("doc_id", "n_words", "_mixed", F.when(F.col("_mixed").isNotNull(), F.translate("_mixed", upper, lower)).alias("_norm"))
    norm = F.col("_norm")
    first_words = lambda place: (place["start"] - F.length(F.replace(F.left(norm, place["start"]), F.lit(" "), F.lit("")))).cast("long")
    active = F.filter(rules, lambda rule: F.contains(F.concat(F.lit(" "), norm), F.concat(F.lit(" "), rule["keyword"])))
    raw = F.flatten(F.transform(active, lambda rule: F.transform(_places(norm, rule["pattern"]), lambda place: F.struct(
        place["start"].alias("start"), place["end"].alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"),
        rule["confidence"].alias("confidence")))))
    # Behind the word "license", the German word "mit" is no name; the licence is written in capitals there, or as a field's value.
    last = lambda text, place: F.substr(text, place["end"] - 2, F.lit(3))
    raw = F.filter(raw, lambda x: (x["confidence"] != FORMS[-1][0]) | (last(norm, x) != "mit") | (last(F.col("_mixed"), x) == "MIT"))
    # The partition id keeps filters on the result from being pushed below, which would repeat the scan inside them.
    df = df.withColumn("_raw", F.when(norm.isNotNull() & (F.spark_partition_id() >= 0), raw))
    inside = lambda x, y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (
        (y["end"] - y["start"] > x["end"] - x["start"]) | (y["rank"] < x["rank"]))
    standing = F.filter("_raw", lambda x: ~F.exists("_raw", lambda y: inside(x, y)))

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(_places(norm, rf"(?<![^ ]){phrase}(?![^ ])"),
                           lambda place: F.struct(first_words(place).alias("word"), F.lit(label).alias("label")))

    base = F.sort_array(F.flatten(F.array(*[labelled(phrase, label) for phrase, label in PHRASES.items()])))
    df = df.withColumn("_base", F.when(F.contains(norm, F.lit("license")), base))
    return df.select(
        "doc_id", "n_words", F.coalesce("_base", F.array().cast("array<struct<word:bigint,label:string>>")).alias("base"),
        F.coalesce(F.transform(standing, lambda x: F.struct(
            x["label"].alias("label"), x["confidence"].alias("confidence"), x["start"].alias("start"), x["end"].alias("end"),
            first_words(x).alias("word"))),
            F.array().cast("array<struct<label:string,confidence:double,start:int,end:int,word:bigint>>")).alias("detections"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases and a score."""
    df = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base_labels = F.transform("base", lambda x: x["label"])
    return df.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["word"])).alias("last_word"),
        names(base_labels).alias("base_labels"),
        names(F.concat(base_labels, F.transform("detections", lambda x: x["label"]))).alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda x: x["confidence"])), F.lit(0.0)),
                   F.when(F.size("base") > 0, 0.85).otherwise(0.0)).alias("score"))
