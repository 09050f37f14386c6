"""Line-first quality rules, written with Spark's own functions only.

Every line is judged first: lines of navigation, boilerplate, stray symbols, repeats of an earlier
line and short fragments without closing punctuation are taken out.  Then the document is judged by
what it lost: a text that loses more than ``max_lost`` of its letters is rejected, as is one that
is too short or mostly made of repeated three-word windows.

Defined results: a null text has no words and is rejected; an empty table gives an empty table;
equal documents get equal verdicts; other columns of the input are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Phrases of page furniture; a line that holds one of them is boilerplate.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "terms and conditions", "enable javascript", "javascript is disabled", "lorem ipsum", "click here", "read more",
    "sign up for our newsletter", "subscribe to our newsletter", "share on facebook", "share on twitter", "powered by",
]
#: Words that make up menus; a short line of nothing else is navigation.
NAVIGATION = [
    "home", "about", "about us", "contact", "contact us", "login", "log in", "log out", "sign in", "sign up",
    "register", "search", "menu", "next", "previous", "back", "top", "help", "faq", "sitemap", "blog", "news",
]

#: Characters between menu words: neither letters nor digits of any script.
_BETWEEN = r"[^\p{L}\p{N}]"

#: Bits of a packed window that hold its position; the rest holds the hash of its words.
_POSITION_BITS = 22


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows found twice or more in the text.

    Window hashes are sorted together with their positions as plain longs; only windows whose hash
    has a neighbour of equal hash are compared word by word.
    """
    words = F.col("_words")
    position = F.lit((1 << _POSITION_BITS) - 1)

    def packed(word: Column, i: Column) -> Column:
        return (F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(-1 << _POSITION_BITS))).bitwiseOR(i.cast("long"))

    windows = F.when((F.size(words) >= 4) & (F.size(words) <= position), F.sort_array(F.slice(F.transform(words, packed), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))))
    df = df.withColumn("_sorted", windows)
    s = F.col("_sorted")
    same = lambda x, y: F.coalesce(F.shiftrightunsigned(x, _POSITION_BITS) == F.shiftrightunsigned(y, _POSITION_BITS), F.lit(False))
    starts = (F.when(F.size(words) > position, F.sequence(F.lit(0).cast("long"), (F.size(words) - 3).cast("long")))
              .otherwise(F.transform(F.filter(s, lambda x, i: same(x, F.when(i > 0, F.get(s, i - 1))) | same(x, F.get(s, i + 1))),
                                     lambda x: x.bitwiseAND(position))))
    df = df.withColumn("_starts", starts)
    window = lambda p: F.struct(F.get(words, p.cast("int")).alias("a"), F.get(words, (p + 1).cast("int")).alias("b"),
                                F.get(words, (p + 2).cast("int")).alias("c"), p.alias("p"))
    df = df.withColumn("_found", F.when(F.size("_starts") > 0, F.sort_array(F.transform("_starts", window))))
    g = F.col("_found")
    equal = lambda x, y: F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))
    repeats = F.sort_array(F.transform(
        F.filter(g, lambda x, i: equal(x, F.when(i > 0, F.get(g, i - 1))) | equal(x, F.get(g, i + 1))), lambda x: x["p"]))
    df = df.withColumn("_repeats", repeats)
    r = F.col("_repeats")
    covered = F.aggregate(F.transform(r, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(r, i + 1) - p, F.lit(3).cast("long")))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    # The partition id keeps filters on the result from being pushed below, which would repeat all steps inside them.
    return df.withColumn("n_repeat_words", F.when(F.spark_partition_id() >= 0, F.coalesce(covered, F.lit(0).cast("long")))).drop("_sorted", "_starts", "_found", "_repeats")


def _failing_line(line: Column) -> Column:
    """True for lines of navigation, boilerplate, symbols, or short fragments left open."""
    menu = "|".join(NAVIGATION)
    return (line.rlike("(?i)" + "|".join(BOILERPLATE))
            | line.rlike(rf"(?i)^{_BETWEEN}*(?:{menu})(?:{_BETWEEN}+(?:{menu}))*{_BETWEEN}*$")
            | (F.length(F.regexp_replace(line, SYMBOLS, "")) * 10 < F.length(line) * 9)
            | ~line.rlike(rf"[.!?:;…。)\"'»”]{SPACE}*$|(?:[^\x20\x09-\x0D]+{SPACE}+){{4}}"))


def judge_quality(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  max_lost: float = 0.5) -> DataFrame:
    """One row per document with its measures, the cleaned text and the verdict ``kept``.

    ``cleaned`` holds the lines that passed, ``lost`` the share of non-space characters removed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = documents.select("doc_id", text.alias("_text"))
    df = df.select(
        "doc_id", "_text",
        F.filter(F.split("_text", f"{SPACE}+"), lambda w: w != "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    df = _repeated_words(df)
    letters = lambda c: F.length(F.regexp_replace(c, f"{SPACE}+", "")).cast("long")
    df = df.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), letters(F.col("_text")).alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array_join(F.filter(F.array_distinct("_lines"), lambda line: ~_failing_line(line)), "\n").alias("cleaned"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.when(F.col("word_chars") > 0, 1 - letters(F.col("cleaned")) / F.col("word_chars")).otherwise(F.lit(1.0))
    return (df.withColumn("base_failed", base_failed).withColumn("lost", lost)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("cleaned")
