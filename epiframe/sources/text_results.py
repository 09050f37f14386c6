"""Result text files: keyed lines ``key<TAB>/v1/v2`` and tuple lines ``(key,value)`` or
``(key,[v1, v2, ...])``, written as part files and read back into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.expressions import java_double_text

KEYED, TUPLE = "keyed", "tuple"

# Key, everything up to the last '/', and the value behind it.
_KEYED = r"^([^\t]*)\t/(.*)/([^/]*)\z"


def _text(c: Column) -> Column:
    """Plain text of a value; NULL is empty, so that the values behind it keep their places."""
    return F.coalesce(c.cast("string"), F.lit(""))


def keyed_lines(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``key<TAB>/v1/v2...`` per row."""
    parts = [F.concat(F.lit("/"), _text(F.col(v))) for v in values]
    return df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), *parts).alias("line"))


def tuple_lines(df: DataFrame, key: str, values: Sequence[str], as_list: bool | None = None) -> DataFrame:
    """``(key,v)`` for one value, ``(key,[v1, v2, ...])`` for several; doubles in JVM notation.

    A NULL leaves its place in the list empty, so every value is read back in its own place.
    """
    as_list = len(values) > 1 if as_list is None else as_list

    def txt(v: str) -> Column:
        dtype = dict(df.dtypes)[v]
        return _text(java_double_text(F.col(v)) if dtype in ("double", "float") else F.col(v))

    if as_list:
        body = F.concat(F.lit("["), F.concat_ws(", ", *[txt(v) for v in values]), F.lit("]"))
    else:
        body = txt(values[0])
    return df.select(F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","), body, F.lit(")")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a ``line`` column as text part files in a new folder; fails if the folder exists."""
    lines.select("line").write.mode("errorifexists").text(path)
    return path


def read_result_text(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed or tuple result text back: ``(kind, key, values array<string>)`` per line.

    Keyed lines split at the TAB with the '/' behind it and at the last '/', tuple lines at the bracketed list (or the
    last comma for a single value), so a '/' or ',' inside a key does not break them.  Hidden and
    checksum files in the folder are skipped by the text reader.
    """
    return parse_result_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_result_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    keyed = line.rlike(_KEYED)
    keyed_key = F.regexp_extract(line, _KEYED, 1)
    keyed_vals = F.array(F.regexp_extract(line, _KEYED, 2),
                         F.regexp_extract(line, _KEYED, 3))
    listed = line.rlike(r"^\(.*,\[.*\]\)$")
    list_key = F.regexp_extract(line, r"^\((.*),\[(.*)\]\)$", 1)
    list_body = F.regexp_extract(line, r"^\((.*),\[(.*)\]\)$", 2)
    list_vals = F.transform(F.split(list_body, ","), lambda x: F.trim(x))
    single_key = F.regexp_extract(line, r"^\((.*),([^,]*)\)$", 1)
    single_val = F.array(F.trim(F.regexp_extract(line, r"^\((.*),([^,]*)\)$", 2)))
    return lines.select(
        F.when(keyed, F.lit(KEYED)).otherwise(F.lit(TUPLE)).alias("kind"),
        F.when(keyed, keyed_key).when(listed, list_key).otherwise(single_key).alias("key"),
        F.when(keyed, keyed_vals).when(listed, list_vals).otherwise(single_val).alias("values"))
