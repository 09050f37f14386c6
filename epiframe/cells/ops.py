"""Reads over a DataFrame of cells ``(row_key, family, qualifier, value, version, ...)``.

Resolving a cell's newest value is an ordinary ``max`` over ``(version, value)``: the greatest
version wins and, among rows sharing it, the greatest value in binary order (NULL loses).  It is
combined per partition before the shuffle, so a row key holding most cells does not land whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.expressions import DATE_PATTERN, java_double_text, without_exponent

CELL_KEY = ["row_key", "family", "qualifier"]


def _newest() -> Column:
    return F.max(F.struct(F.col("version"), F.col("value"))).alias("_newest")


def get_cell(cells: DataFrame, row_key: str, family: str, qualifier: str) -> DataFrame:
    """Exactly one row ``(value, version)``: the newest value of one cell, both NULL if absent."""
    hit = cells.where((F.col("row_key") == row_key) & (F.col("family") == family) & (F.col("qualifier") == qualifier))
    return hit.agg(_newest()).select(F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Each cell at its newest version: ``(row_key, family, qualifier, value, version)``."""
    return (cells.groupBy(*CELL_KEY).agg(_newest())
            .select(*CELL_KEY, F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version")))


def scan_latest_cells(cells: DataFrame, family: str | None = None, qualifier: str | None = None) -> DataFrame:
    """Newest cells in row-key order: all, one family, or one column of a family.

    A qualifier without a family is ignored.  Family and qualifier filters reach the scan (and
    prune the ``family`` partitions of a stored table).
    """
    rows = cells
    if family is not None:
        rows = rows.where(F.col("family") == family)
        if qualifier is not None:
            rows = rows.where(F.col("qualifier") == qualifier)
    return latest_cells(rows).orderBy(*CELL_KEY)


def cells_as_of_version(cells: DataFrame, version: int) -> DataFrame:
    """The store as it stood at ``version``: each cell's newest value written at or before it."""
    return latest_cells(cells.where(F.col("version") <= F.lit(version)))


def cell_version_history(cells: DataFrame) -> DataFrame:
    """Per cell: number of versions, distinct non-NULL values, first and last version."""
    return (cells.groupBy(*CELL_KEY)
            .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("value").alias("distinct_values"),
                 F.min("version").alias("first_version"), F.max("version").alias("last_version")))


def family_summary(cells: DataFrame) -> DataFrame:
    """Per family: rows and distinct (row_key, qualifier) cells."""
    per_cell = cells.groupBy("family", "row_key", "qualifier").agg(F.count(F.lit(1)).alias("_rows"))
    return per_cell.groupBy("family").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("cells"))


def date_qualifier(qualifier: Column) -> Column:
    """The qualifier as a date when it is written YYYY-MM-DD and is a real date, else NULL."""
    return F.when(qualifier.rlike(DATE_PATTERN), F.try_to_timestamp(qualifier, F.lit("yyyy-MM-dd")).cast("date"))


def province_series_wide(cells: DataFrame, family: str = "result") -> DataFrame:
    """One row per row key with a map from date qualifier to newest non-NULL value.

    The map of a row key holds at most one entry per distinct date, so it stays bounded however
    many versions the row's cells carry.
    """
    dated = cells.where((F.col("family") == family) & date_qualifier(F.col("qualifier")).isNotNull())
    newest = latest_cells(dated)
    # A row key whose newest values are all NULL keeps its row, with an empty map.
    entries = F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct(F.col("qualifier"), F.col("value")))))
    return (newest.groupBy("row_key").agg(entries.alias("_e"))
            .select("row_key", F.size("_e").cast("bigint").alias("dates"), F.map_from_entries("_e").alias("series")))


def province_series_lookup(cells: DataFrame, row_key: str, family: str = "result") -> DataFrame:
    """One row key's date cells at their newest version, as ``(row_key, report_date, cases)`` by date."""
    rows = cells.where((F.col("row_key") == row_key) & (F.col("family") == family))
    newest = latest_cells(rows).withColumn("report_date", date_qualifier(F.col("qualifier")))
    return (newest.where(F.col("report_date").isNotNull())
            .select("row_key", "report_date", F.col("value").alias("cases")).orderBy("report_date"))


def to_cells(df: DataFrame, row_key: str, columns: Sequence[str], family: str = "result",
             number_text: str = "java") -> DataFrame:
    """Wide result rows to string cells ``(row_key, family, qualifier, value)``.

    Qualifiers are the column names; NULL values write no cell.  Doubles are written as the JVM's
    shortest text (``number_text="java"``) or as plain decimal text (``"plain"``).
    """
    types = dict(df.dtypes)

    def text(c: str) -> Column:
        if types[c] in ("double", "float"):
            return java_double_text(F.col(c))
        return F.col(c).cast("string")

    wide = df.select(F.col(row_key).cast("string").alias("row_key"), *[text(c).alias(c) for c in columns])
    long = stack_metrics_text(wide, "row_key", columns)
    if number_text == "plain":
        # After stacking, one expression serves all columns.
        number = F.col("qualifier").isin([c for c in columns if types[c] in ("double", "float")])
        long = long.withColumn("value", F.when(number, without_exponent(F.col("value"))).otherwise(F.col("value")))
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def stack_metrics_text(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value")) for c in columns])
    return df.select(key, F.explode(entries).alias("e")).select(key, "e.qualifier", "e.value")


__all__ = ["get_cell", "latest_cells", "scan_latest_cells", "cells_as_of_version", "cell_version_history",
           "family_summary", "province_series_wide", "province_series_lookup", "to_cells"]


# Default cell looked up by the get_cell report, and the default moment of cells_as_of_version.
DEFAULT_CELL = ("female", "result", "pct_renal")
DEFAULT_AS_OF_VERSION = 1596585600000  # 2020-08-05T00:00:00Z in epoch milliseconds
DEFAULT_SERIES_ROW_KEY = "QD"

_NEWEST_SQL = """
  SELECT row_key, family, qualifier, value, version FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC NULLS LAST) AS rn
    FROM result_cells {where}) WHERE rn = 1
"""

GET_CELL_SQL = f"""
SELECT (SELECT value FROM ({_NEWEST_SQL.format(where=f"WHERE row_key = '{DEFAULT_CELL[0]}' AND family = '{DEFAULT_CELL[1]}' AND qualifier = '{DEFAULT_CELL[2]}'")})) AS value,
       (SELECT version FROM ({_NEWEST_SQL.format(where=f"WHERE row_key = '{DEFAULT_CELL[0]}' AND family = '{DEFAULT_CELL[1]}' AND qualifier = '{DEFAULT_CELL[2]}'")})) AS version
"""

SCAN_LATEST_CELLS_SQL = f"""
SELECT * FROM ({_NEWEST_SQL.format(where="")}) ORDER BY row_key, family, qualifier
"""

CELLS_AS_OF_VERSION_SQL = f"""
SELECT * FROM ({_NEWEST_SQL.format(where=f"WHERE version <= {DEFAULT_AS_OF_VERSION}")})
"""

CELL_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, COUNT(*) AS versions, COUNT(DISTINCT value) AS distinct_values,
       MIN(version) AS first_version, MAX(version) AS last_version
FROM result_cells GROUP BY row_key, family, qualifier
"""

PROVINCE_SERIES_LOOKUP_SQL = f"""
SELECT row_key, TRY_CAST(qualifier AS DATE) AS report_date, value AS cases
FROM ({_NEWEST_SQL.format(where=f"WHERE row_key = '{DEFAULT_SERIES_ROW_KEY}' AND family = 'result'")})
WHERE regexp_full_match(qualifier, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(qualifier AS DATE) IS NOT NULL
ORDER BY report_date
"""

PROVINCE_SERIES_WIDE_SQL = f"""
SELECT row_key, COUNT(*) AS dates, map_from_entries(list((qualifier, value) ORDER BY qualifier)) AS series
FROM ({_NEWEST_SQL.format(where="WHERE family = 'result'")})
WHERE regexp_full_match(qualifier, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(qualifier AS DATE) IS NOT NULL
  AND value IS NOT NULL
GROUP BY row_key
"""

DROP_CELL_FAMILY_SQL = """
SELECT family, COUNT(*) AS rows, COUNT(DISTINCT (row_key, qualifier)) AS cells
FROM result_cells WHERE family <> 'notes' GROUP BY family
"""


def retrieve_result(cells: DataFrame, row_key: str | None = None, qualifiers: list[str] | None = None,
                    family: str = "result") -> DataFrame:
    """Published results read back at their newest versions.

    Without ``qualifiers``: long rows ``(row_key, qualifier, value)``.  With ``qualifiers``: one row
    per row key and one column per listed qualifier (a pivot over a fixed column list, so the plan
    does not first collect the distinct qualifiers).
    """
    rows = cells.where(F.col("family") == family)
    if row_key is not None:
        rows = rows.where(F.col("row_key") == row_key)
    newest = latest_cells(rows)
    if not qualifiers:
        return newest.select("row_key", "qualifier", "value")
    return (newest.where(F.col("qualifier").isin(qualifiers))
            .groupBy("row_key").pivot("qualifier", qualifiers).agg(F.first("value")))


def published_results(cells: DataFrame, results: dict[str, Sequence[str]], family: str = "result") -> DataFrame:
    """Published result rows: ``result``, ``row_key`` and ``fields``, a map from qualifier to its newest text.

    ``results`` names the qualifiers of each published table; other cells are ignored.  A cell whose newest value is NULL is left
    out of the map, but keeps its row; an empty text is a value.  A row key with cells of two tables gives two rows.
    """
    result = F.lit(None).cast("string")
    for name, qualifiers in results.items():
        result = F.when(F.col("qualifier").isin(*qualifiers), name).otherwise(result)
    newest = latest_cells(cells.where((F.col("family") == family) & F.col("qualifier").isin(*[q for qs in results.values() for q in qs])))
    # A row has at most one entry per qualifier of its table.
    entries = F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("qualifier", "value"))))
    return newest.groupBy(result.alias("result"), "row_key").agg(F.map_from_entries(entries).alias("fields"))


def published_results_sql(results: dict[str, Sequence[str]]) -> str:
    quoted = {name: ", ".join(f"'{q}'" for q in qualifiers) for name, qualifiers in results.items()}
    names = " ".join(f"WHEN qualifier IN ({q}) THEN '{name}'" for name, q in quoted.items())
    where = f"WHERE family = 'result' AND qualifier IN ({', '.join(quoted.values())})"
    return f"""
SELECT CASE {names} END AS result, row_key,
       map_from_entries(COALESCE(list((qualifier, value) ORDER BY qualifier) FILTER (WHERE value IS NOT NULL), [])) AS fields
FROM ({_NEWEST_SQL.format(where=where)}) GROUP BY ALL
"""
