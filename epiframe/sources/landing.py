"""Raw landing lines: cleaning, header removal, validation, quarantine and typed projection.

A landing line row is ``(line_id, source, file_name, line_no, line, arrived_at)``; ``source`` names
its layout.  Every step is a column expression over the lines, except the header lookup, which is
a join with the few distinct header texts (broadcast by adaptive execution once their measured size
is known to be small).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.joins import broadcast_if_small
from epiframe.sources.layouts import LAYOUTS, Layout

# Outcomes of a landing line.
EMPTY, HEADER, BAD, GOOD = "empty", "header", "bad", "good"
SHORT, NUMBER, DATE = "short", "number", "date"


# Byte-order mark that may start the first line of a file.
BOM = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def clean_text(text: Column) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(strip_bom(text), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Split on every comma, keeping trailing empty fields; quotes have no meaning."""
    return F.split(text, ",", -1)


def layout_headers(lines: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """``(source, header)``: the text of line 1 of each file of a layout that has a header,
    with a leading byte-order mark removed."""
    names = list(sources) if sources is not None else [n for n, lay in LAYOUTS.items() if lay.has_header]
    return (lines.where((F.col("line_no") == 1) & F.col("source").isin(names))
            .select("source", strip_bom(F.col("line")).alias("header")).distinct())


# Validity checks of single fields, as Spark SQL over the split ``fields`` array (``get`` gives
# NULL past the end).  The decimal point is written as a class so no escape is needed.
# They end in \z, as ``$`` would also match before a final line break.
_SQL_INTEGER = r"^[+-]?[0-9]+\z"
_SQL_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?\z"
_SQL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _valid_integer_sql(i: int) -> str:
    f = f"get(fields, {i})"
    return f"coalesce({f} RLIKE r'{_SQL_INTEGER}' AND try_cast({f} AS BIGINT) IS NOT NULL, false)"


def _valid_decimal_sql(i: int) -> str:
    return f"coalesce(get(fields, {i}) RLIKE r'{_SQL_DECIMAL}', false)"


def _valid_date_sql(i: int) -> str:
    head = f"substring_index(get(fields, {i}), 'T', 1)"
    return f"coalesce({head} RLIKE r'{_SQL_DATE}' AND try_to_timestamp({head}, 'yyyy-MM-dd') IS NOT NULL, false)"


def failure_reason_sql(layouts: dict[str, Layout]) -> str:
    """One CASE expression giving 'short', 'number', 'date' or NULL for a line of any layout.

    Built as a single SQL expression so a plan over many layouts costs one expression to build.
    """
    minimum = " ".join(f"WHEN '{name}' THEN {lay.min_fields}" for name, lay in layouts.items())
    branches = [f"WHEN size(fields) < CASE source {minimum} END THEN '{SHORT}'"]
    for name, lay in layouts.items():
        numbers = [_valid_integer_sql(i) for i in lay.integer_fields]
        numbers += [_valid_decimal_sql(i) for i in lay.decimal_fields]
        if numbers:
            branches.append(f"WHEN source = '{name}' AND NOT ({' AND '.join(numbers)}) THEN '{NUMBER}'")
        if lay.date_fields:
            dates = " AND ".join(_valid_date_sql(i) for i in lay.date_fields)
            branches.append(f"WHEN source = '{name}' AND NOT ({dates}) THEN '{DATE}'")
    return "CASE " + " ".join(branches) + " END"


def classify_lines(lines: DataFrame, headers: DataFrame | None = None,
                   layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Add ``clean`` (cleaned text), ``fields`` (split), ``outcome`` and ``reason`` to each line.

    Outcome is 'empty' for an empty cleaned line, 'header' for a line equal to its layout's header,
    'bad' with reason 'short' (too few fields), 'number' (a used numeric field does not parse) or
    'date', and otherwise 'good'.  ``headers`` defaults to ``layout_headers(lines)``.
    """
    layouts = layouts or LAYOUTS
    if headers is None:
        headers = layout_headers(lines, [n for n, lay in layouts.items() if lay.has_header])
    cleaned = lines.withColumn("clean", clean_text(F.col("line")))
    lookup = broadcast_if_small(headers.select(F.col("source").alias("_h_source"), F.col("header").alias("_h_text"),
                                               F.lit(True).alias("_is_header")).distinct())
    marked = cleaned.join(
        lookup,
        (F.col("source") == F.col("_h_source")) & (F.col("clean") == F.col("_h_text")), "left")
    outcome = F.expr(f"CASE WHEN clean = '' THEN '{EMPTY}' WHEN coalesce(_is_header, false) THEN '{HEADER}' "
                     f"WHEN _reason IS NOT NULL THEN '{BAD}' ELSE '{GOOD}' END")
    out = (marked.withColumn("fields", split_fields(F.col("clean")))
           .withColumn("_reason", F.expr(failure_reason_sql(layouts)))
           .withColumn("outcome", outcome)
           .withColumn("reason", F.expr(f"CASE WHEN outcome = '{BAD}' THEN _reason END")))
    return out.drop("_h_source", "_h_text", "_is_header", "_reason")


def quarantine_bad_lines(lines: DataFrame, headers: DataFrame | None = None,
                         layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Every line that fails its layout, with the reason, as given in the landing table."""
    return (classify_lines(lines, headers, layouts).where(F.col("outcome") == BAD)
            .select("line_id", "source", "file_name", "line_no", "reason", "line"))


def drop_header_lines(lines: DataFrame, sources: Iterable[str] = ("region_daily", "patients")) -> DataFrame:
    """Lines of layouts with a header, minus every line equal to the header (also mid-file).

    Returns ``line_id, source, line`` with the cleaned text; empty lines are kept.
    """
    names = list(sources)
    rows = lines.where(F.col("source").isin(names))
    headers = layout_headers(lines, names)
    cleaned = rows.select("line_id", "source", clean_text(F.col("line")).alias("line"))
    lookup = broadcast_if_small(headers.withColumnRenamed("header", "line"))
    return cleaned.join(lookup, ["source", "line"], "left_anti").select(
        "line_id", "source", "line")


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: its source, line counts by outcome, and first and last arrival."""
    classified = classify_lines(lines)

    def n(outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("bigint")

    return (classified.groupBy("file_name")
            .agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("total_lines"),
                 n(HEADER).alias("header_lines"), n(EMPTY).alias("empty_lines"), n(BAD).alias("bad_lines"),
                 n(GOOD).alias("good_lines"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


def project_fields(classified: DataFrame, layout: Layout, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Typed columns of the valid lines of one layout, picked by position."""
    cols = [F.col(c) for c in keep]
    cols += [F.get(F.col("fields"), pos).try_cast(typ).alias(name) for pos, name, typ in layout.fields]
    return classified.where((F.col("source") == layout.name) & (F.col("outcome") == GOOD)).select(*cols)


def valid_rows(lines: DataFrame, layout: Layout, keep: Iterable[str] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """``(typed valid rows, quarantined lines)`` of one layout's lines."""
    rows = lines.where(F.col("source") == layout.name)
    headers = layout_headers(rows, [layout.name]) if layout.has_header else None
    layouts = {layout.name: layout}
    if headers is None:
        headers = rows.sparkSession.createDataFrame([], "source string, header string")
    classified = classify_lines(rows, headers, layouts)
    quarantined = (classified.where(F.col("outcome") == BAD)
                   .select("line_id", "source", "file_name", "line_no", "reason", "line"))
    return project_fields(classified, layout, keep), quarantined


def parse_supply_lines(lines: DataFrame) -> DataFrame:
    """Typed supply rows (line_id, supplier, category, quantity, amount) of the valid lines."""
    typed, _ = valid_rows(lines, LAYOUTS["supplies"])
    return typed


def _number_check_sql(layout: Layout) -> str:
    checks = []
    for i in layout.integer_fields:
        checks.append(f"NOT COALESCE(regexp_full_match(f[{i + 1}], '[+-]?[0-9]+') "
                      f"AND TRY_CAST(f[{i + 1}] AS BIGINT) IS NOT NULL, false)")
    for i in layout.decimal_fields:
        checks.append(f"NOT COALESCE(regexp_full_match(f[{i + 1}], '[+-]?[0-9]+(\\.[0-9]+)?'), false)")
    return " OR ".join(checks) if checks else "false"


def _classified_sql() -> str:
    minimum = " ".join(f"WHEN '{n}' THEN {lay.min_fields}" for n, lay in LAYOUTS.items())
    number = " ".join(f"WHEN source = '{n}' THEN ({_number_check_sql(lay)})" for n, lay in LAYOUTS.items())
    with_header = ", ".join(f"'{n}'" for n, lay in LAYOUTS.items() if lay.has_header)
    return f"""
  WITH h AS (
    SELECT DISTINCT source AS h_source, regexp_replace(line, '^\\x{{FEFF}}', '') AS header
    FROM landing_lines WHERE line_no = 1 AND source IN ({with_header})),
  c AS (
    SELECT *, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS clean FROM landing_lines),
  s AS (SELECT *, string_split(clean, ',') AS f FROM c),
  k AS (
    SELECT s.*, EXISTS (SELECT 1 FROM h WHERE h.h_source = s.source AND h.header = s.clean) AS is_header,
           len(f) < CASE source {minimum} END AS is_short,
           CASE {number} ELSE false END AS is_number
    FROM s)
  SELECT *, CASE WHEN clean = '' THEN 'empty' WHEN is_header THEN 'header'
                 WHEN is_short OR is_number THEN 'bad' ELSE 'good' END AS outcome,
            CASE WHEN clean = '' OR is_header THEN NULL WHEN is_short THEN 'short'
                 WHEN is_number THEN 'number' END AS reason
  FROM k"""


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, source, file_name, line_no, reason, line FROM ({_classified_sql()}) WHERE outcome = 'bad'
"""

DROP_HEADER_LINES_SQL = """
WITH h AS (
  SELECT DISTINCT source, regexp_replace(line, '^\\x{FEFF}', '') AS header
  FROM landing_lines WHERE line_no = 1 AND source IN ('region_daily', 'patients')),
c AS (
  SELECT line_id, source, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS line
  FROM landing_lines WHERE source IN ('region_daily', 'patients'))
SELECT line_id, source, line FROM c
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.source = c.source AND h.header = c.line)
"""

LANDING_FILE_AUDIT_SQL = f"""
SELECT file_name, ANY_VALUE(source) AS source, COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE outcome = 'header') AS header_lines,
       COUNT(*) FILTER (WHERE outcome = 'empty') AS empty_lines,
       COUNT(*) FILTER (WHERE outcome = 'bad') AS bad_lines,
       COUNT(*) FILTER (WHERE outcome = 'good') AS good_lines,
       MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival
FROM ({_classified_sql()}) GROUP BY file_name
"""

PARSE_SUPPLY_LINES_SQL = f"""
SELECT line_id, f[1] AS supplier, f[6] AS category, CAST(f[18] AS BIGINT) AS quantity,
       CAST(f[20] AS DOUBLE) AS amount
FROM ({_classified_sql()}) WHERE source = 'supplies' AND outcome = 'good'
"""


def read_delimited(spark, path: str, layout: Layout, header: str | None = None,
                   keep: Iterable[str] = ("file_name",)) -> tuple[DataFrame, DataFrame]:
    """Read a file or folder of comma-separated lines into ``(typed valid rows, quarantined lines)``.

    Quotes have no meaning.  For a layout with a header, every line equal to ``header`` is dropped
    wherever it occurs; without ``header`` the first line of each file is taken.
    """
    from epiframe.sources.landing_folder import read_landing_folder

    lines = read_landing_folder(spark, path, layout.name)
    if not layout.has_header:
        headers = spark.createDataFrame([], "source string, header string")
    elif header is None:
        headers = layout_headers(lines, [layout.name])
    else:
        headers = spark.createDataFrame([(layout.name, header.lstrip(BOM))], "source string, header string")
    classified = classify_lines(lines, headers, {layout.name: layout})
    quarantined = (classified.where(F.col("outcome") == BAD)
                   .select("line_id", "source", "file_name", "line_no", "reason", "line"))
    return project_fields(classified, layout, keep), quarantined
