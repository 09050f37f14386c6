"""Quarantined lines whose only fault is a comma inside a quoted field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.sources.landing import BAD, GOOD, classify_lines, failure_reason_sql, layout_headers, project_fields
from epiframe.sources.layouts import LAYOUTS

# A comma and a field: quoted up to a closing quote with a comma or the end behind it, or without a quote at its start.
_FIELD = r',(?:"(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'


def quoted_fields(line: Column) -> Column:
    """Fields of a line in which quotes hold fields together; NULL if a quote isn't closed or has text behind it.

    Two quotes inside a quoted field stand for one; a quote elsewhere is an ordinary character.
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))
    field = lambda part: F.when(part.startswith(',"'), F.replace(F.substr(part, F.lit(3), F.length(part) - 3), F.lit('""'), F.lit('"'))).otherwise(F.substr(part, F.lit(2)))
    # Parts that leave out some of the line met a quote that they can't read.
    return F.when(F.length(F.array_join(parts, "")) == F.length(line) + 1, F.transform(parts, field))


def recover_quarantined(classified: DataFrame) -> DataFrame:
    """The bad lines of ``classified``, split again with quotes: ``outcome`` is good for those that now fit their layout."""
    bad = classified.where(F.col("outcome") == BAD).withColumnRenamed("reason", "first_reason").withColumn("fields", quoted_fields(F.col("clean")))
    reason = F.when(F.col("fields").isNull(), F.col("first_reason")).otherwise(F.expr(failure_reason_sql(LAYOUTS)))
    return bad.withColumn("reason", reason).withColumn("outcome", F.when(F.col("reason").isNull(), GOOD).otherwise(BAD))


def quarantine_recovery_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Recovered lines with all their fields.

    ``valid/<source>`` gets the valid lines of each layout, typed, and the recovered ones behind them.  Lines that stay bad go to ``quarantine``
    with the reason of their first reading.  Lines are classified once, and the bad ones read again once.
    """
    spark, place = lines.sparkSession, ("line_id", "file_name", "line_no")
    layout_headers(lines).write.mode("errorifexists").parquet(f"{out_dir}/headers")
    classify_lines(lines, spark.read.parquet(f"{out_dir}/headers")).write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/lines")
    classified = spark.read.parquet(f"{out_dir}/lines")
    recover_quarantined(classified).write.mode("errorifexists").parquet(f"{out_dir}/read-again")
    again = spark.read.parquet(f"{out_dir}/read-again")
    for rows in (classified, again):
        for name, layout in LAYOUTS.items():
            project_fields(rows, layout, place).write.mode("append").parquet(f"{out_dir}/valid/{name}")
    (again.where(F.col("outcome") == BAD).select("line_id", "source", "file_name", "line_no", F.col("first_reason").alias("reason"), "line")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return again.where(F.col("outcome") == GOOD).select("line_id", "source", "file_name", "line_no", "fields")
