"""Columns that text operators return as they got them.

Stages that pass whole documents on pack all columns but the text in one; operators hand it through
with each row.  So no result is joined back on ``doc_id``, which may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REST = "_rest"


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all columns but the text in ``REST``."""
    return documents.select("doc_id", "text", F.struct(*[c for c in documents.columns if c != "text"]).alias(REST))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own ``columns`` again, with the text of ``rows``."""
    return rows.select("text", f"{REST}.*").select(columns)


def carried(documents: DataFrame) -> list[str]:
    """The packed column, if there is one."""
    return [c for c in documents.columns if c == REST]


def schema_with(documents: DataFrame, columns: str) -> StructType:
    """Schema of ``columns`` and the packed column."""
    schema = StructType.fromDDL(columns)
    for name in carried(documents):
        schema.add(name, documents.schema[name].dataType)
    return schema


def row_id() -> Column:
    """``doc_id``; for null a large number that depends on the text, so that such rows come last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
