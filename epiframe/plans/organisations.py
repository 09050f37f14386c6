"""Suppliers as organisations: spellings and tax numbers that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.components import components
from epiframe.plans.procurement import distinct_procurements, normal_name


def supplier_organisations(procurements: DataFrame, out_dir: str) -> DataFrame:
    """One row per organisation with its spellings, tax numbers, lines and totals.

    Names (without case and surrounding white space) and tax numbers are the nodes of a graph that each line with both links;
    an organisation is a connected component, however long its chain.  Lines are first added up by spelling and
    tax number, so a supplier with a large share of all lines is a few rows from then on.  ``organisation`` is the smallest supply_id
    of its lines.  ``out_dir/identifiers`` maps every name and tax number to its organisation.
    """
    spark = procurements.sparkSession
    known = lambda kind, text: F.when(text != "", F.concat(F.lit(kind), text))
    lines = distinct_procurements(procurements.select("supply_id", "supplier", "supplier_tax_id", "quantity", "amount"))
    (lines.withColumns({"name": known("name ", normal_name("supplier")),
                        "tax": F.when(normal_name("supplier_tax_id") != "", F.concat(F.lit("tax "), F.col("supplier_tax_id")))})
     .where("name IS NOT NULL OR tax IS NOT NULL").groupBy("supplier", "name", "tax")
     .agg(F.min("supply_id").alias("first_line"), F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
          F.sum("amount").alias("amount")).write.mode("errorifexists").parquet(f"{out_dir}/spellings"))
    spellings = spark.read.parquet(f"{out_dir}/spellings")
    tops = components(spellings.where("name IS NOT NULL AND tax IS NOT NULL").select(F.col("name").alias("a"), F.col("tax").alias("b")), f"{out_dir}/components")
    node = F.coalesce("name", "tax")
    placed = spellings.withColumn("node", node).join(tops, "node", "left").withColumn("top", F.coalesce("top", "node"))
    organisations = placed.groupBy("top").agg(
        F.min("first_line").alias("organisation"), F.countDistinct(F.when(F.col("name").isNotNull(), F.col("supplier"))).alias("spellings"),
        F.countDistinct("tax").alias("tax_numbers"), F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    organisations.write.mode("errorifexists").parquet(f"{out_dir}/organisations")
    organisations = spark.read.parquet(f"{out_dir}/organisations")
    (placed.select("top", F.explode(F.array("name", "tax")).alias("identifier")).where("identifier IS NOT NULL").distinct()
     .join(organisations.select("top", "organisation"), "top")
     .select(F.substring_index("identifier", " ", 1).alias("kind"), F.substr("identifier", F.instr("identifier", " ") + 1).alias("identifier"), "organisation")
     .write.mode("errorifexists").parquet(f"{out_dir}/identifiers"))
    return organisations.drop("top")
