"""Reports over the raw landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.plans import quarantine
from epiframe.session import new_work_folder
from epiframe.sources import landing
from epiframe.sources.tables import LANDING_LINES, read_table


def parse_supply_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_supply_lines(read_table(spark, tables_dir, LANDING_LINES))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bad lines to a quarantine table of their own and return it."""
    table = f"{new_work_folder(spark, 'quarantine')}/lines"
    landing.quarantine_bad_lines(read_table(spark, tables_dir, LANDING_LINES)).write.parquet(table)
    return spark.read.parquet(table)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.drop_header_lines(read_table(spark, tables_dir, LANDING_LINES))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_file_audit(read_table(spark, tables_dir, LANDING_LINES))


def quarantine_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring back bad lines that only have commas inside quoted fields, and write all tables of valid and bad lines."""
    return quarantine.quarantine_recovery_job(read_table(spark, tables_dir, LANDING_LINES), new_work_folder(spark, "quarantine-recovery"))
