"""End-to-end jobs from raw landing lines, text renderings and the results loader.

Each run writes under a fresh folder inside the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.cells.ops import latest_cells
from epiframe.cells.store import CellStore
from epiframe.plans import landing_jobs, regions
from epiframe.plans.patients import PROFILE_COLUMNS
from epiframe.session import new_work_folder
from epiframe.sources.tables import LANDING_LINES, PROVINCE_REPORTS, REGION_BULLETINS, read_table
from epiframe.sources.text_results import (keyed_lines, parse_result_lines, read_result_text, tuple_lines,
                                           write_lines)


def _lines(spark, d):
    return read_table(spark, d, LANDING_LINES)


def _store(spark: SparkSession, folder: str) -> CellStore:
    return CellStore(spark, f"{folder}/cells").create()


def supplier_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_folder(spark, "supplier-leaders")
    return landing_jobs.supplier_leaders_job(_lines(spark, tables_dir), out, _store(spark, out))


def province_series_job(spark: SparkSession, tables_dir: str, province: str | None = None) -> DataFrame:
    """One province's series from raw lines; by default the province with the most valid lines."""
    out = new_work_folder(spark, "province-series")
    lines = _lines(spark, tables_dir)
    code = province if province is not None else landing_jobs.busiest_province(lines)
    return landing_jobs.province_series_job(lines, code or "", out, _store(spark, out))


def region_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_folder(spark, "region-averages")
    return landing_jobs.region_averages_job(_lines(spark, tables_dir), out, _store(spark, out))


def mortality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_folder(spark, "mortality-profile")
    return landing_jobs.mortality_profile_job(_lines(spark, tables_dir), out, _store(spark, out))


def country_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_jobs.country_mean_job(_lines(spark, tables_dir), new_work_folder(spark, "country-mean"))


def category_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_jobs.category_spend_job(_lines(spark, tables_dir), new_work_folder(spark, "category-spend"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def province_series_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province report as ``abbrev<TAB>/YYYY-MM-DD/total`` text part files."""
    reports = read_table(spark, tables_dir, PROVINCE_REPORTS).where(F.col("province_abbrev").isNotNull())
    rows = reports.select(F.col("province_abbrev").alias("province"),
                          F.substring_index("reported_at", "T", 1).alias("report_date"), "total_cases")
    path = write_lines(keyed_lines(rows, "province", ["report_date", "total_cases"]),
                       f"{new_work_folder(spark, 'province-text')}/text")
    return _read_lines(spark, path)


def region_averages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-region daily averages as ``(region,[v1, ..., v6])`` text part files."""
    averages = regions.region_daily_averages(read_table(spark, tables_dir, REGION_BULLETINS))
    path = write_lines(tuple_lines(averages, "region", regions.AVERAGE_COLUMNS),
                       f"{new_work_folder(spark, 'region-text')}/text")
    return _read_lines(spark, path)


def result_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province keyed text and region tuple text, written and read back into columns."""
    keyed = province_series_text(spark, tables_dir)
    tupled = region_averages_text(spark, tables_dir)
    return parse_result_lines(keyed.unionByName(tupled))


def publish_results_loader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four publishing jobs' text outputs, read the text back and load it as cells.

    Qualifiers are the result column names: supplier and quantity for the supplier leaders, one
    date per province series entry, the six averages per region and the profile metrics per sex.
    Returns the loaded store's newest cells.
    """
    lines = _lines(spark, tables_dir)
    folder = new_work_folder(spark, "results-loader")
    landing_jobs.supplier_leaders_job(lines, f"{folder}/leaders")
    landing_jobs.province_series_job(lines, landing_jobs.busiest_province(lines) or "", f"{folder}/series")
    landing_jobs.region_averages_job(lines, f"{folder}/regions")
    landing_jobs.mortality_profile_job(lines, f"{folder}/profile")

    def positional(path: str, names: list[str]) -> DataFrame:
        parsed = read_result_text(spark, path)
        entries = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("q"), F.col("values").alias("v"))
        return (parsed.select(F.col("key").alias("row_key"), F.explode(entries).alias("e"))
                .where(F.col("e.v") != "")
                .select("row_key", F.col("e.q").alias("qualifier"), F.col("e.v").alias("value")))

    leaders = positional(f"{folder}/leaders/text", ["supplier", "quantity"])
    series = (read_result_text(spark, f"{folder}/series/text")
              .groupBy(F.col("key").alias("row_key"), F.col("values")[0].alias("qualifier"))
              .agg(F.max(F.col("values")[1].cast("bigint")).cast("string").alias("value")))
    averages = positional(f"{folder}/regions/text", regions.AVERAGE_COLUMNS)
    profile = positional(f"{folder}/profile/text", PROFILE_COLUMNS)
    cells = leaders.unionByName(series).unionByName(averages).unionByName(profile)
    store = CellStore(spark, f"{folder}/cells").create()
    store.put(cells.withColumn("family", F.lit("result")))
    return latest_cells(store.cells())


PROVINCE_SERIES_TEXT_SQL = """
SELECT province_abbrev || chr(9) || '/' || split_part(reported_at, 'T', 1) || '/' || CAST(total_cases AS VARCHAR)
         AS line
FROM province_reports WHERE province_abbrev IS NOT NULL
"""
