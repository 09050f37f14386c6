"""Reports over the versioned result cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.cells import ops
from epiframe.cells.store import CellStore
from epiframe.plans import patients, procurement, regions
from epiframe.session import new_work_folder
from epiframe.sources.tables import PATIENT_RECORDS, PROCUREMENTS, RESULT_CELLS, read_table, table_path


def _cells(spark, d):
    return read_table(spark, d, RESULT_CELLS)


def store_over_result_cells(spark: SparkSession, tables_dir: str, label: str) -> CellStore:
    """A new store in the shared work folder that starts from the ``result_cells`` table."""
    return CellStore(spark, new_work_folder(spark, label), base=[table_path(tables_dir, RESULT_CELLS)]).create()


def get_cell(spark: SparkSession, tables_dir: str, row_key: str = ops.DEFAULT_CELL[0],
             family: str = ops.DEFAULT_CELL[1], qualifier: str = ops.DEFAULT_CELL[2]) -> DataFrame:
    return ops.get_cell(_cells(spark, tables_dir), row_key, family, qualifier)


def scan_latest_cells(spark: SparkSession, tables_dir: str, family: str | None = None,
                      qualifier: str | None = None) -> DataFrame:
    return ops.scan_latest_cells(_cells(spark, tables_dir), family, qualifier)


def cells_as_of_version(spark: SparkSession, tables_dir: str,
                        version: int = ops.DEFAULT_AS_OF_VERSION) -> DataFrame:
    return ops.cells_as_of_version(_cells(spark, tables_dir), version)


def cell_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cell_version_history(_cells(spark, tables_dir))


def province_series_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.province_series_wide(_cells(spark, tables_dir))


def province_series_lookup(spark: SparkSession, tables_dir: str,
                           row_key: str = ops.DEFAULT_SERIES_ROW_KEY) -> DataFrame:
    return ops.province_series_lookup(_cells(spark, tables_dir), row_key)


def drop_cell_family(spark: SparkSession, tables_dir: str, family: str = "notes") -> DataFrame:
    """Drop one family from a store holding ``result_cells``; show rows and cells per remaining family."""
    store = store_over_result_cells(spark, tables_dir, "drop-family")
    store.drop_family(family)
    return ops.family_summary(store.cells())


def put_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write category spend into a store holding ``result_cells`` as a new version; show the cells."""
    store = store_over_result_cells(spark, tables_dir, "put-cells")
    spend = procurement.category_spend(read_table(spark, tables_dir, PROCUREMENTS))
    cells = ops.to_cells(spend, "category", ["total_amount"], number_text="plain")
    version = store.put(cells)
    return (store.cells().where((F.col("version") == version) & (F.col("family") == "result")
                                & (F.col("qualifier") == "total_amount"))
            .select("row_key", "family", "qualifier", "value", "version"))


def publish_mortality_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the mortality profile as one cell per sex and metric; show the published cells."""
    store = store_over_result_cells(spark, tables_dir, "mortality-cells")
    profile = patients.mortality_profile_by_sex(read_table(spark, tables_dir, PATIENT_RECORDS))
    cells = ops.to_cells(profile, "sex", patients.PROFILE_COLUMNS, number_text="plain")
    version = store.put(cells)
    return store.cells().where(F.col("version") == version).select("row_key", "family", "qualifier", "value")


# Qualifiers of the tables that the jobs publish.
PUBLISHED_RESULTS = {"supplier_leaders": ["supplier", "quantity"], "region_averages": regions.AVERAGE_COLUMNS,
                     "mortality_profile": patients.PROFILE_COLUMNS}


def published_results_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.published_results(_cells(spark, tables_dir), PUBLISHED_RESULTS)


PUBLISHED_RESULTS_LOOKUP_SQL = ops.published_results_sql(PUBLISHED_RESULTS)
