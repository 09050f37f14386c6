"""Batch reports over the Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epiframe.plans import cases, forecast, mortality, organisations, patients, positivity, procurement, regions, survival
from epiframe.session import new_work_folder
from epiframe.sources.tables import (PATIENT_RECORDS, POSITIVITY_SAMPLES, PROCUREMENTS, PROVINCE_REPORTS,
                                     REGION_BULLETINS, read_table)
from epiframe.sources.current_state import CurrentState


def _procurements(spark, d):
    return read_table(spark, d, PROCUREMENTS)


def _patients(spark, d):
    return read_table(spark, d, PATIENT_RECORDS)


def _provinces(spark, d):
    return read_table(spark, d, PROVINCE_REPORTS)


def _regions(spark, d):
    return read_table(spark, d, REGION_BULLETINS)


def _samples(spark, d):
    return read_table(spark, d, POSITIVITY_SAMPLES)


# Procurements.

def top_supplier_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.top_supplier_per_category(_procurements(spark, tables_dir))


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.category_spend(_procurements(spark, tables_dir))


def supplier_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.supplier_category_totals(_procurements(spark, tables_dir))


def supplier_share_of_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.supplier_share_of_category(_procurements(spark, tables_dir))


def category_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.category_spend_by_month(_procurements(spark, tables_dir))


def distinct_procurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.distinct_procurements_summary(_procurements(spark, tables_dir))


def category_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.category_name_variants(_procurements(spark, tables_dir))


def approx_distinct_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.approx_distinct_suppliers(_procurements(spark, tables_dir))


def frequent_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.frequent_suppliers(_procurements(spark, tables_dir))


def supplier_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.supplier_price_outliers(_procurements(spark, tables_dir))


# Province reports.

def province_case_series(spark: SparkSession, tables_dir: str, province: str = cases.DEFAULT_PROVINCE) -> DataFrame:
    return cases.province_case_series(_provinces(spark, tables_dir), province)


def latest_province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.latest_province_totals(_provinces(spark, tables_dir))


def province_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.province_daily_new_cases(_provinces(spark, tables_dir))


def cumulative_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.cumulative_revisions(_provinces(spark, tables_dir), _regions(spark, tables_dir))


# Regional bulletins.

def region_daily_averages(spark: SparkSession, tables_dir: str,
                          regions_per_day: int = regions.REGIONS_PER_DAY) -> DataFrame:
    return regions.region_daily_averages(_regions(spark, tables_dir), regions_per_day)


def count_periods(spark: SparkSession, tables_dir: str, regions_per_day: int = regions.REGIONS_PER_DAY) -> DataFrame:
    return regions.count_periods(_regions(spark, tables_dir), regions_per_day)


def latest_region_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.latest_region_counters(_regions(spark, tables_dir))


def stack_region_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.stack_region_metrics(_regions(spark, tables_dir))


def region_panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_panel_gaps(_regions(spark, tables_dir))


def region_rolling_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_rolling_pressure(_regions(spark, tables_dir))


# Patient registry.

def mortality_profile_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.mortality_profile_by_sex(_patients(spark, tables_dir))


def mortality_metric_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.mortality_metric_vector(_patients(spark, tables_dir))


def mortality_profile_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.mortality_profile_by_state(_patients(spark, tables_dir))


def distinct_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.distinct_patient_rows_summary(_patients(spark, tables_dir))


def patient_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_record_changes(_patients(spark, tables_dir))


def deaths_per_day_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.deaths_per_day_by_sex(_patients(spark, tables_dir))


def fatality_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.fatality_by_age_band(_patients(spark, tables_dir))


def comorbidity_pairs_deceased(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.comorbidity_pairs_deceased(_patients(spark, tables_dir))


def mortality_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.mortality_by_unit(_patients(spark, tables_dir))


def top_units_by_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.top_units_by_deaths(_patients(spark, tables_dir))


def approx_age_quantiles_deceased(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.approx_age_quantiles_deceased(_patients(spark, tables_dir))


def approx_records_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.approx_records_per_unit(_patients(spark, tables_dir))


# Positivity samples.

def country_mean_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positivity.country_mean_percentage(_samples(spark, tables_dir))


def country_daily_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positivity.country_daily_positivity(_samples(spark, tables_dir))


def percentage_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positivity.percentage_outliers(_samples(spark, tables_dir))


def late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positivity.late_samples(_samples(spark, tables_dir))


def latest_patient_records(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the registry's publications into a current-state table and show record_id, updated_at, date_died, icu and died.

    ``table`` is the folder of the table, which a first run makes; by default a new one.  Of an existing table only the
    buckets with news are rewritten.
    """
    records = _patients(spark, tables_dir)
    state = CurrentState(spark, table or new_work_folder(spark, "current-records"), ["record_id"], "updated_at")
    state.merge(records)
    current = state.rows()
    return (records.limit(0) if current is None else current).select("record_id", "updated_at", "date_died", "icu", patients.deceased("date_died").alias("died"))


def deaths_known_by_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.deaths_known_by_publication(_patients(spark, tables_dir))


def unit_expected_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.unit_expected_deaths(_patients(spark, tables_dir))


def condition_death_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mortality.condition_death_odds(_patients(spark, tables_dir))


def category_spend_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return procurement.category_spend_drivers(_procurements(spark, tables_dir))


# Reports over several tables, and those that write tables of their own.

def province_region_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.province_region_reconciliation(_provinces(spark, tables_dir), _regions(spark, tables_dir))


def region_forecast_job(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    return forecast.region_forecast(_regions(spark, tables_dir), cutoff)


def hospital_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.hospital_survival_curve(_patients(spark, tables_dir))


def supplier_organisations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return organisations.supplier_organisations(_procurements(spark, tables_dir), new_work_folder(spark, "organisations"))
