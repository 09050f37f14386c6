"""Each report against an independent DuckDB statement of its result over the same tables."""

import pytest

from epiframe.cells import ops as cell_ops
from epiframe.plans import cases, landing_jobs, mortality, patients, positivity, procurement, regions, survival
from epiframe.reports import batch, cells, jobs, landing
from epiframe.sources import landing as landing_sql
from sql_check import assert_same_rows, duck

BATCH = [
    (batch.top_supplier_per_category, procurement.TOP_SUPPLIER_PER_CATEGORY_SQL, True),
    (batch.category_spend, procurement.CATEGORY_SPEND_SQL, False),
    (batch.supplier_category_totals, procurement.SUPPLIER_CATEGORY_TOTALS_SQL, False),
    (batch.supplier_share_of_category, procurement.SUPPLIER_SHARE_OF_CATEGORY_SQL, False),
    (batch.category_spend_by_month, procurement.CATEGORY_SPEND_BY_MONTH_SQL, False),
    (batch.distinct_procurements, procurement.DISTINCT_PROCUREMENTS_SQL, False),
    (batch.category_name_variants, procurement.CATEGORY_NAME_VARIANTS_SQL, False),
    (batch.frequent_suppliers, procurement.FREQUENT_SUPPLIERS_SQL, False),
    (batch.province_case_series, cases.PROVINCE_CASE_SERIES_SQL, True),
    (batch.latest_province_totals, cases.LATEST_PROVINCE_TOTALS_SQL, False),
    (batch.province_daily_new_cases, cases.PROVINCE_DAILY_NEW_CASES_SQL, False),
    (batch.cumulative_revisions, cases.CUMULATIVE_REVISIONS_SQL, False),
    (batch.region_daily_averages, regions.REGION_DAILY_AVERAGES_SQL, True),
    (batch.count_periods, regions.COUNT_PERIODS_SQL, False),
    (batch.latest_region_counters, regions.LATEST_REGION_COUNTERS_SQL, False),
    (batch.stack_region_metrics, regions.STACK_REGION_METRICS_SQL, False),
    (batch.region_panel_gaps, regions.REGION_PANEL_GAPS_SQL, False),
    (batch.region_rolling_pressure, regions.REGION_ROLLING_PRESSURE_SQL, False),
    (batch.mortality_profile_by_sex, patients.MORTALITY_PROFILE_BY_SEX_SQL, False),
    (batch.mortality_metric_vector, patients.MORTALITY_METRIC_VECTOR_SQL, False),
    (batch.mortality_profile_by_state, patients.MORTALITY_PROFILE_BY_STATE_SQL, False),
    (batch.distinct_patient_rows, patients.DISTINCT_PATIENT_ROWS_SQL, False),
    (batch.latest_patient_records, patients.LATEST_PATIENT_RECORDS_SQL, False),
    (batch.patient_record_changes, patients.PATIENT_RECORD_CHANGES_SQL, False),
    (batch.deaths_per_day_by_sex, patients.DEATHS_PER_DAY_BY_SEX_SQL, False),
    (batch.fatality_by_age_band, patients.FATALITY_BY_AGE_BAND_SQL, False),
    (batch.comorbidity_pairs_deceased, patients.COMORBIDITY_PAIRS_DECEASED_SQL, False),
    (batch.mortality_by_unit, patients.MORTALITY_BY_UNIT_SQL, False),
    (batch.top_units_by_deaths, patients.TOP_UNITS_BY_DEATHS_SQL, True),
    (batch.country_mean_percentage, positivity.COUNTRY_MEAN_PERCENTAGE_SQL, False),
    (batch.country_daily_positivity, positivity.COUNTRY_DAILY_POSITIVITY_SQL, False),
    (batch.percentage_outliers, positivity.PERCENTAGE_OUTLIERS_SQL, False),
    (batch.late_samples, positivity.LATE_SAMPLES_SQL, False),
    (cells.get_cell, cell_ops.GET_CELL_SQL, False),
    (cells.scan_latest_cells, cell_ops.SCAN_LATEST_CELLS_SQL, True),
    (cells.cells_as_of_version, cell_ops.CELLS_AS_OF_VERSION_SQL, False),
    (cells.cell_version_history, cell_ops.CELL_VERSION_HISTORY_SQL, False),
    (cells.drop_cell_family, cell_ops.DROP_CELL_FAMILY_SQL, False),
    (cells.province_series_wide, cell_ops.PROVINCE_SERIES_WIDE_SQL, False),
    (cells.published_results_lookup, cells.PUBLISHED_RESULTS_LOOKUP_SQL, False),
    (batch.province_region_reconciliation, regions.PROVINCE_REGION_RECONCILIATION_SQL, False),
    (batch.deaths_known_by_publication, mortality.DEATHS_KNOWN_BY_PUBLICATION_SQL, False),
    (batch.unit_expected_deaths, mortality.UNIT_EXPECTED_DEATHS_SQL, False),
    (batch.condition_death_odds, mortality.CONDITION_DEATH_ODDS_SQL, False),
    (batch.category_spend_drivers, procurement.CATEGORY_SPEND_DRIVERS_SQL, False),
    (batch.hospital_survival_curve, survival.HOSPITAL_SURVIVAL_CURVE_SQL, False),
    (cells.province_series_lookup, cell_ops.PROVINCE_SERIES_LOOKUP_SQL, True),
    (landing.parse_supply_lines, landing_sql.PARSE_SUPPLY_LINES_SQL, False),
    (landing.quarantine_bad_lines, landing_sql.QUARANTINE_BAD_LINES_SQL, False),
    (landing.drop_header_lines, landing_sql.DROP_HEADER_LINES_SQL, False),
    (landing.landing_file_audit, landing_sql.LANDING_FILE_AUDIT_SQL, False),
    (jobs.supplier_leaders_job, landing_jobs.SUPPLIER_LEADERS_JOB_SQL, True),
    (jobs.province_series_job, landing_jobs.PROVINCE_SERIES_JOB_SQL, True),
    (jobs.region_averages_job, landing_jobs.REGION_AVERAGES_JOB_SQL, True),
    (jobs.mortality_profile_job, landing_jobs.MORTALITY_PROFILE_JOB_SQL, False),
    (jobs.country_mean_job, landing_jobs.COUNTRY_MEAN_JOB_SQL, False),
    (jobs.category_spend_job, landing_jobs.CATEGORY_SPEND_JOB_SQL, False),
    (jobs.province_series_text, jobs.PROVINCE_SERIES_TEXT_SQL, False),
]


def _check(spark, data_root, folder, fn, sql, ordered):
    tables = f"{data_root}/{folder}"
    got = fn(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert_same_rows(got, want, ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", BATCH, ids=[f.__name__ for f, _, _ in BATCH])
def test_batch_report_matches_sql(spark, data_root, folder, fn, sql, ordered):
    _check(spark, data_root, folder, fn, sql, ordered)
