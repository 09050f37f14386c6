"""Physical plan checks: one scan, pushed filters, pruned columns, no Python evaluation."""

from epiframe.plans import cases, patients, procurement, regions
from epiframe.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mortality_profile_scans_once_without_python(spark, data_root):
    df = patients.mortality_profile_by_sex(read_table(spark, f"{data_root}/sf0.01", "patient_records"))
    text = plan(df)
    assert text.count("FileScan parquet") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_province_filter_reaches_the_scan(spark, data_root):
    df = cases.province_case_series(read_table(spark, f"{data_root}/sf0.01", "province_reports"), "NA")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(province_abbrev), EqualTo(province_abbrev,NA)]" in text


def test_top_supplier_reads_only_used_columns(spark, data_root):
    df = procurement.top_supplier_per_category(read_table(spark, f"{data_root}/sf0.01", "procurements"))
    text = plan(df)
    assert "ReadSchema: struct<supplier:string,category:string,quantity:bigint>" in text


def test_region_averages_single_scan(spark, data_root):
    df = regions.region_daily_averages(read_table(spark, f"{data_root}/sf0.01", "region_bulletins"))
    assert plan(df).count("FileScan parquet") == 1
