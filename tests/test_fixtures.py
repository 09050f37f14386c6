"""Hand-built inputs with known answers, including ties, odd codes and missing values."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.plans import cases, patients, positivity, procurement, regions
from epiframe.session import new_work_folder
from epiframe.sources.current_state import CurrentState

PROCUREMENT_SCHEMA = ("supply_id bigint, supplier string, category string, quantity bigint, amount double, "
                      "channel string, order_date date, received_at timestamp_ntz")


def procurements(spark, rows):
    full = [(i + 1, s, c, q, a, "purchase", dt.date(2020, 3, 1), dt.datetime(2020, 8, 4, 6, 0, i))
            for i, (s, c, q, a) in enumerate(rows)]
    return spark.createDataFrame(full, PROCUREMENT_SCHEMA)


def test_top_supplier_sums_before_ranking_and_breaks_ties(spark):
    df = procurements(spark, [
        ("Alfa", "Masks", 100, 50.25), ("Alfa", "Masks", 150, 70.0), ("Beta", "Masks", 200, 99.75),
        ("Beta", "Gloves", 40, 10.0), ("Alfa", "Gloves", 40, 12.5), ("Gamma", "Service", 0, 900.0),
        ("Delta-Med", "X-ray", 3, 3000.0), (None, "Masks", 999, 1.0), ("Beta", "Masks", None, 1.0),
        ("", "Empty", 5, 1.0), ("Omega", "Returns", -4, -1.0)])
    got = [tuple(r) for r in procurement.top_supplier_per_category(df).collect()]
    assert got == [("Empty", "", 5), ("Gloves", "Alfa", 40), ("Masks", "Alfa", 250),
                   ("Returns", "", 0), ("Service", "", 0), ("X-ray", "Delta-Med", 3)]


def test_category_spend_keeps_case_variants_apart(spark):
    df = procurements(spark, [("A", "Masks", 1, 50.25), ("A", "Masks", 1, 170.0), ("B", "masks ", 1, 1.0),
                              ("C", "Gloves", 1, None)])
    got = {r["category"]: r["total_amount"] for r in procurement.category_spend(df).collect()}
    assert got == {"Masks": 220.25, "masks ": 1.0, "Gloves": None}


def test_province_series_exact_match_and_order(spark):
    rows = [(1, "2020-03-11T17:00:00", "CS", 5), (2, "2020-03-10T18:00:00", "CS", 6),
            (3, "2020-03-10T18:00:00", "NA", 70), (4, "2020-03-12T17:00:00", "CS", 10),
            (5, "2020-03-12T18:00:00", "CS", 9), (6, "2020-03-12T17:00:00", "cs", 1),
            (7, "2020-03-12T17:00:00", None, 3)]
    df = spark.createDataFrame(rows, "report_id bigint, reported_at string, province_abbrev string, total_cases bigint")
    got = [(r.province, str(r.report_date), r.total_cases) for r in cases.province_case_series(df, "CS").collect()]
    assert got == [("CS", "2020-03-10", 6), ("CS", "2020-03-11", 5), ("CS", "2020-03-12", 9), ("CS", "2020-03-12", 10)]
    na = cases.province_case_series(df, "NA").collect()
    assert [(r.province, r.total_cases) for r in na] == [("NA", 70)]


def test_region_averages_use_global_days_and_latest_counter(spark):
    rows = [("North", 1, 10, 2, 30, 8, 0, 1), ("South", 1, 4, 0, 6, 2, 0, 0), ("North", 2, 20, 4, 50, 12, 5, 4),
            ("South", 2, 6, 2, 10, 4, 2, 1), ("North", 3, 30, 6, 40, 10, 9, 3)]
    df = spark.createDataFrame(
        [(n, dt.datetime(2020, 3, d, 17), h, i, hi, np, r, de) for n, d, h, i, hi, np, r, de in rows],
        "region_name string, reported_at timestamp_ntz, hospitalized_with_symptoms bigint, intensive_care bigint, "
        "home_isolation bigint, new_positives bigint, recovered bigint, deaths bigint")
    got = {r.region: tuple(r)[1:] for r in regions.region_daily_averages(df, 2).collect()}
    assert got["North"] == (30.0, 6.0, 60.0, 15.0, 1.5, 4.5)
    assert got["South"] == (5.0, 1.0, 8.0, 3.0, 0.5, 1.0)
    zero = regions.region_daily_averages(df, 100).collect()
    assert all(v is None for r in zero for v in tuple(r)[1:])


def test_mortality_profile_cohorts_and_denominators(spark):
    cols = ["sex", "date_died", "age", "intubated", "pneumonia", "diabetes", "copd", "asthma", "other_disease",
            "cardiovascular", "obesity", "renal", "tobacco", "pregnant"]
    rows = [("1", "2020-05-01", 60, "1", "1", "2", "2", "2", "2", "1", "2", "2", "2", "97"),
            ("1", "2020-05-02", 70, "97", "1", "2", "2", "2", "2", "2", "2", "2", "1", "97"),
            ("1", "9999-99-99", 20, "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "97"),
            ("2", "2020-05-03", 30, "2", "2", "1", "2", "1", "2", "2", "1", "2", "2", "1"),
            ("2", "", 50, "2", "1", "1", "2", "2", "2", "2", "2", "2", "2", "2"),
            ("2", None, None, "2", "2", "2", "2", "2", "2", "2", "2", "2", "2", "2"),
            ("99", "2020-05-05", 80, "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'age' else 'string'}" for c in cols))
    got = {r.sex: r.asDict() for r in patients.mortality_profile_by_sex(df).collect()}
    assert set(got) == {"male", "female"}
    assert got["male"]["avg_age"] == 65.0 and got["male"]["pct_intubated"] == 50.0
    assert got["male"]["pct_other_disease"] == 0.0 and got["male"]["pct_pregnant"] is None
    assert got["female"]["avg_age"] == 40.0
    assert abs(got["female"]["pct_diabetes"] - (2 / 3) * 100) < 1e-12
    assert abs(got["female"]["pct_pregnant"] - (1 / 3) * 100) < 1e-12
    vec = {r.sex: r.metrics for r in patients.mortality_metric_vector(df).collect()}
    assert len(vec["male"]) == 11 and len(vec["female"]) == 12


def test_country_mean_ignores_null_percentages(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 20.0), ("A", None), ("B", None), ("A ", 5.0)],
                               "country string, percentage double")
    got = {r.country: r.mean_percentage for r in positivity.country_mean_percentage(df).collect()}
    assert got == {"A": 15.0, "B": None, "A ": 5.0}


def test_current_state_merge_is_idempotent_and_newest_wins(spark):
    cols = "record_id string, updated_at timestamp_ntz, date_died string, icu string"
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    first = spark.createDataFrame([("a", t1, "9999-99-99", "2"), ("a", t1, "9999-99-99", "2"),
                                   ("b", t1, "2020-05-01", "1")], cols)
    later = spark.createDataFrame([("a", t2, "2021-01-20", "1"), ("b", t1, "2020-05-01", "1")], cols)
    state = CurrentState(spark, new_work_folder(spark, "state-test"), ["record_id"], "updated_at", buckets=8)
    assert len(state.merge(first)) == 2
    assert len(state.merge(later)) == 1  # only the bucket of "a"
    rows = sorted(tuple(r) for r in state.rows().collect())
    assert rows == [("a", t2, "2021-01-20", "1"), ("b", t1, "2020-05-01", "1")]
    before = state.versions()
    assert state.merge(later) == state.merge(first) == [] and state.versions() == before


def test_large_buckets_of_the_current_state_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("epiframe.sources.current_state.TASK_ROWS", 100)
    state = CurrentState(spark, new_work_folder(spark, "state-test"), ["k"], "at", buckets=2)
    state.merge(spark.range(4000).selectExpr("id % 2000 AS k", "id AS at"))
    assert sorted(tuple(r) for r in state.rows().collect()) == [(k, k + 2000) for k in range(2000)]
    files = state.rows().groupBy(F.input_file_name()).count().collect()
    assert len(files) > 8 and max(r["count"] for r in files) < 500
