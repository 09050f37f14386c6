"""Approximate reports against exact brute force, and the risk model's held-out quality."""

from pyspark.sql import functions as F

from epiframe.plans import models, patients, procurement
from epiframe.reports import models as model_reports
from epiframe.sources.tables import read_table


def test_approx_distinct_suppliers_close_to_exact(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.1", "procurements")
    est = {r.category: r.suppliers for r in procurement.approx_distinct_suppliers(df).collect()}
    exact = {r.category: r.n for r in df.groupBy("category").agg(F.countDistinct("supplier").alias("n")).collect()}
    for cat, n in exact.items():
        if n < 100:
            assert est[cat] == n
        else:
            assert abs(est[cat] - n) <= 0.05 * n


def test_approx_records_per_unit_within_five_percent(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.1", "patient_records")
    est = {r.unit_id: r.records for r in patients.approx_records_per_unit(df).collect()}
    exact = df.groupBy("unit_id").agg(F.countDistinct("record_id").alias("n")).collect()
    for r in exact:
        assert abs(est[r.unit_id] - r.n) <= 0.05 * r.n


def test_age_quantiles_are_present_values_with_close_rank(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "patient_records")
    got = {r.sex: r for r in patients.approx_age_quantiles_deceased(df).collect()}
    cohort = patients.deceased_cohorts(df).where(F.col("age").isNotNull())
    for sex, row in got.items():
        ages = sorted(r.age for r in cohort.where(F.col("sex") == sex).select("age").collect())
        n = len(ages)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            v = row[name]
            lo, hi = ages.index(v), n - 1 - ages[::-1].index(v)
            assert v in ages and lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_frequent_suppliers_match_brute_force(spark, data_root):
    df = read_table(spark, f"{data_root}/odd", "procurements")
    got = {r.supplier: r.lines for r in procurement.frequent_suppliers(df).collect()}
    named = df.where(F.col("supplier").isNotNull())
    total = named.count()
    exact = {r.supplier: r["count"] for r in named.groupBy("supplier").count().collect()}
    assert got == {s: n for s, n in exact.items() if n >= 0.01 * total}


def test_risk_model_held_out_quality(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = model_reports.mortality_risk_model(spark, tables)
    features = models.risk_features(read_table(spark, tables, "patient_records"))
    q = models.held_out_quality(scored, features).first()
    assert q.auc >= 0.75
    assert abs(q.mean_probability - q.death_rate) <= 0.02
    assert scored.where((F.col("death_probability") < 0) | (F.col("death_probability") > 1)).count() == 0


def test_region_clusters_assign_every_region(spark, data_root):
    out = model_reports.region_profile_clusters(spark, f"{data_root}/sf0.01").collect()
    assert len(out) == 21 and {r.cluster for r in out} <= {0, 1, 2}


def test_price_outliers_against_exact_quartile_fences(spark, data_root):
    import numpy as np

    df = read_table(spark, f"{data_root}/odd", "procurements")
    got = {r.supply_id for r in procurement.supplier_price_outliers(df).collect()}
    lines = (df.dropDuplicates(["supply_id"]).where((F.col("channel") == "purchase") & F.col("unit_price").isNotNull())
             .select("supply_id", "category", "unit", "unit_price").toPandas())
    exact = set()
    for _, g in lines.groupby(["category", "unit"]):
        prices = np.sort(g.unit_price.to_numpy())
        q1, q3 = np.quantile(prices, 0.25, method="inverted_cdf"), np.quantile(prices, 0.75, method="inverted_cdf")
        far = g[(g.unit_price < q1 - 3 * (q3 - q1)) | (g.unit_price > q3 + 3 * (q3 - q1))]
        exact |= set(far.supply_id)
    assert got == exact
